"""The command line lists, shows and saves reports."""

from __future__ import annotations

import glob
import os

from feedwright.__main__ import main, reports


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "colour_summary" in out and "feed_ingest_stream" in out
    assert "colour_summary" in reports()


def test_unknown_report():
    assert main(["show", "no_such_report", "--store", "x"]) == 2


def test_show_and_run_csv(spark, sf0001, scratch_dir, capsys):
    assert main(["show", "mapping_coverage", "--store", sf0001, "--rows", "3"]) == 0
    assert "pct_mapped" in capsys.readouterr().out
    out = os.path.join(scratch_dir, "coverage")
    assert main(["run", "mapping_coverage", "--store", sf0001, "--out", out, "--format", "csv"]) == 0
    assert glob.glob(os.path.join(out, "part-*.csv"))
