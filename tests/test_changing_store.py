"""Reports follow the tables as they are now, also within one session."""

from __future__ import annotations

import glob
import os
import shutil

from feedwright.plans import queries as q
from tests.compare import as_multiset

REPORTS = ("mapping_coverage", "filter_by_values", "facet_options", "mapping_coverage_files")


def _fill(store: str, source: str) -> None:
    for table in glob.glob(os.path.join(source, "*.parquet")):
        shutil.copyfile(table, os.path.join(store, os.path.basename(table)))


def test_reports_after_every_table_changed(spark, sf001, sf0001, scratch_dir):
    for source in (sf0001, sf001):
        _fill(scratch_dir, source)
        for name in REPORTS:
            now = as_multiset(getattr(q, name)(spark, scratch_dir).collect())
            assert now == as_multiset(getattr(q, name)(spark, source).collect()), name
