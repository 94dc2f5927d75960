"""Raw feed parsing: quoting, ragged lines, header names, line report, file reader."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedwright.sources import feedfiles as ff
from feedwright.sources.files import read_feed

# A ragged tab-separated file: short, long, empty, tab-only, quoted and
# trailing-tab lines.
RAGGED = (
    "id\ttitle\tcolor\n"
    "001\tMug\tRed\n"
    "002\tShort\n"
    "003\tLong\tBlue\textra\n"
    "\n"
    "004\t\t\n"
    "005\tNA\tnull\n"
    '006\t"a\tb"\t"say ""hi"""\n'
    '007\t24" tv\t Navy\n'
    "008\tTrailing\tRed\t\n"
    '009\t"a\tb\tc\td"\n'
    "\t\t\n"
)


def _lines(spark, text: str, feed_id: int = 1):
    rows = [(feed_id, i + 1, line) for i, line in enumerate(text.split("\n")[:-1])]
    return spark.createDataFrame(rows, "feed_id long, line_no long, line string")


def brute_force_split(line: str) -> list[str]:
    """A plain character-by-character reading of one tab-separated line."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            buf, i = [], i + 1
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            while i < n and line[i] != "\t":
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
        else:
            j = line.find("\t", i)
            j = n if j < 0 else j
            fields.append(line[i:j])
            i = j
        if i >= n:
            return fields
        i += 1  # the tab
        if i == n:
            fields.append("")
            return fields


def test_brute_force_split_examples():
    assert brute_force_split('006\t"a\tb"\t"say ""hi"""') == ["006", "a\tb", 'say "hi"']
    assert brute_force_split("a\t") == ["a", ""]
    assert brute_force_split("\t\t") == ["", "", ""]


def test_ragged_lines(spark):
    parsed = ff.parse_feed_lines(_lines(spark, RAGGED))
    rows = {r.line_no: r.cells for r in parsed.rows.collect()}
    ids = sorted(c[0] for c in rows.values())
    assert ids == ["", "001", "002", "004", "005", "006", "007", "009"]
    by_id = {c[0]: c for c in rows.values()}
    assert by_id["002"] == ["002", "Short", ""]
    assert by_id["005"] == ["005", "NA", "null"]
    assert by_id["006"] == ["006", "a\tb", 'say "hi"']
    assert by_id["007"] == ["007", '24" tv', " Navy"]
    assert by_id["009"] == ["009", "a\tb\tc\td", ""]
    assert by_id[""] == ["", "", ""]
    report = ff.line_report(parsed).first()
    assert (report.header_fields, report.data_lines, report.kept_rows) == (3, 11, 8)
    assert (report.short_lines, report.long_lines, report.empty_lines) == (2, 2, 1)
    assert sorted(r.line_no for r in parsed.dropped.collect()) == [4, 10]


def test_header_names(spark):
    text = "﻿x\tx\t\tx.1\tColor\tcolor\r\nA\tB\tC\tD\tE\tF\r\n"
    parsed = ff.parse_feed_lines(_lines(spark, text))
    names = parsed.headers.first().names
    assert names == ["x", "x.1", "Unnamed: 2", "x.1.1", "Color", "color"]
    cells = {r.column_name: r.value for r in parsed.cells.collect()}
    assert cells["color"] == "F"  # carriage return removed


def test_header_only_file_has_no_rows(spark):
    parsed = ff.parse_feed_lines(_lines(spark, "a\tb\n"))
    assert parsed.cells.count() == 0
    assert ff.line_report(parsed).first().data_lines == 0


def test_lines_before_their_header_wait(spark):
    lines = _lines(spark, "a\tb\n1\t2\n")
    headers = ff.parse_headers(lines.where("line_no = 99"))
    waiting = ff.lines_without_header(lines.where("line_no > 1"), headers)
    assert waiting.count() == 1


field_text = st.text(alphabet=st.sampled_from(list('ab "\t x')), max_size=12)


@settings(max_examples=30, deadline=None)
@given(st.lists(field_text, min_size=1, max_size=6))
def test_split_matches_brute_force_on_generated_lines(spark, fields):
    # Lines written the way feed files quote: a field holding a tab or starting
    # with a quote is quoted with inner quotes doubled.
    def enc(f: str) -> str:
        return '"' + f.replace('"', '""') + '"' if ("\t" in f or f.startswith('"')) else f

    line = "\t".join(enc(f) for f in fields)
    got = spark.createDataFrame([(line,)], "line string").select(ff.split_fields(F.col("line"))).first()[0]
    assert got == brute_force_split(line) == fields


def test_read_feed_file(spark, scratch_dir):
    path = os.path.join(scratch_dir, "feed.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(RAGGED)
    feed = read_feed(spark, path)
    assert feed.columns == ["id", "title", "color", "_ord"]
    ids = [r.id for r in feed.orderBy("_ord").collect()]
    assert ids == ["001", "002", "004", "005", "006", "007", "009", ""]
    assert feed.count() == len(feed.collect()) == feed.select("title").count()
    assert feed.where(F.col("color").isNull()).count() == 0


def test_read_feed_keeps_file_order_across_splits(spark, scratch_dir):
    path = os.path.join(scratch_dir, "big.tsv")
    n = 30000
    with open(path, "w", encoding="utf-8") as f:
        f.write("id\tcolor\n")
        for i in range(n):
            f.write(f"{i}\t{random.choice(['Red', ' Blue', ''])}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        feed = read_feed(spark, path)
        ids = [int(r.id) for r in feed.orderBy("_ord").select("id").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert ids == list(range(n))


def test_no_header_is_an_error(spark, scratch_dir):
    path = os.path.join(scratch_dir, "empty.tsv")
    open(path, "w").close()
    with pytest.raises(ValueError):
        read_feed(spark, path)


def test_header_only_colour_file_in_a_store(spark, scratch_dir):
    from feedwright.plans import queries as q

    store = os.path.join(scratch_dir, "store")
    # A tiny store made up for the test: one file with rows, one header-only file.
    spark.createDataFrame(
        [(1, 1, "id\tcolor"), (1, 2, "a\tRed"), (1, 3, "b\t Navy "), (2, 1, "id\tColour\tcolour")],
        "feed_id long, line_no long, line string",
    ).write.parquet(f"{store}/feed_lines.parquet")
    spark.createDataFrame([(1, 10), (2, 10)], "feed_id long, merchant_id long").write.parquet(
        f"{store}/feed_uploads.parquet"
    )
    spark.createDataFrame([(10, 5)], "merchant_id long, mapping_id long").write.parquet(f"{store}/merchants.parquet")
    spark.createDataFrame(
        [(5, 1, "red", "Red"), (5, 2, "navy", "blue")],
        "mapping_id long, line_no long, product_colour string, generic_colour string",
    ).write.parquet(f"{store}/colour_mappings.parquet")
    cov = {r.feed_id: (r.colour_column, r.mapped_rows, r.total_rows, r.pct_mapped)
           for r in q.mapping_coverage_files(spark, store).collect()}
    assert cov == {1: ("color", 2, 2, 100.0), 2: ("colour", 0, 0, None)}
    prof = {(r.feed_id, r.column_name): (r.non_empty, r.n_unique) for r in q.profile_feed_files(spark, store).collect()}
    assert prof[(2, "Colour")] == (0, 0) and prof[(2, "colour")] == (0, 0)
    assert prof[(1, "color")] == (2, 2)


def test_header_names_stay_unique_in_chains_of_repeats(spark):
    parsed = ff.parse_feed_lines(_lines(spark, "x\tx\tx.1\tx.1\na\tb\tc\td\n"))
    assert parsed.headers.first().names == ["x", "x.1", "x.1.1", "x.1.2"]
    assert {r.column_name: r.value for r in parsed.cells.collect()} == {"x": "a", "x.1": "b", "x.1.1": "c", "x.1.2": "d"}


def test_read_feed_with_line_breaks_and_names_that_differ_in_case(spark, scratch_dir):
    # Feed made up for the test.
    path = os.path.join(scratch_dir, "feed.tsv")
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('﻿id\tColor\tcolor\tdescription\n1\tRed\tred \t"two\nlines, ""quoted"""\n2\tBlue\n3\ta\tb\tc\td\n4\t\tNA\t24" wide\t\n5\tx\ty\t\n')
    feed = read_feed(spark, path)
    assert feed.columns == ["id", "Color", "color.1", "description", "_ord"]
    rows = [tuple(r)[:4] for r in feed.orderBy("_ord").collect()]
    assert rows == [("1", "Red", "red ", 'two\nlines, "quoted"'), ("2", "Blue", "", ""), ("5", "x", "y", "")]
    assert feed.filter(F.col("`color.1`") == "red ").count() == 1
