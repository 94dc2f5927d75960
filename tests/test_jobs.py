"""Jobs: CSV exports read back exactly, reruns load nothing twice, catalogue upserts."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from feedwright.operators import catalogue as cat
from feedwright.plans import jobs
from feedwright.plans import queries as q
from feedwright.sources.files import read_mapping, write_csv
from feedwright.sources.tables import FEED_COLUMNS, load_table
from tests.compare import as_multiset


def _read_csv_folder(folder: str) -> list[list[str]]:
    rows = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*.csv"))):
        with open(part, newline="", encoding="utf-8") as f:
            r = list(csv.reader(f))
            rows.extend(r[1:])
    return rows


def test_trimmed_feed_export_round_trip(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "feeds")
    rows = jobs.export_trimmed_feeds(spark, sf001, out)
    want = rows.orderBy("feed_id", "line_no").collect()
    feed = want[0].feed_id
    got = _read_csv_folder(os.path.join(out, f"feed_id={feed}"))
    expect = [[r[c] for c in rows.columns[2:]] for r in want if r.feed_id == feed]
    assert got == expect  # untrimmed cells, blanks as empty fields, line order


def test_colour_summary_export_headers(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "summary")
    summary = jobs.export_colour_summaries(spark, sf001, out)
    folder = sorted(glob.glob(os.path.join(out, "feed_id=*")))[0]
    part = sorted(glob.glob(os.path.join(folder, "part-*.csv")))[0]
    with open(part, encoding="utf-8") as f:
        assert f.readline().strip() == "Colour,Product Count,% of Products"
    assert "non_empty_rows" in summary.columns


def test_one_file_for_every_feed(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "feeds")
    rows = jobs.export_trimmed_feeds(spark, sf001, out)
    feeds = {r.feed_id for r in load_table(spark, sf001, "offers").select("feed_id").distinct().collect()}
    left = {r.feed_id for r in rows.select("feed_id").distinct().collect()}
    header = ",".join(rows.columns[2:])
    for feed in feeds:
        (file,) = glob.glob(os.path.join(out, f"feed_id={feed}", "*"))
        with open(file, newline="", encoding="utf-8") as f:
            lines = list(csv.reader(f))
        assert file.endswith(".csv") and ",".join(lines[0]) == header
        assert (len(lines) > 1) == (feed in left)


def test_mapping_update_writes_outside_store(spark, sf001, scratch_dir):
    with pytest.raises(ValueError):
        jobs.update_colour_mappings(spark, sf001, os.path.join(sf001, "updated"))
    out = os.path.join(scratch_dir, "update")
    res = jobs.update_colour_mappings(spark, sf001, out)
    n_files = sum(len(_read_csv_folder(d)) for d in glob.glob(os.path.join(out, "mappings", "mapping_id=*")))
    assert n_files == res["mappings"].count() == q.colour_mapping_update(spark, sf001).count()
    assert len(_read_csv_folder(os.path.join(out, "rejected"))) == q.rejected_colour_edits(spark, sf001).count()


def test_mapping_review_requires_columns(spark, scratch_dir):
    # Mapping file made up for the test.
    path = os.path.join(scratch_dir, "map.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Product_Colour,GENERIC_COLOUR,note\n Navy ,Blue,first wins\nNAVY,black,dup\nN/A,Multi,x\nteal,,blank\n,red,blank key\n")
    m = read_mapping(spark, path)
    from feedwright.operators.mapping import normalise_mapping

    got = {r.product_colour: r.generic_colour for r in normalise_mapping(m, group_cols=()).collect()}
    assert got == {"navy": "blue", "n/a": "multi"}
    bad = os.path.join(scratch_dir, "bad.csv")
    with open(bad, "w", encoding="utf-8") as f:
        f.write("product_colour,colour\nx,y\n")
    with pytest.raises(ValueError):
        read_mapping(spark, bad)


def test_one_column_export_keeps_blank_rows(spark, scratch_dir):
    df = spark.createDataFrame([("a",), ("",), (None,)], "c string")
    out = os.path.join(scratch_dir, "one")
    write_csv(df, out)
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == 3


def test_ingest_rerun_loads_no_feed_twice(spark, sf001, scratch_dir):
    lines = load_table(spark, sf001, "feed_lines")
    out = os.path.join(scratch_dir, "landed")
    feeds = sorted(r.feed_id for r in lines.select("feed_id").distinct().collect())
    jobs.ingest_feed_files(spark, lines.where(F.col("feed_id").isin(feeds[:2])), out)
    jobs.ingest_feed_files(spark, lines, out)
    jobs.ingest_feed_files(spark, lines, out)
    want = as_multiset(q.feed_ingest(spark, sf001).collect())
    assert as_multiset(jobs.landed_cells(spark, out).collect()) == want
    assert jobs.quarantined_lines(spark, out).count() == q.parsed_feed_files(spark, sf001).dropped.count()


def test_catalogue_upsert_newest_wins_in_any_order(spark, sf001, scratch_dir):
    offers = load_table(spark, sf001, "offers")
    uploads = load_table(spark, sf001, "feed_uploads")
    feeds = [r.feed_id for r in uploads.orderBy(F.desc("uploaded_at")).select("feed_id").collect()]
    path = os.path.join(scratch_dir, "catalogue")
    # Newest uploads first, the older ones arrive late.
    jobs.upsert_catalogue(spark, offers.where(F.col("feed_id").isin(feeds[:10])), uploads, path)
    jobs.upsert_catalogue(spark, offers.where(~F.col("feed_id").isin(feeds[:10])), uploads, path)
    v = jobs.upsert_catalogue(spark, offers, uploads, path)  # a rerun changes nothing
    assert v == 2
    got = jobs.current_catalogue(spark, path)
    want = cat.offer_catalogue(offers, uploads)
    assert as_multiset(got.collect()) == as_multiset(want.select(*got.columns).collect())


def test_small_upsert_leaves_other_parts_alone(spark, sf001, scratch_dir):
    offers, uploads = load_table(spark, sf001, "offers"), load_table(spark, sf001, "feed_uploads")
    path = os.path.join(scratch_dir, "catalogue")
    jobs.upsert_catalogue(spark, offers, uploads, path, n_parts=8)
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/rows/*/part=*/*.parquet")}
    before = set(jobs.current_catalogue(spark, path).inputFiles())
    one = offers.orderBy("merchant_id").limit(1).select("merchant_id").collect()[0].merchant_id
    assert jobs.upsert_catalogue(spark, offers.where(F.col("merchant_id") == one), uploads, path) == 1
    assert {f: os.stat(f).st_mtime_ns for f in files} == files
    after = set(jobs.current_catalogue(spark, path).inputFiles())
    assert len({f.rsplit("/", 1)[0] for f in before - after}) == 1 and before & after
    want = cat.offer_catalogue(offers, uploads)
    assert as_multiset(jobs.current_catalogue(spark, path).select(*want.columns).collect()) == as_multiset(want.collect())


def test_upsert_without_offers(spark, sf001, scratch_dir):
    offers, uploads = load_table(spark, sf001, "offers"), load_table(spark, sf001, "feed_uploads")
    path = os.path.join(scratch_dir, "catalogue")
    assert jobs.upsert_catalogue(spark, offers.limit(0), uploads, path) == 0
    assert jobs.current_catalogue(spark, path) is None


def test_mapping_review_writes_coverage_and_unmapped(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "review")
    res = jobs.review_colour_mappings(spark, sf001, out)
    cov = _read_csv_folder(os.path.join(out, "coverage"))
    assert len(cov) == res["coverage"].count() == q.feed_shape(spark, sf001).count()
    n_unmapped = sum(len(_read_csv_folder(d)) for d in glob.glob(os.path.join(out, "unmapped", "feed_id=*")))
    assert n_unmapped == q.colour_mapping_review(spark, sf001).count()
    first = sorted(glob.glob(os.path.join(out, "unmapped", "feed_id=*")))[0]
    counts = [int(r[1]) for r in _read_csv_folder(first)]
    assert counts == sorted(counts, reverse=True)  # most frequent first


def test_mapped_feed_export_keeps_row_count(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "mapped")
    rows = jobs.export_mapped_feeds(spark, sf001, out)
    written = sum(len(_read_csv_folder(d)) for d in glob.glob(os.path.join(out, "feed_id=*")))
    assert written == rows.count() == q.feed_trim_filter_export(spark, sf001).count()


def test_mapped_feed_export_plans_by_the_size_of_the_mapping(spark, sf001):
    rows = jobs.export_mapped_feeds(spark, sf001)
    assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    assert as_multiset(rows.collect()) == as_multiset(q.mapped_feed_export(spark, sf001).collect())


def test_mapped_feed_export_of_null_and_repeated_rows(spark, scratch_dir):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))

    colours = [(1, 1, " Navy"), (1, 1, " Navy"), (2, 1, "teal"), (3, 1, None), (4, None, "navy"), (5, 2, "navy"), (6, 9, "navy")]
    offers = spark.createDataFrame(colours, "line_no long, merchant_id long, color string").withColumn("feed_id", F.lit(7))
    blank = {c: F.lit(None).cast("string") for c in FEED_COLUMNS if c != "color"}
    offers.withColumns(blank).write.parquet(os.path.join(scratch_dir, "offers.parquet"))
    table("merchants", [(1, 5), (2, None)], "merchant_id long, mapping_id long")
    table("colour_mappings", [(5, 1, "navy", "blue"), (5, 2, None, "red"), (None, 3, "navy", "red")],
          "mapping_id long, line_no long, product_colour string, generic_colour string")
    table("colour_edits", [(1, 5, "TEAL", "Blue"), (2, 5, "teal", "blue"), (3, None, None, None)],
          "edit_id long, mapping_id long, product_colour string, generic_colour string")
    table("feed_filters", [(2, "color", "navy"), (None, None, None)], "merchant_id long, column_name string, value string")
    rows = jobs.export_mapped_feeds(spark, scratch_dir, os.path.join(scratch_dir, "mapped"))
    assert sorted((r.line_no, r.color, r.generic_colour) for r in rows.collect()) == [
        (1, " Navy", "blue"), (1, " Navy", "blue"), (2, "teal", "blue"), (3, "", None), (4, "navy", None), (5, "navy", None), (6, "navy", None),
    ]
