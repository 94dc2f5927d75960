"""Jobs that write their results: exports, reviews, mapping updates, ingestion.

Each job reads a feed store, computes its reports with the operators and
writes them under an output folder it is given.  Jobs never write into the
store they read; the mapping update refuses an output inside it.

Restart safety:

* ``ingest_feed_files`` writes each run's cells and quarantined lines under a
  new load id and records the load in ``commits`` last.  Readers see only
  committed loads, and a rerun skips feeds of committed loads, so a run
  stopped half-way is simply redone and no feed is loaded twice.
* ``upsert_catalogue`` writes the parts of the catalogue that change to a new
  folder and commits them last; the merge is an associative "newest upload
  wins", so a rerun or a late old upload gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from feedwright.operators import catalogue as cat
from feedwright.operators import mapping as mp
from feedwright.operators import uploads as up
from feedwright.operators.completion import preferred_spellings, standardise_rows, unmatched_supplements
from feedwright.plans import queries as q
from feedwright.sources import feedfiles as ff
from feedwright.sources.csvfiles import write_csv_files
from feedwright.sources.files import require_mapping_columns, write_csv
from feedwright.session import materialise, run_folder
from feedwright.sources.tables import FEED_COLUMNS, load_table, table_path

SUMMARY_HEADERS = {"colour": "Colour", "product_count": "Product Count", "pct_products": "% of Products"}
UNMAPPED_HEADERS = {"unmapped_colour": "Unmapped Colour", "product_count": "Product Count"}


def _inside(path: str, root: str) -> bool:
    p, r = path.rstrip("/") + "/", root.rstrip("/") + "/"
    return p.startswith(r)


def _exported(spark: SparkSession, out: str | None, name: str) -> str:
    """The folder to write to: the given one or a new one on shared storage."""
    return out or run_folder(spark, name)


def _write_feeds(spark: SparkSession, root: str, rows: DataFrame, place: Column, columns: dict[str, str], path: str) -> None:
    """Write one CSV file for every feed in offers: the rows' columns under their display names, in order of place."""
    feeds = load_table(spark, root, "offers").select("feed_id").distinct()
    write_csv_files(
        rows.select("feed_id", place.alias("place"), F.array(*[F.col(c).cast("string") for c in columns]).alias("cells")),
        feeds.select("feed_id", F.array(*map(F.lit, columns.values())).alias("cells")),
        path,
        "feed_id",
    )


def export_trimmed_feeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every feed's recommended columns, after saved filters, as CSV.

    One file per feed (in ``feed_id=<id>``), only a header where no row passes;
    rows in line order, cells untrimmed, blanks as empty fields.  Returns the
    exported rows.
    """
    rows = q.feed_trim_filter_export(spark, root)
    columns = {c: c for c in rows.columns if c not in ("feed_id", "line_no")}
    _write_feeds(spark, root, rows, F.col("line_no"), columns, _exported(spark, out, "trimmed-feeds"))
    return rows


def export_colour_summaries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every filtered feed's colour summary as CSV with display headers, most frequent first.

    The non-blank row count is reported in the returned DataFrame but not
    exported.
    """
    summary = q.colour_summary_export(spark, root)
    place = F.struct((-F.col("product_count")).alias("rank"), "colour")
    _write_feeds(spark, root, summary, place, SUMMARY_HEADERS, _exported(spark, out, "colour-summaries"))
    return summary


def export_uploaded_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Trim, filter and export every complete uploaded feed file; report those that give nothing.

    Writes ``out/files/file_id=<id>`` with one CSV file each, in record order, and
    ``out/unreadable`` with file_id, file_name and problem.  Returns the exported cells.
    """
    opened = up.opened_feed_files(load_table(spark, root, "feed_files"))
    trimmed = up.trimmed_files(opened, load_table(spark, root, "feed_filters"))
    target = _exported(spark, out, "uploaded-files")
    write_csv_files(
        trimmed.select("file_id", F.col("record_no").alias("place"), "cells"),
        opened.where(F.col("problem").isNull()).select("file_id", F.col("kept.column_name").alias("cells")),
        f"{target}/files",
        "file_id",
    )
    unreadable = opened.where(F.col("problem").isNotNull()).select("file_id", "file_name", "problem")
    write_csv(unreadable, f"{target}/unreadable", order_by=["file_id"])
    return up.file_cells(trimmed)


def ingest_mapping_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land every usable colour mapping file as a clean mapping; report the others with the reason.

    Writes ``out/rejected`` (file_id, file_name, reason) and the table
    ``out/mappings``, which it returns.
    """
    opened = up.opened_mapping_files(load_table(spark, root, "mapping_files"))
    target = _exported(spark, out, "mapping-files")
    rejected = opened.where(F.col("reason").isNotNull()).select("file_id", "file_name", "reason")
    write_csv(rejected, f"{target}/rejected", order_by=["file_id"])
    up.landed_mappings(opened).write.parquet(f"{target}/mappings")
    return spark.read.parquet(f"{target}/mappings")


def review_colour_mappings(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Match filtered feeds to their mappings; write coverage and the unmapped list.

    The mapping table must have product_colour and generic_colour in some
    letter case.  Writes ``out/coverage`` (in order of feeds) and ``out/unmapped`` (a
    folder per feed, most frequent first).
    """
    raw = load_table(spark, root, "colour_mappings")
    checked = require_mapping_columns(raw)
    mapping = mp.normalise_mapping(raw.select("mapping_id", "line_no", *checked.columns))
    rows = q.trimmed_filtered_feed(spark, root)
    merchants = load_table(spark, root, "merchants")
    coverage = mp.mapping_coverage(rows, merchants, mapping)
    unmapped = mp.unmapped_colours(rows, merchants, mapping)
    write_csv(coverage, f"{out}/coverage", order_by=["feed_id"])
    write_csv(
        unmapped.withColumn("_rank", -F.col("product_count")),
        f"{out}/unmapped",
        headers=UNMAPPED_HEADERS,
        partition_by=["feed_id"],
        order_by=["_rank", "unmapped_colour"],
    )
    return {"coverage": coverage, "unmapped": unmapped}


def update_colour_mappings(spark: SparkSession, root: str, out: str) -> dict[str, DataFrame]:
    """Validate reviewer edits, upsert the valid ones, write updated mappings.

    Writes ``out/rejected`` (edit_id, mapping_id, reason), ``out/mappings``
    (one folder per mapping_id, sorted by key) and ``out/coverage`` (per-feed
    coverage before and after).  The output may not lie inside the store, so
    the input mapping is never overwritten.
    """
    if _inside(out, root) or _inside(out, table_path(root, "colour_mappings")):
        raise ValueError("the updated mapping must be written outside the input store")
    reviewed = q.reviewed_edits(spark, root)
    mapping = q.cleaned_mapping(spark, root)
    updated = mp.updated_mapping(mapping, mp.clean_colour_edits(reviewed))
    coverage = mp.coverage_before_after(
        load_table(spark, root, "offers"), load_table(spark, root, "merchants"), mapping, updated
    )
    write_csv(mp.rejected_colour_edits(reviewed), f"{out}/rejected", order_by=["edit_id"])
    write_csv(updated, f"{out}/mappings", partition_by=["mapping_id"], order_by=["product_colour"])
    write_csv(coverage, f"{out}/coverage", order_by=["feed_id"])
    return {"rejected": mp.rejected_colour_edits(reviewed), "mappings": updated, "coverage": coverage}


def colour_mapping_review(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write coverage and the colours to review, and return the latter: feed_id, unmapped_colour, product_count."""
    return review_colour_mappings(spark, root, _exported(spark, out, "mapping-review"))["unmapped"]


def colour_mapping_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write rejected edits, updated mappings and coverage, and return the updated mappings."""
    return update_colour_mappings(spark, root, _exported(spark, out, "mapping-update"))["mappings"]


def export_mapped_feeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every filtered feed with its generic colour from the updated mapping, one CSV file per feed."""
    # Spark takes the joins behind the updated mapping for a huge table and would
    # shuffle all offers to meet it.  Stored, it has a size to plan by.
    stored = run_folder(spark, "updated-mappings")
    q.updated_mappings(spark, root).write.parquet(stored)
    rows = q.mapped_feed_export(spark, root, spark.read.parquet(stored))
    columns = {c: c for c in rows.columns if c not in ("feed_id", "line_no")}
    _write_feeds(spark, root, rows, F.col("line_no"), columns, _exported(spark, out, "mapped-feeds"))
    return rows


def complete_feeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the completed feeds to ``out/offers`` and supplement rows without an offer to ``out/unmatched``; return the former."""
    target = _exported(spark, out, "completed-feeds")
    unmatched = unmatched_supplements(load_table(spark, root, "offers"), load_table(spark, root, "feed_supplements"))
    write_csv(unmatched, f"{target}/unmatched", order_by=["feed_id", "line_no"])
    q.complete_feeds(spark, root).write.parquet(f"{target}/offers")
    return spark.read.parquet(f"{target}/offers")


def standardise_vocabularies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the standardised feeds to ``out/offers`` and every replaced spelling to ``out/replaced``; return the former."""
    target = _exported(spark, out, "standardised-feeds")
    offers = load_table(spark, root, "offers").select(*q.OFFER_ID_COLUMNS, *FEED_COLUMNS)
    spellings = materialise(preferred_spellings(offers))
    replaced = spellings.where("value <> preferred")
    write_csv(replaced.select("column_name", "value", "preferred", "n_rows"), f"{target}/replaced", order_by=["column_name", "value"])
    standardise_rows(offers, spellings).write.parquet(f"{target}/offers")
    return spark.read.parquet(f"{target}/offers")


# ---------------------------------------------------------------- ingestion


def _committed(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.schema("load_id string, n_feeds long").parquet(f"{out}/commits")
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], "load_id string, n_feeds long")
        raise


def landed_cells(spark: SparkSession, out: str) -> DataFrame:
    """Cells of committed loads: feed_id, line_no, column_name, value."""
    cells = spark.read.parquet(f"{out}/cells")
    return cells.join(_committed(spark, out), "load_id", "left_semi").select(
        "feed_id", "line_no", "column_name", "value"
    )


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """Over-long lines of committed loads: feed_id, line_no, line, n_fields, n_header."""
    dropped = spark.read.parquet(f"{out}/dropped")
    return dropped.join(_committed(spark, out), "load_id", "left_semi").drop("load_id")


def ingest_feed_files(spark: SparkSession, feed_lines: DataFrame, out: str) -> str:
    """Parse raw feed files into ``out/cells``; quarantine over-long lines in ``out/dropped``.

    Feeds of earlier committed loads are skipped.  Returns the new load id.
    """
    load_id = uuid.uuid4().hex
    done = None
    try:
        done = spark.read.parquet(f"{out}/loaded").join(_committed(spark, out), "load_id", "left_semi")
    except Exception as e:
        if not ("PATH_NOT_FOUND" in str(e) or "does not exist" in str(e)):
            raise
    todo = feed_lines if done is None else feed_lines.join(done.select("feed_id"), "feed_id", "left_anti")
    parsed = ff.parse_feed_lines(todo)
    tag = F.lit(load_id).alias("load_id")
    parsed.cells.select("*", tag).write.mode("append").partitionBy("load_id").parquet(f"{out}/cells")
    parsed.dropped.select("*", tag).write.mode("append").partitionBy("load_id").parquet(f"{out}/dropped")
    loaded = parsed.headers.select("feed_id", tag)
    loaded.write.mode("append").partitionBy("load_id").parquet(f"{out}/loaded")
    n = spark.read.parquet(f"{out}/loaded").where(F.col("load_id") == load_id).count()
    spark.createDataFrame([(load_id, n)], "load_id string, n_feeds long").write.mode("append").parquet(
        f"{out}/commits"
    )
    return load_id


def feed_ingest(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land all raw feed files, quarantine over-long lines, and return the landed cells."""
    target = _exported(spark, out, "feed-ingest")
    ingest_feed_files(spark, load_table(spark, root, "feed_lines"), target)
    return landed_cells(spark, target)


# ---------------------------------------------------------------- catalogue


# Parts of a new catalogue; an upsert rewrites those with merchants it touches.
CATALOGUE_PARTS = 256
COMMITS = "version long, part int, n_parts int, load_id string"


def _catalogue_parts(spark: SparkSession, catalogue: str) -> list[Row]:
    """The newest committed version, load and size of every part that has rows."""
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{catalogue}/commits")
        return commits.groupBy("part").agg(F.max(F.struct("version", "n_parts", "load_id")).alias("last")).select("part", "last.*").collect()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return []
        raise


def _read_parts(spark: SparkSession, catalogue: str, parts: list[Row]) -> DataFrame:
    return spark.read.parquet(*[f"{catalogue}/rows/load_id={p.load_id}/part={p.part}" for p in parts])


def current_catalogue(spark: SparkSession, catalogue: str) -> DataFrame | None:
    """The committed catalogue, or None before the first upsert."""
    parts = _catalogue_parts(spark, catalogue)
    return _read_parts(spark, catalogue, parts) if parts else None


def upsert_catalogue(
    spark: SparkSession, offers: DataFrame, uploads: DataFrame, catalogue: str, n_parts: int = CATALOGUE_PARTS
) -> int:
    """Merge uploads into the catalogue as a new version; returns the version number.

    Merchants are dealt over n_parts parts (fixed by the first upsert).  Only
    parts with merchants of these uploads are read, merged and written anew; the
    commit, written last, names the new files of those parts.
    """
    committed = _catalogue_parts(spark, catalogue)
    n_parts = committed[0].n_parts if committed else n_parts
    part = F.pmod(F.xxhash64("merchant_id"), F.lit(n_parts)).cast("int")
    candidates = cat.catalogue_candidates(offers, uploads)
    touched = {r.part for r in candidates.select(part.alias("part")).distinct().collect()}
    old = [p for p in committed if p.part in touched]
    if old:
        candidates = _read_parts(spark, catalogue, old).unionByName(candidates)
    version = max((p.version for p in committed), default=-1) + 1
    load_id = uuid.uuid4().hex
    merged = cat.reduce_catalogue(candidates).withColumn("part", part)
    merged.write.partitionBy("part").parquet(f"{catalogue}/rows/load_id={load_id}")
    rows = [(version, p, n_parts, load_id) for p in sorted(touched)]
    spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{catalogue}/commits")
    return version


def offer_catalogue_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge every upload of the store into a catalogue table, and return the catalogue."""
    target = _exported(spark, out, "catalogue")
    upsert_catalogue(spark, load_table(spark, root, "offers"), load_table(spark, root, "feed_uploads"), target)
    found = current_catalogue(spark, target)
    return found if found is not None else q.offer_catalogue_upsert(spark, root)
