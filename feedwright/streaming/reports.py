"""Streaming reports over a feed store, run until the landed data is consumed.

Each function starts its stream(s) on the store's landing data with an
``availableNow`` trigger in a new run folder under the shared checkpoint
root, waits until everything present has been processed, and returns the
result table.  Restarting a stream on the same checkpoint and output folders
continues from where it stopped; see ``feedwright.streaming.offers`` and
``feedwright.streaming.ingest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedwright.plans.queries import cleaned_mapping, recommended_offer_columns
from feedwright.session import run_folder
from feedwright.sources.tables import FEED_COLUMNS, load_table, table_path
from feedwright.streaming import edits, ingest
from feedwright.streaming import offers as so


# Landed files that one micro-batch reads at most, so a backlog does not come as a single batch.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream a landed table: its folder of files, or the single file of that name."""
    path = table_path(root, name)
    static = spark.read.parquet(path)
    files = static.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return so.file_stream(spark, root, static.schema, f"{name}.parquet", max_files_per_trigger)
    return so.file_stream(spark, path, static.schema, None, max_files_per_trigger)


def _run(spark: SparkSession, name: str) -> tuple[str, str]:
    run = run_folder(spark, name)
    return f"{run}/out", f"{run}/checkpoint"


def colour_coverage_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per-feed mapping coverage, kept current as offers arrive."""
    out, ck = _run(spark, "colour_coverage_stream")
    offers = table_stream(spark, root, "offers")
    so.await_all(so.coverage_stream(offers, load_table(spark, root, "merchants"), cleaned_mapping(spark, root), out, ck))
    return so.read_coverage(spark, out)


def unmapped_colours_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per mapping, running counts of the colour keys it lacks."""
    out, ck = _run(spark, "unmapped_colours_stream")
    offers = table_stream(spark, root, "offers")
    so.await_all(
        so.unmapped_by_mapping_stream(offers, load_table(spark, root, "merchants"), cleaned_mapping(spark, root), out, ck)
    )
    return so.read_unmapped_by_mapping(spark, out)


def profile_columns_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every feed's column profile, kept current as rows arrive."""
    out, ck = _run(spark, "profile_columns_stream")
    offers = table_stream(spark, root, "offers")
    so.await_all(so.profile_stream(offers, FEED_COLUMNS, recommended_offer_columns(), out, ck))
    return so.read_profile(spark, out)


def colour_summary_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every feed's colour summary, kept current as rows arrive."""
    out, ck = _run(spark, "colour_summary_stream")
    so.await_all(so.colour_summary_stream(table_stream(spark, root, "offers"), out, ck))
    return so.read_colour_summary(spark, out)


def feed_arrival_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows and distinct lines received, first and last arrival."""
    out, ck = _run(spark, "feed_arrival_stream")
    so.await_all(so.arrival_stream(table_stream(spark, root, "offers"), out, ck))
    return so.read_arrivals(spark, out)


def edit_coverage_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per winning reviewer edit: rows it gained and its mapping's coverage, kept current as edits arrive."""
    out, ck = _run(spark, "edit_coverage_stream")
    offers, merchants = load_table(spark, root, "offers"), load_table(spark, root, "merchants")
    stream = table_stream(spark, root, "colour_edits")
    edits.edit_stream(stream, offers, merchants, cleaned_mapping(spark, root), out, ck).awaitTermination()
    return edits.read_edit_coverage(spark, out)


def feed_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Raw feed lines landed continuously as long-form cells."""
    out, ck = _run(spark, "feed_ingest_stream")
    lines = table_stream(spark, root, "feed_lines")
    ingest.ingest_stream(lines, out, ck).awaitTermination()
    return ingest.read_cells(spark, out)
