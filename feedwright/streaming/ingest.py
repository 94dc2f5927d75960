"""Continuous ingestion of raw feed lines.

Lines of uploaded files land in any order and any batch split; a file's data
lines may arrive before its header.  Each micro-batch (``foreachBatch``):

1. parses the batch's header lines and appends them to ``headers``;
2. parses the batch's data lines together with the lines still waiting from
   earlier batches, against every header seen so far;
3. appends landed cells to ``cells`` and over-long lines to ``dropped``
   (quarantine), and writes the lines still without a header as the new
   ``pending`` snapshot.

Every output is partitioned by batch id and written with dynamic partition
overwrite, and a batch reads only partitions of earlier batches.  A batch
replayed after a stop therefore rewrites exactly its own partitions: no line
is lost or landed twice.  The checkpoint holds the source progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedwright.sources import feedfiles as ff

HEADER_SCHEMA = "feed_id bigint, names array<string>, n_header int, batch_id bigint"
LINE_SCHEMA = "feed_id bigint, line_no bigint, line string, batch_id bigint"
CELL_SCHEMA = "feed_id bigint, line_no bigint, column_name string, value string, batch_id bigint"
DROPPED_SCHEMA = "feed_id bigint, line_no bigint, line string, n_fields int, n_header int, batch_id bigint"


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read_before(spark: SparkSession, path: str, schema: str, batch_id: int, upto_inclusive: bool = False) -> DataFrame:
    cond = F.col("batch_id") <= batch_id if upto_inclusive else F.col("batch_id") < batch_id
    try:
        return spark.read.schema(schema).parquet(path).where(cond)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def ingest_batch(out: str):
    """The foreachBatch function landing one micro-batch of feed lines under ``out``."""

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.select("feed_id", "line_no", "line").persist()
        try:
            _write_partition(ff.parse_headers(batch), f"{out}/headers", batch_id)
            waiting = _read_before(spark, f"{out}/pending", LINE_SCHEMA, batch_id).where(
                F.col("batch_id") == batch_id - 1
            ).drop("batch_id")
            data = batch.where(F.col("line_no") > 1).unionByName(waiting)
            # Only the headers of files with lines in this batch are needed.
            headers = (
                _read_before(spark, f"{out}/headers", HEADER_SCHEMA, batch_id, upto_inclusive=True)
                .drop("batch_id")
                .join(data.select("feed_id").distinct(), "feed_id", "left_semi")
            )
            parsed = ff.parse_data_lines(data, headers)
            _write_partition(parsed.cells, f"{out}/cells", batch_id)
            _write_partition(parsed.dropped, f"{out}/dropped", batch_id)
            _write_partition(ff.lines_without_header(data, headers), f"{out}/pending", batch_id)
        finally:
            batch.unpersist()

    return land


def ingest_stream(
    lines: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start landing a stream of ``feed_id, line_no, line`` rows under ``out``."""
    writer = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(ingest_batch(out))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_cells(spark: SparkSession, out: str) -> DataFrame:
    """Landed cells: feed_id, line_no, column_name, value."""
    return spark.read.schema(CELL_SCHEMA).parquet(f"{out}/cells").drop("batch_id")


def read_dropped(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined over-long lines."""
    return spark.read.schema(DROPPED_SCHEMA).parquet(f"{out}/dropped")
