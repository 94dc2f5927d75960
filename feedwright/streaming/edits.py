"""Colour-mapping coverage kept current while reviewers edit.

An edit changes coverage by the offers that have its colour.  So the offers are
counted once, per mapping, feed and colour; after that every batch of edits adds
differences to these counts and no offer is read again.

Everything lies in one output folder: ``colours`` (the counts), ``edits`` (edits
that won, with the rows they gained) and ``gains`` (rows gained per feed).  The last
two have a folder for each batch.  A batch replayed after a stop writes its own
folder anew, so no edit counts twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from feedwright.functions.text import colour_key, pct
from feedwright.operators import mapping as mp

EDITS = "mapping_id long, edit_id long, product_colour string, generic_colour string, gained_rows long, batch long"
GAINS = "feed_id long, gained_rows long, batch long"


def count_colours(offers: DataFrame, merchants: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rows per mapping, feed and colour key, and whether the mapping has the key."""
    known = mapping.select("mapping_id", F.col("product_colour").alias("colour"), F.lit(True).alias("mapped"))
    return (
        offers.join(mp.merchant_mappings(merchants).where("mapping_id is not null"), "merchant_id")
        .groupBy("mapping_id", "feed_id", colour_key("color").alias("colour")).agg(F.count("*").alias("n"))
        .join(known, ["mapping_id", "colour"], "left")
        .withColumn("mapped", F.coalesce("mapped", F.lit(False)))
    )


def _batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def edit_stream(
    edits: DataFrame, offers: DataFrame, merchants: DataFrame, mapping: DataFrame, out: str, checkpoint: str
) -> StreamingQuery:
    """Follow a stream of edits that arrive in the order of edit_id, until all present are processed.

    The colours are counted on the first start only; a restart on the same
    folders goes on from there.
    """
    spark = edits.sparkSession
    try:
        spark.read.parquet(f"{out}/colours")
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        count_colours(offers, merchants, mapping).write.mode("append").parquet(f"{out}/colours")
    colours = spark.read.parquet(f"{out}/colours")
    unmapped = colours.where("not mapped and colour <> ''")
    open_keys = unmapped.select("mapping_id", F.col("colour").alias("colour_key")).distinct()

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        earlier = _batches(session, f"{out}/edits", EDITS).where(F.col("batch") < batch_id)
        won = mp.clean_colour_edits(mp.review_edits(batch, mapping, open_keys)).join(
            earlier, ["mapping_id", "product_colour"], "left_anti"
        )
        gained = won.join(unmapped.withColumnRenamed("colour", "product_colour"), ["mapping_id", "product_colour"])
        key = ["mapping_id", "edit_id", "product_colour", "generic_colour"]
        gained.groupBy("feed_id").agg(F.sum("n").alias("gained_rows")).write.mode("overwrite").parquet(
            f"{out}/gains/batch={batch_id}"
        )
        gained.groupBy(*key).agg(F.sum("n").alias("gained_rows")).write.mode("overwrite").parquet(f"{out}/edits/batch={batch_id}")

    writer = edits.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    return writer.trigger(availableNow=True).start()


def read_edit_coverage(spark: SparkSession, out: str) -> DataFrame:
    """One row per edit that won: rows it gained, and its mapping's coverage from then on."""
    totals = spark.read.parquet(f"{out}/colours").groupBy("mapping_id").agg(
        F.sum("n").alias("total_rows"), F.coalesce(F.sum(F.when(F.col("mapped"), F.col("n"))), F.lit(0)).alias("before")
    )
    so_far = F.sum("gained_rows").over(Window.partitionBy("mapping_id").orderBy("edit_id"))
    return (
        _batches(spark, f"{out}/edits", EDITS).join(totals, "mapping_id")
        .withColumn("mapped_rows", F.col("before") + so_far)
        .select(
            "mapping_id", "edit_id", "product_colour", "gained_rows", "mapped_rows", "total_rows",
            pct("mapped_rows", "total_rows").alias("pct_mapped"),
        )
    )


def read_feed_coverage(spark: SparkSession, out: str) -> DataFrame:
    """Current coverage of every feed whose merchant has a mapping: feed_id, mapped_rows, total_rows, pct_mapped."""
    counted = spark.read.parquet(f"{out}/colours").select("feed_id", "n", F.when(F.col("mapped"), F.col("n")).otherwise(0).alias("mapped"))
    gains = _batches(spark, f"{out}/gains", GAINS).select("feed_id", F.lit(0).alias("n"), F.col("gained_rows").alias("mapped"))
    return (
        counted.unionByName(gains).groupBy("feed_id")
        .agg(F.sum("mapped").alias("mapped_rows"), F.sum("n").alias("total_rows"))
        .withColumn("pct_mapped", pct("mapped_rows", "total_rows"))
    )
