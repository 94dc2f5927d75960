"""Landed tables and the feed vocabulary.

A feed store is a folder holding one Parquet dataset per table: ``offers``
(feed rows already split into fields), ``feed_lines`` (raw lines of uploaded
files), ``feed_uploads``, ``merchants``, ``colour_mappings``, ``colour_edits``,
``feed_filters``, ``feed_supplements`` (later rows with product numbers and
prices), and ``feed_files`` and ``mapping_files`` (complete files as uploaded, one
text each).  Reading goes through ``spark.read.parquet`` so column
pruning and filter push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Feed columns of the offers table, in feed order.
FEED_COLUMNS: tuple[str, ...] = (
    "id", "title", "description", "link", "image_link", "availability", "price",
    "sale_price", "brand", "gtin", "mpn", "condition", "language", "age_group",
    "product_type", "gender", "color", "google_product_category", "size",
    "item_group_id", "custom_label_0",
)

# Recommended product-feed fields, in their usual order.  Header names are
# matched against them after name normalisation, so "Age_Group" is "age group".
RECOMMENDED_FIELDS: tuple[str, ...] = (
    "title", "availability", "price", "brand", "gtin", "mpn", "condition",
    "language", "age group", "product type", "gender", "color",
    "google product category",
)

# Colour columns the colour reports look for, in order of preference; matched
# exactly and case-sensitively.
COLOUR_CANDIDATES: tuple[str, ...] = ("generic_colour", "product_colour", "color", "colour")

TABLES: tuple[str, ...] = (
    "offers", "feed_lines", "feed_uploads", "merchants", "colour_mappings",
    "colour_edits", "feed_filters", "feed_supplements", "feed_files", "mapping_files",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from a feed store folder."""
    return spark.read.parquet(table_path(root, name))


def load_tables(spark: SparkSession, root: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(load_table(spark, root, n) for n in names)
