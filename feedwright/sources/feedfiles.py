"""Parsing raw tab-separated feed files held as lines.

``feed_lines`` holds every uploaded file as ``feed_id, line_no, line``.  Each
file carries its own header on line 1, so the files do not share a schema;
parsed cells are therefore kept in long form (``feed_id, line_no,
column_name, value``), and every report over raw files works on that form.

Rules, per file:

* one trailing carriage return is removed from every line, and a leading
  byte-order mark from the header;
* fields are split at tabs.  A field starting with ``"`` is quoted: it runs to
  the next lone ``"``, ``""`` inside stands for ``"`` and tabs inside are data.
  Any other ``"`` is literal;
* header names: a blank name at 0-based position i becomes ``Unnamed: i``; a
  name equal to an earlier one gets ``.1``, ``.2``, ... in order;
* data lines: an empty line is skipped, a line with more fields than the
  header is dropped, missing trailing fields are ``""``, and a line of only
  tabs is a row of ``""``.  Values are kept exactly as sent.

Everything is a built-in Spark expression (regular expressions and array
functions), evaluated per line in parallel.  Lines meet their header through
a join on ``feed_id`` against the header table, one row per file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.functions.text import name_norm, name_norm_col
from feedwright.sources.tables import COLOUR_CANDIDATES, RECOMMENDED_FIELDS

# One field after a tab: a quoted field ("...", "" for a quote, then anything
# up to the next tab), or an unquoted run of non-tabs.  Possessive quantifiers
# keep the match linear.  A tab is put in front of every line so each match
# consumes at least one character.
FIELD_PATTERN = r'\t("(?:[^"]++|"")*+(?:"[^\t]*+)?|[^\t]*+)'
QUOTED_BODY = r'^"((?:[^"]++|"")*+)'
QUOTED_TAIL = r'(?s)^"(?:[^"]++|"")*+"(.*)$'

LINE_KINDS = ("empty", "long", "short", "full")



def strip_line_end(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, "\\A\ufeff", "")


def _unquote(field: Column) -> Column:
    body = F.replace(F.regexp_extract(field, QUOTED_BODY, 1), F.lit('""'), F.lit('"'))
    tail = F.regexp_extract(field, QUOTED_TAIL, 1)
    return F.when(field.startswith('"'), F.concat(body, tail)).otherwise(field)


def split_fields(line: Column, separator: str = "\t") -> Column:
    """The line's fields as an array of strings, quotes resolved."""
    pattern = FIELD_PATTERN.replace(r"\t", separator)
    raw = F.regexp_extract_all(F.concat(F.lit(separator), line), F.lit(pattern), 1)
    return F.transform(raw, _unquote)


def unique_names(fields: Column, ignore_case: bool = False) -> Column:
    """Column names from an array of header fields in order.

    A blank field at 0-based position i becomes ``Unnamed: i``.  A name equal
    to an earlier one gets the first of ``.1``, ``.2``, ... that no earlier name
    has, so all names differ; with ``ignore_case`` they also differ in lower case.
    """
    key = F.lower if ignore_case else (lambda name: name)

    def add(names: Column, field: Column) -> Column:
        place = F.size(names)
        name = F.when(field == "", F.concat(F.lit("Unnamed: "), place.cast("string"))).otherwise(field)
        taken = F.transform(names, key)
        numbered = F.transform(
            F.sequence(F.lit(1), place + 1), lambda k: F.concat(name, F.lit("."), k.cast("string"))
        )
        free = F.filter(numbered, lambda n: ~F.array_contains(taken, key(n)))
        return F.concat(names, F.array(F.when(F.array_contains(taken, key(name)), free[0]).otherwise(name)))

    return F.aggregate(fields, F.array().cast("array<string>"), add)


@dataclass(frozen=True)
class ParsedFeeds:
    """The parts of parsed feed files, all lazily defined DataFrames.

    headers:        feed_id, names (array), n_header (int)
    header_columns: feed_id, position (int, 0-based), column_name
    lines:          feed_id, line_no, kind (empty / long / short / full), n_fields
    rows:           feed_id, line_no, names, cells (padded to the header)
    cells:          feed_id, line_no, column_name, value
    dropped:        feed_id, line_no, line, n_fields, n_header (over-long lines)
    """

    headers: DataFrame
    header_columns: DataFrame
    lines: DataFrame
    rows: DataFrame
    cells: DataFrame
    dropped: DataFrame


def parse_headers(feed_lines: DataFrame) -> DataFrame:
    """One row per file with a line 1: feed_id, names, n_header."""
    first = feed_lines.where(F.col("line_no") == 1).select(
        "feed_id", split_fields(strip_bom(strip_line_end(F.col("line")))).alias("_f")
    )
    return first.select("feed_id", unique_names(F.col("_f")).alias("names"), F.size("_f").alias("n_header"))


def parse_feed_lines(feed_lines: DataFrame) -> ParsedFeeds:
    """Parse every file of ``feed_lines`` under its own header."""
    return parse_data_lines(feed_lines.where(F.col("line_no") > 1), parse_headers(feed_lines))


def parse_data_lines(data_lines: DataFrame, headers: DataFrame) -> ParsedFeeds:
    """Parse data lines (``feed_id, line_no, line`` with line_no > 1) under known headers.

    Lines whose file has no header in ``headers`` produce nothing here; see
    ``lines_without_header``.
    """
    header_columns = headers.select(
        "feed_id", F.posexplode("names").alias("position", "column_name")
    ).withColumn("position", F.col("position").cast("int"))

    data = data_lines.select("feed_id", "line_no", strip_line_end(F.col("line")).alias("text"))
    with_fields = data.withColumn(
        "fields", F.when(F.col("text") == "", F.array().cast("array<string>")).otherwise(split_fields(F.col("text")))
    ).withColumn("n_fields", F.size("fields"))
    joined = with_fields.join(headers, "feed_id")
    kind = (
        F.when(F.col("text") == "", "empty")
        .when(F.col("n_fields") > F.col("n_header"), "long")
        .when(F.col("n_fields") < F.col("n_header"), "short")
        .otherwise("full")
    )
    classified = joined.withColumn("kind", kind)
    lines = classified.select("feed_id", "line_no", "kind", "n_fields")
    kept = classified.where(F.col("kind").isin("short", "full"))
    rows = kept.select(
        "feed_id",
        "line_no",
        "names",
        F.concat(
            "fields", F.array_repeat(F.lit(""), F.col("n_header") - F.col("n_fields"))
        ).alias("cells"),
    )
    cells = rows.select(
        "feed_id",
        "line_no",
        F.inline(
            F.transform(
                "cells",
                lambda v, i: F.struct(
                    F.element_at("names", i + 1).alias("column_name"), v.alias("value")
                ),
            )
        ),
    )
    dropped = classified.where(F.col("kind") == "long").select(
        "feed_id", "line_no", F.col("text").alias("line"), "n_fields", "n_header"
    )
    return ParsedFeeds(headers, header_columns, lines, rows, cells, dropped)


def lines_without_header(data_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Data lines whose file has no header yet (they wait for it)."""
    return data_lines.join(headers.select("feed_id"), "feed_id", "left_anti")


def line_report(parsed: ParsedFeeds) -> DataFrame:
    """Per file with a header: header_fields, data_lines, kept_rows, short, long, empty lines."""
    counts = parsed.lines.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("kind") == "empty", 1)).alias("empty_lines"),
        F.count(F.when(F.col("kind") == "long", 1)).alias("long_lines"),
        F.count(F.when(F.col("kind") == "short", 1)).alias("short_lines"),
    )
    zero = F.lit(0).cast("long")
    return (
        parsed.headers.select("feed_id", F.col("n_header").cast("int").alias("header_fields"))
        .join(counts, "feed_id", "left")
        .select(
            "feed_id",
            "header_fields",
            F.coalesce("data_lines", zero).alias("data_lines"),
            F.coalesce(F.col("data_lines") - F.col("empty_lines") - F.col("long_lines"), zero).alias("kept_rows"),
            F.coalesce("short_lines", zero).alias("short_lines"),
            F.coalesce("long_lines", zero).alias("long_lines"),
            F.coalesce("empty_lines", zero).alias("empty_lines"),
        )
    )


def recommended_field_table(spark) -> DataFrame:
    """The recommended fields with their normal forms: field, field_norm, field_order."""
    return spark.createDataFrame(
        [(f, name_norm(f), i) for i, f in enumerate(RECOMMENDED_FIELDS)],
        "field string, field_norm string, field_order int",
    )


def chosen_recommended(parsed: ParsedFeeds) -> DataFrame:
    """Per file and recommended field, the last header name matching it.

    Returns ``feed_id, field, field_order, position, column_name``.
    """
    spark = parsed.headers.sparkSession
    fields = F.broadcast(recommended_field_table(spark))
    cols = parsed.header_columns.withColumn("field_norm", name_norm_col("column_name"))
    matched = cols.join(fields, "field_norm")
    return matched.groupBy("feed_id", "field", "field_order").agg(
        F.max(F.struct("position", "column_name")).alias("_m")
    ).select("feed_id", "field", "field_order", F.col("_m.position").alias("position"),
             F.col("_m.column_name").alias("column_name"))


def colour_columns(parsed: ParsedFeeds) -> DataFrame:
    """Files whose header has a colour column: feed_id, colour_column (first candidate found)."""
    pick = F.coalesce(
        *[F.when(F.array_contains("names", c), F.lit(c)) for c in COLOUR_CANDIDATES]
    )
    return (
        parsed.headers.select("feed_id", pick.alias("colour_column"))
        .where(F.col("colour_column").isNotNull())
    )


def colour_cells(parsed: ParsedFeeds) -> DataFrame:
    """feed_id, line_no, colour_column, value: the colour cell of every kept row."""
    cc = colour_columns(parsed)
    return parsed.cells.join(
        cc, (parsed.cells["feed_id"] == cc["feed_id"]) & (parsed.cells["column_name"] == cc["colour_column"])
    ).select(parsed.cells["feed_id"], "line_no", "colour_column", "value")
