"""Carrying the columns of a table through functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most `rows` rows, to bound what a task holds of long texts."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def packed(columns: list[str]) -> Column:
    """The columns as one struct, so that names cannot clash with those a function adds."""
    return F.struct(F.lit(True).alias("row"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])


def unpacked(columns: list[str], struct: str = "row") -> list[Column]:
    """The columns that `packed` put into a struct."""
    return [F.col(struct)[f"c{i}"].alias(c) for i, c in enumerate(columns)]
