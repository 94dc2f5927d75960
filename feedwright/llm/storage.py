"""Cutting lineage on the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feedwright.session import checkpoint_root


def materialise(df: DataFrame) -> DataFrame:
    """Compute df once and keep its rows in the shared checkpoint folder.

    Later steps read the stored rows, also after an executor is lost.  Use it
    for narrow intermediate tables that several later steps need.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
