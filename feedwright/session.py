"""Spark session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the reports are tuned for: adaptive execution (coalesces small
# shuffle partitions, splits skewed join partitions, switches to broadcast at
# run time), UTC timestamps and Arrow transfer for the few pandas-side steps.
# Streaming state stays in the default store; see ROCKSDB_STATE for state
# larger than executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Lookups up to this size, by Spark's own estimate, are broadcast.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Previews keep up to 2000 rows of each feed before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Checkpointed tables are deleted when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Streaming state store for state larger than executor memory (exact distinct
# counts over a large landing stream).  Set it before a query's first start;
# the choice is recorded in the checkpoint.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app: str = "feedwright", **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is missing and Spark runs in local mode, a fresh local
    folder is created and set; on a cluster a missing setting is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="feedwright-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of a job or stream."""
    return f"{checkpoint_root(spark)}/feedwright/{name}/{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Compute df once and keep its rows in the shared checkpoint folder.

    Later steps read the stored rows, in the same partitions, also after an
    executor is lost.  Sessions from ``build_session`` delete them once nothing
    refers to them any more.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
