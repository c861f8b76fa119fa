"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.fundscope.store.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins and shuffle sizes at
# runtime (it turns a sort-merge join into a broadcast join only after it has measured
# the small side, and splits skewed partitions), and all timestamps are read as UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "fundscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if spark.conf.get(CHECKPOINT_CONF, None):
        checkpoint_dir(spark)
    return spark


def store_dir(spark: SparkSession) -> str:
    """Root folder of the stored tables (funds, companies, activity, quarantines).

    Taken from ``spark.fundscope.store.dir``; otherwise a ``fundscope`` folder inside the
    session's warehouse directory, which on a cluster is shared storage.
    """
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fundscope"
    return root.rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Iterative jobs cut lineage there and streaming queries keep their progress there.
    When the session names none, a ``_checkpoints`` folder inside the store root is used
    (shared storage as well) and registered with the session.
    """
    current = spark.sparkContext.getCheckpointDir()
    root = (spark.conf.get(CHECKPOINT_CONF, None) or current
            or f"{store_dir(spark)}/_checkpoints")
    if current is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint folder for one run of one job."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
