"""Session construction and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every sparkfold job relies on: UTC wall clock, ANSI arithmetic so
# that overflow raises instead of wrapping, and adaptive execution for
# runtime coalescing, broadcast conversion and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "sparkfold",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings sparkfold expects."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None when unset.

    Jobs that cut lineage or stage intermediate tables write beneath this
    folder; it must be visible to every executor.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_root(spark)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def workspace_root(spark: SparkSession) -> str:
    """Shared folder for staged tables: the checkpoint folder when the cluster
    names one, else a folder under the SQL warehouse (shared table storage)."""
    root = checkpoint_root(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("name a folder that all executors share in spark.checkpoint.dir")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/sparkfold-work"


def require_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a shared folder to write to.

    The cluster's ``spark.checkpoint.dir`` wins; only when none is set is a
    folder under the SQL warehouse used.
    """
    current = checkpoint_root(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    fallback = workspace_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback
