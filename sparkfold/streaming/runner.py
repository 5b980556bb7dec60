"""Run a streaming aggregation to completion and read its current state."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators.records import latest_per_key
from sparkfold.session import workspace_root
from sparkfold.sources import sinks


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read ``root/name.parquet`` (a folder of files or a single file) as a stream."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hpath = sinks._fs(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    # A single file: watch its folder, admitting only that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def stream_folder(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder for one stream over one source, in the shared workspace."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{workspace_root(spark)}/streams/{name}-{digest}"


def run_updates(updates: DataFrame, out: str, side_outputs: Sequence[tuple[DataFrame, str]] = (),
                key: Sequence[str] | None = None, compact_every: int = 20) -> None:
    """Run an update-mode aggregation until the available input is consumed.

    Each micro-batch's changed rows go to ``out/updates/batch_id=<n>``
    (overwritten on replay).  ``side_outputs`` are append-only streams
    written to their own folders with their own checkpoints.  With ``key``,
    a snapshot of the state is written every ``compact_every`` batches so
    reading the state does not grow with the stream's age.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    queries = [updates.writeStream.outputMode("update").foreachBatch(write_batch)
                      .option("checkpointLocation", f"{out}/checkpoint")
                      .trigger(availableNow=True).start()]
    for stream, folder in side_outputs:
        queries.append(stream.writeStream.outputMode("append").format("parquet")
                             .option("path", folder).option("checkpointLocation", folder + "-checkpoint")
                             .trigger(availableNow=True).start())
    for q in queries:
        q.awaitTermination()
    if key is not None:
        compact(updates.sparkSession, out, key, compact_every)


def _batch_ids(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in sinks.list_names(spark, folder)
                  if n.startswith(prefix + "=") and n.split("=", 1)[1].isdigit())


def _snapshots(spark: SparkSession, out: str) -> list[int]:
    """Completed snapshots only: a write that stopped midway has no _SUCCESS marker."""
    return [n for n in _batch_ids(spark, f"{out}/snapshots", "upto")
            if sinks.path_exists(spark, f"{out}/snapshots/upto={n}/_SUCCESS")]


def current_state(spark: SparkSession, out: str, key: Sequence[str], schema: str | None = None) -> DataFrame:
    """Latest emitted row per key: the newest snapshot plus the batches after it.

    Batch folders at or below the snapshot's batch are pruned from the scan by
    their ``batch_id`` partition value.
    """
    path = f"{out}/updates"
    if not sinks.path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    snapshots = _snapshots(spark, out)
    df = spark.read.parquet(path)
    if snapshots:
        upto = snapshots[-1]
        snap = spark.read.parquet(f"{out}/snapshots/upto={upto}").withColumn("batch_id", F.lit(upto))
        df = df.where(F.col("batch_id") > upto).unionByName(snap.select(*df.columns))
    return latest_per_key(df, list(key), "batch_id").drop("batch_id")


def compact(spark: SparkSession, out: str, key: Sequence[str], every: int = 20) -> None:
    """Write a snapshot of the current state once ``every`` batches arrived since
    the last one; later reads start from it.  Nothing is deleted."""
    batches = _batch_ids(spark, f"{out}/updates", "batch_id")
    snapshots = _batch_ids(spark, f"{out}/snapshots", "upto")
    last = snapshots[-1] if snapshots else -1
    newer = [b for b in batches if b > last]
    if len(newer) < every:
        return
    state = current_state(spark, out, key)
    # A snapshot folder left by a stopped run is skipped by readers; the
    # next one is taken after more batches arrive.
    state.write.mode("errorifexists").parquet(f"{out}/snapshots/upto={newer[-1]}")
