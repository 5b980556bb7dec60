"""Appends that count once: a collection as a folder of named batches.

Each batch has its own folder, and Spark marks the folder when the write has
finished.  A finished batch is never written again and an unfinished one is
never read, so a job can be stopped and repeated at any point.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkfold.sources.sinks import list_names, path_exists

_PREFIX = "batch="
_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def _folder(path: str, batch: str) -> str:
    if not _NAME.fullmatch(batch):
        raise ValueError(f"batch names hold letters, digits, '.', '_' and '-': {batch!r}")
    return f"{path.rstrip('/')}/{_PREFIX}{batch}"


def is_finished(spark: SparkSession, path: str, batch: str) -> bool:
    return path_exists(spark, f"{_folder(path, batch)}/_SUCCESS")


def append_batch(df: DataFrame, path: str, batch: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` as one batch of the collection at ``path``.

    Returns False, without running ``df``, if the batch is finished already.
    What a stopped run left of it is replaced.
    """
    if is_finished(df.sparkSession, path, batch):
        return False
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(_folder(path, batch))
    return True


def finished_batches(spark: SparkSession, path: str) -> list[str]:
    names = [name.removeprefix(_PREFIX) for name in list_names(spark, path) if name.startswith(_PREFIX)]
    return sorted(name for name in names if is_finished(spark, path, name))


def read_batches(spark: SparkSession, path: str, schema: str, but: str | None = None) -> DataFrame:
    """The rows of all finished batches, with their name as ``batch``; no rows before the first.

    ``but`` names a batch to leave out.
    """
    folders = [_folder(path, name) for name in finished_batches(spark, path) if name != but]
    if not folders:
        return spark.createDataFrame([], f"{schema}, batch string")
    return spark.read.schema(f"{schema}, batch string").option("basePath", path).parquet(*folders)
