"""Collection writes: replace, append, numbered versions, new locations.

Every sink is a DataFrame write; the Hadoop FileSystem API is used only to
list or test paths, never to move data.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession



def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` ([] when it does not exist)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def replace_collection(df: DataFrame, path: str, partitions: int | None = None,
                       key: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Drop and recreate the collection at ``path`` with ``df``'s rows.

    ``partitions`` sets the number of output shards, hash-partitioned by
    ``key`` when given.  An empty ``df`` leaves an empty collection.
    """
    out = df
    if partitions is not None:
        out = df.repartition(partitions, key) if key else df.repartition(partitions)
    out.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def clear_partitions(like: DataFrame, path: str, by: str, values: Iterable) -> None:
    """Leave no rows in the partitions of ``by`` with these values; ``like`` has the other columns."""
    for value in values:
        like.limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{by}={value}")


def _partition_files(spark: SparkSession, path: str) -> dict[str, set[str]]:
    """The names of the files in every folder directly under ``path``."""
    fs, files = _fs(spark, f"{path.rstrip('/')}/*/*")
    found: dict[str, set[str]] = {}
    for status in fs.globStatus(files) or []:
        found.setdefault(status.getPath().getParent().getName(), set()).add(status.getPath().getName())
    return found


def replace_partitions(df: DataFrame, path: str, by: str, covered: DataFrame | None = None, deal: bool = True) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it covers.

    A rerun for the same keys replaces them; other keys' data stay.  ``covered``
    lists keys that ``df`` stands for even where it has no rows: what is stored
    of those goes.  A task sorts its rows by partition before it writes them, so
    rows are dealt to tasks of bounded size; without ``deal`` every task of
    ``df`` writes the rows that it has.
    """
    earlier = {} if covered is None else _partition_files(df.sparkSession, path)
    rows = df.repartition(*df.columns) if deal else df
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(by).parquet(path))
    if earlier:
        # Every write names its files anew, so a partition with its earlier files got no rows.
        now = _partition_files(df.sparkSession, path)
        kept = {name.removeprefix(f"{by}=") for name, files in earlier.items() if now.get(name) == files}
        clear_partitions(df.drop(by), path, by, sorted(kept & {str(row[0]) for row in covered.select(by).distinct().collect()}))


def append_collection(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df``'s rows to the collection at ``path`` (created if missing)."""
    df.write.mode("append").format(fmt).save(path)


def write_new_collection(df: DataFrame, path: str, forbidden: Sequence[str] = (),
                         fmt: str = "parquet") -> DataFrame:
    """Write to a location that must not exist yet and is not one of the inputs."""
    norm = path.rstrip("/")
    if any(norm == f.rstrip("/") for f in forbidden):
        raise ValueError(f"refusing to write over an input collection: {path}")
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def version_numbers(names: Sequence[str], prefix: str) -> list[int]:
    pattern = re.compile(re.escape(prefix) + r"-([0-9]+)")
    return [int(m.group(1)) for m in (pattern.fullmatch(n) for n in names) if m]


def next_version_path(spark: SparkSession, root: str, prefix: str) -> str:
    """``root/prefix-<n>`` with n one above the highest existing version."""
    numbers = version_numbers(list_names(spark, root), prefix)
    return f"{root.rstrip('/')}/{prefix}-{max(numbers, default=0) + 1}"


def latest_version_path(spark: SparkSession, root: str, prefix: str) -> str | None:
    """The highest version whose write has finished, or None."""
    for number in sorted(version_numbers(list_names(spark, root), prefix), reverse=True):
        path = f"{root.rstrip('/')}/{prefix}-{number}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def write_versioned(df: DataFrame, root: str, prefix: str, fmt: str = "parquet", by: Sequence[str] = ()) -> str:
    """Write ``df`` as the next numbered version under ``root`` and return its path.

    Gaps are never reused and an existing target fails the write.  ``by`` names
    the columns that get a folder for each value.
    """
    path = next_version_path(df.sparkSession, root, prefix)
    df.write.mode("errorifexists").format(fmt).partitionBy(*by).save(path)
    return path
