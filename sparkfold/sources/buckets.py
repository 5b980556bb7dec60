"""Keyed collections in hash buckets, where a load rewrites only what it changes.

A record's bucket follows from its key and is a folder of the collection, named
``bucket_of_<number of buckets>=<bucket>``.  Merging compares the incoming
records with the stored ones of their buckets and replaces the folders in which
something differs.  Within a bucket the records are sorted by key, and the files
carry a Bloom filter on it, so a lookup opens few folders and skips most row
groups.  Choose the number of buckets so that one of them fits a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.sources.sinks import clear_partitions, list_names
from sparkfold.sources.staging import staged

BUCKETS = 64
_PREFIX = "bucket_of_"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _bucket_column(spark: SparkSession, path: str) -> str:
    """The column whose name tells how many buckets the stored collection has."""
    found = {name.split("=")[0] for name in list_names(spark, path) if name.startswith(_PREFIX)}
    if len(found) != 1:
        raise ValueError(f"no bucketed collection at {path}")
    return found.pop()


def _write(rows: DataFrame, path: str, key: str, column: str, mode: str) -> None:
    (rows.repartition(column).sortWithinPartitions(column, key).write.mode(mode)
         .option("partitionOverwriteMode", "dynamic").option(f"parquet.bloom.filter.enabled#{key}", "true")
         .partitionBy(column).parquet(path))


def create_buckets(records: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> None:
    """Store ``records``, which have one row per key, as a new collection."""
    column = f"{_PREFIX}{buckets}"
    _write(records.withColumn(column, _bucket(key, buckets)), path, key, column, "errorifexists")
    if not records.sparkSession.read.schema(records.schema).parquet(path).limit(1).count():
        # An empty collection still tells its number of buckets.
        clear_partitions(records, path, column, [0])


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """All stored records."""
    return spark.read.parquet(path).drop(_bucket_column(spark, path))


def merge_into_buckets(updates: DataFrame, path: str, key: str, removals: DataFrame | None = None) -> list[int]:
    """Add or replace whole records, and drop those whose keys are in ``removals``.

    ``updates`` has one row per key and the columns of the collection.  Buckets
    in which no record differs keep their files.  Merging the same records again
    changes nothing, so a merge that was stopped is simply repeated.  Returns
    the rewritten buckets.
    """
    spark = updates.sparkSession
    column = _bucket_column(spark, path)
    buckets = int(column.removeprefix(_PREFIX))
    stored = spark.read.parquet(path)
    fields = [name for name in stored.columns if name not in (key, column)]
    incoming = updates.select(key, F.struct(*fields).alias("_new"))
    if removals is not None:
        gone = removals.select(key).distinct().withColumn("_new", F.lit(None).cast(incoming.schema["_new"].dataType))
        incoming = incoming.unionByName(gone)
    incoming = staged(incoming.withColumn(column, _bucket(key, buckets)), "incoming")

    def at(numbers: Sequence[int]) -> Column:
        return F.col(column).isin(list(numbers))

    # The numbers of buckets are few however many records there are.
    touched = [row[0] for row in incoming.select(column).distinct().collect()]
    old = stored.where(at(touched)).select(key, column, F.struct(*fields).alias("_old"))
    both = incoming.join(old, [key, column], "left")
    differing = sorted(row[0] for row in both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(column).distinct().collect())
    if differing:
        news = incoming.withColumn("_known", F.lit(True)).where(at(differing))
        merged = (stored.where(at(differing)).select(key, column, F.struct(*fields).alias("_old"))
                        .join(news, [key, column], "full")
                        .withColumn("_record", F.when(F.col("_known"), F.col("_new")).otherwise(F.col("_old")))
                        # A removed record has no struct; its bucket keeps the others.
                        .where(F.col("_record").isNotNull()).select(key, "_record.*", column))
        # Written apart first: the stored files are its input.
        merged = staged(merged, "merged")
        _write(merged, path, key, column, "overwrite")
        kept = {row[0] for row in merged.select(column).distinct().collect()}
        clear_partitions(merged.drop(column), path, column, set(differing) - kept)
    return differing


def find_in_buckets(spark: SparkSession, path: str, key: str, ids: Sequence[str]) -> DataFrame:
    """The stored records of a handful of keys."""
    column = _bucket_column(spark, path)
    stored = spark.read.parquet(path)
    wanted = spark.createDataFrame([(value,) for value in ids], f"{key} {stored.schema[key].dataType.simpleString()}")
    places = [row[0] for row in wanted.select(_bucket(key, int(column.removeprefix(_PREFIX)))).distinct().collect()]
    return stored.where(F.col(column).isin(places) & F.col(key).isin(list(ids))).drop(column)
