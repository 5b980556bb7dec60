"""Loads into the stored passenger collection, and taking one back.

The collection is kept in hash buckets (``sources.buckets``): a load rewrites
only the buckets in which a record changes.  What a load did to the collection
is reported once, before it is merged; the merge itself can be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import records
from sparkfold.operators.ranking import global_position, running_total
from sparkfold.operators.sequence import previous_row
from sparkfold.plans.collection import FIELDS, KEY, KEYED_FIELDS, ORDER, current_passengers
from sparkfold.plans.manifest import loadable_records
from sparkfold.session import workspace_root
from sparkfold.sources import csv_text
from sparkfold.sources.batches import append_batch, is_finished, read_batches
from sparkfold.sources.buckets import BUCKETS, create_buckets, merge_into_buckets, read_buckets
from sparkfold.sources.staging import staged
from sparkfold.sources.tables import read_table

REPORT_SCHEMA = ("file_id long, file_name string, rejected boolean, added long, changed long, unchanged long, "
                 "records long")


def _account(files: DataFrame, incoming: DataFrame, rejected: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per file: what it does to ``stored`` when the files are merged one after another."""
    placed = staged(global_position(files.select("file_id", "file_name", F.struct("uploaded_at", "file_id").alias("_at")),
                                    "_at").drop("_at"), "files")
    known = stored.join(incoming.select(KEY).distinct(), KEY, "left_semi")
    # The stored record stands before the first file.
    versions = (incoming.join(placed.select("file_id", (F.col("position") + 1).alias("_turn")), "file_id")
                        .select(KEY, "_turn", "file_id", F.struct(*FIELDS).alias("_record"))
                        .unionByName(known.select(KEY, F.lit(0).cast("long").alias("_turn"), F.struct(*FIELDS).alias("_record")),
                                     allowMissingColumns=True))
    paired = previous_row(versions, KEY, "_turn", ["_record"]).where(F.col("_turn") > 0)
    new = F.col("prev__turn").isNull()
    same = F.col("_record").eqNullSafe(F.col("prev__record"))
    counts = paired.groupBy("file_id").agg(F.count_if(new).alias("added"), F.count_if(~new & ~same).alias("changed"),
                                           F.count_if(~new & same).alias("unchanged"))
    per_file = (placed.join(counts, "file_id", "left").join(rejected.withColumn("rejected", F.lit(True)), "file_id", "left")
                      .fillna(0, ["added", "changed", "unchanged"]).fillna(False, ["rejected"]))
    before = stored.count()
    return (running_total(per_file, "position", "added", "records")
            .select("file_id", "file_name", "rejected", "added", "changed", "unchanged", (F.col("records") + before).alias("records")))


def load_files(files: DataFrame, path: str, load: str) -> DataFrame:
    """Merge CSV files into the collection at ``path``, in order of upload, and report what each one changed.

    ``files`` holds ``file_id, file_name, uploaded_at, content``.  ``load``
    names this load: when it is repeated after a stop it goes on where it
    stopped and returns the report it has.  Files that an earlier load took are
    left out, so none is loaded twice.  Files whose header names collide are
    rejected whole and reported.
    """
    spark = files.sparkSession
    reports, merged = f"{path}/reports", f"{path}/merged"
    report = read_batches(spark, reports, REPORT_SCHEMA)
    if is_finished(spark, reports, load):
        report = report.where(F.col("batch") == load)
        files = files.join(report.select("file_id"), "file_id", "left_semi")
    else:
        files = files.join(report.select("file_id"), "file_id", "left_anti")
    if not is_finished(spark, merged, load):
        parsed = staged(csv_text.parse_csv_column(files, carry=["uploaded_at"]), "parsed")
        incoming = staged(records.latest_per_key(loadable_records(parsed), ["file_id", KEY], "record_no")
                          .select("file_id", "uploaded_at", *KEYED_FIELDS), "incoming")
        rejected = parsed.where("colliding").select("file_id").distinct()
        append_batch(_account(files, incoming, rejected, read_buckets(spark, f"{path}/records")), reports, load)
        last = records.latest_per_key(incoming.withColumn("_at", F.struct("uploaded_at", "file_id")), KEY, "_at")
        rewritten = merge_into_buckets(last.select(*KEYED_FIELDS), f"{path}/records", KEY)
        append_batch(spark.createDataFrame([(bucket,) for bucket in rewritten], "bucket int"), merged, load)
    return read_batches(spark, reports, REPORT_SCHEMA).where(F.col("batch") == load).drop("batch")


def store_passengers(spark: SparkSession, root: str, path: str, buckets: int = BUCKETS) -> None:
    """Store the current collection in buckets at ``path``."""
    create_buckets(current_passengers(spark, root, FIELDS).select(*KEYED_FIELDS), f"{path}/records", KEY, buckets)


def apply_staged_files(spark: SparkSession, root: str) -> DataFrame:
    """Load all waiting files into a stored copy of the collection; one report row per file."""
    path = f"{workspace_root(spark)}/passengers-{uuid.uuid4().hex}"
    store_passengers(spark, root, path)
    return load_files(read_table(spark, root, "staged_files"), path, "waiting")


def _differing(now: str, then: str) -> Column:
    """Names of the fields whose values differ between two structs, ascending."""
    changed = [F.when(~F.col(now)[name].eqNullSafe(F.col(then)[name]), F.lit(name)) for name in sorted(FIELDS)]
    return F.filter(F.array(*changed), lambda name: name.isNotNull())


def _withdrawn(log: DataFrame) -> DataFrame:
    """Per id its current write and the latest one from another load, as ``_now`` and ``_then``."""
    writes = log.select(KEY, "load_id", ORDER, F.struct(*FIELDS).alias("_record"))
    # One row per id and load is all that can become current.
    by_load = staged(records.latest_per_key(writes, [KEY, "load_id"], ORDER), "by-load")
    now = records.latest_per_key(by_load, KEY, ORDER)
    others = by_load.join(now.select(KEY, F.col("load_id").alias("_current")), KEY).where(F.col("load_id") != F.col("_current"))
    then = records.latest_per_key(others.select(KEY, ORDER, "_record"), KEY, ORDER)
    return (now.select(KEY, "load_id", ORDER, F.col("_record").alias("_now"))
               .join(then.select(KEY, F.col(ORDER).alias("restored_seq"), F.col("_record").alias("_then")), KEY, "left"))


def load_withdrawal(spark: SparkSession, root: str) -> DataFrame:
    """Under every load, the current records that would revert or vanish if it were withdrawn."""
    restored = F.col("restored_seq").isNotNull()
    return _withdrawn(read_table(spark, root, "passengers")).select(
        "load_id", KEY, ORDER, "restored_seq", F.when(restored, "restore").otherwise("remove").alias("action"),
        F.when(restored, _differing("_now", "_then")).otherwise(F.array().cast("array<string>")).alias("changed_fields"))


def withdraw_load(log: DataFrame, path: str, load_id: int) -> list[int]:
    """Take a load's records out of the stored collection, bringing back what they replaced.

    Only buckets that hold such records are rewritten; a second withdrawal
    changes nothing.  Returns the rewritten buckets.
    """
    gone = _withdrawn(log).where(F.col("load_id") == load_id)
    restored = gone.where(F.col("restored_seq").isNotNull()).select(KEY, "_then.*")
    return merge_into_buckets(restored, f"{path}/records", KEY, removals=gone.where(F.col("restored_seq").isNull()))


LOAD_WITHDRAWAL_SQL = f"""
WITH c AS (SELECT DISTINCT ON (passengerid) * FROM passengers ORDER BY passengerid, load_seq DESC),
o AS (SELECT DISTINCT ON (p.passengerid) p.* FROM passengers p JOIN c ON p.passengerid = c.passengerid AND p.load_id <> c.load_id
      ORDER BY p.passengerid, p.load_seq DESC)
SELECT c.load_id, c.passengerid, c.load_seq, o.load_seq AS restored_seq,
       CASE WHEN o.load_seq IS NULL THEN 'remove' ELSE 'restore' END AS action,
       CASE WHEN o.load_seq IS NULL THEN [] ELSE list_filter([{", ".join(
           f"CASE WHEN c.{name} IS DISTINCT FROM o.{name} THEN '{name}' END" for name in sorted(FIELDS))}],
           lambda x: x IS NOT NULL) END AS changed_fields
FROM c LEFT JOIN o ON c.passengerid = o.passengerid
"""
