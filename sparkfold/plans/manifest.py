"""Jobs over uploaded passenger CSV files: load, audit, profile, merge.

``manifest_files`` holds one uploaded file per row with its whole text.  The
files are parsed once into records (``sources.csv_text``); loading keeps the
last record per passengerid by upload time, file and record number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import profiling, records
from sparkfold.operators.common import with_row
from sparkfold.plans.collection import FIELDS, KEY, KEYED_FIELDS, current_passengers
from sparkfold.session import workspace_root
from sparkfold.sources import csv_text
from sparkfold.sources.sinks import replace_collection, write_new_collection
from sparkfold.sources.staging import staged
from sparkfold.sources.tables import read_table


def manifest_records(spark: SparkSession, root: str, table: str = "manifest_files") -> DataFrame:
    """Every CSV record of every uploaded file, header included (record_no 0)."""
    files = read_table(spark, root, table)
    return csv_text.parse_csv_column(files, carry=["uploaded_at"])


def loadable_records(recs: DataFrame) -> DataFrame:
    """Data records of files whose names do not collide, projected by name,
    blank keys held out."""
    named = csv_text.records_by_name(recs.where(~F.col("colliding")), KEYED_FIELDS,
                                     keep=["file_id", "record_no", "uploaded_at"])
    return named.where(F.col(KEY).isNotNull() & (F.col(KEY) != ""))


def load_manifest_csv(spark: SparkSession, root: str) -> DataFrame:
    """One record per passengerid from all files; the last record by
    (uploaded_at, file_id, record_no) replaces earlier ones whole."""
    loaded = loadable_records(manifest_records(spark, root)).withColumn(
        "_order", F.struct("uploaded_at", "file_id", "record_no"))
    latest = records.latest_per_key(loaded, KEY, "_order")
    return latest.select(*KEYED_FIELDS, "file_id", "record_no")


def load_manifest_job(spark: SparkSession, root: str, target: str,
                      partitions: int | None = None) -> DataFrame:
    """Load the files and write the collection to ``target``, replacing it.

    The write is an overwrite of the whole target, so a rerun after a stop
    produces the same collection.
    """
    return replace_collection(load_manifest_csv(spark, root), target, partitions, key=KEY)


def rebuilt_collection(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the collection from the files in a folder of its own and read it back."""
    return load_manifest_job(spark, root, f"{workspace_root(spark)}/passengers-{uuid.uuid4().hex}")


def manifest_row_issues(spark: SparkSession, root: str) -> DataFrame:
    """Malformed data records: 'short', 'long' or 'blank_key' (one row per issue)."""
    data = manifest_records(spark, root).where(F.col("record_no") > 0)
    n_fields = F.size("fields").cast("long")
    n_header = F.size("header").cast("long")
    key = csv_text.field_by_name(KEY)
    issues = F.array(
        F.when(n_fields < n_header, F.lit("short")),
        F.when(n_fields > n_header, F.lit("long")),
        F.when(F.coalesce(key, F.lit("")) == "", F.lit("blank_key")))
    return (data.select("file_id", "record_no", n_fields.alias("n_fields"), n_header.alias("n_header"),
                        F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"))
                .select("file_id", "record_no", "issue", "n_fields", "n_header"))


def _all_header_names(headers: DataFrame) -> DataFrame:
    """One row: the sorted union of every file's lower-cased header names."""
    names = headers.select(F.explode("header").alias("name"))
    return names.agg(F.array_sort(F.collect_set("name")).alias("all_names"))


def manifest_header_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per file: header, record count, BOM, CRLF, missing columns, earlier copy.

    Identical uploads are found by grouping on the SHA-256 digest and length
    of the content, so no file text is shuffled.
    """
    files = read_table(spark, root, "manifest_files").select(
        "file_id", "file_name",
        F.startswith(F.col("content"), F.lit(csv_text.BOM)).alias("has_bom"),
        F.sha2(F.col("content"), 256).alias("_digest"),
        F.length("content").alias("_len"))
    recs = manifest_records(spark, root)
    per_file = recs.groupBy("file_id").agg(
        F.min_by(F.struct("header", "crlf"), "record_no").alias("_head"),
        F.max("record_no").alias("n_records"))
    # The union of names is one small row (distinct header names), broadcast to every file.
    names = _all_header_names(per_file.select("_head.header"))
    first_copy = files.groupBy("_digest", "_len").agg(F.min("file_id").alias("_first"))
    joined = with_row(files.join(per_file, "file_id", "left")
                           .join(first_copy, ["_digest", "_len"], "left"), names)
    columns = F.coalesce(F.col("_head.header"), F.array().cast("array<string>"))
    return joined.select(
        "file_id", "file_name",
        columns.alias("columns"),
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        "has_bom",
        F.coalesce(F.col("_head.crlf"), F.lit(False)).alias("crlf"),
        F.array_sort(F.array_except(
            F.coalesce("all_names", F.array().cast("array<string>")), columns)).alias("missing"),
        F.when(F.col("_first") < F.col("file_id"), F.col("_first")).alias("duplicate_of"))


def upsert_manifest_into_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Current collection merged with the loaded CSV records; a loaded record
    replaces the stored one whole.  ``source`` tells which side won."""
    stored = (current_passengers(spark, root, [*KEYED_FIELDS]).select(*KEYED_FIELDS)
              .withColumn("source", F.lit("collection")).withColumn("_prio", F.lit(0)))
    loaded = (load_manifest_csv(spark, root).select(*KEYED_FIELDS)
              .withColumn("source", F.lit("manifest")).withColumn("_prio", F.lit(1)))
    merged = records.latest_per_key(stored.unionByName(loaded), KEY, "_prio")
    return merged.select(*KEYED_FIELDS, "source")


def upsert_manifest_job(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Write the merged collection to a new location (never over its input)."""
    return write_new_collection(upsert_manifest_into_passengers(spark, root), target,
                                forbidden=[f"{root.rstrip('/')}/passengers.parquet"])


def profile_manifest_records(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of every column over all data records of all files.

    Fields are the union of header names.  Present columns are counted from
    the records (padded with ''); a file lacking a column adds its record
    count to that column's null group, without materialising null rows.
    """
    recs = manifest_records(spark, root)
    data = recs.where(F.col("record_no") > 0)
    present = (data.select(F.posexplode("header").alias("_i", "field"), "fields")
                   .select("field", F.coalesce(F.try_element_at("fields", F.col("_i") + 1),
                                               F.lit("")).alias("val"))
                   .groupBy("field", "val").agg(F.count(F.lit(1)).alias("count")))
    per_file = recs.groupBy("file_id").agg(F.first("header").alias("header"),
                                           F.count_if(F.col("record_no") > 0).alias("n"))
    names = _all_header_names(per_file)
    absent = (with_row(per_file, names)
                      .select(F.explode(F.array_except("all_names", "header")).alias("field"), "n")
                      .groupBy("field").agg(F.sum("n").alias("count")).where(F.col("count") > 0)
                      .select("field", F.lit(None).cast("string").alias("val"), "count"))
    counts = present.unionByName(absent)
    return profiling.min_count(counts, 2).select("field", "val", F.col("count").cast("long"))


def passengers_to_replace(spark: SparkSession, root: str) -> DataFrame:
    """Current records whose ids appear among the loadable CSV records."""
    ids = loadable_records(manifest_records(spark, root)).select(KEY)
    current = current_passengers(spark, root, [KEY, "load_seq", *FIELDS]).select(KEY, "load_seq", *FIELDS)
    return records.lookup(current, KEY, ids)


def manifest_load_diff(spark: SparkSession, root: str) -> DataFrame:
    """What each waiting file would do to the stored records: add, change or leave them the same.

    Every file is compared by itself; its last record of an id counts.  Files
    with colliding header names have no rows here; ``staged_load_report`` lists
    them with the names.
    """
    waiting = records.latest_per_key(loadable_records(manifest_records(spark, root, "staged_files")), ["file_id", KEY], "record_no")
    stored = current_passengers(spark, root, [*FIELDS]).select(KEY, F.struct(*FIELDS).alias("_stored"))
    joined = waiting.join(stored, KEY, "left")
    differing = F.filter(F.array(*[F.when(~F.col(name).eqNullSafe(F.col("_stored")[name]), F.lit(name))
                                   for name in sorted(FIELDS)]), lambda name: name.isNotNull())
    new = F.col("_stored").isNull()
    changed = F.when(new, F.array().cast("array<string>")).otherwise(differing)
    return joined.select("file_id", KEY, F.when(new, "add").when(F.size(changed) > 0, "change").otherwise("same").alias("action"),
                         changed.alias("changed_fields"))


def staged_load_report(spark: SparkSession, root: str) -> DataFrame:
    """What becomes of every record of the waiting files when all are loaded into an empty collection.

    A file with colliding header names is rejected whole and lists them.
    """
    files = read_table(spark, root, "staged_files").select("file_id", "file_name")
    header = F.col("header")
    repeated = F.array_sort(F.array_distinct(F.filter(
        header, lambda name: F.size(F.filter(header, lambda other: other == name)) > 1)))
    recs = staged(manifest_records(spark, root, "staged_files").select(
        "file_id", "record_no", "uploaded_at", "colliding", F.when(F.col("record_no") == 0, repeated).alias("clashing"),
        (F.size("fields") - F.size("header")).alias("extra"),
        F.coalesce(csv_text.field_by_name(KEY), F.lit("")).alias(KEY)), "staged-records")
    data, accepted = F.col("record_no") > 0, ~F.col("colliding")
    blank = F.col(KEY) == ""
    per_file = recs.groupBy("file_id").agg(
        F.max("clashing").alias("clashing"), F.count_if(data).alias("records"),
        F.count_if(data & (F.col("extra") < 0)).alias("short_records"),
        F.count_if(data & (F.col("extra") > 0)).alias("long_records"),
        F.count_if(data & accepted & blank).alias("blank_key"),
        F.count_if(data & accepted & ~blank).alias("_keyed"))
    last = recs.where(data & accepted & ~blank).groupBy(KEY).agg(
        F.max(F.struct("uploaded_at", "file_id", "record_no")).alias("_last"))
    stored = last.groupBy("_last.file_id").agg(F.count(F.lit(1)).alias("stored"))
    counts = files.join(per_file, "file_id", "left").join(stored, "file_id", "left").fillna(0)
    return counts.select("file_id", "file_name", F.coalesce("clashing", F.array().cast("array<string>")).alias("clashing"),
                         "records", "short_records", "long_records", "blank_key",
                         (F.col("_keyed") - F.col("stored")).alias("superseded"), "stored")
