"""Collections that change in place: named batches, hash buckets and replaced partitions."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkfold.operators import records
from sparkfold.sources.batches import append_batch, finished_batches, read_batches
from sparkfold.sources.buckets import create_buckets, find_in_buckets, merge_into_buckets, read_buckets
from sparkfold.sources.sinks import replace_partitions


@pytest.fixture
def path():
    return tempfile.mkdtemp(prefix="sparkfold-stored-") + "/collection"


def people(spark, rows):
    return spark.createDataFrame(rows, "id string, name string, seq long")


def files_of(path):
    """Every data file with the time it was written."""
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_finished_batches_count_once(spark, path):
    rows = people(spark, [("a", "x", 1)])
    assert read_batches(spark, path, "id string, name string, seq long").count() == 0
    assert append_batch(rows, path, "first")
    assert not append_batch(rows, path, "first")
    assert append_batch(rows, path, "second")
    os.remove(f"{path}/batch=second/_SUCCESS")  # as a write that was stopped leaves it
    assert finished_batches(spark, path) == ["first"]
    assert read_batches(spark, path, "id string, name string, seq long").count() == 1
    assert append_batch(rows, path, "second")
    assert sorted(r.batch for r in read_batches(spark, path, "id string, name string, seq long").collect()) == ["first", "second"]
    with pytest.raises(ValueError):
        append_batch(rows, path, "../elsewhere")


def test_merging_equals_upsert_and_leaves_other_files(spark, path):
    base = people(spark, [(f"k{n}", None if n % 7 == 0 else f"v{n}", 0) for n in range(500)])
    create_buckets(base, path, "id", buckets=32)
    before = files_of(path)
    updates = people(spark, [("k1", "new", 1), ("k7", None, 0), ("k8", "v8", 0), ("added", None, 1)])
    rewritten = merge_into_buckets(updates, path, "id")
    want = {tuple(r) for r in records.upsert(base, updates.withColumn("seq", F.lit(1).cast("long")), "id", "seq").drop("seq").collect()}
    assert {(r.id, r.name) for r in read_buckets(spark, path).collect()} == {(r[0], r[1]) for r in want}
    after = files_of(path)
    assert 1 <= len(rewritten) <= 2
    changed = {file for file in before if after.get(file) != before[file]}
    assert {int(file.split("=")[1].split("/")[0]) for file in changed} <= set(rewritten)
    assert merge_into_buckets(updates, path, "id") == [] and files_of(path) == after


def test_removals_can_empty_a_bucket(spark, path):
    create_buckets(people(spark, [("a", "x", 1), ("b", "y", 1)]), path, "id", buckets=1)
    gone = people(spark, [("a", "", 0), ("b", "", 0), ("never", "", 0)])
    assert merge_into_buckets(people(spark, []), path, "id", removals=gone) == [0]
    assert read_buckets(spark, path).count() == 0
    assert merge_into_buckets(people(spark, [("c", "z", 2)]), path, "id") == [0]
    assert [tuple(r) for r in read_buckets(spark, path).collect()] == [("c", "z", 2)]


def test_an_empty_collection_takes_records(spark, path):
    create_buckets(people(spark, []), path, "id", buckets=8)
    merge_into_buckets(people(spark, [("a", "x", 1)]), path, "id")
    assert read_buckets(spark, path).count() == 1


def scanned_rows(df):
    """Rows that the Parquet scan handed on, after whole row groups were skipped."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_lookup_skips_buckets_and_row_groups(spark, path):
    rows = spark.range(200_000).select(F.concat(F.lit("k"), "id").alias("id"), F.col("id").alias("n"))
    spark.conf.set("parquet.block.size", str(16 * 1024))
    create_buckets(rows, path, "id", buckets=4)
    found = find_in_buckets(spark, path, "id", ["k77", "k77", "missing"])
    assert [tuple(r) for r in found.collect()] == [("k77", 77)]
    assert scanned_rows(found) < 200_000 / 4 / 2
    spark.conf.unset("parquet.block.size")


def test_a_key_without_rows_has_none_stored(spark, path):
    cells = spark.createDataFrame([(1, 5), (2, 6), (3, 7)], "matrix_id long, val long")
    replace_partitions(cells, path, "matrix_id")
    replace_partitions(cells.where("matrix_id = 1"), path, "matrix_id", covered=cells.where("matrix_id < 3"))
    assert sorted((r.matrix_id, r.val) for r in spark.read.parquet(path).collect()) == [(1, 5), (3, 7)]
