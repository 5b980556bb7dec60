"""Round trips of the sinks and the CSV and text readers, each in a new folder."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sparkfold.operators import profiling
from sparkfold.plans import collection, manifest, matrices
from sparkfold.sources import sinks
from sparkfold.sources.csv_text import read_csv
from sparkfold.sources.tables import read_collection, read_lines
from tests.conftest import rows_of


def test_read_csv_example(spark):
    # A made-up manifest: quoted comma and doubled quotes, blank ages, '30' and '30.0'.
    folder = tempfile.mkdtemp(prefix="sparkfold-csv-")
    with open(os.path.join(folder, "people.csv"), "w") as f:
        f.write('PassengerId,Name,Sex,Age\n1,"Doe, ""J""",male,30\n2,Roe,female,\n3,Poe,male,\n4,Moe,male,30.0\n')
    df = read_csv(spark, folder)
    assert df.columns == ["passengerid", "name", "sex", "age"]
    assert {r.name for r in df.collect()} == {'Doe, "J"', "Roe", "Poe", "Moe"}
    counts = {(r.val, r["count"]) for r in profiling.value_counts(df, "sex").collect()}
    assert counts == {("male", 3), ("female", 1)}
    prof = {(r.field, r.val, r["count"]) for r in profiling.profile(df, ["sex", "age"]).collect()}
    assert prof == {("sex", "male", 3), ("age", "", 2)}


def test_read_lines(spark):
    folder = tempfile.mkdtemp(prefix="sparkfold-txt-")
    with open(os.path.join(folder, "a.txt"), "w") as f:
        f.write("a b  a\n\n A a,\tb\n")
    lines = read_lines(spark, folder)
    assert [r.value for r in lines.collect()] == ["a b  a", "", " A a,\tb"]


def test_sinks_round_trip(spark, root):
    work = tempfile.mkdtemp(prefix="sparkfold-sink-")
    cur = collection.passengers_current(spark, root)
    back = sinks.replace_collection(cur, f"{work}/c", partitions=4, key="passengerid")
    assert rows_of(back) == rows_of(cur)
    sinks.replace_collection(cur.limit(0), f"{work}/c")
    assert read_collection(spark, f"{work}/c").count() == 0
    sinks.append_collection(cur, f"{work}/a")
    sinks.append_collection(cur, f"{work}/a")
    assert read_collection(spark, f"{work}/a").count() == 2 * cur.count()
    p1 = sinks.write_versioned(cur, f"{work}/v", "passengers-results")
    p2 = sinks.write_versioned(cur, f"{work}/v", "passengers-results")
    assert p1.endswith("-1") and p2.endswith("-2")
    with pytest.raises(ValueError):
        sinks.write_new_collection(cur, f"{root}/passengers.parquet", forbidden=[f"{root}/passengers.parquet"])
    with pytest.raises(Exception):
        sinks.write_new_collection(cur, p1)


def test_manifest_jobs_write(spark, root):
    work = tempfile.mkdtemp(prefix="sparkfold-load-")
    first = rows_of(manifest.load_manifest_job(spark, root, f"{work}/collection", partitions=3))
    again = rows_of(manifest.load_manifest_job(spark, root, f"{work}/collection"))
    assert first == again == rows_of(manifest.load_manifest_csv(spark, root))
    merged = manifest.upsert_manifest_job(spark, root, f"{work}/merged")
    assert rows_of(merged) == rows_of(manifest.upsert_manifest_into_passengers(spark, root))
    with pytest.raises(Exception):
        manifest.upsert_manifest_job(spark, root, f"{work}/merged")


def test_value_count_collection_appends(spark, root):
    work = tempfile.mkdtemp(prefix="sparkfold-vc-")
    collection.field_value_counts_job(spark, root, f"{work}/counts")
    collection.field_value_counts_job(spark, root, f"{work}/counts", field="embarked")
    stored = spark.read.parquet(f"{work}/counts")
    assert {r.field for r in stored.select("field").distinct().collect()} == {"sex", "embarked"}


def test_cell_and_random_jobs(spark, root):
    work = tempfile.mkdtemp(prefix="sparkfold-cells-")
    matrices.collapse_cell_draws_job(spark, root, f"{work}/cells", f"{work}/quarantine")
    matrices.collapse_cell_draws_job(spark, root, f"{work}/cells", f"{work}/quarantine")
    stored = spark.read.parquet(f"{work}/cells").select("matrix_id", "row", "col", "val")
    assert rows_of(stored) == rows_of(matrices.collapse_cell_draws(spark, root))
    assert spark.read.parquet(f"{work}/quarantine").count() == matrices.cell_draw_quarantine(spark, root).count()
    matrices.random_matrix_job(spark, root, f"{work}/random", seed=3)
    matrices.random_matrix_job(spark, root, f"{work}/random", seed=3)
    gen = spark.read.parquet(f"{work}/random").select("matrix_id", "row", "col", "val")
    assert rows_of(gen) == rows_of(matrices.random_matrix(spark, root, seed=3))


def test_partitions_are_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 40000, 1, 1).selectExpr("id % 2 AS part", "id AS val")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sinks.replace_partitions(rows, f"{tmp_path}/out", "part")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(f"{tmp_path}/out")
    assert rows_of(stored.select("part", "val")) == rows_of(rows)
    assert len(list((tmp_path / "out/part=0").glob("*.parquet"))) > 1
