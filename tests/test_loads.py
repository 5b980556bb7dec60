"""Loads into the stored collection against a record-by-record simulation."""

import shutil
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from sparkfold.plans import collection, loads
from sparkfold.plans.collection import FIELDS, KEY, KEYED_FIELDS
from sparkfold.sources.buckets import read_buckets
from sparkfold.sources.csv_text import parse_records
from sparkfold.sources.tables import read_table
from tests.conftest import assert_same, rows_of


def simulate(root):
    """Load the waiting files one record at a time into a dictionary."""
    con = duckdb.connect()
    current = f"SELECT DISTINCT ON (passengerid) {', '.join(KEYED_FIELDS)} FROM '{root}/passengers.parquet' ORDER BY passengerid, load_seq DESC"
    stored = {row[0]: row[1:] for row in con.sql(current).fetchall()}
    report = []
    for file_id, name, content in con.sql(f"SELECT file_id, file_name, content FROM '{root}/staged_files.parquet' "
                                          "ORDER BY uploaded_at, file_id").fetchall():
        rows = [fields for fields, _ in parse_records(content or "")]
        header = [field.lower() for field in rows[0]] if rows else []
        rejected = len(set(header)) < len(header)
        new = {}
        for fields in [] if rejected else rows[1:]:
            record = {column: fields[at] if at < len(fields) else "" for at, column in enumerate(header)}
            if record.get(KEY):
                new[record[KEY]] = tuple(record.get(field) for field in FIELDS)
        added = sum(key not in stored for key in new)
        changed = sum(key in stored and stored[key] != record for key, record in new.items())
        stored |= new
        report.append((file_id, name, rejected, added, changed, len(new) - added - changed, len(stored)))
    return report, stored


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_report_and_collection_equal_the_simulation(spark, folder, request):
    root = request.getfixturevalue(folder)
    report, stored = simulate(root)
    path = tempfile.mkdtemp(prefix="sparkfold-load-") + "/p"
    loads.store_passengers(spark, root, path, buckets=8)
    files = read_table(spark, root, "staged_files")
    assert sorted(map(tuple, loads.load_files(files, path, "one").collect())) == sorted(report)
    assert {r[0]: tuple(r[1:]) for r in read_buckets(spark, f"{path}/records").select(*KEYED_FIELDS).collect()} == stored


def test_a_stopped_load_goes_on_and_no_file_loads_twice(spark, root):
    files = read_table(spark, root, "staged_files")
    path = tempfile.mkdtemp(prefix="sparkfold-load-") + "/p"
    loads.store_passengers(spark, root, path, buckets=8)
    first = rows_of(loads.load_files(files, path, "one"))
    done = rows_of(read_buckets(spark, f"{path}/records"))
    # Forget that the merge finished, as if the job had stopped before saying so.
    shutil.rmtree(f"{path}/merged/batch=one")
    assert rows_of(loads.load_files(files, path, "one")) == first
    assert loads.load_files(files, path, "two").count() == 0
    assert rows_of(read_buckets(spark, f"{path}/records")) == done
    # Every file again under a new id, directly after itself: nothing is added.
    again = files.withColumn("file_id", F.col("file_id") + 1_000_000)
    assert loads.load_files(again, path, "three").agg(F.sum("added")).first()[0] == 0


def test_load_withdrawal(spark, root, odd_root):
    for folder in (root, odd_root):
        assert_same(loads.load_withdrawal(spark, folder), folder, loads.LOAD_WITHDRAWAL_SQL)


def test_withdrawing_equals_never_loading(spark, root):
    log = read_table(spark, root, "passengers")
    load_id = log.orderBy(F.desc("load_seq")).first().load_id
    path = tempfile.mkdtemp(prefix="sparkfold-load-") + "/p"
    loads.store_passengers(spark, root, path, buckets=16)
    assert loads.withdraw_load(log, path, load_id)
    without = collection.records.latest_per_key(log.where(F.col("load_id") != load_id), KEY, "load_seq").select(*KEYED_FIELDS)
    assert rows_of(read_buckets(spark, f"{path}/records").select(*KEYED_FIELDS)) == rows_of(without)
    assert loads.withdraw_load(log, path, load_id) == []
