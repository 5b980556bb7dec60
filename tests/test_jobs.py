import tempfile

import pytest
from pyspark.sql import functions as F

from sparkfold.operators import records, sequence
from sparkfold.plans import jobs as J
from sparkfold.plans.collection import PROFILE_COLLECTION_SQL
from tests.conftest import assert_same, rows_of


def test_job_status(spark, root):
    assert_same(J.job_status(spark, root), root, J.JOB_STATUS_SQL)


def test_job_progress(spark, root):
    assert_same(J.job_progress(spark, root), root, J.JOB_PROGRESS_SQL)


def test_unfinished_jobs(spark, root):
    assert_same(J.unfinished_jobs(spark, root), root, J.UNFINISHED_JOBS_SQL)


def test_job_durations(spark, root):
    assert_same(J.job_durations(spark, root), root, J.JOB_DURATIONS_SQL)


def test_job_lookup(spark, root):
    assert_same(J.job_lookup(spark, root), root, J.JOB_LOOKUP_SQL)
    ids = [r.id for r in J.job_status(spark, root).limit(3).collect()]
    got = J.job_lookup(spark, root, ids + ids[:1] + ["no-such-job"])
    assert sorted(r.id for r in got.collect()) == sorted(ids)
    assert J.job_lookup(spark, root, []).count() == 0


def test_job_state_timeline(spark, root):
    assert_same(J.job_state_timeline(spark, root), root, J.JOB_STATE_TIMELINE_SQL)


def test_timeline_across_chunks(spark, root):
    from sparkfold.sources.tables import read_table
    writes = read_table(spark, root, "job_updates").dropDuplicates(["seq"])
    small = sequence.running_last_non_null(writes, "id", "seq", J.STATUS_FIELDS, chunk_bits=3)
    big = sequence.running_last_non_null(writes, "id", "seq", J.STATUS_FIELDS)
    assert rows_of(small.select(*sorted(small.columns))) == rows_of(big.select(*sorted(big.columns)))


def test_latest_result_version(spark, root):
    assert_same(J.latest_result_version(spark, root), root, J.LATEST_RESULT_VERSION_SQL)


def test_merge_example(spark):
    rows = [("j1", 1, 0, 100, "pending", "2024-01-01 00:00:00", None),
            ("j1", 2, 47, None, "underway", None, None),
            ("j1", 3, 100, None, "finished", None, "results-1")]
    df = spark.createDataFrame(rows, "id string, seq long, current long, total long, status string, "
                                     "start_time string, result string")
    merged = J.merged_status(df).collect()[0]
    assert (merged.current, merged.total, merged.status, merged.start_time, merged.result) == (
        100, 100, "finished", "2024-01-01 00:00:00", "results-1")
    latest = records.latest_per_key(df, "id", "seq").collect()[0]
    assert latest.total is None and latest.result == "results-1"


def test_profile_job_versions_and_log(spark, root):
    work = tempfile.mkdtemp(prefix="sparkfold-job-")
    results, log = f"{work}/results", f"{work}/log"
    p1 = J.run_profile_job(spark, root, results, log, "job-a")
    p2 = J.run_profile_job(spark, root, results, log, "job-b")
    assert p1.endswith("passengers-results-1") and p2.endswith("passengers-results-2")
    entries = spark.read.parquet(log)
    state = {r.id: r for r in J.merged_status(entries).collect()}
    assert state["job-a"].status == "finished" and state["job-a"].result == "passengers-results-1"
    assert state["job-b"].current == 100
    assert entries.where(F.col("status") == "underway").count() == 22
    assert rows_of(spark.read.parquet(p1)) == rows_of(spark.read.parquet(p2))


def test_stored_profile(spark, root):
    assert_same(J.stored_profile(spark, root), root, PROFILE_COLLECTION_SQL)


def test_profile_job_logs_progress_in_order(spark, root):
    work = tempfile.mkdtemp(prefix="sparkfold-job-")
    J.run_profile_job(spark, root, f"{work}/results", f"{work}/log", "job-a")
    writes = spark.read.parquet(f"{work}/log").orderBy("seq").collect()
    assert len({w.seq for w in writes}) == len(writes)
    assert len({w.written_at for w in writes}) == len(writes)
    done = [w.current for w in writes if w.status == "underway"]
    assert done == sorted(set(done)) and done[-1] == 100


def test_profile_job_failure_is_logged(spark):
    work = tempfile.mkdtemp(prefix="sparkfold-job-")
    with pytest.raises(Exception):
        J.run_profile_job(spark, f"{work}/missing", f"{work}/results", f"{work}/log", "job-x")
    state = J.merged_status(spark.read.parquet(f"{work}/log")).collect()[0]
    assert state.status == "failed"


def test_sessionized_job_writes(spark, root):
    assert_same(J.sessionized_job_writes(spark, root), root, J.SESSIONIZED_JOB_WRITES_SQL)
