"""Background job status records: merged state, progress, timelines, and the
profiling job that writes numbered result sets and logs its status.

``job_updates`` is a log of partial writes: per job id, a null field means
"not supplied", and the write order is ``seq``.  Whole-row copies share a
``seq`` and merge to the same state, so merges need no de-duplication.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.operators import profiling, records, sequence
from sparkfold.operators.common import with_row
from sparkfold.plans.collection import KEYED_FIELDS, current_passengers
from sparkfold.session import workspace_root
from sparkfold.sources import sinks
from sparkfold.sources.staging import staged
from sparkfold.sources.tables import read_table

STATUS_FIELDS = ["current", "total", "status", "start_time", "result"]
RESULT_PREFIX = "passengers-results"
LOG_SCHEMA = ("seq long, id string, current long, total long, status string, "
              "start_time timestamp, result string, written_at timestamp")


def merged_status(updates: DataFrame) -> DataFrame:
    """Per id, each field from the highest-seq write that supplied it."""
    return records.merge_updates(updates, "id", "seq", STATUS_FIELDS)


def job_status(spark: SparkSession, root: str) -> DataFrame:
    return merged_status(read_table(spark, root, "job_updates")).select("id", *STATUS_FIELDS)


JOB_STATUS_SQL = "SELECT id, " + ", ".join(
    f"arg_max({c}, seq) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in STATUS_FIELDS
) + " FROM job_updates GROUP BY id"


def job_progress(spark: SparkSession, root: str) -> DataFrame:
    """Status, whole-percent progress, ended flag and result per job."""
    state = merged_status(read_table(spark, root, "job_updates"))
    percent = F.when(F.col("total") != 0,
                     F.floor(F.col("current") * 100 / F.col("total")).cast("long"))
    return state.select("id", "status", percent.alias("percent"),
                        F.col("status").isin("finished", "failed").alias("ended"), "result")


JOB_PROGRESS_SQL = f"""
SELECT id, status, CASE WHEN total <> 0 THEN CAST(floor(current * 100 / total) AS BIGINT) END AS percent,
       status IN ('finished', 'failed') AS ended, result
FROM ({JOB_STATUS_SQL}) AS s
"""


def unfinished_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Jobs neither finished nor failed, with their last progress and write time."""
    updates = read_table(spark, root, "job_updates")
    state = updates.groupBy("id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)
          for c in ("status", "current", "start_time")],
        F.max("written_at").alias("last_written_at"))
    return (state.where(~F.coalesce(F.col("status").isin("finished", "failed"), F.lit(False)))
                 .select("id", "status", "current", "start_time", "last_written_at"))


UNFINISHED_JOBS_SQL = f"""
SELECT s.id, s.status, s.current, s.start_time, w.last_written_at
FROM ({JOB_STATUS_SQL}) AS s
JOIN (SELECT id, max(written_at) AS last_written_at FROM job_updates GROUP BY id) AS w ON s.id = w.id
WHERE s.status IS NULL OR s.status NOT IN ('finished', 'failed')
"""


def job_durations(spark: SparkSession, root: str) -> DataFrame:
    """Finished jobs: start, finishing write time and duration in seconds."""
    updates = read_table(spark, root, "job_updates")
    state = updates.groupBy("id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c)
          for c in ("status", "start_time", "result")],
        F.max_by(F.col("written_at"), F.when(F.col("status") == "finished", F.col("seq")))
         .alias("finished_at"))
    duration = (F.unix_micros("finished_at") - F.unix_micros("start_time")) / F.lit(1e6)
    return (state.where(F.col("status") == "finished")
                 .select("id", "start_time", "finished_at", duration.alias("duration_sec"), "result"))


JOB_DURATIONS_SQL = f"""
SELECT s.id, s.start_time, f.finished_at,
       (epoch_us(f.finished_at) - epoch_us(s.start_time)) / 1e6 AS duration_sec, s.result
FROM ({JOB_STATUS_SQL}) AS s
JOIN (SELECT id, arg_max(written_at, seq) AS finished_at FROM job_updates
      WHERE status = 'finished' GROUP BY id) AS f ON s.id = f.id
WHERE s.status = 'finished'
"""


def job_lookup(spark: SparkSession, root: str, ids: Iterable[str] | DataFrame | None = None) -> DataFrame:
    """Merged status of the listed job ids (ids without writes give no row).

    Without ``ids`` the ids of the jobs that wrote a result are looked up,
    so the query follows the data.
    """
    updates = read_table(spark, root, "job_updates")
    if ids is None:
        ids = updates.where(F.col("result").isNotNull()).select("id")
    wanted = records.lookup(updates, "id", ids)
    return merged_status(wanted).select("id", *STATUS_FIELDS)


JOB_LOOKUP_SQL = f"""
SELECT * FROM ({JOB_STATUS_SQL}) AS s
WHERE id IN (SELECT id FROM job_updates WHERE result IS NOT NULL)
"""


def job_state_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The merged status record of every job as it stood after each write."""
    writes = read_table(spark, root, "job_updates").dropDuplicates(["seq"])
    replay = sequence.running_last_non_null(writes, "id", "seq", STATUS_FIELDS)
    return replay.select("seq", "written_at", "id", *STATUS_FIELDS)


JOB_STATE_TIMELINE_SQL = "SELECT seq, written_at, id, " + ", ".join(
    f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in STATUS_FIELDS) + """
FROM (SELECT DISTINCT * FROM job_updates) AS u
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def sessionized_job_writes(spark: SparkSession, root: str, stall_sec: float = 15.0) -> DataFrame:
    """Each job's status writes cut into sessions at silences over ``stall_sec`` seconds.

    A job is stuck when it has not ended and its last write lies further back
    from the newest write of the table than that.
    """
    writes = read_table(spark, root, "job_updates").dropDuplicates(["seq"]).select("id", "seq", "written_at", "status")
    micros = F.unix_micros("written_at")
    by_job = Window.partitionBy("id").orderBy("written_at", "seq")
    gap = (micros - F.lag(micros).over(by_job)) / 1e6
    cut = writes.withColumn("_gap", gap).withColumn(
        "session", F.sum(F.when(F.col("_gap").isNull() | (F.col("_gap") > stall_sec), 1).otherwise(0)).over(by_job))
    sessions = cut.groupBy("id", "session").agg(
        F.count(F.lit(1)).alias("writes"), F.min("written_at").alias("first_at"), F.max("written_at").alias("last_at"),
        F.coalesce(F.max(F.when(F.col("_gap") <= stall_sec, F.col("_gap"))), F.lit(0.0)).alias("longest_gap_sec"))
    ended = writes.groupBy("id").agg(F.max_by("status", F.when(F.col("status").isNotNull(), F.col("seq")))
                                      .isin("finished", "failed").alias("_ended"))
    joined = with_row(sessions.join(ended, "id"), writes.agg(F.max("written_at").alias("_newest")))
    following = F.lead("first_at").over(Window.partitionBy("id").orderBy("session"))
    until = F.coalesce(following, F.when(~F.coalesce("_ended", F.lit(False)), F.col("_newest")))
    silence = (F.unix_micros(until) - F.unix_micros("last_at")) / 1e6
    return (joined.withColumns({"silence_sec": silence, "_last": following.isNull()})
                  .select("id", "session", "writes", "first_at", "last_at", "longest_gap_sec", "silence_sec",
                          (F.col("_last") & F.coalesce(F.col("silence_sec") > stall_sec, F.lit(False))).alias("stuck")))


SESSIONIZED_JOB_WRITES_SQL = f"""
WITH w AS (SELECT DISTINCT * FROM job_updates),
g AS (SELECT id, seq, written_at, epoch_us(written_at) - epoch_us(lag(written_at) OVER j) AS gap
      FROM w WINDOW j AS (PARTITION BY id ORDER BY written_at, seq)),
c AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 15000000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY id ORDER BY written_at, seq) AS session FROM g),
s AS (SELECT id, CAST(session AS BIGINT) AS session, count(*) AS writes, min(written_at) AS first_at,
             max(written_at) AS last_at, coalesce(max(gap) FILTER (WHERE gap <= 15000000), 0) / 1e6 AS longest_gap_sec
      FROM c GROUP BY ALL),
n AS (SELECT s.*, lead(first_at) OVER (PARTITION BY s.id ORDER BY session) AS following,
             CASE WHEN coalesce(status IN ('finished', 'failed'), false) THEN NULL
                  ELSE (SELECT max(written_at) FROM w) END AS newest
      FROM s JOIN ({JOB_STATUS_SQL}) AS m USING (id))
SELECT id, session, writes, first_at, last_at, longest_gap_sec,
       (epoch_us(coalesce(following, newest)) - epoch_us(last_at)) / 1e6 AS silence_sec,
       following IS NULL AND coalesce(epoch_us(newest) - epoch_us(last_at) > 15000000, false) AS stuck
FROM n
"""


def latest_result_version(spark: SparkSession, root: str) -> DataFrame:
    """Highest written result number in the job log and the next result name."""
    results = read_table(spark, root, "job_updates").select("result")
    # A number beyond 64 bits is an error, not a result to pass over.
    number = F.regexp_extract("result", rf"^{RESULT_PREFIX}-([0-9]+)\z", 1)
    latest = (results.where(F.col("result").rlike(rf"^{RESULT_PREFIX}-[0-9]+\z"))
                     .agg(F.max(F.when(number != "", number).cast("long")).alias("latest_n")))
    return latest.select(
        "latest_n",
        F.concat(F.lit(RESULT_PREFIX + "-"),
                 F.coalesce(F.col("latest_n") + 1, F.lit(1)).cast("string")).alias("next_result"))


LATEST_RESULT_VERSION_SQL = f"""
SELECT max(n) AS latest_n, '{RESULT_PREFIX}-' || CAST(coalesce(max(n) + 1, 1) AS VARCHAR) AS next_result
FROM (SELECT CAST(regexp_extract(result, '^{RESULT_PREFIX}-([0-9]+)$', 1) AS BIGINT) AS n
      FROM job_updates WHERE regexp_full_match(result, '{RESULT_PREFIX}-[0-9]+')) AS r
"""


def _log(spark: SparkSession, log_path: str, row: tuple) -> None:
    """Append one status write (a partial update) to the job log.

    Writes are numbered by the clock with random low bits, so jobs that log at
    the same time need not agree on the next number.
    """
    now = dt.datetime.now(dt.timezone.utc)
    seq = int(now.timestamp() * 1e6) << 12 | secrets.randbits(12)
    sinks.append_collection(spark.createDataFrame([(seq, *row, now)], LOG_SCHEMA), log_path)


def run_profile_job(spark: SparkSession, collection_root: str, results_root: str,
                    log_path: str, job_id: str) -> str:
    """Profile every field of the current collection and store it as the next
    ``passengers-results-<n>`` under ``results_root``.

    Status writes go to ``log_path`` under ``job_id``: started, progress after
    each field, then finished with the result name; a failure is logged as
    failed and re-raised, never reported as finished.  The current records are
    written once; each field then reads only its own column of them.
    """
    start = dt.datetime.now(dt.timezone.utc)
    _log(spark, log_path, (job_id, 0, 100, "started", start, None))
    try:
        current = staged(current_passengers(spark, collection_root, KEYED_FIELDS).select(*KEYED_FIELDS), "to-profile")
        counts = []
        for done, field in enumerate(KEYED_FIELDS, 1):
            counts.append(staged(profiling.profile(current, [field], min_n=2), "field-profile"))
            _log(spark, log_path, (job_id, 100 * done // len(KEYED_FIELDS), None, "underway", None, None))
        # One write, so that readers find all fields or no version.
        path = sinks.write_versioned(reduce(DataFrame.unionByName, counts), results_root, RESULT_PREFIX)
    except Exception:
        _log(spark, log_path, (job_id, None, None, "failed", None, None))
        raise
    _log(spark, log_path, (job_id, None, None, "finished", None, path.rstrip("/").rsplit("/", 1)[-1]))
    return path


def stored_profile(spark: SparkSession, root: str) -> DataFrame:
    """Run the profile job in a folder of its own and read the result that it stored."""
    work = f"{workspace_root(spark)}/profile-job-{uuid.uuid4().hex}"
    run_profile_job(spark, root, f"{work}/results", f"{work}/log", "profile")
    return spark.read.parquet(sinks.latest_version_path(spark, f"{work}/results", RESULT_PREFIX))
