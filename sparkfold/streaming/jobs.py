"""Streaming jobs: value counts, run report, job status, matrix cells, words.

Each function reads its table as a stream, runs it until the available input
is consumed (resuming from its checkpoint when one exists) and returns the
current result as a batch DataFrame.  ``out`` defaults to a folder in the
shared workspace derived from the source, so a rerun resumes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.text import words
from sparkfold.operators import matrix
from sparkfold.plans.jobs import STATUS_FIELDS
from sparkfold.sources.tables import read_table
from sparkfold.streaming.runner import current_state, run_updates, stream_folder, stream_table


def _out(spark, name, root, out):
    return (out or stream_folder(spark, name, root)).rstrip("/")


def value_counts_stream(spark: SparkSession, root: str, field: str = "sex", out: str | None = None,
                        max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Counts of one passenger field over the current collection, kept by a stream.

    The state holds per passengerid the value of its highest load_seq write
    seen so far, so late writes with a lower load_seq change nothing.
    """
    out = _out(spark, f"value_counts_{field}", root, out)
    writes = stream_table(spark, root, "passengers", max_files_per_trigger)
    latest = writes.groupBy("passengerid").agg(
        F.max("load_seq").alias("load_seq"),
        F.max_by(F.col(field), F.col("load_seq")).alias("val"))
    run_updates(latest, out, key=["passengerid"], compact_every=compact_every)
    state = current_state(spark, out, ["passengerid"], "passengerid string, load_seq long, val string")
    return (state.groupBy("val").agg(F.count(F.lit(1)).alias("count"))
                 .select(F.lit(field).alias("field"), "val", "count"))


def run_report_stream(spark: SparkSession, root: str, out: str | None = None,
                      max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Runs, timed runs and mean time per (n, nodes), kept by a stream."""
    out = _out(spark, "run_report", root, out)
    records = stream_table(spark, root, "run_stats", max_files_per_trigger)
    agg = records.groupBy("n", "nodes").agg(
        F.count(F.lit(1)).alias("runs"), F.count("elap_sec").alias("timed"),
        F.avg("elap_sec").alias("mean_sec"))
    run_updates(agg, out, key=["n", "nodes"], compact_every=compact_every)
    return current_state(spark, out, ["n", "nodes"],
                         "n long, nodes long, runs long, timed long, mean_sec double")


def job_status_stream(spark: SparkSession, root: str, out: str | None = None,
                      max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Each job's merged status record, kept by a stream; writes apply by seq."""
    out = _out(spark, "job_status", root, out)
    updates = stream_table(spark, root, "job_updates", max_files_per_trigger)
    agg = updates.groupBy("id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("seq"))).alias(c) for c in STATUS_FIELDS])
    run_updates(agg, out, key=["id"], compact_every=compact_every)
    return current_state(spark, out, ["id"], "id string, current long, total long, status string, "
                                             "start_time timestamp, result string")


def cell_state_stream(spark: SparkSession, root: str, out: str | None = None,
                      max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Each matrix's stored cells, kept by a stream of raw cell writes.

    Valid writes update the per-cell state by draw_id; out-of-range and
    null-value writes (and writes for unknown matrices) stream to
    ``out/quarantine``.
    """
    out = _out(spark, "cell_state", root, out)
    draws = stream_table(spark, root, "cell_draws", max_files_per_trigger)
    catalog = read_table(spark, root, "matrices").select("matrix_id", "n_rows", "n_cols")
    tagged = draws.join(catalog, "matrix_id", "left")
    valid = tagged.where(F.col("n_rows").isNotNull() & matrix.valid_draw())
    cells = valid.groupBy("matrix_id", "row", "col").agg(F.max_by("val", "draw_id").alias("val"))
    rejected = tagged.where(F.col("n_rows").isNull() | ~matrix.in_shape() | F.col("val").isNull()) \
                     .select("draw_id", "matrix_id", "row", "col", "val")
    run_updates(cells, out, side_outputs=[(rejected, f"{out}/quarantine")],
                key=["matrix_id", "row", "col"], compact_every=compact_every)
    return current_state(spark, out, ["matrix_id", "row", "col"],
                         "matrix_id long, row long, col long, val long")


def word_count_stream(spark: SparkSession, root: str, out: str | None = None,
                      max_files_per_trigger: int | None = None, compact_every: int = 20) -> DataFrame:
    """Running word counts over changelog lines, kept by a stream."""
    out = _out(spark, "word_count", root, out)
    lines = stream_table(spark, root, "changelog_lines", max_files_per_trigger)
    counts = (lines.select(F.explode(words("value")).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    run_updates(counts, out, key=["word"], compact_every=compact_every)
    return current_state(spark, out, ["word"], "word string, count long")
