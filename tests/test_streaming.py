"""Streams must end equal to the batch jobs, across restarts and batch splits."""

import tempfile

from pyspark.sql import functions as F

from sparkfold.plans import collection, jobs, matrices, text
from sparkfold.streaming import jobs as S
from tests.conftest import rows_of

TABLES = ["passengers", "run_stats", "job_updates", "cell_draws", "matrices", "changelog_lines"]


def _split_copy(spark, root, dest, parts, only=None):
    """Copy tables into folders of several files, shuffled so writes arrive out of order."""
    for name in TABLES:
        df = spark.read.parquet(f"{root}/{name}.parquet")
        shuffled = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
        for p in range(parts):
            if only is not None and p not in only:
                continue
            (shuffled.where(F.col("_part") == p).drop("_part").coalesce(1)
                     .write.mode("append").parquet(f"{dest}/{name}.parquet"))


def test_streams_resume_after_stop(spark, root):
    src = tempfile.mkdtemp(prefix="sparkfold-src-")
    out = tempfile.mkdtemp(prefix="sparkfold-out-")
    _split_copy(spark, root, src, 3, only={0, 1})
    S.job_status_stream(spark, src, out=f"{out}/js", compact_every=1)
    S.word_count_stream(spark, src, out=f"{out}/wc", compact_every=1)
    S.value_counts_stream(spark, src, out=f"{out}/vc", max_files_per_trigger=1, compact_every=1)
    _split_copy(spark, root, src, 3, only={2})
    assert rows_of(S.job_status_stream(spark, src, out=f"{out}/js")) == rows_of(jobs.job_status(spark, root))
    assert rows_of(S.word_count_stream(spark, src, out=f"{out}/wc")) == \
        rows_of(text.changelog_word_counts(spark, root))
    assert rows_of(S.value_counts_stream(spark, src, out=f"{out}/vc")) == \
        rows_of(collection.field_value_counts(spark, root))
    # Snapshots were written and reads start from them.
    import os
    assert os.listdir(f"{out}/vc/snapshots")
    # A rerun with nothing new changes nothing.
    assert rows_of(S.word_count_stream(spark, src, out=f"{out}/wc")) == \
        rows_of(text.changelog_word_counts(spark, root))
