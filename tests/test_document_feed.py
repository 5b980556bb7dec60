"""Document totals from the change log."""

import os
import tempfile

from pyspark.sql import functions as F

from sparkfold.plans import document_feed as feed
from sparkfold.sources.tables import read_table
from tests.conftest import assert_same, rows_of


def test_totals_of_the_log(spark, root, odd_root):
    for folder in (root, odd_root):
        assert_same(feed.rollup_change_feed(spark, folder), folder, feed.ROLLUP_CHANGE_FEED_SQL)


def test_batches_in_any_order_give_the_same_totals(spark, root):
    log = read_table(spark, root, "document_changes")
    path = tempfile.mkdtemp(prefix="sparkfold-feed-") + "/totals"
    part = F.pmod(F.xxhash64("change_id"), F.lit(4))
    assert feed.apply_document_changes(log.where(part < 3), path, "first")
    # Late changes, some of them known, then a batch whose write was stopped.
    assert feed.apply_document_changes(log.where(part > 1), path, "late")
    assert rows_of(feed.document_totals(spark, path)) == rows_of(feed.rollup_change_feed(spark, root))
    assert feed.apply_document_changes(log.withColumn("change_id", -F.col("change_id") - 1), path, "stopped")
    os.remove(f"{path}/batch=stopped/_SUCCESS")
    assert not feed.apply_document_changes(log, path, "late")
    assert rows_of(feed.document_totals(spark, path)) == rows_of(feed.rollup_change_feed(spark, root))


def test_last_totals_count_the_remaining_documents(spark, root):
    log = feed.compact_changes(read_table(spark, root, "document_changes"))
    last = log.groupBy("doc_id").agg(F.max_by(F.struct("source", "tokens", "present"), "change_id").alias("v")).where("v.present")
    left = last.groupBy("v.source").agg(F.count(F.lit(1)).alias("docs"), F.sum("v.tokens").alias("tokens"))
    totals = feed.rollup_change_feed(spark, root).groupBy("source").agg(F.max_by(F.struct("docs", "tokens"), "month").alias("t"))
    assert rows_of(totals.select("source", "t.*").where("docs != 0")) == rows_of(left)
