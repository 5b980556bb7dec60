"""Document and word totals kept from a log of inserted, revised and deleted documents.

A change takes away the document's version before it and adds its own.  Stored
totals grow by batches: a batch keeps its changes without their texts, and the
totals it adds are the difference that these changes make to the documents they
touch.  Late changes, which belong before known ones, are therefore put right.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.text import word_count
from sparkfold.functions.time import utc_month
from sparkfold.operators.sequence import previous_row
from sparkfold.plans.text import WORD_REGEX_SQL
from sparkfold.session import workspace_root
from sparkfold.sources.batches import append_batch, is_finished, read_batches
from sparkfold.sources.staging import staged
from sparkfold.sources.tables import read_table

_TOTALS = ["docs_added", "docs_removed", "tokens_added", "tokens_removed"]
_VERSION = ["source", "tokens", "present"]
_CHANGE = "doc_id long, change_id long, month date, source string, tokens long, present boolean"
_STATE = f"kind string, {_CHANGE}, " + ", ".join(f"{name} long" for name in _TOTALS)


def compact_changes(changes: DataFrame) -> DataFrame:
    """``changes`` with the number of words instead of the text, each change once."""
    rows = changes.select("doc_id", "change_id", utc_month("changed_at").alias("month"), "source",
                          word_count("text").alias("tokens"), (~F.col("op").eqNullSafe("delete")).alias("present"))
    return rows.dropDuplicates(["change_id"])


def _movements(changes: DataFrame) -> DataFrame:
    """``month, source`` and what was added and taken away there by all ``changes``."""
    both = previous_row(changes, "doc_id", "change_id", _VERSION)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")

    def version(source: str, *sums: Column) -> Column:
        return F.struct(F.col(source).alias("source"), *[value.alias(name) for name, value in zip(_TOTALS, sums)])

    added = F.when(F.col("present"), version("source", one, none, F.col("tokens"), none))
    removed = F.when(F.col("prev_present"), version("prev_source", none, one, none, F.col("prev_tokens")))
    moved = both.select("month", F.explode(F.array_compact(F.array(added, removed))).alias("v")).select("month", "v.*")
    return moved.groupBy("month", "source").agg(*[F.sum(name).alias(name) for name in _TOTALS])


def apply_document_changes(changes: DataFrame, path: str, batch: str) -> bool:
    """Add a batch of changes to the totals at ``path``; False if it was added before.

    Only documents that the batch touches are counted anew, from their stored
    changes.  Changes that came with an earlier batch count once.
    """
    spark = changes.sparkSession
    if is_finished(spark, path, batch):
        return False
    known = read_batches(spark, path, _STATE).where("kind = 'change'").select("doc_id", "change_id", "month", *_VERSION)
    new = staged(compact_changes(changes).join(known.select("change_id"), "change_id", "left_anti"), "changes")
    touched = staged(known.join(new.select("doc_id").distinct(), "doc_id", "left_semi"), "touched")
    before = _movements(touched).select("month", "source", *[(-F.col(name)).alias(name) for name in _TOTALS])
    sums = (_movements(touched.unionByName(new)).unionByName(before)
            .groupBy("month", "source").agg(*[F.sum(name).alias(name) for name in _TOTALS]))
    rows = new.withColumn("kind", F.lit("change")).unionByName(sums.withColumn("kind", F.lit("total")), allowMissingColumns=True)
    return append_batch(rows, path, batch, partition_by=["kind"])


def document_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per month and source what was added and taken away, and what the source then holds."""
    sums = (read_batches(spark, path, _STATE).where("kind = 'total'").groupBy("month", "source")
            .agg(*[F.sum(name).alias(name) for name in _TOTALS]).where((F.col("docs_added") != 0) | (F.col("docs_removed") != 0)))
    # A source has one row per month here.
    so_far = Window.partitionBy("source").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sums.select("month", "source", *_TOTALS,
                       F.sum(F.col("docs_added") - F.col("docs_removed")).over(so_far).alias("docs"),
                       F.sum(F.col("tokens_added") - F.col("tokens_removed")).over(so_far).alias("tokens"))


def rollup_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Totals per month and source of the whole change log, kept in a folder of their own."""
    path = f"{workspace_root(spark)}/document-totals-{uuid.uuid4().hex}"
    apply_document_changes(read_table(spark, root, "document_changes"), path, "log")
    return document_totals(spark, path)


ROLLUP_CHANGE_FEED_SQL = f"""
WITH c AS (SELECT DISTINCT change_id, doc_id, date_trunc('month', changed_at)::DATE AS month, op <> 'delete' AS present, source,
                  coalesce(len(regexp_extract_all(text, '{WORD_REGEX_SQL}')), 0) AS tokens FROM document_changes),
v AS (SELECT *, lag(present) OVER d AS was, lag(source) OVER d AS old_source, lag(tokens) OVER d AS old_tokens
      FROM c WINDOW d AS (PARTITION BY doc_id ORDER BY change_id)),
m AS (SELECT month, source, 1 AS da, 0 AS dr, tokens AS ta, 0 AS tr FROM v WHERE present
      UNION ALL SELECT month, old_source, 0, 1, 0, old_tokens FROM v WHERE was),
s AS (SELECT month, source, sum(da) AS da, sum(dr) AS dr, sum(ta) AS ta, sum(tr) AS tr FROM m GROUP BY ALL)
SELECT month, source, CAST(da AS BIGINT) AS docs_added, CAST(dr AS BIGINT) AS docs_removed,
       CAST(ta AS BIGINT) AS tokens_added, CAST(tr AS BIGINT) AS tokens_removed,
       CAST(sum(da - dr) OVER w AS BIGINT) AS docs, CAST(sum(ta - tr) OVER w AS BIGINT) AS tokens
FROM s WINDOW w AS (PARTITION BY source ORDER BY month)
"""
