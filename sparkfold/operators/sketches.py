"""Frequent items with a guaranteed error bound (mergeable Misra-Gries).

Each task keeps at most ``k`` counters per group while it streams its rows;
when a group holds more, the (k+1)-th largest count is subtracted from all of
them and non-positive counters are dropped.  Summing the per-task summaries
per item (an ordinary keyed aggregation, spread over tasks by item) gives an
undercount of at most ``N / (k + 1)`` for every item, where ``N`` is the
group's total.  Choosing ``k + 1 >= 1 / eps`` and reporting items whose
summed count is at least ``(phi - eps) * N`` returns every item with share
``phi`` or more, none with share below ``phi - eps``, each within ``eps * N``.
No task ever holds more than ``k`` counters per group plus one Arrow batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counts: pd.DataFrame, group_cols: list[str], k: int) -> pd.DataFrame:
    """Misra-Gries reduction of exact counts to at most ``k`` counters per group."""
    if counts.empty:
        return counts
    counts = counts.sort_values(group_cols + ["count"], ascending=[True] * len(group_cols) + [False],
                                kind="stable")
    rank = counts.groupby(group_cols, dropna=False, sort=False).cumcount()
    over = counts[rank == k][group_cols + ["count"]].rename(columns={"count": "_cut"})
    if over.empty:
        return counts
    merged = counts.merge(over, on=group_cols, how="left")
    merged["count"] = merged["count"] - merged["_cut"].fillna(0).astype("int64")
    return merged[merged["count"] > 0].drop(columns="_cut")


def _summaries(group_cols: list[str], item_col: str, k: int):
    keys = group_cols + [item_col]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        for pdf in batches:
            if pdf.empty:
                continue
            exact = (pdf.groupby(keys, dropna=False, sort=False).size()
                        .rename("count").reset_index())
            if summary is not None:
                exact = (pd.concat([summary, exact])
                           .groupby(keys, dropna=False, sort=False)["count"].sum().reset_index())
            summary = _reduce(exact, group_cols, k)
        if summary is not None and not summary.empty:
            summary["count"] = summary["count"].astype("int64")
            yield summary[keys + ["count"]]

    return run


def frequent_items(df: DataFrame, group_cols: Sequence[str], item_col: str,
                   totals: DataFrame, phi: float, eps: float) -> DataFrame:
    """Items of share at least ``phi`` per group, counts within ``eps`` of the total.

    ``df`` holds one row per occurrence; ``totals`` one row per group with the
    group's total ``n``.  Returns ``group_cols``, ``item_col`` and
    ``approx_count`` (a lower bound of the exact count).
    """
    groups = list(group_cols)
    if not groups:
        # One group for the whole input: key it by a constant so the totals
        # join stays an equi-join on a one-row side.
        df = df.withColumn("_group", F.lit(0))
        totals = totals.withColumn("_group", F.lit(0))
        return frequent_items(df, ["_group"], item_col, totals, phi, eps).drop("_group")
    k = max(1, math.ceil(1.0 / eps))
    fields = [df.schema[c] for c in groups + [item_col]]
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in fields]
                          + [T.StructField("count", T.LongType(), False)])
    summaries = df.select(*groups, item_col).mapInPandas(_summaries(groups, item_col, k), schema)
    merged = summaries.groupBy(*groups, item_col).agg(F.sum("count").alias("approx_count"))
    joined = merged.join(totals.select(*groups, "n"), on=groups, how="inner")
    return (joined.where(F.col("approx_count") >= (phi - eps) * F.col("n"))
                  .select(*groups, item_col, F.col("approx_count").cast("long")))


def exact_top(df: DataFrame, item: str, k: int = 10, tracked: int = 20_000) -> DataFrame:
    """``item, count`` of the ``k`` most frequent values of a string column, ties broken by value, in two passes.

    The first pass keeps a sketch of ``tracked`` values per task and names
    candidates; the second counts only those.  So the many rare values are never
    shuffled.  If a value outside the candidates could reach the last place,
    everything is counted after all.  Nulls don't count.
    """
    values = df.select(F.col(item).alias("item")).where(F.col(item).isNotNull())
    wanted = min(tracked, 10 * k + 100)
    sketch = values.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(item, {wanted}, {tracked})").alias("top")).first()
    candidates = {entry["item"]: entry["count"] for entry in sketch.top or ()}
    # A sketch of frequent items is off by 3.5 / tracked of all rows at most.  Values it doesn't
    # name lie below twice that, or below the last of those it does.
    rest = 2 * 3.5 * sketch.n / tracked
    if len(candidates) == wanted:
        rest = max(rest, min(candidates.values()))
    counts = values.groupBy("item").agg(F.count(F.lit(1)).alias("count"))
    order = [F.desc("count"), F.asc("item")]
    if candidates:
        found = values.where(F.col("item").isin(list(candidates))).groupBy("item").agg(F.count(F.lit(1)).alias("count"))
        top = found.orderBy(*order).limit(k).collect()
        if len(top) == k and top[-1]["count"] > rest:
            return df.sparkSession.createDataFrame(top, "item string, count long")
    return counts.orderBy(*order).limit(k)
