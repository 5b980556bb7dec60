"""Keyed record operators: last write wins, partial updates, lookups, previews.

A collection is a log of writes; a write carries a key and an order column
that is unique per key.  All reductions here are aggregations with a partial
(map-side) phase, so a key that holds a large share of the writes is reduced
inside every task before the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the whole record of the write with the highest ``order``.

    A later write replaces the earlier record entirely: a null in the winning
    write stays null.  ``max_by`` over a struct aggregates partially, so the
    plan is partial aggregate, exchange on the key, final aggregate.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    if order not in cols:
        cols = [order] + cols
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys)
              .agg(F.max_by(packed, F.col(order)).alias("_rec"))
              .select(*keys, *[F.col("_rec")[c].alias(c) for c in cols]))


def upsert(base: DataFrame, updates: DataFrame, key: str | Sequence[str],
           order: str) -> DataFrame:
    """Union stored records with new writes and keep the last write per key."""
    return latest_per_key(base.unionByName(updates, allowMissingColumns=True), key, order)


def merge_updates(changes: DataFrame, key: str, order: str,
                  fields: Sequence[str]) -> DataFrame:
    """Apply partial updates: per field, the value of the highest-order write
    that supplied it (null means "not supplied", never "cleared")."""
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
            for c in fields]
    return changes.groupBy(key).agg(*aggs)


def lookup(df: DataFrame, key: str, ids: DataFrame | Iterable[str]) -> DataFrame:
    """Fetch records by id: a literal ``IN`` list for a handful of ids, a
    ``left_semi`` join for a table of ids (an id listed twice yields one row)."""
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias(key)).where(F.col(key).isNotNull())
        return df.join(wanted, on=key, how="left_semi")
    values = list(dict.fromkeys(ids))
    if not values:
        return df.limit(0)
    return df.where(F.col(key).isin(values))


def preview(df: DataFrame, n: int, order: str | Sequence[str]) -> DataFrame:
    """The first ``n`` records by ``order``, numbered 1..n as ``position``.

    ``orderBy(...).limit(n)`` plans as TakeOrderedAndProject: each task keeps
    its own top n and only those reach the final merge.
    """
    orders = [order] if isinstance(order, str) else list(order)
    top = df.orderBy(*orders).limit(n)
    # The window sees only the n rows that survive the limit.
    return top.withColumn("position", F.row_number().over(Window.orderBy(*orders)).cast("int"))


def count_records(df: DataFrame, key: str) -> DataFrame:
    """Writes, distinct keys and rewrites (writes that replaced a record)."""
    return (df.agg(F.count(F.lit(1)).alias("writes"),
                   F.count_distinct(F.col(key)).alias("records"))
              .select("writes", "records",
                      (F.col("writes") - F.col("records")).alias("rewrites")))
