"""Per-key replays over an ordered write log, split so no key lands whole in one task.

A plain window partitioned by key puts every write of a key into one task.
Here the log is cut into chunks of the global order (``order >> chunk_bits``);
windows run per ``(key, chunk)``, which bounds each window partition by the
chunk size, and a second, much smaller window over one summary row per
``(key, chunk)`` carries the state from earlier chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_BITS = 20


def _chunk(order: str, chunk_bits: int):
    return F.shiftright(F.col(order).cast("long"), chunk_bits).alias("_chunk")


def running_last_non_null(df: DataFrame, key: str, order: str, fields: Sequence[str],
                          chunk_bits: int = DEFAULT_CHUNK_BITS) -> DataFrame:
    """For every row, each field's last non-null value among the key's rows with
    ``order`` at or before this row (partial updates replayed in order).

    ``order`` must be unique per key.  Other columns of ``df`` pass through.
    """
    staged = df.withColumn("_chunk", _chunk(order, chunk_bits))
    within = Window.partitionBy(key, "_chunk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = staged.select(*[c for c in staged.columns if c not in fields],
                          *[F.last(F.col(c), ignorenulls=True).over(within).alias(c)
                            for c in fields])
    summary = staged.groupBy(key, "_chunk").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
          for c in fields])
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_chunk",
                           *[F.last(F.col(c), ignorenulls=True).over(before).alias("_carry_" + c)
                             for c in fields])
    joined = local.join(carry, on=[key, "_chunk"], how="left")
    return joined.select(*[c for c in local.columns if c not in fields and c != "_chunk"],
                         *[F.coalesce(F.col(c), F.col("_carry_" + c)).alias(c) for c in fields])


def previous_row(df: DataFrame, key: str, order: str, fields: Sequence[str],
                 chunk_bits: int = DEFAULT_CHUNK_BITS, prefix: str = "prev_") -> DataFrame:
    """Attach the values of the key's previous row (next lower ``order``).

    Adds ``prefix + field`` for every field and ``prefix + order``; all are
    null for a key's first row.
    """
    staged = df.withColumn("_chunk", _chunk(order, chunk_bits))
    cols = [order] + [c for c in fields if c != order]
    within = Window.partitionBy(key, "_chunk").orderBy(order)
    local = staged.select(*staged.columns,
                          *[F.lag(F.col(c)).over(within).alias(prefix + c) for c in cols],
                          F.row_number().over(within).alias("_rn"))
    last_in_chunk = staged.groupBy(key, "_chunk").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_last"))
    before = Window.partitionBy(key).orderBy("_chunk")
    carry = last_in_chunk.select(key, "_chunk", F.lag("_last").over(before).alias("_carry"))
    joined = local.join(carry, on=[key, "_chunk"], how="left")
    first = F.col("_rn") == 1
    return joined.select(
        *[c for c in staged.columns if c != "_chunk"],
        *[F.when(first, F.col("_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c)
          for c in cols])
