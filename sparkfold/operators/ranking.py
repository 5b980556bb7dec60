"""Global 0-based positions without moving the whole table into one task.

A window without a partition key sends every row to one task.  Instead the
rows are range-partitioned by the order column (a distributed sort), each
partition numbers its own rows, and the row counts of the partitions (one
small row per partition) give every partition its starting offset.  The
partitioned rows are written once, so both steps see the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.sources.staging import staged


def global_position(df: DataFrame, order: str, name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row in ascending ``order``.

    ``order`` must be unique (ties would be numbered in no fixed order).
    """
    ranged = staged(df.repartitionByRange(order).withColumn("_part", F.spark_partition_id()), "ranged")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(order)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")
                                                        .rowsBetween(Window.unboundedPreceding, -1)))
                           .alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
                 .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local") - 1).cast("long"))
                 .drop("_part", "_local", "_offset"))


def running_total(df: DataFrame, position: str, value: str, name: str, by: Sequence[str] = (),
                  chunk_bits: int = 20) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to this one by ``position``, within ``by``.

    Rows are summed within chunks of positions; one row per chunk carries the
    totals of the chunks before it.
    """
    chunked = df.withColumn("_chunk", F.shiftright(position, chunk_bits))
    sums = chunked.groupBy(*by, "_chunk").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*by, "_chunk", F.sum("_sum").over(earlier).alias("_before"))
    within = Window.partitionBy(*by, "_chunk").orderBy(position).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (chunked.join(before, [*by, "_chunk"])
                   .withColumn(name, (F.coalesce("_before", F.lit(0)) + F.sum(value).over(within)).cast("long"))
                   .drop("_chunk", "_before"))
