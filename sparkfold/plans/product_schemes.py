"""Products by the scheme that suits each pair, and blocks that suit its cells."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import blocked, matrix
from sparkfold.operators.components import connected_components
from sparkfold.plans.matrices import _COPIES_CTE, _STATS_CTE, PairCells, _pair_stats, store_products, stored_pair_cells
from sparkfold.session import workspace_root
from sparkfold.sources.sinks import replace_collection
from sparkfold.sources.staging import staged


def _staged_cells(spark: SparkSession, root: str) -> PairCells:
    """The cells of each side of all pairs, written once: every step below reads them again."""
    pc = stored_pair_cells(spark, root)
    return PairCells(pc.pairs, staged(pc.a, "cells-a"), staged(pc.b, "cells-b"))


def scheme_costs(pc: PairCells, stats: DataFrame) -> DataFrame:
    """Per pair the largest task of the plain and of the blocked scheme, and the scheme with the smaller one."""
    plain = matrix.inner_fanout(pc.a, pc.b, "pair_id").groupBy("pair_id").agg(F.max("pairs").alias("plain_task"))
    both = (pc.pairs.select("pair_id").join(plain, "pair_id", "left")
              .join(blocked.largest_block(stats, pc.a, pc.b), "pair_id", "left").fillna(0))
    return both.withColumn("strategy", F.when(F.col("blocked_task") < F.col("plain_task"), "blocked").otherwise("plain"))


def multiply_by_cost(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Multiply every pair by the scheme with the smaller largest task and report the choice.

    The choice is settled first.  Products are stored by pair in
    ``out_root/products``, each replacing the earlier one.
    """
    pc = _staged_cells(spark, root)
    stats = staged(_pair_stats(pc), "pair-stats")
    choice = staged(scheme_costs(pc, stats), "schemes")

    def chosen(cells: DataFrame, strategy: str) -> DataFrame:
        return cells.join(choice.where(F.col("strategy") == strategy).select("pair_id"), "pair_id", "left_semi")

    plain = matrix.multiply(chosen(pc.a, "plain"), chosen(pc.b, "plain"))
    in_blocks = blocked.multiply_blocked(blocked.block_cells(stats, chosen(pc.a, "blocked"), chosen(pc.b, "blocked")))
    out = out_root or f"{workspace_root(spark)}/by-cost-{uuid.uuid4().hex}"
    stored = store_products(plain.unionByName(in_blocks), pc.pairs, out)
    sums = stored.groupBy("pair_id").agg(F.count(F.lit(1)).alias("c_ct"), F.sqrt(matrix.square_sum()).alias("c_norm"))
    return (choice.join(sums, "pair_id", "left").fillna(0)
                  .select("pair_id", "plain_task", "blocked_task", "strategy", "c_ct", "c_norm"))


MULTIPLY_BY_COST_SQL = _COPIES_CTE + """,
plain AS (SELECT pair_id, max(n) AS t FROM (SELECT ca.pair_id, ca.col, count(*) AS n FROM ca JOIN cb
          ON ca.pair_id = cb.pair_id AND ca.col = cb."row" GROUP BY ALL) GROUP BY pair_id),
blk AS (SELECT pair_id, max(n) AS t FROM (SELECT a.pair_id, a.i, a.j, a.k, count(*) AS n FROM copies a JOIN copies b
        ON a.side = 'a' AND b.side = 'b' AND a.pair_id = b.pair_id AND a.i = b.i AND a.j = b.j AND a.k = b.k AND a.col = b."row"
        GROUP BY ALL) GROUP BY pair_id),
c AS (SELECT pair_id, count(*) AS n, sqrt(sum(val::DOUBLE * val)) AS norm FROM product GROUP BY pair_id)
SELECT p.pair_id, coalesce(plain.t, 0) AS plain_task, coalesce(blk.t, 0) AS blocked_task,
       CASE WHEN coalesce(blk.t, 0) < coalesce(plain.t, 0) THEN 'blocked' ELSE 'plain' END AS strategy,
       coalesce(c.n, 0) AS c_ct, coalesce(c.norm, 0) AS c_norm
FROM pairs p LEFT JOIN plain USING (pair_id) LEFT JOIN blk USING (pair_id) LEFT JOIN c USING (pair_id)
"""


def multiply_in_bands(pc: PairCells, stats: DataFrame, bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every product from the blocks that ``bands`` form, and per pair the cells of its largest and mean block."""
    copies = staged(blocked.first_copies(blocked.balanced_copies(bands, stats, pc.a, pc.b)), "banded-cells")
    return blocked.multiply_blocked(copies), blocked.balanced_load(stats, copies)


def balanced_blocks(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Multiply every pair in blocks whose borders follow its stored cells, and report the borders.

    Products are stored by pair in ``out_root/products``; ``out_root/block_load``
    says how many cells each pair's largest and mean block hold.
    """
    pc = _staged_cells(spark, root)
    out = out_root or f"{workspace_root(spark)}/balanced-{uuid.uuid4().hex}"
    stats = staged(_pair_stats(pc), "pair-stats")
    bands = staged(blocked.balanced_bands(stats, pc.a, pc.b), "bands")
    product, load = multiply_in_bands(pc, stats, bands)
    store_products(product, pc.pairs, out)
    replace_collection(load, f"{out}/block_load")
    return bands.groupBy("pair_id", "axis", "band").agg(
        F.min("index").alias("first_index"), F.max("index").alias("last_index"), F.sum("cells").alias("cells"))


BALANCED_BLOCKS_SQL = _STATS_CTE + """,
axes AS (SELECT pair_id, 'row' AS axis, "row" AS x FROM ca UNION ALL SELECT pair_id, 'inner', col FROM ca
         UNION ALL SELECT pair_id, 'col', col FROM cb UNION ALL SELECT pair_id, 'inner', "row" FROM cb),
counts AS (SELECT pair_id, axis, x, count(*) AS n FROM axes GROUP BY ALL),
placed AS (SELECT *, sum(n) OVER (PARTITION BY pair_id, axis ORDER BY x) - n AS before, sum(n) OVER (PARTITION BY pair_id, axis) AS t
           FROM counts),
banded AS (SELECT p.*, (CASE WHEN axis = 'inner' THEN 2 * g ELSE g END) * before // t + 1 AS band FROM placed p JOIN stats USING (pair_id))
SELECT pair_id, axis, CAST(band AS BIGINT) AS band, min(x) AS first_index, max(x) AS last_index, CAST(sum(n) AS BIGINT) AS cells
FROM banded GROUP BY pair_id, axis, band
"""


def independent_products(spark: SparkSession, root: str) -> DataFrame:
    """Parts of every product that share no row, inner index or column, each named by its smallest inner index."""
    pc = _staged_cells(spark, root)
    a = pc.a.select("pair_id", F.col("row").alias("outer"), F.col("col").alias("j"))
    b = pc.b.select("pair_id", F.col("col").alias("outer"), F.col("row").alias("j"))
    # Inner indexes that share a row or a column hang together through the smallest of them.
    links = None
    for side in (a, b):
        low = staged(side.groupBy("pair_id", "outer").agg(F.min("j").alias("low")), "lowest")
        found = side.join(low, ["pair_id", "outer"]).select(F.struct("pair_id", "j").alias("src"), F.struct("pair_id", F.col("low").alias("j")).alias("dst"))
        links = found if links is None else links.unionByName(found)
    roots = connected_components(links).select("id.pair_id", "id.j", F.col("root.j").alias("root"))
    fan = matrix.inner_fanout(pc.a, pc.b, "pair_id").join(roots, ["pair_id", "j"], "left").withColumn("part", F.coalesce("root", "j"))
    fan = staged(fan.drop("root"), "parts")
    sums = fan.groupBy("pair_id", "part").agg(F.count(F.lit(1)).alias("n_inner"), F.sum("a_cells").alias("a_cells"),
                                              F.sum("b_cells").alias("b_cells"), F.sum("pairs").alias("joined_pairs"))
    for side, name in ((a, "n_rows"), (b, "n_cols")):
        # All inner indexes of a row or column are in one part.
        one = side.groupBy("pair_id", "outer").agg(F.min("j").alias("j")).join(fan.select("pair_id", "j", "part"), ["pair_id", "j"])
        sums = sums.join(one.groupBy("pair_id", "part").agg(F.count(F.lit(1)).alias(name)), ["pair_id", "part"], "left")
    return sums.fillna(0).select("pair_id", "part", "n_rows", "n_inner", "n_cols", "a_cells", "b_cells", "joined_pairs")
