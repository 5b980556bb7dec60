"""Sparse matrix jobs over the matrix catalog and its raw cell writes.

``matrices`` lists every matrix with its shape, pair and side; ``cell_draws``
holds the raw random writes.  Clean cells are the last valid write per cell.
A product pairs side 'a' (M x N) with side 'b' (N x P) of the same
``pair_id``; cells are re-keyed by ``pair_id`` so all products run in one
join.
"""

from __future__ import annotations

import hashlib
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import blocked, generate, matrix, report, spectral
from sparkfold.operators.common import round_half_up
from sparkfold.session import workspace_root
from sparkfold.sources import sinks
from sparkfold.sources.batches import append_batch, read_batches
from sparkfold.sources.staging import staged
from sparkfold.sources.tables import read_table

# Largest matrices printed densely: columns and rows.
DENSE_MAX_COLS = 1000
DENSE_MAX_ROWS = 10000


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "matrices")


def clean_cells(spark: SparkSession, root: str) -> DataFrame:
    draws = read_table(spark, root, "cell_draws")
    return matrix.clean_cells(draws, catalog(spark, root))


def pairs(spark: SparkSession, root: str, check: bool = True) -> DataFrame:
    """One row per product: pair_id, a_id, b_id, m, n, p.

    With ``check``, a pair whose A.n_cols differs from B.n_rows fails the
    job that reads it (``raise_error`` in a filter, no extra job).
    """
    cat = catalog(spark, root)
    a = cat.where(F.col("side") == "a").select("pair_id", F.col("matrix_id").alias("a_id"),
                                               F.col("n_rows").alias("m"), F.col("n_cols").alias("n"))
    b = cat.where(F.col("side") == "b").select("pair_id", F.col("matrix_id").alias("b_id"),
                                               F.col("n_rows").alias("b_rows"), F.col("n_cols").alias("p"))
    joined = a.join(b, "pair_id")
    if check:
        refusal = F.raise_error(F.concat(F.lit("shapes do not conform in pair "), F.col("pair_id").cast("string")))
        joined = joined.where(F.when(F.col("n") == F.col("b_rows"), F.lit(True)).otherwise(refusal.cast("boolean")))
    return joined.select("pair_id", "a_id", "b_id", "m", "n", "p")


@dataclass
class PairCells:
    """Cells of every product's two sides, keyed by pair_id, with the pairs."""
    pairs: DataFrame
    a: DataFrame
    b: DataFrame


def pair_cells(spark: SparkSession, root: str, cells: DataFrame | None = None,
               where=None) -> PairCells:
    """Clean cells of side 'a' and side 'b' re-keyed by pair_id.

    ``where`` filters the pairs (for instance square ones); the filter is
    applied to the pair catalog before the cells are joined to it.
    """
    pr = pairs(spark, root)
    if where is not None:
        pr = pr.where(where)
    cells = cells if cells is not None else clean_cells(spark, root)
    sides = pr.select("pair_id", "a_id", "b_id")
    a = cells.join(sides.select("pair_id", F.col("a_id").alias("matrix_id")), "matrix_id") \
             .select("pair_id", "row", "col", "val")
    b = cells.join(sides.select("pair_id", F.col("b_id").alias("matrix_id")), "matrix_id") \
             .select("pair_id", "row", "col", "val")
    return PairCells(pr, a, b)


def stored_pair_cells(spark: SparkSession, root: str) -> PairCells:
    """``pair_cells`` of cells that are cleaned and written once, for jobs that read them in several steps."""
    return pair_cells(spark, root, staged(clean_cells(spark, root), "cells"))


# ---------------------------------------------------------------- cells

def collapse_cell_draws(spark: SparkSession, root: str) -> DataFrame:
    return clean_cells(spark, root).select("matrix_id", "row", "col", "val")


def collapse_cell_draws_job(spark: SparkSession, root: str, cells_path: str,
                            quarantine_path: str) -> None:
    """Store each matrix's clean cells, replacing that matrix's earlier cells, and
    append the rejected writes that the quarantine collection doesn't hold yet."""
    sinks.replace_partitions(collapse_cell_draws(spark, root), cells_path, "matrix_id", covered=catalog(spark, root))
    rejected = cell_draw_quarantine(spark, root)
    held = read_batches(spark, quarantine_path, "draw_id long").select("draw_id")
    new = staged(rejected.join(held, "draw_id", "left_anti"), "rejected")
    last = new.agg(F.max("draw_id")).first()[0]
    if last is not None:
        append_batch(new, quarantine_path, f"to-{last}")


_CLEAN_CTE = """
WITH valid AS (
  SELECT d.draw_id, d.matrix_id, d."row", d.col, d.val FROM cell_draws d JOIN matrices m USING (matrix_id)
  WHERE d.val IS NOT NULL AND d.val <> 0 AND d."row" BETWEEN 1 AND m.n_rows AND d.col BETWEEN 1 AND m.n_cols),
clean AS (SELECT matrix_id, "row", col, arg_max(val, draw_id) AS val FROM valid GROUP BY matrix_id, "row", col),
pairs AS (SELECT a.pair_id, a.matrix_id AS a_id, b.matrix_id AS b_id, a.n_rows AS m, a.n_cols AS n, b.n_cols AS p
          FROM matrices a JOIN matrices b ON a.pair_id = b.pair_id AND a.side = 'a' AND b.side = 'b'),
ca AS (SELECT p.pair_id, c."row", c.col, c.val FROM clean c JOIN pairs p ON c.matrix_id = p.a_id),
cb AS (SELECT p.pair_id, c."row", c.col, c.val FROM clean c JOIN pairs p ON c.matrix_id = p.b_id),
product AS (SELECT ca.pair_id, ca."row", cb.col, CAST(sum(ca.val * cb.val) AS BIGINT) AS val
            FROM ca JOIN cb ON ca.pair_id = cb.pair_id AND ca.col = cb."row"
            GROUP BY ca.pair_id, ca."row", cb.col HAVING sum(ca.val * cb.val) <> 0)
"""

COLLAPSE_CELL_DRAWS_SQL = _CLEAN_CTE + 'SELECT matrix_id, "row", col, val FROM clean'


def cell_draw_quarantine(spark: SparkSession, root: str) -> DataFrame:
    draws = read_table(spark, root, "cell_draws")
    return matrix.quarantine(draws, catalog(spark, root))


CELL_DRAW_QUARANTINE_SQL = """
SELECT DISTINCT ON (draw_id) draw_id, matrix_id, "row", col, val, reason FROM (
  SELECT d.*, CASE WHEN m.matrix_id IS NULL THEN 'unknown_matrix'
                   WHEN d."row" < 1 OR d."row" > m.n_rows OR d.col < 1 OR d.col > m.n_cols THEN 'out_of_range'
                   WHEN d.val IS NULL THEN 'null_value' END AS reason
  FROM cell_draws d LEFT JOIN matrices m USING (matrix_id)) AS t
WHERE reason IS NOT NULL
"""


def with_cell_id(spark: SparkSession, root: str) -> DataFrame:
    return matrix.with_cell_id(clean_cells(spark, root)).select("matrix_id", "row", "col", "val", "cell_id")


WITH_CELL_ID_SQL = _CLEAN_CTE + """SELECT matrix_id, "row", col, val,
  CAST("row" AS VARCHAR) || '-' || CAST(col AS VARCHAR) AS cell_id FROM clean"""


def sparsity_norms(spark: SparkSession, root: str) -> DataFrame:
    return matrix.sparsity_norms(clean_cells(spark, root), catalog(spark, root))


SPARSITY_NORMS_SQL = _CLEAN_CTE + """
SELECT m.matrix_id, coalesce(s.nnz, 0) AS nnz, m.n_rows * m.n_cols - coalesce(s.nnz, 0) AS zeros,
       coalesce(s.nnz, 0) / (m.n_rows * m.n_cols)::DOUBLE AS density, sqrt(coalesce(s.sq, 0)) AS norm
FROM matrices m LEFT JOIN (SELECT matrix_id, count(*) AS nnz, sum(val * val) AS sq FROM clean GROUP BY matrix_id) s
USING (matrix_id)
"""


def draw_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog matrix: draws requested, written, zero, null, out of range,
    stored and overwritten."""
    cat = catalog(spark, root)
    shapes = cat.select("matrix_id", "n_rows", "n_cols")
    writes = (read_table(spark, root, "cell_draws")
              .select("draw_id", "matrix_id", "row", "col", "val")
              .dropDuplicates(["draw_id"])
              .join(shapes, "matrix_id"))
    counts = writes.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("draws"),
        F.count_if(F.col("val") == 0).alias("zero_draws"),
        F.count_if(F.col("val").isNull()).alias("null_draws"),
        F.count_if(~matrix.in_shape()).alias("out_of_range"),
        F.count_if(matrix.valid_draw()).alias("_valid"))
    cells = matrix.clean_cells(read_table(spark, root, "cell_draws"), cat) \
        .groupBy("matrix_id").agg(F.count(F.lit(1)).alias("cells"))
    out = cat.select("matrix_id", "target_draws").join(counts, "matrix_id", "left").join(cells, "matrix_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "matrix_id", "target_draws",
        *[F.coalesce(F.col(c), zero).cast("long").alias(c)
          for c in ("draws", "zero_draws", "null_draws", "out_of_range", "cells")],
        (F.coalesce("_valid", zero) - F.coalesce("cells", zero)).cast("long").alias("overwritten"))


DRAW_SURVIVAL_SQL = _CLEAN_CTE + """,
w AS (SELECT DISTINCT ON (draw_id) d.*, m.n_rows, m.n_cols FROM cell_draws d JOIN matrices m USING (matrix_id)),
c AS (SELECT matrix_id, count(*) AS draws, count(*) FILTER (WHERE val = 0) AS zero_draws,
             count(*) FILTER (WHERE val IS NULL) AS null_draws,
             count(*) FILTER (WHERE NOT ("row" BETWEEN 1 AND n_rows AND col BETWEEN 1 AND n_cols)) AS out_of_range,
             count(*) FILTER (WHERE val IS NOT NULL AND val <> 0 AND "row" BETWEEN 1 AND n_rows
                              AND col BETWEEN 1 AND n_cols) AS valid
      FROM w GROUP BY matrix_id),
s AS (SELECT matrix_id, count(*) AS cells FROM clean GROUP BY matrix_id)
SELECT m.matrix_id, m.target_draws, coalesce(draws, 0) AS draws, coalesce(zero_draws, 0) AS zero_draws,
       coalesce(null_draws, 0) AS null_draws, coalesce(out_of_range, 0) AS out_of_range,
       coalesce(cells, 0) AS cells, coalesce(valid, 0) - coalesce(cells, 0) AS overwritten
FROM matrices m LEFT JOIN c USING (matrix_id) LEFT JOIN s USING (matrix_id)
"""


def row_nnz_distribution(spark: SparkSession, root: str) -> DataFrame:
    return matrix.row_nnz_distribution(clean_cells(spark, root))


ROW_NNZ_DISTRIBUTION_SQL = _CLEAN_CTE + """
SELECT matrix_id, cells_in_row, count(*) AS "rows"
FROM (SELECT matrix_id, "row", count(*) AS cells_in_row FROM clean GROUP BY matrix_id, "row") AS r
GROUP BY matrix_id, cells_in_row
"""


# ---------------------------------------------------------------- products

def multiply_pairs(spark: SparkSession, root: str, hot_pairs: int | None = matrix.TASK_PAIRS) -> DataFrame:
    """Non-zero cells of every catalogued product."""
    pc = pair_cells(spark, root)
    return matrix.multiply(pc.a, pc.b, "pair_id", hot_pairs)


MULTIPLY_PAIRS_SQL = _CLEAN_CTE + 'SELECT pair_id, "row", col, val FROM product'

def _is_square():
    return (F.col("m") == F.col("n")) & (F.col("n") == F.col("p"))


def multiply_square(spark: SparkSession, root: str) -> DataFrame:
    """Products of the square pairs (M = N = P) of the size sweep."""
    pc = pair_cells(spark, root, where=_is_square())
    return matrix.multiply(pc.a, pc.b, "pair_id")


MULTIPLY_SQUARE_SQL = _CLEAN_CTE + """SELECT pr.pair_id, pr."row", pr.col, pr.val FROM product pr
JOIN pairs USING (pair_id) WHERE m = n AND n = p"""


def multiply_rect(spark: SparkSession, root: str) -> DataFrame:
    """Products of the rectangular pairs (M, N, P not all equal)."""
    pc = pair_cells(spark, root, where=~_is_square())
    return matrix.multiply(pc.a, pc.b, "pair_id")


MULTIPLY_RECT_SQL = _CLEAN_CTE + """SELECT pr.pair_id, pr."row", pr.col, pr.val FROM product pr
JOIN pairs USING (pair_id) WHERE NOT (m = n AND n = p)"""


def lineitem_matrices(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """A (order x part) and B (part x supplier) from the order lines.

    q is the quantity truncated to an integer and each cell sums
    ``pmod(q, 20) - 10`` over its lines; zero sums are dropped.  B uses only
    lines with l_linenumber = 1.
    """
    lines = read_table(spark, root, "lineitem").select(
        "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity")
    term = F.pmod(F.col("l_quantity").cast("long"), F.lit(20)) - 10
    a = (lines.where(F.col("l_orderkey").isNotNull() & F.col("l_partkey").isNotNull()
                     & F.col("l_quantity").isNotNull())
              .groupBy((F.col("l_orderkey") + 1).alias("row"), (F.col("l_partkey") + 1).alias("col"))
              .agg(F.sum(term).alias("val")).where(F.col("val") != 0))
    b = (lines.where((F.col("l_linenumber") == 1) & F.col("l_partkey").isNotNull()
                     & F.col("l_suppkey").isNotNull() & F.col("l_quantity").isNotNull())
              .groupBy((F.col("l_partkey") + 1).alias("row"), (F.col("l_suppkey") + 1).alias("col"))
              .agg(F.sum(term).alias("val")).where(F.col("val") != 0))
    return a, b


def lineitem_matrix_product(spark: SparkSession, root: str) -> DataFrame:
    a, b = lineitem_matrices(spark, root)
    key = F.lit(0).cast("long").alias("pair_id")
    product = matrix.multiply(a.select(key, "row", "col", "val"), b.select(key, "row", "col", "val"))
    return product.select("row", "col", "val")


LINEITEM_MATRIX_PRODUCT_SQL = """
WITH li AS (SELECT * FROM lineitem WHERE l_quantity IS NOT NULL),
a AS (SELECT l_orderkey + 1 AS "row", l_partkey + 1 AS col,
             sum(((CAST(trunc(l_quantity) AS BIGINT) % 20) + 20) % 20 - 10) AS val
      FROM li WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL GROUP BY ALL),
b AS (SELECT l_partkey + 1 AS "row", l_suppkey + 1 AS col,
             sum(((CAST(trunc(l_quantity) AS BIGINT) % 20) + 20) % 20 - 10) AS val
      FROM li WHERE l_linenumber = 1 AND l_partkey IS NOT NULL AND l_suppkey IS NOT NULL GROUP BY ALL)
SELECT a."row", b.col, CAST(sum(a.val * b.val) AS BIGINT) AS val
FROM a JOIN b ON a.col = b."row" WHERE a.val <> 0 AND b.val <> 0
GROUP BY a."row", b.col HAVING sum(a.val * b.val) <> 0
"""


# ---------------------------------------------------------------- block scheme

def _pair_stats(pc: PairCells) -> DataFrame:
    return blocked.pair_stats(pc.pairs.select("pair_id", "m", "n", "p"), pc.a, pc.b)


def pair_stats(spark: SparkSession, root: str) -> DataFrame:
    return _pair_stats(pair_cells(spark, root)).select("pair_id", "a_ct", "b_ct", "d", "g", "grp_size")


_STATS_CTE = _CLEAN_CTE + """,
cnt AS (SELECT p.pair_id, p.m, p.n, p.p,
               (SELECT count(*) FROM ca WHERE ca.pair_id = p.pair_id) AS a_ct,
               (SELECT count(*) FROM cb WHERE cb.pair_id = p.pair_id) AS b_ct FROM pairs p),
st0 AS (SELECT *, (a_ct + b_ct) / (m * n + n * p)::DOUBLE AS d, greatest(m, n, p) AS l FROM cnt),
st AS (SELECT *, greatest(CAST(round(pow(d * l * l / 2, 0.25)) AS BIGINT), 1) AS g FROM st0),
stats AS (SELECT *, CAST(ceil(l / g::DOUBLE) AS BIGINT) AS grp_size FROM st)
"""

PAIR_STATS_SQL = _STATS_CTE + "SELECT pair_id, a_ct, b_ct, d, g, grp_size FROM stats"


def block_cells(spark: SparkSession, root: str) -> DataFrame:
    pc = pair_cells(spark, root)
    return blocked.block_cells(_pair_stats(pc), pc.a, pc.b)


_COPIES_CTE = _STATS_CTE + """,
copies AS (
  SELECT ca.pair_id, 'a' AS side, CAST(ceil(ca."row" / s.grp_size::DOUBLE) AS BIGINT) AS i,
         CAST(ceil(2 * ca.col / s.grp_size::DOUBLE) AS BIGINT) AS j, k.k, ca."row", ca.col, ca.val
  FROM ca JOIN stats s USING (pair_id), LATERAL (SELECT unnest(range(1, s.g + 2)) AS k) AS k
  UNION ALL
  SELECT cb.pair_id, 'b', i.i, CAST(ceil(2 * cb."row" / s.grp_size::DOUBLE) AS BIGINT),
         CAST(ceil(cb.col / s.grp_size::DOUBLE) AS BIGINT), cb."row", cb.col, cb.val
  FROM cb JOIN stats s USING (pair_id), LATERAL (SELECT unnest(range(1, s.g + 2)) AS i) AS i)
"""

BLOCK_CELLS_SQL = _COPIES_CTE + 'SELECT pair_id, side, i, j, k, "row", col, val FROM copies'


def block_products(spark: SparkSession, root: str) -> DataFrame:
    return blocked.block_products(block_cells(spark, root))


BLOCK_PRODUCTS_SQL = _COPIES_CTE + """
SELECT a.pair_id, a.i, a.j, a.k, a."row", b.col, CAST(sum(a.val * b.val) AS BIGINT) AS val
FROM copies a JOIN copies b ON a.side = 'a' AND b.side = 'b' AND a.pair_id = b.pair_id
  AND a.i = b.i AND a.j = b.j AND a.k = b.k AND a.col = b."row"
GROUP BY a.pair_id, a.i, a.j, a.k, a."row", b.col HAVING sum(a.val * b.val) <> 0
"""


def multiply_blocked(spark: SparkSession, root: str) -> DataFrame:
    """Every product through the block scheme; equals multiply_pairs."""
    return blocked.multiply_blocked(block_cells(spark, root))


def block_load(spark: SparkSession, root: str) -> DataFrame:
    pc = pair_cells(spark, root)
    return blocked.block_load(_pair_stats(pc), pc.a, pc.b)


BLOCK_LOAD_SQL = _COPIES_CTE + """
SELECT s.pair_id, (s.a_ct + s.b_ct) * (s.g + 1) AS copies, coalesce(bl.blocks, 0) AS blocks,
       CASE WHEN coalesce(bl.blocks, 0) > 0 THEN (s.a_ct + s.b_ct) * (s.g + 1) // bl.blocks END AS grp_cnt_avg
FROM stats s LEFT JOIN (SELECT pair_id, count(*) AS blocks FROM (SELECT DISTINCT pair_id, i, j, k FROM copies) t
                        GROUP BY pair_id) bl USING (pair_id)
"""


# ---------------------------------------------------------------- statistics

def _summary(pc: PairCells, product: DataFrame) -> DataFrame:
    stats = _pair_stats(pc)
    load = blocked.block_load(stats, pc.a, pc.b).select("pair_id", "grp_cnt_avg")
    a_sq = pc.a.groupBy("pair_id").agg(matrix.square_sum().alias("a_sq"))
    b_sq = pc.b.groupBy("pair_id").agg(matrix.square_sum().alias("b_sq"))
    c = product.groupBy("pair_id").agg(F.count(F.lit(1)).alias("c_ct"),
                                       matrix.square_sum().alias("c_sq"))
    t = (stats.join(a_sq, "pair_id", "left").join(b_sq, "pair_id", "left")
              .join(c, "pair_id", "left").join(load, "pair_id", "left"))

    def norm(c):
        return F.sqrt(F.coalesce(F.col(c), F.lit(0)).cast("double"))

    square = (F.col("m") == F.col("n")) & (F.col("n") == F.col("p"))
    pooled = (F.col("a_ct") + F.col("b_ct")).cast("double")
    c_ct = F.coalesce("c_ct", F.lit(0)).cast("long")
    return t.select(
        "pair_id", "g", "n", "d",
        F.when(square, F.col("n") * F.col("n")).alias("nn"),
        F.when(square, F.col("g") * F.col("g")).alias("gg"),
        F.when(square, round_half_up(pooled / 2)).alias("dnn"),
        F.when(square, round_half_up(pooled / (2 * F.col("g") * F.col("g")))).alias("dnn_gg"),
        F.when(~square, F.col("m")).alias("m"),
        F.when(~square, F.col("p")).alias("p"),
        (F.col("a_ct") / (F.col("m") * F.col("n")).cast("double")).alias("a_den"),
        (F.col("b_ct") / (F.col("n") * F.col("p")).cast("double")).alias("b_den"),
        (c_ct / (F.col("m") * F.col("p")).cast("double")).alias("c_den"),
        F.when(F.col("d") != 0, (c_ct / (F.col("m") * F.col("p")).cast("double")) / F.col("d")).alias("rel_den"),
        F.sqrt(norm("a_sq") * norm("b_sq")).alias("ab_norm"),
        norm("a_sq").alias("a_norm"), norm("b_sq").alias("b_norm"), norm("c_sq").alias("c_norm"),
        "a_ct", "b_ct", c_ct.alias("c_ct"), "grp_cnt_avg")


SUMMARY_COLUMNS = ["pair_id", "g", "n", "d", "nn", "gg", "dnn", "dnn_gg", "m", "p", "a_den", "b_den",
                   "c_den", "rel_den", "ab_norm", "a_norm", "b_norm", "c_norm", "a_ct", "b_ct", "c_ct",
                   "grp_cnt_avg"]


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """One statistics record per product, as stored with each run."""
    pc = stored_pair_cells(spark, root)
    return _summary(pc, matrix.multiply(pc.a, pc.b, "pair_id")).select(*SUMMARY_COLUMNS)


PRODUCT_SUMMARY_SQL = _COPIES_CTE + """,
load AS (SELECT s.pair_id, CASE WHEN coalesce(bl.blocks, 0) > 0 THEN (s.a_ct + s.b_ct) * (s.g + 1) // bl.blocks END AS grp_cnt_avg
         FROM stats s LEFT JOIN (SELECT pair_id, count(*) AS blocks FROM (SELECT DISTINCT pair_id, i, j, k FROM copies) t
                                 GROUP BY pair_id) bl USING (pair_id)),
sq AS (SELECT s.pair_id,
         (SELECT sum(val * val) FROM ca WHERE ca.pair_id = s.pair_id) AS a_sq,
         (SELECT sum(val * val) FROM cb WHERE cb.pair_id = s.pair_id) AS b_sq,
         (SELECT count(*) FROM product pr WHERE pr.pair_id = s.pair_id) AS c_ct,
         (SELECT sum(val * val) FROM product pr WHERE pr.pair_id = s.pair_id) AS c_sq FROM stats s)
SELECT s.pair_id, s.g, s.n, s.d,
  CASE WHEN s.m = s.n AND s.n = s.p THEN s.n * s.n END AS nn,
  CASE WHEN s.m = s.n AND s.n = s.p THEN s.g * s.g END AS gg,
  CASE WHEN s.m = s.n AND s.n = s.p THEN CAST(round((s.a_ct + s.b_ct) / 2.0) AS BIGINT) END AS dnn,
  CASE WHEN s.m = s.n AND s.n = s.p THEN CAST(round((s.a_ct + s.b_ct) / (2.0 * s.g * s.g)) AS BIGINT) END AS dnn_gg,
  CASE WHEN NOT (s.m = s.n AND s.n = s.p) THEN s.m END AS m,
  CASE WHEN NOT (s.m = s.n AND s.n = s.p) THEN s.p END AS p,
  s.a_ct / (s.m * s.n)::DOUBLE AS a_den, s.b_ct / (s.n * s.p)::DOUBLE AS b_den,
  q.c_ct / (s.m * s.p)::DOUBLE AS c_den,
  CASE WHEN s.d <> 0 THEN q.c_ct / (s.m * s.p)::DOUBLE / s.d END AS rel_den,
  sqrt(sqrt(coalesce(q.a_sq, 0)) * sqrt(coalesce(q.b_sq, 0))) AS ab_norm,
  sqrt(coalesce(q.a_sq, 0)) AS a_norm, sqrt(coalesce(q.b_sq, 0)) AS b_norm, sqrt(coalesce(q.c_sq, 0)) AS c_norm,
  s.a_ct, s.b_ct, q.c_ct, l.grp_cnt_avg
FROM stats s JOIN sq q USING (pair_id) JOIN load l USING (pair_id)
"""


def inner_index_fanout(spark: SparkSession, root: str) -> DataFrame:
    pc = pair_cells(spark, root)
    return matrix.inner_fanout(pc.a, pc.b, "pair_id")


INNER_INDEX_FANOUT_SQL = _CLEAN_CTE + """
SELECT coalesce(x.pair_id, y.pair_id) AS pair_id, coalesce(x.j, y.j) AS j,
       coalesce(x.a_cells, 0) AS a_cells, coalesce(y.b_cells, 0) AS b_cells,
       coalesce(x.a_cells, 0) * coalesce(y.b_cells, 0) AS pairs
FROM (SELECT pair_id, col AS j, count(*) AS a_cells FROM ca GROUP BY ALL) x
FULL JOIN (SELECT pair_id, "row" AS j, count(*) AS b_cells FROM cb GROUP BY ALL) y
ON x.pair_id = y.pair_id AND x.j = y.j
"""


def product_work_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Joined cell pairs in total and at the busiest inner index, and c_ct."""
    pc = stored_pair_cells(spark, root)
    # Inner indexes with equally many cell pairs are counted together first, and the smallest stands for them.
    fan = (matrix.inner_fanout(pc.a, pc.b, "pair_id").groupBy("pair_id", "pairs")
           .agg(F.sum("pairs").alias("joined"), F.min("j").alias("j")))
    work = fan.groupBy("pair_id").agg(
        F.sum("joined").alias("joined_pairs"),
        F.max("pairs").alias("max_pairs"),
        F.max_by(F.when(F.col("pairs") > 0, F.col("j")), "pairs").alias("busiest_j"))
    c = matrix.multiply(pc.a, pc.b, "pair_id").groupBy("pair_id").agg(F.count(F.lit(1)).alias("c_ct"))
    zero = F.lit(0).cast("long")
    return (pc.pairs.select("pair_id").join(work, "pair_id", "left").join(c, "pair_id", "left")
              .select("pair_id", F.coalesce("joined_pairs", zero).cast("long").alias("joined_pairs"),
                      F.coalesce("max_pairs", zero).cast("long").alias("max_pairs"), "busiest_j",
                      F.coalesce("c_ct", zero).cast("long").alias("c_ct")))


PRODUCT_WORK_ESTIMATE_SQL = _CLEAN_CTE + """,
fan AS (SELECT coalesce(x.pair_id, y.pair_id) AS pair_id, coalesce(x.j, y.j) AS j,
               coalesce(x.a_cells, 0) * coalesce(y.b_cells, 0) AS pairs
        FROM (SELECT pair_id, col AS j, count(*) AS a_cells FROM ca GROUP BY ALL) x
        FULL JOIN (SELECT pair_id, "row" AS j, count(*) AS b_cells FROM cb GROUP BY ALL) y
        ON x.pair_id = y.pair_id AND x.j = y.j),
w AS (SELECT pair_id, sum(pairs) AS joined_pairs, max(pairs) AS max_pairs,
             arg_min(j, (-pairs, j)) FILTER (WHERE pairs > 0) AS busiest_j FROM fan GROUP BY pair_id),
c AS (SELECT pair_id, count(*) AS c_ct FROM product GROUP BY pair_id)
SELECT p.pair_id, CAST(coalesce(joined_pairs, 0) AS BIGINT) AS joined_pairs,
       coalesce(max_pairs, 0) AS max_pairs, busiest_j, coalesce(c_ct, 0) AS c_ct
FROM pairs p LEFT JOIN w USING (pair_id) LEFT JOIN c USING (pair_id)
"""


# ---------------------------------------------------------------- dense printing

def dense_rows(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled rows of the small stored matrices."""
    shapes = catalog(spark, root).select("matrix_id", "n_rows", "n_cols")
    return matrix.dense_rows(clean_cells(spark, root), shapes, "matrix_id",
                             DENSE_MAX_COLS, DENSE_MAX_ROWS)


DENSE_ROWS_SQL = _CLEAN_CTE + f""",
small AS (SELECT matrix_id, n_rows, n_cols FROM matrices
          WHERE n_cols <= {DENSE_MAX_COLS} AND n_rows <= {DENSE_MAX_ROWS}),
grid AS (SELECT matrix_id, n_cols, unnest(range(1, n_rows + 1)) AS "row" FROM small),
cellmap AS (SELECT matrix_id, "row", map(list(col), list(val)) AS m FROM clean GROUP BY matrix_id, "row")
SELECT g.matrix_id, g."row",
       list_transform(range(1, g.n_cols + 1), lambda c: coalesce(cm.m[c], 0)) AS "values",
       array_to_string(list_transform(range(1, g.n_cols + 1), lambda c: coalesce(cm.m[c], 0)), ',') || ',' AS line
FROM grid g LEFT JOIN cellmap cm ON g.matrix_id = cm.matrix_id AND g."row" = cm."row"
"""


def dense_product_rows(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled rows of the small products (P <= 1000, M <= 10000)."""
    pc = pair_cells(spark, root, where=(F.col("p") <= DENSE_MAX_COLS) & (F.col("m") <= DENSE_MAX_ROWS))
    product = matrix.multiply(pc.a, pc.b, "pair_id")
    shapes = pc.pairs.select("pair_id", F.col("m").alias("n_rows"), F.col("p").alias("n_cols"))
    return matrix.dense_rows(product, shapes, "pair_id", DENSE_MAX_COLS, DENSE_MAX_ROWS)


DENSE_PRODUCT_ROWS_SQL = _CLEAN_CTE + f""",
small AS (SELECT pair_id, m, p FROM pairs WHERE p <= {DENSE_MAX_COLS} AND m <= {DENSE_MAX_ROWS}),
grid AS (SELECT pair_id, p, unnest(range(1, m + 1)) AS "row" FROM small),
cellmap AS (SELECT pair_id, "row", map(list(col), list(val)) AS mp FROM product GROUP BY pair_id, "row")
SELECT g.pair_id, g."row",
       list_transform(range(1, g.p + 1), lambda c: coalesce(cm.mp[c], 0)) AS "values",
       array_to_string(list_transform(range(1, g.p + 1), lambda c: coalesce(cm.mp[c], 0)), ',') || ',' AS line
FROM grid g LEFT JOIN cellmap cm ON g.pair_id = cm.pair_id AND g."row" = cm."row"
"""


# ---------------------------------------------------------------- generation and estimates

def random_matrix(spark: SparkSession, root: str, seed: int = 20240101) -> DataFrame:
    """Seeded random cells for every catalog entry, with its shape and draw count."""
    cat = catalog(spark, root).select("matrix_id", "n_rows", "n_cols", "elem_range", "target_draws")
    return generate.random_matrix(cat, seed)


def random_matrix_job(spark: SparkSession, root: str, target: str, seed: int = 20240101) -> None:
    """Generate every catalog matrix and store it keyed by matrix_id,
    replacing an earlier matrix with the same id."""
    sinks.replace_partitions(random_matrix(spark, root, seed), target, "matrix_id", covered=catalog(spark, root))


def _square_sizes(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).where(F.col("n_rows") == F.col("n_cols")).select(F.col("n_rows").alias("n")).distinct()


def random_square(spark: SparkSession, root: str, seed: int = 20240101) -> DataFrame:
    """Seeded random N x N cells for every size that the catalog has as a square."""
    cells = generate.random_matrix(generate.square_catalog(_square_sizes(spark, root)), seed)
    return cells.select(F.col("matrix_id").alias("n"), "row", "col", "val")


def random_square_job(spark: SparkSession, root: str, target: str, seed: int = 20240101) -> None:
    """Generate the square matrices and store them keyed by size, replacing earlier ones."""
    sinks.replace_partitions(random_square(spark, root, seed), target, "n", covered=_square_sizes(spark, root))


def product_row_skew(spark: SparkSession, root: str) -> DataFrame:
    """Output rows of every product by the cell pairs they combine, heaviest first.

    A row that holds a large share of a product's pairs is what makes one
    partition of the product slow.
    """
    pc = pair_cells(spark, root)
    b_rows = pc.b.groupBy("pair_id", F.col("row").alias("col")).agg(F.count(F.lit(1)).alias("b_cells"))
    work = (pc.a.join(b_rows, ["pair_id", "col"], "left").groupBy("pair_id", "row")
                .agg(F.count(F.lit(1)).alias("a_cells"), F.sum(F.coalesce("b_cells", F.lit(0))).alias("pairs"))
                .where(F.col("pairs") > 0))
    total = work.groupBy("pair_id").agg(F.sum("pairs").alias("_total"))
    return report.ranked_within(work.join(total, "pair_id"), "pair_id", F.desc("pairs"), F.asc("row")).select(
        "pair_id", "row", "a_cells", "pairs", (F.col("pairs") / F.col("_total")).alias("share"), "rank")


PRODUCT_ROW_SKEW_SQL = _CLEAN_CTE + """,
w AS (SELECT x.pair_id, x."row", count(*) AS a_cells, CAST(sum(coalesce(b_cells, 0)) AS BIGINT) AS pairs
      FROM ca x LEFT JOIN (SELECT pair_id, "row" AS col, count(*) AS b_cells FROM cb GROUP BY ALL) y
      ON x.pair_id = y.pair_id AND x.col = y.col GROUP BY ALL HAVING sum(coalesce(b_cells, 0)) > 0)
SELECT pair_id, "row", a_cells, pairs, pairs / sum(pairs) OVER (PARTITION BY pair_id) AS share,
       row_number() OVER (PARTITION BY pair_id ORDER BY pairs DESC, "row") AS rank FROM w
"""


def approx_product_nnz(spark: SparkSession, root: str, lg_k: int = 12) -> DataFrame:
    """Estimated non-zero cells per product, without forming any product value.

    Each B row's column set becomes an HLL sketch; every A cell (i, j) picks
    up the sketch of B's row j and the union per A row i estimates the
    distinct output columns of row i.  Summing over rows gives the estimate;
    only cancellations to exactly 0 are missed.
    """
    pc = pair_cells(spark, root)
    b_rows = pc.b.groupBy("pair_id", F.col("row").alias("mid")).agg(
        F.hll_sketch_agg("col", lg_k).alias("sk"))
    a_cells = pc.a.select("pair_id", "row", F.col("col").alias("mid"))
    per_row = (a_cells.join(b_rows, ["pair_id", "mid"])
                      .groupBy("pair_id", "row").agg(F.hll_union_agg("sk").alias("sk"))
                      .select("pair_id", F.hll_sketch_estimate("sk").alias("est")))
    total = per_row.groupBy("pair_id").agg(F.sum("est").cast("double").alias("approx_c_ct"))
    return (pc.pairs.select("pair_id").join(total, "pair_id", "left")
              .select("pair_id", F.coalesce("approx_c_ct", F.lit(0.0)).alias("approx_c_ct")))


def matrix_power(spark: SparkSession, root: str, k: int = 3, max_n: int = 10000) -> DataFrame:
    """k-th power of every square matrix with n_rows = n_cols <= max_n."""
    square = catalog(spark, root).where((F.col("n_rows") == F.col("n_cols")) & (F.col("n_rows") <= max_n))
    cells = clean_cells(spark, root).join(
        square.select("matrix_id"), "matrix_id", "left_semi")
    return spectral.matrix_power(cells, k, "matrix_id").select("matrix_id", "row", "col", "val")


MATRIX_POWER_SQL = _CLEAN_CTE + """,
sq AS (SELECT c.* FROM clean c JOIN matrices m USING (matrix_id) WHERE m.n_rows = m.n_cols AND m.n_rows <= 10000),
p2 AS (SELECT a.matrix_id, a."row", b.col, sum(a.val * b.val) AS val FROM sq a JOIN sq b
       ON a.matrix_id = b.matrix_id AND a.col = b."row" GROUP BY ALL HAVING sum(a.val * b.val) <> 0)
SELECT a.matrix_id, a."row", b.col, CAST(sum(a.val * b.val) AS BIGINT) AS val FROM p2 a JOIN sq b
ON a.matrix_id = b.matrix_id AND a.col = b."row" GROUP BY ALL HAVING sum(a.val * b.val) <> 0
"""


def spectral_norm(spark: SparkSession, root: str) -> DataFrame:
    """Largest singular value and Frobenius norm of every catalog matrix."""
    cells = clean_cells(spark, root)
    sigma = spectral.spectral_norm(cells)
    frob = cells.groupBy("matrix_id").agg(F.sqrt(matrix.square_sum()).alias("frob"))
    return (catalog(spark, root).select("matrix_id").join(sigma, "matrix_id", "left")
              .join(frob, "matrix_id", "left")
              .select("matrix_id", F.coalesce("sigma_max", F.lit(0.0)).alias("sigma_max"),
                      F.coalesce("frob", F.lit(0.0)).alias("frob")))


# ---------------------------------------------------------------- the product job

def _product_folder(spark: SparkSession, root: str, out_root: str | None) -> str:
    source = hashlib.sha256(root.encode()).hexdigest()[:16]
    return (out_root or f"{workspace_root(spark)}/matmult-{source}").rstrip("/")


def store_products(product: DataFrame, products: DataFrame, out: str) -> DataFrame:
    """Replace the stored products of all pairs in ``products`` and read them back."""
    # A product's tasks hold bounded shares; in order, their cells take the least room.
    ordered = product.sortWithinPartitions("pair_id", "row", "col")
    sinks.replace_partitions(ordered, f"{out}/products", "pair_id", covered=products, deal=False)
    stored = product.sparkSession.read.schema(product.schema).parquet(f"{out}/products")
    return stored.join(products.select("pair_id"), "pair_id", "left_semi").select(*product.columns)


def multiply_and_record(spark: SparkSession, root: str, nodes: int = 1,
                        out_root: str | None = None) -> DataFrame:
    """Product job: multiply every pair, write each product, append run records.

    Products are stored by pair in ``out_root/products``, each replacing the
    earlier one; a pair whose shapes do not conform stops the job before it
    writes.  One run record per pair is appended to ``out_root/run_history``.
    ``elap_sec`` spans reading the
    inputs to the end of the statistics, which are computed from the written
    product so the join runs once.  Without ``out_root`` a folder of this
    ``root`` under the cluster's shared workspace is used.
    """
    out = _product_folder(spark, root, out_root)
    started = time.time()
    pc = stored_pair_cells(spark, root)
    pc.pairs.count()
    written = store_products(matrix.multiply(pc.a, pc.b, "pair_id"), pc.pairs, out)
    summary = _summary(pc, written).select(*SUMMARY_COLUMNS)
    summary = staged(summary, "product-summary")
    elapsed = round(time.time() - started, 2)
    now_ms = int(time.time() * 1000)
    records = summary.select(
        "pair_id", F.lit(nodes).cast("long").alias("nodes"), F.lit(elapsed).alias("elap_sec"),
        F.lit(now_ms).cast("long").alias("time"), *SUMMARY_COLUMNS[1:])
    sinks.append_collection(records, f"{out}/run_history")
    return records


def size_sweep(spark: SparkSession, root: str, seed: int = 20240101, nodes: int = 1,
               out_root: str | None = None) -> DataFrame:
    """Scaling benchmark: generate two N x N matrices per square pair, multiply them, record the run.

    The matrices follow from the size, the pair and the seed.  Every product is
    timed by itself, apart from the generation, so the pairs of the catalog run
    one after the other.  Matrices and products go to the next numbered folder
    beneath ``out_root``, the run records to its ``run_history``.
    """
    out = _product_folder(spark, root, out_root)
    square = pairs(spark, root).where(_is_square()).select("pair_id", "m", "n", "p")
    sides = square.select("pair_id", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
    wanted = generate.square_catalog(sides.withColumn("id", 2 * F.col("pair_id") + F.col("side")), key="id")
    pair_ids = sorted(row.pair_id for row in square.select("pair_id").collect())
    # log2(N)^4 draws are few for any N, so a task makes whole matrices; each pair's folder is read for its product alone.
    generated = generate.random_matrix(wanted, seed, partitions=max(len(pair_ids), 1), whole=True).select(
        F.floor(F.col("matrix_id") / 2).cast("long").alias("pair_id"),
        F.when(F.pmod("matrix_id", F.lit(2)) == 0, "a").otherwise("b").alias("side"), "row", "col", "val")
    cells = spark.read.schema(generated.schema).parquet(sinks.write_versioned(generated, out, "sweep-matrices", by=["pair_id", "side"]))
    a, b = (cells.where(F.col("side") == side).select("pair_id", "row", "col", "val") for side in "ab")

    target = sinks.next_version_path(spark, out, "sweep-products")
    timed = []
    for pair_id in pair_ids:
        started = time.time()
        one = F.col("pair_id") == pair_id
        # Uniform draws have no hot inner index, so the plain join does.
        matrix.multiply(a.where(one), b.where(one), hot_pairs=None).drop("pair_id").write.parquet(f"{target}/pair_id={pair_id}")
        timed.append((pair_id, nodes, time.time() - started, int(time.time() * 1000)))
    product = (spark.read.schema(a.schema).parquet(target) if timed else a.limit(0)).select("pair_id", "row", "col", "val")

    times = spark.createDataFrame(timed, "pair_id long, nodes long, elap_sec double, time long")
    summary = _summary(PairCells(square, a, b), product)
    records = staged(times.join(summary, "pair_id").select(*times.columns, *SUMMARY_COLUMNS[1:]), "size-sweep")
    sinks.append_collection(records, f"{out}/run_history")
    return records.drop("m", "p")


# ---------------------------------------------------------------- comparisons

def product_time_vs_work(spark: SparkSession, root: str) -> DataFrame:
    """Measured times of the catalogued products next to what their joined cell pairs explain."""
    runs = read_table(spark, root, "product_runs").dropDuplicates(["product_run_id"])
    pc = pair_cells(spark, root)
    work = matrix.inner_fanout(pc.a, pc.b, "pair_id").groupBy("pair_id").agg(F.sum("pairs").alias("joined_pairs"))
    known = pc.pairs.select("pair_id").join(work, "pair_id", "left").select(
        "pair_id", F.coalesce("joined_pairs", F.lit(0)).cast("long").alias("joined_pairs"))
    means = report.mean_elapsed(runs, size="pair_id").join(known, "pair_id", "left")
    return report.against_work(means).select("pair_id", "nodes", "runs", "timed", "mean_sec", "joined_pairs",
                                             "expected_sec", "ratio")


PRODUCT_TIME_VS_WORK_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM product_runs),
t AS (SELECT pair_id, nodes, count(*) AS runs, count(elap_sec) AS timed, avg(elap_sec) AS mean_sec FROM r GROUP BY ALL),
j AS (SELECT t.*, joined_pairs FROM t LEFT JOIN ({PRODUCT_WORK_ESTIMATE_SQL}) AS w USING (pair_id)),
f AS (SELECT nodes, regr_slope(ln(mean_sec), ln(joined_pairs)) AS slope,
             regr_intercept(ln(mean_sec), ln(joined_pairs)) AS intercept
      FROM (SELECT * FROM j WHERE mean_sec > 0 AND joined_pairs > 0) AS u
      GROUP BY nodes HAVING count(DISTINCT joined_pairs) > 1),
e AS (SELECT j.*, CASE WHEN mean_sec > 0 AND joined_pairs > 0 THEN exp(intercept + slope * ln(joined_pairs)) END
             AS expected_sec FROM j LEFT JOIN f USING (nodes))
SELECT pair_id, nodes, runs, timed, mean_sec, joined_pairs, expected_sec, mean_sec / expected_sec AS ratio FROM e
"""


def similar_columns(spark: SparkSession, root: str, min_cosine: float = 0.5) -> DataFrame:
    """Column pairs of every stored matrix that point in nearly the same direction."""
    return matrix.similar_columns(clean_cells(spark, root), min_cosine)


SIMILAR_COLUMNS_SQL = _CLEAN_CTE + """,
s AS (SELECT matrix_id, col, sum(val * val) AS sq FROM clean GROUP BY ALL),
d AS (SELECT x.matrix_id, x.col AS col_a, y.col AS col_b, sum(x.val * y.val) AS dot FROM clean x JOIN clean y
      ON x.matrix_id = y.matrix_id AND x."row" = y."row" AND x.col < y.col GROUP BY ALL)
SELECT d.matrix_id, col_a, col_b, CAST(dot AS BIGINT) AS dot, dot / (sqrt(a.sq) * sqrt(b.sq)) AS cosine
FROM d JOIN s a ON a.matrix_id = d.matrix_id AND a.col = col_a JOIN s b ON b.matrix_id = d.matrix_id AND b.col = col_b
WHERE dot > 0 AND 4 * dot * dot >= a.sq * b.sq
"""
