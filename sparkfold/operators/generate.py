"""Seeded random sparse matrices, reproducible on any partitioning.

Every draw is a function of ``(seed, matrix_id, draw index)`` through
``xxhash64``, so the cells do not depend on how the work is split.  Draws are
produced in chunks: the catalog is exploded into chunk rows first and each
chunk row expands to at most ``chunk`` draws inside one task, so one matrix
with billions of draws is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.common import ceil_div, round_half_up

DEFAULT_CHUNK = 1 << 20


def _uniform(seed: int, tag: str, modulus):
    """Uniform integer in 0..modulus-1 from the hash of (seed, tag, matrix, draw)."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), F.col("matrix_id"), F.col("draw"))
    return F.pmod(h, modulus)


def random_draws(catalog: DataFrame, seed: int, chunk: int = DEFAULT_CHUNK,
                 partitions: int | None = None, whole: bool = False) -> DataFrame:
    """All draws of every catalog row: matrix_id, draw, row, col, val.

    ``catalog`` holds ``matrix_id, n_rows, n_cols, elem_range, target_draws``.
    Rows are uniform on 1..n_rows, columns on 1..n_cols and values on
    -r..r-1 with r = elem_range.  With ``whole``, each matrix stays in one task,
    which suits many matrices of few draws: their cells need not be sent.
    """
    chunks = catalog.select(
        "matrix_id", "n_rows", "n_cols", "elem_range", "target_draws",
        F.explode(F.sequence(F.lit(0).cast("long"),
                             ceil_div(F.col("target_draws"), F.lit(chunk)) - 1)).alias("_chunk"))
    chunks = chunks.where(F.col("target_draws") > 0)
    # The catalog is one small file; its chunks must not stay in one task.
    parts = partitions or int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(parts, "matrix_id") if whole else chunks.repartition(parts)
    start = F.col("_chunk") * chunk
    stop = F.least(start + chunk, F.col("target_draws")) - 1
    draws = chunks.select("matrix_id", "n_rows", "n_cols", "elem_range",
                          F.explode(F.sequence(start, stop)).alias("draw"))
    return draws.select(
        "matrix_id", "draw",
        (_uniform(seed, "r", F.col("n_rows")) + 1).alias("row"),
        (_uniform(seed, "c", F.col("n_cols")) + 1).alias("col"),
        (_uniform(seed, "v", 2 * F.col("elem_range")) - F.col("elem_range")).alias("val"))


def square_catalog(sizes: DataFrame, size: str = "n", elem_range: int = 10, key: str | None = None) -> DataFrame:
    """Catalog rows of the size-scaling workload: log2(N)^4 draws on N x N, from N alone.

    ``key`` names the column of matrix ids where one size has several matrices.
    """
    n = F.col(size).cast("long")
    return sizes.select(F.col(key or size).cast("long").alias("matrix_id"), n.alias("n_rows"), n.alias("n_cols"),
                        F.lit(elem_range).cast("long").alias("elem_range"),
                        round_half_up(F.pow(F.log2(n), F.lit(4.0))).alias("target_draws"))


def random_matrix(catalog: DataFrame, seed: int, chunk: int = DEFAULT_CHUNK,
                  partitions: int | None = None, whole: bool = False) -> DataFrame:
    """Stored cells of the seeded matrices: zero draws skipped, the last draw
    on a cell wins."""
    draws = random_draws(catalog, seed, chunk, partitions, whole).where(F.col("val") != 0)
    return (draws.groupBy("matrix_id", "row", "col")
                 .agg(F.max_by("val", "draw").alias("val")))
