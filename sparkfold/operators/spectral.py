"""Iterative matrix jobs: powers and the largest singular value.

Both run every matrix at once, keyed by ``matrix_id``, as joins and keyed
sums; lineage is cut with ``checkpoint()`` into the cluster's checkpoint
folder so the plan does not grow with the number of steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.matrix import TASK_PAIRS, multiply
from sparkfold.session import require_checkpoint_dir
from sparkfold.sources.staging import staged


def matrix_power(cells: DataFrame, k: int, key: str = "matrix_id",
                 hot_pairs: int | None = TASK_PAIRS) -> DataFrame:
    """A^k by repeated squaring, exact in 64-bit integers.

    ANSI arithmetic makes an overflowing product or sum fail the job rather
    than wrap.  For k = 1 the cells are returned unchanged.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    require_checkpoint_dir(cells.sparkSession)
    base = cells.select(key, "row", "col", "val")
    result = None
    power = k
    while True:
        if power & 1:
            result = base if result is None else multiply(result, base, key, hot_pairs).checkpoint()
        power >>= 1
        if not power:
            return result
        base = multiply(base, base, key, hot_pairs).checkpoint()


def _top_of(alpha: list[float], beta: list[float]) -> tuple[float, float]:
    """Largest eigenvalue of a symmetric tridiagonal matrix and how far it may be off."""
    inner = np.array(beta[:-1])
    values, vectors = np.linalg.eigh(np.diag(alpha) + np.diag(inner, 1) + np.diag(inner, -1))
    return max(0.0, float(values[-1])), abs(beta[-1] * float(vectors[-1, -1]))


def _largest_singular_value(row: np.ndarray, col: np.ndarray, val: np.ndarray, tol: float) -> float:
    """Lanczos steps on A^T A for one matrix held in memory."""
    rows, row = np.unique(row, return_inverse=True)
    cols, col = np.unique(col, return_inverse=True)
    x = np.random.default_rng(0).normal(size=len(cols))
    x /= np.linalg.norm(x)
    before, alpha, beta = np.zeros(len(cols)), [], [0.0]
    while True:
        y = np.bincount(row, val * x[col], len(rows))
        step = np.bincount(col, val * y[row], len(cols)) - beta[-1] * before
        alpha.append(float(step @ x))
        step -= alpha[-1] * x
        beta.append(float(np.linalg.norm(step)))
        value, error = _top_of(alpha, beta[1:])
        if error <= tol * value or beta[-1] == 0:
            return value ** 0.5
        before, x = x, step / beta[-1]


def _by_matrix(values: dict[int, float]) -> Column:
    return F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("matrix_id"))


def _laid_out(cells: DataFrame, by: str) -> DataFrame:
    """The cells kept on the executors by matrix and ``by``, so that no step has to send them again."""
    parts = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cells.repartition(parts, "matrix_id", by).persist(StorageLevel.DISK_ONLY)


def _stepped(by_col: DataFrame, by_row: DataFrame, x: DataFrame) -> DataFrame:
    """``matrix_id, idx, w, x, before`` with w = A^T A x.

    A vector is as long as its matrix is wide, so it is dealt to the cells and
    never collected for a broadcast.
    """
    y = (by_col.join(x.select("matrix_id", F.col("idx").alias("col"), "x").hint("shuffle_hash"), ["matrix_id", "col"])
               .groupBy("matrix_id", "row").agg(F.sum(F.col("v") * F.col("x")).alias("y")))
    w = (by_row.join(y.hint("shuffle_hash"), ["matrix_id", "row"]).groupBy("matrix_id", F.col("col").alias("idx"))
               .agg(F.sum(F.col("v") * F.col("y")).alias("w")))
    return w.join(x.hint("shuffle_hash"), ["matrix_id", "idx"])


def _distributed_norms(cells: DataFrame, tol: float) -> dict[int, float]:
    """The same steps for matrices too large for one task, all at once.

    The cells stay where they are; a step sends the vectors and the sums that
    they make.  Only a few numbers per matrix come back to the driver.
    """
    by_col, by_row = _laid_out(cells, "col"), _laid_out(cells, "row")
    x = staged(cells.select("matrix_id", F.col("col").alias("idx")).distinct()
                    .withColumn("x", F.pmod(F.xxhash64("matrix_id", "idx"), F.lit(1009)) / 1009.0 - 0.3)
                    .withColumn("before", F.lit(0.0)), "vectors")
    norm = {r.matrix_id: r.n for r in x.groupBy("matrix_id").agg(F.sqrt(F.sum(F.col("x") ** 2)).alias("n")).collect()}
    alpha: dict[int, list[float]] = {m: [] for m in norm}
    beta: dict[int, list[float]] = {m: [] for m in norm}
    settled: dict[int, float] = {}
    x = x.withColumn("x", F.col("x") / _by_matrix(norm)) if norm else x
    while len(settled) < len(norm):
        last = {m: (b[-1] if b else 0.0) for m, b in beta.items() if m not in settled}
        going = F.col("matrix_id").isin(list(last))
        w = staged(_stepped(by_col.where(going), by_row.where(going), x)
                   .select("matrix_id", "idx", "x", (F.col("w") - _by_matrix(last) * F.col("before")).alias("w")), "steps")
        now = {r.matrix_id: r.a for r in w.groupBy("matrix_id").agg(F.sum(F.col("w") * F.col("x")).alias("a")).collect()}
        w = w.withColumn("w", F.col("w") - _by_matrix(now) * F.col("x"))
        for r in w.groupBy("matrix_id").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("b")).collect():
            alpha[r.matrix_id].append(now[r.matrix_id])
            beta[r.matrix_id].append(r.b)
            value, error = _top_of(alpha[r.matrix_id], beta[r.matrix_id])
            if error <= tol * value or r.b == 0:
                settled[r.matrix_id] = value ** 0.5
        rest = {m: beta[m][-1] for m in now if m not in settled}
        if rest:
            x = (w.where(F.col("matrix_id").isin(list(rest)))
                  .select("matrix_id", "idx", (F.col("w") / _by_matrix(rest)).alias("x"), F.col("x").alias("before")))
    by_col.unpersist()
    by_row.unpersist()
    return settled


def spectral_norm(cells: DataFrame, tol: float = 1e-5, task_cells: int = 2_000_000) -> DataFrame:
    """``matrix_id, sigma_max``: the largest singular value of every matrix that has cells.

    Lanczos steps with a vector normalised every time go on until the largest
    eigenvalue of A^T A is known to ``tol``; no matrix is returned before.
    Matrices of up to ``task_cells`` cells are solved whole in a task each;
    larger ones are spread over all tasks.
    """
    a = staged(cells.select("matrix_id", "row", "col", F.col("val").cast("double").alias("v")), "cells")
    sizes = a.groupBy("matrix_id").agg(F.count(F.lit(1)).alias("n"))
    large = [r.matrix_id for r in sizes.where(F.col("n") > task_cells).select("matrix_id").collect()]
    is_large = F.col("matrix_id").isin(large) if large else F.lit(False)

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        sigma = _largest_singular_value(frame["row"].to_numpy(), frame["col"].to_numpy(), frame["v"].to_numpy(), tol)
        return pd.DataFrame({"matrix_id": frame["matrix_id"].iloc[:1], "sigma_max": [sigma]})

    schema = "matrix_id long, sigma_max double"
    norms = a.where(~is_large).groupBy("matrix_id").applyInPandas(solve, schema)
    if not large:
        return norms
    spread = _distributed_norms(a.where(is_large), tol)
    return norms.unionByName(a.sparkSession.createDataFrame(list(spread.items()), schema))
