"""Matrix products kept current while cell writes arrive.

A write changes a cell by the difference to its old value, and a product
changes by what those differences add: dA x B + A x dB + dA x dB.  Only cells
whose inner index has a change on the other side are multiplied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfold.functions.time import utc_month
from sparkfold.operators import matrix
from sparkfold.plans.matrices import catalog, pairs
from sparkfold.sources.batches import append_batch, is_finished, read_batches
from sparkfold.sources.staging import staged
from sparkfold.sources.tables import read_table


def _side(cells: DataFrame, products: DataFrame, matrix_id: str) -> DataFrame:
    """Cells of one side of every product, by ``pair_id``."""
    return cells.join(products.select("pair_id", F.col(matrix_id).alias("matrix_id")), "matrix_id").drop("matrix_id")


def cell_changes(draws: DataFrame, shapes: DataFrame) -> DataFrame:
    """``matrix_id, step, row, col, val``: by how much each month's writes changed the stored cells.

    ``step`` is the first day of the month.  The value at a month's end is the
    valid write with the highest ``draw_id`` among those written by then.
    """
    valid = matrix.shaped_draws(draws.select("draw_id", "matrix_id", "row", "col", "val", "written_at"), shapes).where(matrix.valid_draw())
    by_month = valid.groupBy("matrix_id", "row", "col", utc_month("written_at").alias("step")).agg(
        F.max(F.struct("draw_id", "val")).alias("last"))
    # A cell has one row per month here, however often it was written.
    cell = Window.partitionBy("matrix_id", "row", "col").orderBy("step")
    known = by_month.withColumn("last", F.max("last").over(cell.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    change = F.col("last.val") - F.coalesce(F.lag("last.val").over(cell), F.lit(0))
    return known.select("matrix_id", "step", "row", "col", change.alias("val")).where(F.col("val") != 0)


def product_changes(spark: SparkSession, root: str) -> DataFrame:
    """The cells of every product that each month's writes changed, with old and new values."""
    changes = cell_changes(read_table(spark, root, "cell_draws"), catalog(spark, root))
    products = pairs(spark, root)
    steps = matrix.multiply_steps(_side(changes, products, "a_id"), _side(changes, products, "b_id"))
    return steps.select("pair_id", F.col("step").alias("month"), "row", "col",
                        (F.col("total") - F.col("val")).alias("old_val"), F.col("total").alias("new_val"))


PRODUCT_CHANGES_SQL = """
WITH months AS (SELECT month, row_number() OVER (ORDER BY month) AS step
                FROM (SELECT DISTINCT date_trunc('month', written_at)::DATE AS month FROM cell_draws)),
valid AS (SELECT d.* FROM cell_draws d JOIN matrices m USING (matrix_id)
          WHERE d.val <> 0 AND d."row" BETWEEN 1 AND m.n_rows AND d.col BETWEEN 1 AND m.n_cols),
clean AS (SELECT step, matrix_id, "row", col, arg_max(val, draw_id) AS val
          FROM valid JOIN months ON date_trunc('month', written_at)::DATE <= month GROUP BY ALL),
product AS (SELECT a.step, ma.pair_id, a."row", b.col, sum(a.val * b.val) AS val
            FROM clean a JOIN matrices ma ON a.matrix_id = ma.matrix_id AND ma.side = 'a'
            JOIN matrices mb ON mb.pair_id = ma.pair_id AND mb.side = 'b'
            JOIN clean b ON b.matrix_id = mb.matrix_id AND a.step = b.step AND a.col = b."row" GROUP BY ALL),
moved AS (SELECT step + 1 AS step, pair_id, "row", col, val FROM product)
SELECT pair_id, month, "row", col, CAST(coalesce(o.val, 0) AS BIGINT) AS old_val, CAST(coalesce(n.val, 0) AS BIGINT) AS new_val
FROM product n FULL JOIN moved o USING (step, pair_id, "row", col) JOIN months USING (step)
WHERE coalesce(o.val, 0) <> coalesce(n.val, 0)
"""

_STATE = "kind string, id long, row long, col long, val long, draw_id long"


def stored_cells(spark: SparkSession, path: str, but: str | None = None) -> DataFrame:
    """``matrix_id, row, col, val, draw_id`` of the writes applied so far."""
    versions = read_batches(spark, path, _STATE, but).where("kind = 'cell'")
    return versions.groupBy(F.col("id").alias("matrix_id"), "row", "col").agg(
        F.max_by("val", "draw_id").alias("val"), F.max("draw_id").alias("draw_id"))


def stored_product(spark: SparkSession, path: str) -> DataFrame:
    """``pair_id, row, col, val`` of every product after the writes applied so far."""
    changes = read_batches(spark, path, _STATE).where("kind = 'product'")
    return changes.groupBy(F.col("id").alias("pair_id"), "row", "col").agg(F.sum("val").alias("val")).where(F.col("val") != 0)


def apply_cell_writes(draws: DataFrame, products: DataFrame, shapes: DataFrame, path: str, batch: str) -> bool:
    """Bring the products stored at ``path`` up to date with newly written cells.

    ``products`` holds ``pair_id, a_id, b_id`` and ``shapes`` the matrix
    catalog.  New cells and product changes are written as one batch, so a
    stopped run leaves neither.  Returns False if the batch was applied before;
    the same writes under another name change nothing either.
    """
    spark = draws.sparkSession
    if is_finished(spark, path, batch):
        return False
    cell = ["matrix_id", "row", "col"]
    old = staged(stored_cells(spark, path), "cells")
    valid = matrix.shaped_draws(draws.select("draw_id", *cell, "val"), shapes).where(matrix.valid_draw())
    new = valid.groupBy(*cell).agg(F.max_by("val", "draw_id").alias("val"), F.max("draw_id").alias("draw_id"))
    known = old.withColumnsRenamed({"val": "_val", "draw_id": "_draw"})
    newer = staged(new.join(known, cell, "left").where(F.col("_draw").isNull() | (F.col("draw_id") > F.col("_draw"))), "newer")
    changes = newer.select(*cell, (F.col("val") - F.coalesce("_val", F.lit(0))).alias("val")).where(F.col("val") != 0)
    old = old.drop("draw_id")
    # dA meets the new B, which is the old one and dB; the old A meets only dB.
    terms = matrix.multiply(_side(changes, products, "a_id"), _side(old.unionByName(changes), products, "b_id")).unionByName(
        matrix.multiply(_side(old, products, "a_id"), _side(changes, products, "b_id")))
    moved = terms.groupBy("pair_id", "row", "col").agg(F.sum("val").alias("val")).where(F.col("val") != 0)
    rows = newer.select(F.lit("cell").alias("kind"), F.col("matrix_id").alias("id"), "row", "col", "val", "draw_id").unionByName(
        moved.select(F.lit("product").alias("kind"), F.col("pair_id").alias("id"), "row", "col", "val"), allowMissingColumns=True)
    return append_batch(rows, path, batch, partition_by=["kind"])
