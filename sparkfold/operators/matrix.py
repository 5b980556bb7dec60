"""Sparse integer matrices as coordinate cells ``(row, col, val)``.

A matrix is a set of cells keyed by ``matrix_id`` (or ``pair_id`` in a
product), 1-based, unique and non-zero, with its shape kept in a catalog.
Raw cell writes are collapsed with last-write-wins; products pair the cells of
each inner index and add them up per output cell.

Small sides (the catalog, lists of hot indexes) carry no broadcast hint:
Catalyst broadcasts a side only when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and adaptive execution re-checks
the measured size at run time, so a side that grows with the data falls back
to a shuffled join by itself.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.operators.ranking import running_total
from sparkfold.sources.staging import staged

# Cell pairs that one task combines: each may become an output cell that it holds in memory.
TASK_PAIRS = 1_000_000


def shaped_draws(draws: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw writes with their matrix's shape (inner join: unknown ids drop out)."""
    return draws.join(catalog.select("matrix_id", "n_rows", "n_cols"), "matrix_id", "inner")


def in_shape() -> Column:
    return ((F.col("row") >= 1) & (F.col("row") <= F.col("n_rows"))
            & (F.col("col") >= 1) & (F.col("col") <= F.col("n_cols")))


def valid_draw() -> Column:
    """A write that may be stored: non-null, non-zero value inside the shape."""
    return F.col("val").isNotNull() & (F.col("val") != 0) & in_shape()


def clean_cells(draws: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored cells: per (matrix_id, row, col) the value of the valid write
    with the highest draw_id.

    Zero writes erase nothing and out-of-shape or null writes are held out.
    Whole-row copies carry the same draw_id and value, so they need no
    de-duplication.  ``max_by`` aggregates partially in every task, so a
    matrix or cell holding many of the writes is reduced before the shuffle.
    """
    valid = shaped_draws(draws.select("draw_id", "matrix_id", "row", "col", "val"), catalog) \
        .where(valid_draw())
    return (valid.groupBy("matrix_id", "row", "col")
                 .agg(F.max_by("val", "draw_id").alias("val")))


def quarantine(draws: DataFrame, catalog: DataFrame) -> DataFrame:
    """Writes that cannot be stored, one row per draw_id, with the first reason:
    unknown_matrix, out_of_range, null_value.  Zero values are not listed."""
    shapes = catalog.select("matrix_id", "n_rows", "n_cols")
    tagged = draws.join(shapes, "matrix_id", "left").select(
        "draw_id", "matrix_id", "row", "col", "val",
        F.when(F.col("n_rows").isNull(), F.lit("unknown_matrix"))
         .when(~in_shape(), F.lit("out_of_range"))
         .when(F.col("val").isNull(), F.lit("null_value")).alias("reason"))
    return tagged.where(F.col("reason").isNotNull()).dropDuplicates(["draw_id"])


def with_cell_id(cells: DataFrame) -> DataFrame:
    """Cells shaped as keyed records with the id ``"<row>-<col>"``."""
    return cells.withColumn("cell_id", F.concat_ws("-", F.col("row").cast("string"),
                                                   F.col("col").cast("string")))


def square_sum(column: str = "val") -> Column:
    """The sum of squares as a double: exact up to 2^53, and beyond 64 bits no overflow."""
    value = F.col(column).cast("double")
    return F.sum(value * value)


def sparsity_norms(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog matrix: stored cells, zero cells, density and Frobenius norm."""
    stats = cells.groupBy("matrix_id").agg(
        F.count(F.lit(1)).alias("nnz"),
        square_sum().alias("sumsq"))
    size = F.col("n_rows") * F.col("n_cols")
    return (catalog.select("matrix_id", "n_rows", "n_cols")
                   .join(stats, "matrix_id", "left")
                   .select("matrix_id",
                           F.coalesce("nnz", F.lit(0)).cast("long").alias("nnz"),
                           (size - F.coalesce("nnz", F.lit(0))).cast("long").alias("zeros"),
                           (F.coalesce("nnz", F.lit(0)) / size.cast("double")).alias("density"),
                           F.sqrt(F.coalesce("sumsq", F.lit(0)).cast("double")).alias("norm")))


def row_nnz_distribution(cells: DataFrame) -> DataFrame:
    """Per matrix: how many rows hold exactly n stored cells, for each n seen."""
    per_row = cells.groupBy("matrix_id", "row").agg(F.count(F.lit(1)).alias("cells_in_row"))
    return per_row.groupBy("matrix_id", "cells_in_row").agg(F.count(F.lit(1)).alias("rows"))


def inner_fanout(a: DataFrame, b: DataFrame, key: str = "pair_id") -> DataFrame:
    """Per (key, inner index j): A's cells in column j, B's cells in row j and
    their product, the number of cell pairs the product combines at j."""
    both = (a.select(key, F.col("col").alias("j"), F.lit(True).alias("_in_a"))
             .unionByName(b.select(key, F.col("row").alias("j"), F.lit(False).alias("_in_a"))))
    return (both.groupBy(key, "j").agg(F.count_if("_in_a").alias("a_cells"), F.count_if(~F.col("_in_a")).alias("b_cells"))
                .withColumn("pairs", F.col("a_cells") * F.col("b_cells")))


def _part(by: str, parts: str) -> Column:
    return F.coalesce(F.pmod(F.xxhash64(by), F.col(parts)), F.lit(0).cast("long"))


def _dealt(cells: DataFrame, by: str, own: str, other: str, places: str | None = None) -> DataFrame:
    """Number each cell's part on its own side and copy it to the other side's parts: those in ``places``, or all."""
    every = F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(other), F.lit(1)) - 1)
    return cells.withColumn(f"{own}_no", _part(by, own)).withColumn(f"{other}_no", F.explode(places or every))


def met(sides: DataFrame, by: list[str]) -> DataFrame:
    """The fields of every ``left`` with those of every ``right`` that have the same ``by``.

    Rows that already lie by some of these columns are not sent again.
    """
    both = sides.groupBy(*by).agg(F.collect_list("left").alias("_left"), F.collect_list("right").alias("_right"))
    return (both.select(*by, F.explode("_left").alias("_l"), "_right")
                .select(*by, "_l", F.explode("_right").alias("_r")).select(*by, "_l.*", "_r.*"))


def grid(fan: DataFrame, key: str, task_pairs: int) -> DataFrame:
    """``key, _a_parts, _b_parts, copies, work, before``: the grid that cuts each product into parts of about ``task_pairs`` cell pairs.

    A's cells are copied to the parts of B that hold partners of theirs and B's
    to those of A, so the shorter side gets fewer parts.  ``copies`` bounds the
    cells sent, ``work`` adds the cell pairs, and ``before`` is the work of the
    products that come earlier.
    """
    met_by = fan.where(F.col("pairs") > 0)
    sums = met_by.groupBy(key).agg(*[F.sum(c).alias(f"_{c}") for c in ("a_cells", "b_cells", "pairs")])
    parts = F.ceil(F.col("_pairs") / F.lit(task_pairs))
    b_parts = F.least(parts, F.greatest(F.round(F.sqrt(parts * F.col("_b_cells") / F.col("_a_cells"))).cast("long"), F.lit(1)))
    shapes = sums.withColumn("_b_parts", b_parts).select(key, "_b_parts", F.ceil(parts / F.col("_b_parts")).alias("_a_parts"))
    copies = F.col("a_cells") * F.least("b_cells", "_b_parts") + F.col("b_cells") * F.least("a_cells", "_a_parts")
    sized = (met_by.join(shapes, key).groupBy(key, "_a_parts", "_b_parts")
                   .agg(F.sum(copies).alias("copies"), F.sum(copies + F.col("pairs")).alias("work")))
    return (running_total(sized, key, "work", "up_to")
            .select(key, "_a_parts", "_b_parts", "copies", "work", (F.col("up_to") - F.col("work")).alias("before")))


def joined_terms(a: DataFrame, b: DataFrame, key: str, hot_pairs: int | None) -> tuple[DataFrame, list[str]]:
    """``key, row, col, x, y``: every A[row,j] = x with every B[j,col] = y.

    Further columns of ``a`` and ``b`` stay.  Also names the columns by which
    the terms lie: all terms of an output cell are in one task, unless
    ``hot_pairs`` is None.  See ``multiply`` for ``hot_pairs``.
    """
    left = a.withColumnsRenamed({"col": "mid", "val": "x"})
    right = b.withColumnsRenamed({"row": "mid", "val": "y"})
    if hot_pairs is None:
        return left.join(right, [key, "mid"], "inner").drop("mid"), [key]
    # The cells are read for the sizes and for the product.
    left, right = staged(left, "left-cells"), staged(right, "right-cells")
    fan = staged(inner_fanout(left.withColumnRenamed("mid", "col"), right.withColumnRenamed("mid", "row"), key)
                 .where(F.col("pairs") > 0), "inner-indexes")
    parts = staged(grid(fan, key, hot_pairs), "grids")
    # Parts are laid end to end by their work and the line is cut into equal tasks, so none gets many parts by chance.
    part = F.col("_a_parts_no") * F.col("_b_parts") + F.col("_b_parts_no")
    along = F.col("before") + F.col("work") / (F.col("_a_parts") * F.col("_b_parts")) * part
    work, copies = (total or 1 for total in parts.agg(F.sum("work"), F.sum("copies")).first())
    least = a.sparkSession.sparkContext.defaultParallelism
    tasks, senders = (max(least, total // TASK_PAIRS + 1) for total in (work, copies))
    task = F.floor(along / F.lit(work) * F.lit(tasks)).cast("int").alias("_task")

    def dealt(cells: DataFrame, others: DataFrame, side: str, index: str, other_index: str, own: str, other: str) -> DataFrame:
        places = (others.join(parts.select(key, other), key).groupBy(key, "mid")
                        .agg(F.collect_set(_part(other_index, other)).alias("_places")))
        values = F.struct(*[c for c in cells.columns if c not in (key, "mid")])
        # Cells are spread before they are copied, so a task buffers few copies however many there are.
        spread = cells.join(places, [key, "mid"]).join(parts.drop("copies"), key).repartition(senders, key, "mid", index)
        return _dealt(spread, index, own, other, "_places").select(
            task, key, "_a_parts_no", "_b_parts_no", "mid", values.alias(side))

    sides = dealt(left, right, "left", "row", "col", "_a_parts", "_b_parts").unionByName(
        dealt(right, left, "right", "col", "row", "_b_parts", "_a_parts"), allowMissingColumns=True)
    terms = met(sides.repartitionById(tasks, "_task"), ["_task", key, "_a_parts_no", "_b_parts_no", "mid"])
    return terms.drop("_a_parts_no", "_b_parts_no"), ["_task", key]


def multiply(a: DataFrame, b: DataFrame, key: str = "pair_id",
             hot_pairs: int | None = TASK_PAIRS) -> DataFrame:
    """C = A x B per ``key``: C[i,k] = sum_j A[i,j] * B[j,k], zero sums dropped.

    ``a`` and ``b`` hold ``key, row, col, val``.  A product that combines more
    than ``hot_pairs`` cell pairs is cut into a grid: A's cells are spread by
    row and B's by column, and each part meets every part of the other side in
    one task.  That task holds whole output cells, so only the cells
    of A and B are sent, and its memory does not grow with the product.  Pass
    ``hot_pairs=None`` for the plain join on the inner index, which suits small
    products.
    """
    cells = [key, "row", "col", "val"]
    terms, by = joined_terms(a.select(*cells), b.select(*cells), key, hot_pairs)
    return (terms.groupBy(*by, "row", "col").agg(F.sum(F.col("x") * F.col("y")).alias("val"))
                 .where(F.col("val") != 0).select(*cells))


def multiply_steps(a: DataFrame, b: DataFrame, key: str = "pair_id", hot_pairs: int | None = TASK_PAIRS) -> DataFrame:
    """How C = A x B changes as its inputs do: ``key, step, row, col, val, total``.

    ``a`` and ``b`` hold ``key, step, row, col, val``: what ``step`` adds to a
    cell.  A change of A made in step s and one of B made in step t first stand
    together in the later of the two, so one join gives the changes of all
    steps.  ``total`` is the cell's value after the step.
    """
    terms, by = joined_terms(a.withColumnRenamed("step", "_a_step"), b.withColumnRenamed("step", "_b_step"), key, hot_pairs)
    steps = (terms.groupBy(*by, F.greatest("_a_step", "_b_step").alias("step"), "row", "col")
                  .agg(F.sum(F.col("x") * F.col("y")).alias("val")).where(F.col("val") != 0))
    cell = Window.partitionBy(*by, "row", "col").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.withColumn("total", F.sum("val").over(cell)).select(key, "step", "row", "col", "val", "total")


def dense_rows(cells: DataFrame, shapes: DataFrame, key: str = "matrix_id",
               max_cols: int = 1000, max_rows: int = 10000) -> DataFrame:
    """Zero-filled rows of small matrices with a comma-joined ``line``.

    ``shapes`` holds ``key, n_rows, n_cols``; matrices wider than
    ``max_cols`` or taller than ``max_rows`` are refused (no rows), which
    bounds every output row and every per-row group.
    """
    small = shapes.where((F.col("n_cols") <= max_cols) & (F.col("n_rows") <= max_rows)
                         & (F.col("n_rows") >= 1))
    grid = small.select(key, "n_cols", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_rows"))).alias("row"))
    per_row = (cells.join(small.select(key), key, "left_semi")
                    .groupBy(key, "row")
                    .agg(F.map_from_entries(F.collect_list(F.struct("col", "val"))).alias("_cells")))
    joined = grid.join(per_row, [key, "row"], "left")
    values = F.transform(F.sequence(F.lit(1).cast("long"), F.col("n_cols")),
                         lambda c: F.coalesce(F.element_at(F.col("_cells"), c), F.lit(0).cast("long")))
    return (joined.select(key, "row", F.when(F.col("n_cols") >= 1, values)
                                        .otherwise(F.array().cast("array<long>")).alias("values"))
                  .withColumn("line", F.concat(F.array_join(F.col("values").cast("array<string>"), ","),
                                               F.when(F.size("values") > 0, F.lit(",")).otherwise(F.lit("")))))


def similar_columns(cells: DataFrame, min_cosine: float = 0.5, key: str = "matrix_id") -> DataFrame:
    """Pairs of columns whose cosine is at least ``min_cosine`` (above 0), compared exactly.

    The dot products are the product of the transposed matrix with the matrix
    itself, so only columns that share a row ever meet.  Every cell brings the
    sum of squares of its column, so a pair is judged in the task that forms its
    dot product and only near pairs leave it.
    """
    limit = Fraction(str(min_cosine))
    if limit <= 0:
        raise ValueError("min_cosine must be above 0")
    cells = staged(cells.select(key, "row", "col", "val"), "cells")
    squares = cells.groupBy(key, "col").agg(F.sum(F.col("val") * F.col("val")).alias("sq"))
    sized = staged(cells.join(squares, [key, "col"]), "sized-cells")
    turned = sized.select(key, F.col("col").alias("row"), F.col("row").alias("col"), "val", F.col("sq").alias("sq_a"))
    terms, by = joined_terms(turned, sized.select(key, "row", "col", "val", F.col("sq").alias("sq_b")), key, TASK_PAIRS)
    dots = (terms.where(F.col("row") < F.col("col")).groupBy(*by, F.col("row").alias("col_a"), F.col("col").alias("col_b"))
                 .agg(F.sum(F.col("x") * F.col("y")).alias("dot"), F.max("sq_a").alias("sq_a"), F.max("sq_b").alias("sq_b"))
                 .where(F.col("dot") > 0))

    def scaled(x: str, y: str, factor: int) -> Column:
        whole = "decimal(38,0)"
        return F.col(x).cast(whole) * F.col(y).cast(whole) * F.lit(factor).cast(whole)

    near = scaled("dot", "dot", limit.denominator ** 2) >= scaled("sq_a", "sq_b", limit.numerator ** 2)
    return dots.where(near).select(
        key, "col_a", "col_b", "dot",
        (F.col("dot") / (F.sqrt(F.col("sq_a").cast("double")) * F.sqrt(F.col("sq_b").cast("double")))).alias("cosine"))
