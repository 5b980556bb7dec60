"""Products that follow cell writes, against products of all cells."""

import tempfile

from pyspark.sql import functions as F

from sparkfold.plans import matrices, product_changes as changes
from sparkfold.sources.tables import read_table
from tests.conftest import assert_same, rows_of


def test_monthly_changes(spark, root, odd_root):
    for folder in (root, odd_root):
        assert_same(changes.product_changes(spark, folder), folder, changes.PRODUCT_CHANGES_SQL)


def test_last_values_are_the_product(spark, root):
    last = changes.product_changes(spark, root).groupBy("pair_id", "row", "col").agg(F.max_by("new_val", "month").alias("val"))
    assert rows_of(last.where("val != 0")) == rows_of(matrices.multiply_pairs(spark, root))


def test_applied_batches_give_the_whole_product(spark, root):
    draws, shapes = read_table(spark, root, "cell_draws"), matrices.catalog(spark, root)
    products = matrices.pairs(spark, root)
    path = tempfile.mkdtemp(prefix="sparkfold-product-") + "/p"
    # Batches that overlap and arrive out of order.
    third = F.pmod(F.xxhash64("draw_id"), F.lit(3))
    assert changes.apply_cell_writes(draws.where(third != 0), products, shapes, path, "one")
    assert changes.apply_cell_writes(draws.where(third != 1), products, shapes, path, "two")
    assert rows_of(changes.stored_product(spark, path)) == rows_of(matrices.multiply_pairs(spark, root))
    assert not changes.apply_cell_writes(draws, products, shapes, path, "two")
    assert changes.apply_cell_writes(draws, products, shapes, path, "again")
    assert changes.read_batches(spark, path, changes._STATE).where("batch = 'again'").count() == 0


def test_a_cell_that_cancels_leaves_the_product(spark):
    shapes = spark.createDataFrame([(1, 2, 2), (2, 2, 2)], "matrix_id long, n_rows long, n_cols long")
    products = spark.createDataFrame([(7, 1, 2)], "pair_id long, a_id long, b_id long")
    write = "draw_id long, matrix_id long, row long, col long, val long"
    path = tempfile.mkdtemp(prefix="sparkfold-product-") + "/p"
    changes.apply_cell_writes(spark.createDataFrame([(1, 1, 1, 1, 2), (2, 1, 1, 2, 3), (3, 2, 1, 1, 3)], write), products, shapes, path, "a")
    assert [tuple(r) for r in changes.stored_product(spark, path).collect()] == [(7, 1, 1, 6)]
    changes.apply_cell_writes(spark.createDataFrame([(4, 2, 2, 1, -2)], write), products, shapes, path, "b")
    assert changes.stored_product(spark, path).count() == 0
