"""Products by chosen schemes and balanced blocks, against the plain product."""

import tempfile
from sparkfold.plans import matrices, product_schemes as schemes
from tests.conftest import assert_same, rows_of

def stored(spark, out):
    return rows_of(spark.read.parquet(f"{out}/products").select("pair_id", "row", "col", "val"))


def test_cheaper_scheme_gives_the_same_product(spark, root):
    out = tempfile.mkdtemp(prefix="sparkfold-cost-")
    report = schemes.multiply_by_cost(spark, root, out_root=out)
    assert_same(report, root, schemes.MULTIPLY_BY_COST_SQL)
    assert {r.strategy for r in report.collect()} == {"plain", "blocked"}
    assert stored(spark, out) == rows_of(matrices.multiply_pairs(spark, root))


def test_balanced_blocks(spark, root):
    out = tempfile.mkdtemp(prefix="sparkfold-bands-")
    report = schemes.balanced_blocks(spark, root, out_root=out)
    assert spark.read.parquet(f"{out}/block_load").where("largest_block < mean_block").count() == 0
    assert_same(report, root, schemes.BALANCED_BLOCKS_SQL)
    assert stored(spark, out) == rows_of(matrices.multiply_pairs(spark, root))
