import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkfold.operators import generate, matrix, spectral
from sparkfold.plans import matrices as X
from tests.conftest import assert_same, duck, rows_of, sql_rows


@pytest.mark.parametrize("name", ["collapse_cell_draws", "cell_draw_quarantine", "with_cell_id",
                                  "sparsity_norms", "draw_survival", "row_nnz_distribution",
                                  "multiply_pairs", "multiply_square", "multiply_rect", "pair_stats",
                                  "block_load", "inner_index_fanout", "product_work_estimate",
                                  "product_summary", "dense_rows", "dense_product_rows", "matrix_power"])
def test_against_sql(spark, root, name):
    assert_same(getattr(X, name)(spark, root), root, getattr(X, name.upper() + "_SQL"))


def test_block_cells_and_products(spark, root):
    assert_same(X.block_cells(spark, root), root, X.BLOCK_CELLS_SQL)
    assert_same(X.block_products(spark, root), root, X.BLOCK_PRODUCTS_SQL)


def test_blocked_equals_plain(spark, root):
    assert rows_of(X.multiply_blocked(spark, root)) == rows_of(X.multiply_pairs(spark, root))


def test_hot_index_split_equals_plain(spark, root):
    # A tiny threshold forces every busy inner index through the salted path.
    assert rows_of(X.multiply_pairs(spark, root, hot_pairs=3)) == rows_of(X.multiply_pairs(spark, root, None))


def test_lineitem_product(spark, root):
    df = X.lineitem_matrix_product(spark, root)
    assert_same(df, root, X.LINEITEM_MATRIX_PRODUCT_SQL)


def _cells(spark, rows, key=1):
    return spark.createDataFrame([(key, r, c, v) for r, c, v in rows], "pair_id long, row long, col long, val long")


def test_product_matches_numpy(spark):
    rng = np.random.default_rng(5)
    da = rng.integers(-3, 3, size=(7, 5)) * (rng.random((7, 5)) < 0.4)
    db = rng.integers(-3, 3, size=(5, 6)) * (rng.random((5, 6)) < 0.4)
    a = _cells(spark, [(i + 1, j + 1, int(v)) for (i, j), v in np.ndenumerate(da) if v])
    b = _cells(spark, [(i + 1, j + 1, int(v)) for (i, j), v in np.ndenumerate(db) if v])
    dc = da @ db
    want = sorted((i + 1, j + 1, int(v)) for (i, j), v in np.ndenumerate(dc) if v)
    for hot in (None, 1):
        got = sorted((r.row, r.col, r.val) for r in matrix.multiply(a, b, hot_pairs=hot).collect())
        assert got == want


def test_empty_and_identity(spark):
    a = _cells(spark, [(1, 1, 2), (2, 3, 4)])
    ident = _cells(spark, [(i, i, 1) for i in range(1, 4)])
    assert rows_of(matrix.multiply(a, ident)) == rows_of(a)
    empty = spark.createDataFrame([], "pair_id long, row long, col long, val long")
    assert matrix.multiply(a, empty).count() == 0


def test_random_matrix_laws(spark, root):
    cat = X.catalog(spark, root).select("matrix_id", "n_rows", "n_cols", "elem_range", "target_draws")
    cells = generate.random_matrix(cat, 11)
    again = generate.random_matrix(cat, 11, chunk=97, partitions=5)
    assert rows_of(cells) == rows_of(again)
    joined = cells.join(cat, "matrix_id")
    assert joined.where((F.col("val") == 0) | (F.col("val") < -F.col("elem_range"))
                        | (F.col("val") >= F.col("elem_range")) | (F.col("row") < 1)
                        | (F.col("row") > F.col("n_rows")) | (F.col("col") > F.col("n_cols"))).count() == 0
    counts = {r.matrix_id: r["count"] for r in cells.groupBy("matrix_id").count().collect()}
    for r in cat.collect():
        size = r.n_rows * r.n_cols
        k = r.target_draws * (2 * r.elem_range - 1) / (2 * r.elem_range)
        e = -size * math.expm1(-k / size)
        assert abs(counts.get(r.matrix_id, 0) - e) <= 4 * math.sqrt(e) + 5


@pytest.mark.parametrize("task_cells", [2_000_000, 3])
def test_spectral_norm(spark, task_cells):
    rng = np.random.default_rng(3)
    mats = {7: rng.integers(-5, 5, size=(6, 4)), 8: np.diag([3, -9, 2]),
            9: np.array([[300, 100], [100, -200]]), 10: np.diag([5000, 4999, 1])}
    if task_cells > 3:
        mats[11] = rng.integers(3, 10, size=(60, 60))
    rows = [(m, i + 1, j + 1, int(v)) for m, d in mats.items() for (i, j), v in np.ndenumerate(d) if v]
    cells = spark.createDataFrame(rows, "matrix_id long, row long, col long, val long")
    got = {r.matrix_id: r.sigma_max for r in spectral.spectral_norm(cells, task_cells=task_cells).collect()}
    assert got.keys() == mats.keys()
    for m, d in mats.items():
        want = np.linalg.svd(d.astype(float), compute_uv=False)[0]
        assert abs(got[m] - want) <= 1e-3 * want


def test_a_step_keeps_vectors_off_the_driver(spark):
    cells = spark.range(2000).selectExpr("id % 2 AS matrix_id", "id AS row", "id * 7 % 2000 AS col", "1.0D + id % 3 AS v")
    by_col, by_row = spectral._laid_out(cells, "col"), spectral._laid_out(cells, "row")
    x = cells.selectExpr("matrix_id", "col AS idx", "1.0D AS x", "0.0D AS before")
    step = spectral._stepped(by_col, by_row, x)
    assert {r.idx: r.w for r in step.collect()} == {i * 7 % 2000: (1.0 + i % 3) ** 2 for i in range(2000)}
    assert "BroadcastExchange" not in step._jdf.queryExecution().executedPlan().toString()
    by_col.unpersist()
    by_row.unpersist()


def test_a_dense_product_is_spread_by_whole_output_cells(spark):
    a = spark.range(400).selectExpr("1L pair_id", "1 + id % 20 AS row", "1 + id div 20 AS col", "id AS val")
    terms, _ = matrix.joined_terms(a, a, "pair_id", 100)
    lying = terms.select("row", "col", F.spark_partition_id().alias("task")).groupBy("row", "col", "task").count().collect()
    assert len(lying) == 400 and {r["count"] for r in lying} == {20}
    assert len({r.task for r in lying}) > 1


def test_small_products_fill_tasks_evenly(spark):
    a = spark.range(6400).selectExpr("id div 100 AS pair_id", "1 + id % 10 AS row", "1 + id div 10 % 10 AS col", "1L AS val")
    terms, _ = matrix.joined_terms(a, a, "pair_id", 1000)
    sizes = [r["count"] for r in terms.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 64000 and max(sizes) == 64000 / spark.sparkContext.defaultParallelism


def test_one_cell_against_a_long_row_is_spread(spark):
    a = spark.createDataFrame([(1, 1, 1, 2)], "pair_id long, row long, col long, val long")
    b = spark.range(1, 1001).selectExpr("1L pair_id", "1L row", "id col", "id val")
    rows = {(r.row, r.col, r.val) for r in matrix.multiply(a, b, hot_pairs=100).collect()}
    assert rows == {(1, k, 2 * k) for k in range(1, 1001)}
    hot = b.withColumn("_b_parts", F.lit(100)).withColumn("_a_parts", F.lit(1))
    assert matrix._dealt(hot, "col", "_b_parts", "_a_parts").select("_b_parts_no").distinct().count() > 50


def test_cells_are_copied_to_their_partners_by_many_tasks(spark, monkeypatch):
    dealt, deal = [], matrix._dealt
    monkeypatch.setattr(matrix, "_dealt", lambda *args: dealt.append(deal(*args)) or dealt[-1])
    monkeypatch.setattr(matrix, "TASK_PAIRS", 100)
    a = spark.range(1, 2001).selectExpr("1L pair_id", "id AS row", "id AS col", "1L AS val")
    assert matrix.multiply(a, a, hot_pairs=20).where("row = col AND val = 1").count() == 2000
    copies = [r["count"] for side in dealt for r in side.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(copies) == 4000 and max(copies) < 100


def test_random_square(spark, root):
    cells = X.random_square(spark, root)
    assert generate.random_draws(generate.square_catalog(spark.range(100, 101).toDF("n")), 1).count() == 1948
    counts = {r.n: r["count"] for r in cells.groupBy("n").count().collect()}
    for n, count in counts.items():
        k = 0.95 * round(math.log2(n) ** 4)
        e = -n * n * math.expm1(-k / (n * n))
        assert abs(count - e) <= 4 * math.sqrt(e) + 5


def test_product_row_skew(spark, root):
    assert_same(X.product_row_skew(spark, root), root, X.PRODUCT_ROW_SKEW_SQL)


def test_spectral_norm_table(spark, root):
    rows = X.spectral_norm(spark, root).collect()
    maxabs = dict(sql_rows(root, X._CLEAN_CTE + "SELECT matrix_id, max(abs(val)) FROM clean GROUP BY ALL"))
    for r in rows:
        assert r.sigma_max <= r.frob * (1 + 1e-3) + 1e-9
        assert r.sigma_max >= maxabs.get(r.matrix_id, 0) * (1 - 1e-3)


def test_approx_product_nnz(spark, root):
    exact = dict(sql_rows(root, X._CLEAN_CTE + "SELECT pair_id, count(*) FROM product GROUP BY ALL"))
    for r in X.approx_product_nnz(spark, root).collect():
        c = exact.get(r.pair_id, 0)
        assert abs(r.approx_c_ct - c) <= max(0.1 * c, 10)


def test_multiply_and_record(spark, root):
    out = tempfile.mkdtemp(prefix="sparkfold-mm-")
    recs = X.multiply_and_record(spark, root, nodes=3, out_root=out)
    summary = X.product_summary(spark, root)
    assert rows_of(recs.select(*X.SUMMARY_COLUMNS)) == rows_of(summary)
    assert {r.nodes for r in recs.collect()} == {3}
    X.multiply_and_record(spark, root, nodes=1, out_root=out)
    assert spark.read.parquet(f"{out}/run_history").count() == 2 * summary.count()
    # The second run replaced what the first one stored.
    assert rows_of(spark.read.parquet(f"{out}/products").select("pair_id", "row", "col", "val")) == \
        rows_of(X.multiply_pairs(spark, root))


def test_pairs_that_do_not_conform_are_refused(spark, tmp_path):
    small, out = str(tmp_path / "small"), str(tmp_path / "out")
    shapes = [(1, 7, "a", 2, 3), (2, 7, "b", 5, 2)]
    spark.createDataFrame(shapes, "matrix_id long, pair_id long, side string, n_rows long, n_cols long").write.parquet(f"{small}/matrices.parquet")
    draws = [(1, 1, 1, 1, 4), (2, 2, 1, 1, 5)]
    spark.createDataFrame(draws, "draw_id long, matrix_id long, row long, col long, val long").write.parquet(f"{small}/cell_draws.parquet")
    for job in (X.multiply_pairs, X.multiply_rect, X.multiply_blocked, X.dense_product_rows, X.product_summary):
        with pytest.raises(Exception, match="do not conform in pair 7"):
            job(spark, small).collect()
    with pytest.raises(Exception, match="do not conform in pair 7"):
        X.multiply_and_record(spark, small, out_root=out)
    assert not (tmp_path / "out").exists()


def test_norms_beyond_64_bits(spark):
    cells = spark.createDataFrame([(1, 1, 1, 4 * 10**9), (1, 1, 2, -3 * 10**9)], "matrix_id long, row long, col long, val long")
    shapes = spark.createDataFrame([(1, 2, 2)], "matrix_id long, n_rows long, n_cols long")
    assert matrix.sparsity_norms(cells, shapes).first().norm == 5e9


def test_random_matrix_value_shares(spark):
    # A catalog row built for the test: dense enough for 10,000+ stored cells.
    cat = spark.createDataFrame([(900, 300, 300, 10, 60000)],
                                "matrix_id long, n_rows long, n_cols long, elem_range long, target_draws long")
    cells = generate.random_matrix(cat, 5, chunk=4096)
    rows = cells.groupBy("val").count().collect()
    total = sum(r["count"] for r in rows)
    assert total >= 10000
    assert {r.val for r in rows} == set(range(-10, 10)) - {0}
    for r in rows:
        assert abs(r["count"] / total - 1 / 19) <= 0.02
    size, k = 300 * 300, 60000 * 19 / 20
    e = -size * math.expm1(-k / size)
    assert abs(total - e) <= 4 * math.sqrt(e) + 5


def test_similar_columns_and_times(spark, root, odd_root):
    for folder in (root, odd_root):
        assert_same(X.similar_columns(spark, folder), folder, X.SIMILAR_COLUMNS_SQL)
        assert_same(X.product_time_vs_work(spark, folder), folder, X.PRODUCT_TIME_VS_WORK_SQL)


def test_similar_columns_at_the_limit(spark):
    # Columns made for the test: (1, 1) and (1, 0) have a cosine of sqrt(1/2), (1, 1) and (-1, -1) one of -1.
    cells = spark.createDataFrame([(1, 1, 1, 1), (1, 2, 1, 1), (1, 1, 2, 1), (1, 1, 3, -1), (1, 2, 3, -1), (1, 1, 4, 7)],
                                  "matrix_id long, row long, col long, val long")
    assert {(r.col_a, r.col_b) for r in matrix.similar_columns(cells, 0.5).collect()} == {(1, 2), (1, 4), (2, 4)}
    assert {(r.col_a, r.col_b) for r in matrix.similar_columns(cells, 1).collect()} == {(2, 4)}


def test_whole_matrices_are_made_without_sending_cells(spark):
    wanted = generate.square_catalog(spark.createDataFrame([(50,), (200,), (900,)], "n long"))
    whole = generate.random_matrix(wanted, 7, partitions=3, whole=True)
    # Only the catalog's rows are dealt out.
    assert whole._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert rows_of(whole) == rows_of(generate.random_matrix(wanted, 7))
    assert whole.select("matrix_id", F.spark_partition_id()).distinct().count() == 3


def test_size_sweep(spark, root, tmp_path):
    small = str(tmp_path / "small")
    X.catalog(spark, root).where("n_rows <= 3000").write.parquet(f"{small}/matrices.parquet")
    root = small
    runs = X.size_sweep(spark, root, out_root=str(tmp_path))
    first = runs.collect()
    assert len(first) == X.pairs(spark, root).where("m = n and n = p").count() > 0
    for r in first:
        cells = r.n * r.n
        combined = r.a_ct * r.b_ct / r.n
        expected = -cells * math.expm1(-combined / cells)
        assert abs(r.c_ct - expected) <= 0.03 * expected + 5 * math.sqrt(expected) + 5
        assert r.elap_sec > 0
    again = X.size_sweep(spark, root, out_root=str(tmp_path)).drop("elap_sec", "time")
    assert rows_of(again) == rows_of(runs.drop("elap_sec", "time"))
    assert spark.read.parquet(f"{tmp_path}/run_history").count() == 2 * len(first)
    # A product reads the folder of its own pair, not the cells of all pairs.
    assert {p.name for p in (tmp_path / "sweep-matrices-1").glob("pair_id=*")} == {f"pair_id={r.pair_id}" for r in first}


def test_inner_indexes_are_counted_in_one_grouping(spark):
    a = spark.createDataFrame([(1, 1, 2, 5), (1, 2, 2, 5), (1, 1, 3, 5)], "pair_id long, row long, col long, val long")
    fan = matrix.inner_fanout(a, a)
    assert rows_of(fan) == [(1, 1, 0, 2, 0), (1, 2, 2, 1, 2), (1, 3, 1, 0, 0)]
    assert "Join" not in fan._jdf.queryExecution().executedPlan().toString()


def test_column_pairs_are_judged_where_their_dot_products_are_formed(spark):
    cells = spark.range(400).selectExpr("1L matrix_id", "1 + id % 20 AS row", "1 + id div 20 AS col", "1 + id % 7 AS val")
    plan = matrix.similar_columns(cells)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan[:plan.index("Exchange")]


def test_summaries_clean_the_cell_writes_once(spark, root):
    for job in (X.product_summary, X.product_work_estimate):
        assert not [f for f in job(spark, root).inputFiles() if "cell_draws" in f]


def test_products_are_stored_by_the_tasks_that_form_them(spark, tmp_path):
    cells = spark.range(0, 4000, 1, 4).selectExpr("id div 1000 AS pair_id", "id AS row", "1L AS col", "1L AS val")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = X.store_products(cells, cells.select("pair_id").distinct(), str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert rows_of(stored) == rows_of(cells)
    assert [len(list(pair.glob("*.parquet"))) for pair in (tmp_path / "products").glob("pair_id=*")] == [1] * 4
