import tempfile

from sparkfold.operators import profiling
from sparkfold.plans import collection as C
from tests.conftest import assert_same, rows_of


def test_passengers_current(spark, root):
    assert_same(C.passengers_current(spark, root), root, C.PASSENGERS_CURRENT_SQL)


def test_profile_collection(spark, root):
    df = C.profile_collection(spark, root)
    assert df.columns == ["field", "val", "count"]
    assert_same(df, root, C.PROFILE_COLLECTION_SQL)
    assert not [r for r in df.collect() if r.field == "passengerid"]


def test_field_value_counts(spark, root):
    assert_same(C.field_value_counts(spark, root), root, C.FIELD_VALUE_COUNTS_SQL)


def test_top_values(spark, root):
    assert_same(C.top_values(spark, root), root, C.TOP_VALUES_SQL)


def test_field_values_long(spark, root):
    assert_same(C.field_values_long(spark, root), root, C.FIELD_VALUES_LONG_SQL)


def test_collection_preview(spark, root):
    assert_same(C.collection_preview(spark, root), root, C.COLLECTION_PREVIEW_SQL)


def test_count_current_records(spark, root):
    assert_same(C.count_current_records(spark, root), root, C.COUNT_CURRENT_RECORDS_SQL)


def test_blank_value_rates(spark, root):
    assert_same(C.blank_value_rates(spark, root), root, C.BLANK_VALUE_RATES_SQL)


def test_changed_fields(spark, root):
    assert_same(C.changed_fields(spark, root), root, C.CHANGED_FIELDS_SQL)


def test_changed_fields_across_chunks(spark, root):
    # Tiny chunks force the carry between chunks on almost every row.
    from pyspark.sql import functions as F
    from sparkfold.operators import sequence
    from sparkfold.sources.tables import read_table
    log = read_table(spark, root, "passengers").select(C.KEY, C.ORDER, *C.FIELDS)
    small = sequence.previous_row(log, C.KEY, C.ORDER, C.FIELDS, chunk_bits=2)
    big = sequence.previous_row(log, C.KEY, C.ORDER, C.FIELDS)
    assert rows_of(small) == rows_of(big)
    assert small.where(F.col("prev_load_seq").isNotNull()).count() > 0


def test_customer_profile(spark, root):
    assert_same(C.customer_profile(spark, root), root, C.CUSTOMER_PROFILE_SQL)


def test_collection_fields(spark, root):
    rows = C.collection_fields(spark, root).collect()
    assert [r.field for r in rows][:4] == ["load_seq", "load_id", "loaded_at", "passengerid"]
    assert {r.field: r.data_type for r in rows}["load_seq"] == "bigint"
    assert {r.field: r.profiled for r in rows}["name"] is True
    assert {r.field: r.profiled for r in rows}["loaded_at"] is False


def test_approx_field_cardinality(spark, root):
    from tests.conftest import sql_rows
    got = {r.field: r.approx_distinct for r in C.approx_field_cardinality(spark, root).collect()}
    exact = dict(sql_rows(root, C._CURRENT_CTE + "\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}', count(DISTINCT {c}) FROM cur" for c in C.KEYED_FIELDS)))
    for field, n in exact.items():
        assert abs(got[field] - n) <= max(0.02 * n, 2 if n < 100 else 0), (field, got[field], n)


def test_approx_top_values(spark, root):
    from tests.conftest import sql_rows
    got = {(r.field, r.val): r.approx_count for r in C.approx_top_values(spark, root).collect()}
    n = sql_rows(root, C._CURRENT_CTE + "SELECT count(*) FROM cur")[0][0]
    exact = dict(((f, v), c) for f, v, c in sql_rows(root, C._CURRENT_CTE + "\n" + "\nUNION ALL\n".join(
        f"SELECT '{c}', {c}, count(*) FROM cur GROUP BY {c}" for c in C.KEYED_FIELDS)))
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, a in got.items():
        assert abs(a - exact[key]) <= 0.001 * n


def test_field_associations(spark, root, odd_root):
    for folder in (root, odd_root):
        df = C.field_associations(spark, folder)
        assert df.count() == 45
        assert_same(df, folder, C.FIELD_ASSOCIATIONS_SQL)


def test_profile_history(spark, root, odd_root):
    for folder in (root, odd_root):
        assert_same(C.profile_history(spark, folder), folder, C.PROFILE_HISTORY_SQL)


def test_profile_history_ends_at_the_current_profile(spark, root):
    history = C.profile_history(spark, root).collect()
    last = max(r.month for r in history)
    assert {(r.field, r.val, r["count"]) for r in history if r.month == last} == \
        {tuple(r) for r in C.profile_collection(spark, root).collect()}


def test_value_variants(spark, root, odd_root):
    for folder in (root, odd_root):
        target = tempfile.mkdtemp(prefix="sparkfold-settled-") + "/c"
        variants = C.value_variants(spark, folder, target)
        assert_same(variants, folder, C.VALUE_VARIANTS_SQL)
        settled = spark.read.parquet(target)
        assert settled.count() == C.passengers_current(spark, folder).count()
        assert profiling.value_variants(settled, C.FIELDS).count() == 0


def test_spelling_key(spark):
    values = ["Male ", "male", "30", "30.0", "030", "30.50", "30.5", "100", "1.", "\u00a0 a \t B", "a b", "", " "]
    table = spark.createDataFrame([(v,) for v in values], "v string").select(profiling.spelling_key("v").alias("k"))
    assert [r.k for r in table.collect()] == ["male", "male", "30", "30", "030", "30.5", "30.5", "100", "1.", "a b", "a b", "", ""]
