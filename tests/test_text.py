import collections
import re

from pyspark.sql import functions as F

from sparkfold.functions.text import PY_WHITESPACE_CLASS
from sparkfold.operators import sketches, text
from sparkfold.plans import text as X
from tests.conftest import assert_same, rows_of, sql_rows


def test_word_pattern_matches_python_split(spark):
    # Made-up lines covering every white space kind and an empty line.
    lines = ["a b  a", "", " A a,\tb", "x y　z w", "\u0085q\x1cr", "é​ø"]
    df = spark.createDataFrame([(s,) for s in lines], "value string")
    got = collections.Counter({r.word: r["count"] for r in text.word_counts(df).collect()})
    want = collections.Counter(w for s in lines for w in s.split())
    assert got == want
    assert re.findall("[^" + PY_WHITESPACE_CLASS + "]+", lines[3]) == lines[3].split()


def test_small_example(spark):
    df = spark.createDataFrame([("a b  a",), ("",), (" A a,\tb",)], "value string")
    t = text.text_totals(df).first()
    assert (t.lines, t.chars, t.words, t.distinct_words) == (3, 13, 6, 4)
    assert dict((r.word, r["count"]) for r in text.word_counts(df).collect()) == {
        "a": 2, "b": 2, "A": 1, "a,": 1}


def test_word_counts(spark, root):
    assert_same(X.changelog_word_counts(spark, root), root, X.WORD_COUNTS_SQL)


def test_text_totals(spark, root):
    assert_same(X.text_totals(spark, root), root, X.TEXT_TOTALS_SQL)


def test_text_totals_empty(spark):
    empty = spark.createDataFrame([], "value string")
    assert tuple(text.text_totals(empty).first()) == (0, 0, 0, 0)


def test_text_totals_by_file(spark, root):
    assert_same(X.text_totals_by_file(spark, root), root, X.TEXT_TOTALS_BY_FILE_SQL)


def test_tokenize_lines(spark, root):
    assert_same(X.tokenize_lines(spark, root), root, X.TOKENIZE_LINES_SQL)


def test_documents_word_counts(spark, root):
    assert_same(X.documents_word_counts(spark, root), root, X.DOCUMENTS_WORD_COUNTS_SQL)


def test_top_words(spark, root):
    assert_same(X.top_words(spark, root), root, X.TOP_WORDS_SQL)


def test_word_counts_by_file(spark, root):
    assert_same(X.word_counts_by_file(spark, root), root, X.WORD_COUNTS_BY_FILE_SQL)


def test_job_reports(spark, root):
    out = X.changelog_word_count_job(spark, root)
    t = sql_rows(root, X.TEXT_TOTALS_SQL)[0]
    assert (out["lines"], out["chars"]) == (t[0], t[1])
    from tests.conftest import duck
    want = [tuple(r[1:]) for r in duck(root).sql("SELECT * FROM (" + X.TOP_WORDS_SQL + ") AS t ORDER BY rank").fetchall()]
    assert out["top"] == want


def test_approx_distinct_words(spark, root):
    got = {r.file_name: r.approx_distinct for r in X.approx_distinct_words(spark, root).collect()}
    exact = dict(sql_rows(root, f"""
        SELECT file_name, count(DISTINCT w) FROM (SELECT file_name,
          unnest(regexp_extract_all(value, '{X.WORD_REGEX_SQL}')) AS w FROM changelog_lines) t GROUP BY file_name
        UNION ALL SELECT NULL, count(DISTINCT w) FROM (SELECT
          unnest(regexp_extract_all(value, '{X.WORD_REGEX_SQL}')) AS w FROM changelog_lines) u"""))
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.02 * n, 2 if n < 100 else 0)


def test_approx_top_words(spark, root):
    exact = dict(sql_rows(root, X.WORD_COUNTS_SQL))
    w = sum(exact.values())
    got = {r.word: r.approx_count for r in X.approx_top_words(spark, root).collect()}
    for word, c in exact.items():
        if c >= 0.001 * w:
            assert word in got
        if c < 0.0009 * w:
            assert word not in got
    for word, a in got.items():
        assert abs(a - exact[word]) <= 0.0001 * w


def test_frequent_items_small_budget(spark):
    # With a budget of 10 counters per task the bound must still hold.
    from sparkfold.operators import sketches
    words = [f"w{i % 37}" for i in range(3000)] + ["hot"] * 900
    df = spark.createDataFrame([(x,) for x in words], "word string").repartition(4)
    totals = df.agg(F.count(F.lit(1)).alias("n"))
    got = {r.word: r.approx_count for r in sketches.frequent_items(df, [], "word", totals, 0.2, 0.1).collect()}
    n = len(words)
    assert "hot" in got and abs(got["hot"] - 900) <= 0.1 * n
    assert all(c >= 0.1 * n for c in got.values())


def test_word_pairs(spark, root, odd_root):
    for folder in (root, odd_root):
        assert_same(X.word_pairs(spark, folder), folder, X.WORD_PAIRS_SQL)


def test_exact_top_in_two_passes(spark, root, odd_root):
    for folder in (root, odd_root):
        assert_same(X.frequent_words(spark, folder), folder, X.TOP_WORDS_SQL)
    # Many rare values, a tie in the last place, and a sketch too small to settle it.
    rows = spark.range(5000).selectExpr("CASE WHEN id % 10 < 3 THEN concat('v', id % 10) WHEN id % 10 = 3 THEN NULL ELSE concat('r', id) END AS v")
    want = [("v0", 500), ("v1", 500)]
    for tracked in (4, 64, 20_000):
        assert [tuple(r) for r in sketches.exact_top(rows, "v", 2, tracked).orderBy("item").collect()] == want
    assert sketches.exact_top(rows.limit(0), "v").count() == 0
