"""Text jobs: line, character and word counts over the changelog and documents.

``changelog_lines`` stores text one line per row (terminators removed);
``documents`` stores whole texts, split here on line feeds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.text import words
from sparkfold.operators import sketches, text
from sparkfold.sources.tables import read_table

# DuckDB form of the word pattern: the same white space class.
WORD_REGEX_SQL = ("[^\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{180e}\\x{2000}-\\x{200a}"
                  "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+")


def changelog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "changelog_lines")


def changelog_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every distinct word over all changelog lines."""
    return text.word_counts(changelog(spark, root).select("value"))


WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '{WORD_REGEX_SQL}')) AS word FROM changelog_lines) AS t
GROUP BY word
"""


def changelog_word_count_job(spark: SparkSession, root: str, k: int = 10) -> dict:
    """The word count job: word rows plus line, character and top-k reports.

    Returns ``{"words": DataFrame, "lines": int, "chars": int, "top": [(word, count)]}``;
    the three reports are small aggregates brought to the driver.
    """
    lines = changelog(spark, root).select("value")
    counts = text.word_counts(lines)
    totals = text.line_totals(lines).first()
    top = [(r.word, r["count"]) for r in text.top_words(counts, k).collect()]
    return {"words": counts, "lines": totals["lines"], "chars": totals["chars"], "top": top}


def text_totals(spark: SparkSession, root: str) -> DataFrame:
    return text.text_totals(changelog(spark, root).select("value"))


TEXT_TOTALS_SQL = f"""
SELECT count(*) AS lines, coalesce(sum(length(value)), 0) AS chars,
       coalesce(sum(len(regexp_extract_all(value, '{WORD_REGEX_SQL}'))), 0) AS words,
       (SELECT count(DISTINCT w) FROM (SELECT unnest(regexp_extract_all(value, '{WORD_REGEX_SQL}')) AS w
                                       FROM changelog_lines) AS u) AS distinct_words
FROM changelog_lines
"""


def text_totals_by_file(spark: SparkSession, root: str) -> DataFrame:
    return text.line_totals(changelog(spark, root).select("file_name", "value"), by=["file_name"])


TEXT_TOTALS_BY_FILE_SQL = f"""
SELECT file_name, count(*) AS lines, sum(length(value)) AS chars,
       sum(len(regexp_extract_all(value, '{WORD_REGEX_SQL}'))) AS words,
       count(*) FILTER (WHERE len(regexp_extract_all(value, '{WORD_REGEX_SQL}')) = 0) AS blank_lines
FROM changelog_lines GROUP BY file_name
"""


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    return text.tokenize(changelog(spark, root).select("line_id", "value"), keep=["line_id"])


TOKENIZE_LINES_SQL = f"""
SELECT line_id, CAST(generate_subscripts(ws, 1) AS INTEGER) AS position, unnest(ws) AS word
FROM (SELECT line_id, regexp_extract_all(value, '{WORD_REGEX_SQL}') AS ws FROM changelog_lines) AS t
"""


def documents_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts over every document's text, split into lines first."""
    docs = read_table(spark, root, "documents").select("text")
    return text.word_counts(text.split_lines(docs, "text"))


DOCUMENTS_WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '{WORD_REGEX_SQL}')) AS word FROM documents) AS t
GROUP BY word
"""


def top_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return text.top_words(changelog_word_counts(spark, root), k)


def frequent_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The same words as ``top_words`` in two passes, without counting every rare word."""
    lines = changelog(spark, root).select(F.explode(words("value")).alias("word"))
    return text.top_words(sketches.exact_top(lines, "word", k).withColumnRenamed("item", "word"), k)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL}) AS c ORDER BY count DESC, word LIMIT 10
"""


def word_counts_by_file(spark: SparkSession, root: str) -> DataFrame:
    return text.word_counts(changelog(spark, root).select("file_name", "value"), by=["file_name"])


WORD_COUNTS_BY_FILE_SQL = f"""
SELECT file_name, word, count(*) AS count
FROM (SELECT file_name, unnest(regexp_extract_all(value, '{WORD_REGEX_SQL}')) AS word
      FROM changelog_lines) AS t
GROUP BY file_name, word
"""


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return text.approx_distinct_words(changelog(spark, root).select("file_name", "value"))


def approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    return text.approx_top_words(changelog(spark, root).select("value"))


def lines_of(df: DataFrame, column: str) -> DataFrame:
    """Any text column as one row per line (``value``), for the word count job."""
    return text.split_lines(df.where(F.col(column).isNotNull()), column)


def word_pairs(spark: SparkSession, root: str, min_score: float = 10.83) -> DataFrame:
    """Words that follow each other in the changelog far more often than chance (by default, one in a thousand)."""
    return text.word_pairs(changelog(spark, root).select("value"), min_score=min_score)


WORD_PAIRS_SQL = f"""
WITH l AS (SELECT regexp_extract_all(value, '{WORD_REGEX_SQL}') AS w FROM changelog_lines),
p AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM l WHERE len(w) > 1),
c AS (SELECT first, second, count(*) AS count FROM p GROUP BY ALL),
m AS (SELECT *, sum(count) OVER (PARTITION BY first) AS r, sum(count) OVER (PARTITION BY second) AS s, sum(count) OVER () AS n FROM c),
o AS (SELECT *, [count, r - count, s - count, n - r - s + count] AS o, [r * s / n, r * (n - s) / n, (n - r) * s / n, (n - r) * (n - s) / n] AS e
      FROM m WHERE count >= 2 AND count * n > r * s),
g AS (SELECT *, 2 * list_sum([CASE WHEN o[i] > 0 THEN o[i] * ln(o[i] / e[i]) ELSE 0 END FOR i IN [1, 2, 3, 4]]) AS score FROM o)
SELECT first, second, count, CAST(r AS BIGINT) AS first_count, CAST(s AS BIGINT) AS second_count, score FROM g WHERE score >= 10.83
"""
