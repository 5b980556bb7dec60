"""Line, character and word counts over text held one line per row.

Words are split by ``functions.text.WORD_PATTERN`` inside the JVM; every
count is a keyed aggregation with a partial phase, so frequent words (the
heavy head of a word distribution) are combined inside each task before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.functions.text import char_count, word_count, words
from sparkfold.operators import sketches
from sparkfold.operators.common import with_row
from sparkfold.sources.staging import staged


def split_lines(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per line of a text column (split on line feeds), as ``value``."""
    return df.select(*keep, F.explode(F.split(F.col(column), "\n")).alias("value"))


def tokenize(lines: DataFrame, column: str = "value", keep: Sequence[str] = ()) -> DataFrame:
    """One row per word occurrence with its 1-based ``position`` in the line."""
    return (lines.select(*keep, F.posexplode(words(column)).alias("position", "word"))
                 .withColumn("position", (F.col("position") + 1).cast("int")))


def word_counts(lines: DataFrame, column: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each distinct word (optionally per ``by`` columns)."""
    return (lines.select(*by, F.explode(words(column)).alias("word"))
                 .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count")))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties broken by word, ranked 1..k."""
    order = [F.desc("count"), F.asc("word")]
    return (counts.orderBy(*order).limit(k)
                  .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                          "word", "count"))


def line_totals(lines: DataFrame, column: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """Lines, characters, words and word-less lines, overall or per ``by``."""
    wc = word_count(column)
    return lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(char_count(column)), F.lit(0)).cast("long").alias("chars"),
        F.coalesce(F.sum(wc), F.lit(0)).cast("long").alias("words"),
        F.count_if(wc == 0).cast("long").alias("blank_lines"))


def text_totals(lines: DataFrame, column: str = "value") -> DataFrame:
    """Lines, characters, words and distinct words of the whole text, in one pass.

    Each line becomes its word rows (or one null row when it has none); the
    line-level sums are taken on the first row of each line only.
    """
    toks = lines.select(F.length(column).cast("long").alias("_len"),
                        F.posexplode_outer(words(column)).alias("_pos", "word"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return toks.agg(
        F.count_if(first).cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(first, F.col("_len"))), F.lit(0)).cast("long").alias("chars"),
        F.count("word").cast("long").alias("words"),
        F.count_distinct("word").cast("long").alias("distinct_words"))


def approx_distinct_words(lines: DataFrame, column: str = "value", by: str = "file_name",
                          lg_k: int = 16) -> DataFrame:
    """HyperLogLog count of distinct words per ``by`` value and overall (``by`` null).

    Both levels come from one Expand over the word rows (a rollup), so each
    word is read once; each group holds one bounded sketch.
    """
    toks = lines.select(by, F.explode_outer(words(column)).alias("word"))
    return (toks.rollup(by)
                .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)), F.lit(0))
                      .cast("double").alias("approx_distinct"),
                     F.grouping(by).alias("_level"))
                .where((F.col("_level") == 1) | F.col(by).isNotNull())
                .select(by, "approx_distinct"))


def approx_top_words(lines: DataFrame, column: str = "value", phi: float = 0.001,
                     eps: float = 0.0001) -> DataFrame:
    """Words of share at least ``phi`` with counts within ``eps`` of the total."""
    toks = lines.select(F.explode(words(column)).alias("word"))
    totals = lines.agg(F.coalesce(F.sum(word_count(column)), F.lit(0)).alias("n"))
    return sketches.frequent_items(toks, [], "word", totals, phi, eps)


def word_pairs(lines: DataFrame, column: str = "value", min_score: float = 10.83) -> DataFrame:
    """Neighbouring words that stand together more often than chance.

    ``score`` is the log-likelihood ratio of the pair's 2 x 2 table: all pairs
    by whether they start with ``first`` and whether they end with ``second``.
    """
    found = lines.select(words(column).alias("w"))
    both = F.arrays_zip(F.slice("w", 1, F.greatest(F.size("w") - 1, F.lit(0))).alias("first"), F.slice("w", 2, F.size("w")).alias("second"))
    counts = staged(found.select(F.explode(both).alias("p")).groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("count")), "word-pairs")
    firsts = counts.groupBy("first").agg(F.sum("count").alias("first_count"))
    seconds = counts.groupBy("second").agg(F.sum("count").alias("second_count"))
    joined = with_row(counts.where(F.col("count") >= 2).join(firsts, "first").join(seconds, "second"), counts.agg(F.sum("count").alias("n")))
    n, whole = F.col("n"), "decimal(38,0)"
    # How far the pair is above chance, times n: exact, as are the sizes below.
    above = F.col("count").cast(whole) * n - F.col("first_count").cast(whole) * F.col("second_count")

    def part(starts: Column, ends: Column, sign: int) -> Column:
        """A group's share of the score; it is 0 or more, so nothing cancels in the sum."""
        expected = starts.cast("double") * ends / n
        off = sign * above.cast("double") / n / expected
        return F.when(expected > 0, F.when(off > -1, expected * ((1 + off) * F.log1p(off) - off)).otherwise(expected)).otherwise(0.0)

    first, second = F.col("first_count"), F.col("second_count")
    score = 2 * (part(first, second, 1) + part(first, n - second, -1) + part(n - first, second, -1) + part(n - first, n - second, 1))
    return (joined.where(above > 0).withColumn("score", score).where(F.col("score") >= min_score)
                  .select("first", "second", "count", "first_count", "second_count", "score"))
