"""Value profiles: exact and approximate frequencies of field values.

Values are compared whole, as strings: ``'30'`` and ``'30.0'`` differ, ``''``
is a value and null is its own group.  Every field is counted in one scan:
the fields are unpivoted into ``(field, val)`` rows (an Expand node) and one
keyed count with a map-side partial phase does the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.functions.text import words
from sparkfold.operators.common import with_row
from sparkfold.sources.staging import staged


def fields(df: DataFrame) -> list[str]:
    """Field names in stored order (the whole schema, not one record's keys)."""
    return list(df.columns)


def schema_fields(df: DataFrame) -> list[tuple[str, int, str, bool]]:
    """(field, 1-based position, SQL type name, profiled) per column.

    Profiled columns are the string ones, the fields a value profile counts.
    """
    return [(f.name, i + 1, f.dataType.simpleString().lower(), isinstance(f.dataType, T.StringType))
            for i, f in enumerate(df.schema.fields)]


def field_values(df: DataFrame, field_names: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Long form: one row per record and field with ``field`` and ``val``.

    Non-string columns are cast to their string text first, since unpivot
    needs one value type.
    """
    cast = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in field_names])
    return cast.unpivot(list(ids), list(field_names), "field", "val")


def value_counts(df: DataFrame, field: str) -> DataFrame:
    """Exact frequency of every value of one field, values seen once included."""
    return (df.groupBy(F.col(field).cast("string").alias("val")).count()
              .select(F.lit(field).alias("field"), "val", "count"))


def min_count(counts: DataFrame, n: int = 2) -> DataFrame:
    """Keep values seen at least ``n`` times."""
    return counts.where(F.col("count") >= n)


def profile(df: DataFrame, field_names: Sequence[str] | None = None,
            min_n: int = 2) -> DataFrame:
    """Frequencies of every field's values, keeping those seen ``min_n`` times or more."""
    names = list(field_names or df.columns)
    counts = field_values(df, names).groupBy("field", "val").count()
    return min_count(counts, min_n)


def top_values(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent (field, val) pairs across all fields, ranked.

    Ties break on field, then value with null first, so the ranking is
    repeatable.  Planned as TakeOrderedAndProject: per-task top k, then one
    small merge.
    """
    order = [F.desc("count"), F.asc("field"), F.asc_nulls_first("val")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "field", "val", "count")


def blank_value_rates(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Per field: records, exact blanks, space-only values, nulls and distinct values."""
    long = field_values(df, field_names)
    per_value = (long.groupBy("field", "val").count())
    total = df.agg(F.count(F.lit(1)).alias("records"))
    stats = per_value.groupBy("field").agg(
        F.sum(F.when(F.col("val") == "", F.col("count")).otherwise(0)).alias("blanks"),
        F.sum(F.when((F.col("val") != "") & F.col("val").rlike(r"^ +\z"), F.col("count")).otherwise(0)).alias("spaces"),
        F.sum(F.when(F.col("val").isNull(), F.col("count")).otherwise(0)).alias("nulls"),
        F.count(F.col("val")).alias("distinct_values"))
    names = F.array(*[F.lit(c) for c in field_names])
    base = total.select("records", F.explode(names).alias("field"))
    out = base.join(stats, "field", "left").select(
        "field", "records",
        F.coalesce("blanks", F.lit(0)).cast("long").alias("blanks"),
        F.coalesce("spaces", F.lit(0)).cast("long").alias("spaces"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"))
    return out.withColumn(
        "blank_share",
        F.when(F.col("records") > 0,
               (F.col("blanks") + F.col("nulls")).cast("double") / F.col("records")))


def approx_cardinality(df: DataFrame, field_names: Sequence[str], lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per field.

    One global aggregate holds one bounded HLL sketch per field (2^lg_k
    slots; exact below a few thousand values, about 0.4% standard error
    above at lg_k 16); tasks build partial sketches and only those reach the
    final merge, so no value is shuffled.  An all-null field estimates 0.
    """
    sketch = df.agg(*[F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)), F.lit(0))
                      .cast("double").alias(c) for c in field_names])
    return sketch.unpivot([], list(field_names), "field", "approx_distinct")


def associations(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Mutual information of every two fields, and its share of each one's entropy.

    The counts ``c`` of a field's values (or of two fields' value pairs) among
    ``n`` records give the entropy ``ln n - sum(c ln c) / n``, so one keyed
    count of single and paired values is all that is shuffled.
    """
    names = sorted(field_names)
    value = {name: F.col(name).cast("string") for name in names}
    combined = F.explode(F.array(*[
        F.struct(F.lit(a).alias("field_a"), F.lit(b).alias("field_b"), value[a].alias("x"), value[b].alias("y"))
        for a in names for b in names if a <= b]))
    counts = df.select(combined.alias("v")).groupBy("v.field_a", "v.field_b", "v.x", "v.y").count()
    entropy = F.ln(F.sum("count")) - F.sum(F.col("count") * F.ln("count")) / F.sum("count")
    spread = counts.groupBy("field_a", "field_b").agg(
        F.count(F.lit(1)).alias("value_pairs"),
        F.when(F.count(F.lit(1)) > 1, entropy).otherwise(F.lit(0.0)).alias("h"))
    own = spread.where(F.col("field_a") == F.col("field_b"))
    joined = (spread.where(F.col("field_a") != F.col("field_b"))
                    .join(own.select("field_a", F.col("h").alias("h_a")), "field_a")
                    .join(own.select("field_b", F.col("h").alias("h_b")), "field_b"))
    shared = F.when((F.col("h_a") == 0) | (F.col("h_b") == 0), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.col("h_a") + F.col("h_b") - F.col("h")))
    return joined.withColumn("mutual_info", shared).select(
        "field_a", "field_b", "value_pairs", "mutual_info",
        *[F.when(F.col(h) > 0, F.col("mutual_info") / F.col(h)).alias(name)
          for h, name in (("h_a", "a_explained"), ("h_b", "b_explained"))])


def profile_history(writes: DataFrame, key: str, order: str, field_names: Sequence[str], period: str,
                    min_n: int = 2) -> DataFrame:
    """The profile of the records current at the end of every period with writes.

    A record counts for its values from the period it takes effect in and
    against them from the one that replaces it.  Adding up those changes gives
    every snapshot, so no snapshot's records are ever formed.
    """
    values = F.struct(*[F.col(name).cast("string").alias(name) for name in field_names])
    last = writes.groupBy(key, period).agg(F.max(order).alias("_order"), F.max_by(values, F.col(order)).alias("_new"))
    # A key has at most one row per period here, however often it was written.
    by_key = Window.partitionBy(key).orderBy(period)
    earlier = F.max("_order").over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    effective = (last.withColumn("_earlier", earlier)
                     .where(F.col("_earlier").isNull() | (F.col("_order") > F.col("_earlier")))
                     .withColumn("_old", F.lag("_new").over(by_key)))
    changes = effective.select(period, F.explode(F.array(
        *[F.struct(F.lit(name).alias("field"), F.col("_new")[name].alias("val"), F.lit(1).alias("change"))
          for name in field_names],
        *[F.struct(F.lit(name).alias("field"), F.col("_old")[name].alias("val"),
                   F.when(F.col("_old").isNull(), 0).otherwise(-1).alias("change")) for name in field_names])).alias("c"))
    net = changes.groupBy(period, "c.field", "c.val").agg(F.sum("c.change").alias("change")).where(F.col("change") != 0)
    by_value = Window.partitionBy("field", "val").orderBy(period)
    counts = net.select("field", "val", F.col(period).alias("_from"), "change",
                        F.sum("change").over(by_value).alias("count"), F.lead(period).over(by_value).alias("_until"))
    periods = writes.agg(F.array_sort(F.collect_set(period)).alias("_periods"))
    lasting = F.filter("_periods", lambda p: (p >= F.col("_from")) & (F.col("_until").isNull() | (p < F.col("_until"))))
    return (with_row(min_count(counts, min_n), periods).withColumn(period, F.explode(lasting))
            .select(period, "field", "val", "count", F.when(F.col(period) == F.col("_from"), F.col("count") - F.col("change"))
                    .otherwise(F.col("count")).alias("previous_count")))


def spelling_key(column: str) -> Column:
    """What spellings of one value have in common: white space, letter case and zeros behind a point don't count."""
    text = F.lower(F.array_join(words(column), " "))
    return F.when(text.rlike(r"\A[0-9]+\.[0-9]+\z"), F.regexp_replace(text, r"\.?0*\z", "")).otherwise(text)


def value_variants(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Values of each field that are spelled in several ways, with their count and the ``preferred`` spelling.

    The most frequent spelling is preferred, on ties the first by code points.
    Nulls take no part; blank values are variants of each other.
    """
    counts = staged(field_values(df, field_names).where(F.col("val").isNotNull()).groupBy("field", "val").count()
                    .withColumn("_key", spelling_key("val")), "spellings")
    best = (counts.groupBy("field", "_key").agg(F.min(F.struct((-F.col("count")).alias("order"), "val")).alias("_best"),
                                                F.count(F.lit(1)).alias("_spellings")).where(F.col("_spellings") > 1))
    return counts.join(best, ["field", "_key"]).select("field", "val", "count", F.col("_best.val").alias("preferred"))


def settle_variants(df: DataFrame, variants: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """``df`` with every value replaced by its preferred spelling."""
    for name in field_names:
        known = variants.where(F.col("field") == name).select(F.col("val").alias(name), F.col("preferred").alias("_preferred"))
        df = df.join(known, name, "left").withColumn(name, F.coalesce("_preferred", name)).drop("_preferred")
    return df
