"""Jobs over the passenger collection: current records, value profiles, audits.

``passengers`` is the write log of the collection: one row per write, keyed
by ``passengerid`` and ordered by the unique ``load_seq``.  The current
collection keeps, per id, the whole record of its latest write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.functions.time import utc_month
from sparkfold.operators import profiling, records, sequence, sketches
from sparkfold.plans.text import WORD_REGEX_SQL
from sparkfold.session import workspace_root
from sparkfold.sources import sinks
from sparkfold.sources.staging import staged
from sparkfold.sources.tables import read_table

KEY = "passengerid"
ORDER = "load_seq"
# The ten record fields besides the key, in CSV order.
FIELDS = ["pclass", "name", "sex", "age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]
KEYED_FIELDS = [KEY] + FIELDS


def current_passengers(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """The current collection: per passengerid the row with the highest load_seq.

    ``columns`` limits the fields carried through the reduction, so the scan
    reads only those (plus the key and the order) from Parquet.
    """
    log = read_table(spark, root, "passengers")
    if columns is not None:
        log = log.select(*dict.fromkeys([KEY, ORDER, *columns]))
    return records.latest_per_key(log, KEY, ORDER)


def passengers_current(spark: SparkSession, root: str) -> DataFrame:
    return current_passengers(spark, root, [
        KEY, ORDER, "load_id", "loaded_at", *FIELDS]).select(
        KEY, ORDER, "load_id", "loaded_at", *FIELDS)


PASSENGERS_CURRENT_SQL = """
SELECT passengerid, load_seq, load_id, loaded_at, pclass, name, sex, age, sibsp, parch,
       ticket, fare, cabin, embarked
FROM (SELECT *, row_number() OVER (PARTITION BY passengerid ORDER BY load_seq DESC) AS rn
      FROM passengers) AS w
WHERE rn = 1
"""


def profile_collection(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values (count >= 2) of every field of the current collection."""
    current = current_passengers(spark, root, [*KEYED_FIELDS]).select(*KEYED_FIELDS)
    return profiling.profile(current, KEYED_FIELDS, min_n=2)


_CURRENT_CTE = """
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY passengerid ORDER BY load_seq DESC) AS rn
                 FROM passengers) AS w WHERE rn = 1)
"""

PROFILE_COLLECTION_SQL = _CURRENT_CTE + "\nSELECT field, val, count FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS field, {c} AS val, count(*) AS count FROM cur GROUP BY {c}"
    for c in KEYED_FIELDS) + "\n) AS p WHERE count >= 2"


def field_value_counts(spark: SparkSession, root: str, field: str = "sex") -> DataFrame:
    """Every value of one field among current records, values seen once included."""
    current = current_passengers(spark, root, [field]).select(field)
    return profiling.value_counts(current, field)


def field_value_counts_job(spark: SparkSession, root: str, target: str, field: str = "sex") -> DataFrame:
    """Count one field's values and append the rows to the value-count collection."""
    counts = field_value_counts(spark, root, field)
    sinks.append_collection(counts, target)
    return counts


FIELD_VALUE_COUNTS_SQL = _CURRENT_CTE + """
SELECT 'sex' AS field, sex AS val, count(*) AS count FROM cur GROUP BY sex
"""


def top_values(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most frequent (field, val) pairs of the stored profile."""
    return profiling.top_values(profile_collection(spark, root), k)


TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count DESC, field, val NULLS FIRST) AS INTEGER) AS rank,
       field, val, count
FROM (""" + PROFILE_COLLECTION_SQL + """) AS prof
ORDER BY count DESC, field, val NULLS FIRST
LIMIT 10
"""


def collection_fields(spark: SparkSession, root: str) -> DataFrame:
    """Stored columns of the collection with position, SQL type and profiled flag."""
    rows = profiling.schema_fields(read_table(spark, root, "passengers"))
    return spark.createDataFrame(
        rows, "field string, position int, data_type string, profiled boolean")


def field_values_long(spark: SparkSession, root: str) -> DataFrame:
    """One row per current record and field: passengerid, field, val."""
    current = current_passengers(spark, root, [*KEYED_FIELDS]).select(*KEYED_FIELDS)
    return profiling.field_values(current, FIELDS, ids=[KEY])


FIELD_VALUES_LONG_SQL = _CURRENT_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT passengerid, '{c}' AS field, {c} AS val FROM cur" for c in FIELDS)


def collection_preview(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The n current records with the smallest load_seq, numbered from 1."""
    current = current_passengers(spark, root, [KEY, ORDER, *FIELDS]).select(KEY, ORDER, *FIELDS)
    top = records.preview(current, n, ORDER)
    return top.select("position", KEY, ORDER, *FIELDS)


COLLECTION_PREVIEW_SQL = _CURRENT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY load_seq) AS INTEGER) AS position, passengerid, load_seq,
       pclass, name, sex, age, sibsp, parch, ticket, fare, cabin, embarked
FROM cur ORDER BY load_seq LIMIT 2
"""


def count_current_records(spark: SparkSession, root: str) -> DataFrame:
    """Writes, distinct ids and rewrites of the collection's write log."""
    return records.count_records(read_table(spark, root, "passengers").select(KEY), KEY)


COUNT_CURRENT_RECORDS_SQL = """
SELECT count(*) AS writes, count(DISTINCT passengerid) AS records,
       count(*) - count(DISTINCT passengerid) AS rewrites
FROM passengers
"""


def blank_value_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per field: blanks, space-only values, nulls, distinct values and blank share."""
    current = current_passengers(spark, root, [*FIELDS]).select(*FIELDS)
    return profiling.blank_value_rates(current, FIELDS)


BLANK_VALUE_RATES_SQL = _CURRENT_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS field, count(*) AS records,
       count(*) FILTER (WHERE {c} = '') AS blanks,
       count(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, ' +')) AS spaces,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(DISTINCT {c}) AS distinct_values,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE {c} = '') + count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) END AS blank_share
FROM cur""" for c in FIELDS)


def approx_field_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ distinct-value estimate of every field."""
    current = current_passengers(spark, root, [*KEYED_FIELDS]).select(*KEYED_FIELDS)
    return profiling.approx_cardinality(current, KEYED_FIELDS)


def approx_top_values(spark: SparkSession, root: str, phi: float = 0.01,
                      eps: float = 0.001) -> DataFrame:
    """Per field, values of share at least ``phi`` with counts within ``eps * N``."""
    current = current_passengers(spark, root, [*KEYED_FIELDS]).select(*KEYED_FIELDS)
    long = profiling.field_values(current, KEYED_FIELDS)
    n = current.agg(F.count(F.lit(1)).alias("n"))
    totals = n.select(F.explode(F.array(*[F.lit(c) for c in KEYED_FIELDS])).alias("field"), "n")
    return sketches.frequent_items(long, ["field"], "val", totals, phi, eps)


def changed_fields(spark: SparkSession, root: str) -> DataFrame:
    """For every rewrite, the fields whose value differs from the id's previous write."""
    log = read_table(spark, root, "passengers").select(KEY, ORDER, *FIELDS)
    paired = sequence.previous_row(log, KEY, ORDER, FIELDS)
    rewrites = paired.where(F.col("prev_" + ORDER).isNotNull())
    diffs = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("prev_" + c)),
               F.struct(F.lit(c).alias("field"), F.col("prev_" + c).alias("old_val"),
                        F.col(c).alias("new_val")))
        for c in FIELDS])
    return (rewrites.select(KEY, ORDER, F.explode(F.filter(diffs, lambda x: x.isNotNull())).alias("d"))
                    .select(KEY, ORDER, "d.field", "d.old_val", "d.new_val"))


CHANGED_FIELDS_SQL = """
WITH w AS (
  SELECT *, """ + ", ".join(
    f"lag({c}) OVER (PARTITION BY passengerid ORDER BY load_seq) AS prev_{c}" for c in FIELDS) + """,
         lag(load_seq) OVER (PARTITION BY passengerid ORDER BY load_seq) AS prev_seq
  FROM passengers)
""" + "\nUNION ALL\n".join(
    f"SELECT passengerid, load_seq, '{c}' AS field, prev_{c} AS old_val, {c} AS new_val "
    f"FROM w WHERE prev_seq IS NOT NULL AND {c} IS DISTINCT FROM prev_{c}" for c in FIELDS)


# Profiled columns of the shared customer table.
CUSTOMER_FIELDS = ["c_name", "c_nationkey", "c_mktsegment"]


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of the customer name, nation and segment columns."""
    customer = read_table(spark, root, "customer").select(*CUSTOMER_FIELDS)
    return profiling.profile(customer, CUSTOMER_FIELDS, min_n=2)


CUSTOMER_PROFILE_SQL = "SELECT field, val, count FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS field, CAST({c} AS VARCHAR) AS val, count(*) AS count FROM customer GROUP BY {c}"
    for c in CUSTOMER_FIELDS) + "\n) AS p WHERE count >= 2"


def field_associations(spark: SparkSession, root: str) -> DataFrame:
    """How much each field of the current records tells about each other one."""
    return profiling.associations(current_passengers(spark, root, [*FIELDS]).select(*FIELDS), FIELDS)


def _association_sql(a: str, b: str) -> str:
    return f"""
SELECT '{a}' AS field_a, '{b}' AS field_b, count(*) AS value_pairs,
       sum(c / n * ln(c * n / (ca * cb))) AS mutual_info,
       sum(c / n * ln(c * n / (ca * cb))) / nullif(-sum(c / n * ln(ca / n)), 0) AS a_explained,
       sum(c / n * ln(c * n / (ca * cb))) / nullif(-sum(c / n * ln(cb / n)), 0) AS b_explained
FROM (SELECT c, sum(c) OVER (PARTITION BY x)::DOUBLE AS ca, sum(c) OVER (PARTITION BY y)::DOUBLE AS cb,
             sum(c) OVER ()::DOUBLE AS n
      FROM (SELECT {a} AS x, {b} AS y, count(*) AS c FROM cur GROUP BY ALL) AS v) AS t
HAVING count(*) > 0"""


FIELD_ASSOCIATIONS_SQL = _CURRENT_CTE + "\nUNION ALL\n".join(
    _association_sql(a, b) for a in sorted(FIELDS) for b in sorted(FIELDS) if a < b)


def profile_history(spark: SparkSession, root: str) -> DataFrame:
    """The value profile as it stood at the end of every month with writes."""
    log = read_table(spark, root, "passengers").select(KEY, ORDER, "loaded_at", *FIELDS)
    return profiling.profile_history(log.withColumn("month", utc_month("loaded_at")).drop("loaded_at"),
                                     KEY, ORDER, KEYED_FIELDS, "month")


PROFILE_HISTORY_SQL = """
WITH m AS (SELECT month, lag(month) OVER (ORDER BY month) AS earlier
           FROM (SELECT DISTINCT date_trunc('month', loaded_at) AS month FROM passengers) AS d),
snap AS (SELECT * FROM (
  SELECT m.month, p.*, row_number() OVER (PARTITION BY m.month, passengerid ORDER BY load_seq DESC) AS rn
  FROM m JOIN passengers p ON p.loaded_at < m.month + INTERVAL 1 MONTH) AS w WHERE rn = 1),
c AS (""" + "\nUNION ALL\n".join(
    f"SELECT month, '{c}' AS field, {c} AS val, count(*) AS count FROM snap GROUP BY month, {c}"
    for c in KEYED_FIELDS) + """)
SELECT CAST(c.month AS DATE) AS month, c.field, c.val, c.count, coalesce(b.count, 0) AS previous_count
FROM c JOIN m USING (month)
LEFT JOIN c AS b ON b.month = m.earlier AND b.field = c.field AND b.val IS NOT DISTINCT FROM c.val
WHERE c.count >= 2
"""


def value_variants(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Values of the current records that are spelled in several ways, each with the spelling to settle on.

    The collection with every variant replaced is written to ``target`` (by
    default a new folder of the workspace).
    """
    current = staged(current_passengers(spark, root, FIELDS).select(*KEYED_FIELDS), "to-settle")
    variants = staged(profiling.value_variants(current, FIELDS), "variants")
    sinks.write_new_collection(profiling.settle_variants(current, variants, FIELDS).select(*KEYED_FIELDS),
                               target or f"{workspace_root(spark)}/settled-{uuid.uuid4().hex}")
    return variants


VALUE_VARIANTS_SQL = _CURRENT_CTE + ", v AS (" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS field, {c} AS val, count(*) AS count FROM cur WHERE {c} IS NOT NULL GROUP BY {c}" for c in FIELDS) + f"""),
w AS (SELECT *, lower(array_to_string(regexp_extract_all(val, '{WORD_REGEX_SQL}'), ' ')) AS t FROM v),
k AS (SELECT *, CASE WHEN regexp_full_match(t, '[0-9]+\\.[0-9]+') THEN regexp_replace(t, '\\.?0*$', '') ELSE t END AS key FROM w)
SELECT field, val, count, first_value(val) OVER (PARTITION BY field, key ORDER BY count DESC, val) AS preferred
FROM k QUALIFY count(*) OVER (PARTITION BY field, key) > 1
"""
