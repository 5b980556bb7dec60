"""Near-duplicate texts by SimHash and multi-index hashing.

Two fingerprints that differ in at most four of 64 bits differ in at most two
bits of one of their 32-bit halves.  Every distinct fingerprint therefore
enters a table under each value within one bit of either half: a pair within
two bits of a half meets under a common value.  Fingerprints that meet are
compared over all 64 bits.  The table grows in proportion to the distinct
fingerprints; copies share a fingerprint and enter once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.links import connected_components, local_components
from sparkfold.llm.simhash_bits import fingerprints
from sparkfold.sources.staging import staged

HALF = 32
MAX_DISTANCE = 4

# Fingerprints under one table value that are compared in one piece; values
# that hold more are cut into a grid of such pieces.
BUCKET = 4096
_ROWS = 1 << 19


def with_simhash(docs: DataFrame, text: str = "text", shingle: int = 4, name: str = "simhash") -> DataFrame:
    """Add the signed 64-bit SimHash of a text column; texts without words get 0."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts, shingle).view(np.int64))

    return docs.withColumn(name, simhash(F.col(text)))


def _ball(half: Column) -> Column:
    """The values within one bit of a 32-bit half."""
    return F.transform(F.array(F.lit(0), *[F.lit(1 << bit) for bit in range(HALF)]),
                       lambda flip: half.bitwiseXOR(flip.cast("long")))


def _table(prints: DataFrame, bucket: int) -> DataFrame:
    """``value, cell, print``: where each fingerprint is stored and looked up."""
    high = F.shiftrightunsigned("print", HALF)
    low = F.col("print").bitwiseAND(F.lit((1 << HALF) - 1))
    rows = prints.select("print", F.explode(F.concat(
        _ball(high), F.transform(_ball(low), lambda v: v.bitwiseOR(F.lit(1 << HALF))))).alias("value"))
    # A value gathers at most 33 exact halves, so small halves mean small buckets.
    largest = max(prints.groupBy(half.alias("half")).count().agg(F.max("count")).first()[0] or 0
                  for half in (high, low))
    if largest * (HALF + 1) <= bucket * 8:
        return rows.withColumn("cell", F.lit(0).cast("long"))
    crowded = (rows.groupBy("value").count().where(F.col("count") > bucket)
                   .select("value", F.ceil(F.col("count") / bucket).alias("parts")))
    rows = rows.join(crowded, "value", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    # The pair of parts (i, j) is one cell, so each two fingerprints share one.
    return (rows.withColumn("part", part)
                .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                .select("print", "value",
                        (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("cell")))


def _near_in_run(prints: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    left, right = [], []
    for start in range(0, len(prints), 1024):
        near = np.bitwise_count(prints[start:start + 1024, None] ^ prints[None, start:]) <= limit
        i, j = np.nonzero(near)
        left.append(i[i < j] + start)
        right.append(j[i < j] + start)
    return np.concatenate(left), np.concatenate(right)


def _near(places: np.ndarray, prints: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs that share a place and differ in at most ``limit`` bits.

    ``places`` is sorted.  Short runs of one place are compared all at once by
    shifting the arrays; long runs one by one.
    """
    starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    lengths = np.diff(np.r_[starts, len(places)])
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    long_run = lengths > 64
    open_at = np.flatnonzero(np.repeat((lengths > 1) & ~long_run, lengths))
    shift = 1
    while len(open_at := open_at[open_at + shift < len(places)]):
        open_at = open_at[places[open_at] == places[open_at + shift]]
        hit = open_at[np.bitwise_count(prints[open_at] ^ prints[open_at + shift]) <= limit]
        left.append(hit)
        right.append(hit + shift)
        shift += 1
    for start, length in zip(starts[long_run], lengths[long_run]):
        i, j = _near_in_run(prints[start:start + length], limit)
        left.append(i + start)
        right.append(j + start)
    return np.concatenate(left), np.concatenate(right)


def _links(limit: int):
    def stars(frame: pd.DataFrame) -> pd.DataFrame:
        places = frame["place"].to_numpy()
        prints = frame["print"].to_numpy().view(np.uint64)
        left, right = _near(places, prints, limit)
        known, index = np.unique(np.r_[prints[left], prints[right]], return_inverse=True)
        root = local_components(len(known), index[:len(left)], index[len(left):])
        known = known.view(np.int64)
        moved = root != np.arange(len(known))
        return pd.DataFrame({"src": known[moved], "dst": known[root[moved]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for frame in batches:
            held.append(frame)
            size += len(frame)
            if size < _ROWS:
                continue
            rows = pd.concat(held, ignore_index=True)
            last = int(np.searchsorted(rows["place"].to_numpy(), rows["place"].iloc[-1]))
            if last:
                yield stars(rows.iloc[:last])
            held, size = [rows.iloc[last:]], len(rows) - last
        if size:
            yield stars(pd.concat(held, ignore_index=True))

    return run


def near_prints(prints: DataFrame, limit: int = MAX_DISTANCE, bucket: int = BUCKET) -> DataFrame:
    """``src, dst`` links that join up distinct fingerprints within ``limit`` bits.

    Links between members of one group found in one task are handed on as a
    star, so a crowded group gives as many rows as members, not pairs.
    """
    if limit > 5:
        raise ValueError("the two-half table finds distances up to 5 bits")
    # Each fingerprint becomes 66 rows, so the few files they lie in are spread first.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.repartition(parts, "print")
    # Sorted by place, each run of one place is whole within its task.
    table = _table(prints, bucket).select(F.xxhash64("value", "cell").alias("place"), "print")
    return (table.repartition("place").sortWithinPartitions("place")
                 .mapInPandas(_links(limit), "src long, dst long"))


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                   limit: int = MAX_DISTANCE, bucket: int = BUCKET) -> DataFrame:
    """``key, simhash, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest key reachable over links of at most
    ``limit`` differing bits.  Null and wordless texts have fingerprint 0 and
    link like any other; repeated rows each return a row; an empty table gives
    an empty result; other columns are ignored.
    """
    marked = staged(with_simhash(docs.select(F.col(key), F.col(text).alias("_text")), "_text", shingle)
                    .select(key, "simhash"), "simhash")
    prints = marked.groupBy(F.col("simhash").alias("print")).agg(F.min(key).alias("_first"))
    prints = staged(prints, "prints")
    roots = connected_components(near_prints(prints.select("print"), limit, bucket))
    groups = (prints.join(roots.withColumnRenamed("id", "print"), "print", "left")
                    .withColumn("root", F.coalesce("root", "print")))
    first = groups.groupBy("root").agg(F.min("_first").alias("component_id"))
    named = groups.join(first, "root").select(F.col("print").alias("simhash"), "component_id")
    return marked.join(named, "simhash").select(key, "simhash", "component_id")
