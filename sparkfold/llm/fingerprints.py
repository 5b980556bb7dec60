"""Document fingerprints that add up: one vector per paragraph, summed.

A fingerprint has two parts.  The first sums eight 64-bit numbers hashed from
each paragraph modulo 2^64: equal documents, and documents that differ only in
the order of their paragraphs, are equal there and others are not.  The second
sums, modulo 2^32, 128 signs hashed from each run of four words in a paragraph.
Runs start at every word, so an inserted word changes only the runs around it;
the inner product of two such sums estimates how many runs the documents share.
A paragraph is inserted or deleted by adding or subtracting its vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.sources.staging import staged

EXACT_LANES = 8
SIGN_LANES = 128
RUN_WORDS = 4
SIZE = EXACT_LANES * 8 + SIGN_LANES * 4

# Runs are counted in slices of this many, so a long text needs little more memory.
_SLICE = 1 << 14


def _runs(lines: Iterable[bytes]) -> Iterator[bytes]:
    """Every run of ``RUN_WORDS`` words within a line; a shorter line is one run."""
    for line in lines:
        words = line.split()
        yield from map(b" ".join, zip(*(islice(words, k, None) for k in range(min(RUN_WORDS, len(words))))))


def fingerprint(text: str | None) -> bytes:
    """The summed vector of a text's paragraphs (its lines); null counts as empty."""
    lines = (text or "").encode("utf-8", "surrogatepass").split(b"\n")
    exact = np.frombuffer(b"".join(hashlib.blake2b(line).digest() for line in lines), "<u8")
    signs = np.zeros(SIGN_LANES, np.int64)
    for digests in batched(map(xxhash.xxh3_128_digest, _runs(lines)), _SLICE):
        bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8).reshape(-1, SIGN_LANES // 8), axis=1)
        signs += 2 * bits.sum(axis=0, dtype=np.int64) - len(digests)
    return (exact.reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint64).astype("<u8").tobytes()
            + signs.astype("<i4").tobytes())


def _parts(prints: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(prints, "<u8", EXACT_LANES), np.frombuffer(prints, "<i4", SIGN_LANES, EXACT_LANES * 8)


def combine(left: bytes, right: bytes, sign: int = 1) -> bytes:
    """The fingerprint after inserting (``sign`` 1) or deleting (-1) paragraphs."""
    (a, b), (c, d) = _parts(left), _parts(right)
    return ((a + c if sign > 0 else a - c).astype("<u8").tobytes()
            + (b + d if sign > 0 else b - d).astype("<i4").tobytes())


def likeness(left: bytes, right: bytes) -> float:
    """Estimated share of common word runs, 0 to 1; 1 for equal fingerprints."""
    if left == right:
        return 1.0
    a, b = (_parts(p)[1].astype(np.float64) for p in (left, right))
    largest = max(a @ a, b @ b)
    return float(min(1.0, max(0.0, a @ b / largest))) if largest else 0.0


def with_fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the binary fingerprint of a text column; null and empty texts get that of ''."""

    @F.pandas_udf("binary")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(fingerprint, texts)), dtype=object)

    return docs.withColumn(name, compute(F.col(text)))


def spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of ``following``'s start."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _compare(text: str, own: bytes, following: str, next_print: bytes) -> tuple:
    edited = spliced(text, following)
    changed = fingerprint(edited)
    return (len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, changed,
            likeness(own, changed), likeness(own, next_print))


_RESULT = ("n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
           "near_edited double, near_next double")
_NAMES = [field.split()[0] for field in _RESULT.split(", ")]


def _neighbours(key: str):
    columns = [key, "shard", "first_text", "last_text", *_NAMES]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each row is finished when the next one is seen; the shard's last row
        is left open and carries its text, as the first row does."""
        shard = TaskContext.get().partitionId()
        held = None
        opening: str | None = None
        for frame in batches:
            rows = []
            for row_key, text in zip(frame[key], frame["_text"]):
                text = text or ""
                own = fingerprint(text)
                if held is None:
                    opening = text
                else:
                    rows.append((held[0], shard, opening, None, *_compare(held[1], held[2], text, own)))
                    opening = None
                held = (row_key, text, own)
            yield pd.DataFrame(rows, columns=columns, dtype=object)
        if held is not None:
            yield pd.DataFrame([(held[0], shard, opening, held[1], *[None] * len(_NAMES))], columns=columns, dtype=object)

    return run


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and its splice with the next one in ``key`` order.

    After the last row comes the first.  Rows are range-partitioned by key, so
    only the row that ends each partition looks into another one.  Null texts
    are empty; rows of one key follow each other by text; an empty table gives
    no rows; a single row is followed by itself; other columns are ignored.
    """
    schema = T.StructType([docs.schema[key], *T._parse_datatype_string(
        "shard int, first_text string, last_text string, " + _RESULT).fields])
    source = docs.select(key, F.col(text).alias("_text"))
    rows = staged(source.repartitionByRange(key, F.xxhash64("_text")).sortWithinPartitions(key, "_text")
                        .mapInPandas(_neighbours(key), schema), "fingerprints")
    ends = rows.where(F.col("last_text").isNotNull() | F.col("first_text").isNotNull())
    shards = ends.groupBy("shard").agg(F.max("first_text").alias("first_text"), F.max("last_text").alias("last_text"),
                                       F.max(F.when(F.col("last_text").isNotNull(), F.struct(key))).alias("_key"))
    # One row per partition, so a single task can put them in order.
    in_order = Window.orderBy("shard")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pairs = shards.select(f"_key.{key}", F.col("last_text").alias("_text"), F.coalesce(
        F.lead("first_text").over(in_order), F.first("first_text").over(whole)).alias("_next"))

    @F.pandas_udf(_RESULT)
    def finish(texts: pd.Series, following: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_compare(a, fingerprint(a), b, fingerprint(b)) for a, b in zip(texts, following)],
                            columns=_NAMES)

    closed = pairs.withColumn("_r", finish("_text", "_next")).select(key, "_r.*")
    return rows.where(F.col("last_text").isNull()).select(key, *_NAMES).unionByName(closed)
