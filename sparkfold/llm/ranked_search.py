"""Ranked lexical search over bit-sliced Bloom signatures.

Documents are indexed in blocks.  A block is a table of bits with one column per
document; each term sets a few rows of its documents' columns, once for every
power of two that its count reaches.  The rows of a term, combined by AND, mark
at least the documents that hold it.  Weighted by the term and summed over a
query they bound every document's score from above.  The best bounded documents
are scored first, which gives a score that the results must reach; then every
document whose bound reaches it is scored exactly.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkfold.llm.words import WordTable
from sparkfold.sources.staging import staged

TOP = 10
# Rows that a term sets, and the share of a block's bits that are set at most.
ROWS_PER_TERM = 3
DENSITY = 0.2
BLOCK_BITS = 1 << 23
# Characters of queries that are answered in one pass over the index.
QUERY_CHARS = 1 << 16
_HELD_TERMS = 1 << 19
_LENGTH_SHARE = 75

# UTF-8 bytes of terms, A-Z lower-cased; all others separate terms.
_TERM_BYTES = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32
                    for byte in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def signature_rows(terms: np.ndarray, level: np.ndarray | int, rows: int) -> np.ndarray:
    """The rows of a block of ``rows`` rows that stand for hashed terms at a level, one line per term."""
    mixed = (terms ^ (np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    first, step = mixed >> np.uint64(32), mixed & np.uint64(0xFFFFFFFF) | np.uint64(1)
    return ((first[:, None] + np.arange(ROWS_PER_TERM, dtype=np.uint64) * step[:, None]) % np.uint64(rows)).astype(np.int64)


def _signatures(marks: np.ndarray, counts: list[Counter], known: WordTable) -> Iterator[dict]:
    """Blocks of documents of similar size."""
    entries = []
    for count in counts:
        hashes = np.fromiter(map(known.known.__getitem__, count), np.uint64, len(count))
        levels = np.frexp(np.fromiter(count.values(), float, len(count)))[1]
        entries.append((np.repeat(hashes, levels), np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)))
    sizes = np.array([len(hashes) for hashes, _ in entries])
    order = np.argsort(-sizes, kind="stable")
    start = 0
    while start < len(order):
        rows = max(64, math.ceil(sizes[order[start]] * ROWS_PER_TERM / DENSITY))
        inside = order[start:start + max(8, BLOCK_BITS // rows // 8 * 8)]
        bits = np.zeros((rows, -len(inside) % 8 + len(inside)), bool)
        for column, number in enumerate(inside):
            bits[signature_rows(*entries[number], rows).ravel(), column] = True
        yield {"rows": rows, "bits": np.packbits(bits, axis=1).tobytes(), "marks": marks[inside],
               "sizes": np.array([counts[number].total() for number in inside])}
        start += len(inside)


_INDEX = "rows int, bits binary, marks array<long>, sizes array<long>, terms array<binary>, documents array<long>"


def _index_rows(rows: Iterable[dict]) -> pd.DataFrame:
    """Rows that hold either a block or a part of the dictionary."""
    names = ["rows", "bits", "marks", "sizes", "terms", "documents"]
    return pd.DataFrame([[row.get(name) for name in names] for row in rows], columns=names, dtype=object)


def _index_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known = WordTable(lambda terms: map(xxhash.xxh64_intdigest, terms))
    holding: Counter[bytes] = Counter()

    def dictionary() -> pd.DataFrame:
        frame = _index_rows([{"terms": list(holding), "documents": list(holding.values())}])
        holding.clear()
        return frame

    for frame in batches:
        for start in range(0, len(frame), 2048):
            part = frame.iloc[start:start + 2048]
            counts = [Counter(terms_of(text)) for text in part["text"]]
            known.learn(chain.from_iterable(counts))
            yield _index_rows(_signatures(part["mark"].to_numpy(), counts, known))
            for count in counts:
                holding.update(count.keys())
            if len(holding) > _HELD_TERMS:
                yield dictionary()
    yield dictionary()


def build_index(docs: DataFrame, text: str = "text") -> DataFrame:
    """Signatures of all documents and the number of documents that hold each term.

    ``docs`` has a column ``mark`` that tells documents apart.
    """
    return staged(docs.select("mark", F.col(text).alias("text")).mapInPandas(_index_batches, _INDEX), "signatures")


@dataclass
class Queries:
    """Queries of bounded size with the weights of their terms; terms that no document holds are left out."""

    terms: list[bytes]
    counts: list[Counter]
    weights: dict[bytes, int]
    documents: int
    length: int

    def norm(self, size: np.ndarray | int) -> np.ndarray | int:
        """How much a document of ``size`` terms damps their counts."""
        return 100 - _LENGTH_SHARE + (_LENGTH_SHARE * size * self.documents) // self.length

    def score(self, query: int, held: Counter, norm: int) -> int:
        """The exact score of a document with the terms ``held``."""
        return sum(repeats * self.weights[term] * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * norm))
                   for term, repeats in self.counts[query].items() if term in held)

    def matrix(self) -> np.ndarray:
        """Weight of each term in each query."""
        place = {term: at for at, term in enumerate(self.terms)}
        table = np.zeros((len(self.counts), len(self.terms)), np.float32)
        for query, count in enumerate(self.counts):
            for term, repeats in count.items():
                table[query, place[term]] = repeats * self.weights[term]
        return table


def upper_bounds(queries: Queries, weights: np.ndarray, hashes: np.ndarray, bits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A bound on the score of every document of a block for every query."""
    norm = queries.norm(sizes)
    total = np.zeros((len(weights), len(sizes)), np.int64)
    columns = np.arange(len(hashes))
    held = np.full((len(hashes), bits.shape[1]), 255, np.uint8)
    below = np.zeros(len(sizes), np.int64)
    level = 0
    while len(columns):
        rows = signature_rows(hashes[columns], level, len(bits))
        held &= np.bitwise_and.reduce(bits[rows], axis=1)
        some = held.any(axis=1)
        columns, held = columns[some], held[some]
        # The count lies below the next power of two.
        most = 2 ** (level + 1) - 1
        reached = 1_000_000_000 * most // (1000 * most + 8 * norm)
        slices = np.unpackbits(held, axis=1, count=len(sizes)).astype(np.float32)
        total += (weights[:, columns] @ slices).astype(np.int64) * (reached - below)
        below = reached
        level += 1
    return total


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bits, marks and sizes of each block."""
    for frame in batches:
        for rows, bits, marks, sizes in frame.itertuples(index=False, name=None):
            yield np.frombuffer(bits, np.uint8).reshape(rows, -1), np.asarray(marks), np.asarray(sizes)


def _bounded(queries: Queries, pick):
    """``query, mark, bound`` of the documents that ``pick`` chooses from a table of bounds."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = queries.matrix()
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, queries.terms), np.uint64, len(queries.terms))
        for bits, marks, sizes in _blocks(batches):
            bounds = upper_bounds(queries, weights, hashes, bits, sizes)
            query, column = pick(bounds)
            yield pd.DataFrame({"query": query, "mark": marks[column], "bound": bounds[query, column]})

    return run


def _best_of_block(top: int):
    def pick(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        columns = np.argpartition(-bounds, min(top, bounds.shape[1]) - 1, axis=1)[:, :top]
        return np.repeat(np.arange(len(bounds)), columns.shape[1]), columns.ravel()

    return pick


def _score(docs: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """``query, key, score`` of the documents in ``pairs`` that hold a term of the query."""
    # Written first, so that Spark knows its size when it plans the join.
    wanted = staged(pairs.groupBy("mark").agg(F.collect_set("query").alias("queries")), "wanted")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = []
            for row, (text, asked) in enumerate(zip(frame["text"], frame["queries"])):
                held = Counter(terms_of(text))
                norm = queries.norm(held.total())
                found += ((query, row, queries.score(query, held, norm)) for query in asked.tolist())
            scored = pd.DataFrame(found, columns=["query", "row", "score"])
            yield scored.assign(key=frame["key"].to_numpy()[scored["row"]])[["query", "key", "score"]]

    schema = f"query int, key {docs.schema['key'].dataType.simpleString()}, score long"
    return docs.join(wanted, "mark").select("key", "text", "queries").mapInPandas(run, schema).where(F.col("score") > 0)


def _in_order(scored: DataFrame, top: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    return scored.withColumn("rank", place).where(F.col("rank") <= top)


def _weigh(index: DataFrame, texts: Sequence[str | None], documents: int, length: int) -> Queries:
    counts = [Counter(terms_of(text)) for text in texts]
    asked = index.sparkSession.createDataFrame([(bytearray(term),) for term in set().union(*counts)], "term binary")
    entries = index.where(F.col("terms").isNotNull()).select(F.explode(F.arrays_zip("terms", "documents")).alias("e"))
    # The terms of one pass fit in QUERY_CHARS characters, or stand in a single query.
    held = (entries.select(F.col("e.terms").alias("term"), F.col("e.documents").alias("n")).join(F.broadcast(asked), "term")
                   .groupBy("term").agg(F.sum("n").alias("n")).collect())
    weights = {bytes(row.term): math.floor(1000 * math.log((2 * documents + 2) / (2 * row.n + 1))) for row in held}
    known = [Counter({term: n for term, n in count.items() if term in weights}) for count in counts]
    return Queries(sorted(weights), known, weights, documents, length)


def _answer(index: DataFrame, docs: DataFrame, queries: Queries, top: int) -> DataFrame:
    blocks = index.where(F.col("bits").isNotNull()).select("rows", "bits", "marks", "sizes")
    schema = "query int, mark long, bound long"
    first = blocks.mapInPandas(_bounded(queries, _best_of_block(top)), schema)
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("bound"), "mark"))
    seeds = _score(docs, first.distinct().withColumn("place", best).where(F.col("place") <= top), queries)
    # Results must reach the score that the last of ``top`` documents has.
    reach = np.ones(len(queries.counts), np.int64)
    for row in _in_order(seeds, top).where(F.col("rank") == top).select("query", "score").collect():
        reach[row.query] = row.score
    rest = blocks.mapInPandas(_bounded(queries, lambda bounds: np.nonzero(bounds >= reach[:, None])), schema)
    return _in_order(_score(docs, rest, queries), top)


def _in_passes(queries: DataFrame) -> Iterator[list]:
    """Queries in runs of about ``QUERY_CHARS`` characters."""
    held, size = [], 0
    for row in queries.toLocalIterator():
        if held and size + len(row[1] or "") > QUERY_CHARS:
            yield held
            held, size = [], 0
        held.append(row)
        size += len(row[1] or "")
    if held:
        yield held


def search(docs: DataFrame, queries: DataFrame, top: int = TOP, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """``query_key, rank, key, score``: the ``top`` best documents of every query, exactly.

    Documents without a term of the query are no results, so null and empty
    texts give and are none.  Equal scores rank by key, null first.  Repeated
    documents and repeated queries are rows of their own; other columns are
    ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(key, text).alias("mark"))
    index = build_index(docs)
    sizes = index.where(F.col("bits").isNotNull()).select(F.explode("sizes").alias("n"))
    found = sizes.where(F.col("n") > 0).agg(F.count("n").alias("documents"), F.sum("n").alias("length")).first()
    kinds = f"query int, name {queries.schema[query_key].dataType.simpleString()}"
    result = spark.createDataFrame([], f"{query_key} {kinds.split()[-1]}, rank int, {key} {docs.schema['key'].dataType.simpleString()}, score long")
    if not found.documents:
        return result
    for part in _in_passes(queries.select(query_key, query_text)):
        weighed = _weigh(index, [row[1] for row in part], found.documents, found.length)
        if weighed.terms:
            names = spark.createDataFrame([(number, row[0]) for number, row in enumerate(part)], kinds)
            answers = _answer(index, docs, weighed, top).join(names, "query")
            result = result.union(answers.select("name", "rank", "key", "score"))
    return result
