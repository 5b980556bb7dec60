"""Pack tokenized documents into as few fixed-length sequences as possible.

Minimum bin slack on the histogram of piece lengths: a sequence is opened with
the longest piece left, a bitset subset-sum over the lengths still available
finds the combination that fills it best, and that combination is taken as
often as the histogram allows.  The histogram has one row per length, however
many documents there are, so the plan is small and global; pieces then find
their sequence from their rank among the pieces of their length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkfold.llm.words import WordTable, text_blocks
from sparkfold.sources.staging import staged

END_ID = 0
_ID_BYTES = 4

# Letters of ASCII and Latin-1, and ASCII punctuation after them.  Both parts
# are tokenized on their own whatever stands around them.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the
# other bytes as the characters from 256 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_CHARS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> WordTable:
    """Space-free strings with their ids as little-endian 32-bit words."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    model = tokenizer.model

    def ids_of(chunk: str) -> bytes:
        parts = _PLAIN.fullmatch(chunk)
        if not parts:
            return array("I", tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()
        word, tail = parts.groups()
        lower = word.lower()
        if tail or lower != word:
            return (known.get(lower) or ids_of(lower)) + (known.get(tail) or tail_ids(tail))
        spelled = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_CHARS)
        ids = known[word] = array("I", [token.id for token in model.tokenize(spelled)]).tobytes()
        return ids

    def tail_ids(tail: str) -> bytes:
        ids = known[tail] = array("I", tokenizer.encode(tail, add_special_tokens=False).ids).tobytes()
        return ids

    table = WordTable(lambda chunks: [ids_of(chunk) for chunk in chunks])
    known = table.known
    return table


def document_ids(texts: list[str], tokenizer: str) -> Iterator[bytes]:
    """Each text's ids, closed by the end id, as little-endian 32-bit words.

    The tokenizer drops white space and never joins text across it, so ids of
    the parts between spaces add up to the ids of the text.
    """
    chunks = [text.split(" ") for text in texts]
    table = _token_bytes(tokenizer)
    table.learn(chain.from_iterable(chunks))
    end = END_ID.to_bytes(_ID_BYTES, "little")
    return (b"".join(map(table.known.__getitem__, parts)) + end for parts in chunks)


def _cut(key: str, tokenizer: str, capacity: int):
    step = capacity * _ID_BYTES

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for frame in batches:
            rows = []
            all_ids = (ids for block in text_blocks(frame["_text"]) for ids in document_ids(block, tokenizer))
            for row, ids in enumerate(all_ids):
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start:start + step]
                    length = len(part) // _ID_BYTES
                    rows.append((row, piece, start // _ID_BYTES, length, zlib.crc32(part), seen[length]))
                    seen[length] += 1
            out = pd.DataFrame(rows, columns=["row", "piece", "start", "length", "ids_crc32", "place"])
            out.insert(0, key, frame[key].to_numpy()[out.pop("row").to_numpy(np.int64)])
            yield out.assign(shard=shard)

    return run


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts and cut only those longer than ``capacity``.

    Returns ``key, piece, start, length, ids_crc32`` and the piece's ``place``
    among those of its length in its ``shard``.
    """
    schema = T.StructType([docs.schema[key], *T._parse_datatype_string(
        "piece int, start long, length long, ids_crc32 long, place long, shard int").fields])
    return docs.select(key, F.col(text).alias("_text")).mapInPandas(_cut(key, tokenizer, capacity), schema)


def _fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, each at most as often as it is there, whose sum comes closest to ``room``."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
            if reach >> room & 1:
                break
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def fill_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """``(times, lengths)`` combinations that use up the histogram ``counts``.

    Every combination is taken until one of its lengths runs short, so there
    are about as many combinations as distinct lengths.
    """
    left = {length: count for length, count in counts.items() if count}
    plan = []
    while left:
        first = max(left)
        left[first] -= 1
        chosen = [first, *_fullest({k: v for k, v in left.items() if v}, capacity - first)]
        left[first] += 1
        times = min(left[length] // chosen.count(length) for length in set(chosen))
        plan.append((times, chosen))
        for length in chosen:
            left[length] -= times
        left = {length: count for length, count in left.items() if count}
    return plan


def _slots(plan: list[tuple[int, list[int]]]) -> dict[int, np.ndarray]:
    """Per length: first rank, first sequence, pieces per sequence and offset of each use."""
    ranks: dict[int, int] = {}
    slots: dict[int, list] = {}
    sequence = 0
    for times, lengths in plan:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            slots.setdefault(length, []).append((ranks.get(length, 0), sequence, each, offset))
            ranks[length] = ranks.get(length, 0) + times * each
            offset += each * length
        sequence += times
    return {length: np.array(rows, np.int64).T for length, rows in slots.items()}


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset`` there.

    Null and empty texts are one end id; repeated rows are packed as often as
    they occur; an empty table gives no rows; other columns are ignored.
    """
    pieces = staged(cut_pieces(docs, tokenizer, capacity, key, text), "pieces")
    by_shard = staged(pieces.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = {r.length: r.n for r in by_shard.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(fill_plan(counts, capacity))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_shard.select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))

    @F.pandas_udf("sequence_id long, offset long")
    def seat(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        out = np.empty((len(length), 2), np.int64)
        order = np.argsort(length, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
            first, sequence, each, offset = slots[int(length[rows[0]])]
            use = np.searchsorted(first, rank[rows], side="right") - 1
            nth = rank[rows] - first[use]
            out[rows, 0] = sequence[use] + nth // each[use]
            out[rows, 1] = offset[use] + nth % each[use] * length[rows[0]]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return (pieces.join(starts, ["length", "shard"])
                  .withColumn("_seat", seat("length", F.col("place") + F.col("_before")))
                  .select(key, "piece", "start", "length", "ids_crc32", "_seat.sequence_id", "_seat.offset"))
