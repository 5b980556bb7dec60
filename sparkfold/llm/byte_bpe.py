"""Byte-level BPE for whole blocks of documents.

All distinct words of a block are merged together: an index from each pair's
rank to the places where the pair stands is worked off in rank order, and a
merge looks up only the two pairs that it makes with its neighbours.  The ids
are those of encoding every word on its own.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.words import MAX_WORDS, WordTable, text_blocks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class MergeTable:
    """Ranks of adjacent id pairs; a merged pair's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = {rank: piece for piece, rank in ranks.items()}
        self._ranks = ranks
        self.pairs: dict[int, int] = {}
        # Never a rank: it sorts behind them all and stands for "does not merge".
        self.none = max(self.pieces) + 1
        self.byte_ids = np.array([ranks[bytes((byte,))] for byte in range(256)], np.int64)
        self.byte_pairs = np.array([[ranks.get(bytes((a, b)), self.none) for b in range(256)] for a in range(256)])

    def rank(self, left: int, right: int) -> int:
        key = left << 32 | right
        found = self.pairs.get(key)
        if found is None:
            if len(self.pairs) > MAX_WORDS:
                self.pairs.clear()
            found = self.pairs[key] = self._ranks.get(self.pieces[left] + self.pieces[right], self.none)
        return found


def merge_words(words: Sequence[bytes], table: MergeTable) -> Iterator[bytes]:
    """Each word's ids as little-endian 32-bit words, after every merge that applies."""
    data = np.frombuffer(b"".join(words), np.uint8)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    follows = np.arange(1, len(data) + 1)
    follows[ends[ends > 0] - 1] = -1
    precedes = np.arange(-1, len(data) - 1)
    precedes[np.r_[0, ends][:-1][np.diff(np.r_[0, ends]) > 0]] = -1
    first = np.full(len(data), table.none)
    first[:-1] = table.byte_pairs[data[:-1], data[1:]]
    first[follows < 0] = table.none
    order = np.argsort(first, kind="stable")[:int((first < table.none).sum())]
    found, begins = np.unique(first[order], return_index=True)
    places = {rank: group.tolist() for rank, group in zip(found.tolist(), np.split(order, begins[1:]))}

    ids, after, before = table.byte_ids[data].tolist(), follows.tolist(), precedes.tolist()
    none, rank_of, pairs = table.none, table.rank, table.pairs
    queue = list(places)
    heapq.heapify(queue)
    while queue:
        rank = heapq.heappop(queue)
        waiting = places.pop(rank, [])
        waiting.sort()
        for done, place in enumerate(waiting, 1):
            right = after[place]
            if right < 0 or ids[place] < 0 or rank_of(ids[place], ids[right]) != rank:
                continue  # an earlier merge took one of the two
            following, previous = after[right], before[place]
            ids[place], ids[right], after[place] = rank, -1, following
            lowest = rank
            if following >= 0:
                before[following] = place
                new = pairs.get(rank << 32 | ids[following])
                if new is None:
                    new = rank_of(rank, ids[following])
                if new != none:
                    if new in places:
                        places[new].append(place)
                    else:
                        places[new] = [place]
                        heapq.heappush(queue, new)
                    lowest = new if new < lowest else lowest
            if previous >= 0:
                new = pairs.get(ids[previous] << 32 | rank)
                if new is None:
                    new = rank_of(ids[previous], rank)
                if new != none:
                    if new in places:
                        places[new].append(previous)
                    else:
                        places[new] = [previous]
                        heapq.heappush(queue, new)
                    lowest = new if new < lowest else lowest
            if lowest < rank:
                # The word now has a pair that comes first; the rest waits for it.
                places[rank] = waiting[done:]
                heapq.heappush(queue, rank)
                break
    merged = np.array(ids, np.int64)
    left = np.r_[0, np.cumsum(merged >= 0)][np.r_[0, ends]] * 4
    packed = merged[merged >= 0].astype("<u4").tobytes()
    return (packed[a:b] for a, b in zip(left[:-1].tolist(), left[1:].tolist()))


class ByteBpe:
    """Encoder and decoder for one table of ranks.

    A text is cut at its spaces first.  Where a space stands alone between
    other characters, the pattern always starts a match at it, so the strings
    behind the spaces can be matched one by one and remembered.  Texts with
    other white space next to a space are matched as a whole.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._find = regex.compile(pattern).findall
        table = MergeTable(ranks)
        self._pieces = table.pieces
        self._words = WordTable(lambda words: merge_words(
            [word.encode("utf-8", "surrogatepass") for word in words], table), MAX_WORDS // 3)
        self._spaced = WordTable(self._encode_spaced)

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        words = [self._find(text) for text in texts]
        self._words.learn(chain.from_iterable(words))
        return (b"".join(map(self._words.known.__getitem__, parts)) for parts in words)

    def _encode_spaced(self, chunks: list[str]) -> Iterator[bytes | None]:
        """The ids of each chunk behind a space; None where it can't stand alone."""
        ids = self._ids([" " + chunk for chunk in chunks])
        return (part if chunk and not chunk[0].isspace() and not chunk[-1].isspace() else None
                for chunk, part in zip(chunks, ids))

    def encode_block(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        """The ids of each text; the block's new words are merged together."""
        chunks = [text.split(" ") for text in texts]
        self._spaced.learn(chain.from_iterable(chunks))
        spaced = self._spaced.known
        starts = self._ids([parts[0] for parts in chunks])
        for text, parts, start in zip(texts, chunks, starts):
            found = list(map(spaced.__getitem__, parts))
            if None in found:
                ids = next(self._ids([text]))
            else:
                found[0] = start
                ids = b"".join(found)
            yield np.frombuffer(ids, "<u4")

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in turn (null: none)."""
        return chain.from_iterable(map(self.encode_block, text_blocks(texts)))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._pieces.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def load_byte_bpe(path: str) -> ByteBpe:
    """Read a file of base64 pieces with their ranks, once per worker."""
    with open(path, "rb") as lines:
        return ByteBpe({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)})


def encode_documents(docs: DataFrame, ranks: str, text: str = "text", name: str = "ids") -> DataFrame:
    """Add the ids of a text column.  Null and empty texts have no ids."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([ids.astype(np.int32) for ids in load_byte_bpe(ranks).encode(texts)], dtype=object)

    return docs.withColumn(name, encode(F.col(text)))


def decode_documents(docs: DataFrame, ranks: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the bytes that a column of ids stands for."""

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([load_byte_bpe(ranks).decode(np.asarray(row)) for row in rows], dtype=object)

    return docs.withColumn(name, decode(F.col(ids)))
