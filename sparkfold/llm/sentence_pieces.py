"""SentencePiece ids with the source bytes that every piece stands for.

A text is first normalised: the longest rule of the model's compiled character
map that fits replaces what stands there, and every character of the result
remembers the source byte it comes from.  The words of the normalised text are
then merged into pieces, and each piece is projected back to its source bytes.
Models are BPE models with byte fallback.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.llm.words import WordTable, text_blocks

SPACE = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_BPE = 2
_NEVER = np.inf
# Longer words are merged one by one.
LONG_WORD = 48

# Bytes that form no character decode to one replacement character each.
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


class Encoded(NamedTuple):
    """The pieces of one text: their ids and the source bytes from ``begins`` up to ``ends``."""

    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of every field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, data[at:at + size]
            at += size


class CharacterMap:
    """Replacement rules in a double-array trie over UTF-8 bytes, followed by their zero-ended results."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._nodes = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if compiled else []
        self._results = compiled[4 + size:]

    def __bool__(self) -> bool:
        return bool(self._nodes)

    @staticmethod
    def _children(node: int) -> int:
        return node >> 10 << (8 if node & 512 else 0)

    def longest(self, source: bytes, start: int) -> tuple[int, bytes] | None:
        """End and result of the longest rule that fits at ``start``."""
        best = None
        place = self._children(self._nodes[0])
        for at in range(start, len(source)):
            place ^= source[at]
            node = self._nodes[place]
            if node & 0x800000FF != source[at]:
                break
            place ^= self._children(node)
            if node & 256:
                best = at + 1, self._nodes[place] & 0x7FFFFFFF
        if best is None:
            return None
        end, result = best
        return end, self._results[result:self._results.index(0, result)]


def byte_offsets(text: str) -> np.ndarray:
    """Where each character begins in the text's UTF-8 bytes, and where the last one ends."""
    if text.isascii():
        return np.arange(len(text) + 1)
    code = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.r_[0, np.cumsum(1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))]


class Normalizer:
    """A text as its pieces are cut from it, with the source byte of every character."""

    def __init__(self, spec: bytes):
        fields = dict(message_fields(spec))
        self._map = CharacterMap(fields.get(2, b""))
        self._prefix = bool(fields.get(3, 1))
        self._squeeze = bool(fields.get(4, 1))
        # Decoding takes away one space at the start where encoding may have changed the spaces there.
        self.adds_space = self._prefix or self._squeeze
        self._space = SPACE if fields.get(5, 1) else " "

    def _replaced(self, text: str) -> tuple[str, np.ndarray]:
        source, offsets = text.encode(), byte_offsets(text)
        out, places = [], []
        at = 0
        while at < len(text):
            start = int(offsets[at])
            found = self._map.longest(source, start)
            if found:
                end, result = found
                new = result.decode()
                at = int(np.searchsorted(offsets, end))
            else:
                new = text[at]
                at += 1
            out.append(new)
            places += [start] * len(new)
        return "".join(out), np.array([*places, len(source)], np.int64)

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        new, places = self._replaced(text) if self._map else (text, byte_offsets(text))
        if self._squeeze:
            kept = [at for at, letter in enumerate(new) if letter != " " or at and new[at - 1] != " "]
            if kept and new[kept[-1]] == " ":
                places = np.r_[places[:kept[-1]], places[kept.pop()]]
            places = places[[*kept, len(places) - 1]]
            new = "".join(map(new.__getitem__, kept))
        if new and self._prefix:
            new, places = " " + new, np.r_[places[0], places]
        return new.replace(" ", self._space), places


class PieceModel:
    """Encoder and decoder for one model; a word is cut into pieces when it is first met."""

    def __init__(self, model: bytes):
        pieces, trainer, spec = [], {}, b""
        for field, value in message_fields(model):
            if field == 1:
                piece = dict(message_fields(value))
                pieces.append((piece[1].decode(), float(np.frombuffer(piece.get(2, bytes(4)), "<f4")[0]),
                               piece.get(3, _NORMAL)))
            elif field == 2:
                trainer = dict(message_fields(value))
            elif field == 3:
                spec = value
            elif field == 5 and value:
                raise ValueError("models that change text after decoding are not supported")
        kinds = np.array([kind for _, _, kind in pieces])
        if trainer.get(3) != _BPE or (kinds == _BYTE).sum() != 256 or trainer.get(24):
            raise ValueError("only BPE models with byte fallback and spaces before words are supported")
        if set(kinds.tolist()) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}:
            raise ValueError("models with user-defined or unused pieces are not supported")
        self.normalize = Normalizer(spec)
        self._ids = {piece: number for number, (piece, _, kind) in enumerate(pieces) if kind == _NORMAL}
        self._order = {piece: -score for piece, score, kind in pieces if kind == _NORMAL}
        numbers = {piece: number for number, (piece, _, kind) in enumerate(pieces) if kind == _BYTE}
        self._letters = np.zeros(0x110000, np.int64)
        single = [piece for piece in self._ids if len(piece) == 1]
        self._letters[list(map(ord, single))] = [self._ids[piece] for piece in single]
        # Words of other characters are merged one by one.
        self._plain = re.compile(f"[{re.escape(''.join(single))}]+").fullmatch
        splits = sorted((self._ids[piece[:at]] << 32 | self._ids[piece[at:]], number, self._order[piece])
                        for piece, number in self._ids.items() for at in range(1, len(piece))
                        if piece[:at] in self._ids and piece[at:] in self._ids)
        self._pairs = np.array([pair for pair, _, _ in splits], np.int64)
        self._merged = np.array([*(number for _, number, _ in splits), 0], np.int64)
        self._merged_order = np.array([*(order for _, _, order in splits), _NEVER])
        self._byte_ids = [numbers[f"<0x{byte:02X}>"] for byte in range(256)]
        self._control = kinds == _CONTROL
        self._spaced = np.array([kind == _NORMAL and piece.startswith(SPACE) for piece, _, kind in pieces])
        self._bytes = [b"" if kind == _CONTROL else " ⁇ ".encode() if kind == _UNKNOWN
                       else piece.replace(SPACE, " ").encode() for piece, _, kind in pieces]
        self._is_byte = kinds == _BYTE
        self._continues = np.zeros(len(pieces), bool)
        self._continues[self._byte_ids[0x80:0xC0]] = True
        for byte, number in enumerate(self._byte_ids):
            self._bytes[number] = bytes((byte,))
        self._lengths = np.array([0 if kind != _NORMAL else len(piece) for piece, _, kind in pieces])
        # Merges stay within a word as long as no piece holds a space behind another character.
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self._ids)
        self._words = (lambda text: [text]) if inner else re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall
        self._known = WordTable(self._encode_words)

    def cut(self, word: str) -> list[str]:
        """Merge neighbours while a piece results, the best-scored first, the leftmost of equals."""
        order = self._order
        parts: list[str | None] = list(word)
        count = len(parts)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        queue = [(order[pair], left, pair) for left, pair in enumerate(map(str.__add__, word, word[1:])) if pair in order]
        heapq.heapify(queue)
        while queue:
            _, left, merged = heapq.heappop(queue)
            right = after[left]
            if parts[left] is None or right == count or len(parts[left]) + len(parts[right]) != len(merged):
                continue  # an earlier merge took one of the two
            parts[left], parts[right] = merged, None
            following = after[left] = after[right]
            if following < count:
                before[following] = left
                pair = merged + parts[following]
                if pair in order:
                    heapq.heappush(queue, (order[pair], left, pair))
            previous = before[left]
            if previous >= 0:
                pair = parts[previous] + merged
                if pair in order:
                    heapq.heappush(queue, (order[pair], previous, pair))
        return [part for part in parts if part is not None]

    def _numbers(self, parts: Iterable[str]) -> bytes:
        """Ids of parts as little-endian 32-bit words; a character without a piece gives its bytes' ids."""
        ids: list[int] = []
        for part in parts:
            number = self._ids.get(part)
            ids += map(self._byte_ids.__getitem__, part.encode()) if number is None else (number,)
        return np.array(ids, "<u4").tobytes()

    def _best(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What neighbours merge into and its place in the order of merges; ``_NEVER`` if they don't."""
        pairs = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self._pairs, pairs)
        at[self._pairs[np.minimum(at, len(self._pairs) - 1)] != pairs] = len(self._pairs)
        return self._merged[at], self._merged_order[at]

    def _merge_side_by_side(self, words: list[str]) -> Iterator[tuple[int, bytes]]:
        """Number and ids of words of one length, each merged as ``cut`` does.

        Every step merges one pair in all words, so they stay equally long;
        words without a pair to merge leave.
        """
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)
        ids, numbers = self._letters[letters], np.arange(len(words))
        # What each id and the next one merge into; the last one of a word has no next.
        merged, order = np.zeros(ids.shape, np.int64), np.full(ids.shape, _NEVER)
        merged[:, :-1], order[:, :-1] = self._best(ids[:, :-1], ids[:, 1:])
        for size in range(ids.shape[1], 0, -1):
            best = order.argmin(axis=1)
            go = order[np.arange(len(ids)), best] < _NEVER
            packed = ids[~go].astype("<u4").tobytes()
            for place, number in enumerate(numbers[~go].tolist()):
                yield number, packed[4 * size * place:4 * size * (place + 1)]
            numbers, best = numbers[go], best[go]
            rows = np.arange(len(best))
            ids, merged, order = ids[go], merged[go], order[go]
            ids[rows, best] = merged[rows, best]
            stay = np.arange(size) != best[:, None] + 1
            ids, merged, order = (table[stay].reshape(len(best), size - 1) for table in (ids, merged, order))
            order[rows, best] = _NEVER
            for left in (best - 1, best):
                inside = (left >= 0) & (left < size - 2)
                row, at = rows[inside], left[inside]
                merged[row, at], order[row, at] = self._best(ids[row, at], ids[row, at + 1])

    def _encode_words(self, words: list[str]) -> list[bytes]:
        by_length: dict[int, list[int]] = {}
        out = [b""] * len(words)
        for number, word in enumerate(words):
            if len(word) > LONG_WORD or not self._plain(word):
                out[number] = self._numbers(self.cut(word))
            else:
                by_length.setdefault(len(word), []).append(number)
        for numbers in by_length.values():
            for place, ids in self._merge_side_by_side([words[number] for number in numbers]):
                out[numbers[place]] = ids
        return out

    def _project(self, ids: np.ndarray, places: np.ndarray) -> Encoded:
        """Source bytes of each piece; those of a character in bytes belong to its last byte."""
        last = self._is_byte[ids]
        last[:-1] &= ~self._continues[ids[1:]]
        ends = np.cumsum(self._lengths[ids] + last)
        return Encoded(ids, places[np.r_[0, ends[:-1]]] if len(ids) else ends, places[ends])

    def encode(self, texts: Sequence[str | None]) -> Iterator[Encoded]:
        """The pieces of each text in turn (null: none)."""
        for block in text_blocks(texts):
            normal = [self.normalize(text) for text in block]
            words = [self._words(text) for text, _ in normal]
            self._known.learn(chain.from_iterable(words))
            for parts, (_, places) in zip(words, normal):
                ids = np.frombuffer(b"".join(map(self._known.known.__getitem__, parts)), "<u4")
                yield self._project(ids, places)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding puts before it."""
        ids = np.asarray(ids, np.int64)
        control = self._control[ids]
        if control.any():
            # They have no text, but bytes on both sides of one form no character.
            shown = ids[~control]
            text = "".join(map(self._text, np.split(shown, np.flatnonzero(control) - np.arange(control.sum()))))
        else:
            shown, text = ids, self._text(ids)
        starts_spaced = self.normalize.adds_space and len(shown) and self._spaced[shown[0]]
        return text[1:] if starts_spaced else text

    def _text(self, ids: np.ndarray) -> str:
        return b"".join(map(self._bytes.__getitem__, ids.tolist())).decode("utf-8", "each-byte")


@lru_cache(maxsize=2)
def load_piece_model(path: str) -> PieceModel:
    """Read a model file once per worker."""
    with open(path, "rb") as file:
        return PieceModel(file.read())


def encode_documents(docs: DataFrame, model: str, text: str = "text", name: str = "pieces") -> DataFrame:
    """Add each text's pieces: ``ids``, and ``begins`` and ``ends`` in its UTF-8 bytes.

    Null and empty texts have none.  Other columns and repeated rows stay as
    they are; an empty table stays empty.
    """

    @F.pandas_udf("ids array<int>, begins array<long>, ends array<long>")
    def encode(texts: pd.Series) -> pd.DataFrame:
        rows = [(ids.astype(np.int32), begins, ends) for ids, begins, ends in load_piece_model(model).encode(texts)]
        return pd.DataFrame(rows, columns=["ids", "begins", "ends"])

    return docs.withColumn(name, encode(F.col(text)))


def decode_documents(docs: DataFrame, model: str, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that a column of ids stands for (null: empty)."""

    @F.pandas_udf("string")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([load_piece_model(model).decode(np.asarray(row if row is not None else [], np.int64))
                          for row in rows], dtype=object)

    return docs.withColumn(name, decode(F.col(ids)))
