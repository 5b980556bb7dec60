"""Group spelling variants of the words of a corpus.

Two words are near when one inserted, deleted or replaced character turns one
into the other.  A block of the vocabulary is held as bit sets, one for every
character at every position, with one bit per word.  A word is then compared
with the whole block at once: it is read from left to right while four sets of
words are kept, those equal so far and those with one error that leaves them in
step, one character ahead or one behind.

An error lies in one half of a word, so near words share the other half.  Only
words that share a half are brought into one block.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkfold.sources.staging import staged

MIN_LENGTH = 6
MIN_COUNT = 5
# A word's near word is its form when it occurs this many times as often.
FORM_RATIO = 5
# Words in one block of bit sets, and words of one half that are indexed in one task.
BLOCK = 4096
CROWD = 1 << 15
_HELD_WORDS = 1 << 19

# Latin-1 bytes of letters, A-Z lower-cased; all others end a word.
_LETTERS = bytes(byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 0xC0 else 32
                 for byte in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF as Latin-1 bytes, A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def _count_words(min_length: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()

        def frame() -> pd.DataFrame:
            kept = [(word.decode("latin-1"), n) for word, n in held.items() if len(word) >= min_length]
            held.clear()
            return pd.DataFrame(kept, columns=["word", "n"], dtype=object)

        for batch in batches:
            for text in batch["text"]:
                held.update(letter_runs(text))
                if len(held) > _HELD_WORDS:
                    yield frame()
        yield frame()

    return run


def count_words(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: how often each word of at least ``min_length`` letters occurs, from ``min_count`` times on."""
    parts = docs.select(F.col(text).alias("text")).mapInPandas(_count_words(min_length), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class PositionIndex:
    """One bit set of words for every character at every position."""

    def __init__(self, words: Sequence[str]):
        # Words one character longer than all of these are read to their end, too.
        self._sets: list[defaultdict[str, int]] = [defaultdict(int) for _ in range(max(map(len, words)) + 2)]
        self._lengths: defaultdict[int, int] = defaultdict(int)
        self._all = (1 << len(words)) - 1
        for number, word in enumerate(words):
            bit = 1 << number
            self._lengths[len(word)] |= bit
            for letters, letter in zip(self._sets, word):
                letters[letter] |= bit

    def near(self, word: str) -> list[int]:
        """Numbers of the words that differ from ``word`` by one character."""
        equal, in_step, ahead, behind = self._all, 0, 0, 0
        previous: dict[str, int] = {}
        for letter, here, following in zip(word, self._sets, self._sets[1:]):
            same = here.get(letter, 0)
            ahead = (ahead | equal) & following.get(letter, 0)
            behind = behind & previous.get(letter, 0) | equal
            in_step = in_step & same | equal & ~same
            equal &= same
            previous = here
        size = self._lengths.get
        found = (in_step & size(len(word), 0) | (ahead | equal) & size(len(word) + 1, 0)
                 | behind & size(len(word) - 1, 0))
        numbers = []
        while found:
            lowest = found & -found
            numbers.append(lowest.bit_length() - 1)
            found ^= lowest
        return numbers


def _halves(min_length: int) -> Column:
    """Under which halves a word meets those of its own length, one more and one less.

    A pair is split where half of its shorter word ends.  ``shorter`` is that
    word's length, so near words share ``shorter`` and one of the halves.
    """
    size = F.length("word")

    def keys(shorter: Column) -> list[Column]:
        first = F.floor(shorter / 2).cast("int")
        rest = shorter - first
        return [F.struct(shorter.alias("shorter"), F.lit(True).alias("first"), F.substring("word", F.lit(1), first).alias("half")),
                F.struct(shorter.alias("shorter"), F.lit(False).alias("first"), F.substring("word", size - rest + 1, rest).alias("half"))]

    return F.explode(F.when(size > min_length, F.array(*keys(size), *keys(size - 1))).otherwise(F.array(*keys(size))))


def _near_in_blocks(block: int):
    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        """Near words within each cell of sorted ``rows``; a pair that shares both halves counts under the first."""
        words, cells, own = rows["word"].tolist(), rows["cell"].tolist(), rows["own"].to_numpy()
        counts, lengths, firsts = rows["n"].tolist(), rows["shorter"].tolist(), rows["first"].tolist()
        left, right, uses = [], [], []
        bounds = np.flatnonzero(np.r_[True, rows["cell"].to_numpy()[1:] != rows["cell"].to_numpy()[:-1], True])
        start = 0
        while start < len(bounds) - 1:
            # Whole cells that fill a block, or one larger cell in several blocks.
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + block, side="right")) - 1)
            held = np.arange(bounds[start], bounds[end])
            stored = held[own[held]]
            for part in range(0, len(stored), block):
                inside = stored[part:part + block].tolist()
                index = PositionIndex([words[row] for row in inside])
                for row in held.tolist():
                    word = words[row]
                    for number in index.near(word):
                        other, near = inside[number], words[inside[number]]
                        half = lengths[row] // 2
                        if (cells[other] == cells[row] and min(len(word), len(near)) == lengths[row]
                                and (firsts[row] or word[:half] != near[:half])):
                            left.append(word)
                            right.append(near)
                            uses.append(counts[other])
            start = end
        return pd.DataFrame({"word": left, "near": right, "near_n": uses}, dtype=object)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for frame in batches:
            held.append(frame)
            size += len(frame)
            if size < 16 * block:
                continue
            rows = pd.concat(held, ignore_index=True)
            last = int((rows["cell"] == rows["cell"].iloc[-1]).to_numpy().argmax())
            if last:
                yield pairs(rows.iloc[:last])
            held, size = [rows.iloc[last:]], len(rows) - last
        if size:
            yield pairs(pd.concat(held, ignore_index=True))

    return run


def near_words(words: DataFrame, min_length: int = MIN_LENGTH, block: int = BLOCK, crowd: int = CROWD) -> DataFrame:
    """``word, near, near_n`` for every two of the distinct ``words`` that are one character apart, both ways round.

    ``words`` holds ``word, n`` with words of at least ``min_length`` characters.
    A half that more than ``crowd`` words share is dealt into parts: each word is
    indexed in one of them and looked up in all.
    """
    rows = words.select("word", "n", _halves(min_length).alias("key"))
    crowded = (rows.groupBy("key").count().where(F.col("count") > crowd)
                   .select("key", F.ceil(F.col("count") / crowd).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("word"), F.col("parts"))
    cells = (rows.join(crowded, "key", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
                 .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                 .select("word", "n", "key.shorter", "key.first", (F.col("part") == part).alias("own"),
                         F.xxhash64("key", "part").alias("cell")))
    return (cells.repartition("cell").sortWithinPartitions("cell")
                 .mapInPandas(_near_in_blocks(block), "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: follow each word's ``form`` to the last one."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left")
                            .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word that occurs often enough.

    ``form`` is the most frequent near word (ties: the first by code points) if
    it occurs at least ``ratio`` times as often as the word, else null; ``root``
    follows forms to the last one.  Null and empty texts have no words, repeated
    rows count each time, other columns are ignored, and an empty table gives no
    rows.
    """
    words = staged(count_words(docs, text, min_length, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    near = near_words(words, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    named = words.join(near, "word", "left")
    follows = -F.col("best.rank") >= ratio * F.col("n")
    named = staged(named.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(follows, F.col("best.form")).alias("form"),
                                F.when(follows, -F.col("best.rank")).alias("form_n")), "forms")
    roots = _roots(named.where(F.col("form").isNotNull()))
    return (named.join(roots, "word", "left")
                 .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
