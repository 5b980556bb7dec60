"""Per-worker tables of values computed once for each distinct word.

Natural text repeats its words, so costly work per word is done when a worker
first meets it.  The tables are bounded: a full one starts again from the
words at hand, which changes the speed and never the values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np

MAX_WORDS = 3 << 19
BLOCK_CHARS = 1 << 20


class WordTable:
    """Words with their values; ``compute`` gets the new words of a block at once."""

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = MAX_WORDS):
        self._compute, self._limit = compute, limit
        self.known: dict = {}

    def learn(self, words: Iterable[str]) -> None:
        """Compute what is missing, so that ``known`` has every one of ``words``."""
        wanted = set(words)
        missing = wanted.difference(self.known)
        if missing:
            if len(self.known) + len(missing) > self._limit:
                self.known.clear()
                missing = wanted
            new = list(missing)
            self.known.update(zip(new, self._compute(new)))


class WordVectors:
    """Words with one row of numbers each, summed over texts."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, limit: int = MAX_WORDS):
        self._compute, self._width = compute, width
        self._used = 0
        self._rows = np.zeros((1024, width))
        self._index = WordTable(self._add, limit)

    def _add(self, words: list[str]) -> range:
        if not self._index.known:
            self._used = 0
        first, self._used = self._used, self._used + len(words)
        if self._used > len(self._rows):
            self._rows = np.resize(self._rows, (max(2 * len(self._rows), self._used), self._width))
        self._rows[first:self._used] = self._compute(words)
        return range(first, self._used)

    def learn(self, words: Iterable[str]) -> None:
        self._index.learn(words)

    def total(self, words: Sequence[str]) -> np.ndarray:
        """The sum of learned words' rows, repeats included."""
        places = np.fromiter(map(self._index.known.__getitem__, words), np.int64, len(words))
        return self._rows[places].sum(axis=0)


def text_blocks(texts: Sequence[str | None], limit: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of texts (null: empty) of about ``limit`` characters, or one longer text."""
    block: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if block and size + len(text) > limit:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block
