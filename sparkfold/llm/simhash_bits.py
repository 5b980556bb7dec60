"""SimHash fingerprints of whole texts, computed a batch at a time.

Words are runs of bytes between ASCII white space after lower-casing A-Z;
shingles are runs of consecutive words joined by one space.  Each shingle is
hashed with XXH64; a fingerprint bit is 1 when it is set in over half of the
shingle hashes.  Repeated shingles count each time.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice, repeat

import numpy as np
import xxhash

HASH_SEED = 42

# Hashes are counted in slices of this many, so a very long text needs no
# more memory than a short one.
_SLICE = 1 << 16


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 of every ``size``-word shingle, repeats included.

    A text with fewer words gives one shingle of all of them; a null text or
    one without words gives none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    shingles = zip(*(islice(words, start, None) for start in range(min(size, len(words)))))
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit word whose bits are set in over half of ``hashes`` (none: 0)."""
    if not len(hashes):
        return 0
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SLICE):
        part = hashes[start:start + _SLICE].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(texts: Iterable[str | None], size: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text."""
    return np.array([majority_bits(shingle_hashes(text, size)) for text in texts], np.uint64)
