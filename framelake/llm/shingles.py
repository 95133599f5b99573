"""Hashes of word shingles."""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import xxhash


def shingle_hashes(text: bytes | None, shingle: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of ``shingle`` words, repeats included, joined by one space.

    Letters A to Z are lower-cased; words are cut at ASCII white space. A text with fewer words is
    one shingle, a text without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, "<u8")
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(end + 1 for end in ends[:-shingle])]
    ends = ends[shingle - 1 :] or ends[-1:]
    return np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends)), "<u8", len(ends))
