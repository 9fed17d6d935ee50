"""Words, shingles and batches shared by the text operators.

A word is a run of characters other than ASCII white space, with A-Z
lower-cased. Words and shingles are handled as 64-bit hashes in numpy arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(29)


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text; none for a missing one."""
    return (text or "").encode("utf-8", "replace").lower().split()


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word, in text order."""
    return hash_words(split_words(text))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> SHIFT)) * MULTIPLIER
    return values ^ (values >> SHIFT)


def shingles(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` words; a shorter text is one run of all its words."""
    size = min(size, len(hashes))
    if not size:
        return hashes
    last = len(hashes) - size + 1
    out = hashes[:last] + np.uint64(size)
    for i in range(1, size):
        out = out * MULTIPLIER + hashes[i:last + i]
    return mix(out)


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingles(word_hashes(text), size))


def per_row(columns: list[str], function: Callable[..., tuple]) -> Callable:
    """A ``mapInPandas`` function that keeps the first column and adds what
    ``function`` returns for the second one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [function(text) for text in batch.iloc[:, 1]]
            out = pd.DataFrame(rows, columns=columns[1:], index=batch.index)
            out.insert(0, columns[0], batch.iloc[:, 0])
            yield out
    return run
