"""Words, shingles and their hashes, as the operators on texts share them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

ASCII_SPACE = r"[\x20\x09-\x0D]+"
SHINGLE_WORDS = 5

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Small slices of each batch, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def split_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: A-Z in lower case, split at ASCII white space."""
    return text.lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash for each run of ``size`` words, in order.

    A text of fewer words counts as one shingle; a text without words has none.
    """
    if not words:
        return np.empty(0, np.uint64)
    hashes = word_hashes(words)
    width = min(size, len(words))
    count = len(words) - width + 1
    out = np.full(count, np.uint64(width))
    for k in range(width):
        out = mix((out + GOLDEN) ^ hashes[k:k + count])
    return out
