"""Words, word hashes and shingles of a text, as used by the duplicate finders.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D,
which is how ``bytes.split`` cuts UTF-8 text.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def texts_of(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, empty for null."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive words; empty if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * MULTIPLIER + hashes[k : k + count]
    return mix(total)


def shingles(text: bytes, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's lower-cased ``size``-word shingles.

    A text with fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words = text.translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = word_hashes(words)
    if len(hashes) < size:
        hashes = np.concatenate([hashes, np.zeros(size - len(hashes), np.uint64)])
    return np.unique(gram_hashes(hashes, size))
