"""Sets of word shingles and their MinHash signatures, computed for many texts at once."""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from quarterline.llm.words import split_words, word_hashes

WORDS = 5
# Two texts that are just similar enough share no band with at most this probability.
NO_BAND = 5e-5
MOST_BANDS, MOST_ROWS = 25, 20
SIGNATURE = 512

_ODD = np.uint64(1)
_rng = np.random.default_rng(20)
_PLACE = _rng.integers(1, 1 << 63, WORDS, np.uint64) * np.uint64(2) + _ODD
_FACTOR = _rng.integers(0, 1 << 31, SIGNATURE, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, SIGNATURE, np.uint32)
_BAND = _rng.integers(1, 1 << 63, MOST_ROWS, np.uint64) * np.uint64(2) + _ODD


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """For each text, the sorted 64-bit hashes of its distinct shingles of five words.

    A-Z count as a-z. A text with fewer words is one shingle as a whole; one
    without words has none.
    """
    words = split_words(texts, lower=True)
    starts, n = words.starts, np.diff(words.starts)
    # Zeros after the last word: a window that runs over a short text's end takes nothing from the next text.
    hashes = np.concatenate([_mixed(word_hashes(words.distinct) | _ODD)[words.codes] if len(words.codes) else np.empty(0, np.uint64),
                             np.zeros(WORDS, np.uint64)])
    total = np.zeros(len(words.codes), np.uint64)
    for i in range(WORDS):
        total += hashes[i:i + len(total)] * _PLACE[i]
    for text in np.flatnonzero((n > 0) & (n < WORDS)):
        own = hashes[starts[text]:starts[text + 1]]
        total[starts[text]] = (own * _PLACE[:len(own)]).sum(dtype=np.uint64)
    total = _mixed(total)
    return [np.unique(total[a:a + max(count - WORDS + 1, min(count, 1))]) for a, count in zip(starts[:-1].tolist(), n.tolist())]


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash of a non-empty set: the least value under each of ``SIGNATURE`` hash functions."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIGNATURE, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 128):
        np.minimum(least, (low[at:at + 128, None] * _FACTOR + _SHIFT).min(axis=0), out=least)
    return least


def bands_for(similarity: int) -> tuple[int, int]:
    """(bands, rows of each) for pairs of at least ``similarity`` percent: the longest bands of which ``MOST_BANDS`` are enough."""
    if not 34 <= similarity <= 100:
        raise ValueError(f"similarity must be from 34 to 100 percent, not {similarity}")
    for rows in range(MOST_ROWS, 0, -1):
        apart = 1 - (similarity / 100) ** rows
        bands = math.ceil(math.log(NO_BAND) / math.log(apart)) if apart else 1
        if bands <= MOST_BANDS:
            break
    return bands, rows


def band_values(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """[texts, bands]: one value for the ``rows`` signature entries of each band."""
    parts = signatures[:, :bands * rows].reshape(-1, bands, rows).astype(np.uint64)
    return _mixed((_mixed(parts + _ODD) * _BAND[:rows]).sum(axis=2, dtype=np.uint64)).view(np.int64)


def set_name(shingles: np.ndarray) -> bytes:
    """A 128-bit name of the set."""
    return blake2b(shingles.tobytes(), digest_size=16).digest()
