"""Shingle sets of texts as arrays of hashes, and MinHash bands over them."""

from __future__ import annotations

import hashlib

import numpy as np

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 36, 4
_ODD = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 63, (1, BANDS * BAND_ROWS), np.uint64) * np.uint64(2) + np.uint64(1)
_PLACES = _random.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _ODD
    return h ^ (h >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word, with A to Z in lower case.

    Words are runs of anything but spaces and the control characters from tab to return.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = ~((raw == 32) | (raw - np.uint8(9) < 5))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    codes = raw[inside].astype(np.uint64)
    codes += np.uint64(32) * ((codes >= 65) & (codes <= 90))
    powers = np.cumprod(np.full(lengths.max(), _ODD, np.uint64))
    firsts = np.cumsum(lengths) - lengths
    places = np.arange(len(codes)) - np.repeat(firsts, lengths)
    return _mix(np.add.reduceat((codes + np.uint64(1)) * powers[places], firsts))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of a text.

    With fewer words the whole sequence is the only shingle; without words there is none.
    """
    words = word_hashes(text or "")
    if len(words) < SHINGLE_WORDS:
        return _mix((words * _PLACES[:len(words)]).sum(keepdims=True) + np.uint64(len(words))) if len(words) else words
    n = len(words) - SHINGLE_WORDS + 1
    return np.unique(_mix(sum(words[k:k + n] * _PLACES[k] for k in range(SHINGLE_WORDS))))


def set_key(shingles: np.ndarray) -> bytes:
    """Equal for equal sets only."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per MinHash band, as signed 64-bit integers.

    Two sets with a similarity of 0.8 agree in some band with a probability of
    1 - (1 - 0.8 ** 4) ** 36, which misses six pairs in a thousand million.
    """
    least = np.full(_FACTORS.shape[1], np.uint64(0xFFFFFFFFFFFFFFFF))
    for i in range(0, len(shingles), 1024):
        part = shingles[i:i + 1024, None]
        least = np.minimum(least, (part * _FACTORS).min(0))
    rows = _mix(least).reshape(BANDS, BAND_ROWS)
    keys = (rows * _PLACES[:BAND_ROWS]).sum(1) + np.arange(BANDS, dtype=np.uint64)
    return _mix(keys).view(np.int64)
