"""Vectorised word and shingle hashing of one text, for use inside tasks."""

from __future__ import annotations

import numpy as np

_U = np.uint64
#: White space in the word rules: space, tab, line feed, vertical tab, form feed, return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20240131).integers(1, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
#: One random odd number for each byte, and the same with A-Z read as a-z.
EXACT_CASE, FOLDED_CASE = _RANDOM, _RANDOM[_LOWER]

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """Powers 0..n-1 of the hash base (or its inverse) modulo 2**64."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 16), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def as_bytes(data: bytes | None) -> np.ndarray:
    return np.frombuffer(data or b"", np.uint8)


def spans(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends (exclusive) of the runs of True."""
    edge = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
    return edge[::2], edge[1::2]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               letters: np.ndarray = EXACT_CASE) -> np.ndarray:
    """A 64-bit hash of each span, from one running sum over the text."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(letters[data] * _power("up", len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power("down", len(data) + 1)[starts])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = mix(out + words[i:len(words) - size + 1 + i])
    return out


def shingle_set(data: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text, with A-Z read as a-z."""
    raw = as_bytes(data)
    starts, ends = spans(~SPACE[raw])
    return np.unique(shingles(hash_spans(raw, starts, ends, FOLDED_CASE), size))


def letter_grams(data: np.ndarray, size: int, bits: int) -> np.ndarray:
    """Bucket of every run of ``size`` bytes of the words, in order of place.

    A-Z is read as a-z, and each run of white space as one border, so a gram can
    tell the start or end of a word.  Grams across a border are left out.
    """
    gap = SPACE[data]
    kept = np.concatenate([[0x20], np.where(gap, 0x20, _LOWER[data])[~(gap & np.roll(gap, 1))], [0x20]]).astype(np.uint64)
    if len(kept) < size:
        return np.zeros(0, np.int64)
    packed, inner = np.zeros(len(kept) - size + 1, np.uint64), np.zeros(len(kept) - size + 1, bool)
    for i in range(size):
        piece = kept[i:len(packed) + i]
        packed = (packed << _U(8)) | piece
        if 0 < i < size - 1:
            inner |= piece == 0x20
    return (mix(packed[~inner]) >> _U(64 - bits)).astype(np.int64)
