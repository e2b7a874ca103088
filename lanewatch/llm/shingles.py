"""Word shingles of texts as 64-bit codes, computed for many texts at once.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A word's code is a polynomial over its bytes modulo 2^64, mixed; a shingle's
code combines the codes of its words in order.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 19
_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        inverse = pow(_BASE, -1, 2**64)
        for name, base in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["up"], _powers["down"]


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    codes = codes ^ (codes >> np.uint64(33))
    codes *= np.uint64(0xFF51AFD7ED558CCD)
    codes ^= codes >> np.uint64(33)
    codes *= np.uint64(0xC4CEB9FE1A85EC53)
    codes ^= codes >> np.uint64(33)
    return codes


def _word_codes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Codes and start offsets of the words of `data` (already lower-cased)."""
    raw = np.frombuffer(data, dtype=np.uint8)
    edge = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[raw], [True])).view(np.int8)))
    start, end = edge[::2], edge[1::2]
    up, down = _power_tables(len(raw) + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[raw] * up[:len(raw)], dtype=np.uint64)))
    codes = (total[end] - total[start]) * down[start]
    return mix(codes + (end - start).astype(np.uint64)), start


def shingle_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Shingle codes of all texts, one text after another, and how many each has.

    A text of fewer than five words has its whole sequence as one shingle; a
    text without words has none.  Codes repeat where shingles do.
    """
    codes, counts, batch, size = [], [], [], 0
    for text in texts:
        batch.append(text)
        size += len(text) + 1
        if size >= _SLICE:
            _shingle_batch(batch, codes, counts)
            batch, size = [], 0
    if batch:
        _shingle_batch(batch, codes, counts)
    if not counts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(codes), np.concatenate(counts)


def _shingle_batch(texts: list[bytes], codes: list, counts: list) -> None:
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    words, start = _word_codes(b"\n".join(texts).lower())
    first = np.searchsorted(start, bounds)  # of each text, among all words
    n_words = np.diff(first)
    length = len(words)
    wide = np.zeros(length, np.uint64)
    for k in range(SHINGLE_WORDS):
        wide *= np.uint64(_BASE)
        wide[:length - k] += words[k:]
    n = np.where(n_words >= SHINGLE_WORDS, n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
    out = wide[np.repeat(first[:-1] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())]
    at = np.concatenate(([0], np.cumsum(n)))
    for i in np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS)):
        code = int(n_words[i])  # keeps short sequences apart from full shingles
        for word in words[first[i]:first[i + 1]].tolist():
            code = (code * _BASE + word) % 2**64
        out[at[i]] = code
    codes.append(mix(out))
    counts.append(n)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle codes of each text."""
    codes, counts = shingle_codes(texts)
    return [np.unique(part) for part in np.split(codes, np.cumsum(counts)[:-1])] if len(counts) else []
