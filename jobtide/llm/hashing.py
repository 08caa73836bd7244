"""64-bit hashes of all words or word shingles of a text, computed over whole arrays of bytes."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTES = np.random.default_rng(20250601).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_CASED = _BYTES.copy()
_BYTES[ord("A"):ord("Z") + 1] = _BYTES[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[str, np.ndarray] = {}


def _power(of: np.uint64, name: str, size: int) -> np.ndarray:
    """The first ``size`` powers modulo 2**64, kept for the next text."""
    have = _powers.get(name)
    if have is None or len(have) < size:
        steps = np.full(1 << max(16, size.bit_length()), of, np.uint64)
        steps[0] = 1
        have = _powers[name] = np.multiply.accumulate(steps)
    return have[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start (in UTF-8 bytes) of each word; words end at ASCII white space, A-Z count as lower case if ``fold_case``."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTES if fold_case else _CASED)[data] * _power(_BASE, "up", len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, "down", len(data))[starts]), starts


def shingles(hashes: np.ndarray, words: int) -> np.ndarray:
    """Hash of the run of ``words`` words that starts at each word, with the last bit dropped to fit a signed long."""
    runs = max(len(hashes) - words + 1, 0)
    out = np.full(runs, words, np.uint64)
    for i in range(words):
        out = mix(out + hashes[i:i + runs])
    return (out >> np.uint64(1)).astype(np.int64)


def shingle_set(text: str, words: int) -> np.ndarray:
    """The text's distinct shingles, sorted; a text with fewer words is one shingle, one without words none."""
    hashes, _ = word_hashes(text)
    return np.unique(shingles(hashes, min(words, len(hashes)))) if len(hashes) else hashes.astype(np.int64)


def set_key(values: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets of hashes apart, whatever their order."""
    wide = values.astype(np.uint64)
    total = np.uint64(0) if not len(wide) else mix(wide).sum(dtype=np.uint64)
    other = np.uint64(0) if not len(wide) else mix(wide ^ _BASE).sum(dtype=np.uint64)
    return int(total.astype(np.int64)), int(other.astype(np.int64))
