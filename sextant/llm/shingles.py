"""Sets of word shingles as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash


class Shingler:
    """Turns text into the sorted distinct hashes of its runs of `width` words.

    Words lie between ASCII white space; A-Z count as a-z. Hashes of up to `most`
    distinct words are kept at a time.
    """

    def __init__(self, width: int, most: int = 500_000):
        self.width, self.most, self.known = width, most, {}
        self.factors = [np.uint64(pow(0x9E3779B97F4A7C15, j + 1, 2**64)) for j in range(width)]

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if len(words) < self.width:
            whole = [xxhash.xxh64_intdigest(b" ".join(words), len(words))] if words else []
            return np.array(whole, np.uint64)
        known = self.known
        if len(known) > self.most:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        n = len(words) - self.width + 1
        runs = hashes[:n] * self.factors[0]
        for j in range(1, self.width):
            runs += hashes[j:j + n] * self.factors[j]
        runs.sort()
        return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def bitmap(shingles: np.ndarray, bits: int) -> bytes:
    """A bitmap of `bits` bits with one bit set per shingle hash."""
    marks = np.zeros(bits, np.uint8)
    marks[(shingles % np.uint64(bits)).astype(np.int64)] = 1
    return np.packbits(marks).tobytes()


def overlap_size(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a)) if len(b) else 0
