"""Word and shingle hashes of many texts at once, in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
EDGE = 4
_RANDOM = np.random.default_rng(20240607)
# A random number for each byte; capital letters share theirs with the small ones.
BYTE_CODES = _RANDOM.integers(1, 2 ** 64, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
IS_WORD = np.ones(256, bool)
IS_WORD[[9, 10, 11, 12, 13, 32]] = False
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2 ** 64)


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)])) if n else np.empty(0, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class WordHasher:
    """64-bit hashes of the words of each text, A-Z read as a-z; words are runs without ASCII white space."""

    def __init__(self):
        self.up = self.down = np.empty(0, np.uint64)
        self.edges = (self.up, self.up)

    def blocks(self, texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For runs of whole texts of about BLOCK_BYTES: first text, word hashes, and each text's first word (one more at the end)."""
        raw, first, size = [], 0, 0
        for k, text in enumerate(texts):
            raw.append(text.encode())
            size += len(raw[-1])
            if size >= BLOCK_BYTES or k == len(texts) - 1:
                yield first, *self._hash(raw)
                raw, first, size = [], k + 1, 0

    def _hash(self, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8)
        if len(data) > len(self.up):
            self.up, self.down = _powers(BASE, 2 * len(data)), _powers(INVERSE, 2 * len(data))
        edges = np.flatnonzero(np.diff(IS_WORD[data].view(np.int8)))
        starts, ends = edges[::2] + 1, edges[1::2]
        sums = np.cumsum(BYTE_CODES[data] * self.up[:len(data)], dtype=np.uint64)
        begins = np.cumsum([1, *[len(r) + 1 for r in raw]])
        between = lambda a, b: mix((sums[b] - sums[a - 1]) * self.down[a])
        # Hashes of the words' first and last bytes, for models that read parts of words.
        self.edges = between(starts, np.minimum(starts + EDGE - 1, ends)), between(np.maximum(ends - EDGE + 1, starts), ends)
        return between(starts, ends), np.searchsorted(starts, begins)
