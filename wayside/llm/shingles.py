"""Sets of word shingles as 64-bit hashes, and their MinHash signatures, in numpy."""

from __future__ import annotations

import numpy as np

#: Coordinates of a signature, and how many of them (the prefix) documents are looked up by.
COORDINATES = 64
PREFIX = 10

_random = np.random.Generator(np.random.PCG64(2024))
BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
WORD_FACTORS = _random.integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)
FACTORS = (_random.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) | np.uint64(1))[:, None]
OFFSETS = _random.integers(1, 1 << 63, COORDINATES, dtype=np.uint64)[:, None]
BASE, BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values whose every bit depends on every bit given."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


class Shingler:
    """Shingle sets of texts; keeps the powers that its rolling hashes need."""

    def __init__(self, words: int = 4):
        self.words = words
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, length: int) -> None:
        size = max(1 << 16, 1 << int(length).bit_length())
        steps = np.full(size, BASE, np.uint64), np.full(size, BASE_INVERSE, np.uint64)
        for step in steps:
            step[0] = 1
        self.powers, self.inverses = (np.multiply.accumulate(step) for step in steps)

    def word_hashes(self, text: bytes) -> np.ndarray:
        """A hash for each word: runs of anything but ASCII white space, A-Z lower-cased."""
        line = b" ".join(text.lower().split())
        if not line:
            return np.empty(0, np.uint64)
        if len(line) >= len(self.powers):
            self._grow(len(line) + 1)
        letters = np.frombuffer(line, np.uint8)
        sums = np.zeros(len(line) + 1, np.uint64)
        np.cumsum(BYTE_CODES[letters] * self.powers[:len(line)], out=sums[1:])
        breaks = np.flatnonzero(letters == 0x20)
        starts, ends = np.concatenate(([0], breaks + 1)), np.append(breaks, len(line))
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])

    def shingles(self, text: bytes) -> np.ndarray:
        """The sorted distinct shingles; a text of fewer words is one shingle, one without words none."""
        words = self.word_hashes(text)
        width = min(self.words, len(words))
        if not width:
            return words
        count = len(words) - width + 1
        total = np.full(count, width, np.uint64)
        for place in range(width):
            total += words[place:place + count] * WORD_FACTORS[place]
        return np.unique(mixed(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of a non-empty set under each of ``COORDINATES`` hash functions."""
    blocks = [((shingles[None, at:at + 2048] ^ OFFSETS) * FACTORS).min(axis=1) for at in range(0, len(shingles), 2048)]
    return mixed(np.min(blocks, axis=0))
