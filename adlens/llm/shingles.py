"""Sets of word n-grams as arrays of 64-bit hashes, and sketches that tell how similar two sets are."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np

PIECE_CHARS = 1 << 16
CODE_POINTS = 0x110000
SPREADS = 2


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing step of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@cache
def powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x9E3779B97F4A7C15
    ahead, back = np.full(length, base, np.uint64), np.full(length, pow(base, -1, 1 << 64), np.uint64)
    ahead[0] = back[0] = 1
    return np.multiply.accumulate(ahead), np.multiply.accumulate(back)


@cache
def letter_hashes() -> np.ndarray:
    """A hash of every code point."""
    return mixed(np.arange(1, CODE_POINTS + 1, dtype=np.uint64))


@cache
def matching(character: str) -> np.ndarray:
    """For every code point, 1 if it matches a pattern."""
    found = np.zeros(CODE_POINTS, np.int8)
    for run in re.finditer(f"(?:{character})+", "".join(map(chr, range(CODE_POINTS)))):
        found[run.start():run.end()] = 1
    return found


class Shingles:
    """Hashes the distinct n-grams of a text's words, sorted; a text of fewer words has one, all of them.

    ``word_char`` is a pattern for one character of a word.  ``upper`` are
    letters that count as the ones in ``lower``.
    """

    def __init__(self, word_char: str, n: int, upper: str = "", lower: str = ""):
        self.inside = matching(word_char)
        self.outside = re.compile(f"(?!{word_char})", re.DOTALL)
        self.letters = letter_hashes().copy() if upper else letter_hashes()
        for a, b in zip(upper, lower):
            self.letters[ord(a)] = self.letters[ord(b)]
        self.factors = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)

    def pieces(self, text: str) -> Iterator[str]:
        """The text in pieces of a bounded length that cut no word."""
        start = 0
        while len(text) - start > PIECE_CHARS:
            end = self.outside.search(text, start + PIECE_CHARS).start()
            yield text[start:end]
            start = end
        yield text[start:]

    def words(self, text: str) -> np.ndarray:
        """A hash of every word."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.zeros(len(codes) + 2, np.int8)
        inside[1:-1] = self.inside.take(codes)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        ahead, back = powers(1 << max(len(codes), PIECE_CHARS).bit_length())
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self.letters.take(codes) * ahead[:len(codes)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * back[starts])

    def __call__(self, text: str) -> np.ndarray:
        words = np.concatenate([self.words(piece) for piece in self.pieces(text)])
        if not len(words):
            return words
        used = min(len(self.factors), len(words))
        size = len(words) - used + 1
        total = np.zeros(size, np.uint64)
        for i in range(used):
            total += words[i:i + size] * self.factors[i]
        total = np.sort(mixed(total))
        return total[np.append(True, total[1:] != total[:-1])]


class Sketch:
    """For a set of hashes, ``size`` values; two sets agree in each with a chance equal to their Jaccard similarity.

    The values' range is cut into ``size`` bins, and each bin takes the smallest
    hash that falls into it.  Bins left empty try again with new hashes of the
    same set, and after a few times take the smallest new hash of all, so small
    sets are compared as exactly as large ones.
    """

    def __init__(self, size: int):
        self.size = size
        self.bounds = np.array([-(-(i << 64) // size) for i in range(size)], np.uint64)
        self.seeds = mixed(np.arange(1, SPREADS + size + 1, dtype=np.uint64))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        found, empty = np.zeros(self.size, np.uint64), np.ones(self.size, bool)
        spread = hashes
        for seed in self.seeds[:SPREADS]:
            at = np.searchsorted(spread, self.bounds)
            new = empty & (np.append(at[1:], len(spread)) > at)
            found[new] = spread[at[new]]
            empty &= ~new
            if not empty.any():
                return found
            spread = np.sort(mixed(hashes ^ seed))
        left = np.flatnonzero(empty)
        seeds = self.seeds[SPREADS + left]
        least = np.full(len(left), np.iinfo(np.uint64).max)
        for i in range(0, len(hashes), 2048):  # a large set must not need a large table
            least = np.minimum(least, mixed(hashes[i:i + 2048] ^ seeds[:, None]).min(axis=1))
        found[left] = least
        return found


def band_hashes(values: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each of ``bands`` equal stretches of a sketch, as signed numbers."""
    found = mixed(np.arange(1, bands + 1, dtype=np.uint64))
    for column in values.reshape(bands, -1).T:
        found = mixed(found ^ column)
    return found.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, similarity: float) -> bool:
    """Whether two sorted sets have at least a Jaccard similarity."""
    if min(len(a), len(b)) < similarity * max(len(a), len(b)) - 1e-9:
        return False
    shared = np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a)
    return shared >= similarity * (len(a) + len(b) - shared) - 1e-9


class Index:
    """Sets with an index from every element to the sets that hold it."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array(list(map(len, sets)))
        owners = np.repeat(np.arange(len(sets)), self.sizes)
        flat = np.concatenate(sets)
        order = np.argsort(flat, kind="stable")
        self.elements, self.first, self.count = np.unique(flat[order], return_index=True, return_counts=True)
        self.owners = owners[order]

    def linked(self, elements: np.ndarray, similarity: float) -> np.ndarray:
        """The sets at least so similar to the given one."""
        at = np.minimum(np.searchsorted(self.elements, elements), len(self.elements) - 1)
        at = at[self.elements[at] == elements]
        count = self.count[at]
        places = np.repeat(self.first[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared = np.bincount(self.owners[places], minlength=len(self.sizes))
        return np.flatnonzero(shared >= similarity * (self.sizes + len(elements) - shared) - 1e-9)
