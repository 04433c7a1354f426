"""A compressed FM-index over word sequences: a wavelet tree of packed bits.

Suffixes are ordered by their first 64 words, which is all that backward search
needs for the patterns of at most 64 words that are looked up here.
"""

from __future__ import annotations

import numpy as np

DEPTH = 64


class WaveletTree:
    """Ranks of symbols in prefixes of a sequence, one packed bit row per level."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.levels = max(int(alphabet - 1).bit_length(), 1)
        self.rows = []
        current = symbols
        for level in reversed(range(self.levels)):
            bits = (current >> level) & 1
            packed = np.packbits(bits.astype(np.uint8), bitorder="little")
            blocks = np.zeros(len(bits) // 64 + 1, np.uint64)
            blocks.view(np.uint8)[: len(packed)] = packed
            ones = np.zeros(len(blocks), np.int64)
            np.cumsum(np.bitwise_count(blocks[:-1]), out=ones[1:])
            zeros = len(bits) - int(bits.sum())
            self.rows.append((level, blocks, ones, zeros))
            current = np.concatenate([current[bits == 0], current[bits == 1]])
        every = np.arange(alphabet)
        self.base = np.zeros(alphabet, np.int64)
        self.base = self.rank(every, np.zeros(alphabet, np.int64))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often symbol[i] occurs before position end[i]."""
        at = end
        for level, blocks, ones, zeros in self.rows:
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            before = ones[block] + np.bitwise_count(blocks[block] & below)
            at = np.where((symbol >> level) & 1, zeros + before, at - before)
        return at - self.base[symbol]


class FMIndex:
    """Index of word sequences, each with an owner; finds the least owner of every window.

    sequences: the words of all sequences, one after the other; lengths: their
    lengths; owners: their owners.
    """

    def __init__(self, words: np.ndarray, lengths: np.ndarray, owners: np.ndarray, window: int):
        _, codes = np.unique(words, return_inverse=True)
        ends = np.cumsum(lengths + 1) - 1
        text = np.zeros(len(words) + len(lengths), np.int64)
        text[np.delete(np.arange(len(text)), ends)] = codes + 1
        self.text, self.ends, self.lengths, self.window = text, ends, lengths, window
        alphabet = int(text.max()) + 1

        ranks, half = {1: text}, 1
        while half < DEPTH:
            ranks[2 * half] = self._paired(ranks[half], half, half)
            half *= 2
        order = np.argsort(ranks[DEPTH], kind="stable")
        self.tree = WaveletTree(text[order - 1], alphabet)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=alphabet))])

        top = max(k for k in ranks if k <= window - 1)
        shorter = self._paired(ranks[top], top, window - 1 - top)[order]
        whole = self._paired(ranks[top], top, window - top)[order]
        self.shorter_from, self.shorter_to = self._groups(shorter)
        opens, _ = self._groups(whole)
        owner = np.repeat(owners, lengths + 1)[order]
        heads = np.flatnonzero(np.r_[True, opens[1:] != opens[:-1]])
        self.least = np.repeat(np.minimum.reduceat(owner, heads), np.diff(np.r_[heads, len(owner)]))

    @staticmethod
    def _paired(ranks: np.ndarray, size: int, step: int) -> np.ndarray:
        """Ranks of all positions by `size + step` words, from ranks by `size` words (step <= size)."""
        key = ranks * (int(ranks.max()) + 1) + np.roll(ranks, -step)
        return np.unique(key, return_inverse=True)[1]

    @staticmethod
    def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        heads = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        sizes = np.diff(np.r_[heads, len(values)])
        return np.repeat(heads, sizes), np.repeat(heads + sizes, sizes)

    def least_owners(self) -> np.ndarray:
        """For each indexed sequence, in order, the least owner of each of its windows.

        All sequences are searched backwards in step. A match is never longer
        than the window: at full length its owner is read off and its last word
        dropped, which widens the interval to the suffixes that share the rest.
        """
        counts = np.maximum(self.lengths - self.window + 1, 0)
        found = np.full(int(counts.sum()), -1, np.int64)
        slots = np.cumsum(counts) - counts
        active = np.flatnonzero(counts)
        active = active[np.argsort(-self.lengths[active], kind="stable")]
        low = np.zeros(len(active), np.int64)
        high = np.full(len(active), len(self.text), np.int64)
        for step in range(int(self.lengths[active].max(initial=0))):
            alive = int(np.searchsorted(-self.lengths[active], -step, side="left"))
            active, low, high = active[:alive], low[:alive], high[:alive]
            symbol = self.text[self.ends[active] - 1 - step]
            low = self.first[symbol] + self.tree.rank(symbol, low)
            high = self.first[symbol] + self.tree.rank(symbol, high)
            if step + 1 >= self.window:
                found[slots[active] + self.lengths[active] - 1 - step] = self.least[low]
                low, high = self.shorter_from[low], self.shorter_to[low]
        return found
