"""Periodic runs: stretches of words that repeat one phrase over and over.

A run is a longest stretch of consecutive words with a smallest period p, here one
of at least MIN_REPEATS periods and MIN_WORDS words. Every run holds a Lyndon root:
a phrase of p words that is smaller than all of its rotations, and the longest such
phrase starting where it starts, under one of the two orders of the words. So

1. the grouping phase of Baier's suffix sorter gives the longest Lyndon phrase at
   every word, once with the words in order and once in reverse order;
2. each phrase is a candidate period, extended both ways for as long as the words
   one period apart are the same (longest common extensions).

Words are only searched where they can lie in a run: each three-word window of a run
is found again at least once per further period. Documents are independent, so
nothing is shuffled.

Defined results: null, empty and blank texts have no words and no runs. Rows with
equal or null ids are each searched by themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketweave.llm.hashing import small_batches

MIN_REPEATS = 4
MIN_WORDS = 6


def lyndon_lengths(ranks: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon phrase starting at each position.

    Positions are grouped by the phrase known for them, in order. From the greatest
    group down, every member hands its phrase to the nearest position on its left
    that is in a smaller group: that one's phrase grows by it, and it moves up to a
    group of those that grew alike.
    """
    n = len(ranks)
    length = [1] * n
    group = list(ranks)
    kinds = max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(kinds)]
    for i, r in enumerate(ranks):
        members[r].append(i)
    lower, upper = list(range(-1, kinds - 1)), list(range(1, kinds + 1))
    left, right = list(range(-1, n)), list(range(1, n + 1))
    g = kinds - 1
    while g >= 0:
        block = sorted(i for i in members[g] if group[i] == g)
        handed: dict[int, int] = defaultdict(int)
        for i in block:
            before, after = left[i], right[i]
            left[after] = before
            if before >= 0:
                right[before] = after
                handed[before] += 1
        grown: dict[tuple[int, int], list[int]] = defaultdict(list)
        for i, times in handed.items():
            length[i] += times * length[block[0]]
            grown[group[i], times].append(i)
        # Of a group's members, those that grew more come out higher; those that didn't grow stay below.
        highest: dict[int, int] = {}
        for old, times in sorted(grown):
            new, below = len(members), highest.get(old, old)
            members.append(grown[old, times])
            for i in members[new]:
                group[i] = new
            lower.append(below)
            upper.append(upper[below])
            lower[upper[below]] = upper[below] = new
            highest[old] = new
        g = lower[g]
    return length


def _block_names(codes: np.ndarray) -> list[np.ndarray]:
    """Level k names the 2^k values from each position on; equal blocks have equal names."""
    levels = [codes]
    width = 1
    while 2 * width <= len(codes):
        last = levels[-1].astype(np.int64)
        pairs = last[:-width] * (int(last.max()) + 1) + last[width:]
        levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        width *= 2
    return levels


def _common_extension(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """For how many values the sequence goes on alike from a and b > a, or before them."""
    n = len(levels[0])
    grown = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        width = 1 << k
        # Blocks of one width can fit more than once only at the top level.
        for _ in range(2 if k == len(levels) - 1 else 1):
            x, y = (a + grown, b + grown) if forward else (a - grown - width, b - grown - width)
            fits = (y + width <= n) if forward else (x >= 0)
            same = np.flatnonzero(fits)
            same = same[levels[k][x[same]] == levels[k][y[same]]]
            grown[same] += width
    return grown


def find_runs(codes: np.ndarray, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> np.ndarray:
    """All runs in a sequence of integers, as rows (start, length, period) by start, then period."""
    ranks = np.unique(codes, return_inverse=True)[1]
    at = np.arange(len(ranks))
    starts, periods = [], []
    for order in (ranks, ranks.max(initial=0) - ranks):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        fits = at
        if min_repeats >= 3:  # then some root of the run has another one right after it
            fits = np.flatnonzero(at + 2 * period <= len(ranks))
            fits = fits[ranks[fits] == ranks[fits + period[fits]]]
        starts.append(fits)
        periods.append(period[fits])
    start, period = np.concatenate(starts), np.concatenate(periods)
    if not len(start):
        return np.zeros((0, 3), np.int64)
    levels = _block_names(ranks.astype(np.int32))
    after = _common_extension(levels, start, start + period, forward=True)
    before = _common_extension(levels, start, start + period, forward=False)
    length = before + period + after
    runs = np.stack([start - before, length, period], axis=1)
    return np.unique(runs[length >= np.maximum(min_words, min_repeats * period)], axis=0)


def _searchable(codes: np.ndarray, min_repeats: int, min_words: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) outside of which no run can lie.

    Of the three-word windows in a run, each kind occurs min(min_repeats - 1, min_words - 2)
    times or more, and all stand side by side.
    """
    needed = min(min_repeats - 1, min_words - 2)
    if needed < 2:
        yield 0, len(codes)
        return
    if len(codes) < min_words:
        return
    c = codes.astype(np.uint64)
    windows = (c[:-2] * np.uint64(0x9E3779B97F4A7C15) + c[1:-1]) * np.uint64(0xD6E8FEB86659FD93) + c[2:]
    _, kind, count = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], count[kind] >= needed, [False]])))
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        if end + 2 - start >= min_words:
            yield start, end + 2


def runs_of(codes: np.ndarray, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> np.ndarray:
    """find_runs over the parts of a long sequence that can hold any."""
    found = [find_runs(codes[a:b], min_repeats, min_words) + [a, 0, 0] for a, b in _searchable(codes, min_repeats, min_words)]
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def _kept(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of n words remain when every run shrinks to its first period."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(depth[:-1]) == 0


def find_periodic_runs(docs: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS) -> DataFrame:
    """doc_id, its runs (start and length in words, period) and the collapsed text.

    In the collapsed text each run keeps its first period only, and words are joined
    by one space.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, most_bytes=1 << 20):
            found, texts = [], []
            for text in batch["text"].to_pylist():
                words = (text or "").encode().split()
                numbers: dict[bytes, int] = {}
                codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
                runs = runs_of(codes, min_repeats, min_words)
                if len(runs):
                    words = [words[i] for i in np.flatnonzero(_kept(runs, len(words))).tolist()]
                found.append(runs)
                texts.append(b" ".join(words))
            columns = np.concatenate(found).T
            spans = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["start", "length", "period"])
            ends = np.cumsum([0, *map(len, found)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists, pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)
