"""Periodic runs against their definition, on small made-up texts with odd rows."""

import random

import numpy as np
import pytest

from marketweave.llm import periodic_runs as pr


def lyndon_by_definition(x: list) -> list:
    """The longest Lyndon phrase at i ends where the next smaller suffix starts."""
    n = len(x)
    return [next((j for j in range(i + 1, n) if x[j:] < x[i:]), n) - i for i in range(n)]


def runs_by_definition(x: list, repeats: int, least: int) -> list:
    out = set()
    for q in range(1, len(x) // repeats + 1):
        i = 0
        while i + q < len(x):
            j = i
            while j + q < len(x) and x[j] == x[j + q]:
                j += 1
            length = j + q - i
            part = x[i : j + q]
            smallest = all(part[p:] != part[:-p] for p in range(1, q))
            if length >= max(least, repeats * q) and smallest:
                out.add((i, length, q))
            i = j + 1
    return sorted(out)


def sequences() -> list:
    rnd = random.Random(5)
    out = [[], [0], [0] * 5, [0] * 6, [1, 0] * 4, [0, 1] * 50, [0, 1, 0, 0, 1] * 9]
    word = [0]
    for _ in range(7):  # a Fibonacci word: many runs inside each other
        word = [y for x in word for y in ([0, 1] if x == 0 else [0])]
    out.append(word * 5)
    for _ in range(300):
        letters = rnd.choice([2, 3, 30])
        body = [rnd.randrange(letters) for _ in range(rnd.randrange(1, 40))]
        phrase = [rnd.randrange(letters) for _ in range(rnd.randrange(1, 6))]
        out.append(body + (phrase * 9)[: rnd.randrange(1, 40)] + body[: rnd.randrange(9)])
    return out


def test_longest_lyndon_phrases():
    for x in sequences():
        order = sorted(set(x))
        assert pr.lyndon_lengths([order.index(v) for v in x]) == lyndon_by_definition(x)


@pytest.mark.parametrize(("repeats", "least"), [(4, 6), (3, 2), (2, 2)])
def test_runs_match_their_definition(repeats, least):
    for x in sequences():
        assert list(map(tuple, pr.runs_of(np.array(x, np.int64), repeats, least).tolist())) == runs_by_definition(x, repeats, least)


def test_texts_collapse_to_the_first_period(spark):
    texts = [None, "", " \t", "one", "no no no no no", "so no no  no\tno no no!", "é a\x85b " * 5, "x " * 40_000 + "end", "go on " * 4 + "go"]
    rows = [(None if i == 4 else i % 7, t, "r") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {(r.doc_id, r.collapsed): list(map(tuple, r.runs)) for r in pr.find_periodic_runs(docs).collect()}
    want = {
        (0, ""): [],
        (1, ""): [],
        (2, ""): [],
        (3, "one"): [],
        (None, "no no no no no"): [],
        (5, "so no no no no no no!"): [],
        (6, "é a\x85b"): [(0, 10, 2)],
        (0, "x end"): [(0, 40_000, 1)],
        (1, "go on"): [(0, 9, 2)],
    }
    assert got == want


def test_empty_table(spark):
    assert pr.find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
