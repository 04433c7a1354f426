"""Fingerprints against a plain-Python version, on small made-up texts with odd rows."""

import math
import random
import re
import struct
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from marketweave.llm import fingerprints as fp

WORDS = [a + b for a in ("ka", "lo", "mi", "ré", "su", "ty") for b in ("ban", "der", "fil", "gost", "hum", "jak", "Ler", "mop")]


def hashed(data: bytes, seed: int = 42) -> int:
    return xxhash.xxh64_intdigest(data, seed)


def term(word: str) -> int:
    return hashed(word.encode()) & (2**63 - 1)


def terms(text) -> list:
    return sorted({term(w) for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()) if w})


def brute_force(text, in_documents: Counter, least: float, most: float) -> list:
    every = terms(text)
    band = [t for t in every if max(2, least) <= in_documents[t] <= most]
    parts = {}
    for t in band if len(band) >= fp.MIN_TERMS else every:
        level = math.floor(math.log2((t & (2**57 - 1)) + 1))
        parts.setdefault(t >> 57, {}).setdefault(level, []).append(t)
    slots = []
    for part, levels in sorted(parts.items()):
        first, *others = levels[min(levels)]
        value = hashed(struct.pack("<Q", first))
        for t in others:
            value = hashed(struct.pack("<Q", t), hashed(struct.pack("<Q", value)))
        slots.append((part << 25) | (value & (2**25 - 1)))
    return slots


def test_fingerprints_match_a_plain_version(spark):
    rnd = random.Random(3)
    texts = [None, "", " .,-\n", "one", "ONE!", "x" * 30_000, "go " * 5000, "the end"]
    for _ in range(90):
        texts.append(" ".join(rnd.choice(WORDS) + str(rnd.randrange(6)) for _ in range(rnd.choice([3, 40, 300]))) + " the")
    texts += texts[10:14]
    others = [(t or "")[: len(t or "") // 2] + (texts[i - 1] or "")[:50] + " unseen" for i, t in enumerate(texts)]
    rows = [(None if i % 9 == 4 else i % 95, t, o, "z") for i, (t, o) in enumerate(zip(texts, others, strict=True))]
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, term string").repartition(4)
    in_documents = Counter(t for row in rows for t in terms(row[1]))
    least, most = 0.03 * len(rows), 0.3 * len(rows)
    assert any(n > most for n in in_documents.values()) and any(1 < n < least for n in in_documents.values())
    known = fp.lexicon(docs, min_share=0.03, max_share=0.3)
    got = docs.select("doc_id", "text", fp.fingerprint(F.col("text"), known), fp.fingerprint(F.col("other"), known)).collect()
    want = [(*row[:2], brute_force(row[1], in_documents, least, most), brute_force(row[2], in_documents, least, most)) for row in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_likeness_and_text_form(spark):
    a, b = [(1 << 25) | 5, (2 << 25) | 6, (63 << 25) | 7], [(1 << 25) | 5, (2 << 25) | 9]
    one = spark.range(1).select(F.lit(a).cast("array<int>").alias("a"), F.lit(b).cast("array<int>").alias("b"), F.array().cast("array<int>").alias("none"))
    row = one.select(fp.likeness("a", "b"), fp.likeness("a", "a"), fp.likeness("a", "none"), fp.likeness("none", "none"), fp.as_text(F.col("b"))).first()
    assert tuple(row)[:4] == (1 / 3, 1.0, 0.0, 1.0)
    assert row[4] == "02000005" + "04000009"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    known = fp.lexicon(docs)
    assert docs.select(fp.fingerprint(F.col("text"), known)).collect() == []
    assert spark.range(1).select(F.size(fp.fingerprint(F.lit("no lexicon needed"), known))).first()[0] > 0
