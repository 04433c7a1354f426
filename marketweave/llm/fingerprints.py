"""I-Match fingerprints: hashes of a text's informative terms under random lexicon subsets.

The lexicon holds the terms whose inverse document frequency lies in a band: terms
of very many documents say nothing about a text, and very rare ones are often typing
errors. It is dealt at random into SUBSETS parts, and each part into nested subsets
of half, a quarter, an eighth ... of its terms. A text's hash under a part covers its
distinct terms, sorted, in the smallest of these subsets that it has any term of. So
one hash hangs on few terms, whether the text is short or long, and survives edits
elsewhere in it. Two texts are as alike as the share of their hashes that agree.

The lexicon is counted over all documents and then known to every task. Its size has
a bound that doesn't grow with them: at most (mean distinct terms per document) /
min_share terms can stand in min_share of the documents. Fingerprints are then plain
column expressions; no text is shuffled.

Defined results: a text with fewer than MIN_TERMS terms of the lexicon is hashed over
all of its terms, so short texts and small tables get fingerprints too. Null and
empty texts, and those without a letter or digit, have the empty fingerprint; two
empty ones are alike. Equal texts always have equal fingerprints; ids play no part.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.llm.common import let

SUBSETS = 64
MIN_TERMS = 8
MIN_SHARE, MAX_SHARE = 0.001, 0.05

# A term's 63-bit hash: 6 bits name its part of the lexicon, the others its place there.
_PLACE_BITS = 57
# A fingerprint's 31-bit hash: 6 bits for the part, 25 for the terms.
_SLOT_BITS = 25


def terms_of(text: Column) -> Column:
    """Sorted hashes of the distinct lower-case words of a text; non-ASCII letters belong to words."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    hashes = F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w).bitwiseAND(F.lit((1 << 63) - 1)))
    return F.sort_array(F.array_distinct(hashes))


@dataclass(frozen=True)
class Lexicon:
    """The terms in the band, as a JSON list of buckets: a term is in the bucket of its hash modulo their number."""

    buckets: str
    size: int

    def holds(self) -> tuple[Column, int]:
        return F.from_json(F.lit(self.buckets), "array<array<bigint>>"), self.size


def lexicon(docs: DataFrame, min_share: float = MIN_SHARE, max_share: float = MAX_SHARE) -> Lexicon:
    """The terms that two or more documents have, and a share of all documents within the given band."""
    every = docs.count()
    counts = docs.select(F.explode(terms_of(F.col("text"))).alias("term")).groupBy("term").count()
    terms = [r.term for r in counts.where(F.col("count").between(max(2, min_share * every), max_share * every)).select("term").toLocalIterator()]
    buckets: list[list[int]] = [[] for _ in range(max(1, len(terms)))]
    for term in terms:
        buckets[term % len(buckets)].append(term)
    return Lexicon(str(buckets), len(buckets))


def fingerprint(text: Column, known: Lexicon) -> Column:
    """The text's hashes, one per part of the lexicon that it touches, in the order of the parts."""
    buckets, size = known.holds()

    def hashed(terms: Column) -> Column:
        band = F.filter(terms, lambda t: F.array_contains(F.get(buckets, (t % size).cast("int")), t))
        return let(band, lambda inside: _subset_hashes(F.when(F.size(inside) < MIN_TERMS, terms).otherwise(inside)))

    return let(terms_of(text), hashed)


def _subset_hashes(terms: Column) -> Column:
    def subset(term: Column) -> Column:
        place = term.bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))
        return (F.shiftright(term, _PLACE_BITS) * 64 + F.floor(F.log2(place + F.lit(1.0)))).cast("int")

    def state(at: Column, value: Column, done: Column) -> Column:
        return F.struct(at.alias("subset"), value.alias("hash"), done.alias("done"))

    def slot(seen: Column) -> Column:
        part = F.shiftleft(F.shiftright(seen["subset"], 6), _SLOT_BITS)
        return part.bitwiseOR(seen["hash"].bitwiseAND(F.lit((1 << _SLOT_BITS) - 1)).cast("int"))

    def add(seen: Column, term: Column) -> Column:
        def step(here: Column) -> Column:
            return (
                F.when(here == seen["subset"], state(here, F.xxhash64(seen["hash"], term), seen["done"]))
                .when(F.shiftright(here, 6) == F.shiftright(seen["subset"], 6), seen)
                .otherwise(state(here, F.xxhash64(term), F.array_append(seen["done"], slot(seen))))
            )

        return let(subset(term), step)

    start = state(F.lit(-64), F.lit(0).cast("long"), F.array().cast("array<int>"))
    # The first entry belongs to the start, before any part.
    return F.aggregate(terms, start, add, lambda seen: F.slice(F.array_append(seen["done"], slot(seen)), 2, SUBSETS))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the lexicon parts that either fingerprint has, 0 to 1."""

    def parts(hashes: Column) -> Column:
        return F.transform(hashes, lambda s: F.shiftright(s, _SLOT_BITS))

    either = F.size(F.array_union(parts(a), parts(b)))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda s: F.lpad(F.lower(F.hex(s)), 8, "0")), "")
