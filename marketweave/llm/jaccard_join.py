"""N-gram Jaccard join as a T-occurrence search over inverted lists of shingles.

A text of n shingles reaches the required overlap T only with a partner that shares
T of its shingles. As in DivideSkip, its lists are divided: the T - k most frequent
shingles are long lists, which nobody merges; the others are short ones, and a
partner must occur on k of them or more. Once the short lists' true lengths are
known, a text that has fewer than k shared lists drops out, and any other needs
only its shortest ones: with c shared lists, a partner on k of them is also on one
of the c - k + 1 shortest. So texts that merely share a passage rarely meet.
Sizes and sketches rule out most pairs that do meet, and probing one whole set in
the other by binary search, long lists included, decides the rest.

Texts with equal sets are one class from the start. Candidates are compared with
one pivot per list first; only lists that still span several components are then
searched in full, so a group of copies costs its size, not its square.

Defined results: null, empty and blank texts have no shingles and link with
nothing; a text under five words is one shingle; repeated rows and null ids are
rows of their class, whose component_id is null if none of its rows has an id;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketweave.llm.common import stored, stored_alone
from marketweave.llm.components import connected_components
from marketweave.llm.hashing import mixed, shared_keys, small_batches, text_partitions, word_hashes

SHINGLE_WORDS = 5
PERCENT = 80
# Frequent shingles only order the lists; any table of them gives the same links.
FREQUENT_ROWS = 500_000
FREQUENT_COUNT = 8
FREQUENT_BLOCK = 2_000_000
SKETCH_LONGS = 16
# One of so many shingles must be shared on the short lists, beyond the first.
SHINGLES_PER_OCCURRENCE = 32
# Lists by which two texts find out whether they have met before; any number gives the same links.
LEAST_LISTS = 16


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per text, its sorted distinct shingle hashes."""
    words, edges = word_hashes(texts, lower=True)
    width = max(len(words) - SHINGLE_WORDS + 1, 0)
    shingles = np.full(width, SHINGLE_WORDS, np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles = mixed(shingles + words[k : k + width])
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
        else:
            whole = np.full(min(b - a, 1), b - a, np.uint64)
            for k in range(a, b):
                whole = mixed(whole + words[k])
            yield whole


def _frequent(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of the whole corpus with their counts: a table of bounded size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def often(held: list[np.ndarray]) -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(held), return_counts=True)
            keep = n >= FREQUENT_COUNT
            return pa.RecordBatch.from_arrays([pa.array(values[keep].view(np.int64)), pa.array(n[keep])], names=["shingle", "n"])

        held, size = [], 0
        for batch in small_batches(batches):
            for s in _sets(batch["text"]):
                held.append(s)
                size += len(s)
            if size >= FREQUENT_BLOCK:
                yield often(held)
                held, size = [], 0
        if held:
            yield often(held)

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), "shingle").limit(FREQUENT_ROWS).toPandas().sort_values("shingle")
    return top["shingle"].to_numpy(np.int64), top["n"].to_numpy(np.int64)


def _parities(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Packed bits; bit i is the parity of the hashes that are i modulo bits."""
    return np.packbits((np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8))


def _profiles(docs: DataFrame, frequent) -> DataFrame:
    """Per row: set size, class (hash of the set), bit sketch and the short lists it must be merged from.

    Two sketches differ in no more bits than the sets have elements apart. Sets
    too large for the common sketch also get a fine one, a bit for each element.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent.value
        seen: set[int] = set()
        for batch in small_batches(batches):
            sizes, classes, sketches, fine, rare, common = [], [], [], [], [], []
            for s in _sets(batch["text"]):
                cls = xxhash.xxh3_64_intdigest(s.tobytes()) >> 1
                sizes.append(len(s))
                classes.append(cls)
                sketches.append(_parities(s, 64 * SKETCH_LONGS).view(np.int64))
                fine.append(_parities(s, 1 << (len(s) - 1).bit_length()).tobytes() if len(s) > 64 * SKETCH_LONGS else None)
                short = common_short = s[:0].view(np.int64)
                if len(s) and cls not in seen:
                    seen.add(cls)
                    lists = len(s) - (PERCENT * len(s) + 99) // 100 + 1 + len(s) // SHINGLES_PER_OCCURRENCE
                    own = s.view(np.int64)
                    weight = np.zeros(len(s), np.int64)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                        weight = np.where(known[at] == own, counts[at], 0)
                    first = np.lexsort((own, weight))[:lists]
                    short, common_short = own[first][weight[first] == 0], own[first][weight[first] > 0]
                rare.append(short)
                common.append(common_short)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(fine, pa.binary())]
                + [pa.array(x, longs) for x in (sketches, rare, common)],
                names=["doc_id", "row", "n_shingles", "class", "fine", "sketch", "rare", "common"],
            )

    schema = "doc_id long, row long, n_shingles long, class long, fine binary, sketch array<long>, rare array<long>, common array<long>"
    return docs.select("doc_id", _row(docs).alias("row"), "text").mapInArrow(profile, schema)


def _row(docs: DataFrame) -> Column:
    """Tells rows apart whose doc_id is null or repeated; only equal rows share it."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _shortest(postings: DataFrame, classes: DataFrame) -> DataFrame:
    """Of each class's shared short lists, the shortest ones that every possible partner must be on."""
    # Shingles of one shared passage have equal lists, of which one serves for all.
    members = [F.bit_xor(F.xxhash64("class", F.lit(seed))) for seed in (0, 1)]
    lists = postings.groupBy("shingle").agg(F.count("*").alias("length"), members[0].alias("x"), members[1].alias("y"))
    lists = lists.groupBy("length", "x", "y").agg(F.min("shingle").alias("shingle"), F.count("*").alias("lists"))
    of_class = Window.partitionBy("class")
    # The smallest partner has PERCENT of the class's size, and so many occurrences are sure.
    sure = F.expr(f"({PERCENT} * n + 99) div 100 div {SHINGLES_PER_OCCURRENCE}")
    ranked = (
        postings.join(lists.select("shingle", "length", "lists"), "shingle")
        .join(classes.select("class", "n"), "class")
        .withColumn("shared", F.sum("lists").over(of_class))
        .where(F.col("shared") > sure)
        .withColumn("shorter", F.sum("lists").over(of_class.orderBy("length", "shingle").rowsBetween(Window.unboundedPreceding, 0)) - F.col("lists"))
    )
    return ranked.where(F.col("shorter") < F.col("shared") - sure).select("shingle", "class")


def _can_link() -> Column:
    """Exact bounds from set sizes and sketches; false only for pairs below the threshold."""
    low, high = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    apart = sum(F.bit_count(F.get("a.sketch", F.lit(i)).bitwiseXOR(F.get("b.sketch", F.lit(i)))) for i in range(SKETCH_LONGS))
    # At the threshold, 100 * common = PERCENT * union, so (100 + PERCENT) * apart <= (100 - PERCENT) * (na + nb).
    return (100 * low >= PERCENT * high) & ((100 + PERCENT) * apart <= (100 - PERCENT) * (low + high))


def _plausible(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The (u, v) pairs that the fine sketches of large sets leave possible."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y, n in zip(batch["fu"].to_pylist(), batch["fv"].to_pylist(), batch["n"].to_pylist(), strict=True):
                if x is None or y is None:
                    keep.append(True)
                    continue
                a, b = sorted((np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8)), key=len)
                # Parities modulo a smaller power of two are those of the halves together.
                apart = np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0)).sum()
                keep.append((100 + PERCENT) * int(apart) <= (100 - PERCENT) * n)
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    left, right = (classes.where("fine IS NOT NULL").select(F.col("class").alias(c), F.col("fine").alias(f"f{c}"), F.col("n").alias(f"n{c}")) for c in "uv")
    joined = pairs.join(left, "u", "left").join(right, "v", "left")
    return joined.select("u", "v", "fu", "fv", (F.col("nu") + F.col("nv")).alias("n")).mapInArrow(compare, "u long, v long")


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """The (u, v) pairs of classes whose sets reach the threshold."""
    nodes = pairs.select(F.explode(F.array("u", "v")).alias("class")).distinct()
    wanted = stored(nodes.join(classes.select("class", "rep"), "class").select("rep.row", "class"), "jaccard-texts")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield pa.RecordBatch.from_arrays([batch["class"], pa.array([s.tobytes() for s in _sets(batch["text"])], pa.binary())], names=["class", "set"])

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["su"], batch["sv"], strict=True):
                a, b = sorted((np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)), key=len)
                at = np.searchsorted(b, a)
                common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                keep.append(100 * common >= PERCENT * (len(a) + len(b) - common))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    texts = docs.select(_row(docs).alias("row"), "text").join(wanted, "row").select("class", "text")
    # Equal rows give the same set several times.
    sets = texts.mapInArrow(to_sets, "class long, set binary").dropDuplicates(["class"])
    left, right = (sets.select(F.col("class").alias(c), F.col("set").alias(f"s{c}")) for c in "uv")
    return pairs.join(left, "u").join(right, "v").select("u", "v", "su", "sv").mapInArrow(probe, "u long, v long")


def _grouped(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, row, n_shingles and first, the group's row with the smallest doc_id; null without shingles."""
    spark = docs.sparkSession
    frequent = spark.sparkContext.broadcast(_frequent(docs))
    profiles = stored(_profiles(docs, frequent), "jaccard-profiles")
    classes = stored(
        profiles.where("n_shingles > 0")
        .groupBy("class")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("rep"), F.first("n_shingles").alias("n"), F.min("sketch").alias("sketch"), F.min("fine").alias("fine")),
        "jaccard-classes",
    )

    def lists(name: str) -> DataFrame:
        return profiles.select(F.explode(name).alias("key"), F.col("class").alias("value"))

    merged = shared_keys(lists("rare"), text_partitions(docs)).unionByName(lists("common").distinct())
    shared = stored(merged.select(F.col("key").alias("shingle"), F.col("value").alias("class")), "jaccard-shared")
    postings = stored(_shortest(shared, classes), "jaccard-lists")
    a, b = (classes.select("class", F.struct("n", "sketch").alias(x)) for x in "ab")

    def candidates(pairs: DataFrame) -> DataFrame:
        left, right = a.withColumnRenamed("class", "u"), b.withColumnRenamed("class", "v")
        return pairs.join(left, "u").join(right, "v").where(_can_link()).select("u", "v")

    pivots = postings.groupBy("shingle").agg(F.min("class").alias("v"))
    starred = postings.join(pivots, "shingle").where("class <> v").select(F.col("class").alias("u"), "v").distinct()
    first = stored(_plausible(candidates(starred), classes).groupBy("u").agg(F.min("v").alias("v")), "jaccard-pivots")
    links = stored(_verified(first, classes, docs), "jaccard-links")
    component = connected_components(links)

    placed = stored(
        postings.join(component.withColumnRenamed("node", "class"), "class", "left").select(
            "shingle", "class", F.coalesce("component", "class").alias("component")
        ),
        "jaccard-placed",
    )
    open_lists = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    ends = placed.join(open_lists, "shingle")
    lists = ends.groupBy("class").agg(F.slice(F.array_sort(F.collect_list("shingle")), 1, LEAST_LISTS).alias("lists"))
    rest = ends.join(classes.select("class", "n", "sketch"), "class").join(lists, "class")
    a, b = (rest.select("shingle", F.struct("class", "component", "n", "sketch", "lists").alias(x)) for x in "ab")
    # Two texts on many lists together meet on the first only, if their least lists show it, else on all of them.
    first_shared = F.coalesce(F.array_min(F.array_intersect("a.lists", "b.lists")), "shingle") == F.col("shingle")
    across = (
        a.join(b, "shingle")
        .where((F.col("a.class") < F.col("b.class")) & (F.col("a.component") != F.col("b.component")) & _can_link() & first_shared)
        .select(F.col("a.class").alias("u"), F.col("b.class").alias("v"))
        .distinct()
    )
    more = _verified(stored(_plausible(across, classes), "jaccard-across"), classes, docs)
    component = stored(connected_components(links.unionByName(more)).withColumnRenamed("node", "class"), "jaccard-components")

    members = classes.select("class", "rep").join(component, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = members.groupBy("component").agg(F.min("rep").alias("first"))
    of_class = members.join(smallest, "component").select("class", "first")
    return profiles.join(of_class, "class", "left").select("doc_id", "row", "n_shingles", "first")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest doc_id reachable by links."""
    return _grouped(docs).select("doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """docs with one row of each near-duplicate group, that with the smallest doc_id.

    This holds for rows with null or repeated ids too. Texts without words stay.
    """

    def surplus() -> DataFrame:
        """Rows that go, and those to keep once that the table holds several times."""
        grouped = _grouped(docs).where("first IS NOT NULL")
        return grouped.groupBy("row", (F.col("row") == F.col("first.row")).alias("stays")).agg(F.count("*").alias("n")).where("n > 1 OR NOT stays")

    found = stored_alone(surplus, "jaccard-surplus")
    kept = docs.join(found, _row(docs) == found["row"], "left_anti")
    repeated = found.where("stays")
    if repeated.isEmpty():
        return kept
    return kept.unionByName(docs.join(repeated, _row(docs) == repeated["row"], "left_semi").dropDuplicates(["doc_id", "text"]))
