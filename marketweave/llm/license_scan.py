"""License scan: MinHash bands retrieve notices, exact containment confirms them.

Notices are compared by their five-word shingles, lower-cased; a notice of fewer
words is one shingle as long as itself, so it counts wherever these words stand. A
window as long as the notice and a quarter, moved by a quarter, holds any
occurrence whole. Each of 20 bands is one MinHash; a window that holds the notice
shares at least a third of its shingles even for the shortest one, so all bands
miss it with a probability under 0.0004. Retrieved windows count if they hold at
least 0.8 of the notice's shingles.

Every notice has a marker word, such as "license", in over a fifth of its
shingles, so no match is possible without one, and only windows around marker
words are hashed. Full license texts are found by a name or passage that they hold.

SPDX lines name their licenses by identifier, so these are read as they stand.

Defined results: null, empty and notice-free texts give no rows; rows that share
a doc_id are joined to one result; a family such as GPL is not given for the words
that name one of its versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketweave.llm.common import let

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 20
MARKERS = (
    *("license", "licensed", "licence", "licensor", "copyright", "permission", "granted", "binary", "redistribution", "redistributions"),
    *("rights", "domain", "warranty", "distribute", "commons", "cc", "cc0", "gpl"),
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Usual public notices; several may stand for one license.
NOTICES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("Apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person"),
    ("GPL", "GNU General Public License"),
    ("GPL", "GNU GPL"),
    *((f"GPL-{v}.0", f"GNU General Public License{by}{v}") for v in (2, 3) for by in (", version ", " v")),
    ("LGPL", "GNU Lesser General Public License"),
    ("LGPL", "GNU Library General Public License"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3"),
    ("AGPL", "GNU Affero General Public License"),
    ("AGPL-3.0", "GNU Affero General Public License, version 3"),
    ("MPL", "Mozilla Public License"),
    ("MPL-2.0", "Mozilla Public License, version 2.0"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("EPL", "Eclipse Public License"),
    ("BSL-1.0", "Boost Software License"),
    ("Zlib", "zlib License"),
    ("ISC", "ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any"),
    ("BSD", "Redistribution and use in source and binary forms, with or without"),
    ("BSD", "BSD License"),
    ("BSD", "BSD 2-Clause License"),
    ("BSD", "BSD 3-Clause License"),
    *((f"CC-{code}", f"Creative Commons {name}") for code, name in _CREATIVE_COMMONS.items()),
    *((f"CC-{code}-{v}", f"{by} {v}") for code, name in _CREATIVE_COMMONS.items() for v in ("2.0", "2.5", "3.0", "4.0") for by in (f"CC {code}", f"Creative Commons {name}")),
    ("CC0-1.0", "CC0 1.0"),
    ("CC0-1.0", "waived all copyright and related or neighboring rights"),
    ("public-domain", "is in the public domain"),
    ("public-domain", "released into the public domain"),
    ("public-domain", "dedicated to the public domain"),
    ("reserved", "All rights reserved."),
)

# Names whose words also begin those of a more exact license, and how many words apart both may start.
FAMILIES = ("GPL", "LGPL", "AGPL", "MPL", *(f"CC-{code}" for code in _CREATIVE_COMMONS))
NEAR_WORDS = 12

_SPDX_TAG = r"(?i)(?<![\p{L}\p{N}])spdx[^\p{L}\p{N}]+license[^\p{L}\p{N}]+identifier(?![\p{L}\p{N}])"
_SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9+])?"
_SPDX_LICENSES = rf"^[^\p{{L}}\p{{N}}\n:]*:[^\p{{L}}\p{{N}}\n]*({_SPDX_ID}(?:[ )]+(?:AND|OR|WITH)[ (]+{_SPDX_ID})*)"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, notice_words: Column) -> Column:
    """Hashed shingles of the length used for a notice of so many words."""
    length = F.least(notice_words, F.lit(SHINGLE_WORDS))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, length))))


def _bands(shingles: Column) -> Column:
    def band(number: int) -> Column:
        return F.struct(F.lit(number).alias("band"), F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(number)))).alias("least"))

    return F.array(*map(band, range(BANDS)))


def notices(spark: SparkSession) -> DataFrame:
    """The notices with their number of words and shingles."""
    table = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(NOTICES)], "notice int, license string, text string")
    return table.withColumn("words", _words(F.col("text"))).select("notice", "license", "words", F.size("words").alias("n"), _shingles(F.col("words"), F.size("words")).alias("shingles"))


def _spdx_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, license, containment, word) for each license that an SPDX line names."""
    tagged = docs.select("doc_id", "text").where(F.col("text").rlike(_SPDX_TAG)).select("doc_id", F.split("text", _SPDX_TAG).alias("parts"), _words(F.col("text")).alias("words"))
    tag = F.array(*map(F.lit, ("spdx", "license", "identifier")))
    spots = F.filter(F.transform("words", lambda w, i: F.when((w == "spdx") & (F.slice("words", i + 1, F.lit(3)) == tag), i)), lambda i: i.isNotNull())
    lines = tagged.select("doc_id", F.explode(F.arrays_zip(spots.alias("word"), F.slice("parts", F.lit(2), F.size("parts")).alias("rest"))).alias("line"))
    # What follows WITH is an exception to a license.
    named = F.regexp_replace(F.regexp_extract("line.rest", _SPDX_LICENSES, 1), r"WITH[ (]+[^ )]+", "")
    names = F.array_except(F.regexp_extract_all(named, F.lit(_SPDX_ID), F.lit(0)), F.array(F.lit("AND"), F.lit("OR")))
    return lines.select("doc_id", F.explode(names).alias("license"), F.lit(1.0).alias("containment"), F.col("line.word").alias("word"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, license, containment, word) for each license found: its best match and where that starts."""
    known = notices(docs.sparkSession)
    lengths = sorted(r[0] for r in known.select("n").distinct().collect())
    marked = docs.select("doc_id", "text").where(F.lower("text").rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(MARKERS)})(?![\p{{L}}\p{{N}}])")).select("doc_id", _words(F.col("text")).alias("words"))
    markers = F.array(*map(F.lit, MARKERS))
    places = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(markers, w), i)), lambda i: i.isNotNull())

    def starts(at: Column, n: int) -> Column:
        step = -(-n // 4)
        span = n + step
        first = F.floor((at - span) / step).cast("int") + 1
        return F.transform(F.sequence(F.greatest(first, F.lit(0)), F.floor(at / step).cast("int")), lambda k: F.struct((k * step).alias("word"), F.lit(span).alias("span"), F.lit(n).alias("n")))

    spots = F.array_distinct(F.flatten(F.flatten(F.transform("places", lambda p: F.array(*[starts(p, n) for n in lengths])))))
    windows = (
        marked.withColumn("places", places)
        .select("doc_id", "words", F.explode(spots).alias("w"))
        .select("doc_id", "w.word", "w.n", let(F.slice("words", F.col("w.word") + 1, F.col("w.span")), lambda held: _shingles(held, F.col("w.n"))).alias("held"))
    )
    banded = known.select("notice", "n", F.explode(_bands(F.col("shingles"))).alias("b")).select("notice", "n", "b.band", "b.least")
    retrieved = (
        windows.select("*", F.explode(_bands(F.col("held"))).alias("b"))
        .select("doc_id", "word", "n", "held", "b.band", "b.least")
        .join(F.broadcast(banded), ["n", "band", "least"])
        .select("doc_id", "word", "held", "notice")
    )
    share = F.size(F.array_intersect("held", "shingles")) / F.size("shingles")
    found = (
        retrieved.join(F.broadcast(known.select("notice", "license", "shingles")), "notice")
        .select("doc_id", "license", share.alias("containment"), "word")
        .where(F.col("containment") >= CONTAINMENT)
        .unionByName(_spdx_lines(docs))
    )
    near = F.collect_set("license").over(Window.partitionBy("doc_id").orderBy("word").rangeBetween(-NEAR_WORDS, NEAR_WORDS))
    exact = F.exists("near", lambda other: other.startswith(F.concat("license", F.lit("-"))))
    return (
        found.withColumn("near", near)
        .where(~(F.col("license").isin(*FAMILIES) & exact))
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", (-F.col("word")).alias("word"))).alias("best"))
        .select("doc_id", "license", "best.containment", (-F.col("best.word")).alias("word"))
    )
