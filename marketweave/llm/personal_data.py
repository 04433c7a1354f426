"""Personal data by weak supervision: labelers vote, expectation-maximisation weighs them.

Candidates are found by pattern. Three labelers vote on each: a strict pattern
(checksums, ranges, digit counts), a gazetteer (known domains, dialling codes,
card issuers, address blocks) and the words before it. Only the counts of vote
patterns, a table of at most a few hundred rows, are needed to estimate how
reliable each labeler is and how likely each pattern is real. These
probabilities label the candidates softly, and a naive Bayes classifier over
votes and shape features, trained on their weighted counts, decides on spans that
the strict pattern alone doesn't confirm.

Strict matches of the four base kinds always stay. Positions count code points
of the text; ends are exclusive.

Defined results: null and empty texts have no spans; null ids and repeated rows
are judged row by row; other columns are ignored. If there are no candidates at
all, nothing is added to the base spans.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.llm.common import let, stored, total

KINDS = ("email", "ip", "card", "phone")

# A match can only begin at the edge of a run or where the last match ended, and
# runs are never given back, so the patterns stay linear on very long texts.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Looser forms that only count if the classifier accepts them.
SPOKEN_EMAIL = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}+(?: ?[\[(]dot[\])] ?[A-Za-z0-9-]{1,63}+)++"
LOCAL_PHONE = r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"

CONTEXT_CHARS = 40
BLOCK = 256

_CONTEXT = {
    "email": r"(?i)(mail|contact|write|reach|from|to)\W*$",
    "ip": r"(?i)(\bip|address|host|server|login|client)\W*$",
    "card": r"(?i)(card|visa|master|amex|credit|payment|account)\W*(no|number|nr)?\W*$",
    "phone": r"(?i)(phone|tel|call|mobile|fax|whatsapp|cell|dial)\W*$",
}
_AGAINST = r"(?i)(version|isbn|issn|order|invoice|section|chapter|release|build|doi|serial)\W*(no|number|nr)?\W*$"
_GAZETTEER = {
    "email": r"(?i)[.)\]] ?(com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu|in|jp|cn|br|ru|ch|at|be|pl|se|us|ca|au)$",
    "ip": r"^(?!0|10\.|127\.|169\.254\.|192\.168\.|22[4-9]|2[3-9][0-9])",
    "card": r"^(4|5[ -]?[1-5]|2[ -]?[2-7]|3[ -]?[47]|3[ -]?[068]|6)",
    "phone": r"^(\+(1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\()",
}


def _running(values: Column) -> Column:
    """Running totals, in blocks, so that long arrays don't cost their square."""

    def plain(part: Column) -> Column:
        none = F.array().cast("array<long>")
        return F.aggregate(part, none, lambda acc, x: F.concat(acc, F.array(F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0)) + x)))

    def joined(blocks: Column, before: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda b, i: F.transform(plain(b), lambda x: x + F.when(i > 0, F.get(before, i - 1)).otherwise(0))))

    cut = F.transform(F.sequence(F.lit(0), F.greatest(F.size(values) - 1, F.lit(0)), F.lit(BLOCK)), lambda at: F.slice(values, at + 1, F.lit(BLOCK)))
    return let(cut, lambda blocks: let(plain(F.transform(blocks, total)), lambda before: joined(blocks, before)))


def _matches(text: Column, pattern: str, needs: str) -> Column:
    """Structs of value, start, end and the text before, for each leftmost non-overlapping match."""
    kind = "array<struct<value:string,start:long,end:long,before:string>>"

    def spans(outside: Column, found: Column) -> Column:
        sizes = F.transform(found, lambda m, i: (F.length(m) + F.length(F.get(outside, i))).cast("long"))
        return let(
            _running(sizes),
            lambda ends: F.transform(
                found,
                lambda m, i: F.struct(
                    m.alias("value"),
                    (F.get(ends, i) - F.length(m)).alias("start"),
                    F.get(ends, i).alias("end"),
                    F.right(F.get(outside, i), F.lit(CONTEXT_CHARS)).alias("before"),
                ),
            ),
        )

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    some = let(found, lambda m: F.when(F.size(m) > 0, let(F.split(text, pattern), lambda outside: spans(outside, m))).otherwise(F.array().cast(kind)))
    return F.when(text.rlike(needs), some.cast(kind)).otherwise(F.array().cast(kind))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def weighed(digit: Column, i: Column) -> Column:
        twice = digit.cast("int") * 2
        return F.when(i % 2 == 0, digit.cast("int")).when(twice > 9, twice - 9).otherwise(twice).cast("long")

    return total(F.transform(F.split(F.reverse(digits), "(?!^)(?!$)"), weighed)) % 10 == 0


def _strict(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)
    if kind == "card":
        return let(_digits(value), lambda d: F.when(F.length(d).between(13, 19), _luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _voted(kind: str, spans: Column, base: bool) -> Column:
    def vote(s: Column) -> Column:
        before = s["before"]
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            (_strict(kind, s["value"]) if base else F.lit(False)).alias("strict"),
            s["value"].rlike(_GAZETTEER[kind]).alias("listed"),
            F.when(before.rlike(_AGAINST), F.lit(-1)).when(before.rlike(_CONTEXT[kind]), F.lit(1)).otherwise(F.lit(0)).alias("context"),
            F.least(F.length(_digits(s["value"])), F.lit(20)).alias("digits"),
            F.lit(base).alias("base"),
        )

    return F.transform(spans, vote)


def candidates(docs: DataFrame) -> DataFrame:
    """doc_id and its candidate spans with the labelers' votes and shape features."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.concat(
            _voted("email", _matches(text, EMAIL, "@"), True),
            _voted("ip", _matches(text, IP, r"[0-9]\.[0-9]"), True),
            _voted("card", _matches(text, CARD, r"[0-9][\x20-]?[0-9]"), True),
            _voted("phone", _matches(text, PHONE, r"\+[0-9]"), True),
            _voted("email", _matches(text, SPOKEN_EMAIL, r"[\[(]at[\])]"), False),
            _voted("phone", _matches(text, LOCAL_PHONE, r"[0-9][ .-][0-9]{4}"), False),
        ).alias("spans"),
    )


VOTES = ("strict", "listed", "context")


def reliabilities(counts: list[tuple[tuple, int]], rounds: int = 50) -> dict[tuple, float]:
    """Probability that each vote pattern is real, from the pattern counts alone.

    The two hidden classes start from the majority of votes; each round re-estimates
    every labeler's vote frequencies per class and then the classes.
    """
    real = {p: 0.9 if p[0] or (p[1] and p[2] > 0) else 0.1 for p, _ in counts}
    for _ in range(rounds):
        mass = {c: sum(n * (real[p] if c else 1 - real[p]) for p, n in counts) for c in (0, 1)}
        rates = {}
        for p, n in counts:
            for labeler, vote in enumerate(p):
                for c in (0, 1):
                    rates[labeler, vote, c] = rates.get((labeler, vote, c), 0.1) + n * (real[p] if c else 1 - real[p])
        for p, _ in counts:
            odds = math.log((mass[1] + 1) / (mass[0] + 1))
            odds += sum(math.log(rates[i, v, 1] / (mass[1] + 0.3)) - math.log(rates[i, v, 0] / (mass[0] + 0.3)) for i, v in enumerate(p))
            real[p] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
    return real


FEATURES = (*VOTES, "digits")


def train(spans: DataFrame) -> dict[tuple, float]:
    """Log odds by (kind, feature, value), and by (kind, "", "") for the kind itself.

    Both statistics are counts over all candidates, grouped by features of fixed
    range, so what reaches the driver has a fixed bound.
    """
    table = [r.asDict() for r in spans.groupBy("kind", *FEATURES).count().collect()]
    odds: dict[tuple, float] = {}
    for kind in {r["kind"] for r in table}:
        rows = [r for r in table if r["kind"] == kind]
        counts: dict[tuple, int] = {}
        for r in rows:
            pattern = tuple(r[v] for v in VOTES)
            counts[pattern] = counts.get(pattern, 0) + r["count"]
        real = reliabilities(list(counts.items()))
        weight = {True: 1.0, False: 1.0}
        by_value: dict[tuple, list[float]] = {}
        for r in rows:
            p = real[tuple(r[v] for v in VOTES)]
            weight[True] += p * r["count"]
            weight[False] += (1 - p) * r["count"]
            for feature in FEATURES:
                held = by_value.setdefault((feature, str(r[feature]).lower()), [0.5, 0.5])
                held[0] += p * r["count"]
                held[1] += (1 - p) * r["count"]
        odds[kind, "", ""] = math.log(weight[True] / weight[False])
        odds |= {(kind, *k): math.log(a / weight[True]) - math.log(b / weight[False]) for k, (a, b) in by_value.items()}
    return odds


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, `base` (strict spans) and `spans` (those and the accepted others).

    Each span is a struct of kind (a position in KINDS), start and end, in that order.
    """
    found = stored(candidates(docs), "personal-data")
    odds = train(found.select(F.explode("spans").alias("s")).select("s.*"))
    table = F.create_map(*[F.lit(x) for (kind, *key), v in odds.items() for x in (":".join(map(str, (kind, *key))), v)]) if odds else F.create_map().cast("map<string,double>")

    def score(s: Column) -> Column:
        terms = [F.concat_ws(":", s["kind"].cast("string"), F.lit(f), s[f].cast("string")) for f in FEATURES]
        terms.append(F.concat(s["kind"].cast("string"), F.lit("::")))
        return sum(F.coalesce(F.try_element_at(table, t), F.lit(0.0)) for t in terms)

    def places(spans: Column) -> Column:
        return F.array_sort(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))

    base = F.filter("spans", lambda s: s["strict"])
    # What a strict pattern has already judged isn't tried again; an added span may not overlap a strict one.
    added = F.filter(
        "spans", lambda s: ~s["base"] & (score(s) > 0) & ~F.exists("strict", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    )
    return found.withColumn("strict", base).select("doc_id", places(F.col("strict")).alias("base"), places(F.concat("strict", added)).alias("spans"))


def as_text(spans: Column) -> Column:
    """kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
