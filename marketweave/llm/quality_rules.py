"""Quality rules as a bitmask ledger.

`rule_ledger` measures every document once and stores, beside the measurements,
one long in which bit i says that rule i failed. A policy is a set of rules:
applying another policy version, or asking what a rule costs (`ablation`), is
bit arithmetic over the stored ledger and never reads a text again.

Everything is DataFrame expressions inside one row, so the ledger needs no
shuffle whatever the sizes of sources or documents.

Defined results: a null or empty text has no words and fails `few_words`; null
ids and repeated rows are measured like any other row. `apply_policy` returns all
columns untouched; `rule_ledger` replaces columns named like one of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketweave.llm.common import SPACES, let, total, words_of

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters")

# Rule i owns bit i. New rules go to the end, so that stored ledgers stay valid.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_lines >= 4 AND 2 * n_dup_lines > n_lines",
    "few_letters": "2 * n_letters < word_chars",
}

# Versions are never edited: a changed policy is a new entry.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "word_length", "symbols", "repeated_lines", "few_letters"),
}


def policy_mask(policy: str) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Window hashes are packed with their position into one long and sorted, so
    equal windows become neighbours: n log n, also for very long texts.
    """

    def covered(positions: Column) -> Column:
        return total(
            F.transform(positions, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(positions, i + 1), p + 3) - p))
        )

    def packed(windows: Column, mask: Column) -> Column:
        high = F.bitwise_not(mask)

        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a.bitwiseXOR(b).bitwiseAND(high) == 0, F.lit(False))

        keys = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(high).bitwiseOR(i.cast("long"))))
        repeated = let(
            keys, lambda k: F.filter(k, lambda x, i: same(x, F.get(k, i + 1)) | (F.when(i > 0, same(x, F.get(k, i - 1))).otherwise(False)))
        )
        return let(F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask))), covered)

    def count(windows: Column) -> Column:
        # All bits that a position can need are kept free below the hash.
        mask = F.expr("1L") * F.pow(F.lit(2), F.length(F.bin(F.size(windows).cast("long")))).cast("long") - 1
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            let(mask, lambda m: packed(windows, m))
        )

    windows = let(
        words,
        lambda w: F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))
        ),
    )
    return let(windows, count)


def rule_ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with every measurement and `failed_rules`, the long of failure bits."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = (
        docs.withColumn("_words", words_of(F.col(text_col)))
        .withColumn("_lines", lines)
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.regexp_replace(text, SPACES, "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "n_letters": F.length(F.regexp_replace(text, r"[\x00-\x40\x5B-\x60\x7B-\x7F]+", "")).cast("long"),
                "n_repeat_words": _repeat_words(F.col("_words")),
            }
        )
        .drop("_words", "_lines")
    )
    bits = [F.when(F.expr(test), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, test in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed_rules", failed)


def violates(policy: str) -> Column:
    """Whether a ledger row fails any rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) != 0


def apply_policy(docs: DataFrame, policy: str = "v1", text_col: str = "text") -> DataFrame:
    """The rows of docs that the policy keeps, with the columns of docs."""
    rows = docs.select(F.struct("*").alias("_row"), F.col(text_col).alias("text"))
    return rule_ledger(rows).where(~violates(policy)).select("_row.*")


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of the policy: rows that fail it, and rows that only it rejects.

    Rows are first counted per distinct bitmask, of which there are few, so the
    rules are compared over a handful of rows.
    """
    mask = F.lit(policy_mask(policy)).cast("long")
    names = list(RULES)
    by_mask = ledger.groupBy(F.col("failed_rules").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        by_mask.withColumn("r", F.explode(rules))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only_this"),
        )
    )
