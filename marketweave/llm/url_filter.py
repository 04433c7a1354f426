"""URL rules as one bit-parallel wildcard automaton.

Every glob is a row of states packed into 64-bit words; reading one byte moves
all globs of all URLs of a batch at once: shift, mask by the byte, and keep the
states of wildcards that accept it. In a glob, `*` is any run without a slash,
`**` any run, `?` one byte; everything else stands for itself.

A URL is judged as "." + host + path, so `*.example.net/en/**` fits the host and
its subdomains. The matching glob with the most literal bytes decides.

Defined results: null URLs and URLs without "://" have an empty host and path and
fit no domain rule; repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOMAIN_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

# For URLs that no domain rule fits. A pattern for hosts stands twice: for URLs without a path and with one.
# Below a first label, "ad" needs two more labels after it, as ad.jp is a registry of networks.
PATTERNS = (
    ("allow", "**"),
    ("block", ".ad.**"),
    ("block", "*.ad.*.*"),
    ("block", "*.ad.*.*/**"),
    ("block", ".ads.**"),
    ("block", ".tracker.**"),
    ("block", "*casino*"),
    ("block", "*casino*/**"),
    ("block", "*adult*"),
    ("block", "*adult*/**"),
    ("block", "**/ads/**"),
    ("block", "**/wp-login.php"),
    ("block", "**.exe"),
    ("block", "**.zip"),
)


def domain_glob(rule: str) -> str:
    """The glob of a host/path rule: the host, its subdomains, and every path that starts with the rule's."""
    return f"*.{rule}**"


@dataclass
class Automaton:
    """States of all globs; a glob of m tokens owns m + 1 neighbouring bits, the first being its start."""

    globs: tuple[str, ...]

    def __post_init__(self):
        steps, loops, self.weights, at = [], [], [], 0
        starts, ends = [], []
        for glob in self.globs:
            starts.append(at)
            raw, i, literals = glob.encode(), 0, 0
            while i < len(raw):
                if raw[i : i + 1] == b"*":
                    wide = raw[i + 1 : i + 2] == b"*"
                    loops.append((at, wide))
                    i += 1 + wide
                    continue
                at += 1
                steps.append((at, None if raw[i : i + 1] == b"?" else raw[i]))
                literals += raw[i : i + 1] != b"?"
                i += 1
            ends.append(at)
            self.weights.append(literals)
            at += 1
        words = at // 64 + 1
        step = np.zeros((256, words), np.uint64)
        loop = np.zeros((256, words), np.uint64)
        for state, byte in steps:
            step[slice(None) if byte is None else byte, state // 64] |= np.uint64(1 << state % 64)
        for state, wide in loops:
            accepts = np.arange(256) != (-1 if wide else ord("/"))
            loop[accepts, state // 64] |= np.uint64(1 << state % 64)
        self.step, self.loop, self.ends = step, loop, np.array(ends)
        self.start = np.zeros(words, np.uint64)
        for state in starts:
            self.start[state // 64] |= np.uint64(1 << state % 64)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """A row per text, a column per glob: whether the glob fits the whole text."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        offsets = (np.cumsum(sizes) - sizes)[order]
        data = np.frombuffer(b"".join(texts), np.uint8)
        states = np.tile(self.start, (len(texts), 1))
        for i in range(int(sizes.max(initial=0))):
            alive = int(np.searchsorted(-sizes[order], -i, side="left"))
            now, byte = states[:alive], data[offsets[:alive] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            states[:alive] = (moved & self.step[byte]) | (now & self.loop[byte])
        fits = np.zeros((len(texts), len(self.ends)), bool)
        fits[order] = (states[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1)
        return fits


def filter_urls(pages: DataFrame, rules=DOMAIN_RULES, patterns=PATTERNS) -> DataFrame:
    """Per page: page_id, host, path, the domain rule that decided (or null) and the verdict."""
    verdicts = [v for v, _ in (*rules, *patterns)]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton(tuple(domain_glob(r) for _, r in rules) + tuple(p for _, p in patterns))
        # Any domain rule goes before all patterns; then the longest glob.
        rank = np.array(automaton.weights) + np.where(np.arange(len(verdicts)) < len(rules), 1 << 40, 0) + 1
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [b"." + (h + p).encode() for h, p in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)]
            fits = automaton.matches(texts) * rank
            best, found = fits.argmax(axis=1), fits.max(axis=1) > 0
            rule = [rules[b][1] if f and b < len(rules) else None for b, f in zip(best, found, strict=True)]
            verdict = [verdicts[b] if f else "allow" for b, f in zip(best, found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["host"], batch["path"], pa.array(rule, pa.string()), pa.array(verdict)],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    rest = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, upper.lower())
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(
        judge, "page_id long, host string, path string, rule string, verdict string"
    )
