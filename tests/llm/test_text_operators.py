"""Text operators against plain-Python definitions, on small made-up texts with odd rows."""

import base64
import hashlib
import random
import re
import struct
import zipfile
import zlib
from io import BytesIO

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketweave.llm import (
    components,
    decontamination,
    jaccard_join,
    license_scan,
    line_dedup,
    packing,
    personal_data,
    quality_rules,
    substring_dedup,
    url_filter,
    web_archive,
)

VOCABULARY = [f"{a}{b}{c}" for a in "bdfgklmnpr" for b in "aeiou" for c in "nrstlm"] + ["é", "ß", "THE", "the", "naïve", "☃"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, n_words string"


def made_up_texts() -> list:
    """Random prose with copies, near copies, shared passages, repeated lines and odd texts."""
    rnd = random.Random(7)
    prose = lambda n: " ".join(rnd.choice(VOCABULARY) for _ in range(n))
    passage, line = prose(60), prose(12)
    texts = [None, "", " \t\n ", "one", "one", "a b c d", "x" * 70_000, "go " * 9000]
    for _ in range(40):
        body = prose(rnd.randint(5, 200)).split(" ")
        texts.append(" ".join(body))
        for _ in range(rnd.choice([0, 0, 1, 4])):
            copy = list(body)
            for _ in range(rnd.randint(0, max(1, len(body) // 60))):
                copy[rnd.randrange(len(copy))] = rnd.choice(VOCABULARY)
            texts.append(" ".join(copy))
        if rnd.random() < 0.4:
            texts.append(f"{prose(9)}\n{passage} {prose(5)}\n{line}\n{line[:-1]}\n\n{line[:8]}Z{line[9:]}")
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 3 else "en", None, None, i % 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def benchmark(spark, texts):
    long = [t for t in texts if t and len(t.split()) > 80]
    items = [(1, " ".join(long[0].split()[10:40])), (2, " ".join(long[3].split()[:13]).upper()), (10, "A b, C; d"), (3, None), (4, ""), (5, long[0])]
    return spark.createDataFrame(items, "item_id long, text string")


def words(text):
    return (text or "").encode().split()


def lowered(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_passages_of_earlier_documents_are_cut(docs, texts):
    first, want = {}, {}
    for i, text in enumerate(texts):
        w = words(text)
        hit = [False] * len(w)
        for a in range(len(w) - 49):
            if first.setdefault(tuple(w[a : a + 50]), i) < i:
                hit[a : a + 50] = [True] * 50
        kept = b" ".join(x for x, h in zip(w, hit, strict=True) if not h)
        want[i] = (len(w), sum(hit), hashlib.sha256(kept).hexdigest())
    assert any(v[1] for v in want.values())
    assert {r[0]: tuple(r[1:]) for r in substring_dedup.remove_repeated(docs).collect()} == want


def test_measurements_match_their_definitions(docs, texts):
    for r in quality_rules.rule_ledger(docs).collect():
        text = texts[r.doc_id] or ""
        w = words(text)
        windows = [tuple(w[a : a + 3]) for a in range(len(w) - 2)]
        count = {x: 0 for x in windows}
        for x in windows:
            count[x] += 1
        covered = {a + k for a, x in enumerate(windows) if count[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(len(x.decode()) for x in w), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_policies_and_ablation_read_only_the_ledger(docs):
    ledger = quality_rules.rule_ledger(docs)
    for row in quality_rules.ablation(ledger, "base").collect():
        bit = 1 << list(quality_rules.RULES).index(row.rule)
        failed = [r[0] & quality_rules.policy_mask("base") for r in ledger.select("failed_rules").collect()]
        assert row.n_failed == sum(bool(x & bit) for x in failed)
        assert row.n_only_this == sum(x == bit for x in failed)


def test_policy_keeps_columns_that_clash(docs):
    kept = quality_rules.apply_policy(docs)
    assert kept.columns == docs.columns
    assert {r.n_words for r in kept.select("n_words").collect()} == {"x"}


def test_contamination_matches_window_search(docs, texts, benchmark):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    items = {str(r.item_id): split(r.text) for r in benchmark.collect()}
    for r in decontamination.contamination(docs, benchmark).collect():
        w, hit, found = split(texts[r.doc_id]), set(), []
        for item, own in items.items():
            n = min(13, len(own))
            tests = {tuple(own[a : a + n]) for a in range(len(own) - n + 1)} if n else set()
            at = [a for a in range(len(w) - n + 1) if tuple(w[a : a + n]) in tests]
            hit |= {a + k for a in at for k in range(n)}
            found += [item] if at else []
        assert (r.n_words, r.n_hit, r.item_ids) == (len(w), len(hit), sorted(found))
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_greek_capitals_match_before_any_separator(spark):
    passage = [f"{letter}ΟΣ" for letter in "ΑΒΓΔΕΖΗΘΙΚΛΜΝ"]
    item = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    text = spark.createDataFrame([(1, ".".join(passage))], "doc_id long, text string")
    assert [(r.n_hit, r.contaminated) for r in decontamination.contamination(text, item).collect()] == [(13, True)]


def test_near_duplicates_are_exact(docs, texts):
    sets = []
    for text in texts:
        w = words(lowered(text))
        sets.append({tuple(w[a : a + 5]) for a in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group)


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    rnd = random.Random(3)
    first, second, third = (" ".join(rnd.choice(VOCABULARY) for _ in range(120)) for _ in range(3))
    rows = [(1, first), (1, second), (1, first), (2, first + " end"), (None, second), (None, third), (None, third), (None, "end " + third), (4, " "), (4, " "), (5, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    got = [tuple(r) for r in jaccard_join.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted(
        [(1, 116, 1)] * 3 + [(2, 117, 1), (None, 116, 1), (None, 116, None), (None, 116, None), (None, 117, None), (4, 0, 4), (4, 0, 4), (5, 0, 5)], key=str
    )
    kept = jaccard_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    left = [(r.doc_id, r.text) for r in kept.collect()]
    assert left.count((1, first)) == left.count((1, second)) == 1
    assert sum(t in (third, "end " + third) for _, t in left if t) == 1
    assert len(left) == 6


def test_long_texts_that_share_passages_link_only_at_the_threshold(spark):
    rnd = random.Random(5)
    prose = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    passages = [prose(150) for _ in range(6)]
    texts = [sum(rnd.sample(passages, 4), []) + prose(rnd.choice([60, 100, 160, 400])) for _ in range(60)]
    body = prose(1500)
    texts += [body[:cut] + prose(1500 - cut) for cut in range(1200, 1500, 12)]
    sets = [{tuple(t[a : a + 5]) for a in range(len(t) - 4)} for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == dict(enumerate(group)) and 30 < len(set(group)) < len(group)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "u long, v long")
    got = dict(components.connected_components(edges).collect())
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def within_one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    return a == b or (len(a) == len(b) and sum(x != y for x, y in zip(a, b, strict=True)) == 1) or (len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a))))


def test_lines_within_one_edit_of_an_earlier_line_go(docs, texts):
    lines = [((i, k), x) for i, t in enumerate(texts) for k, x in enumerate((t or "").split("\n")) if len(x) < 9000 and (len(x) >= 30 or re.search(r"[^\W_]", x))]
    same = lambda a, b: a == b or abs(len(a) - len(b)) < 2 and within_one_edit(a, b)
    want = {}
    for n, (place, line) in enumerate(lines):
        earlier = next((p for p, x in lines[:n] if same(x, line)), None)
        if earlier:
            want[place] = earlier
    got = {(r.doc_id, r.line_no): (r.kept_doc_id, r.kept_line_no) for r in line_dedup.repeated_lines(docs).collect()}
    assert got == want and want


def test_short_lines_take_part_and_layout_stays(spark):
    texts = ["Read more\n}\n\nPage 1\na", "Page 12\nread more\n}\n\nReed mare", "Read more\nb"]
    kept = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {0: texts[0], 1: "}\n\nReed mare"}


def test_packed_pieces_rebuild_every_document(docs, texts):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs).collect()
    filled = {}
    for p in pieces:
        ids = [*tokenizer.encode(texts[p.doc_id] or "", add_special_tokens=False).ids, 0]
        part = ids[p.start : p.start + p.length]
        assert (p.doc_tokens, p.ids_crc32) == (len(ids), zlib.crc32(struct.pack(f"<{len(part)}I", *part)))
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i in range(len(filled)):
        at = 0
        for offset, length in sorted(filled[i]):
            assert offset == at
            at += length
        assert at == 1024 or i == len(filled) - 1
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())


def test_special_strings_and_long_white_space_tokenise(spark):
    odd = spark.createDataFrame([(1, "a<|endoftext|>b"), (2, " " * 300_000 + "x")], "doc_id long, text string")
    rows = {r.doc_id: r.doc_tokens for r in packing.pack(odd).collect()}
    assert rows[1] == 4 and rows[2] > 1


def test_personal_data_positions(spark):
    # Addresses, numbers and cards are made up; the card number only passes its checksum.
    made_up = [
        (1, "ß☃ write to a.b@mail.example.com_x@y.org or +1 (202) 555-0143, ip 10.0.0.256 10.0.0.25.7.8.9.1"),
        (2, "card 4539 5787-6362 1486 and 1234567890123 " + "7 " * 5000),
        (3, None),
        (4, "x" * 50_000 + "@nowhere"),
        (5, "1.2.3.4 " * 700),
    ]
    found = personal_data.find_personal_data(spark.createDataFrame(made_up, "doc_id long, text string"))
    got = {r[0]: r[1] for r in found.select("doc_id", personal_data.as_text(F.col("base"))).collect()}
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) < 256 for x in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    for i, text in made_up:
        if i != 4:
            assert got[i] == ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in kinds.items() for m in re.finditer(p, text or "") if ok(m[0]))
    assert got[4] == ""


def test_votes_of_agreeing_labelers_win():
    real = personal_data.reliabilities([((True, True, 1), 50), ((True, True, 0), 40), ((False, False, 0), 60), ((False, True, 1), 5)])
    assert real[True, True, 1] > 0.9 and real[True, True, 0] > 0.9 and real[False, False, 0] < 0.1


def test_urls_follow_the_longest_domain_rule(spark):
    urls = ["http://A.Example.net/en/1?q", "https://example.net/de/", "ftp://net", "x://notexample.com/de/", "http://b.example.com/de/x", "http://org/fr/", "nothing", None, "http://a.net?x=/en/", "http://e.org/x.net/"]
    got = {r.page_id: tuple(r[1:]) for r in url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1][2:] == ("net/", "block")
    assert [got[i][2] for i in (2, 3, 6, 7, 8, 9)] == [None] * 6
    assert got[4][2:] == ("example.com/de/", "block") and got[5][2:] == ("org/fr/", "allow")
    assert got[6][:2] == got[7][:2] == ("", "")


def test_every_pattern_blocks_its_urls(spark):
    blocked = {
        ".ad.**": "https://ad.example.org",
        "*.ad.*.*": "https://eu.ad.example.org?x=1",
        "*.ad.*.*/**": "https://eu.ad.example.org/a",
        ".ads.**": "https://ads.example.org/",
        ".tracker.**": "https://tracker.example.org",
        "*casino*": "https://bestcasino.example?x=1",
        "*casino*/**": "https://bestcasino.example/a/b",
        "*adult*": "https://adult.example",
        "*adult*/**": "https://www.adult.example/",
        "**/ads/**": "https://example.org/ads/1",
        "**/wp-login.php": "https://example.org/blog/wp-login.php",
        "**.exe": "https://example.org/a.exe",
        "**.zip": "https://example.org/a.zip",
    }
    assert list(blocked) == [p for verdict, p in url_filter.PATTERNS if verdict == "block"]
    allowed = ["https://www.network.ad.jp/a", "https://example.org/casino", "https://road.example.org/", "https://example.org/x.ad.b.c"]
    pages = spark.createDataFrame(list(enumerate([*blocked.values(), *allowed])), "page_id long, url string")
    rows = sorted(url_filter.filter_urls(pages, rules=()).collect())
    assert [r.verdict for r in rows] == ["block"] * len(blocked) + ["allow"] * len(allowed)
    fits = url_filter.Automaton(tuple(blocked)).matches([f".{r.host}{r.path}".encode() for r in rows[: len(blocked)]])
    assert fits.diagonal().all()


def test_automaton_agrees_with_regular_expressions():
    rnd = random.Random(3)
    globs = tuple("".join(rnd.choice(["a", "b", "/", "?", "*", "**"]) for _ in range(rnd.randint(1, 9))).replace("***", "**") for _ in range(60))
    texts = ["".join(rnd.choice("ab/") for _ in range(rnd.randint(0, 9))) for _ in range(200)]
    regex = [re.compile("".join({"**": ".*", "*": "[^/]*", "?": "."}.get(t, re.escape(t)) for t in re.findall(r"\*\*|.", g)), re.S) for g in globs]
    got = url_filter.Automaton(globs).matches([t.encode() for t in texts])
    assert got.tolist() == [[bool(r.fullmatch(t)) for r in regex] for t in texts]


def test_archives_give_back_every_page(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 100_000, "\r\n\r\nWARC/1.1\r\n"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a/{i}\r\nX: y", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    archives = web_archive.write_archives(pages, f"file://{tmp_path}/archives", archive_bytes=300)
    got = {r.page_id: r for r in web_archive.read_archives(archives).collect()}
    for i, text in enumerate(html):
        data = (text or "").encode()
        first = next(k for k, h in enumerate(html) if (h or "") == (text or ""))
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", first))
        assert got[i].payload == ((text or "") if first == i else None)


def test_zip64_directory_is_read():
    data = BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        with z.open("big", "w", force_zip64=True) as f:
            f.write(b"hello")
        z.writestr("packed", "x" * 99, zipfile.ZIP_DEFLATED)
    plain = data.getvalue()
    # The same archive with its end record moved to the ZIP64 one, as for over 65,535 members.
    end = plain.rindex(b"PK\x05\x06")
    count, size, at = struct.unpack("<HII", plain[end + 10 : end + 20])
    wide = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, count, count, size, at) + struct.pack("<4sIQI", b"PK\x06\x07", 0, end, 1)
    large = plain[:end] + wide + b"PK\x05\x06" + b"\0" * 4 + b"\xff" * 12 + b"\0" * 2
    for raw in (plain, large):
        ((name, (offset, n)),) = web_archive.members(lambda n, at, raw=raw: raw[at : at + n], len(raw)).items()
        assert (name, raw[offset : offset + n]) == ("big", b"hello")


def test_licenses_are_found_in_running_text(spark, texts):
    filler = " ".join(["lorem"] * 40)
    rows = [(i, f"{filler} {notice} {filler}") for i, (_, notice) in enumerate(license_scan.NOTICES)]
    rows += [(100, None), (101, ""), (102, "a license is a license"), (103, filler)]
    got = {(r.doc_id, r.license) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(i, name) for i, (name, _) in enumerate(license_scan.NOTICES)}


def test_short_notices_count_by_themselves(spark):
    # These texts are made up for the test.
    cases = {
        "(c) Example Press. All rights reserved.": {"reserved"},
        "Licensed under the MIT License": {"MIT"},
        "see the BSD license for details": {"BSD"},
        "under the GNU Lesser General Public License": {"LGPL"},
        "GNU AFFERO GENERAL PUBLIC LICENSE\nVersion 3, 19 November 2007": {"AGPL-3.0"},
        "subject to the terms of the Mozilla Public License, v. 2.0.": {"MPL-2.0"},
        "Permission to use, copy, modify, and/or distribute this software for any purpose": {"ISC"},
        "marked with CC0 1.0 Universal": {"CC0-1.0"},
        "Creative Commons Attribution-ShareAlike 3.0 Unported": {"CC-BY-SA-3.0"},
        "GNU General Public License" + " word" * 40 + " GNU General Public License, version 3": {"GPL", "GPL-3.0"},
        "# SPDX-License-Identifier: (EUPL-1.2 OR GPL-2.0-only WITH Classpath-exception-2.0)\nimport x": {"EUPL-1.2", "GPL-2.0-only"},
        "/* SPDX-License-Identifier: MIT */ copy": {"MIT"},
        "the SPDX license identifier is a tag": set(),
        "all rights are reserved for members; a licensed domain": set(),
    }
    rows = [(i, f"{start}{text}") for i, (start, text) in enumerate((s, t) for t in cases for s in ("", "some words before "))]
    got = {i: set() for i, _ in rows}
    for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        got[r.doc_id].add(r.license)
    assert got == {i: want for i, want in enumerate(w for w in cases.values() for _ in range(2))}


def test_every_notice_has_markers_in_a_fifth_of_its_shingles():
    for _, notice in license_scan.NOTICES:
        w = [x for x in re.split(r"\W+", notice.lower()) if x]
        shingles = [w[a : a + 5] for a in range(max(len(w) - 4, 1))]
        assert 5 * sum(bool(set(s) & set(license_scan.MARKERS)) for s in shingles) > len(shingles)


OPERATORS = {
    "passages": substring_dedup.remove_repeated,
    "ledger": quality_rules.rule_ledger,
    "near duplicates": jaccard_join.near_duplicates,
    "lines": line_dedup.remove_repeated_lines,
    "packing": packing.pack,
    "personal data": personal_data.find_personal_data,
    "licenses": license_scan.scan_licenses,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_null_or_repeated_ids(docs, name):
    assert OPERATORS[name](docs.limit(0)).count() == 0
    odd = docs.where("doc_id < 12").withColumn("doc_id", F.when(F.col("doc_id") % 4 > 0, F.col("doc_id") % 3)).unionByName(docs.where("doc_id < 9"))
    rows = OPERATORS[name](odd).count()
    assert name in ("licenses", "packing", "lines") or rows == odd.count()


def test_empty_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.filter_urls(pages).count() == web_archive.archived(pages).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, benchmark, tmp_path):
    root = str(tmp_path)
    docs.write.parquet(f"{root}/documents.parquet")
    benchmark.write.parquet(f"{root}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, root)
        assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
        assert stage(spark, docs.limit(0), root).count() == 0
    assert corpus_pipeline.run(spark, root).count() > 0

def test_passing_copies_are_removed_and_other_folders_refused(spark):
    import os

    from marketweave.llm.common import stored, stored_alone
    from marketweave.sources import tables

    earlier = stored(spark.range(3), "earlier")
    passing = []

    def made():
        passing.append(stored(spark.range(5), "passing"))
        return passing[0].where("id > 1")

    assert stored_alone(made, "result").count() == 3 and earlier.count() == 3
    folder = os.path.dirname(passing[0].inputFiles()[0]).removeprefix("file:")
    assert not os.path.exists(folder)
    with pytest.raises(KeyError):
        tables.remove_run_dir(spark, os.path.dirname(folder))
