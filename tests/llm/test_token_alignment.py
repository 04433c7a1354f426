"""Token alignment against a plain version made with the same tokenizers, on small made-up texts."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketweave.llm import token_alignment as ta
from marketweave.llm.common import stored


def test_groups_and_links_match_a_plain_merge():
    rnd = random.Random(4)
    for _ in range(400):
        size = rnd.randrange(1, 120)
        cuts = lambda share: sorted({x for x in range(1, size) if rnd.random() < share} | {size})
        a, b = cuts(rnd.choice([0, 0.3, 1])), cuts(rnd.choice([0.1, 0.3, 1]))
        if rnd.random() < 0.5:
            b = sorted(set(a) ^ {x for x in range(1, size) if rnd.random() < 0.03} | {size})
        common = sorted(set(a) & set(b))
        a_groups, b_groups, left, right = ta.align(np.array(a, np.int32), np.array(b, np.int32))
        assert [a[i - 1] for i in a_groups] == [b[j - 1] for j in b_groups] == common
        spans = lambda e: list(zip([0, *e[:-1]], e, strict=True))
        want = [(i, j) for i, (s, t) in enumerate(spans(a)) for j, (u, v) in enumerate(spans(b)) if s < v and u < t]
        assert sorted(zip(left.tolist(), right.tolist(), strict=True)) == want


def plain_tokens(text):
    """(ids, byte ends) of both tokenizers, the first one from the other file of its vocabulary."""
    import sentencepiece

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, ta.PIECES_FILE))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {chr(c): c for c in printable} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in printable)}
    a = [(i, bytes(shown[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    b = [(i, piece(i)) for i in second.encode(text)]
    data = b" " + text.encode()
    return (a, b) if b"".join(x for _, x in a) == data == b"".join(x for _, x in b) else ([], [])


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(2)
    words = ["the", "Tokenizer", "naïve", "日本語", "  ", "\n", "<s>", "<|endoftext|>", "x1y2", "alignment", "\x00", "☃", "overlapping"]
    return [None, "", " ", "a", "▁a", "z" * 3000, *[" ".join(rnd.choice(words) for _ in range(rnd.randrange(1, 60))) for _ in range(40)]]


def test_documents_match_a_plain_version(spark, texts, monkeypatch):
    monkeypatch.setattr(ta, "BLOCK_BYTES", 500)
    rows = [(None if i == 3 else i % 30, t, "x") for i, t in enumerate(texts)]
    want, linked = [], Counter()
    for doc_id, text, _ in rows:
        a, b = plain_tokens(text) if text else ([], [])
        spans = lambda tokens: [(i, e - len(x), e) for (i, x), e in zip(tokens, np.cumsum([len(x) for _, x in tokens]).tolist(), strict=True)]
        a, b = spans(a), spans(b)
        links, groups, start = [], [], 0
        first = 0
        for i, s, t in a:
            while first < len(b) and b[first][2] <= s:
                first += 1
            for j, u, v in b[first:]:
                if u >= t:
                    break
                links.append((i, j))
        for end in sorted({t for *_, t in a} & {t for *_, t in b}):
            inside = lambda tokens: ",".join(str(i) for i, s, t in tokens if start <= s and t <= end)
            groups.append(f"{inside(a)}|{inside(b)}")
            start = end
        linked.update(links)
        want.append((doc_id, len(a), len(b), ";".join(groups) or None, links))
    most = {}
    for (_, j), n in linked.items():
        most[j] = max(n, most.get(j, 0))
    expected = [(d, n, m, g, len(x), sum(linked[p] == most[p[1]] for p in x), sum(linked[p] for p in x)) for d, n, m, g, x in want]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    got = ta.link_support(stored(ta.align_tokens(docs), "aligned")).collect()
    found = [(r.doc_id, r.n_a, r.n_b, r.groups, r.n_links, r.n_best, r.count_sum) for r in got]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert all(r.n_groups == (r.groups or "").count("|") for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ta.link_support(stored(ta.align_tokens(docs), "aligned")).collect() == []
