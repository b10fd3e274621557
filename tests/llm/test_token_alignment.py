"""Token alignment against a plain comparison of every token's bytes in whole texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from mandiflow.llm import token_alignment
from mandiflow.llm.token_alignment import Aligner, align_tokens, default_pieces
from mandiflow.llm.token_ids import default_tokenizer

# Made-up texts: odd spaces, signs of other scripts, names of special tokens, and one that a tokenizer spells otherwise.
TEXTS = [None, "", " ", "one", "Two words", "a  b \n c", " lead", "tail ", "  x  ", "naïve café 日本語 テスト", "ééé" * 50, "x" * 3000,
         "<|endoftext|> <s> </s> <0x41>", "tab\tand\r\nline", "it's 5 o'clock, isn't it?", "spelt▁otherwise here", "a b　c", "Two words",
         "unbelievable tokenization " * 30, "\0 null", "🙂 🙃 mixed emoji🙂"]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(default_tokenizer(), default_pieces())


def _plain(aligner, text):
    """Groups and links of a whole text, each pair of tokens compared."""
    if not text:
        return None
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids
    b = aligner.b.encode(text)
    spans = []
    for ids, table in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return None
        at, found = 0, []
        for i in ids:
            found.append((i, at, at + len(table[i])))
            at += len(table[i])
        spans.append(found)
    shared = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
    groups = [tuple([i for i, s, e in side if low <= s and e <= high] for side in spans) for low, high in zip([0, *shared], shared, strict=False)]
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e] if len(a) < 1000 else None
    return a, b, groups, links


@pytest.mark.parametrize("pairs_at_once", [4_000_000, 50])
def test_alignment_matches_a_plain_comparison(spark, aligner, pairs_at_once):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_best string")
    table, pairs = align_tokens(docs, pairs_at_once=pairs_at_once)
    plain = [_plain(aligner, t) for t in TEXTS]
    count = Counter(link for p in plain if p for link in p[3])
    highest = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    assert {(r.a, r.b): r.n for r in pairs.collect()} == count
    rows = {r.doc_id: tuple(r)[1:] for r in table.collect()}
    assert len(rows) == len(TEXTS) and rows[15] == (0,) * 6 + ("",)
    for i, p in enumerate(plain):
        if p is None:
            assert rows[i] == (0,) * 6 + ("",)
            continue
        a, b, groups, links = p
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert rows[i] == (len(a), len(b), len(groups), len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links),
                           hashlib.sha256(text.encode()).hexdigest()), TEXTS[i]


def test_alignment_of_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    table, pairs = align_tokens(docs)
    assert table.count() == pairs.count() == 0
    table, _ = align_tokens(spark.createDataFrame([(1, None), (None, "")], docs.schema))
    assert sorted(tuple(r) for r in table.collect() if r.doc_id) == [(1, 0, 0, 0, 0, 0, 0, "")] and table.count() == 2


def test_words_in_use_are_remembered_and_others_forgotten(monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 300)
    small, fresh = Aligner(default_tokenizer(), default_pieces()), Aligner(default_tokenizer(), default_pieces())
    for at in range(0, 1000, 50):  # made-up words; the one with a block sign is spelt otherwise by a tokenizer
        texts = [" ".join(f"word{i}" for i in range(at, at + 50)) + " common", "spelt▁otherwise common"]
        assert small(texts) == fresh(texts)
    assert "common" in small.seen and "word0" not in small.seen | small.older
    assert len(small.seen | small.older) < 200


def test_counting_tasks_free_what_alignment_tasks_kept():
    token_alignment._aligner(default_tokenizer(), default_pieces())
    assert list(token_alignment._pair_counter(np.uint32)(iter([]))) == []
    assert not token_alignment._ALIGNERS
