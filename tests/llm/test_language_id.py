"""Language identification: the automaton and the phrase counts against plain searches, and accuracy on unseen texts."""

from __future__ import annotations

import re
import zlib

import numpy as np

from mandiflow.llm import language_id
from mandiflow.llm.language_id import Languages, _folded, document_languages, identify_languages, language_samples

VOCABULARY = {"xa": "kola mira tuna besi lako remi sato nula".split(), "xb": "strüp gröll pflinz kraschk wüff schtrix".split()}


def _texts(seed, n):
    rng = np.random.default_rng(seed)
    return [(lang, " ".join(rng.choice(VOCABULARY[lang], rng.integers(1, 40)))) for lang in sorted(VOCABULARY) for _ in range(n)]


def _plain_phrases(text, sample):
    n = 0
    for at in range(0, len(text), language_id.BLOCK):
        block = text[at : at + language_id.BLOCK]
        while block:
            size = 1
            while size < len(block) and block[: size + 1] in sample:
                size += 1
            block, n = block[size:], n + 1
    return n


def test_phrases_match_a_plain_search():
    samples = {lang: _folded(" ".join(t for own, t in _texts(1, 5) if own == lang)) for lang in VOCABULARY}
    languages = Languages(tuple(samples.items()))
    texts = [_folded(t) for t in ["", "kola", "ÿÿ zz", "kola mira strüp 日本", *(t for _, t in _texts(2, 10)), "mira tuna pflinz " * 400]]
    want = [[_plain_phrases(t, s) for t in texts] for s in samples.values()]
    assert languages.phrases(texts).tolist() == want


def test_languages_of_unseen_documents(spark, tmp_path):
    rows = [(i, text, lang if i % 9 else None, "extra") for i, (lang, text) in enumerate(_texts(3, 200))]
    odd = [(900, None, "xa", None), (901, "", "xa", None), (902, "12 - 34", "xb", None), (903, "kola mira " * 5000, None, None), (904, None, None, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in document_languages(spark, str(tmp_path)).collect()}
    truth = {i: lang for i, (lang, _) in enumerate(_texts(3, 200))}
    assert len(got) == 405 and all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in got.items())
    assert np.mean([got[i].lang_pred == lang for i, lang in truth.items() if got[i].held_out]) > 0.97
    assert [got[i].lang_pred for i in range(900, 905)] == ["und", "und", "und", "xa", "und"]
    assert all(0 <= r.score <= 1 for r in got.values()) and not any(re.search("[^a-z]", r.lang_pred) for r in got.values())


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_samples(docs) == {}
    assert [tuple(r) for r in identify_languages(docs, {}).collect()] == [(1, "und", 0.0)]
    assert identify_languages(docs.where("false"), {"xa": b"kola"}).count() == 0
