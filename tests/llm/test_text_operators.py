"""Training-data operators on small made-up texts, against plain readings of the same rules."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest

from mandiflow.llm import id_coder, packing, page_text, personal_data, quality_grades, quality_rules, shingle_join, source_mix, warc_bundles
from mandiflow.llm.tables import learnt
from mandiflow.llm.token_ids import Encoder, default_tokenizer
from mandiflow.session import run_dir

WORDS = [f"w{i}" for i in range(300)]
ODD = [None, "", "  \n\t", "one", "Two words", "a  b \n c", "é" * 5000, "x" * 70_000, " ".join(WORDS)]
SCHEMA = "doc_id long, text string, lang string, source string, token string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", "extra") for i, t in enumerate(texts)], SCHEMA)


def _sets(text):
    w = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()}


def test_near_copies_match_a_full_comparison(spark):
    base = WORDS[:120]
    edited = [[*base[:i], f"new{i}", *base[i + 1 :]] for i in range(0, 100, 7)]
    texts = ODD + [" ".join(base)] * 3 + [" ".join(e) for e in edited] + [" ".join(base[:60]), "ONE", " ".join(base[::-1])]
    sets, group = [_sets(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_copies(_docs(spark, texts)).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_operators_accept_an_empty_table(spark):
    empty = _docs(spark, ["x"]).where("false")
    assert shingle_join.near_copies(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert source_mix.mix_sources(empty).count() == 0
    assert id_coder.read_ids(id_coder.write_ids(empty, run_dir(spark, "t"))).count() == 0
    weights = personal_data.fit_finder(empty)
    assert personal_data.find_personal_data(empty, weights).count() == 0


def test_ids_read_back_from_files(spark):
    encode = Encoder(default_tokenizer())
    ids = encode([t or "" for t in ODD], id_coder.END)
    rows = id_coder.read_ids(id_coder.write_ids(_docs(spark, ODD), run_dir(spark, "t"))).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.ids_crc32) for r in rows] == [(len(i), zlib.crc32(i)) for i in ids]
    assert [r.start for r in rows] == [0, *np.cumsum([len(i) for i in ids])[:-1]]


@pytest.mark.parametrize("ids", [[0], [65_535] * 5000, list(range(9000)), [1, 2, 3] * 3000])
def test_coded_blocks_are_lossless_and_checked(ids):
    docs = [np.array(ids, "<u4")]
    data = id_coder.pack_file([7], docs)
    doc_ids, lengths, found = id_coder.unpack_file(data)
    assert (doc_ids[0], lengths[0]) == (7, len(ids)) and (found == docs[0]).all()
    with pytest.raises(ValueError, match="damaged"):
        id_coder.unpack_file(data[:40] + bytes([data[40] ^ 1]) + data[41:])


def test_words_encode_as_the_whole_text():
    texts = ["a b  c", " lead", "tail ", "x \n y\n\n z", "it's 5 o'clock", "<|endoftext|> end", "a  b", ""]
    encode = Encoder(default_tokenizer())
    whole = [[*e.ids, 0] for e in encode.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [i.tolist() for i in encode(texts, 0)] == whole


def test_packing_is_gapless_and_tight(spark):
    rows = packing.pack_documents(_docs(spark, ODD * 2)).orderBy("sequence_id", "offset").collect()
    end = {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= packing.SEQUENCE and len(end) == -(-sum(end.values()) // packing.SEQUENCE)


def test_exchanges_empty_a_bin_that_best_fit_leaves():
    lengths = np.array([6, 5, 5, 4, 3, 3, 2, 2])  # best fit: 6+4, 5+5, 3+3+2+2
    assert len(set(packing.best_fit(lengths, 10))) == 3
    lengths, bins = np.array([5, 5, 4, 3, 3]), np.array([0, 1, 0, 1, 2])
    assert len(set(packing.empty_bins(lengths, bins, 10))) == 2


def test_personal_data_patterns_match_their_definition():
    # Made-up addresses and numbers.
    text = "a.b+c@x.example.com, @@ q@y z@w.v.u@t.s 1.2.3.4.5.6.7.8 256.1.1.1 4111-1111-1111-1111 5 +1 (234) 555-0100 +12"
    found = [(personal_data.KINDS[k], text[a:b]) for a, b, k in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b+c@x.example.com"), ("email", "z@w.v.u"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("phone", "+1 (234) 555-0100")]


def test_the_field_separates_numbers_that_stand_together(spark):
    # Made-up numbers with valid check digits.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881"]
    texts = [f"some words before {cards[i % 3]} and after" for i in range(60)] + [f"order {i} of 12 sold" for i in range(60)]
    weights = personal_data.fit_finder(_docs(spark, texts))
    row = personal_data.find_personal_data(_docs(spark, [f"pay {cards[0]} {cards[1]} now"]), weights).first()
    assert row.n_card == 0 and row.spans == "card:4:20,card:21:37"
    masked = personal_data.mask_personal_data(_docs(spark, [f"pay {cards[0]} now", None]), weights).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["pay <card> now", None]


def test_rule_counts():
    counts = quality_rules.rule_counts(["a b c a b c\nx #1\nx #1\n\n", "", "é é é é"])
    assert {k: v.tolist() for k, v in counts.items()} == {
        "n_words": [10, 0, 4], "word_chars": [12, 0, 4], "n_symbols": [2, 0, 0], "n_dup_lines": [1, 0, 0], "n_repeat_words": [6, 0, 4]}


def test_grades_on_texts_the_model_has_not_seen(spark):
    rng = np.random.default_rng(1)
    kinds = {0: lambda w: "###".join(w), 1: lambda w: " ".join([*w[:20], "nasty", *w[20:]]), 2: " ".join}
    rows = [(i, kinds[i % 3](list(rng.choice(WORDS, 60)))) for i in range(1800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 3 == 1)) for i in range(1500)], "doc_id long, quality int, toxic int")
    graded = quality_grades.grade_documents(docs, quality_grades.fit_grades(docs, quality_grades.ratings(labels)))
    right = [r.kept == (r.doc_id % 3 == 2) for r in graded.where("doc_id >= 1500").collect()]
    assert np.mean(right) > 0.95


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame([(i, "word " * 100, "en" if i % 3 else "fr", "big" if i % 4 else None) for i in range(4000)],
                                 "doc_id long, text string, lang string, source string")
    want = {"source": [("=big", 0.5), ("", 0.5)], "lang": [("=en", 0.5), ("=fr", 0.5)], "topic": [("=article", 1.0)]}
    mixed = source_mix.mix_sources(docs, targets={k: spark.createDataFrame(v, f"{k} string, target double") for k, v in want.items()})
    rows = mixed.selectExpr("sum(mix_chance) AS n", "sum(if(source IS NULL, mix_chance, 0)) AS s", "sum(if(lang = 'fr', mix_chance, 0)) AS l",
                            "count_if(mix_drawn) AS drawn", "max(mix_chance) AS most").first()
    assert abs(rows.s / rows.n - 0.5) < 0.01 and abs(rows.l / rows.n - 0.5) < 0.01 and rows.most == 1.0
    assert abs(rows.drawn - rows.n) < 150


PAGE = ("<html><head><title>T</title></head><body class='with-sidebar'><header>Site</header><nav><a>Menu</a></nav><div class=\"ad\">Buy</div>"
        "<article><h1>Head &amp; {0}</h1><p>Text <b>of</b>\n {0}<p>More<script>var a = '</p>';</script></article>"
        "<div id='comments'>Nice</div><form>Sign up</form><footer>End</footer>")


def test_page_text_leaves_the_frame_out(spark):
    pages = spark.createDataFrame([(i, "http://h.example/a", PAGE.format(i)) for i in range(12)] + [(20, None, None), (21, "x", "a &lt; b<br>c")],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert rows == {**{i: f"Head & {i}\nText of {i}\nMore" for i in range(12)}, 20: "", 21: "a < b c"}


def test_names_do_not_hide_the_article():
    story = "A long story. " * 9
    around = "<body><div class='has-sidebar'><form id='content-share'>{}</form></div><div class='sidebar'>Links</div>"
    for inner in (f"<article><p>{story}</p></article>", f"<div class='text'>{story}</div>",
                  f"<article><div class='with-comments'>{story}</div><div class='comments'>{story * 2}</div></article>"):
        assert page_text.article_text(around.format(inner)) == story.strip()
    assert page_text.article_text(f"<p class='notice'>Note<p>{story}") == story.strip()


def test_host_template_finds_fixed_texts_and_the_slot(spark):
    page = "<body><div class='x'><p>Welcome to us</p></div><div class='y'><p>{0}</p><p>{1}</p></div>"
    pages = spark.createDataFrame([(i, "http://h.example/a", page.format(f"story {i} " * 20, f"end {i * i}")) for i in range(12)],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert rows == {i: f"{'story %d ' % i * 20}".strip() + f"\nend {i * i}" for i in range(12)}


def test_host_template_cleans_articles(spark):
    page = ("<body><article class='story'><p>{0}</p><div>Tell your friends</div><ul><li>Mail<li>Print</ul></article>"
            "<div class='terms'>{1}</div><div class='sidebar'><article class='teaser'>{2}</article></div>")
    pages = spark.createDataFrame([(i, "http://h.example/a", page.format(f"story {i} " * 20, "Terms of use. " * 20, f"Next: {i}")) for i in range(12)],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    assert rows == {i: f"{'story %d ' % i * 20}".strip() for i in range(12)}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body><div class='{0}'><h1>Head {1}</h1><p>{2}</p></div><p>{3} readers</p>"
    copies = [page.format("report", "of all", "The same report. " * 20, i) for i in range(12)]
    others = [page.format("story", i, f"Story {i}. " * 30, 5) for i in range(20)]
    rows = [(i, url, html) for i, (url, html) in enumerate(
        [(None, copies[0])] * 12 + [("http://a.example/", c) for c in copies] + [("http://b.example/", c) for c in copies + others])]
    texts = [r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]
    assert all(f"Head of all\n{'The same report. ' * 20}".strip() in t for t in texts[:36])
    assert all(f"Head {i}\n{f'Story {i}. ' * 30}".strip() in t for i, t in enumerate(texts[36:]))


def test_archives_read_back_and_serve_single_records(spark):
    html = ["short", None, "<p>" + "é" * 100, "<p>" + "é" * 100, "\r\n\r\nWARC/1.1\r\n" * 20]
    pages = spark.createDataFrame([(i, "http://x/ y\n" if i else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    index = warc_bundles.write_bundles(pages, run_dir(spark, "t"))
    rows = {r.page_id: r for r in warc_bundles.read_bundles(index).collect()}
    assert [rows[i].payload_bytes for i in range(5)] == [len((h or "").encode()) for h in html]
    assert [rows[i].refers_to for i in range(5)] == [None, None, None, 2, None] and rows[3].record_type == "revisit"
    place = index.where("page_id = 4").first().asDict()
    place.pop("page_id"), place.pop("frame")
    record = warc_bundles.read_record(**place)
    assert html[4].encode() in record and re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", record)


def test_mix_with_missing_and_zero_targets(spark):
    rows = [(i, "word " * (20 + i % 7), "en" if i % 3 else "fr", ["a", "b", "c", None][i % 4], 0.5) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, mix_chance double")
    want = {"source": {"=a": 0.7, "=b": 0.3, "=c": 0.0}, "lang": {"=en": 0.5, "=fr": 0.5}, "topic": {"=note": 1.0}}
    tables = {k: spark.createDataFrame(list(v.items()), f"{k} string, target double") for k, v in want.items()}
    got = {r.doc_id: r.mix_chance for r in source_mix.mix_sources(docs, targets=tables).collect()}
    cells = {}  # the same fit in plain loops
    for _, text, lang, source, _ in rows:
        if source in ("a", "b"):
            cells[f"={source}", f"={lang}"] = cells.get((f"={source}", f"={lang}"), 0) + 1 + len(text) / 4
    factor = dict.fromkeys(cells, 1.0)
    for _ in range(200):
        for at, name in enumerate(("source", "lang")):
            for value, target in want[name].items():
                own = [c for c in cells if c[at] == value]
                total = sum(cells[c] * factor[c] for c in own)
                factor |= {c: factor[c] * target / total for c in own}
    top = max(factor.values())
    assert len(got) == 400
    for i, _, lang, source, _ in rows:
        assert got[i] == pytest.approx(factor.get((f"={source}", f"={lang}"), 0) / top, rel=1e-2)


def test_near_copies_among_many_texts_with_one_passage(spark):
    rng = np.random.default_rng(4)
    passage = WORDS[:40]
    texts = [" ".join([*rng.choice(WORDS[40:], 12), *passage, *rng.choice(WORDS[40:], i % 9)]) for i in range(80)]
    base = [f"v{i}" for i in range(150)]
    for i in range(60):  # copies with ever more changes: some link only through others, some not at all
        own = list(base)
        for at in rng.choice(150, i % 12, replace=False):
            own[at] = f"x{i}.{at}" if i % 2 else f"x{at}"
        texts.append(" ".join(own))
    sets, group = [_sets(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.component_id for r in shingle_join.near_copies(_docs(spark, texts)).collect()}
    assert got == dict(enumerate(group)) and len(set(group)) > 20


@pytest.mark.parametrize("n", [7, 12])
def test_recurring_headings_stay_in_articles(spark, n):
    # Made-up recipes that share their headings, between a greeting and a notice of the site.
    page = ("<body><article><div>Our kitchen</div><h1>Dish {0}</h1><h2>Ingredients</h2><ul><li>{1} eggs</ul><h2>Method</h2><p>{2}</p>"
            "<div class='foot'>Tell your friends</div></article>")
    pages = spark.createDataFrame([(i, "http://h.example/a", page.format(i, i + 2, f"Stir {i} times. " * 9)) for i in range(n)],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in page_text.extract_pages(pages).collect()}
    for i in range(n):
        own = f"Dish {i}\nIngredients\n{i + 2} eggs\nMethod\n{f'Stir {i} times. ' * 9}".strip()
        assert rows[i] == (own if n >= page_text.LEAST_PAGES else f"Our kitchen\n{own}\nTell your friends")


def test_pages_and_archives_accept_an_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string")
    assert page_text.extract_pages(pages).count() == 0
    assert warc_bundles.read_bundles(warc_bundles.write_bundles(pages, run_dir(spark, "t"))).count() == 0


def test_new_words_are_encoded_many_at_a_time(monkeypatch):
    # Made-up texts; memory for 20 words, so that words are also forgotten and learnt again.
    encode, calls = Encoder(default_tokenizer(), 20), []
    texts = [" ".join(f"{w}{i}" for i in range(at, at + 60)) for at in range(0, 300, 30) for w in ("word", "it's", "é.\nNew")]
    texts += ["", " ", "a  b", "\nstart", "end\n", " lead", "a \n b", "x<|endoftext|> y <|endoftext|>", "\u3000a \u00a0b"]
    plain = [e.ids + [7] for e in encode.tokenizer.encode_batch(texts, add_special_tokens=False)]
    own = encode._encode
    monkeypatch.setattr(encode, "_encode", lambda some: calls.extend(some) or own(some))
    found = [ids.tolist() for at in range(0, len(texts), 5) for ids in encode(texts[at : at + 5], 7)]
    assert found == plain
    assert len(calls) < 60


def test_models_are_learnt_outside_the_driver(spark):
    rows = spark.range(0, 1000, 1, 7).selectExpr("id", "cast(id as string) as name")
    process, seen = learnt(rows, lambda found: (os.getpid(), found))
    assert process != os.getpid()
    assert seen == [(i, str(i)) for i in range(1000)]
    assert learnt(rows.where("id < 0"), len) == 0


def test_few_pairs_are_compared_in_one_last_round(spark, monkeypatch):
    # four families of copies; the rarest passage stands in one text of each and links none of them
    bodies = [" ".join(f"b{k}x{i}" for i in range(60)) for k in range(4)]
    texts = [" ".join([*WORDS[:8], body]) for body in bodies] + bodies * 6
    docs, write, writes, found = _docs(spark, texts), shingle_join.stored, [], []
    monkeypatch.setattr(shingle_join, "stored", lambda df, job: writes.append(job) or write(df, job))
    for pairs in (shingle_join.LAST_PAIRS, 0):
        monkeypatch.setattr(shingle_join, "LAST_PAIRS", pairs)
        writes.clear()
        found.append((sorted(map(tuple, shingle_join.near_copies(docs).collect())), len(writes)))
    (at_once, few), (by_rounds, many) = found
    assert at_once == by_rounds and {row[2] for row in at_once} == {0, 1, 2, 3}
    assert few < many


def test_words_are_encoded_once_whatever_follows_them(monkeypatch):
    # Made-up texts: the same words before other punctuation and line ends.
    encode, calls = Encoder(default_tokenizer()), []
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}é" for i in range(300)]
    texts = [" ".join(w + mark for w in words) + " end" for mark in ("", ",", ".", "?", "\nand", ".\n\nBut", "'s", "-x")]
    texts += ["a\t\n b", "a\n\n", "a \n\n\nb.", "\u2003a, b", "\x01a \x01b \x02", " \xa0<|endoftext|>a"]
    plain = [e.ids + [7] for e in encode.tokenizer.encode_batch(texts, add_special_tokens=False)]
    own = encode._encode
    monkeypatch.setattr(encode, "_encode", lambda some: calls.extend(some) or own(some))
    assert [ids.tolist() for ids in encode(texts, 7)] == plain
    assert sum(map(len, calls)) < 2 * len(texts[0])


def test_blocks_of_a_file_share_what_was_learnt():
    # Made-up ids: 400 phrases of 8 ids in random order, so most ids follow from the two before them.
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 50_000, (400, 8))[rng.integers(0, 400, 40_000)].ravel().astype("<u4")
    data = id_coder.pack_file([1], [ids])
    assert (id_coder.unpack_file(data)[2] == ids).all()
    assert len(data) * 8 < 3 * len(ids)
    with pytest.raises(ValueError, match="damaged"):
        id_coder.unpack_file(data[:-4])
    with pytest.raises(ValueError, match="damaged"):
        id_coder.unpack_file(data[:-900] + bytes([data[-900] ^ 1]) + data[-899:])
