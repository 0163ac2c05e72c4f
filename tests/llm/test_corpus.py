"""Corpus operators against brute force on small made-up texts, odd rows included.

All texts, pages and names in this module are made up for the tests.
"""

import hashlib
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import (archive, extraction, fingerprints, jobs, language, neardup, pieces, sharding, substrings, tiling,
                         urls, words)
from pitwall.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, shard int, fingerprint string"


def made_up(seed: int, n: int = 60, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    terms = ["".join(pick.choices("abcdefgéß", k=pick.randint(2, 7))) for _ in range(vocabulary)]
    return [" ".join(pick.choices(terms, k=pick.randint(0, 90))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Random texts with copies, shared passages, a very long text, empty ones, NULLs and a repeated row."""
    texts = made_up(1)
    passage = " ".join(f"p{i}" for i in range(33))
    texts += [texts[3], texts[3], texts[4] + " " + passage, passage + "\n" + texts[5], "x " + passage, None, "", " \n",
              " ".join(made_up(2, 80)), passage + " " + passage]
    rows = [(i, t, "aa", i, "other") for i, t in enumerate(texts)]
    rows += [rows[3], (None, texts[6], None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_shards_are_contiguous_and_near_equal(corpus, nothing):
    rows = sharding.balanced_shards(corpus, 7, block_rows=8).collect()
    assert len(rows) == corpus.count() and sharding.balanced_shards(nothing, 7).count() == 0
    text = {r.doc_id: r.text or "" for r in corpus.collect()}
    assert all(r.size == len(text[r.doc_id].encode()) + 16 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode())
               for r in rows)
    rows.sort(key=lambda r: (r.shard, r.slot))
    ids = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert ids == sorted(ids)
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    for shard in range(7):
        own = [r for r in rows if r.shard == shard]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 7) <= largest


def test_edited_texts_and_fingerprints(corpus, nothing):
    rows = fingerprints.edited_fingerprints(corpus, bucket_rows=10).collect()
    assert len(rows) == corpus.count() and fingerprints.edited_fingerprints(nothing).count() == 0
    texts = {r.doc_id: r.text or "" for r in corpus.collect()}
    for r in rows:
        if r.doc_id in (None, 3, 4, 0):  # beside the repeated row and the one without id
            continue
        text, after = texts[r.doc_id], texts[r.doc_id - 1]
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    prints = {}
    for r in rows:
        prints.setdefault(texts[r.doc_id], set()).add(r.fingerprint)
    assert all(len(p) == 1 for p in prints.values())


def test_radius_search_finds_all_pairs(spark):
    pick = random.Random(5)
    values = [pick.getrandbits(63) for _ in range(150)]
    values += [v ^ sum(1 << b for b in pick.sample(range(63), pick.randint(1, 6))) for v in values]
    df = spark.createDataFrame([(v,) for v in [*values, values[0], None]], "fingerprint long")
    for radius, blocks in ((0, 2), (3, 5)):
        found = {tuple(r) for r in fingerprints.within_radius(df, df, radius, blocks).collect()}
        assert found == {(a, b, (a ^ b).bit_count()) for a in values for b in values if (a ^ b).bit_count() <= radius}


def test_fingerprint_job_counts_near_fingerprints(spark, scratch):
    texts = made_up(9, 120)
    texts[3] = " ".join(texts[:40])
    texts[50], texts[70], texts[100] = texts[3] + " end", texts[3], texts[7]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(scratch / "documents.parquet"))
    rows = jobs.fingerprint_documents(spark, str(scratch)).collect()
    values = {int(r.fingerprint, 16) for r in rows}
    assert len(rows) == 120
    for r in rows:
        near = sum((int(r.fingerprint, 16) ^ v).bit_count() <= 3 for v in values) - 1
        assert r.n_within_radius == (None if r.doc_id % 50 else near)
    assert any(r.n_within_radius for r in rows)


def test_shingle_fingerprint():
    text = "The cat SAT\ton the  mat É the cat sat on"
    lower = [w.translate({i: i + 32 for i in range(65, 91)}) for w in split(text)]
    hashes = [xxhash.xxh64_intdigest(" ".join(lower[i:i + 3]).encode(), 42) for i in range(len(lower) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert neardup.text_fingerprint(text) % (1 << 64) == want
    assert neardup.text_fingerprint("One two") % (1 << 64) == xxhash.xxh64_intdigest(b"one two", 42)
    assert neardup.text_fingerprint(None) == neardup.text_fingerprint(" \n") == 0


def brute_components(values, radius):
    first = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius:
                low, high = sorted((first[i], first[j]))
                first = [low if f == high else f for f in first]
    return first


def test_near_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neardup, "LEAF_SIZE", 16)
    pick = random.Random(7)
    values = [pick.getrandbits(63) for _ in range(150)]
    for _ in range(150):  # chains and dense groups
        values.append(pick.choice(values[100:]) ^ sum(1 << b for b in pick.sample(range(63), pick.randint(0, 3))))
    values = list(dict.fromkeys(values))
    points = np.array(sorted(values), np.uint64)
    assert neardup.shard_links(points, 3).tolist() == brute_components(sorted(values), 3)
    rows = spark.createDataFrame([(1000 - i, v) for i, v in enumerate(values)], "doc_id long, fingerprint long")
    found = {r.fingerprint: r.component_id for r in neardup.near_components(rows, shard_size=60).collect()}
    first = brute_components(values, 3)
    smallest = {f: min(1000 - i for i, g in enumerate(first) if g == f) for f in first}
    assert found == {v: smallest[f] for v, f in zip(values, first)}


def test_one_document_of_each_component_stays(corpus, nothing):
    components = {r.component_id for r in neardup.document_components(corpus).collect()}
    kept = neardup.drop_near_duplicates(corpus)
    assert kept.columns == corpus.columns and sorted(r.doc_id for r in kept.collect()) == sorted(components)
    assert neardup.drop_near_duplicates(nothing).count() == neardup.document_components(nothing).count() == 0


def test_one_near_copy_without_a_key_stays(spark):
    own = made_up(8, 20)
    texts = [" ".join(own), " ".join(own) + " end", "quite another text about other things"]
    marks = [neardup.text_fingerprint(t) for t in texts]
    assert marks[0] != marks[1] and ((marks[0] ^ marks[1]) % (1 << 64)).bit_count() <= neardup.MAX_DISTANCE
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    kept = [r.text for r in neardup.drop_near_duplicates(docs).collect()]
    assert len(kept) == 2 and texts[2] in kept


def test_components_of_a_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in connected_components(chain).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_repeated_passages_match_brute_force(corpus, nothing):
    found = {(r.row.doc_id, r.text): r for r in substrings.without_repeats(corpus).collect()}
    docs = sorted({(r.doc_id is None, r.doc_id or 0, r.text) for r in corpus.collect()}, key=lambda d: d[:2])
    seen = set()
    for last, doc_id, text in docs:
        own = split(text)
        kept = [True] * len(own)
        for i in range(len(own) - 19):
            window = tuple(own[i:i + 20])
            if window in seen:
                kept[i:i + 20] = [False] * 20
            seen.add(window)
        row = found[None if last else doc_id, text]
        assert (row.n_words, row.n_removed) == (len(own), kept.count(False))
        assert row.kept == " ".join(w for w, k in zip(own, kept) if k)
    assert substrings.without_repeats(nothing).count() == 0


def test_pipeline_stages_keep_spacing_and_odd_columns(spark):
    passage = " ".join(f"p{i}" for i in range(25))
    texts = ["one\n\ntwo  three " + passage + "\nfour", "five\n" + passage + " six\n\nseven\teight", "nine  ten", passage]
    docs = spark.createDataFrame([(i, t, len(t), i, "a", "b", "c") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_chars int, _id int, _kept string, row string, id string")
    left = {r.doc_id: r for r in corpus_pipeline.first_passages(spark, docs, "").collect()}
    assert {k: r.text for k, r in left.items()} == {0: texts[0], 1: "five\nsix\n\nseven\teight", 2: texts[2]}
    assert all(r.n_chars == len(r.text) and r._id == k for k, r in left.items())
    copies = docs.union(docs.withColumn("doc_id", F.col("doc_id") + 10))
    assert sorted(map(tuple, corpus_pipeline.one_of_near_duplicates(spark, copies, "").collect())) == sorted(map(tuple, docs.collect()))


def test_word_hashes_do_not_depend_on_place_or_block(monkeypatch):
    texts = pa.array(["a b  a\tab", None, "", " x" * 9, "a b\n", "y" * 50 + " a"])
    whole = words.split_words(texts)
    monkeypatch.setattr(words, "BLOCK", 7)
    assert (words.split_words(texts).hashes == whole.hashes).all()
    assert np.diff(whole.first).tolist() == [len(split(t)) for t in texts.to_pylist()]
    assert len(set(whole.hashes.tolist())) == len({w for t in texts.to_pylist() for w in split(t)})


def test_benchmark_passages_are_found_in_any_order(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lamda mu nu xi omicron pi rho sigma tau upsilon"
    own = item.split()
    other = " ".join(made_up(3, 5))
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short"), (10, item)], "item_id long, text string")
    texts = [other + " " + item.upper() + "! " + other, " ".join(own[12:] + ["and"] + own[:12]),
             " ".join(own[:8]) + other, other, None, "", " ".join([item] * 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    leaks = tiling.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in leaks} == {(d, i) for d in (0, 1, 6) for i in (7, 10)}
    kept = tiling.without_leaks(docs.withColumn("text_mark", F.lit(1)), benchmark)
    assert {tuple(r) for r in kept.collect()} == {(d, texts[d], 1) for d in (2, 3, 4, 5)}
    assert tiling.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    assert tiling.benchmark_overlaps(docs.limit(0), benchmark).count() == 0


def tiled(item: list[int], text: list[int], least: int) -> int:
    """Words of the item that greedy string tiling covers, by comparing everything with everything."""
    item, text, covered = list(item), list(text), 0
    while True:
        best = (least - 1, 0, 0)
        for d in range(-len(item), len(text)):
            length = 0
            for i in range(max(0, -d), min(len(item), len(text) - d)):
                length = length + 1 if item[i] == text[i + d] is not None else 0
                if length > best[0]:
                    best = (length, i - length + 1, i + d - length + 1)
        length, i, j = best
        if length < least:
            return covered
        item[i: i + length], text[j: j + length] = [None] * length, [None] * length
        covered += length


@pytest.mark.parametrize("seed", range(12))
def test_tiles_of_repetitive_texts(monkeypatch, seed):
    """Thinned out or not, texts full of repeats cover as much of an item as in full comparison."""
    pick = random.Random(seed)
    phrase = [pick.randrange(3) for _ in range(pick.choice([1, 2, 7]))]
    item = (phrase * 9)[: pick.randint(8, 16)] + [pick.randrange(4) for _ in range(6)]
    text = []
    while len(text) < 700:
        text += pick.choice([phrase * pick.randint(1, 60), item[pick.randrange(9):], [pick.randrange(4) for _ in range(5)]])
    expected = tiled(item, text, 3)
    text, item = np.array(text, np.uint64), np.array(item, np.uint64)
    for many in (1 << 20, 0):
        monkeypatch.setattr(tiling, "MANY_PAIRS", many)
        assert tiling.tile(len(item), *tiling.equal_runs(text, item, 3), 3)[0] == expected


def test_a_long_text_of_one_word_needs_little_memory():
    text, item = np.full(2_000_000, 5, np.uint64), np.full(200, 5, np.uint64)
    tracemalloc.start()
    assert tiling.tile(200, *tiling.equal_runs(text, item, 5), 5) == (200, 200)
    assert tracemalloc.get_traced_memory()[1] < 500 << 20
    tracemalloc.stop()


def test_language_on_held_out_texts(spark):
    pick = random.Random(4)
    sounds = {"xx": ["the", "ing", "and", "sh"], "yy": ["ß", "ung", "sch", "ei"], "zz": ["eau", "é", "oi", "que"]}
    texts = [(i, " ".join("".join(pick.choices(sounds[lang], k=3)) for _ in range(60)), lang)
             for i, lang in enumerate(pick.choices(list(sounds), k=300))]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    network = language.fit(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", language.language(F.col("text"), network).alias("p")).collect()
    assert sum(r.lang == r.p.lang for r in found) >= 0.95 * len(found) and all(0 <= r.p.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    for known in (network, language.fit(docs.limit(0))):
        assert {tuple(r[0]) for r in odd.select(language.language(F.col("text"), known)).collect()} == {("und", 0.0)}


def test_pipeline_keeps_texts_without_a_language(spark):
    rows = [(i, t, None) for i, t in enumerate(["Plain words.", "日本", "12 !?", "", None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {tuple(r) for r in corpus_pipeline.known_language(spark, docs, "").collect()} == set(rows[:2])
    labelled = spark.createDataFrame([(i, "some words", "xx") for i in range(10, 30)], docs.schema)
    found = corpus_pipeline.known_language(spark, docs.union(labelled), "").where("doc_id < 10").collect()
    assert {(r.doc_id, r.lang) for r in found} == {(0, "xx"), (1, "xx")}


def test_pieces_agree_with_sentencepiece(spark):
    import os
    from pitwall.llm.jobs import read_piece_model

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder with a model")
    texts = [*made_up(6, 20), "", None, "  two  spaces ", "<s>hi</s> <0x0A>", "日本 🤖\n\tq", "\x00", "a" * 5000]
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    from sentencepiece import SentencePieceProcessor
    model = read_piece_model()
    checker = SentencePieceProcessor(model_proto=model)
    for r in df.select("text", pieces.encoded(F.col("text"), model).alias("c")).collect():
        assert list(r.c.token_ids) == checker.encode(r.text or "") and r.c.round_trip and r.c.parity


def test_parity_sees_faults_of_normalising(scratch):
    from sentencepiece import SentencePieceTrainer

    SentencePieceTrainer.train(sentence_iterator=iter(made_up(10, 200)), model_prefix=str(scratch / "small"), vocab_size=60,
                               model_type="bpe", minloglevel=2)
    encoder = pieces.PieceEncoder((scratch / "small.model").read_bytes())
    texts = ["abc  def ", "ａｂｃ de", "", "ab", "a "]
    assert encoder.encode(texts)[2].all()
    right = encoder.normalized
    encoder.normalized = lambda t: right(t.replace("c", ""))
    assert encoder.encode(texts)[2].tolist() == [False, True, True, True, True]


def test_url_rules_and_link_graph(spark):
    rules = [urls.Rule("allow", "good.org"), urls.Rule("block", "bad.com"), urls.Rule("allow", "bad.com", "/ok/")]
    link = '<a href="http://{}/x">l</a>'
    pages = spark.createDataFrame([
        (1, "http://Good.org/a?b", link.format("friend.net")), (2, "https://www.bad.com/ok/1", None),
        (3, "http://bad.com/x#y", ""), (4, "http://spam.net/", link.format("bad.com") * 3), (5, "http://friend.net", ""),
        (6, None, None), (7, "no url", ""), (8, "http://lonely.io/p", '<a href="/own">x</a>')],
        "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == {
        1: ("good.org", "/a", "good.org/", "allow"), 2: ("www.bad.com", "/ok/1", "bad.com/ok/", "allow"),
        3: ("bad.com", "/x", "bad.com/", "block"), 4: ("spam.net", "/", None, "block"),
        5: ("friend.net", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("lonely.io", "/p", None, "allow")}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_distrust_reaches_all_linking_hosts(spark):
    rules = [urls.Rule("block", "bad.com")]
    links = {"bad.com": [], "one.net": ["bad.com"], "two.net": ["bad.com"], "three.net": ["bad.com"] * 2 + ["fine.io"],
             "far.net": ["one.net"], "farther.net": ["far.net"], "news.io": ["bad.com"] + ["fine.io"] * 9,
             "reader.io": ["news.io"], "fine.io": []}
    pages = spark.createDataFrame([(host, f"http://{host}/", "".join(f'<a href="http://{t}/">' for t in targets))
                                   for host, targets in links.items()], "page_id string, url string, html string")
    blocked = {r.page_id for r in urls.judge_urls(pages, rules).collect() if r.verdict == "block"}
    assert blocked == {"bad.com", "one.net", "two.net", "three.net", "far.net", "farther.net"}


def test_scores_are_pagerank_and_fade_along_a_chain(spark):
    pick = random.Random(8)
    hosts = [f"h{i}" for i in range(30)]
    links = {(a, b): pick.randint(1, 5) for a, b in (pick.sample(hosts[:22], 2) for _ in range(70))}
    links |= {(f"h{i + 1}", f"h{i}"): 1 for i in range(22, 29)}
    shares = {h: (pick.random() / 2, pick.random() / 2) for h in hosts[:8]} | {"h22": (0.0, 1.0)}
    got = {r.host: (r.trust, r.distrust) for r in urls.spread(
        spark.createDataFrame([(h, *s) for h, s in shares.items()], "host string, trust double, distrust double"),
        spark.createDataFrame([(a, b, n) for (a, b), n in links.items()], "source string, target string, links long")).collect()}
    ways = np.zeros((30, 30))
    for (a, b), n in links.items():
        ways[int(a[1:]), int(b[1:])] = n
    for kind, matrix in enumerate((ways.T, ways)):
        mean = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        own = np.array([shares.get(h, (0, 0))[kind] for h in hosts])
        expected = np.linalg.solve(np.eye(30) - 0.85 * mean, 0.15 * own)
        assert np.allclose([got.get(h, (0, 0))[kind] for h in hosts], expected, atol=1e-4)
    chain = [got[f"h{i}"][1] for i in range(22, 30)]
    assert all(near > far for near, far in zip(chain, chain[1:]))
    assert chain[4] >= urls.MIN_DISTRUST > chain[5]


def test_main_text():
    page = ('<html><head><title>t</title></head><body><nav><a href="/">Home</a></nav><header>Site</header>{}'
            '<div class="comments"><p>A reader says a lot of words here, more than most.</p></div><footer>f</footer>')
    article = ("<article><h1>Title</h1><p>Some <b>bold</b>\n text &amp; more of it, long enough.<p>Short.</p>"
               "<div class='ad-box'>Buy this now</div><ul><li>one<li>two</ul><script>var p='</p>'</script></article>")
    want = "Title\nSome bold text & more of it, long enough.\nShort.\none\ntwo"
    assert extraction.main_text(page.format(article)) == want
    assert extraction.main_text(page.format(article.replace("article", "div"))).startswith("Title\nSome bold text")
    assert extraction.main_text(None) == extraction.main_text("") == extraction.main_text("<p>") == ""


def test_main_text_keeps_paragraphs_of_any_length():
    menu = "<ul>" + '<li><a href="/">A link to somewhere</a>' * 6 + "</ul>"
    for count in (10, 20):
        texts = [(f"{i} word" * 99)[:3000 if i == count // 2 else 100] for i in range(count)]
        texts[count // 2] = "long " * 599 + "text."
        page = "<body>" + menu + "".join(f"<p>{t}</p>" for t in [*texts, "End."]) + "<footer>f</footer></body>"
        assert extraction.main_text(page).split("\n") == [*texts, "End."]


def test_names_alone_do_not_hide_the_main_text():
    texts = [f"Paragraph {i} of a page, long enough to be read." for i in range(4)]
    body = "".join(f"<p>{t}</p>" for t in texts)
    aside = "<div class='sidebar'><p>Other things beside it.</p></div>"
    talk = "<div id='comments'>" + "<article class='comment'><p>A reader says a lot of words here.</p></article>" * 20 + "</div>"
    widgets = "".join(f"<div class='elementor-widget elementor-widget-text-editor'><p>{t}</p></div>" for t in texts)
    for page in (f"<div class='content has-sidebar'>{body}{aside}</div>",
                 f"<main><div class='content has-sidebar'>{body}{aside}</div></main>",
                 f"<div class='widget'><article>{body}</article></div>{aside}{talk}",
                 f"<div class='post comments-open'><article>{body}</article>{aside}</div>",
                 f"<article>{body}</article>{talk}<div class='ad'>{'Buy this now. ' * 99}</div>", widgets + aside + talk):
        assert extraction.main_text(f"<body>{page}</body>").split("\n") == texts


def test_sections_and_headings_stay_whatever_they_are_about():
    text = "Some plain words of a paragraph that is long enough to count as text. " * 3
    page = (f"<html><body><nav>Home</nav><article><h2 id='search'>Search</h2><p>{text}</p><section id='social-history'>"
            f"<h3 class='related'>Menu</h3><p>{text}</p></section><section id='comments'><p>Well said!</p></section>"
            f"<p>So <math><mi>a</mi><mo>=</mo><mi>b</mi></math>.</p><div id='comments'><p>Nice!</p></div>"
            f"<div class='share'>Share</div></article></body></html>")
    own = text.strip()
    assert extraction.main_text(page).split("\n") == ["Search", own, "Menu", own, "So a=b."]
    plain = f"<body><div id='page-menu'>Top</div><div id='social-history'><p>{text}</p></div><p>{text}</p></body>"
    assert extraction.main_text(plain).split("\n") == [own, own]


@pytest.mark.parametrize("piece", ["<b>a</i>", "<article><b>a", "<div class=widget><article>a", "<b><p>a", "<li>a", "</p>a<b>",
                                   "<div id=ad>a"])
def test_long_pages_of_unclosed_tags(piece):
    began = time.process_time()
    extraction.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 15  # a few seconds; in proportion to the square it would be many minutes


def test_archive_round_trip(spark, scratch):
    html = ["<p>é</p>", "x", "<p>é</p>", None, "", "x" * 100_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://h/{i}\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(3)
    kept = archive.write_archive(pages, str(scratch))
    rows = {r.id: r for r in kept.read().collect()}
    assert len(rows) == len(html) and kept.payloads().count() == len({h or "" for h in html})
    for i, h in enumerate(html):
        data = (h or "").encode()
        last = max(j for j, other in enumerate(html) if (other or "") == (h or ""))
        import base64
        assert bytes(rows[i].payload) == data and rows[i].intact and rows[i].payload_bytes == len(data)
        assert rows[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert rows[i].record_type == ("response" if i == last else "revisit")
        assert rows[i].refers_to == (None if i == last else f"<urn:page:{last}>")
    for r in kept.warc().collect():
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body) - 4 and body.endswith(b"\r\n\r\n")
