"""Groups of similar shingle sets against brute force. All texts are made up for the tests."""

import random
import re

import pytest

from pitwall.llm import jaccard

DOCS = "doc_id long, text string, node long, digest string, id string"


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    runs = {tuple(words[i:i + 5]) for i in range(len(words) - 4)}
    return runs or ({tuple(words)} if words else set())


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least = {}
    for (key, _), g in zip(rows, group):
        if key is not None:
            least[g] = min(least.get(g, key), key)
    return sorted(((key, len(s), least.get(g)) for (key, _), s, g in zip(rows, sets, group)), key=repr)


def edited(pick, words, edits):
    words = list(words)
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10 ** 6)}"
    return words


def test_components_equal_brute_force(spark):
    pick = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n", "one", "ONE", "one two", "One\ttwo", "one two three four", "é É", "É é"]
    passage = pick.choices(vocabulary, k=30)
    for _ in range(30):  # chains of ever more edited copies, all sharing a passage with many others
        words = passage + pick.choices(vocabulary, k=pick.choice([0, 6, 40, 160]))
        for _ in range(pick.randint(1, 6)):
            texts.append(" ".join(words))
            words = edited(pick, words, pick.choice([0, 1, 1, 2, 5]))
    texts.append(" ".join(pick.choices(vocabulary, k=9000)))
    texts.append(" ".join(edited(pick, texts[-1].split(), 190)))
    rows = [(i, t) for i, t in enumerate(texts)] + [(12, texts[12]), (None, texts[12]), (None, "no other has this")]
    docs = spark.createDataFrame([(k, t, 0, "x", "y") for k, t in rows], DOCS).repartition(7)
    got = sorted((tuple(r) for r in jaccard.similar_documents(docs).collect()), key=repr)
    assert got == expected(rows)
    assert len({r[2] for r in got}) < len(rows) - 40


@pytest.mark.parametrize("sizes", [(4, 5), (8, 10), (80, 100), (100, 80), (79, 100), (400, 500)])
def test_sets_at_the_border_of_similarity(spark, sizes):
    small, large = min(sizes), max(sizes)
    word = lambda i: f"x{i}"
    rows = [(1, " ".join(map(word, range(small + 4)))), (2, " ".join(map(word, range(large + 4))))]
    docs = spark.createDataFrame([(k, t, 0, "x", "y") for k, t in rows], DOCS)
    assert sorted((tuple(r) for r in jaccard.similar_documents(docs).collect()), key=repr) == expected(rows)


def test_text_keys_and_no_rows(spark):
    docs = spark.createDataFrame([("b", "a b c d e f"), ("a", "A b c d e f"), ("c", None)], "doc_id string, text string")
    assert sorted(map(tuple, jaccard.similar_documents(docs).collect())) == [("a", 2, "a"), ("b", 2, "a"), ("c", 0, "c")]
    assert jaccard.similar_documents(docs.where("false")).count() == 0


def test_texts_with_a_common_passage_are_not_compared_in_pairs(spark, monkeypatch):
    pick = random.Random(5)
    passage = [f"p{i}" for i in range(600)]
    rows = [(i, " ".join(passage + [f"own{pick.randrange(10 ** 9)}" for _ in range(600)])) for i in range(40)]
    rows.append((40, " ".join(edited(pick, rows[7][1].split(), 9))))
    compared, stored = [], jaccard.stored

    def counted(df, name):
        table = stored(df, name)
        if name == "set_pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(jaccard, "stored", counted)
    found = {r.doc_id: r.component_id for r in jaccard.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: i for i in range(40)} | {40: 7}
    assert 1 <= sum(compared) < len(rows)
