"""The filter audit against applying the filters one after another. All texts are made up for the tests."""

import random
import re
from itertools import permutations

from pitwall.llm import filters

DOCS = "doc_id long, text string, source string, part string, fails int"


def failures(rows):
    out = []
    for key, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        smaller = [k for k, t, *_ in rows if k is not None and (t or "") == text]
        out.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                    "E": bool(smaller) and (key is None or min(smaller) < key)})
    return out


def expected(rows, labels):
    fails, out = failures(rows), []
    quality = {k: (any(q == 1 for i, q, _ in labels if i == k), any(t == 1 for i, _, t in labels if i == k)) for k, *_ in labels}
    for part in {source or "" for _, _, source, *_ in rows}:
        own = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        found, totals = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(k, f) for k, f in left if f[name]]
                left = [(k, f) for k, f in left if not f[name]]
                totals[name] += len(gone)
                failing = sum(f[name] for _, f in own)
                alone = sum(f[name] and sum(f.values()) == 1 for _, f in own)
                lost = [quality.get(k, (False, False)) if k is not None else (False, False) for k, _ in gone]
                found.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), alone,
                              sum(g for g, _ in lost), sum(t for _, t in lost), name))
        out += [(*r[:-1], totals[r[-1]]) for r in found]
    return sorted(out)


def made_up(n=120):
    pick = random.Random(4)
    rows = []
    for i in range(n):
        words = [f"w{pick.randrange(pick.choice([40, 5000]))}" for _ in range(pick.choice([0, 30, 199, 200, 400]))]
        if i % 3 == 0:
            words += ["A" * pick.choice([1, 30])]
        if i % 5 == 0:
            words += [pick.choice("#$%&*|")]
        rows.append((i, pick.choice([" ", "\t\n", "\x0b\x0c "]).join(words), f"s{i % 4}", "p", 1))
    rows += [(n + i, rows[i][1], "s1", "p", 1) for i in range(0, 30, 2)]
    return rows + [rows[7], (n + 90, None, None, None, None), (n + 91, "", "", "p", 1), (None, rows[3][1], "s9", "p", 1),
                   (None, "only here", "s9", "p", 1), (n + 92, " \n", "s9", "p", 1)]


def test_equals_applying_the_filters_in_turn(spark):
    rows = made_up()
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 150, 2)] + [(4, 1, None), (None, 1, 1), (999, 1, 1)]
    marked = filters.marked_documents(spark.createDataFrame(rows, DOCS).repartition(5),
                                      spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(map(tuple, filters.filter_audit(marked, "ABCDE").collect())) == expected(rows, labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filters.filter_audit(filters.marked_documents(docs, labels), "ABCDE").count() == 0
