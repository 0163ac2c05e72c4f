"""What each quality filter removes, alone and behind others, for every order of applying them.

Documents are marked once with the filters they fail. All that an audit needs of them are
the counts of each part of the corpus for every combination of passes and failures: a small
tensor with one axis of two places for each filter. A question such as "removed by B after A"
is a contraction of it that takes "pass", "fail" or "all" along each axis.
"""

from __future__ import annotations

from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKUP = "[#$%&*|]"
WORDS_BETWEEN = r"[ \t-\r]+"
PASS, FAIL, ALL = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])
MEASURES = ("documents", "good", "toxic")
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column, words: Column) -> list[Column]:
    """Too few words, too many repeated ones, too many capitals, and signs of markup."""
    size = F.size(words)
    capitals = F.char_length(text) - F.char_length(F.translate(text, ascii_uppercase, ""))
    return [size < MIN_WORDS, 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * size,
            100 * capitals > MAX_CAPITALS_PERCENT * F.char_length(text), text.rlike(MARKUP)]


def marked_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                     part: str = "source") -> DataFrame:
    """(part, fails, good, toxic) for every document; `fails` lists its verdicts, copies of earlier texts last.

    A missing text is an empty one, a missing part the empty string. A text is a copy if a
    smaller key has the same one; rows without a key come after all others.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    read = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), whole.alias("text"),
                       F.array_remove(F.split(whole, WORDS_BETWEEN), "").alias("words"))
    marks = stored(read.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                               F.array(*text_failures(F.col("text"), F.col("words"))).alias("fails")), "filter_marks")
    # Each text's first document is found by its key, so copies never have to meet in one task.
    first = marks.groupBy("digest").agg(F.min("id").alias("first")).withColumnRenamed("digest", "of")
    known = labels.groupBy(F.col(key).alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (marks.join(first, F.col("id").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("of")), "left")
            .join(known, F.col("id") == F.col("labelled"), "left")
            .select("part", F.concat("fails", F.array(F.col("of").isNull())).alias("fails"),
                    F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")))


def contract(tensor: np.ndarray, choices: list[np.ndarray]) -> np.ndarray:
    """Sums of the tensor (parts, measures, one axis of pass and fail per filter) over what is chosen."""
    axes = "abcdefghijklmnopqrstuvw"[: len(choices)]
    return np.einsum(f"yz{axes},{','.join(axes)}->yz", tensor, *choices)


def interactions(tensor: np.ndarray, names: str):
    """(order, step, counts per part) for every step of every order of the filters."""
    n = len(names)
    orders = list(permutations(range(n)))
    removed = {}
    for order in orders:
        for step, own in enumerate(order):
            removed[order, step] = contract(tensor, [PASS if f in order[:step] else FAIL if f == own else ALL for f in range(n)])
    shapley = {own: sum(removed[order, order.index(own)][:, 0] for order in orders) for own in range(n)}
    for order in orders:
        for step, own in enumerate(order):
            kept = contract(tensor, [PASS if f in order[: step + 1] else ALL for f in range(n)])
            failing = contract(tensor, [FAIL if f == own else ALL for f in range(n)])
            alone = contract(tensor, [FAIL if f == own else PASS for f in range(n)])
            lost = removed[order, step]
            yield "".join(names[f] for f in order), step + 1, {
                "kept": kept[:, 0], "removed": lost[:, 0], "redundant": (failing - lost)[:, 0], "unique_fails": alone[:, 0],
                "good_lost": lost[:, 1], "toxic_lost": lost[:, 2], "shapley": shapley[own]}


def filter_audit(marked: DataFrame, names: str) -> DataFrame:
    """One row per part, order of filters and step; `names` has a letter for each entry of `fails`.

    `kept`: documents left after the step; `removed`: removed by it; `redundant`: failing its
    filter, but removed earlier; `unique_fails`: failing this filter only; `good_lost` and
    `toxic_lost`: those removed here that are labelled so; `shapley`: what the filter removes,
    summed over all orders. No documents give no rows.
    """
    place = F.aggregate("fails", F.lit(0), lambda sum_, fails: 2 * sum_ + fails.cast("int"))
    counts = marked.groupBy("part", place.alias("place")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    tensors = counts.groupBy("part").agg(F.collect_list(F.struct("place", *MEASURES)).alias("counts"))

    def audit(batches):
        for batch in batches:
            tensor = np.zeros((len(batch), len(MEASURES), 2 ** len(names)), dtype=np.int64)
            for row, cells in enumerate(batch["counts"]):
                for cell in cells:
                    tensor[row, :, cell["place"]] = [cell[m] for m in MEASURES]
            tensor = tensor.reshape(len(batch), len(MEASURES), *[2] * len(names))
            for order, step, found in interactions(tensor, names):
                yield pd.DataFrame({"part": batch["part"], "filter_order": order, "step": step, **found})

    return tensors.mapInPandas(audit, AUDIT)
