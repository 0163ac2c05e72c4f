"""Benchmark decontamination by greedy string tiling.

Texts and test items that share a run of MIN_MATCH words are joined on the hashes of these
runs. For each such pair with enough of them, the longest match of words not yet used on
either side becomes a tile, again and again, until no match is left. The share of the item
that the tiles cover does not depend on the order of its parts, so shuffled passages are
caught like literal ones.

The benchmark stays a table. All that tasks get of it is a bit table of fixed size, which
turns most runs of the documents away before the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored
from pitwall.llm.words import BASE, FOLDED, mixed, sliced, split_words, window_hashes

#: Shortest tile, in words.
MIN_MATCH = 5
#: Share of an item's words that tiles must cover.
MIN_COVERAGE = 0.5
#: Bits of the table that every task gets, as a power of two: 2 MB.
FILTER_BITS = 24
#: Equal runs of a text and an item from which repeated passages of the text are thinned out.
MANY_PAIRS = 1 << 20


def text_runs(texts: pa.Array, min_match: int) -> list[np.ndarray]:
    """The distinct hashes of every text's runs of `min_match` words."""
    words = split_words(texts, FOLDED)
    runs, first = window_hashes(words.hashes, min_match), words.first.tolist()
    return [np.unique(runs[a: max(a, b - min_match + 1)]) for a, b in zip(first, first[1:])]


def long_run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` words, in steps that double the width."""
    reach, hashes = 1, words
    while 2 * reach <= width:
        hashes, reach = mixed(hashes[:-reach] * BASE + hashes[reach:]), 2 * reach
    count = len(words) - width + 1
    return mixed(hashes[:count] * BASE + hashes[width - reach: width - reach + count])


def worth_matching(words: np.ndarray, size: int, min_match: int) -> np.ndarray:
    """Which words of a text can matter for an item of `size` words, as a mask.

    No match is longer than the item, and there are at most size / min_match tiles. So of equal
    runs of `size` words, only so many copies are needed that tiles always leave one untouched.
    """
    if len(words) <= size:
        return np.ones(len(words), dtype=bool)
    copies = 2 * (2 * (size // min_match) + 1)
    runs = long_run_hashes(words, size)
    block = np.arange(len(runs)) // size
    order = np.lexsort((block, runs))
    other = np.concatenate([[True], np.diff(runs[order]) != 0])
    fresh = np.flatnonzero(other | np.concatenate([[True], np.diff(block[order]) != 0]))
    # Number of each copy among those of its run, one for each block of `size` words.
    nth = np.arange(len(fresh)) - np.maximum.accumulate(np.where(other[fresh], np.arange(len(fresh)), 0))
    kept = np.append(order[fresh[nth < copies]], len(words) - size)
    edges = np.bincount(kept, minlength=len(words) + 1) - np.bincount(kept + size, minlength=len(words) + 1)
    return np.cumsum(edges)[:-1] > 0


def equal_runs(text: np.ndarray, item: np.ndarray, min_match: int) -> tuple[np.ndarray, np.ndarray]:
    """(at_item, at_text) of all pairs of equal runs of `min_match` words, given both sides' words."""
    own, runs = window_hashes(text, min_match), window_hashes(item, min_match)
    order = np.argsort(runs, kind="stable")

    def counted(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = (np.searchsorted(runs[order], own[at], side=side) for side in ("left", "right"))
        return left, right - left

    at = np.arange(len(own))
    left, counts = counted(at)
    if counts.sum() > MANY_PAIRS:
        mask = worth_matching(text, len(item), min_match)
        at = np.flatnonzero(np.convolve(mask, np.ones(min_match, int), "valid") == min_match)
        left, counts = counted(at)
    at, left, counts = at[counts > 0], left[counts > 0], counts[counts > 0]
    hit = np.repeat(left - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    return order[hit].astype(np.int32), np.repeat(at, counts).astype(np.int32)


def tile(size: int, at_item: np.ndarray, at_doc: np.ndarray, min_match: int = MIN_MATCH) -> tuple[int, int]:
    """(words covered, longest tile) for one item of `size` words and one document.

    Item and document agree in the `min_match` words from at_item[k] and at_doc[k] on.
    Of equally long matches, the one on the lowest diagonal is taken first.
    """
    order = np.lexsort((at_item, at_doc - at_item))
    i, j = at_item[order], at_doc[order]
    low = j.min()
    used_item, used_doc = np.zeros(size + 1, int), np.zeros(j.max() - low + min_match + 1, int)
    covered = longest = 0
    while len(i):
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(i) != 1) | (np.diff(j) != 1)]))
        lengths = np.diff(np.append(starts, len(i)))
        best = int(lengths.argmax())
        length, a, b = int(lengths[best]) + min_match - 1, i[starts[best]], j[starts[best]] - low
        used_item[a + 1: a + length + 1] = used_doc[b + 1: b + length + 1] = 1
        covered, longest = covered + length, max(longest, length)
        item_marks, doc_marks = np.cumsum(used_item), np.cumsum(used_doc)
        free = (item_marks[i + min_match] == item_marks[i]) & (doc_marks[j - low + min_match] == doc_marks[j - low])
        i, j = i[free], j[free]
    return covered, longest


def run_filter(runs: DataFrame) -> np.ndarray:
    """A bit for each value of the lowest FILTER_BITS bits of `run`, set if any run has it."""
    low = F.col("run").bitwiseAND((1 << FILTER_BITS) - 1)
    words = runs.groupBy(F.shiftright(low, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), low.bitwiseAND(63).cast("int"))).alias("bits")).toPandas()
    table = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def with_runs(texts: DataFrame, min_match: int, table: np.ndarray | None = None) -> DataFrame:
    """`texts` with each distinct `run` of words in place of `text`; only those in the bit table, if given."""
    kept = [c for c in texts.columns if c != "text"]

    def runs(batches):
        for batch in sliced(batches, "text"):
            found = text_runs(batch.column("text"), min_match)
            if table is not None:
                low = [r & np.uint64((1 << FILTER_BITS) - 1) for r in found]
                found = [r[(table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1] for r, at in zip(found, low)]
            row = pa.array(np.repeat(np.arange(len(found)), [len(r) for r in found]))
            flat = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
            yield pa.RecordBatch.from_arrays([*[batch.column(c).take(row) for c in kept], pa.array(flat)], [*kept, "run"])

    ddl = [f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name in kept]
    return texts.mapInArrow(runs, ", ".join([*ddl, "run long"]))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, text: str = "text", key: str = "doc_id",
                       item_key: str = "item_id", item_text: str = "text", min_match: int = MIN_MATCH,
                       min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(key, item_key, coverage, longest, text_mark) for every benchmark item that a document gives away.

    Letters A-Z are lower-cased and ASCII punctuation separates words. `longest` is the longest
    tile in words and `text_mark` the `xxhash64` of the text, equal for equal texts. Items with
    fewer than `min_match` words can't be told from chance and match nothing, as do NULL or empty
    texts. Equal items are each reported.
    """
    items = stored(benchmark.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text")).withColumn(
        "item", F.monotonically_increasing_id()), "benchmark_items")
    seeds = stored(with_runs(items.select("item", "text"), min_match), "benchmark_runs")
    read = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("mark"))
    found = with_runs(read.select("mark", "text"), min_match, run_filter(seeds))
    # Each distinct run brings at most min_match words.
    shared = found.distinct().join(seeds, "run").groupBy("mark", "item").agg(F.count(F.lit(1)).alias("runs"))
    close = stored(shared, "shared_runs")

    def tiles(batches):
        for batch in batches:
            rows = {"id": [], "item_id": [], "coverage": [], "longest": [], "mark": []}
            texts, tests = batch.column("text"), batch.column("item_text")
            for row, count in enumerate(batch.column("runs").to_pylist()):
                item = split_words(tests.slice(row, 1), FOLDED).hashes
                if count * min_match < min_coverage * len(item):
                    continue
                pairs = equal_runs(split_words(texts.slice(row, 1), FOLDED).hashes, item, min_match)
                covered, longest = tile(len(item), *pairs, min_match)
                if covered >= min_coverage * len(item):
                    for name, value in zip(rows, (row, row, covered / len(item), longest, row)):
                        rows[name].append(value)
            at = pa.array(rows["id"], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(at), batch.column("item_id").take(at), pa.array(rows["coverage"], pa.float64()),
                 pa.array(rows["longest"], pa.int32()), batch.column("mark").take(at)], list(rows))

    pairs = read.join(close, "mark").join(items.select("item", "item_id", F.col("text").alias("item_text")), "item").select(
        "id", "item_id", "text", "item_text", "runs", "mark")
    kinds = dict(pairs.dtypes)
    return pairs.mapInArrow(tiles, f"id {kinds['id']}, item_id {kinds['item_id']}, coverage double, longest int, mark long").toDF(
        key, item_key, "coverage", "longest", "text_mark")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **settings) -> DataFrame:
    """Documents that give no benchmark item away, unchanged; settings as in `benchmark_overlaps`."""
    marks = benchmark_overlaps(docs, benchmark, text, **settings).select("text_mark").distinct()
    return docs.join(marks, F.xxhash64(docs[text]) == marks["text_mark"], "left_anti")
