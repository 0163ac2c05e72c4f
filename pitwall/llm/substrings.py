"""Removal of word passages that occur earlier in the corpus, found through sparse anchors.

A window of WINDOW words that occurs twice must be found without sending every window
through a shuffle. Positions are taken modulo PERIOD; those in COVER form a difference
cover, so for any two positions some shift below PERIOD brings both onto covered ones.
Hashing runs of ANCHOR = WINDOW - PERIOD + 1 words at covered positions alone therefore
gives any two equal windows an anchor in common. Only windows that hold a repeated anchor
are extended to their full length and compared over the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.words import BASE, Words, mixed, sliced, split_words, window_hashes

WINDOW = 20
PERIOD = 13
#: Every difference modulo 13 occurs between two of these.
COVER = (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1

_COVERED = np.isin(np.arange(PERIOD), COVER)


def _positions(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every word: its row, its position there, and how many words follow from it on."""
    counts = np.diff(words.first)
    row = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(row)) - words.first[row]
    return row, at, counts[row] - at


def _anchors(batches):
    """(doc, hash, at) of the anchors of each batch.

    An anchor seen more than once in a batch is known to repeat, which `~at` in place of
    `at` tells. The first sighting still stands for the batch under its hash; the others get
    a hash of their own, so that rows of a very common anchor don't meet in one task. Equal
    values of neighbouring rows stand together, which halves the shuffle's compressed size.
    """
    for batch in sliced(batches, "text"):
        docs = batch.column("doc").to_numpy()
        words = split_words(batch.column("text"))
        row, at, left = _positions(words)
        runs = window_hashes(words.hashes, ANCHOR)
        n = len(runs)
        picked = np.flatnonzero(_COVERED[at[:n] % PERIOD] & (left[:n] >= ANCHOR) & (at[:n] + left[:n] >= WINDOW))
        hashes = runs[picked]
        _, first, same, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
        later = np.ones(len(picked), dtype=bool)
        later[first] = False
        doc, at = docs[row[picked]], at[picked]
        spread = mixed(hashes + doc.view(np.uint64) + at.astype(np.uint64) * BASE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(np.where(later, spread, hashes).view(np.int64)),
             pa.array(np.where(count[same] > 1, ~at, at).astype(np.int32))], ["doc", "hash", "at"])


def _flags(words: Words, lists: pa.Array) -> np.ndarray:
    """True at the words whose positions `lists` holds for their row."""
    flags = np.zeros(len(words.starts) + 1, dtype=bool)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = np.fromiter((len(x) if x.is_valid else 0 for x in lists), int, len(lists))
    flags[np.repeat(words.first[:-1], sizes) + values] = True
    return flags[:-1]


def _candidates(words: Words, anchors: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Starts of the windows that hold a repeated anchor."""
    seen = np.concatenate([[0], np.cumsum(anchors)])
    n = len(anchors)
    ahead = seen[np.minimum(np.arange(n) + PERIOD, n)] - seen[:n]
    return np.flatnonzero((ahead > 0) & (left >= WINDOW))


def _windows(batches):
    """(rank, doc, hash, at) of the windows that hold a repeated anchor: each batch's earliest of a kind."""
    for batch in sliced(batches, "text"):
        batch = batch.filter(pc.and_(batch.column("anchors").is_valid(), pc.invert(batch.column("copy").fill_null(False))))
        if len(batch) == 0:
            continue
        rank, doc = (batch.column(c).to_numpy() for c in ("rank", "doc"))
        batch = batch.take(pa.array(np.lexsort((doc, rank))))
        rank, doc = (batch.column(c).to_numpy() for c in ("rank", "doc"))
        words = split_words(batch.column("text"))
        row, at, left = _positions(words)
        starts = _candidates(words, _flags(words, batch.column("anchors")), left)
        hashes = window_hashes(words.hashes, WINDOW)[starts] if len(starts) else np.zeros(0, np.uint64)
        first = np.sort(np.unique(hashes, return_index=True)[1])
        starts, hashes = starts[first], hashes[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(rank[row[starts]]), pa.array(doc[row[starts]]), pa.array(hashes.view(np.int64)),
             pa.array(at[starts].astype(np.int32))], ["rank", "doc", "hash", "at"])


def _removal(batches, spacing: bool):
    """Add the words that are left, with their own spacing or joined by one space, and the counts."""
    for batch in sliced(batches, "text"):
        words = split_words(batch.column("text"))
        _, _, left = _positions(words)
        starts = _candidates(words, _flags(words, batch.column("anchors")), left)
        copy = batch.column("copy").fill_null(False).to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(copy)), np.diff(words.first))
        repeated = starts[~copy[row[starts]] & ~_flags(words, batch.column("firsts"))[starts]]
        change = np.zeros(len(left) + 1, dtype=int)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + WINDOW, -1)
        kept = (np.cumsum(change[:-1]) == 0) & ~(copy & (np.diff(words.first) >= WINDOW))[row]
        before = np.concatenate([[0], np.cumsum(~kept)])[words.first]
        joined = words.cut if spacing else words.text
        texts = [joined(a + np.flatnonzero(kept[a:b])) for a, b in zip(words.first[:-1], words.first[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), batch.column("text"), pa.array(texts, pa.binary()).cast(pa.string()),
             pa.array(np.diff(words.first)), pa.array(np.diff(before))],
            ["row", "text", "kept", "n_words", "n_removed"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", spacing: bool = False) -> DataFrame:
    """Take out every word covered by a window of 20 words that also starts earlier.

    Words are split at ASCII white space and compared exactly as they are. Earlier means a
    smaller key or, in the same document, an earlier start; NULL keys come last, and equal
    keys are ordered by a hash of the row. Windows are judged on the input, not on what is
    left. Rows equal in key and text are one document and get the same result.

    Returns (row, text, kept, n_words, n_removed): `row` holds the other columns of `docs`,
    `text` the input, `kept` the words left, joined by one space (empty for a NULL text). With `spacing`, they keep
    the white space and line breaks between them.
    """
    others = [docs[c] for c in docs.columns if c != text]
    rows = docs.select(
        F.xxhash64(key, text).alias("doc"), F.coalesce(F.col(key), F.lit((1 << 63) - 1)).cast("long").alias("rank"),
        F.col(text).alias("text"), F.struct(*others).alias("row"))

    anchors = rows.select("doc", "text").mapInArrow(_anchors, "doc long, hash long, at int")
    shared = anchors.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("hash"))).where(
        "at < 0 OR times > 1").select("doc", F.when(F.col("at") < 0, F.bitwise_not("at")).otherwise(F.col("at")).alias("at"))
    # Every window of a later copy of a whole text is known to repeat.
    whole = rows.select("doc", "rank", F.xxhash64("text").alias("same"), F.octet_length("text").alias("size"))
    original = whole.groupBy("same", "size").agg(F.min(F.struct("rank", "doc")).alias("first"))
    copies = whole.join(original, ["same", "size"]).where(F.col("doc") != F.col("first.doc"))
    facts = shared.select("doc", "at", F.lit(False).alias("copy")).union(
        copies.select("doc", F.lit(None).cast("int"), F.lit(True)))
    marked = rows.join(facts.groupBy("doc").agg(
        F.collect_set("at").alias("anchors"), F.max("copy").alias("copy")), "doc", "left")

    # Dealt out in the order of the texts; grouping before the shuffle would sort it away.
    windows = marked.mapInArrow(_windows, "rank long, doc long, hash long, at int").repartition("hash")
    firsts = windows.groupBy("hash").agg(F.min(F.struct("rank", "doc", "at")).alias("first")).select("first.*")
    judged = marked.join(firsts.groupBy("doc").agg(F.collect_set("at").alias("firsts")), "doc", "left")
    row = judged.schema["row"].dataType.simpleString()
    return judged.mapInArrow(lambda batches: _removal(batches, spacing), f"row {row}, text string, kept string, n_words long, n_removed long")
