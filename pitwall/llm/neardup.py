"""Near-duplicate components: SimHash fingerprints linked within a few bits.

Distinct fingerprints are dealt to shards by a vantage-point tree. Each node splits by the
Hamming distance to one fingerprint; by the triangle inequality, two fingerprints at most
`radius` apart meet in at least one child when those within `radius` inside the border also
go to the far side. A shard searches its own fingerprints with a deeper tree of the same
kind and returns each member's link to the smallest one it is connected to, so a dense
group of copies yields one row per member, not one per pair. Components of these links are
then found over all shards.
"""

from __future__ import annotations

from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components, local_components
from pitwall.llm.storage import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Distinct fingerprints that a shard is meant to hold, and a leaf inside a shard.
SHARD_SIZE = 1 << 16
LEAF_SIZE = 768
#: Fingerprints from which the driver plans the shards' tree.
TREE_SAMPLE = 50_000
#: Fingerprint pairs compared at a time.
TILE = 1 << 21


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII only
    if not words:
        return 0
    runs = [words[i:] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
    ones, total = np.zeros(64, dtype=np.int64), 0
    digest, shingles = xxhash.xxh64_intdigest, map(b" ".join, zip(*runs)) if len(runs) > 1 else iter(runs[0])
    while len(hashes := np.fromiter((digest(s, 42) for s in islice(shingles, 1 << 16)), dtype="<u8")):
        total += len(hashes)
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def shingle_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of SimHash fingerprints (long).

    A-Z are lower-cased and words split at ASCII white space. Every shingle counts as often
    as it occurs; its hash is XXH64 with seed 42. A bit is set if more than half of the
    hashes set it. A text with fewer words than a shingle is one shingle; one without
    words (NULL too) has the fingerprint 0.
    """
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array((text_fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return fingerprints(text)


def _split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """Vantage point and border with the least work left, or None if no split saves any."""
    best, choice = 0.9 * len(points) ** 2, None
    for vantage in points[:: max(1, len(points) // 12)][:12]:
        upto = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65 + radius))
        inner, outer = upto[:64], len(points) - np.concatenate([np.zeros(radius, int), upto])[: 64]
        work = inner.astype(float) ** 2 + outer.astype(float) ** 2
        if work.min() < best:
            best, choice = work.min(), (vantage, int(work.argmin()))
    return choice


def _children(points: np.ndarray, vantage: np.uint64, border: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    distance = np.bitwise_count(points ^ vantage).astype(int)
    return np.flatnonzero(distance <= border), np.flatnonzero(distance > border - radius)


def plan_tree(sample: np.ndarray, total: int, radius: int, shard_size: int) -> list[tuple]:
    """Nodes (vantage, border, inner node, outer node), or (shard,) for a leaf."""
    nodes: list[tuple] = [()]
    todo, shards = [(0, sample)], 0
    while todo:
        at, points = todo.pop()
        split = _split(points, radius) if len(points) * total > shard_size * len(sample) and len(points) > 8 else None
        if split is None:
            nodes[at], shards = (shards,), shards + 1
            continue
        nodes[at] = (*split, len(nodes), len(nodes) + 1)
        nodes += [(), ()]
        inner, outer = _children(points, *split, radius)
        todo += [(nodes[at][2], points[inner]), (nodes[at][3], points[outer])]
    return nodes


def deal(nodes: list[tuple], points: np.ndarray, radius: int):
    """(shard, indices of its points) for every shard that gets any."""
    todo = [(0, np.arange(len(points)))]
    while todo:
        at, rows = todo.pop()
        if len(rows) == 0:
            continue
        if len(nodes[at]) == 1:
            yield nodes[at][0], rows
            continue
        vantage, border, inner, outer = nodes[at]
        near, far = _children(points[rows], vantage, border, radius)
        todo += [(inner, rows[near]), (outer, rows[far])]


def _leaf_links(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None, :]) <= radius)
    return a[a < b], b[a < b]


def _dense_links(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect points which no split tells apart: reached ones aren't compared again."""
    rest, tops, found = np.arange(len(points)), [], []
    while len(rest):
        top, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            step = max(1, TILE // len(rest))
            tile = np.bitwise_count(points[rest][None, :] ^ points[front[:step]][:, None]) <= radius
            near = tile.any(axis=0)
            front, hits, rest = np.concatenate([front[step:], rest[near]]), rest[near], rest[~near]
            found.append(hits)
            tops.append(np.full(len(hits), top))
    none = [np.zeros(0, int)]
    return np.concatenate(tops or none), np.concatenate(found or none)


def shard_links(points: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct points, the index of the first one it is connected to."""
    todo, heads, tails = [np.arange(len(points))], [], []
    while todo:
        rows = todo.pop()
        split = _split(points[rows], radius) if len(rows) > LEAF_SIZE else None
        if split:
            todo += [rows[part] for part in _children(points[rows], *split, radius)]
            continue
        a, b = (_leaf_links if len(rows) <= LEAF_SIZE else _dense_links)(points[rows], radius)
        first = local_components(len(rows), a, b)
        linked = np.flatnonzero(first != np.arange(len(rows)))
        heads.append(rows[first[linked]])
        tails.append(rows[linked])
    none = [np.zeros(0, int)]
    return local_components(len(points), np.concatenate(heads or none), np.concatenate(tails or none))


def fingerprint_links(fingerprints: DataFrame, radius: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Links (a, b) that connect all distinct values of `fingerprint` at most `radius` bits apart.

    Not all near pairs are listed, but any near pair is connected by the links.
    """
    total = fingerprints.count()
    sample = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(TREE_SAMPLE).toPandas()["fingerprint"]
    nodes = plan_tree(sample.to_numpy(np.int64).view(np.uint64), max(total, 1), radius, shard_size)

    def to_shards(batches):
        for batch in batches:
            points = batch.column(0).to_numpy(zero_copy_only=False)
            for shard, rows in deal(nodes, points.view(np.uint64), radius):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), shard), pa.int32()), pa.array(points[rows])], ["shard", "fingerprint"])

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.sort(shard["fingerprint"].to_numpy(np.int64))
        first = shard_links(points.view(np.uint64), radius)
        linked = np.flatnonzero(first != np.arange(len(points)))
        return pd.DataFrame({"a": points[first[linked]], "b": points[linked]})

    return (fingerprints.select("fingerprint").mapInArrow(to_shards, "shard int, fingerprint long")
            .groupBy("shard").applyInPandas(search, "a long, b long"))


def near_components(marked: DataFrame, key: str = "doc_id", radius: int = MAX_DISTANCE,
                    shard_size: int = SHARD_SIZE) -> DataFrame:
    """Component of every distinct fingerprint: (fingerprint, component_id, root).

    `marked` has `key` and `fingerprint`. Texts are connected if a chain of fingerprints,
    each at most `radius` bits from the next, joins them; `component_id` is the smallest
    key in the component (NULL if all its keys are), `root` its smallest fingerprint.
    """
    classes = stored(marked.groupBy("fingerprint").agg(F.min(key).alias("first_id")), "fingerprint_classes")
    links = stored(fingerprint_links(classes, radius, shard_size), "fingerprint_links")
    roots = connected_components(links)
    rooted = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "component_id", "root")


def document_components(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """(key, fingerprint as 16 hex digits, component_id) for every row of `docs`."""
    marked = stored(docs.select(F.col(key), shingle_fingerprint(F.col(text), shingle_words).alias("fingerprint")),
                    "document_fingerprints")
    return marked.join(near_components(marked, key, radius), "fingerprint").select(
        key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE) -> DataFrame:
    """One document of each component: the one with the smallest key, all columns unchanged.

    NULL keys count as larger than all others. Of rows that share key and fingerprint, one stays.
    """
    # Whatever the columns are called, inside `row` their names clash with none.
    marked = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[key].alias("id"),
                         shingle_fingerprint(docs[text], shingle_words).alias("fingerprint"))
    narrow = stored(marked.select("id", "fingerprint"), "document_fingerprints")
    components = near_components(narrow, "id", radius)
    # Of a component's fingerprints, several can hold its smallest key: take the smallest.
    kept = narrow.groupBy("fingerprint").agg(F.min("id").alias("id")).join(components, "fingerprint").where(
        F.col("id").eqNullSafe(F.col("component_id"))).groupBy("id", "root").agg(F.min("fingerprint").alias("of"))
    found = marked.join(kept.select(F.col("id").alias("kept"), "of"),
                        F.col("id").eqNullSafe(F.col("kept")) & (F.col("fingerprint") == F.col("of")), "left_semi")
    return found.dropDuplicates(["id", "fingerprint"]).select(*[F.col("row")[c].alias(c) for c in docs.columns])
