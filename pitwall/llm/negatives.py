"""Hard negatives for contrastive training: rows that are nearly, but not quite, as close as a positive.

For every anchor, the search first finds its closest rows of the same label and then, for each
of these positives, the closest rows of other labels whose score lies in a band below it.
Scores are inner products of whole-number vectors, so they are exact.

Rows and anchors are dealt to blocks of bounded size, and every block of rows meets every
block of anchors in one task. There, the rows are sorted by length and cut into buckets; each
bucket keeps, for every coordinate, its rows in order of that coordinate's value in the row's
direction. A score that an anchor still needs bounds the angle between the two, and so the
values that the anchor's largest coordinates can have in a row: rows outside any of these
ranges are never looked at, nor are buckets too short to reach the score.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

#: Rows and anchors in a block, and rows in a bucket.
ROW_BLOCK = 1 << 16
ANCHOR_BLOCK = 1 << 13
BUCKET = 1 << 11
#: Coordinates of an anchor whose value ranges choose the candidates.
FOCUS = 3
FOUND = "anchor_id {0}, positive_id {0}, other_id {0}, score long"


def matrix(vectors: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers floor(scale * x); short ones end in zeros."""
    flat = vectors.combine_chunks()
    sizes = np.diff(flat.offsets.to_numpy())
    out = np.zeros((len(flat), width))
    row = np.repeat(np.arange(len(flat)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out[row, at] = np.floor(flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def value_range(cosines: tuple[float, float], own: float) -> tuple[float, float]:
    """Values a unit vector can have where another has `own`, if their cosine lies in the given range."""
    near, far = np.arccos(cosines[1]), np.arccos(cosines[0])
    turn = np.arccos(own)
    closest = 0.0 if near <= turn <= far else min(abs(near - turn), abs(far - turn))
    widest = np.pi if near <= np.pi - turn <= far else max(min(a + turn, 2 * np.pi - a - turn) for a in (near, far))
    return np.cos(widest) - 1e-9, np.cos(closest) + 1e-9


class Bucket:
    """Vectors of similar length with sorted lists of each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        self.vectors, self.ids, self.labels = vectors, ids, labels
        self.longest, self.shortest = lengths[0], lengths[-1]
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.values = np.take_along_axis(self.directions, self.order, axis=0)

    def cosines(self, length: float, low: float, high: float) -> tuple[float, float]:
        """Range of cosines with which a vector of the given length scores between low and high."""
        short, long = length * self.shortest, length * self.longest
        least = (low / long if long else -np.inf if low <= 0 else np.inf) if low > 0 else (low / short if short else -np.inf)
        most = (high / short if short else np.inf) if high >= 0 else (high / long if long else -np.inf)
        return least - 1e-9, most + 1e-9

    def candidates(self, anchor: np.ndarray, length: float, low: float, high: float) -> np.ndarray | slice:
        """Rows whose coordinates allow a score between low and high."""
        least, most = self.cosines(length, low, high)
        if least > 1 or most < -1:
            return np.zeros(0, np.int64)
        if length == 0 or self.shortest == 0:
            return slice(None)
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        bounds = [value_range((max(least, -1.0), min(most, 1.0)), own) for own in np.clip(anchor[focus] / length, -1, 1)]
        cuts = [np.searchsorted(self.values[:, c], bound) for c, bound in zip(focus, bounds)]
        tightest = int(np.argmin([b - a for a, b in cuts]))
        a, b = cuts[tightest]
        rows = self.order[a:b, focus[tightest]]
        for i, (c, (low_value, high_value)) in enumerate(zip(focus, bounds)):
            if i != tightest and cuts[i][1] - cuts[i][0] < len(self.order):
                value = self.directions[rows, c]
                rows = rows[(value >= low_value) & (value <= high_value)]
        return slice(None) if len(rows) == len(self.order) else rows


def buckets(vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[Bucket]:
    """The longest vectors first."""
    lengths = np.sqrt((vectors ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    return [Bucket(vectors[part], lengths[part], ids[part], labels[part])
            for part in (order[i: i + BUCKET] for i in range(0, len(order), BUCKET))]


@dataclass
class Wanted:
    """The best rows found so far with a score between low and high: highest first, ties by id."""

    positive: object
    low: float
    high: float
    count: int
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    ids: np.ndarray | None = None

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.low) & (scores <= self.high)
        scores = np.concatenate([self.scores, scores[fits]])
        ids = ids[fits] if self.ids is None else np.concatenate([self.ids, ids[fits]])
        best = np.lexsort((ids, -scores))[: self.count]
        self.scores, self.ids = scores[best], ids[best]
        if len(best) == self.count:
            self.low = self.scores[-1]


def search(index: list[Bucket], anchor: np.ndarray, own, label, same_label: bool, wanted: list[Wanted]) -> None:
    """Fill `wanted` from all buckets, for the anchor with the id `own`."""
    length = float(np.sqrt((anchor ** 2).sum()))
    for bucket in index:
        low, high = min(w.low for w in wanted), max(w.high for w in wanted)
        rows = bucket.candidates(anchor, length, low, high)
        ids = bucket.ids[rows]
        if len(ids) == 0:
            continue
        fits = (bucket.labels[rows] == label) == same_label
        if same_label:
            fits &= ids != own
        scores = bucket.vectors[rows] @ anchor
        for w in wanted:
            w.offer(scores[fits], ids[fits])


def _exact(vectors: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both in the smallest type that holds all their inner products exactly."""
    most = np.sqrt((vectors ** 2).sum(axis=1).max(initial=0) * (anchors ** 2).sum(axis=1).max(initial=0))
    if most >= 1 << 53:
        raise ValueError("scores of 2**53 and more are not exact; use a smaller scale")
    kind = np.float32 if most < 1 << 24 else np.float64
    return vectors.astype(kind), anchors.astype(kind)


def block_search(rows: DataFrame, anchors: DataFrame, same_label: bool, count: int, scale: float) -> DataFrame:
    """The best `count` rows of every block of rows, for each anchor and each of its bands of scores.

    `rows` and `anchors` have id, label and vector; the anchors' `bands` list positive_id, low, high.
    """
    def blocks(df: DataFrame, size: int) -> int:
        return -(-df.count() // size) or 1

    row_blocks, anchor_blocks = blocks(rows, ROW_BLOCK), blocks(anchors, ANCHOR_BLOCK)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = rows.select("id", "label", "vector", dealt(row_blocks).alias("rows"), numbers(anchor_blocks).alias("anchors"))
    # Anchors are rows too: named anew, their columns are told apart from the rows'.
    right = anchors.select(*[F.col(c).alias(c) for c in ("id", "label", "vector", "bands")], dealt(anchor_blocks).alias("anchors"),
                           numbers(row_blocks).alias("rows"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = FOUND.format(kind)

    def meet(near: pa.Table, asking: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "positive_id": [], "other_id": [], "score": []}
        if near.num_rows and asking.num_rows:
            width = max(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max()) for t in (near, asking))
            vectors, queries = _exact(matrix(near.column("vector"), width, scale), matrix(asking.column("vector"), width, scale))
            ids, labels = near.column("id").to_numpy(), near.column("label").to_numpy()
            groups = {label: labels == label for label in np.unique(labels)} if same_label else {}
            index = {label: buckets(vectors[own], ids[own], labels[own]) for label, own in groups.items()}
            whole = [] if same_label else buckets(vectors, ids, labels)
            for own, label, query, bands in zip(asking.column("id").to_pylist(), asking.column("label").to_pylist(), queries,
                                                asking.column("bands").to_pylist()):
                wanted = [Wanted(b["positive_id"], b["low"], b["high"], count) for b in bands]
                search(index.get(label, []) if same_label else whole, query, own, label, same_label, wanted)
                for w in wanted:
                    size = len(w.scores)
                    found["anchor_id"] += [own] * size
                    found["positive_id"] += [w.positive] * size
                    found["other_id"] += [] if w.ids is None else w.ids.tolist()
                    found["score"] += w.scores.astype(np.int64).tolist()
        ids_type = near.schema.field("id").type
        return pa.table({name: pa.array(values, pa.int64() if name == "score" else ids_type) for name, values in found.items()})

    return left.groupBy("rows", "anchors").cogroup(right.groupBy("rows", "anchors")).applyInArrow(meet, schema)


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Rank the finds of all blocks together and keep the first `count`."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: float = 256, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its `positives` best other rows of the same label. Each gets the
    `negatives` best rows of other labels that score between `low` and `high` percent of it.
    Components count as floor(scale * x). Higher scores come first, ties by smaller key. Rows
    without key, label or vector, or with a missing or infinite component, take no part; of rows
    that share a key, the one with the smallest label and vector does. Short vectors end in zeros.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite)
    one = usable.groupBy(F.col(key).alias("id")).agg(F.min(F.struct(
        F.col(label).alias("label"), F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))).alias("row"))
    vectors = stored(one.select("id", "row.*"), "vectors")
    anchors = vectors.where("anchor").drop("anchor")
    every = F.array(F.struct(F.lit(None).cast(vectors.schema["id"].dataType).alias("positive_id"),
                             F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    same = block_search(vectors, anchors.withColumn("bands", every), True, positives, scale)
    best = stored(_first(same, ["anchor_id"], positives).select(
        "anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # Whole scores s with low * p <= 100 * s <= high * p.
    band = F.struct("positive_id", F.ceil(low * F.col("positive_score") / 100).cast("double").alias("low"),
                    F.floor(high * F.col("positive_score") / 100).cast("double").alias("high"))
    bands = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(band).alias("bands"))
    other = block_search(vectors, anchors.join(bands, "id"), False, negatives, scale)
    return _first(other, ["anchor_id", "positive_id"], negatives).join(best, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
