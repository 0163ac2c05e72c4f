"""Texts that share most of their word shingles, by an exact join over their rarest shingles.

A set of n shingles only links with sets that hold at least `percent` % of n, its own. So most
of any few of its shingles must be found in other texts, and a set that has too many to itself
drops out by counting, before it is compared with anything: first on the part with the smallest
hashes, then, for what is left, on the whole set.

The rest is joined on rare shingles. Sort every set by how many texts hold a shingle, rarest
first. Two sets that link share one near the start of both, and behind the first one they share
each must have enough shingles left for the overlap. Texts that only have passages in common,
however many they are, share frequent shingles and are not paired.

Candidates are verified on their whole sets. As only the components of the links are wanted,
not all pairs of a group are compared: first every text that holds a shingle with the group's
most typical one, then, where parts of a group are still apart, the members of different parts.
Parity sketches drop pairs before any sets are fetched. Sets take more room than texts, so they
are not stored but made again where needed.
"""

from __future__ import annotations

import hashlib
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.storage import stored
from pitwall.llm.words import LOWERED, sliced, split_words, window_hashes

SHINGLE_WORDS = 5
PERCENT = 80
#: Longs of the shortest sketch.
SHORT = 4
#: Shingles of a set, in percent, that must be found elsewhere in its part with the smallest hashes.
FOUND = 10


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of every text's runs of `width` words; a shorter text is one run."""
    words = split_words(texts, LOWERED)
    runs, first = window_hashes(words.hashes, width), words.first
    return [np.unique(runs[a: b - width + 1]) if b - a >= width else window_hashes(words.hashes[a:b], max(b - a, 1))
            for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def parity_sketch(shingles: np.ndarray, longs: int) -> np.ndarray:
    """64 * `longs` bits, each set if an odd number of the shingles fall on it."""
    counts = np.bincount((shingles & np.uint64(64 * longs - 1)).astype(np.int64), minlength=64 * longs)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view(np.uint64)


def long_sketch(shingles: np.ndarray) -> np.ndarray:
    """A parity sketch with about one to two bits for each shingle, at least 64 * `SHORT`."""
    return parity_sketch(shingles, max(SHORT, 1 << max(len(shingles) - 1, 0).bit_length() >> 6))


def found_elsewhere(n: int, percent: int) -> int:
    """How many of its `smallest_hashes` a set of n shingles shares with any partner of n or more."""
    return max(1, n * min(FOUND, percent) // 100)


def smallest_hashes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """As many as a partner may lack and `found_elsewhere` more."""
    n = len(shingles)
    return shingles[: n * (100 - percent) // 100 + found_elsewhere(n, percent)] if n else shingles


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *values]).view(np.int64)))


def with_sets(texts: DataFrame, wanted: list[str], width: int, percent: int) -> DataFrame:
    """`texts` with the column `text` replaced by what is wanted of each text's shingle set:
    its size `n_shingles`, `digest`, parity `sketch`, `smallest` hashes or all `shingles`."""
    kept = [c for c in texts.columns if c != "text"]
    kinds = {"n_shingles": "long", "digest": "binary"}

    def sets(batches):
        make = {
            "n_shingles": lambda found: pa.array([len(s) for s in found], pa.int64()),
            "digest": lambda found: pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in found], pa.binary()),
            "sketch": lambda found: _lists([long_sketch(s) for s in found]),
            "smallest": lambda found: _lists([smallest_hashes(s, percent) for s in found]),
            "shingles": _lists,
        }
        for batch in sliced(batches, "text"):
            found = shingle_sets(batch.column("text"), width)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *[make[w](found) for w in wanted]], [*kept, *wanted])

    names = [f"{f.name} {f.dataType.simpleString()}" for f in texts.schema if f.name in kept]
    return texts.mapInArrow(sets, ", ".join(names + [f"{w} {kinds.get(w, 'array<long>')}" for w in wanted]))


def _bits_apart(a: Column, b: Column) -> Column:
    """Differing bits of two sketches; one of twice the other's length is folded to fit."""
    def folded(own: Column, other: Column) -> Column:
        half = F.size(other)
        return F.when(F.size(own) > half, F.zip_with(F.slice(own, 1, half), F.slice(own, half + 1, half),
                                                     lambda x, y: x.bitwiseXOR(y))).otherwise(own)

    return F.aggregate(F.zip_with(folded(a, b), folded(b, a), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), add)


def _shared(shingles: DataFrame) -> DataFrame:
    """Rows whose `shingle` more than one text holds, with the number of those `texts`."""
    return shingles.withColumn("texts", F.count("*").over(Window.partitionBy("shingle"))).where("texts > 1")


class SetJoin:
    """Links between distinct sets: `classes` has each one's node, size and sketch, `texts` its node and text."""

    def __init__(self, classes: DataFrame, texts: DataFrame, width: int, percent: int):
        self.texts, self.width, self.percent = texts, width, percent
        self.sketches = classes.select("node", "n_shingles", "sketch")

    def may_link(self, apart: Column) -> Column:
        """Whether a pair (a, b) can link by its sizes and the bits by which two sketches differ."""
        small, large = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
        return (100 * small >= self.percent * large) & (
            apart * (100 + self.percent) <= (100 - self.percent) * (small + large))

    def may_overlap(self, a: str, b: str) -> Column:
        """Whether two sets can link if the shingle at hand is the first one they share."""
        return F.least(f"{a}.left", f"{b}.left") * (100 + self.percent) >= self.percent * (
            F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Those of the node pairs (x, y) whose whole sets are similar enough, as (a, b)."""
        close = stored(
            stored(pairs, "set_pairs").join(self.sketches.alias("a"), F.col("x") == F.col("a.node"))
            .join(self.sketches.alias("b"), F.col("y") == F.col("b.node"))
            .where(self.may_link(_bits_apart(F.col("a.sketch"), F.col("b.sketch")))).select("x", "y"), "close_sets")
        involved = stored(close.select("x").union(close.select("y")).toDF("node").distinct(), "compared_nodes")
        sets = stored(with_sets(self.texts.join(involved, "node", "left_semi"), ["shingles"], self.width, self.percent),
                      "compared_sets")
        a, b = (sets.select(F.col("node").alias(side), F.col("shingles").alias(f"of_{side}")) for side in "xy")
        shared = F.size(F.array_intersect("of_x", "of_y"))
        either = F.size("of_x") + F.size("of_y") - shared
        return close.join(a, "x").join(b, "y").where(100 * shared >= self.percent * either).select(
            F.col("x").alias("a"), F.col("y").alias("b"))

    def rare_shingles(self) -> DataFrame:
        """(shingle, member) on which all sets that link meet; a member is its node, its size and how
        many shingles it has `left` from this one on, rarest first."""
        smallest = with_sets(self.texts, ["smallest"], self.width, self.percent).select(
            "node", F.explode("smallest").alias("shingle"))
        # The smallest partner decides how many must be found.
        partner = F.ceil(F.col("n_shingles") * self.percent / 100)
        enough = F.greatest(F.lit(1), F.floor(partner * min(FOUND, self.percent) / 100))
        likely = stored(_shared(smallest).groupBy("node").count().join(self.sketches, "node").where(
            F.col("count") >= enough).select("node"), "likely_nodes")
        # Later steps only need these texts; finding them among all again would shuffle the whole table.
        self.texts = stored(self.texts.join(likely, "node", "left_semi"), "likely_texts")

        sets = with_sets(self.texts, ["n_shingles", "shingles"], self.width, self.percent)
        shared = _shared(sets.select("node", "n_shingles", F.explode("shingles").alias("shingle")))
        # Shingles that no other text holds come first, so they need no row to be counted.
        left = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("texts"), F.desc("shingle")))
        return shared.withColumn("left", left).where(100 * F.col("left") >= self.percent * F.col("n_shingles")).select(
            "shingle", F.struct("node", "n_shingles", "left").alias("member"))

    def links(self) -> DataFrame:
        """Links (a, b) that connect all similar sets; not every similar pair is listed."""
        # The most typical text of a group has the fewest rarer shingles.
        typical = F.max_by("member", F.struct(F.col("member.left") / F.col("member.n_shingles"), "member.node"))
        groups = stored(self.rare_shingles().withColumn("first", typical.over(Window.partitionBy("shingle"))), "set_groups")
        stars = groups.where((F.col("member.node") != F.col("first.node")) & self.may_overlap("member", "first")).select(
            F.least("member.node", "first.node").alias("x"), F.greatest("member.node", "first.node").alias("y")).distinct()
        links = stored(self.verified(stars), "set_links")

        # Where a group is in one piece by now, nothing is left to find.
        rooted = stored(self.sketches.select("node").join(connected_components(links), "node", "left").select(
            "node", F.coalesce("root", "node").alias("root")), "set_parts")
        heads = rooted.select(F.col("node").alias("head"), F.col("root").alias("first_root"))
        members = groups.select("shingle", "member.*", F.col("first.node").alias("head")).join(rooted, "node").join(heads, "head")
        apart = members.where("root <> first_root").alias("a").join(members.alias("b"), "shingle").where(
            (F.col("a.root") != F.col("b.root")) & (F.col("b.node") != F.col("b.head"))
            & ((F.col("b.root") == F.col("b.first_root")) | (F.col("a.node") < F.col("b.node")))
            & self.may_overlap("a", "b"))
        more = apart.select(F.least("a.node", "b.node").alias("x"), F.greatest("a.node", "b.node").alias("y")).distinct()
        return links.union(self.verified(more))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                      percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) for every row of `docs`.

    A-Z are lower-cased and words split at ASCII white space. A text's set holds its distinct
    runs of `width` words (fewer words: all of them as one run), compared by 64-bit hashes.
    Two texts link if their sets share at least `percent` % of their union; `component_id` is
    the smallest key that links lead to, the row's own included (NULL if all of those are).
    A text without words (NULL too) has an empty set and links with nothing.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.xxhash64(text).alias("mark"))
    sets = stored(with_sets(rows, ["n_shingles", "digest", "sketch"], width, percent), "shingle_sets")
    # One text stands for all with the same set: it is found again by its key and checksum.
    classes = stored(sets.where("n_shingles > 0").groupBy("digest").agg(
        F.min(F.struct("id", "mark")).alias("least"), F.first("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"), F.min("id").alias("least_id")).withColumn("node", F.monotonically_increasing_id()),
        "set_classes")
    texts = rows.join(classes.select("least", "node"), F.col("id").eqNullSafe(F.col("least.id"))
                      & F.col("mark").eqNullSafe(F.col("least.mark"))).select("node", "text")
    links = stored(SetJoin(classes, texts, width, percent).links(), "set_links")
    rooted = classes.join(connected_components(links), "node", "left").select(
        "digest", "least_id", F.coalesce("root", "node").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    found = rooted.join(smallest, "root").select("digest", "component_id")
    return sets.select("id", "n_shingles", "digest").join(found, "digest", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            F.col("id")).alias("component_id"))
