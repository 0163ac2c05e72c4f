"""Language identification with a small convolutional network over bytes.

Filters over two, three and four bytes slide over fixed windows; each filter's largest
response in a window feeds a softmax over the languages. A filter's weights are one table of
256 entries for each of its bytes, so a response is a sum of table look-ups; for applying
the network, the tables of neighbouring bytes are added up beforehand. It is trained here in
numpy on short pieces of labelled texts and applied to all windows of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Bytes in a window, and windows processed at a time.
LENGTH = 128
BATCH = 64
#: Bytes that each filter looks at: eight filters of each width.
WIDTHS = np.repeat([2, 3, 4], 8)
SPAN = 4
#: Labelled texts for each language, and passes over them.
TEXTS_PER_LANGUAGE = 1000
EPOCHS = 12
STEP = 0.01


@dataclass
class Network:
    languages: list[str]
    #: (SPAN, 256, filters); 0 beyond a filter's width.
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Response of each filter at each place of each window: (place, window, filter)."""
        across, places = windows.T, windows.shape[1] - SPAN + 1
        return sum(self.filters[k].take(across[k: k + places], axis=0) for k in range(SPAN))

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """What the first two bytes add to each filter, and the last two."""
        a, b, c, d = self.filters
        return tuple((x[:, None] + y[None, :]).reshape(1 << 16, -1) for x, y in ((a, b), (c, d)))

    def classify(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def cut_windows(texts: list[bytes]) -> np.ndarray:
    """One window for each text, filled up with zeros."""
    return np.frombuffer(b"".join(t[:LENGTH].ljust(LENGTH, b"\0") for t in texts), np.uint8).reshape(-1, LENGTH)


def train(texts: list[bytes], labels: list[str], epochs: int = EPOCHS, seed: int = 1) -> Network:
    """Fit the network by Adam on one window of each text."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    windows = cut_windows(texts)
    random = np.random.default_rng(seed)
    used = (np.arange(SPAN)[:, None, None] < WIDTHS).astype(np.float32)
    network = Network(languages, used * random.normal(0, 0.1, (SPAN, 256, len(WIDTHS))).astype(np.float32),
                      random.normal(0, 0.1, (len(WIDTHS), len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    values = [network.filters, network.weights, network.bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at: at + 64]
            batch = windows[rows]
            responses = network.responses(batch)
            features, places = responses.max(axis=0), responses.argmax(axis=0)
            error = network.classify(features)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            # Only the place with the largest response learns.
            slope = np.zeros_like(network.filters)
            for k in range(SPAN):
                seen = batch[np.arange(len(rows))[:, None], places + k]
                np.add.at(slope[k], (seen, np.arange(len(WIDTHS))), error @ network.weights.T)
            slopes = [slope * used, features.T @ error, error.sum(axis=0)]
            step += 1
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                value -= STEP * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return network


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang",
        per_language: int = TEXTS_PER_LANGUAGE) -> Network | None:
    """Train on at most `per_language` texts of each label, one piece of each.

    Texts and the places of their pieces are picked by a hash of the key. Rows without a
    label, key or text are left out; None if no row is left.
    """
    mark = F.xxhash64(key)
    # Hashes are spread evenly: below this one lie about four times the texts wanted, so that
    # ranking a label moves few rows however common it is.
    lowest = -(1 << 63)
    counts = docs.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    limit = (lowest + F.least(F.lit(1.0), 4.0 * per_language / F.col("n")) * 2.0 ** 64).cast("long")
    begin = F.pmod(mark, F.greatest(F.char_length(text) - LENGTH, F.lit(1))).cast("int") + 1
    rank = Window.partitionBy("label").orderBy("mark", "piece")
    rows = docs.where(F.col(label).isNotNull() & F.col(key).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(label).alias("label"), mark.alias("mark"), F.substring(F.col(text), begin, F.lit(LENGTH)).alias("piece"))
    # One row for each label, of which the network holds more than this.
    rows = rows.join(F.broadcast(counts.select("label", limit.alias("limit"))), "label").where("mark <= limit")
    rows = rows.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= per_language).orderBy(
        "mark", "piece").collect()
    return train([r["piece"].encode() for r in rows], [r["label"] for r in rows]) if rows else None


def average_scores(texts: pa.Array, network: Network) -> np.ndarray:
    """Each text's language scores, averaged over all its windows by their bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    counts = -(-np.diff(offsets) // LENGTH)
    owner = np.repeat(np.arange(len(texts)), counts)
    begins = offsets[owner] + LENGTH * (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner])
    sizes = np.minimum(LENGTH, offsets[owner + 1] - begins)
    total = np.zeros((len(texts), len(network.languages)))
    head, tail = network.pair_tables()
    for at in range(0, len(owner), BATCH):
        part = slice(at, at + BATCH)
        places = begins[part, None] + np.arange(LENGTH)
        inside = np.arange(LENGTH) < sizes[part, None]
        across = np.where(inside, data[np.minimum(places, len(data) - 1)], 0).T.astype(np.int64)
        pairs = across[:-1] << 8 | across[1:]
        features = (head.take(pairs[:-2], axis=0) + tail.take(pairs[2:], axis=0)).max(axis=0)
        np.add.at(total, owner[part], network.classify(features) * sizes[part, None])
    return total / np.maximum(np.diff(offsets), 1)[:, None]


def language(text: Column, network: Network | None) -> Column:
    """Struct (lang, score): the likeliest language of the whole text and its mean score.

    A text that is NULL or has no letter is `und` with score 0, as is every text without a network.
    """
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if network is None:
        return nothing

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        scores = average_scores(texts, network)
        best = scores.argmax(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(network.languages).take(pa.array(best)), pa.array(np.minimum(scores.max(axis=1), 1.0))],
            ["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), predict(text)).otherwise(nothing)
