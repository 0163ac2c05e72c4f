"""SimHash fingerprints with built-in functions, and exact search by Hamming distance.

A text's terms are its pairs of neighbouring words, each weighted by how often it occurs:
every occurrence votes with the term's 64-bit hash on all bits of the fingerprint. The
votes for two bits share one 64-bit sum, so the whole count is 32 sums inside one hash
aggregation.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

#: A bit and the bit 32 places higher.
PAIR = 0x0000000100000001
LOW = 0xFFFFFFFF
TERM_WORDS = 2
#: Documents that share a window while each one meets its successor.
BUCKET_ROWS = 2000
#: The most buckets; their borders are held by the driver and sent to every task.
MAX_BUCKETS = 100_000
LOWEST = -(1 << 63)


def _votes(term_hash: Column) -> list[Column]:
    return [F.sum(F.shiftrightunsigned(term_hash, k).bitwiseAND(F.lit(PAIR))).alias(f"v{k}") for k in range(32)]


def _fingerprint(total: Column) -> Column:
    """A bit is set where the terms that set it hold more than half of the weight."""
    def bit(count: Column, k: int) -> Column:
        return F.when(count * 2 > total, F.shiftleft(F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long"))

    bits = [bit(F.col(f"v{k}").bitwiseAND(F.lit(LOW)), k) for k in range(32)]
    bits += [bit(F.shiftrightunsigned(F.col(f"v{k}"), 32), k + 32) for k in range(32)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def simhash(rows: DataFrame, keys: list[str], text: str, term_words: int = TERM_WORDS) -> DataFrame:
    """One fingerprint for each distinct value of `keys`: (*keys, fingerprint).

    `keys` must tell rows apart; rows that share them vote together. Words are split at
    ASCII white space. A text with fewer words than a term is one term; a text without
    words (NULL too) has the fingerprint 0.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[ \t\n\x0B\f\r]+"), "")
    split = rows.select(*keys, words.alias("_words"))
    terms = split.select(*keys, "_words", F.explode(F.sequence(
        F.lit(0), F.greatest(F.size("_words") - term_words, F.lit(0)))).alias("_at"))
    term = F.xxhash64(*[F.get("_words", F.col("_at") + i) for i in range(term_words)])
    hashed = terms.select(*keys, F.when(F.size("_words") > 0, term).otherwise(F.lit(0)).alias("_hash"))
    votes = hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_total"), *_votes(F.col("_hash")))
    return votes.select(*keys, _fingerprint(F.col("_total")).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of the terms' weights as two fingerprints estimate it, at least 0.

    The share of differing bits is the angle between the two texts' term vectors.
    """
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * F.lit(3.141592653589793 / 64)))


def _with_successors(docs: DataFrame, key: str, text: str, bucket_rows: int) -> DataFrame:
    """Rows (bucket, at, guest, key, text, next_text) in descending order of the key.

    The key's range is cut into buckets of about `bucket_rows` documents. Each bucket also
    gets the document that follows its last one as a guest, so every successor is found
    inside a bucket and each text is moved once.
    """
    order = F.coalesce(F.col(key), F.lit(LOWEST)).cast("long")
    count = docs.count()
    buckets = max(1, min(MAX_BUCKETS, -(-count // bucket_rows)))
    borders = docs.select(F.percentile_approx(
        order, [i / buckets for i in range(1, buckets)] or [0.5], 20 * buckets).alias("b")).first()["b"] or []
    splits = [float("-inf"), *sorted({float(b) for b in borders} or {0.0}), float("inf")]
    # The bucket rises with the key, also where a double holds fewer digits than the key.
    cut = Bucketizer(splits=splits, inputCol="_double", outputCol="_bucket")
    placed = cut.transform(docs.select(
        F.col(key).alias("key"), order.alias("order"), F.col(text).alias("text"), order.cast("double").alias("_double"))
    ).withColumn("bucket", F.col("_bucket").cast("int")).drop("_double", "_bucket")

    up = Window.orderBy("bucket")
    heads = placed.groupBy("bucket").agg(F.max("order").alias("order")).select(
        "order", F.coalesce(F.lead("bucket").over(up), F.first("bucket").over(up)).alias("before"))
    here = F.struct(F.col("bucket"), F.lit(False).alias("guest"))
    there = F.struct(F.col("before").alias("bucket"), F.lit(True).alias("guest"))
    # One row for each bucket at most.
    seated = placed.join(F.broadcast(heads), "order", "left").select(
        "key", "order", "text",
        F.explode(F.when(F.col("before").isNull(), F.array(here)).otherwise(F.array(here, there))).alias("seat"))
    down = Window.partitionBy("bucket").orderBy("guest", F.desc("order"), F.xxhash64("text"))
    return seated.select("key", "order", "text", "seat.*").select(
        "bucket", "guest", "key", F.coalesce("text", F.lit("")).alias("text"),
        F.row_number().over(down).alias("at"),
        F.coalesce(F.lead("text").over(down), F.lit("")).alias("next_text"))


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Fingerprint of every text and of an edited copy, to see how it follows edits.

    The copy has its last third (`floor(n_chars / 3)` characters) replaced by the first
    as many of the next document in descending order of the key; after the last comes the
    first. Returns (key, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next), fingerprints as 16 hex digits.

    A NULL text is empty. NULL keys come last; rows with equal keys follow the order of
    their texts' hashes. A single document follows itself.
    """
    rows = _with_successors(docs, key, text, bucket_rows)
    n = F.char_length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - third),
                      F.substring(F.col("next_text"), F.lit(1), third))
    rows = rows.select("bucket", "at", "guest", "key", "text", n.cast("long").alias("n_chars"), edited.alias("edited"))
    versions = rows.select(
        "bucket", "at", "guest", "key", "n_chars", F.unhex(F.sha2("edited", 256)).alias("edited_sha"),
        F.posexplode(F.array("text", "edited")).alias("version", "body"))
    marks = simhash(versions, ["bucket", "at", "guest", "key", "n_chars", "edited_sha", "version"], "body")
    line = Window.partitionBy("bucket").orderBy("at", "version")
    marks = marks.select("*", F.lead("fingerprint", 1).over(line).alias("edited_fingerprint"),
                         F.lead("fingerprint", 2).over(line).alias("next_fingerprint"))
    own = marks.where((F.col("version") == 0) & ~F.col("guest"))

    def digits(c: str) -> Column:
        return F.lower(F.lpad(F.hex(c), 16, "0"))

    return own.select(
        F.col("key").alias(key), "n_chars", F.lower(F.hex("edited_sha")).alias("edited_sha256"),
        digits("fingerprint").alias("fingerprint"), digits("edited_fingerprint").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def with_near_counts(marked: DataFrame, searched: Column, radius: int = 3) -> DataFrame:
    """Add `n_within_radius`: how many other fingerprints of the table are at most `radius` bits away.

    `marked` has `fingerprint` as 16 hex digits. Rows where `searched` doesn't hold get NULL.
    """
    high, low = (F.conv(F.substring("fingerprint", at, 8), 16, 10).cast("long") for at in (1, 9))
    number = F.shiftleft(high, 32).bitwiseOR(low)
    marked = stored(marked.withColumn("_searched", F.coalesce(searched, F.lit(False))), "marked_documents")
    pairs = within_radius(marked.where("_searched").select(number.alias("fingerprint")),
                          marked.select(number.alias("fingerprint")), radius)
    # Each fingerprint also finds itself.
    counts = pairs.groupBy(F.lower(F.lpad(F.hex("query"), 16, "0")).alias("fingerprint")).agg(
        (F.count(F.lit(1)) - 1).alias("n_within_radius"))
    # Only searched rows are joined: many others can share a fingerprint.
    found = marked.where("_searched").join(counts, "fingerprint", "left")
    rest = marked.where("not _searched").withColumn("n_within_radius", F.lit(None).cast("long"))
    return found.unionByName(rest).select(*[c for c in marked.columns if c != "_searched"], "n_within_radius")


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (query, fingerprint, distance) at most `radius` bits apart, exactly.

    Both sides have a long column `fingerprint`; repeats are folded, NULLs match nothing.
    The 64 bits are cut into `blocks` blocks. At most `radius` blocks can differ in a near
    pair, so it agrees in all others: for each choice of those, one permuted table is keyed
    by their bits and joined on equality. More blocks mean more tables with longer keys.
    """
    if not 0 <= radius < blocks <= 64:
        raise ValueError("radius must be at least 0 and below the number of blocks")
    borders = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - radius):
        mask = sum(1 << bit for b in kept for bit in range(borders[b], borders[b + 1]))
        masks.append(mask - (1 << 64) if mask >> 63 else mask)

    def tables(side: DataFrame, name: str) -> DataFrame:
        return side.select(F.col("fingerprint").alias(name)).where(F.col(name).isNotNull()).distinct().select(
            name, F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(m)) for m in masks])).alias("table", "bits"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return (tables(queries, "query").join(tables(fingerprints, "fingerprint"), ["table", "bits"])
            .select("query", "fingerprint", distance.alias("distance")).where(F.col("distance") <= radius).distinct())
