"""Entry points taking (spark, root): prepare the stored `documents` or `pages` under `root`.

Each job runs its operator over the whole table and returns the operator's verdicts with
digests of the texts, so that results can be compared without moving the texts themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (archive, extraction, filters, fingerprints, jaccard, language, neardup, pieces, sharding,
                         substrings, tiling, urls)
from pitwall.llm.storage import small_batches
from pitwall.session import work_dir

SHARDS = 40
#: Fingerprints near a document's own are searched for each id that this number divides.
SEARCHED_EACH = 50
#: Rules of the URL filter, most specific last.
URL_RULES = [
    urls.Rule(urls.ALLOW, "org"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
]
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{root}/{name}.parquet")


def read_piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model in `folder` (default: the environment's TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def shard_documents(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Contiguous shards of near-equal bytes for all documents."""
    return sharding.balanced_shards(_table(spark, root, "documents"), shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def training_rows(docs: DataFrame) -> DataFrame:
    """Four fifths of the documents, by a checksum of their ids; the rest is held out."""
    return docs.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; the network never sees the held-out fifth."""
    docs = _table(spark, root, "documents")
    found = language.language(F.col("text"), language.fit(training_rows(docs)))
    return docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
                       found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash of every document and of an edited copy, and how alike they are.

    For every fiftieth id, also the number of other fingerprints near the document's own.
    """
    marked = fingerprints.edited_fingerprints(_table(spark, root, "documents"))
    return fingerprints.with_near_counts(marked, F.col("doc_id") % SEARCHED_EACH == 0)


def judge_page_urls(spark: SparkSession, root: str, rules: list[urls.Rule] | None = None) -> DataFrame:
    """Verdict on every page's URL, by rule or by its host's place in the link graph."""
    return urls.judge_urls(_table(spark, root, "pages"), URL_RULES if rules is None else rules)


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """One row for each document and benchmark item that it gives away."""
    return tiling.benchmark_overlaps(_table(spark, root, "documents"), _table(spark, root, "benchmark")).drop("text_mark")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return neardup.document_components(_table(spark, root, "documents"))


def encode_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token ids of every document, with the checks of round trip and parity."""
    coded = pieces.encoded(F.col("text"), read_piece_model(folder))
    return _table(spark, root, "documents").select("doc_id", coded.alias("coded")).select(
        "doc_id", F.size("coded.token_ids").cast("long").alias("n_tokens"), "coded.*")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the rest."""
    return substrings.without_repeats(_table(spark, root, "documents")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def extract_page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return _table(spark, root, "pages").select("page_id", "url", extraction.extracted(F.col("html")).alias("text")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def archive_pages(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write every page to a content-addressed archive and list its records as read back."""
    pages = _table(spark, root, "pages")
    kept = archive.write_archive(pages, target or work_dir(spark, "page_archive"))
    kind = dict(pages.dtypes)["page_id"]
    number = F.nullif(F.regexp_extract("refers_to", "^<urn:page:(.*)>$", 1), F.lit("none"))
    return kept.read().select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                              number.cast(kind).alias("refers_to"), "intact")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return jaccard.similar_documents(_table(spark, root, "documents"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes from every source, for all orders of applying them.

    A: few words; B: repeated words; C: capitals; D: signs of markup; E: copies of earlier texts.
    """
    marked = filters.marked_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return filters.filter_audit(marked, "ABCDE")
