"""Pipeline from raw documents to training tokens.

Each stage is a function of (spark, docs, root) and works on what its predecessor kept.
`root` holds the stored tables, among them the benchmark whose passages must not leak.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import jobs, language, neardup, pieces, substrings, tiling
from pitwall.llm.storage import small_batches, stored


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without any letter; give those without a language the likeliest one.

    The languages stay as they are where no labelled document is there to learn from.
    """
    small_batches(spark)
    written = docs.where(F.col("text").rlike(r"\p{L}"))
    network = language.fit(jobs.training_rows(docs))
    if network is None:
        return written
    found = language.language(F.col("text"), network)
    return written.withColumn("lang", F.coalesce("lang", found["lang"]))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate component."""
    small_batches(spark)
    return neardup.drop_near_duplicates(docs)


def first_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and documents of which nothing is left."""
    small_batches(spark)
    judged = substrings.without_repeats(docs, spacing=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    left = judged.where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return left.select(*[
        text.alias(c) if c == "text" else
        F.when(F.col("n_removed") > 0, F.char_length("kept").cast(kind)).otherwise(F.col("row")[c]).alias(c)
        if c == "n_chars" else F.col("row")[c].alias(c) for c, kind in docs.dtypes])


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that give benchmark items away."""
    small_batches(spark)
    return tiling.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document that is left."""
    small_batches(spark)
    coded = pieces.encoded(F.col("text"), jobs.read_piece_model())
    return docs.select("doc_id", "lang", "source", coded.alias("coded")).select(
        "doc_id", "lang", "source", F.size("coded.token_ids").cast("long").alias("n_tokens"), "coded.*")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", first_passages),
    ("benchmark leaks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over the stored documents; each one's result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "_"))
    return docs
