"""The corpus operators applied to whole tables: ``query(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.llm import context_tree, cotraining, decontaminate, language, line_dedup, minhash, mixing, quality_rules, resampling, simhash, warc


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in runs of ten words that a benchmark item has too, and in which items."""
    hits = decontaminate.benchmark_hits(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page, from its text, its markup, its address and its host's other pages."""
    return language.page_languages(table(spark, data_dir, "pages"), table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with one occurrence left of each group of nearly equal lines."""
    return line_dedup.without_repeated_lines(table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its words, its source's size and target, and the words that the mix takes of it."""
    return mixing.taken_words(table(spark, data_dir, "documents")).drop("row")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from labelled ones by two views that teach each other."""
    return cotraining.document_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures of every document, whether it fails the rules on them, and whether it is kept in the end."""
    return quality_rules.verdicts(table(spark, data_dir, "documents")).select("doc_id", "measures.*", "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near duplicates."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is read back of every web page after the pages were written to web archives."""
    return warc.archive_round_trip(table(spark, data_dir, "pages"))


def document_code_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a byte model of the corpus and under single word counts."""
    return context_tree.document_scores(table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the longer documents, drawn so that their words resemble those of the benchmark."""
    drawn = resampling.resampled(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of distinct word pairs, and the smallest id among those that share most of them."""
    found = minhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
