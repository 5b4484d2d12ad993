"""Exactly-once stream of distinct posting rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobloom.schema import RAW_POSTING_COLUMNS
from jobloom.sources.postings import load_raw_postings
from jobloom.streaming.warehouse_stream import lasting_state, read_crawl_stream


def start_dedup_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    files_per_batch: int = 1,
    source_recursive: bool = False,
) -> StreamingQuery:
    """Append each distinct posting row (all 22 columns, nulls as ``''``) once to ``out_dir``.

    Rows are keyed by a hash of all their columns plus ``crawled_at``. The dedup
    state holds only those keys and keeps them, so a crawl that arrives months
    late appears in full and its repeats are still caught. The Parquet file sink commits each batch
    in its log, so a restart never emits a row twice.
    """
    rows = load_raw_postings(read_crawl_stream(spark, source_dir, files_per_batch, source_recursive))
    keyed = rows.withColumn("row_key", F.md5(F.to_json(F.struct(*[F.col(c) for c in RAW_POSTING_COLUMNS]))))
    distinct = keyed.dropDuplicates(["row_key", "crawled_at"])
    writer = (
        distinct.drop("row_key")
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with lasting_state(spark):
        return writer.start()


def distinct_postings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The deduplicated posting table written by the stream."""
    return spark.read.parquet(out_dir).select(*RAW_POSTING_COLUMNS)
