"""Incremental warehouse: companies, jobs and salaries kept current as crawl files arrive.

The batch build becomes three streaming queries over the same crawl files,
each built from Spark's stateful operators:

* companies and jobs: rows deduplicated by their id (the state holds ids only);
* salaries: pay rows and job keys are each deduplicated, then joined by a
  stream-stream join on the match key. The join keeps both sides in state, so
  a posting's pay reaches jobs first seen in earlier batches and a new job
  receives earlier pay; a final dedup on ``salary_id`` drops pairs already
  emitted. The result equals the batch build over the whole input, ids
  included. No watermark is set, so no posting is ever dropped as late.

Every query writes through Spark's Parquet file sink with its own checkpoint:
after a stop, starting it again with the same folder resumes after the last
committed batch, and no row is written twice.

Two reports are kept current from these streams with ``foreachBatch``: each
batch writes its own delta partition (salary rows per month, new jobs per
place) with dynamic partition overwrite, so a replayed batch rewrites the same
delta, and a report is a small sum over its deltas.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobloom.functions.dates import month_label
from jobloom.functions.ids import surrogate_id
from jobloom.functions.numbers import share
from jobloom.operators.normalize import normalize_postings
from jobloom.operators.reports import dense_rank_desc
from jobloom.operators.warehouse import (
    DEFAULT_ORIGIN,
    company_rows,
    job_match_keys,
    job_rows,
    keyed_job_rows,
    pay_rows,
    salaries_from_pay_rows,
)
from jobloom.schema import COMPANY_COLUMNS, JOB_COLUMNS, RAW_POSTING_SCHEMA, SALARY_COLUMNS
from jobloom.session import RECOMMENDED_CONF
from jobloom.sources.postings import load_raw_postings

BATCH = "batch_id"

# Parts that each stateful step of a stream is split into. Every part writes files of its own in every batch, however few
# rows arrive, so more parts than the state needs only make batches slower.
STATE_PARTITIONS = 4


@contextmanager
def lasting_state(spark: SparkSession, partitions: int = STATE_PARTITIONS) -> Iterator[None]:
    """Streams started inside keep their state on disk and write only its changes; the session's settings stay as they are.

    Streams keep the settings of their first start, also after a restart. A session with fewer than ``partitions``
    shuffle partitions keeps its own number.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(min(partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))),
        "spark.sql.streaming.stateStore.providerClass": RECOMMENDED_CONF["spark.sql.streaming.stateStore.providerClass"],
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_crawl_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int = 1, recursive: bool = False
) -> DataFrame:
    """Raw posting files of a folder as a stream, oldest file first.

    With ``recursive`` the files may sit in sub-folders (such as one per crawl
    date); folder names are then not read as columns.
    """
    reader = (
        spark.readStream.schema(RAW_POSTING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
    )
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(source_dir)


def normalized_stream(
    spark: SparkSession, source_dir: str, cities: DataFrame, files_per_batch: int = 1, recursive: bool = False
) -> DataFrame:
    """Normalized posting rows of the crawl stream; the city lookup is a static table."""
    return normalize_postings(load_raw_postings(read_crawl_stream(spark, source_dir, files_per_batch, recursive)), cities)


def company_stream(normalized: DataFrame) -> DataFrame:
    """Each company row the first time it is seen."""
    return company_rows(normalized).dropDuplicates(["company_id"])


def job_stream(normalized: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Each job row the first time it is seen."""
    return job_rows(keyed_job_rows(normalized), origin).dropDuplicates(["job_id"])


def salary_stream(normalized: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Each salary row the first time both its pay row and its job have been seen."""
    pay = pay_rows(normalized)
    pay = pay.withColumn("pay_id", surrogate_id("pay", F.col("match_key"), F.col("salary"), F.col("create_dt")))
    pay = pay.dropDuplicates(["pay_id"]).drop("pay_id")
    keys = job_match_keys(job_rows(keyed_job_rows(normalized), origin)).dropDuplicates(["job_id"])
    return salaries_from_pay_rows(pay, keys).dropDuplicates(["salary_id"])


def _file_sink(df: DataFrame, folder: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", folder)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_warehouse_streams(
    spark: SparkSession,
    source_dir: str,
    root: str,
    cities: DataFrame,
    files_per_batch: int = 1,
    available_now: bool = True,
    source_recursive: bool = False,
    tables=("companies", "jobs", "salaries"),
) -> list[StreamingQuery]:
    """Start the streaming companies, jobs and salaries tables under ``root``."""
    cities = cities.persist()
    rows = normalized_stream(spark, source_dir, cities, files_per_batch, source_recursive)
    builders = {"companies": company_stream, "jobs": job_stream, "salaries": salary_stream}
    with lasting_state(spark):
        return [_file_sink(builders[name](rows), f"{root}/{name}", available_now) for name in tables]


def _delta_writer(folder: str, delta):
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            delta(batch)
            .withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(folder)
        )

    return write


def _month_delta(salaries: DataFrame) -> DataFrame:
    return salaries.groupBy(month_label(F.col("create_dt")).alias("month_id")).agg(F.count(F.lit(1)).alias("n"))


def _place_delta(jobs: DataFrame) -> DataFrame:
    return jobs.groupBy("location").agg(F.count(F.lit(1)).alias("n"))


def start_report_stream(
    spark: SparkSession,
    source_dir: str,
    root: str,
    cities: DataFrame,
    report: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    source_recursive: bool = False,
) -> StreamingQuery:
    """Keep a report's per-batch deltas current: ``report`` is ``"months"`` or ``"places"``."""
    cities = cities.persist()
    rows = normalized_stream(spark, source_dir, cities, files_per_batch, source_recursive)
    if report == "months":
        stream, delta = salary_stream(rows), _month_delta
    elif report == "places":
        stream, delta = job_stream(rows), _place_delta
    else:
        raise ValueError(f"unknown report {report!r}")
    folder = f"{root}/{report}_deltas"
    writer = stream.writeStream.foreachBatch(_delta_writer(folder, delta))
    writer = writer.option("checkpointLocation", f"{root}/{report}_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with lasting_state(spark):
        return writer.start()


def stream_salaries(spark: SparkSession, root: str) -> DataFrame:
    """The salary table written so far."""
    return spark.read.parquet(f"{root}/salaries").select(*SALARY_COLUMNS)


def stream_jobs(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/jobs").select(*JOB_COLUMNS)


def stream_companies(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/companies").select(*COMPANY_COLUMNS)


def monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Salary rows per month with share and dense rank, summed from the deltas."""
    counts = (
        spark.read.parquet(f"{root}/months_deltas")
        .groupBy("month_id")
        .agg(F.sum("n").cast("long").alias("counts"))
        .where(F.col("counts") > 0)
    )
    total = counts.agg(F.sum("counts").cast("long")).scalar()
    ranked = dense_rank_desc(counts.withColumn("percentage", share(F.col("counts"), total)), "counts")
    return ranked.select("month_id", "counts", "percentage", "ranks")


def place_job_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct jobs per normalized place, summed from the deltas."""
    return (
        spark.read.parquet(f"{root}/places_deltas")
        .groupBy("location")
        .agg(F.sum("n").cast("long").alias("jobs"))
    )
