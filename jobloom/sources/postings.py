"""Raw scraped postings: the fixed 22-column schema, CSV read and write."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.schema import POSTING_FIELDS, RAW_POSTING_COLUMNS, RAW_POSTING_SCHEMA

RAW_POSTINGS_VIEW = "raw_postings"


def load_raw_postings(raw: DataFrame) -> DataFrame:
    """Apply the fixed posting schema and turn every null string into ``''``.

    The 21 fields stay strings in source order, followed by ``crawled_at``.
    Non-empty values pass through byte for byte; rows are neither dropped nor
    added. Turning nulls into ``''`` keeps missing values equal to each other in
    the warehouse's equi-joins, as the crawler's CSV reader did.
    """
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in POSTING_FIELDS]
    return raw.select(*cols, F.col("crawled_at").cast("timestamp_ntz").alias("crawled_at"))


def read_raw_postings_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read a folder of quoted UTF-8 CSV posting files with the fixed schema.

    A header line is skipped by default. Doubled quotes inside a field are read
    as one quote. Empty fields become ``''``.
    """
    raw = (
        spark.read.schema(RAW_POSTING_SCHEMA)
        .option("header", header)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return load_raw_postings(raw)


def read_posting_records(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV posting files record by record: the 21 fields, ``crawled_at`` and ``rejected_record``.

    A record with exactly 21 values is good and has a null ``rejected_record``. Any other keeps its text as it stands in
    the file there, without the line end, and its fields are null. Backslashes are ordinary characters; commas and line
    breaks inside quotes belong to the value. ``crawled_at`` is the time at which the file was written. As a value may
    hold line breaks, a file is read by one task: store a large crawl as several files. Store the result before you
    select only ``rejected_record`` from it, which Spark refuses to do straight from the files.
    """
    fields = [T.StructField(c, T.StringType()) for c in [*POSTING_FIELDS, "rejected_record"]]
    records = (
        spark.read.schema(T.StructType(fields))
        .option("header", True)
        .option("multiLine", True)
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "rejected_record")
        .option("columnPruning", False)
        .option("recursiveFileLookup", True)
        .csv(path)
    )
    good = F.col("rejected_record").isNull()
    values = [F.when(good, F.coalesce(c, F.lit(""))).alias(c) for c in POSTING_FIELDS]
    return records.select(*values, F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("crawled_at"), "rejected_record")


def write_postings_csv(postings: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write postings as UTF-8 CSV with a header; list columns are comma-joined.

    Leading and trailing spaces are kept, so values read back byte for byte.
    """
    out = postings.select(
        *[
            F.array_join(F.col(c), ",").alias(c)
            if dict(postings.dtypes).get(c, "").startswith("array")
            else F.col(c)
            for c in RAW_POSTING_COLUMNS
            if c in postings.columns
        ]
    )
    (
        out.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def register_raw_postings(postings: DataFrame, name: str = RAW_POSTINGS_VIEW) -> DataFrame:
    """Register the loaded postings as the session's raw posting source table."""
    postings.createOrReplaceTempView(name)
    return postings
