"""Jobs over the raw posting table: validation, analyst views and upsert views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators import analytics as an
from jobloom.operators import quality as qa
from jobloom.plans import inputs
from jobloom.sources.postings import read_posting_records, register_raw_postings
from jobloom.sources.sinks import merge_table, save_table

# The newest version of every posting.
LATEST_TABLE = "tb_latest_posting"
# Postings as loaded from CSV files, and the broken records among them.
LOADED_TABLE = "tb_loaded_posting"
REJECTED_TABLE = "tb_rejected_posting"


def load_posting_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load the CSV posting files below ``folder``: good records become the raw posting source, broken ones a table of their own.

    Returns every record, with a null ``rejected_record`` where it is good.
    """
    records = read_posting_records(spark, folder)
    good, rejected = F.col("rejected_record").isNull(), F.col("rejected_record").isNotNull()
    loaded = save_table(records, LOADED_TABLE)
    register_raw_postings(loaded.where(good).drop("rejected_record"))
    save_table(loaded.where(rejected).select("rejected_record", "crawled_at"), REJECTED_TABLE)
    return loaded


def profile_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, empties, distinct values and longest value of each posting column, as stored."""
    return qa.profile_columns(inputs.stored_postings(spark, data_dir))


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped rows that occur more than once, with their number of copies."""
    return qa.duplicate_rows(inputs.stored_postings(spark, data_dir))


def pay_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.pay_by_province(inputs.normalized_postings(spark, data_dir))


def approx_pay_quantiles_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_pay_quantiles_by_province(inputs.normalized_postings(spark, data_dir))


def approx_distinct_jobs_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.approx_distinct_jobs_by_city(inputs.normalized_postings(spark, data_dir))


def postings_by_channel_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.postings_by_channel_month(inputs.stored_postings(spark, data_dir))


def company_branch_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.company_branch_places(inputs.base_tables(spark, data_dir).companies)


def new_postings_per_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.new_postings_per_crawl(inputs.stored_postings(spark, data_dir))


def latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest crawled version of every posting URL: a stored table into which the last crawl is merged."""
    raw = inputs.raw_postings(spark, data_dir)
    last = F.lit(raw.agg(F.max("crawled_at").cast("string")).first()[0]).cast("timestamp_ntz")
    save_table(an.latest_postings(raw.where(F.col("crawled_at") < last)), LATEST_TABLE)
    return merge_table(raw.where(F.col("crawled_at") >= last), LATEST_TABLE, an.merge_latest)


def sample_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible one-percent sample of the stored posting rows."""
    return an.sample_postings(inputs.stored_postings(spark, data_dir))


def branch_job_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the jobs of each company name are spread over its branch places."""
    tables = inputs.base_tables(spark, data_dir)
    return an.branch_job_share(tables.companies, tables.jobs)


def reposted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs advertised again under another URL, with all their pay bands."""
    return an.reposted_jobs(inputs.normalized_postings(spark, data_dir))


def unresolved_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places to add to the city list, with the postings that use them."""
    return an.unresolved_places(
        inputs.stored_postings(spark, data_dir), inputs.cities(spark, data_dir), inputs.city_list_text(spark, data_dir)
    )


def pay_band_trend_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay offered per title and year beside the pay histories of both boards."""
    history = inputs.pay_history(spark, data_dir).unionByName(inputs.board_pay_history(spark, data_dir))
    return an.pay_band_trend_per_title(inputs.raw_postings(spark, data_dir), history)
