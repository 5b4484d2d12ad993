"""Jobs that load the sources, normalize postings and build the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators import normalize as norm
from jobloom.operators import warehouse as wh
from jobloom.operators.quality import assert_integrity, warehouse_integrity_counts
from jobloom.plans import inputs
from jobloom.plans.publish import COMPANY_TABLE, JOB_TABLE, SALARY_TABLE, written_tables
from jobloom.sources.cities import register_city_list
from jobloom.sources.pay_history import register_pay_history
from jobloom.sources.postings import register_raw_postings
from jobloom.sources.sinks import save_table


def load_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postings with the fixed schema and nulls as ``''``, registered as ``raw_postings``."""
    return register_raw_postings(inputs.raw_postings(spark, data_dir))


def load_city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed city list, registered as ``city_list``."""
    return register_city_list(inputs.city_list(spark, data_dir))


def city_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One province per city name."""
    return inputs.cities(spark, data_dir)


def load_pay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pay history with an integer year, registered as ``pay_history``."""
    return register_pay_history(inputs.pay_history(spark, data_dir))


def place_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct free-text place with its ``province/city``."""
    return norm.place_normalization(inputs.stored_postings(spark, data_dir), inputs.cities(spark, data_dir))


def pay_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct free-text pay with its monthly band."""
    return norm.pay_normalization(inputs.stored_postings(spark, data_dir))


def normalize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting row with normalized places, pay band and work nature."""
    return inputs.normalized_postings(spark, data_dir)


def build_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored companies table and return it."""
    return save_table(inputs.base_tables(spark, data_dir).companies, COMPANY_TABLE)


def build_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored jobs table, without title clusters, and return it."""
    return save_table(inputs.base_tables(spark, data_dir).jobs, JOB_TABLE)


def build_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored salaries table and return it."""
    return save_table(inputs.base_tables(spark, data_dir).salaries, SALARY_TABLE)


def company_job_salary_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each salary row joined to its job and company: one wide table for analysts."""
    tables = inputs.base_tables(spark, data_dir)
    return wide_salary_table(tables)


def wide_salary_table(tables: wh.Warehouse) -> DataFrame:
    """Salary rows with their job's and company's columns; one row per salary row."""
    jobs = tables.jobs.select(
        "job_id", "company_id", "job_name", F.col("location").alias("job_location"), "work_nature"
    )
    companies = tables.companies.select(
        "company_id", "company_name", "industry_type", F.col("location").alias("company_location")
    )
    joined = tables.salaries.join(jobs, "job_id", "inner").join(companies, "company_id", "inner")
    return joined.select(
        "salary_id",
        "job_id",
        "company_id",
        "company_name",
        "industry_type",
        "company_location",
        "job_name",
        "job_location",
        "work_nature",
        "salary",
        "create_dt",
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the base tables, then count violations in what was written: the warehouse's id and reference checks; fails unless all are 0."""
    counts = warehouse_integrity_counts(written_tables(spark, data_dir))
    assert_integrity(counts)
    return counts
