"""The eleven report jobs: each replaces its stored report table and returns it in report order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators import reports as rp
from jobloom.plans import inputs
from jobloom.plans.publish import REPORT_TABLES
from jobloom.sources.sinks import save_table


def stored(report: DataFrame, name: str, count: str | None = None, *keys: str) -> DataFrame:
    """Store a report under its table name; the largest ``count`` comes first, then the smallest ``keys``."""
    table = save_table(report, REPORT_TABLES[name])
    return table.orderBy(F.col(count).desc(), *keys) if count else table


def company_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rp.company_count(inputs.base_tables(spark, data_dir).companies), "company_count")


def multi_branch_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rp.multi_branch_companies(inputs.base_tables(spark, data_dir).companies), "multi_branch_companies", "counts", "company_name")


def top_industries(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rp.top_industries(inputs.base_tables(spark, data_dir).companies), "top_industries", "count", "industry_type")


def companies_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rp.companies_by_city(inputs.base_tables(spark, data_dir).companies), "companies_by_city", "com_count", "city")


def job_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rp.job_count(inputs.base_tables(spark, data_dir).jobs), "job_count")


def multi_job_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rp.multi_job_companies(inputs.base_tables(spark, data_dir).jobs), "multi_job_companies", "counts", "company_name", "company_id")


def top_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rp.top_job_titles(inputs.base_tables(spark, data_dir).jobs), "top_job_titles", "counts", "job_name")


def colocated_job_count(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = inputs.base_tables(spark, data_dir)
    return stored(rp.colocated_job_count(tables.jobs, tables.companies), "colocated_job_count")


def top_job_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rp.top_job_cities(inputs.base_tables(spark, data_dir).jobs), "top_job_cities", "counts", "location")


def top_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rp.top_salary_bands(inputs.base_tables(spark, data_dir).salaries), "top_salary_bands", "counts", "salary")


def postings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(rp.postings_by_month(inputs.base_tables(spark, data_dir).salaries), "postings_by_month", "counts", "month_id")
