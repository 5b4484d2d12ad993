"""The company / job / salary warehouse built from normalized postings.

Every id is a hash of its table kind and natural key (``surrogate_id``), so:

* a job's ``company_id`` is computed from its own posting row, without joining
  the long company description back to the company table;
* rebuilding, or merging a new crawl, gives every existing row its old id;
* ids computed in separate jobs always agree, which keeps foreign keys whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.dates import parse_posting_time
from jobloom.functions.ids import surrogate_id
from jobloom.schema import COMPANY_COLUMNS, JOB_COLUMNS, SALARY_COLUMNS

# Constant naming the job site the postings come from.
DEFAULT_ORIGIN = "jobsite.example"

COMPANY_KEY = ("company_name", "company_description", "company_category", "company_location")
JOB_KEY = (
    "company_id",
    "company_name",
    "new_job_name",
    "job_detail",
    "job_position",
    "work_nature",
    "details_url",
)


@dataclass(frozen=True)
class Warehouse:
    """The three base tables."""

    companies: DataFrame
    jobs: DataFrame
    salaries: DataFrame


def company_id_of(df: DataFrame) -> F.Column:
    """Company id of a normalized posting row."""
    return surrogate_id("company", *[F.col(c) for c in COMPANY_KEY])


def salary_match_key(desc, name, location, company) -> F.Column:
    """Hash of the four columns on which a posting's pay is attached to jobs."""
    return surrogate_id("salary-match", desc, name, location, company)


def one_per_id(rows: DataFrame, key: str) -> DataFrame:
    """One row per id. Rows with equal ids are equal, so the short id alone is shuffled as the key."""
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(*(F.first(c).alias(c) for c in others)).select(rows.columns)


def build_companies(normalized: DataFrame) -> DataFrame:
    """One row and id per distinct (name, description, category, normalized place).

    Strings compare exactly, ``''`` included, so one company at ``杭州`` and
    ``杭州市`` is one row, and at two cities two rows (branches).
    """
    return one_per_id(company_rows(normalized), "company_id")


def company_rows(normalized: DataFrame) -> DataFrame:
    """The company row of every posting row (not deduplicated)."""
    return normalized.select(
        company_id_of(normalized).alias("company_id"),
        F.col("company_name"),
        F.col("company_description").alias("company_info"),
        F.col("company_category").alias("industry_type"),
        F.col("company_location").alias("location"),
    ).select(*COMPANY_COLUMNS)


def build_jobs(normalized: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """One row and id per distinct job of one company, before title clustering.

    A job is a distinct (company_id, company name, title, description, place,
    work nature, URL); repeated postings collapse, look-alikes under another URL
    stay separate. ``job_type`` is ``''`` until the titles are clustered.
    """
    return one_per_id(job_rows(keyed_job_rows(normalized), origin), "job_id")


def job_rows(keyed: DataFrame, origin: str = DEFAULT_ORIGIN) -> DataFrame:
    """Job rows of (company_id and job key) rows, not deduplicated."""
    return keyed.select(
        surrogate_id("job", *[F.col(c) for c in JOB_KEY]).alias("job_id"),
        F.col("company_id"),
        F.col("company_name"),
        F.col("new_job_name").alias("job_name"),
        F.lit("").alias("job_type"),
        F.col("job_detail").alias("job_desc"),
        F.col("job_position").alias("location"),
        F.col("work_nature").cast("int").alias("work_nature"),
        F.lit(origin).alias("origin"),
        F.col("details_url").alias("origin_url"),
    ).select(*JOB_COLUMNS)


def posting_pay_rows(normalized: DataFrame) -> DataFrame:
    """Distinct (match key, band, posting time) of postings: the salary join's input."""
    return pay_rows(normalized).distinct()


def keyed_job_rows(normalized: DataFrame) -> DataFrame:
    """(company_id and job key) of every posting row, not deduplicated."""
    return normalized.select(company_id_of(normalized).alias("company_id"), *JOB_KEY[1:])


def pay_rows(normalized: DataFrame) -> DataFrame:
    """(match key, band, posting time) of every posting row, not deduplicated."""
    return normalized.select(
        salary_match_key(
            F.col("job_detail"), F.col("new_job_name"), F.col("job_position"), F.col("company_name")
        ).alias("match_key"),
        F.col("salary"),
        parse_posting_time(F.col("job_date")).alias("create_dt"),
    )


def job_match_keys(jobs: DataFrame) -> DataFrame:
    """(match key, job_id) of every job."""
    return jobs.select(
        salary_match_key(
            F.col("job_desc"), F.col("job_name"), F.col("location"), F.col("company_name")
        ).alias("match_key"),
        F.col("job_id"),
    )


def salaries_from_pay_rows(pay_rows: DataFrame, job_keys: DataFrame) -> DataFrame:
    """Pair pay rows with every job of the same match key and give each pair an id."""
    paired = pay_rows.join(job_keys, "match_key", "inner")
    return paired.select(
        surrogate_id("salary", F.col("job_id"), F.col("salary"), F.col("create_dt")).alias("salary_id"),
        F.col("job_id"),
        F.col("salary"),
        F.lit(0).alias("sup"),
        F.lit(0).alias("non_sup"),
        F.col("create_dt").cast("timestamp_ntz").alias("create_dt"),
    ).select(*SALARY_COLUMNS)


def build_salaries(normalized: DataFrame, jobs: DataFrame) -> DataFrame:
    """One row per distinct (job, pay band, posting time), with zeroed vote counters.

    Each posting pairs with every job whose (description, title, place, company
    name) equal its own; URL, channel and company id are ignored, so look-alike
    postings give their pay to each other's jobs (two postings that differ only
    in URL and pay give 2 jobs and 4 salary rows). Both sides are reduced to
    distinct hashed keys before the join, so repeated postings and long text
    never reach the join's shuffle.
    """
    return salaries_from_pay_rows(posting_pay_rows(normalized), job_match_keys(jobs))


def build_base_tables(normalized: DataFrame, origin: str = DEFAULT_ORIGIN) -> Warehouse:
    """Companies, unlabelled jobs and salaries of one set of normalized postings."""
    companies = build_companies(normalized)
    jobs = build_jobs(normalized, origin)
    return Warehouse(companies, jobs, build_salaries(normalized, jobs))
