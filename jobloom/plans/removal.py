"""Jobs that take rows out of a stored warehouse: withdrawing faulty crawls and archiving closed jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators.removal import TABLE_IDS, closed_jobs, ids_of_withdrawn, rows_of_closed
from jobloom.operators.warehouse import Warehouse, build_base_tables
from jobloom.plans import inputs
from jobloom.plans.publish import COMPANY_TABLE, JOB_TABLE, SALARY_TABLE
from jobloom.sources.sinks import save_table
from jobloom.sources.versions import stored_table

STORED_NAMES = {"companies": COMPANY_TABLE, "jobs": JOB_TABLE, "salaries": SALARY_TABLE}

# Begins the names of the tables that hold closed jobs, their pay and companies without open jobs.
ARCHIVE = "closed_"


def store_warehouse(tables: Warehouse, prefix: str) -> Warehouse:
    """Replace the stored tables whose names begin with ``prefix``."""
    return Warehouse(**{kind: save_table(getattr(tables, kind), prefix + name) for kind, name in STORED_NAMES.items()})


def remove_rows(current: Warehouse, gone: Warehouse, prefix: str) -> Warehouse:
    """Store ``current`` without the rows whose ids are in ``gone``; tables that lose nothing aren't written again."""
    left = {}
    for kind, key in TABLE_IDS.items():
        table, ids = getattr(current, kind), getattr(gone, kind).select(key)
        loses = not table.join(ids, key, "left_semi").isEmpty()
        left[kind] = save_table(table.join(ids, key, "left_anti").select(table.columns), prefix + STORED_NAMES[kind]) if loses else table
    return Warehouse(**left)


def withdraw_postings(current: Warehouse, withdrawn: DataFrame, remaining: DataFrame, prefix: str) -> Warehouse:
    """Take what only the ``withdrawn`` postings gave out of the stored warehouse ``current``."""
    gone = Warehouse(**{kind: ids.persist() for kind, ids in vars(ids_of_withdrawn(current, withdrawn, remaining)).items()})
    try:
        return remove_rows(current, gone, prefix)
    finally:
        for ids in vars(gone).values():
            ids.unpersist()


def withdraw_crawl(spark: SparkSession, data_dir: str, start: str = "2020-04-01", stop: str = "2020-07-01") -> DataFrame:
    """Build the warehouse from all crawls, then withdraw those from ``start`` up to, not including, ``stop``.

    They are withdrawn twice; the second time must change nothing. Returns the jobs table that is left. Postings without a
    crawl time stay.
    """
    normalized = inputs.normalized_postings(spark, data_dir)
    first, end = (F.lit(day).cast("timestamp_ntz") for day in (start, stop))
    faulty = F.coalesce((F.col("crawled_at") >= first) & (F.col("crawled_at") < end), F.lit(False))
    current = store_warehouse(build_base_tables(normalized), "withdraw_")
    for _ in range(2):
        current = withdraw_postings(current, normalized.where(faulty), normalized.where(~faulty), "withdraw_")
    return current.jobs


def archive_closed(current: Warehouse, closed: DataFrame, prefix: str) -> Warehouse:
    """Move the jobs in ``closed`` from the stored warehouse ``current`` to its archive tables; return what is left.

    The archive is complete before anything is removed. A job that was archived before and is in the warehouse again
    leaves the archive, so each row is in one of the two.
    """
    leaving = rows_of_closed(current, closed)
    stored = {}
    for kind, key in TABLE_IDS.items():
        rows, name = getattr(leaving, kind), prefix + ARCHIVE + STORED_NAMES[kind]
        earlier = stored_table(rows.sparkSession, name)
        if earlier is not None:
            rows = rows.unionByName(earlier.join(getattr(current, kind).select(key), key, "left_anti"))
        stored[kind] = save_table(rows, name)
    return remove_rows(current, Warehouse(**stored), prefix)


def archive_closed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, then move jobs past their deadline to an archive, with their pay and companies without open jobs.

    Returns the archived jobs and the day on which each closed.
    """
    normalized = inputs.normalized_postings(spark, data_dir)
    current = store_warehouse(build_base_tables(normalized), "open_")
    closed = closed_jobs(normalized)
    # The archive of an earlier warehouse doesn't belong to this one.
    store_warehouse(rows_of_closed(Warehouse(**{k: t.limit(0) for k, t in vars(current).items()}), closed.limit(0)), "open_" + ARCHIVE)
    archive_closed(current, closed, "open_")
    return stored_table(spark, "open_" + ARCHIVE + JOB_TABLE).select("job_id", "company_name", "job_name", "location", "origin_url", "closed_on")
