"""Taking rows back out of a built warehouse: those of faulty crawls, and jobs that no longer accept applications.

Ids are hashes of natural keys, so the postings alone tell which rows they gave. Both removals can be repeated
after a stop at any point, and a second run finds nothing more to remove.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.dates import parse_posting_time
from jobloom.functions.ids import surrogate_id
from jobloom.operators.warehouse import (
    JOB_KEY,
    Warehouse,
    company_id_of,
    job_match_keys,
    pay_rows,
    posting_pay_rows,
    salaries_from_pay_rows,
)

# The key of each base table.
TABLE_IDS = {"companies": "company_id", "jobs": "job_id", "salaries": "salary_id"}


def _posting_ids(normalized: DataFrame, *others: str) -> DataFrame:
    """The job and company id of every posting row, and its columns ``others``."""
    keyed = normalized.select(company_id_of(normalized).alias("company_id"), *JOB_KEY[1:], *others)
    return keyed.select(surrogate_id("job", *(F.col(c) for c in JOB_KEY)).alias("job_id"), "company_id", *others)


def ids_of_withdrawn(current: Warehouse, withdrawn: DataFrame, remaining: DataFrame) -> Warehouse:
    """The ids of the rows of ``current`` that only the ``withdrawn`` postings gave, and none of the ``remaining`` ones.

    Both are normalized postings. Pay goes with its job; a job that stays also loses pay that a withdrawn look-alike
    lent it, unless a remaining posting offers the same pay at the same time.
    """
    ids, others = _posting_ids(withdrawn), _posting_ids(remaining)
    lost = {c: ids.select(c).distinct().join(others, c, "left_anti") for c in ids.columns}
    # Set difference takes two missing posting times as equal, which a join wouldn't.
    lost_pay = posting_pay_rows(withdrawn).subtract(pay_rows(remaining))
    lent = salaries_from_pay_rows(lost_pay, job_match_keys(current.jobs)).select("salary_id")
    own = current.salaries.join(lost["job_id"], "job_id", "left_semi").select("salary_id")
    return Warehouse(lost["company_id"], lost["job_id"], lent.union(own).distinct())


def real_date(text: Column) -> Column:
    """A date written ``yyyy-MM-dd``; anything else gives null."""
    return F.when(F.length(text) == 10, parse_posting_time(text).cast("date"))


def closed_jobs(normalized: DataFrame) -> DataFrame:
    """``(job_id, closed_on)`` of the jobs whose deadline lies before the day of the newest crawl.

    A job with several postings closes with the latest of their deadlines; one without any real deadline stays open.
    """
    today = F.lit(normalized.agg(F.max("crawled_at").cast("date")).first()[0]).cast("date")
    closing = _posting_ids(normalized, "dead_line").groupBy("job_id").agg(F.max(real_date(F.col("dead_line"))).alias("closed_on"))
    return closing.where(F.col("closed_on") < today)


def rows_of_closed(current: Warehouse, closed: DataFrame) -> Warehouse:
    """The rows of ``current`` that leave with the jobs in ``closed (job_id, closed_on)``; jobs get their closing date.

    Salary rows go with their job, and companies once none of their jobs is open.
    """
    hiring = current.jobs.join(closed, "job_id", "left_anti").select("company_id")
    return Warehouse(
        current.companies.join(hiring, "company_id", "left_anti"),
        current.jobs.join(closed, "job_id").select(*current.jobs.columns, "closed_on"),
        current.salaries.join(closed, "job_id", "left_semi"),
    )
