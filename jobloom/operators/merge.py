"""Upserting a new crawl into an existing warehouse.

Ids are hashes of natural keys, so an existing row keeps its id and a new row
gets the id a full rebuild would give it. Salaries need both directions of the
pay-to-job pairing: new pay rows meet old and new jobs, and new jobs meet old
pay rows. Old pay rows are not stored, but every one of them paired at least
with its own posting's job, so they are recovered from the salary table joined
to its jobs' match keys. Merging the same crawl again adds nothing.
"""

from pyspark.sql import DataFrame

from jobloom.operators.warehouse import (
    DEFAULT_ORIGIN,
    Warehouse,
    build_companies,
    build_jobs,
    job_match_keys,
    posting_pay_rows,
    salaries_from_pay_rows,
)


def warehouse_additions(current: Warehouse, crawl: DataFrame, origin: str = DEFAULT_ORIGIN) -> Warehouse:
    """The company, job and salary rows that normalized ``crawl`` adds to ``current``."""
    companies = build_companies(crawl).join(current.companies.select("company_id"), "company_id", "left_anti")
    crawl_jobs = build_jobs(crawl, origin)
    jobs = crawl_jobs.join(current.jobs.select("job_id"), "job_id", "left_anti")

    # Every job has an id. Saying so lets the joins below share one shuffle of the old keys.
    old_keys = job_match_keys(current.jobs).where("job_id IS NOT NULL")
    new_keys = job_match_keys(jobs)
    new_pay = posting_pay_rows(crawl)
    # Only look-alikes of new jobs have old pay to give, so the stored salaries meet few keys.
    lending = old_keys.join(new_keys.select("match_key"), "match_key", "left_semi")
    old_pay = current.salaries.select("job_id", "salary", "create_dt").join(lending, "job_id").select(*new_pay.columns).distinct()
    pairs = salaries_from_pay_rows(new_pay, old_keys).unionByName(salaries_from_pay_rows(new_pay, new_keys))
    pairs = pairs.unionByName(salaries_from_pay_rows(old_pay, new_keys))
    salaries = pairs.dropDuplicates(["salary_id"]).join(
        current.salaries.select("salary_id"), "salary_id", "left_anti"
    )
    return Warehouse(companies, jobs, salaries)


def merged(current: Warehouse, additions: Warehouse) -> Warehouse:
    """``current`` with ``additions`` appended."""
    return Warehouse(
        current.companies.unionByName(additions.companies),
        current.jobs.unionByName(additions.jobs),
        current.salaries.unionByName(additions.salaries),
    )
