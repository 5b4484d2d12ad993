"""Withdrawn crawls and archived jobs, compared with warehouses built without them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobloom.operators.merge import warehouse_additions
from jobloom.operators.quality import warehouse_integrity_counts
from jobloom.operators.removal import closed_jobs, real_date, rows_of_closed
from jobloom.operators.warehouse import Warehouse, build_base_tables
from jobloom.plans import inputs, removal
from jobloom.plans.publish import append_additions
from jobloom.schema import RAW_POSTING_COLUMNS
from jobloom.sources.versions import current_folder, stored_table


def rows(df):
    return sorted(map(str, df.collect()))


def same_tables(a, b):
    return all(rows(getattr(a, kind)) == rows(getattr(b, kind).select(getattr(a, kind).columns)) for kind in removal.STORED_NAMES)


def stored(spark, prefix):
    return Warehouse(**{kind: stored_table(spark, prefix + name) for kind, name in removal.STORED_NAMES.items()})


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_withdrawn_crawls_leave_a_build_without_them(spark, folder, request):
    data = request.getfixturevalue(folder)
    normalized = inputs.normalized_postings(spark, data)
    faulty = F.expr("coalesce(crawled_at >= '2020-04-01' AND crawled_at < '2020-07-01', false)")
    assert rows(removal.withdraw_crawl(spark, data)) == rows(build_base_tables(normalized.where(~faulty)).jobs)
    left = stored(spark, "withdraw_")
    assert same_tables(left, build_base_tables(normalized.where(~faulty)))
    folders = [current_folder(spark, "withdraw_" + name) for name in removal.STORED_NAMES.values()]
    removal.withdraw_postings(left, normalized.where(faulty), normalized.where(~faulty), "withdraw_")
    assert folders == [current_folder(spark, "withdraw_" + name) for name in removal.STORED_NAMES.values()]
    append_additions(warehouse_additions(left, normalized.where(faulty)), "withdraw_")
    assert same_tables(stored(spark, "withdraw_"), build_base_tables(normalized))


def posting(url, pay, day, deadline="", company="a"):
    """A made-up posting with these fields and all others empty."""
    known = {"details_url": url, "salary": pay, "crawled_at": day, "dead_line": deadline, "company_name": company, "work_nature": 0}
    return tuple(known.get(c, "") for c in (*RAW_POSTING_COLUMNS, "salary", "work_nature"))


def postings(spark, *made):
    names = (*RAW_POSTING_COLUMNS, "salary", "work_nature")
    kinds = {"crawled_at": "timestamp_ntz", "work_nature": "int"}
    return spark.createDataFrame(list(made), ", ".join(f"{c} {kinds.get(c, 'string')}" for c in names))


def test_lent_pay_goes_with_its_posting(spark):
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 5, 1)
    kept = postings(spark, posting("u1", "1K", early), posting("u2", "2K", early))
    faulty = postings(spark, posting("u1", "3K", late), posting("u3", "2K", late), posting("u3", "4K", late))
    current = removal.store_warehouse(build_base_tables(kept.union(faulty)), "lent_")
    assert current.salaries.count() == 12
    assert same_tables(removal.withdraw_postings(current, faulty, kept, "lent_"), build_base_tables(kept))


def test_jobs_close_after_their_last_deadline(spark):
    day = dt.datetime(2020, 5, 10, 23)
    found = postings(
        spark,
        posting("past", "1K", day, "2020-05-09"), posting("today", "1K", day, "2020-05-10"), posting("none", "1K", day),
        posting("longer", "1K", day, "2020-05-01"), posting("longer", "2K", day, "2020-06-01"),
        posting("odd", "1K", day, "2020-02-30"), posting("odd", "1K", day, "2020-05-01 10:00:00"), posting("gone", "1K", day, "2020-05-02", "b"),
        posting("gone", "1K", day, "soon", "b"),
    )
    tables = build_base_tables(found)
    leaving = rows_of_closed(tables, closed_jobs(found))
    assert {(r.origin_url, str(r.closed_on)) for r in leaving.jobs.collect()} == {("past", "2020-05-09"), ("gone", "2020-05-02")}
    assert [r.company_name for r in leaving.companies.collect()] == ["b"]
    dates = spark.createDataFrame([("2020-02-29",), ("2019-02-29",), (" 2020-02-2",), (None,)], "t string").select(real_date(F.col("t")))
    assert [r[0] for r in dates.collect()] == [dt.date(2020, 2, 29), None, None, None]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_each_job_is_open_or_archived(spark, folder, request):
    data = request.getfixturevalue(folder)
    archived = removal.archive_closed_jobs(spark, data)
    full, left, closed = inputs.base_tables(spark, data), stored(spark, "open_"), stored(spark, "open_" + removal.ARCHIVE)
    assert archived.count() and left.jobs.count()
    assert all(r.violations == 0 for r in warehouse_integrity_counts(left).collect())
    whole = Warehouse(**{k: getattr(left, k).unionByName(getattr(closed, k).select(getattr(left, k).columns)) for k in removal.STORED_NAMES})
    assert same_tables(whole, full)
    removal.archive_closed(left, closed_jobs(inputs.normalized_postings(spark, data)), "open_")
    assert same_tables(left, stored(spark, "open_")) and same_tables(closed, stored(spark, "open_" + removal.ARCHIVE))
