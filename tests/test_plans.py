"""Physical plans: no Python in the SQL jobs, pruned scans, and results that do not
depend on the number of shuffle partitions."""

import pytest

from jobloom.operators import reports as rp
from jobloom.plans import inputs
from jobloom.plans import postings as pp
from jobloom.plans import reports as pr
from jobloom.plans import search as ps
from jobloom.plans import warehouse as pw
from tests.oracle import rows_of

SQL_ONLY = [
    pw.normalize_postings,
    pw.build_salaries,
    pr.top_job_cities,
    pr.postings_by_month,
    pp.pay_by_province,
    pp.latest_postings,
    ps.favorite_keyword,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", SQL_ONLY, ids=[j.__name__ for j in SQL_ONLY])
def test_no_python_in_plan(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_scan_reads_only_used_columns(spark, sf001):
    text = plan_text(rp.top_job_cities(inputs.base_tables(spark, sf001).jobs))
    scans = [line for line in text.splitlines() if "raw_postings" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema:")[1]
        assert "company_scale" not in schema and "job_good_list" not in schema and "crawled_at" not in schema


@pytest.mark.parametrize("job", [pw.build_jobs, pr.top_salary_bands, pr.multi_job_companies, ps.keyword_job_supply],
                         ids=lambda j: j.__name__)
def test_same_result_for_any_partition_count(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = rows_of(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
