"""Warehouse and report behaviour on small hand-made postings."""

from pyspark.sql import functions as F

from jobloom.operators import reports as rp
from jobloom.operators.merge import merged, warehouse_additions
from jobloom.operators.normalize import city_lookup, normalize_postings
from jobloom.operators.quality import warehouse_integrity_counts
from jobloom.operators.warehouse import build_base_tables
from jobloom.schema import POSTING_FIELDS, RAW_POSTING_SCHEMA
from jobloom.sources.postings import load_raw_postings

CITIES = [("1", "杭州", "0", "浙江"), ("3", "深圳", "0", "广东")]


def posting(**values):
    row = {c: "" for c in POSTING_FIELDS}
    row.update({"company_name": "甲公司", "company_description": "d", "company_category": "IT",
                "company_location": "杭州", "job_position": "杭州", "new_job_name": "数据分析",
                "job_detail": "<div class=\"job_detail\">x</div>", "job_money": "100-150/天", "job_type": "intern",
                "details_url": "https://www.jobsite.example/intern/inn_1", "job_date": "2020-03-09 10:00:00"})
    row.update(values)
    return row


def normalized(spark, rows):
    import datetime as dt

    data = [tuple(r.get(c) for c in POSTING_FIELDS) + (dt.datetime(2020, 4, 1),) for r in rows]
    raw = load_raw_postings(spark.createDataFrame(data, RAW_POSTING_SCHEMA))
    cities = spark.createDataFrame(CITIES, "id string, name string, parentid string, parentname string")
    return normalize_postings(raw, city_lookup(cities))


def tables(spark, rows):
    return build_base_tables(normalized(spark, rows))


def test_duplicate_posting_collapses(spark):
    t = tables(spark, [posting(), posting()])
    assert (t.companies.count(), t.jobs.count(), t.salaries.count()) == (1, 1, 1)


def test_look_alikes_fan_out(spark):
    t = tables(spark, [posting(), posting(details_url="https://www.jobsite.example/intern/inn_2", job_money="200/天")])
    assert (t.companies.count(), t.jobs.count(), t.salaries.count()) == (1, 2, 4)


def test_spelling_and_branches(spark):
    same = tables(spark, [posting(company_location="杭州"), posting(company_location="杭州市")])
    assert same.companies.count() == 1
    branches = tables(spark, [posting(company_location="杭州"), posting(company_location="深圳")])
    assert branches.companies.count() == 2
    assert rp.multi_branch_companies(branches.companies).collect()[0]["counts"] == 2


def test_city_does_not_match_its_province(spark):
    t = tables(spark, [posting(company_location="广东", job_position="深圳")])
    assert rp.colocated_job_count(t.jobs, t.companies).collect()[0]["counts"] == 0


def test_top_cities_ties_and_shares(spark):
    places = ["a"] * 4 + ["b"] * 2 + ["c"] * 2 + ["d"] * 2
    jobs = spark.createDataFrame([(f"j{i}", p) for i, p in enumerate(places)], "job_id string, location string")
    out = [tuple(r) for r in rp.top_job_cities(jobs).collect()]
    assert out == [("a", 4, 0.4, 1), ("b", 2, 0.2, 2), ("c", 2, 0.2, 2)]


def test_empty_postings(spark):
    t = tables(spark, [])
    assert rp.company_count(t.companies).collect()[0][0] == 0
    assert rp.job_count(t.jobs).collect()[0][0] == 0
    assert rp.colocated_job_count(t.jobs, t.companies).collect()[0][0] == 0
    assert rp.top_job_cities(t.jobs).count() == 0
    assert rp.postings_by_month(t.salaries).count() == 0


def test_integrity_of_a_build(spark, sf001):
    from jobloom.plans import inputs

    counts = {r["check"]: r["violations"] for r in warehouse_integrity_counts(inputs.base_tables(spark, sf001)).collect()}
    assert len(counts) == 7 and set(counts.values()) == {0}


def test_merge_equals_full_build(spark, sf001):
    from jobloom.plans import inputs

    raw = inputs.raw_postings(spark, sf001)
    cities = inputs.cities(spark, sf001)
    cut = F.to_timestamp_ntz(F.lit("2020-07-01 00:00:00"))
    before = build_base_tables(normalize_postings(raw.where(F.col("crawled_at") < cut), cities))
    after = normalize_postings(raw.where(F.col("crawled_at") >= cut), cities)
    once = merged(before, warehouse_additions(before, after))
    full = build_base_tables(normalize_postings(raw, cities))
    for name in ("companies", "jobs", "salaries"):
        a, b = getattr(once, name), getattr(full, name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    again = warehouse_additions(once, after)
    assert again.companies.count() == 0 and again.jobs.count() == 0 and again.salaries.count() == 0


def test_merge_of_repeated_and_empty_postings(spark):
    old = [posting(), posting(job_date="soon"), posting(company_name=None)]
    new = [posting(job_date=None, details_url="u2"), posting(job_money=None), posting(new_job_name=None, job_detail=None)]
    for crawl in (new + new, old, []):
        before, full = tables(spark, old), tables(spark, old + crawl)
        once = merged(before, warehouse_additions(before, normalized(spark, crawl)))
        for name in ("companies", "jobs", "salaries"):
            assert sorted(map(str, getattr(once, name).collect())) == sorted(map(str, getattr(full, name).collect())), name
