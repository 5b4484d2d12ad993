"""Approximate and sampled results stay within their stated error bounds."""

from pyspark.sql import functions as F

from jobloom.operators.analytics import stated_pay_rows
from jobloom.plans import inputs
from jobloom.plans import postings as pp


def test_distinct_estimates(spark, sf001):
    est = {r["location"]: r["jobs_estimate"] for r in pp.approx_distinct_jobs_by_city(spark, sf001).collect()}
    exact = {
        r["job_position"]: r["n"]
        for r in inputs.normalized_postings(spark, sf001)
        .groupBy("job_position")
        .agg(F.count_distinct("details_url").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    for place, n in exact.items():
        assert abs(est[place] - n) <= (1 if n < 100 else 0.1 * n), place


def test_quantile_ranks(spark, sf001):
    rows = stated_pay_rows(inputs.normalized_postings(spark, sf001)).collect()
    by_province = {}
    for r in rows:
        by_province.setdefault(r["province"], []).append(r["low"])
    for r in pp.approx_pay_quantiles_by_province(spark, sf001).collect():
        values = by_province[r["province"]]
        n = len(values)
        for q, v in ((0.5, r["p50_low"]), (0.9, r["p90_low"])):
            assert v in values
            # With tied values, v covers the ranks from (rows below v) + 1 to (rows up to v).
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            assert upto >= (q - 0.01) * n and below <= (q + 0.01) * n + 1


def test_sample_bounds_and_reproducible(spark, sf001):
    a = pp.sample_postings(spark, sf001)
    b = pp.sample_postings(spark, sf001)
    raw = inputs.stored_postings(spark, sf001)
    n = raw.count()
    k = a.count()
    assert abs(k - 0.01 * n) <= 3 * (0.0099 * n) ** 0.5 + 1
    assert a.exceptAll(b).count() == 0 and a.exceptAll(raw).count() == 0
