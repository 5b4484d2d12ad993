"""Keyword matching against brute force, and the laws the trained models must keep."""

import re

from jobloom.operators import forecast
from jobloom.operators import recommend as rc
from jobloom.operators.text_match import nearest_titles, substring_hits
from jobloom.plans import inputs
from jobloom.sources.pay_history import load_pay_history


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_nearest_titles_brute_force(spark):
    # Made-up keywords and titles, with case, space, empty and Chinese variants.
    words = ["数据", "java", " Java", "", "产品经理"]
    titles = ["数学", "数据分析", "Java开发", "java", "", "产品经理助理", "产品", "  java  ", "数据"]
    got = nearest_titles(
        spark.createDataFrame([(w,) for w in words], "keyword string"),
        spark.createDataFrame([(t,) for t in titles + titles], "job_name string"),
        n=3,
    )
    result = sorted(tuple(r) for r in got.collect())
    expected = []
    for w in words:
        ranked = sorted((lev(w, t), t) for t in set(titles))[:3]
        expected += [(w, t, d, i + 1) for i, (d, t) in enumerate(ranked)]
    assert result == sorted(expected)


def test_match_jobs_brute_force(spark, sf001):
    favorites = rc.favorite_keyword(inputs.search_counts(spark, sf001))
    jobs = inputs.base_tables(spark, sf001).jobs.select("job_id", "company_name", "job_name", "origin_url")
    got = {(r["user_id"], r["rank"]): r["job_id"] for r in rc.match_jobs(favorites, jobs).collect()}
    job_rows = [tuple(r) for r in jobs.collect()]
    for user, keyword in [tuple(r) for r in favorites.select("user_id", "keyword").collect()][:40]:
        best = sorted((lev(keyword, name), name, url, jid) for jid, _, name, url in job_rows)[:5]
        for rank, (_, _, _, jid) in enumerate(best, 1):
            assert got[(user, rank)] == jid


def test_substring_hits_brute_force(spark):
    # Made-up keywords and lower-cased titles.
    words = ["java", "数据", "a"]
    texts = [("1", "java开发"), ("2", "数据java"), ("3", ""), ("4", "产品")]
    hits = substring_hits(
        spark.createDataFrame([(w,) for w in words], "keyword string"),
        spark.createDataFrame(texts, "key string, text string"),
    )
    expected = {(w, k) for w in words for k, t in texts if w in t}
    assert {tuple(r) for r in hits.collect()} == expected


def test_forecast_with_one_row_per_title(spark):
    """Made-up history: as many titles as rows, and one title that is new after the known years."""
    rows = [("IT", f"title {i}", "2019", f"{i % 7 + 2}k-{i % 7 + 4}k") for i in range(60)] + [("new", "unseen", "2021", None)]
    history = load_pay_history(spark.createDataFrame(rows, "job_type string, job_name string, year string, salary string"))
    model = forecast.fit_salary_model(forecast.training_rows(history).where("split = 'train'"))
    (band,) = forecast.forecast_rows(model, history).collect()
    assert band.job_name == "unseen" and re.fullmatch("-?[0-9]+k-[0-9]+k", band.salary)


def test_backtest_ignores_later_years(spark):
    """Made-up history: pay grows by one a year, so repeating the last pay is off by exactly one."""
    rows = [("IT", f"title {i}", str(year), f"{year - 2010 + i}k-{year - 2008 + i}k") for i in range(8) for year in range(2014, 2019)]
    schema = "job_type string, job_name string, year string, salary string"
    both = [load_pay_history(spark.createDataFrame(part, schema)) for part in (rows, [r for r in rows if r[2] < "2018"])]
    whole, cut = ([tuple(r) for r in forecast.forecast_backtest(h).orderBy("year").collect()] for h in both)
    assert [(year, n, last) for year, n, _, last in whole] == [(2016, 8, 1.0), (2017, 8, 1.0), (2018, 8, 1.0)]
    assert cut == whole[:2] and forecast.forecast_backtest(both[0].limit(0)).count() == 0
