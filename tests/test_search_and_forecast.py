"""Job search against a plain search of all jobs, and the pay forecaster on pay that says nothing."""

import random
import re

from jobloom.operators import forecast, text_match
from jobloom.operators.recommend import search_jobs

JOBS = "job_id string, job_name string, job_desc string, origin_url string"


def test_search_equals_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(text_match, "KEYWORD_BLOCK", 4)
    monkeypatch.setattr(text_match, "DESCRIPTION_BLOCK", 50)
    chance = random.Random(5)
    # Made-up jobs over few words, so that many are equally relevant.
    words = ["Java", "数据", "aa", "分析", "web", "<b>", "</b>", "<br", ">", "Sales", " "]
    text = lambda n: "".join(chance.choices(words, k=chance.randrange(n)))
    jobs = [(f"{i:04}", text(4) if i % 50 else None, text(25) if i % 40 else None, f"u{i % 90}") for i in range(300)]
    keywords = ["JAVA", "java", "数据", "aaa", "分析 ", "b", "none", "", None, "sales"]
    searches = spark.createDataFrame([("u", k, 1) for k in keywords], "user_id string, keyword string, freq long")
    found = {(r.keyword, r["rank"]): (r.job_id, r.in_title, round(r.score, 9)) for r in search_jobs(searches, spark.createDataFrame(jobs, JOBS)).collect()}

    plain = [(i, (t or "").lower(), re.sub("<[^>]*>", " ", (d or "").lower()), u, t or "") for i, t, d, u in jobs]
    mean = sum(len(d) for _, _, d, _, _ in plain) / len(plain)
    want = {}
    for k in {k.strip().lower() for k in keywords if k and k.strip()}:
        hits = []
        for i, title, d, u, name in plain:
            if k in title or k in d:
                f = d.count(k)
                score = 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(d) / mean))
                hits.append((k not in title, -round(score, 12), u, name, i))
        want |= {(k, n): (h[4], not h[0], round(-h[1], 9)) for n, h in enumerate(sorted(hits)[:10], 1)}
    assert found == want and len(found) > 40
    assert search_jobs(searches, spark.createDataFrame([], JOBS)).count() == 0


def test_no_row_tells_the_forecaster_its_own_pay(spark):
    """Pay has nothing to do with the title here, so a title's past pay must not sway its forecast."""
    chance = random.Random(3)
    rows = [("k", f"t{i % 500}", 2010 + i // 500, chance.gauss(10, 2), 1.0) for i in range(1500)]
    columns = "job_type string, job_name string, year int, mid double, half_range double"
    model = forecast.fit_salary_model(spark.createDataFrame(rows, columns))
    later = [("k", f"t{i}", 2012, 0.0, 1.0) for i in range(500)]
    guesses = [r.mid_pred for r in model.transform(spark.createDataFrame(later, columns)).collect()]
    mean = sum(guesses) / len(guesses)
    spread = (sum((g - mean) ** 2 for g in guesses) / len(guesses)) ** 0.5
    assert abs(mean - 10) < 0.5 and spread < 0.25
