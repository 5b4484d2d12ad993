"""Matching over many blocks and the recommender's backtest, against plain Python."""

import random
from collections import Counter

from jobloom.operators import recommend as rc
from jobloom.operators import text_match as tm
from jobloom.plans import inputs
from jobloom.plans import search as jobs


def distinct(df, column):
    return sorted({r[0] for r in df.select(column).collect() if r[0] is not None})


def test_blocks_find_the_same(spark, sf0001, monkeypatch):
    words = inputs.search_counts(spark, sf0001).select("keyword").limit(40)
    titles = inputs.stored_postings(spark, sf0001).selectExpr("details_url AS key", "coalesce(new_job_name, '') AS text", "coalesce(new_job_name, '') AS job_name")
    whole = [sorted(f(words, titles).collect()) for f in (tm.nearest_titles, tm.substring_hits)]
    monkeypatch.setattr(tm, "KEYWORD_BLOCK", 7)
    monkeypatch.setattr(tm, "TEXT_BLOCK", 19)
    assert [sorted(f(words, titles).collect()) for f in (tm.nearest_titles, tm.substring_hits)] == whole


def test_bounds_rule_out_most_titles_and_no_nearest(spark, sf001):
    titles = distinct(inputs.stored_postings(spark, sf001), "new_job_name")
    matrix, lengths = tm.code_point_matrix(titles)
    masks = tm.character_masks(titles)
    compared = total = 0
    for word in distinct(inputs.search_counts(spark, sf001), "keyword"):
        every = tm.levenshtein_many(word, matrix, lengths)
        assert (tm.least_distances(word, masks, lengths) <= every).all()
        found, n = tm.nearest_in(word, titles, matrix, lengths, masks, 5)
        assert found == sorted(zip(every.tolist(), titles))[:5]
        compared, total = compared + n, total + len(titles)
    print(f"compared {compared} of {total} pairs")
    assert compared < total / 2


def test_backtest(spark, sf0001):
    rows = [r for r in inputs.search_counts(spark, sf0001).collect() if r.keyword is not None and r.freq is not None]
    newest, owned = {}, {}
    for r in sorted(rows, key=lambda r: r.demand_id):
        newest[r.user_id] = r.keyword
        owned.setdefault(r.user_id, set()).add(r.keyword)
    hidden = {u: k for u, k in newest.items() if len(owned[u]) > 1}
    counts = Counter(r.keyword for r in rows if hidden.get(r.user_id) != r.keyword)
    order = sorted(counts, key=lambda k: (-counts[k], k))
    hits = sum(k in [x for x in order if x not in owned[u] - {k}][:5] for u, k in hidden.items())
    found = {r.method: r for r in jobs.recommender_backtest(spark, sf0001).collect()}
    assert (found["popular"].users, found["popular"].hits) == (len(hidden), hits) and len(found) == 2
    assert found["model"].users == len(hidden) and 0 <= found["model"].hits <= len(hidden)
    none = rc.recommender_backtest(inputs.search_counts(spark, sf0001).limit(0)).collect()
    assert sorted(map(tuple, none)) == [("model", 0, 0, None), ("popular", 0, 0, None)]


def test_offered_keywords_are_new_to_the_user(spark):
    chance = random.Random(1)
    rows = [(f"u{u}", f"k{k}", chance.randrange(1, 9)) for u in range(30) for k in chance.sample(range(20), 1 + u % 15)]
    offers = rc.new_keywords(rc.fit_keyword_model(spark.createDataFrame(rows, "user_id string, keyword string, freq long")), 4).collect()
    had = {(u, k) for u, k, _ in rows}
    assert not had & {(r.user_id, r.keyword) for r in offers}
    assert Counter(r.user_id for r in offers) == {f"u{u}": 4 for u in range(30)} and {r["rank"] for r in offers} == {1, 2, 3, 4}
