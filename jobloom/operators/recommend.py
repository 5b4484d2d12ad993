"""Search-based recommendation: keyword ids, favourite keywords, the factor model,
and matching jobs to a user's keyword by title edit distance."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.ids import surrogate_id
from jobloom.operators.analytics import fold_keyword
from jobloom.operators.ranking import number_rows
from jobloom.operators.text_match import most_relevant_jobs, nearest_titles, substring_hits
from jobloom.session import shared_dir

# Factor model settings: rank 10, 10 rounds, regularization 0.1.
ALS_RANK = 10
ALS_MAX_ITER = 10
ALS_REG = 0.1


def usable_searches(searches: DataFrame) -> DataFrame:
    """Search rows with a keyword and a count."""
    return searches.where(F.col("keyword").isNotNull() & F.col("freq").isNotNull())


def keyword_index(searches: DataFrame) -> DataFrame:
    """Keywords numbered by their search rows, most used first, ties by keyword."""
    counts = (
        searches.where(F.col("keyword").isNotNull())
        .groupBy("keyword")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    numbered = number_rows(counts, [F.col("rows").desc(), F.col("keyword").asc()], "keyword_index")
    return numbered.withColumn("keyword_index", F.col("keyword_index").cast("int"))


def user_index(searches: DataFrame) -> DataFrame:
    """Users numbered by their search rows, most active first, ties by user id."""
    counts = searches.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"))
    numbered = number_rows(counts, [F.col("rows").desc(), F.col("user_id").asc()], "user_index")
    return numbered.withColumn("user_index", F.col("user_index").cast("int"))


def favorite_keyword(searches: DataFrame) -> DataFrame:
    """Each user's keyword of largest total count, ties by the smallest keyword."""
    totals = (
        usable_searches(searches)
        .groupBy("user_id", "keyword")
        .agg(F.sum("freq").cast("long").alias("total"))
    )
    best = F.min_by(F.struct("keyword", "total"), F.struct((-F.col("total")).alias("neg"), F.col("keyword")))
    return totals.groupBy("user_id").agg(best.alias("b")).select(
        "user_id", F.col("b.keyword").alias("keyword"), F.col("b.total").alias("total")
    )


def nearest_titles_per_keyword(searches: DataFrame, postings: DataFrame, n: int = 5) -> DataFrame:
    """For each search keyword, the ``n`` distinct job titles of smallest edit distance."""
    titles = postings.select(F.coalesce(F.col("new_job_name"), F.lit("")).alias("job_name"))
    return nearest_titles(searches.select("keyword"), titles, n)


def nearest_jobs_per_keyword(keywords: DataFrame, jobs: DataFrame, n: int = 5) -> DataFrame:
    """Per keyword, the ``n`` jobs nearest by title, ties by title, URL, then job id.

    The best ``n`` jobs of a keyword come from its best ``n`` titles, and from each
    title only its first ``n`` jobs by (URL, id) can take part, so the job table
    is cut to ``n`` jobs per title before the small keyword-title list is joined.
    """
    titles = nearest_titles(keywords, jobs.select("job_name"), n)
    per_title = Window.partitionBy("job_name").orderBy("origin_url", "job_id")
    first_jobs = (
        jobs.select("job_id", "company_name", "job_name", "origin_url")
        .withColumn("_r", F.row_number().over(per_title))
        .where(F.col("_r") <= n)
        .drop("_r")
    )
    candidates = first_jobs.join(titles.drop("rank"), "job_name", "inner")
    order = Window.partitionBy("keyword").orderBy("distance", "job_name", "origin_url", "job_id")
    ranked = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select(
        "keyword", "job_id", "company_name", "job_name", "origin_url", "distance", F.col("rank").cast("int")
    )


def match_jobs(user_keywords: DataFrame, jobs: DataFrame, n: int = 5) -> DataFrame:
    """Each user's ``n`` jobs whose titles are nearest their keyword.

    Matching is done once per distinct keyword; users join the per-keyword
    result last (it has at most ``n`` rows per keyword).
    """
    per_keyword = nearest_jobs_per_keyword(user_keywords.select("keyword"), jobs, n)
    users = user_keywords.select("user_id", "keyword")
    return users.join(per_keyword, "keyword", "inner").select(
        "user_id", "keyword", "job_id", "company_name", "job_name", "origin_url", "distance", "rank"
    )


def keyword_job_supply(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Search demand per folded keyword against postings whose title contains it."""
    folded = searches.select("user_id", fold_keyword(F.col("keyword")).alias("keyword"), "freq").where(
        F.col("keyword").isNotNull() & (F.col("keyword") != "")
    )
    demand = folded.groupBy("keyword").agg(
        F.count_distinct("user_id").cast("long").alias("users"),
        F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("searches"),
    )
    titles = postings.select(
        F.col("details_url").alias("key"), F.lower(F.coalesce(F.col("new_job_name"), F.lit(""))).alias("text")
    )
    hits = substring_hits(demand.select("keyword"), titles.where("key IS NOT NULL"))
    supply = hits.groupBy("keyword").agg(F.count(F.lit(1)).alias("jobs"))
    return demand.join(supply, "keyword", "left").select(
        "keyword", "users", "searches", F.coalesce(F.col("jobs"), F.lit(0)).cast("long").alias("jobs")
    )


def search_jobs(searches: DataFrame, jobs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most relevant jobs for every folded search keyword, by title and description."""
    shared_dir(jobs.sparkSession)
    return most_relevant_jobs(searches.select(fold_keyword(F.col("keyword")).alias("keyword")), jobs, n)


@dataclass
class KeywordModel:
    """A fitted user-by-keyword factor model with its id tables."""

    model: ALSModel
    ratings: DataFrame
    users: DataFrame
    keywords: DataFrame


def fit_keyword_model(searches: DataFrame, seed: int = 42, max_iter: int = ALS_MAX_ITER) -> KeywordModel:
    """Factorize the user-by-keyword matrix, treating search counts as explicit ratings."""
    rows = usable_searches(searches)
    keywords = keyword_index(rows).select("keyword", "keyword_index")
    users = user_index(rows).select("user_id", "user_index")
    ratings = (
        rows.join(keywords, "keyword", "inner")
        .join(users, "user_id", "inner")
        .select("user_id", "keyword", "user_index", "keyword_index", F.col("freq").cast("float").alias("rating"))
    )
    als = ALS(
        rank=ALS_RANK,
        maxIter=max_iter,
        regParam=ALS_REG,
        userCol="user_index",
        itemCol="keyword_index",
        ratingCol="rating",
        coldStartStrategy="drop",
        implicitPrefs=False,
        seed=seed,
    )
    return KeywordModel(als.fit(ratings), ratings, users, keywords)


def keyword_model_rmse(fitted: KeywordModel) -> DataFrame:
    """Root mean squared error of the model on its own training rows."""
    predicted = fitted.model.transform(fitted.ratings)
    return predicted.agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2))).cast("double").alias("rmse")
    )


def recommend_keywords(fitted: KeywordModel) -> DataFrame:
    """Each user's keyword of highest predicted rating (searched keywords included)."""
    best = fitted.model.recommendForAllUsers(1).select(
        "user_index", F.col("recommendations")[0]["keyword_index"].alias("keyword_index"),
        F.col("recommendations")[0]["rating"].cast("double").alias("score"),
    )
    return (
        best.join(fitted.users, "user_index", "inner")
        .join(fitted.keywords, "keyword_index", "inner")
        .select("user_id", "keyword", "score")
    )


def new_keywords(fitted: KeywordModel, n: int) -> DataFrame:
    """Each user's ``n`` keywords of highest predicted rating that they haven't searched: ``(user_id, keyword, rank)``.

    Users are asked for as many more as they have keywords, to the next power of two, so that a
    user with very many doesn't lengthen the lists of all.
    """
    owned = fitted.ratings.select("user_index", "keyword_index").distinct()
    spare = owned.groupBy("user_index").agg(F.pow(2, F.ceil(F.log2(F.count("*")))).cast("int").alias("spare"))
    offers = []
    for (extra,) in spare.select("spare").distinct().collect():
        top = fitted.model.recommendForUserSubset(spare.where(F.col("spare") == extra), n + extra)
        offers.append(top.select("user_index", F.posexplode("recommendations").alias("place", "offer")))
    if not offers:
        return fitted.users.limit(0).select("user_id", F.lit("").alias("keyword"), F.lit(0).alias("rank"))
    unseen = reduce(DataFrame.unionByName, offers).select("user_index", "place", "offer.keyword_index").join(
        owned, ["user_index", "keyword_index"], "left_anti"
    )
    rank = F.row_number().over(Window.partitionBy("user_index").orderBy("place"))
    first = unseen.withColumn("rank", rank).where(F.col("rank") <= n)
    return first.join(fitted.users, "user_index").join(fitted.keywords, "keyword_index").select("user_id", "keyword", "rank")


def recommender_backtest(searches: DataFrame, n: int = 5) -> DataFrame:
    """How often ``n`` offered keywords hold one that was hidden from the recommender: ``(method, users, hits, hit_rate)``.

    Of each user with two or more keywords, the one of the newest row is hidden. ``model`` is the factor model fitted on the
    other rows; ``popular`` offers the keywords with the most rows, ties by keyword. Neither offers what a user still has.
    """
    rows = usable_searches(searches)
    hidden = rows.groupBy("user_id").agg(F.max_by("keyword", "demand_id").alias("hidden"), F.min("keyword").alias("least"), F.max("keyword").alias("most"))
    hidden = hidden.where("least <> most").select("user_id", "hidden")
    training = rows.join(hidden, "user_id", "left").where("hidden IS NULL OR keyword <> hidden").drop("hidden")

    # The hidden keyword is offered if fewer than n keywords that the user lacks come before it.
    order = keyword_index(training).select("keyword", F.col("keyword_index").alias("place"))
    wanted = hidden.join(order, hidden["hidden"] == order["keyword"]).select("user_id", F.col("place").alias("hidden_place"))
    owned = training.select("user_id", "keyword").distinct().join(order, "keyword").select("user_id", "place")
    before = wanted.join(owned, "user_id").groupBy("user_id", "hidden_place").agg(F.count_if(F.col("place") < F.col("hidden_place")).alias("owned"))
    popular = before.where(F.col("hidden_place") - F.col("owned") < n).select("user_id")

    sought = hidden.withColumnRenamed("hidden", "keyword")
    offered = new_keywords(fit_keyword_model(training), n) if training.limit(1).count() else sought.limit(0)
    model = sought.join(offered.select("user_id", "keyword"), ["user_id", "keyword"])

    users = hidden.agg(F.count("*").alias("users"))
    counted = lambda method, found: found.agg(F.lit(method).alias("method"), F.count("*").alias("hits"))
    both = counted("model", model).unionByName(counted("popular", popular)).join(F.broadcast(users))
    return both.select("method", "users", "hits", F.try_divide(F.col("hits"), F.col("users")).alias("hit_rate"))


def recommend_jobs(user_keywords: DataFrame, jobs: DataFrame, n: int = 5) -> DataFrame:
    """The recommendation table: ``n`` jobs per user nearest their keyword, not yet visited."""
    matched = match_jobs(user_keywords, jobs, n)
    return matched.select(
        surrogate_id("recommend", F.col("user_id"), F.col("job_id")).alias("recommend_id"),
        "user_id",
        "company_name",
        "job_name",
        "job_id",
        F.lit(0).alias("visited"),
    )
