"""Jobs over search counts: profiles, keyword ids, matching and the recommender."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators import analytics as an
from jobloom.operators import recommend as rc
from jobloom.plans import inputs


def user_search_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.user_search_profile(inputs.search_counts(spark, data_dir))


def keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.keyword_index(inputs.search_counts(spark, data_dir))


def favorite_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.favorite_keyword(inputs.search_counts(spark, data_dir))


def keyword_job_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.keyword_job_supply(inputs.search_counts(spark, data_dir), inputs.stored_postings(spark, data_dir))


def nearest_titles_per_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.nearest_titles_per_keyword(inputs.search_counts(spark, data_dir), inputs.stored_postings(spark, data_dir))


def match_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    favorites = rc.favorite_keyword(inputs.search_counts(spark, data_dir))
    return rc.match_jobs(favorites, inputs.base_tables(spark, data_dir).jobs)


def search_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most relevant jobs for every search keyword."""
    return rc.search_jobs(inputs.search_counts(spark, data_dir), inputs.base_tables(spark, data_dir).jobs)


def keyword_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.keyword_model_rmse(rc.fit_keyword_model(inputs.search_counts(spark, data_dir)))


def recommend_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return rc.recommend_keywords(rc.fit_keyword_model(inputs.search_counts(spark, data_dir)))


def recommender_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyword recommender on searches hidden from it, beside offering everyone the most used keywords."""
    return rc.recommender_backtest(inputs.search_counts(spark, data_dir))
