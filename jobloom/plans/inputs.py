"""Loading the input tables of a data folder and the shared derived tables."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators.normalize import city_lookup, normalize_postings
from jobloom.operators.warehouse import Warehouse, build_base_tables
from jobloom.sources.cities import load_city_list
from jobloom.sources.files import read_input
from jobloom.sources.pay_history import load_pay_history
from jobloom.sources.postings import load_raw_postings
from jobloom.sources.searches import load_search_counts


def stored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw posting table as stored, nulls still null."""
    return read_input(spark, data_dir, "raw_postings")


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded raw postings: fixed schema, nulls read as ``''``."""
    return load_raw_postings(stored_postings(spark, data_dir))


def city_list_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "city_list")


def city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_city_list(city_list_text(spark, data_dir))


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One province per city name."""
    return city_lookup(city_list_text(spark, data_dir))


def normalized_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_postings(raw_postings(spark, data_dir), cities(spark, data_dir))


def base_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """Companies, unlabelled jobs and salaries of the whole posting table."""
    return build_base_tables(normalized_postings(spark, data_dir))


def pay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_pay_history(read_input(spark, data_dir, "pay_history"))


def board_pay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pay history of a second job board."""
    return load_pay_history(read_input(spark, data_dir, "board_pay_history"))


def search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_search_counts(read_input(spark, data_dir, "search_counts"))


def job_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "job_pages")


def posting_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived detail pages of stored postings."""
    return read_input(spark, data_dir, "posting_pages")


def glyph_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "glyph_map")
