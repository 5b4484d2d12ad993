"""The city list: city names with their provinces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.numbers import parse_int_strict
from jobloom.schema import CITY_TEXT_SCHEMA

CITY_LIST_VIEW = "city_list"


def load_city_list(cities_text: DataFrame) -> DataFrame:
    """Type the city list, whose integers arrive quoted.

    ``id``, ``parentid`` and ``depth`` become int when they are an optional sign
    and digits only and fit 32 bits, else null. Text columns pass through
    unchanged (no trimming; area codes keep their leading zeros).
    """
    return cities_text.select(
        parse_int_strict(F.col("id").cast("string")).alias("id"),
        F.col("name").cast("string"),
        parse_int_strict(F.col("parentid").cast("string")).alias("parentid"),
        F.col("parentname").cast("string"),
        F.col("areacode").cast("string"),
        F.col("zipcode").cast("string"),
        parse_int_strict(F.col("depth").cast("string")).alias("depth"),
    )


def read_city_list_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the city list from JSON Lines, every field as text, then type it."""
    return load_city_list(spark.read.schema(CITY_TEXT_SCHEMA).json(path))


def register_city_list(cities: DataFrame, name: str = CITY_LIST_VIEW) -> DataFrame:
    """Register the typed city list as a source table of the session."""
    cities.createOrReplaceTempView(name)
    return cities
