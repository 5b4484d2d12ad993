"""Yearly pay bands per job title."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.numbers import parse_int_strict
from jobloom.schema import PAY_HISTORY_TEXT_SCHEMA

PAY_HISTORY_VIEW = "pay_history"


def load_pay_history(history_text: DataFrame) -> DataFrame:
    """Cast ``year`` to int (digits only; ``2015年`` gives null); other columns pass through."""
    return history_text.select(
        F.col("job_type").cast("string"),
        F.col("job_name").cast("string"),
        parse_int_strict(F.col("year").cast("string")).alias("year"),
        F.col("salary").cast("string"),
    )


def read_pay_history_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the pay history from JSON Lines, every field as text, then type it."""
    return load_pay_history(spark.read.schema(PAY_HISTORY_TEXT_SCHEMA).json(path))


def register_pay_history(history: DataFrame, name: str = PAY_HISTORY_VIEW) -> DataFrame:
    """Register the typed history as a source table of the session."""
    history.createOrReplaceTempView(name)
    return history
