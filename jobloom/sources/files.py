"""Locating input tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder.

    Only the columns a job later selects are read: Parquet column pruning and
    filter pushdown apply to everything built on top of this scan.
    """
    return spark.read.parquet(table_path(data_dir, name))
