"""Registering the raw input files as catalog tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from jobloom.schema import CITY_TEXT_SCHEMA, PAY_HISTORY_TEXT_SCHEMA, RAW_POSTING_SCHEMA

# The three external source tables and how their files are read.
SOURCES = {
    "raw_postings": ("csv", RAW_POSTING_SCHEMA, {"header": "true", "escape": '"', "encoding": "UTF-8",
                                                 "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}),
    "city_list": ("json", CITY_TEXT_SCHEMA, {}),
    "pay_history": ("json", PAY_HISTORY_TEXT_SCHEMA, {}),
}


def register_sources(spark: SparkSession, database: str, paths: dict[str, str], reset: bool = False) -> list[str]:
    """Create ``database`` and one external table per source folder in ``paths``.

    ``paths`` maps ``raw_postings``, ``city_list`` and ``pay_history`` to their
    folders. Every column is read as text (crawl time excepted), as the files
    carry it; typing happens in the loaders. With ``reset`` the tables are
    dropped first; being external, their files are kept.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    created = []
    for name, path in paths.items():
        fmt, schema, options = SOURCES[name]
        qualified = f"`{database}`.`{name}`"
        if reset:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        if not spark.catalog.tableExists(name, database):
            spark.catalog.createTable(f"{database}.{name}", path=path, source=fmt, schema=schema, **options)
        created.append(f"{database}.{name}")
    return created
