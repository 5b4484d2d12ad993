"""Stored tables, TSV exports and database loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobloom.sources.versions import current_folder, next_folder, stored_table

# Marker for null fields in exported TSV.
TSV_NULL = "\\N"

# Characters that would break a row apart, and how they are written.
TSV_ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Store ``df`` as Parquet table ``name`` in the shared folder and register it.

    ``overwrite`` writes a new version and then switches to it, so the old one can be read until the new one is complete, and
    ``df`` may come from it. ``append`` adds rows to the current version. The result is read back from
    storage, so later steps start from the written files rather than recomputing.
    """
    spark = df.sparkSession
    path = (current_folder(spark, name) if mode == "append" else None) or next_folder(spark, name)
    df.write.mode("append" if mode == "append" else "errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    if spark.catalog.tableExists(name) and spark.table(name).schema == stored.schema:
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE `{name}`")
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.sql(f"CREATE TABLE `{name}` USING parquet LOCATION '{path}'")
    return stored


def merge_table(rows: DataFrame, name: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Store ``merge(current, rows)`` as the next version of table ``name``; with no table yet, ``rows`` meet none."""
    current = stored_table(rows.sparkSession, name)
    return save_table(merge(rows.limit(0) if current is None else current, rows), name)


def export_tsv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with headerless, unquoted tab-separated text; null is ``\\N``.

    Fields are neither quoted nor trimmed, and ``''`` stays empty. Backslashes, tabs
    and line breaks inside a value are written as ``\\\\``, ``\\t``, ``\\n`` and ``\\r``.
    """
    texts = {c: F.col(f"`{c}`") for c, kind in df.dtypes if kind == "string"}
    for plain, written in TSV_ESCAPES:
        texts = {c: F.replace(value, F.lit(plain), F.lit(written)) for c, value in texts.items()}
    (
        df.withColumns(texts).write.mode("overwrite")
        .option("sep", "\t")
        .option("header", False)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("nullValue", TSV_NULL)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported TSV folder back with the given schema.

    Lines are split on tabs as text, so ``\\N`` is null and an empty field is
    ``''`` (a CSV reader would turn both into null); values are then cast to the
    schema's types.
    """
    parts = F.split(F.col("value"), "\t", -1)


    def restored(value):
        # Written backslashes are set aside first, so that the letter after one isn't taken for an escape.
        value = F.replace(value, F.lit("\\\\"), F.lit("\x00"))
        for plain, written in TSV_ESCAPES[1:]:
            value = F.replace(value, F.lit(written), F.lit(plain))
        return F.replace(value, F.lit("\x00"), F.lit("\\"))

    cols = [
        F.when(F.get(parts, i) == TSV_NULL, F.lit(None)).otherwise(restored(F.get(parts, i))).cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return spark.read.text(path).select(*cols)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Write rows into a database table; ``append`` keeps the target's own DDL.

    ``overwrite`` with ``truncate`` empties the table first, for reruns that must
    not add rows again.
    """
    props = dict(properties or {})
    writer = df.write.format("jdbc").options(url=url, dbtable=table, **props).mode(mode)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.save()


def publish_tsv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    url: str,
    table: str,
    properties: dict | None = None,
) -> int:
    """Load one exported TSV folder into database table ``table`` by appending; returns rows."""
    rows = read_tsv(spark, path, schema)
    append_jdbc(rows, url, table, properties)
    return rows.count()
