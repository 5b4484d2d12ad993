"""Load and build validation: column profiles, duplicate rows and warehouse checks."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.operators.warehouse import Warehouse
from jobloom.schema import POSTING_FIELDS, RAW_POSTING_COLUMNS


def profile_columns(df: DataFrame, columns=POSTING_FIELDS) -> DataFrame:
    """Per string column: nulls, exact empties, distinct non-null values and longest value.

    The columns are unpivoted into (column_name, value) pairs and reduced to
    distinct pairs with their row counts first, so each value is shuffled once
    however often it repeats, and one pass serves every column.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.value")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    profile = per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).cast("long").alias("empties"),
        F.count(F.col("value")).cast("long").alias("distinct_values"),
        F.max(F.length(F.col("value"))).cast("int").alias("max_chars"),
    )
    # An empty table has a row per column too.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(profile, "column_name", "left").fillna(0, ["nulls", "empties", "distinct_values"]).orderBy("column_name")


def duplicate_rows(raw: DataFrame, columns=RAW_POSTING_COLUMNS) -> DataFrame:
    """Groups of fully equal rows (null equal to null) with at least two copies."""
    groups = raw.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select(
        "details_url", "crawled_at", "new_job_name", F.col("copies").cast("long")
    )


def _repeated(df: DataFrame, column: str, name: str) -> DataFrame:
    per_id = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("violations")
    ).select(F.lit(name).alias("check"), "violations")


def _orphans(left: DataFrame, right: DataFrame, left_col: str, right_col: str, name: str) -> DataFrame:
    keys = right.select(F.col(right_col).alias("_ref")).distinct()
    missing = left.select(left_col).join(keys, F.col(left_col) == F.col("_ref"), "left_anti")
    return missing.agg(F.count(F.lit(1)).cast("long").alias("violations")).select(
        F.lit(name).alias("check"), "violations"
    )


def warehouse_integrity_counts(tables: Warehouse) -> DataFrame:
    """One row per check with the number of offending rows; all 0 for a sound build."""
    checks = [
        _repeated(tables.companies, "company_id", "company_id_repeated"),
        _repeated(tables.jobs, "job_id", "job_id_repeated"),
        _repeated(tables.salaries, "salary_id", "salary_id_repeated"),
        _orphans(tables.jobs, tables.companies, "company_id", "company_id", "job_without_company"),
        _orphans(tables.salaries, tables.jobs, "job_id", "job_id", "salary_without_job"),
        _orphans(tables.companies, tables.jobs, "company_id", "company_id", "company_without_job"),
        _orphans(tables.jobs, tables.salaries, "job_id", "job_id", "job_without_salary"),
    ]
    return reduce(DataFrame.unionByName, checks)


class IntegrityError(RuntimeError):
    """Raised when a built warehouse breaks an id or reference check."""


def assert_integrity(counts: DataFrame) -> None:
    """Fail the run when any check of ``warehouse_integrity_counts`` is above 0."""
    bad = [(r["check"], r["violations"]) for r in counts.where(F.col("violations") > 0).collect()]
    if bad:
        raise IntegrityError(f"warehouse checks failed: {bad}")
