"""The eleven warehouse reports: counts, rankings and shares.

Ranked reports cut to their top rows first and rank second: the dense ranks of
the top ``k`` rows depend only on those rows, so the global window only ever
sees ``k`` rows. Shares divide by the table's own distinct count, computed as a
separate one-row aggregate used as a scalar subquery, never by a sum of group
counts.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.dates import month_label
from jobloom.functions.ids import surrogate_id
from jobloom.functions.numbers import share


def count_distinct_by(df: DataFrame, keys, column: str, name: str) -> DataFrame:
    """Exact distinct count of ``column`` per ``keys``, safe for skewed keys.

    Deduplicating on (keys, column) first spreads a hot key over many tasks;
    the second aggregation is then a plain count with map-side partial sums.
    """
    keys = list(keys)
    pairs = df.select(*keys, column).where(F.col(column).isNotNull()).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_total(df: DataFrame, column: str, name: str = "total") -> DataFrame:
    """One row: the number of distinct non-null values of ``column`` (0 when empty)."""
    return df.agg(F.count_distinct(F.col(column)).cast("long").alias(name))


def dense_rank_desc(df: DataFrame, count_col: str) -> DataFrame:
    """Add ``ranks``: dense rank of ``count_col`` descending, over a small result."""
    w = Window.orderBy(F.col(count_col).desc())
    return df.withColumn("ranks", F.dense_rank().over(w).cast("int"))


def top_k(df: DataFrame, count_col: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows of highest count, ties by key ascending."""
    return df.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(k)


def company_count(companies: DataFrame) -> DataFrame:
    """``total_count``: distinct company ids, so each branch counts once."""
    return distinct_total(companies, "company_id", "total_count")


def multi_branch_companies(companies: DataFrame, min_rows: int = 2) -> DataFrame:
    """Company names with at least ``min_rows`` company rows, most rows first."""
    counts = companies.groupBy("company_name").agg(F.count(F.lit(1)).alias("counts"))
    return counts.where(F.col("counts") >= min_rows).orderBy(
        F.col("counts").desc(), F.col("company_name").asc()
    )


def top_industries(companies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` industries with the most company rows, each with a new id."""
    counts = companies.groupBy("industry_type").agg(F.count(F.lit(1)).alias("count"))
    top = top_k(counts, "count", "industry_type", k)
    return top.select(
        surrogate_id("industry", F.col("industry_type")).alias("industry_id"),
        "industry_type",
        "count",
    ).orderBy(F.col("count").desc(), F.col("industry_type").asc())


def companies_by_city(companies: DataFrame) -> DataFrame:
    """Company rows per normalized place, most first."""
    counts = companies.groupBy(F.col("location").alias("city")).agg(
        F.count(F.lit(1)).alias("com_count")
    )
    return counts.orderBy(F.col("com_count").desc(), F.col("city").asc())


def job_count(jobs: DataFrame) -> DataFrame:
    """``counts``: distinct job ids over both channels."""
    return distinct_total(jobs, "job_id", "counts")


def multi_job_companies(jobs: DataFrame, min_jobs: int = 2) -> DataFrame:
    """Companies (id and name) offering at least ``min_jobs`` jobs, most jobs first."""
    counts = jobs.groupBy("company_id", "company_name").agg(F.count(F.lit(1)).alias("counts"))
    return (
        counts.where(F.col("counts") >= min_jobs)
        .select("company_id", "company_name", "counts")
        .orderBy(F.col("counts").desc(), F.col("company_name").asc(), F.col("company_id").asc())
    )


def top_job_titles(jobs: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent exact job titles with dense ranks."""
    counts = jobs.groupBy("job_name").agg(F.count(F.lit(1)).alias("counts"))
    ranked = dense_rank_desc(top_k(counts, "counts", "job_name", k), "counts")
    return ranked.orderBy(F.col("counts").desc(), F.col("job_name").asc())


def colocated_job_count(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """``counts``: jobs whose place equals, exactly, the place of their company row."""
    pairs = jobs.select("company_id", "location").join(
        companies.select("company_id", "location"), ["company_id", "location"], "inner"
    )
    return pairs.agg(F.count(F.lit(1)).alias("counts"))


def top_job_cities(jobs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` places with the most distinct jobs, their share of all jobs and dense ranks."""
    counts = count_distinct_by(jobs, ["location"], "job_id", "counts")
    top = top_k(counts, "counts", "location", k)
    total = distinct_total(jobs, "job_id").scalar()
    with_share = top.withColumn("percentage", share(F.col("counts"), total))
    ranked = dense_rank_desc(with_share, "counts")
    return ranked.select("location", "counts", "percentage", "ranks").orderBy(
        F.col("counts").desc(), F.col("location").asc()
    )


def top_salary_bands(salaries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pay bands offered by the most distinct jobs, with dense ranks."""
    counts = count_distinct_by(salaries, ["salary"], "job_id", "counts")
    ranked = dense_rank_desc(top_k(counts, "counts", "salary", k), "counts")
    return ranked.orderBy(F.col("counts").desc(), F.col("salary").asc())


def postings_by_month(salaries: DataFrame) -> DataFrame:
    """Distinct salary rows per calendar month (years pooled), share and dense rank.

    A null posting time is its own group with a null ``month_id``; at most 13 rows.
    """
    labelled = salaries.select(month_label(F.col("create_dt")).alias("month_id"), "salary_id")
    counts = count_distinct_by(labelled, ["month_id"], "salary_id", "counts")
    total = distinct_total(salaries, "salary_id").scalar()
    with_share = counts.withColumn("percentage", share(F.col("counts"), total))
    ranked = dense_rank_desc(with_share, "counts")
    return ranked.select("month_id", "counts", "percentage", "ranks").orderBy(
        F.col("counts").desc(), F.col("month_id").asc_nulls_last()
    )
