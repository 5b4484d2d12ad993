"""Entry-point jobs that store results: the warehouse refresh, stored reports,
TSV exports and merging a new crawl into a stored warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.operators import reports as rp
from jobloom.operators.merge import warehouse_additions
from jobloom.operators.normalize import normalize_postings
from jobloom.operators.pages import extract_postings
from jobloom.operators.titles import label_job_types
from jobloom.operators.warehouse import Warehouse, build_base_tables, build_salaries
from jobloom.plans import inputs
from jobloom.session import job_dir, shared_dir
from jobloom.sources.postings import load_raw_postings
from jobloom.sources.sinks import export_tsv, save_table
from jobloom.sources.versions import current_folder

# Stored names of the three base tables.
COMPANY_TABLE = "tb_company_info"
JOB_TABLE = "tb_job_info"
SALARY_TABLE = "tb_job_salary"

# The postings of the last finished crawl, one for each URL.
CRAWL_TABLE = "tb_crawled_posting"

# The column that names the rows of a report, and the one that counts, where there are such.
REPORT_ITEMS = {
    "multi_branch_companies": "company_name", "top_industries": "industry_type", "companies_by_city": "city",
    "multi_job_companies": "company_name", "top_job_titles": "job_name", "top_job_cities": "location",
    "top_salary_bands": "salary", "postings_by_month": "month_id",
}
REPORT_COUNTS = {"company_count": "total_count", "top_industries": "count", "companies_by_city": "com_count"}

# Each report with the name of the table it is stored under.
REPORT_TABLES = {
    "company_count": "rs_ci_1",
    "multi_branch_companies": "rs_ci_2",
    "top_industries": "tb_industry_rank",
    "companies_by_city": "tb_city_company_count",
    "job_count": "rs_ji_1",
    "multi_job_companies": "rs_ji_2",
    "top_job_titles": "rs_ji_3",
    "colocated_job_count": "rs_ji_4",
    "top_job_cities": "rs_ji_5",
    "top_salary_bands": "rs_js_1",
    "postings_by_month": "rs_js_2",
}

# Database table each exported table is loaded into (nine reports are renamed).
DATABASE_TABLES = {
    COMPANY_TABLE: COMPANY_TABLE,
    JOB_TABLE: JOB_TABLE,
    SALARY_TABLE: SALARY_TABLE,
    "rs_ci_1": "tb_company_count",
    "rs_ci_2": "tb_branch_company_count",
    "tb_industry_rank": "tb_industry_rank",
    "tb_city_company_count": "tb_city_company_count",
    "rs_ji_1": "tb_job_count",
    "rs_ji_2": "tb_double_more_job_company",
    "rs_ji_3": "tb_hot_job_top10",
    "rs_ji_4": "tb_same_location_com_job_count",
    "rs_ji_5": "tb_city_job_count",
    "rs_js_1": "tb_salary_top5",
    "rs_js_2": "tb_release_job_by_month",
}


def report_frames(tables: Warehouse) -> dict[str, DataFrame]:
    """The eleven reports of a warehouse, by report name."""
    return {
        "company_count": rp.company_count(tables.companies),
        "multi_branch_companies": rp.multi_branch_companies(tables.companies),
        "top_industries": rp.top_industries(tables.companies),
        "companies_by_city": rp.companies_by_city(tables.companies),
        "job_count": rp.job_count(tables.jobs),
        "multi_job_companies": rp.multi_job_companies(tables.jobs),
        "top_job_titles": rp.top_job_titles(tables.jobs),
        "colocated_job_count": rp.colocated_job_count(tables.jobs, tables.companies),
        "top_job_cities": rp.top_job_cities(tables.jobs),
        "top_salary_bands": rp.top_salary_bands(tables.salaries),
        "postings_by_month": rp.postings_by_month(tables.salaries),
    }


def refresh_warehouse(normalized: DataFrame) -> Warehouse:
    """Replace the three stored base tables by those of ``normalized`` postings; jobs get their title clusters."""
    normalized = normalized.persist()
    try:
        tables = build_base_tables(normalized)
        companies = save_table(tables.companies, COMPANY_TABLE)
        jobs = label_job_types(save_table(tables.jobs, JOB_TABLE + "_unlabelled"))
        stored_jobs = save_table(jobs, JOB_TABLE)
        salaries = save_table(tables.salaries, SALARY_TABLE)
    finally:
        normalized.unpersist()
    return Warehouse(companies, stored_jobs, salaries)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh companies, jobs (with title clusters) and salaries; return the jobs table."""
    return refresh_warehouse(inputs.normalized_postings(spark, data_dir)).jobs


def _summary(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "name string, table_name string, path string, rows bigint")


def written_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """The base tables, without title clusters, as read back from a folder of this run."""
    folder = job_dir(spark, "base_tables")
    written = {}
    for name, frame in vars(inputs.base_tables(spark, data_dir)).items():
        frame.write.parquet(f"{folder}/{name}")
        written[name] = spark.read.parquet(f"{folder}/{name}")
    return Warehouse(**written)


def materialize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the eleven reports from the warehouse and replace each stored report table.

    The base tables are written to a folder of this run first, so every report
    starts from them instead of normalizing the postings again, and the stored
    warehouse with its job labels stays as it is.
    """
    tables = written_tables(spark, data_dir)
    out = []
    for name, frame in report_frames(tables).items():
        table = REPORT_TABLES[name]
        stored = save_table(frame, table)
        out.append((name, table, current_folder(spark, table), stored.count()))
    return _summary(spark, out)


def export_frames(tables: Warehouse) -> dict[str, DataFrame]:
    """The fourteen exported tables by stored name: three base tables and eleven reports."""
    frames = {COMPANY_TABLE: tables.companies, JOB_TABLE: tables.jobs, SALARY_TABLE: tables.salaries}
    for name, frame in report_frames(tables).items():
        frames[REPORT_TABLES[name]] = frame
    return frames


def report_schema(spark: SparkSession, data_dir: str, table: str):
    """Schema of an exported report table, by its stored name."""
    names = {v: k for k, v in REPORT_TABLES.items()}
    return report_frames(inputs.base_tables(spark, data_dir))[names[table]].schema


def export_warehouse_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the base tables and the reports as TSV folders, replacing earlier exports."""
    root = f"{shared_dir(spark)}/exports"
    tables = refresh_warehouse(inputs.normalized_postings(spark, data_dir))
    out = []
    for table, frame in export_frames(tables).items():
        path = f"{root}/{table}"
        export_tsv(frame, path)
        out.append((table, DATABASE_TABLES[table], path, spark.read.text(path).count()))
    return _summary(spark, out)


def append_additions(added: Warehouse, prefix: str) -> Warehouse:
    """Append ``added`` to the stored tables, salaries first.

    New jobs tell which salaries are new, and new companies come from the crawl alone. So a merge that stops in
    between can run again: what is still missing is found again, and nothing is added twice. The new jobs are kept until
    both tables that come from them are stored.
    """
    new_jobs = added.jobs.persist()
    try:
        salaries = save_table(added.salaries, prefix + SALARY_TABLE, mode="append")
        jobs = save_table(new_jobs, prefix + JOB_TABLE, mode="append")
    finally:
        new_jobs.unpersist()
    return Warehouse(save_table(added.companies, prefix + COMPANY_TABLE, mode="append"), jobs, salaries)


def merge_crawl_into_warehouse(spark: SparkSession, data_dir: str, cutoff: str = "2020-07-01") -> DataFrame:
    """Build the warehouse from crawls before ``cutoff``, then upsert the later crawls.

    The later crawls are merged twice; the second merge must add nothing.
    Returns the merged jobs table.
    """
    raw = inputs.raw_postings(spark, data_dir)
    cities = inputs.cities(spark, data_dir)
    boundary = F.to_timestamp_ntz(F.lit(cutoff + " 00:00:00"))
    before = normalize_postings(raw.where(F.col("crawled_at") < boundary), cities)
    after = normalize_postings(raw.where(F.col("crawled_at") >= boundary), cities).persist()
    before.persist()
    base = build_base_tables(before)
    companies = save_table(base.companies, "merge_" + COMPANY_TABLE)
    jobs = save_table(base.jobs, "merge_" + JOB_TABLE)
    # From the stored jobs, which aren't grouped a second time.
    salaries = save_table(build_salaries(before, jobs), "merge_" + SALARY_TABLE)
    before.unpersist()
    current = Warehouse(companies, jobs, salaries)
    for _ in range(2):
        current = append_additions(warehouse_additions(current, after), "merge_")
    after.unpersist()
    return current.jobs


def crawl_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the pages of a finished crawl to the stored reports: postings, warehouse and reports are replaced in turn.

    Returns the rows of all eleven reports, each with what it names and counts.
    """
    found = extract_postings(inputs.job_pages(spark, data_dir), inputs.glyph_map(spark, data_dir)).where("linked")
    postings = save_table(load_raw_postings(found), CRAWL_TABLE)
    tables = refresh_warehouse(normalize_postings(postings, inputs.cities(spark, data_dir)))
    rows = []
    for name, frame in report_frames(tables).items():
        stored = save_table(frame, REPORT_TABLES[name])
        item = F.col(REPORT_ITEMS[name]).cast("string") if name in REPORT_ITEMS else F.lit(None).cast("string")
        rows.append(stored.select(F.lit(name).alias("report"), item.alias("item"), F.col(REPORT_COUNTS.get(name, "counts")).cast("long").alias("counts")))
    return reduce(DataFrame.unionByName, rows)
