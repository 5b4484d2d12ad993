"""Jobs that store their results, on small tables and rows that the tests make up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobloom.functions.dates import parse_posting_time
from jobloom.operators import analytics as an
from jobloom.operators import crawl as cr
from jobloom.operators.merge import warehouse_additions
from jobloom.operators.quality import profile_columns
from jobloom.operators.warehouse import Warehouse, build_base_tables
from jobloom.plans import inputs, postings, publish, reports
from jobloom.schema import RAW_POSTING_COLUMNS
from jobloom.session import job_dir
from jobloom.sources.sinks import export_tsv, merge_table, read_tsv, save_table
from jobloom.sources.versions import append_run, stored_table
from jobloom.streaming import dedup


def rows(df):
    return sorted(map(str, df.collect()))


def test_job_labels_survive_a_report_run(spark, sf0001):
    labelled = rows(publish.build_warehouse(spark, sf0001).select("job_id", "job_type"))
    assert publish.materialize_reports(spark, sf0001).count() == 11
    stored = stored_table(spark, publish.JOB_TABLE)
    assert rows(stored.select("job_id", "job_type")) == labelled
    assert {r[0] for r in stored.select("job_type").distinct().collect()} <= set("01234")


def test_report_is_stored_as_returned(spark, sf0001):
    report = reports.top_job_cities(spark, sf0001)
    assert rows(report) == rows(stored_table(spark, publish.REPORT_TABLES["top_job_cities"]))


def test_tsv_keeps_tabs_and_line_breaks(spark):
    values = [("a\tb", 1), ("c\nd\r\\n", 2), ("\\N", 3), (None, 4), ("", 5), ("\\", None)]
    df = spark.createDataFrame(values, "text string, n int")
    path = job_dir(spark, "tsv_test")
    export_tsv(df, path)
    assert rows(read_tsv(spark, path, df.schema)) == rows(df)


@pytest.mark.parametrize("written", [0, 1, 2])
def test_interrupted_merge_can_be_repeated(spark, sf0001, written):
    """A merge that stopped after ``written`` of its three tables is completed by the next."""
    normalized = inputs.normalized_postings(spark, sf0001)
    early = F.col("crawled_at") < F.lit(dt.datetime(2020, 7, 1))
    base, crawl = build_base_tables(normalized.where(early)), normalized.where(~early)
    prefix = f"stop{written}_"
    names = {"salaries": publish.SALARY_TABLE, "jobs": publish.JOB_TABLE, "companies": publish.COMPANY_TABLE}
    stored = {k: save_table(getattr(base, k), prefix + name) for k, name in names.items()}
    added = warehouse_additions(Warehouse(**stored), crawl)
    for k in list(names)[:written]:
        stored[k] = save_table(getattr(added, k), prefix + names[k], mode="append")
    merged = publish.append_additions(warehouse_additions(Warehouse(**stored), crawl), prefix)
    full = build_base_tables(normalized)
    for k, key in (("salaries", "salary_id"), ("jobs", "job_id"), ("companies", "company_id")):
        assert rows(getattr(merged, k).select(key)) == rows(getattr(full, k).select(key))


def test_merge_reads_postings_once(spark, sf0001, monkeypatch):
    """What a merge stores comes from kept postings and stored tables; the posting files aren't read for each table."""
    sources = []

    def save(df, *args, **options):
        leaves = df._jdf.queryExecution().withCachedData().collectLeaves()
        sources.extend(leaves.apply(i).toString() for i in range(leaves.size()))
        return save_table(df, *args, **options)

    monkeypatch.setattr(publish, "save_table", save)
    publish.merge_crawl_into_warehouse(spark, sf0001)
    kept = [s for s in sources if s.startswith("InMemoryRelation")]
    assert kept and not [s for s in sources if s not in kept and "job_money" in s]


def test_late_crawl_appears_in_full(spark):
    def crawl(day, urls):
        made = spark.createDataFrame([(u, day) for u in urls], "details_url string, crawled_at timestamp_ntz")
        return made.select(*(F.col(c) if c in made.columns else F.lit("").alias(c) for c in RAW_POSTING_COLUMNS))

    source, out = job_dir(spark, "late_crawls"), job_dir(spark, "late_out")
    late = crawl(dt.datetime(2020, 1, 6), ["a", "a", "b"])
    for batch in (crawl(dt.datetime(2020, 12, 7), ["a", "c"]), late, late):
        batch.coalesce(1).write.mode("append").parquet(source)
        dedup.start_dedup_stream(spark, source, out).awaitTermination()
    found = [(r.details_url, r.crawled_at.month) for r in dedup.distinct_postings(spark, out).collect()]
    assert sorted(found) == [("a", 1), ("a", 12), ("b", 1), ("c", 12)]


def test_stopped_overwrite_leaves_the_table(spark):
    save_table(spark.range(3), "stopped_table")
    with pytest.raises(Exception, match="stopped here"):
        save_table(spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("stopped here"))).otherwise(F.col("id")).alias("id")), "stopped_table")
    assert stored_table(spark, "stopped_table").count() == spark.table("stopped_table").count() == 3
    before = stored_table(spark, "stopped_table")
    save_table(before.selectExpr("id", "'x' AS name"), "stopped_table")
    assert before.columns == ["id"] and spark.table("stopped_table").columns == ["id", "name"]


def test_merging_a_crawl_twice_changes_nothing(spark, sf0001):
    raw = inputs.raw_postings(spark, sf0001)
    merge_table(raw.where("crawled_at >= '2020-07-01'"), "merged_postings", an.merge_latest)
    for _ in range(2):
        merged = merge_table(raw.where("crawled_at < '2020-07-01'"), "merged_postings", an.merge_latest)
        assert rows(merged) == rows(an.latest_postings(raw))
    assert rows(postings.latest_postings(spark, sf0001)) == rows(merged)


def test_repeated_runs_are_stored_once(spark):
    calls = []
    run = lambda: (calls.append(1), spark.range(4))[1]
    assert [append_run(spark, "runs", r, run).count() for r in ("a", "b", "a")] == [4, 4, 4] and len(calls) == 2


def test_crawl_to_reports(spark, sf0001):
    first, again = (rows(publish.crawl_to_reports(spark, sf0001)) for _ in range(2))
    found = publish.crawl_to_reports(spark, sf0001).groupBy("report").agg(F.sum("counts").alias("n")).collect()
    totals = {r.report: r.n for r in found}
    links = cr.filter_links(cr.extract_detail_links(inputs.job_pages(spark, sf0001)))
    good = inputs.job_pages(spark, sf0001).where("status = 200 AND html IS NOT NULL").select("url").distinct()
    assert first == again and stored_table(spark, publish.CRAWL_TABLE).count() == links.join(good, links["link"] == good["url"]).count()
    assert totals["company_count"] == totals["companies_by_city"] and totals["job_count"] >= totals["top_job_cities"]


def test_links_in_odd_markup(spark):
    # A made-up page: an outdated link in a comment and one tag with ">" in an attribute.
    html = '<!-- <a class="title ellipsis font" href="/old"> --><a title="a>b" class="title ellipsis font" href="/new path|1">'
    page = [(1, "https://www.jobsite.example/interns?page=1&type=intern", html, 200)]
    links = cr.extract_detail_links(spark.createDataFrame(page, "page_id long, url string, html string, status int"))
    assert [r.link for r in cr.filter_links(links).collect()] == ["https://www.jobsite.example/new path|1"]


def test_seconds_end_at_59(spark):
    times = spark.createDataFrame([("2020-01-01 10:00:60",), ("2020-01-01 10:00:59",)], "t string")
    assert [r[0] for r in times.select(parse_posting_time(F.col("t"))).collect()] == [None, dt.datetime(2020, 1, 1, 10, 0, 59)]


def test_short_lists_are_counted_exactly(spark):
    places = spark.range(200 * 90).select((F.col("id") % 200).cast("string").alias("job_position"), F.col("id").cast("string").alias("details_url"))
    counts = [r.jobs_estimate for r in an.approx_distinct_jobs_by_city(places).collect()]
    assert len(counts) == 200 and all(abs(n - 90) <= 1 for n in counts)


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    read = lambda: rows(an.sample_postings(inputs.stored_postings(spark, sf001)).select("details_url", "crawled_at"))
    first = read()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        assert read() == first
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_profile_of_an_empty_table(spark):
    profile = profile_columns(spark.createDataFrame([], "a string, b string"), ("a", "b")).collect()
    assert [tuple(r) for r in profile] == [("a", 0, 0, 0, None), ("b", 0, 0, 0, None)]
