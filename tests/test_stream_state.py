"""Streams keep their state in few parts, whatever the session's number of shuffle partitions."""

from jobloom.schema import RAW_POSTING_COLUMNS, RAW_POSTING_SCHEMA
from jobloom.session import job_dir
from jobloom.streaming import warehouse_stream as ws


def test_state_does_not_follow_shuffle_partitions(spark):
    """Made-up postings in two crawl files; the session is set to 40 shuffle partitions."""
    source, root = job_dir(spark, "state_crawls"), job_dir(spark, "state_stream")
    posting = dict.fromkeys(RAW_POSTING_COLUMNS, "x") | {"job_money": "3-4k/月", "job_date": "2020-03-01 10:00:00", "crawled_at": None}
    for title in ("a", "b"):
        rows = [tuple((posting | {"new_job_name": title})[f.name] for f in RAW_POSTING_SCHEMA.fields)] * 2
        spark.createDataFrame(rows, RAW_POSTING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    cities = spark.createDataFrame([("杭州", "浙江")], "city string, province string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = ws.start_report_stream(spark, source, root, cities, "months")
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = [step["numShufflePartitions"] for batch in query.recentProgress for step in batch["stateOperators"]]
    assert state and max(state) <= ws.STATE_PARTITIONS
    assert [tuple(r) for r in ws.monthly_report(spark, root).select("counts", "ranks").collect()] == [(2, 1)]
