"""Row numbers over several partitions."""

import random

from pyspark.sql import functions as F

from jobloom.operators.ranking import number_rows


def test_numbers_follow_the_order_over_many_partitions(spark):
    rows = [(i, random.Random(i).choice([None, "a", "b", "ü"])) for i in range(5000)]
    df = spark.createDataFrame(rows, "id long, kind string").repartition(13)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = number_rows(df, [F.col("kind").desc_nulls_last(), F.col("id")], "at", start=1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = [(r.id, r.kind) for r in numbered.orderBy("at").collect()]
    assert found == sorted(rows, key=lambda r: (r[1] is None, [-ord(c) for c in r[1] or ""], r[0]))
    assert [r["at"] for r in numbered.orderBy("at").collect()] == list(range(1, 5001)) and len(numbered.inputFiles()) > 1


def test_numbers_of_an_empty_table(spark):
    assert number_rows(spark.range(0), [F.col("id")], "at").collect() == []
