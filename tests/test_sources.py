"""Round trips through the file formats keep quotes, nulls and Chinese text."""

import datetime as dt
import json
import tempfile

from pyspark.sql import types as T

from jobloom.schema import POSTING_FIELDS, RAW_POSTING_SCHEMA
from jobloom.sources.cities import read_city_list_json
from jobloom.sources.pay_history import read_pay_history_json
from jobloom.sources.postings import load_raw_postings, read_raw_postings_csv, write_postings_csv
from jobloom.sources.sinks import export_tsv, read_tsv


def test_postings_csv_round_trip(spark):
    # Made-up posting values with quotes, commas, Chinese text, spaces and nulls.
    values = ['他说"好"', "a,b", "杭州，深圳", " padded ", None, ""] + ["x"] * (len(POSTING_FIELDS) - 6)
    row = tuple(values) + (dt.datetime(2020, 1, 6, 12, 0),)
    raw = spark.createDataFrame([row, row], RAW_POSTING_SCHEMA)
    folder = tempfile.mkdtemp(prefix="postings-csv-")
    write_postings_csv(load_raw_postings(raw), folder)
    back = read_raw_postings_csv(spark, folder).collect()
    assert len(back) == 2
    expected = tuple(v if v is not None else "" for v in values)
    assert tuple(back[0])[: len(POSTING_FIELDS)] == expected
    assert back[0]["crawled_at"] == dt.datetime(2020, 1, 6, 12, 0)


def test_city_and_history_json(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    # Made-up city rows with quoted integers, a leading-zero area code and a bad id.
    cities = [
        {"id": "1", "name": "杭州", "parentid": "33", "parentname": "浙江", "areacode": "0571", "zipcode": "310000", "depth": "2"},
        {"id": "x", "name": "宁波 ", "parentid": "33", "parentname": "浙江", "areacode": "", "zipcode": None, "depth": "2"},
    ]
    with open(f"{folder}/cities.json", "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(c, ensure_ascii=False) for c in cities))
    rows = read_city_list_json(spark, f"{folder}/cities.json").orderBy("zipcode").collect()
    assert [(r["id"], r["name"], r["areacode"], r["depth"]) for r in rows] == [(None, "宁波 ", "", 2), (1, "杭州", "0571", 2)]
    with open(f"{folder}/history.json", "w", encoding="utf-8") as f:
        f.write(json.dumps({"job_type": "技术", "job_name": "数据分析", "year": "2015年", "salary": "8k-12k"}, ensure_ascii=False))
    history = read_pay_history_json(spark, f"{folder}/history.json").collect()
    assert tuple(history[0]) == ("技术", "数据分析", None, "8k-12k")


def test_tsv_round_trip(spark):
    schema = T.StructType([T.StructField("a", T.StringType()), T.StructField("n", T.LongType())])
    df = spark.createDataFrame([("杭州 ", 1), (None, None), ('q"uote', 3), ("", 4)], schema)
    folder = tempfile.mkdtemp(prefix="tsv-") + "/out"
    export_tsv(df, folder)
    text = sorted(r[0] for r in spark.read.text(folder).collect())
    assert text == sorted(["杭州 \t1", "\\N\t\\N", 'q"uote\t3', "\t4"])
    back = {tuple(r) for r in read_tsv(spark, folder, schema).collect()}
    assert back == {("杭州 ", 1), (None, None), ('q"uote', 3), ("", 4)}


def test_register_sources(spark):
    from jobloom.sources.catalog import register_sources

    folder = tempfile.mkdtemp(prefix="sources-")
    with open(f"{folder}/c.json", "w", encoding="utf-8") as f:
        f.write(json.dumps({"id": "1", "name": "杭州", "parentname": "浙江"}, ensure_ascii=False))
    names = register_sources(spark, "jobsrc", {"city_list": folder})
    assert names == ["jobsrc.city_list"]
    assert spark.table("jobsrc.city_list").collect()[0]["name"] == "杭州"
    register_sources(spark, "jobsrc", {"city_list": folder}, reset=True)
    assert spark.table("jobsrc.city_list").count() == 1


def test_broken_posting_records_are_kept_apart(spark):
    from jobloom.sources.postings import read_posting_records

    # Made-up records: a whole one with a line break, a backslash and quotes; one cut short; one with a value too many; a whole one.
    n = len(POSTING_FIELDS)
    whole = ['"a\nb, ""c"" \\"', *['""'] * (n - 1)]
    records = [",".join(r) for r in (whole, ['"cut\nshort"', '"y"'], ['"z"'] * (n + 1), ['"last"'] * n)]
    folder = tempfile.mkdtemp(prefix="records-")
    with open(f"{folder}/crawl.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join([",".join(POSTING_FIELDS), *records]) + "\n")
    rows = read_posting_records(spark, folder).collect()
    assert [r.rejected_record for r in rows] == [None, records[1], records[2], None]
    assert [r[0] for r in rows] == ['a\nb, "c" \\', None, None, "last"] and list(rows[0])[1:n] == [""] * (n - 1)
    assert all(r.crawled_at for r in rows)
