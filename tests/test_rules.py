"""Column rules checked against hand-derived expected values."""

import pytest
from pyspark.sql import functions as F

from jobloom.functions.dates import month_label, parse_posting_time
from jobloom.functions.numbers import parse_int_strict, share
from jobloom.functions.pay import format_salary_band, normalize_salary, parse_salary_band
from jobloom.functions.text import clean_tags, first_or_null, strip_label, strip_text
from jobloom.operators.normalize import city_lookup, normalize_places, work_nature

CITIES = [("1", "杭州", "0", "浙江"), ("2", "宁波", "0", "浙江"), ("3", "深圳", "0", "广东"), ("4", "成都", "0", "四川")]

PLACES = [
    ("杭州", "浙江/杭州"),
    ("杭州市", "浙江/杭州"),
    ("浙江省/宁波市", "浙江/宁波"),
    ("杭州，深圳", "广东/深圳"),
    ("成都//", "四川/成都"),
    ("广东", "广东/全区"),
    ("杭州/西湖区", "西湖区/全区"),
    ("市中区", "中区/全区"),
    ("Remote", "全国/全区"),
    ("杭州,深圳", "全国/全区"),
    ("", "全国/全区"),
    ("浙江/ 杭州", "全国/全区"),
    ("广东/全区", "全区/全区"),
    (" 杭州", "全国/全区"),
    ("/", "全国/全区"),
    (None, "全国/全区"),
    ("杭州\n", "全国/全区"),
]

PAY = [
    ("100-150/天", "2.2K-3.3K/月"),
    ("200/天", "4.4K-4.4K/月"),
    ("8k-12k/月", "8.0K-12.0K/月"),
    ("3000-4500/月", "3.0K-4.5K/月"),
    ("75-125/天", "1.6K-2.8K/月"),
    ("5-8k/月", "0.0K-8.0K/月"),
    ("1.5k/月", "5.0K-5.0K/月"),
    ("300-100/天", "6.6K-2.2K/月"),
    ("约200/天起", "4.4K-4.4K/月"),
    ("8K-12K/月", "薪资面议"),
    ("100元/天", "薪资面议"),
    ("50/小时", "薪资面议"),
    ("", "薪资面议"),
    (None, "薪资面议"),
    ("8.5k/月", "5.0K-5.0K/月"),
    ("12/小时", "薪资面议"),
]


def test_places(spark):
    cities = spark.createDataFrame(CITIES, "id string, name string, parentid string, parentname string")
    df = spark.createDataFrame([(p,) for p, _ in PLACES], "place string").withColumn("location", F.col("place"))
    out = {r["place"]: r["location"] for r in normalize_places(df, ["location"], city_lookup(cities)).collect()}
    for place, expected in PLACES:
        assert out[place] == expected, place


def test_city_lookup_prefers_highest_integer_id(spark):
    # Made-up city rows: one name under two provinces, a non-integer id, null names.
    rows = [("7", "河口", "1", "甲省"), ("12", "河口", "2", "乙省"), ("x9", "山城", "3", "丙省"),
            ("5", "山城", "4", "丁省"), ("y1", "水乡", "5", "戊省"), ("y2", "水乡", "6", "己省"),
            ("8", None, "7", "庚省"), ("9", "空省", "8", None), ("10", "江城 ", "9", "辛省")]
    cities = spark.createDataFrame(rows, "id string, name string, parentid string, parentname string")
    out = {r["city"]: (r["province"], r["city_id"]) for r in city_lookup(cities).collect()}
    assert out == {"河口": ("乙省", 12), "山城": ("丁省", 5), "水乡": ("己省", None), "江城 ": ("辛省", 10)}


def test_pay(spark):
    df = spark.createDataFrame([(p,) for p, _ in PAY], "job_money string")
    out = {r["job_money"]: r["s"] for r in df.select("job_money", normalize_salary(F.col("job_money")).alias("s")).collect()}
    for text, expected in PAY:
        assert out[text] == expected, text


def test_work_nature(spark):
    df = spark.createDataFrame([("intern",), ("school",), ("Intern",), (None,), ("",)], "t string")
    assert [r[0] for r in df.select(work_nature(F.col("t"))).collect()] == [0, 1, 1, 1, 1]


def test_text_cleaning(spark):
    df = spark.createDataFrame(
        [([],), ([" "],), ([" a b\n\tc ", "z"],), ([" a ", "\n", "a"],)], "m array<string>"
    )
    rows = df.select(strip_text(first_or_null(F.col("m"))).alias("first"), clean_tags(F.col("m")).alias("tags")).collect()
    assert [r["first"] for r in rows] == [None, "", "a bc", "a"]
    assert [r["tags"] for r in rows] == [None, [""], ["a bc", "z"], ["a", "", "a"]]
    labels = spark.createDataFrame([("截止：2021-03-01",), ("a：b：c",), ("a:b",)], "t string")
    assert [r[0] for r in labels.select(strip_label(F.col("t"))).collect()] == ["2021-03-01", "b", None]


def test_salary_band_parse_and_format(spark):
    df = spark.createDataFrame([("8k-13k",), ("8.0K-13.0K/月",), ("面议",), (None,), ("x10k-12k",)], "s string")
    bands = [tuple(r[0]) if r[0] else None for r in df.select(parse_salary_band(F.col("s"))).collect()]
    assert bands[0] == (8.0, 13.0, 10.5, 2.5)
    assert bands[1] == (None, None, None, None)
    assert bands[2] == (None, None, None, None)
    assert bands[4] == (10.0, 12.0, 11.0, 1.0)
    pairs = spark.createDataFrame([(10.5, 2.5), (10.0, 2.5), (1.0, 3.5)], "m double, h double")
    out = [r[0] for r in pairs.select(format_salary_band(F.col("m"), F.col("h"))).collect()]
    assert out == ["8k-13k", "8k-13k", "-2k-5k"]


def test_dates_month_label_and_share(spark):
    df = spark.createDataFrame(
        [("2020-03-09 10:00:00",), ("2021-03-30",), ("3天前",), ("",), (None,), ("2021-02-30",)], "d string"
    )
    rows = df.select(month_label(parse_posting_time(F.col("d"))).alias("m")).collect()
    assert [r["m"] for r in rows] == ["3月", "3月", None, None, None, None]
    counts = spark.createDataFrame([(1, 3), (1, 16), (1, 2000), (0, 0)], "c long, t long")
    assert [r[0] for r in counts.select(share(F.col("c"), F.col("t"))).collect()] == [0.333, 0.063, 0.001, None]


def test_strict_integers(spark):
    df = spark.createDataFrame([("7",), (" 7",), ("+3",), ("-2",), ("2015年",), ("99999999999",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_int_strict(F.col("t"))).collect()] == [7, None, 3, -2, None, None, None]


@pytest.mark.parametrize("a,b,d", [("数据", "数学", 1), ("", "abc", 3), ("kitten", "sitting", 3), ("Java", "java", 1)])
def test_edit_distance_counts_code_points(a, b, d):
    from jobloom.operators.text_match import code_point_matrix, levenshtein_many

    matrix, lengths = code_point_matrix([b])
    assert int(levenshtein_many(a, matrix, lengths)[0]) == d


def test_places_through_the_join_path(spark, monkeypatch):
    import jobloom.operators.normalize as norm

    monkeypatch.setattr(norm, "INLINE_LOOKUP_MAX_ROWS", 0)
    cities = spark.createDataFrame(CITIES, "id string, name string, parentid string, parentname string")
    df = spark.createDataFrame([(p,) for p, _ in PLACES], "place string").withColumn("location", F.col("place"))
    out = {r["place"]: r["location"] for r in normalize_places(df, ["location"], city_lookup(cities)).collect()}
    for place, expected in PLACES:
        assert out[place] == expected, place
