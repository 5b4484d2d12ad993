"""Fixed schemas of the input and warehouse tables."""

from pyspark.sql import types as T

# The 21 scraped posting fields, in the column order of the crawler's CSV.
POSTING_FIELDS = [
    "company_category",
    "company_description",
    "company_location",
    "company_name",
    "company_scale",
    "company_tags",
    "dead_line",
    "details_url",
    "job_academic",
    "job_date",
    "job_detail",
    "job_good_list",
    "job_graduates",
    "job_money",
    "job_position",
    "job_time",
    "job_type",
    "job_week",
    "new_job_name",
    "profile_requirement",
    "staff_amount",
]

# Raw postings: the 21 string fields plus the time of the crawl that produced the row.
RAW_POSTING_COLUMNS = POSTING_FIELDS + ["crawled_at"]

RAW_POSTING_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in POSTING_FIELDS]
    + [T.StructField("crawled_at", T.TimestampNTZType(), True)]
)

CITY_COLUMNS = ["id", "name", "parentid", "parentname", "areacode", "zipcode", "depth"]
CITY_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CITY_COLUMNS])

PAY_HISTORY_COLUMNS = ["job_type", "job_name", "year", "salary"]
PAY_HISTORY_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in PAY_HISTORY_COLUMNS]
)

SEARCH_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("demand_id", T.LongType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("keyword", T.StringType(), True),
        T.StructField("freq", T.LongType(), True),
    ]
)

JOB_PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("html", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampNTZType(), True),
        T.StructField("status", T.IntegerType(), True),
    ]
)

COMPANY_COLUMNS = ["company_id", "company_name", "company_info", "industry_type", "location"]
JOB_COLUMNS = [
    "job_id",
    "company_id",
    "company_name",
    "job_name",
    "job_type",
    "job_desc",
    "location",
    "work_nature",
    "origin",
    "origin_url",
]
SALARY_COLUMNS = ["salary_id", "job_id", "salary", "sup", "non_sup", "create_dt"]
