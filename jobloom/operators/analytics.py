"""Analyst views over postings and searches beyond the eleven fixed reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.functions.dates import parse_posting_time, year_month
from jobloom.functions.numbers import share
from jobloom.functions.pay import NEGOTIABLE, normalize_salary
from jobloom.functions.places import NATIONWIDE, WHOLE_REGION
from jobloom.operators.forecast import parse_pay_history
from jobloom.operators.normalize import place_normalization
from jobloom.operators.reports import count_distinct_by
from jobloom.operators.warehouse import salary_match_key
from jobloom.schema import RAW_POSTING_COLUMNS

# A normalized monthly band, such as 2.2K-3.3K/月.
_MONTHLY_BAND = r"\A([0-9]+(?:\.[0-9]+)?)K-([0-9]+(?:\.[0-9]+)?)K/月\z"


def province_of(location) -> F.Column:
    """The text before the first ``/`` of a normalized place."""
    return F.substring_index(location, "/", 1)


def stated_pay_rows(normalized: DataFrame) -> DataFrame:
    """Distinct normalized rows with a stated pay: ``(province, low, high)``.

    Fully equal rows count once; ``薪资面议`` rows are skipped; ``low`` and ``high``
    are the band's bounds in thousands a month.
    """
    distinct = normalized.distinct()
    rows = distinct.where(F.col("salary") != NEGOTIABLE).select(
        province_of(F.col("job_position")).alias("province"),
        F.regexp_extract("salary", _MONTHLY_BAND, 1).try_cast("double").alias("low"),
        F.regexp_extract("salary", _MONTHLY_BAND, 2).try_cast("double").alias("high"),
    )
    return rows.where(F.col("low").isNotNull() & F.col("high").isNotNull())


def pay_by_province(normalized: DataFrame) -> DataFrame:
    """Mean monthly band per province of the job's place, over postings with a stated pay."""
    return stated_pay_rows(normalized).groupBy("province").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("low").alias("avg_low"),
        F.avg("high").alias("avg_high"),
    )


def approx_pay_quantiles_by_province(normalized: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the lower pay bound per province.

    ``percentile_approx`` keeps a bounded sketch per province (rank error about
    ``n / accuracy``) and returns actual values of ``low``.
    """
    q = F.percentile_approx("low", [0.5, 0.9], accuracy)
    return (
        stated_pay_rows(normalized)
        .groupBy("province")
        .agg(q.alias("q"))
        .select(
            "province",
            F.col("q")[0].cast("double").alias("p50_low"),
            F.col("q")[1].cast("double").alias("p90_low"),
        )
    )


def approx_distinct_jobs_by_city(normalized: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimate of the distinct posting URLs per normalized job place, from a sketch that is exact for short lists."""
    return normalized.groupBy(F.col("job_position").alias("location")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("details_url", log_buckets)).cast("double").alias("jobs_estimate")
    )


def postings_by_channel_month(raw: DataFrame) -> DataFrame:
    """Distinct posting URLs per (channel, posting month); unreadable dates form a null month."""
    keyed = raw.select(
        F.col("job_type").alias("channel"),
        year_month(parse_posting_time(F.col("job_date"))).alias("month"),
        F.col("details_url"),
    )
    return count_distinct_by(keyed, ["channel", "month"], "details_url", "postings")


def company_branch_places(companies: DataFrame) -> DataFrame:
    """Per company name: its company rows and its distinct places, sorted by code point.

    Places are deduplicated per name before they are gathered, so a list holds
    at most one entry per distinct place.
    """
    branches = companies.groupBy("company_name").agg(F.count(F.lit(1)).alias("branches"))
    places = (
        companies.select("company_name", "location")
        .distinct()
        .groupBy("company_name")
        .agg(F.array_sort(F.collect_list("location")).alias("places"))
    )
    return branches.join(places, "company_name", "inner").select("company_name", "branches", "places")


def user_search_profile(searches: DataFrame) -> DataFrame:
    """Per user: search rows, distinct non-null keywords and total searches (0 if none)."""
    return searches.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("keyword").cast("long").alias("keywords"),
        F.coalesce(F.sum("freq"), F.lit(0)).cast("long").alias("total_freq"),
    )


def new_postings_per_crawl(raw: DataFrame) -> DataFrame:
    """Per crawl date: distinct URLs seen, and those seen in no earlier crawl."""
    pairs = raw.select(F.to_date("crawled_at").alias("crawl_date"), "details_url").distinct()
    first_seen = F.min("crawl_date").over(Window.partitionBy("details_url"))
    flagged = pairs.withColumn("is_new", (F.col("crawl_date") == first_seen).cast("int"))
    return flagged.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum("is_new").cast("long").alias("new_postings"),
    )


def latest_postings(postings: DataFrame) -> DataFrame:
    """The newest crawled version of every posting URL.

    The greatest ``crawled_at`` wins; rows of equal time are ordered by the 22
    columns in source order. ``max`` of a struct is an ordinary aggregate, so it
    combines map-side and a URL crawled many times never gathers in one task.
    """
    ordered = F.struct(F.col("crawled_at").alias("_t"), *[F.col(c) for c in RAW_POSTING_COLUMNS])
    newest = postings.groupBy("details_url").agg(F.max(ordered).alias("row"))
    return newest.select(*[F.col(f"row.{c}").alias(c) for c in RAW_POSTING_COLUMNS])


def merge_latest(current: DataFrame, crawl: DataFrame) -> DataFrame:
    """Upsert a crawl into a table keyed by URL; merging rows already seen changes nothing."""
    return latest_postings(current.select(*RAW_POSTING_COLUMNS).unionByName(crawl.select(*RAW_POSTING_COLUMNS)))


def sample_postings(raw: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A Bernoulli sample: each row kept independently with probability ``fraction``.

    The draw is a hash of the seed and the row's place in its file, so the same files give the same rows however
    they are split among tasks. ``raw`` must come straight from files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return raw.where(F.shiftrightunsigned(place, 33) < int(fraction * (1 << 31)))


def fold_keyword(keyword) -> F.Column:
    """Keyword with Unicode whitespace trimmed at both ends, lower-cased."""
    return F.lower(F.regexp_replace(keyword, r"(?U)^\s+|\s+$", ""))



def branch_job_share(companies: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per company name and branch place: its company rows, their jobs, and their share of the name's jobs."""
    job_counts = jobs.groupBy("company_id").agg(F.count(F.lit(1)).alias("jobs"))
    places = companies.join(job_counts, "company_id", "left").groupBy("company_name", "location").agg(
        F.count(F.lit(1)).alias("branches"), F.coalesce(F.sum("jobs"), F.lit(0)).alias("jobs")
    )
    total = F.sum("jobs").over(Window.partitionBy("company_name"))
    return places.withColumn("share", share(F.col("jobs"), total))


def reposted_jobs(normalized: DataFrame) -> DataFrame:
    """Jobs advertised under several URLs, with every pay band offered for them.

    A job is the same if its company name, title, description and place are. They are hashed, so that
    descriptions aren't shuffled.
    """
    advert = salary_match_key(*(F.col(c) for c in ("job_detail", "new_job_name", "job_position", "company_name")))
    names = {"company_name": "company_name", "new_job_name": "job_name", "job_position": "location"}
    kept = [F.first(c).alias(c) for c in names.values()]
    rows = normalized.select(advert.alias("advert"), "details_url", "salary", *(F.col(c).alias(n) for c, n in names.items()))
    per_url = rows.groupBy("advert", "details_url").agg(*kept, F.array_sort(F.collect_set("salary")).alias("bands"))
    groups = per_url.groupBy("advert").agg(
        *kept, F.count(F.lit(1)).alias("urls"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("bands")))).alias("bands")
    )
    return groups.where("urls > 1").drop("advert")


def unresolved_places(raw: DataFrame, lookup: DataFrame, city_list: DataFrame) -> DataFrame:
    """Free-text places that no rule resolves, or that are taken for a province the city list doesn't have.

    ``company_postings`` and ``job_postings`` count the posting URLs that use the place for the company and for the job.
    """
    places = place_normalization(raw, lookup).withColumn("province", F.regexp_extract("location", f"(?s)^(.*)/{WHOLE_REGION}$", 1))
    provinces = city_list.select(F.col("parentname").alias("province")).distinct()
    nowhere = places.where((F.col("location") == NATIONWIDE) & ~F.col("place").isin("", "全国"))
    no_province = places.where(F.col("location").endswith(f"/{WHOLE_REGION}") & (F.col("location") != NATIONWIDE)).join(
        provinces, "province", "left_anti"
    )
    uses = F.array(
        *(F.struct(F.coalesce(c, F.lit("")).alias("place"), F.lit(c).alias("use")) for c in ("company_location", "job_position"))
    )
    used = raw.select("details_url", F.inline(uses)).where("details_url IS NOT NULL").distinct()
    counts = used.groupBy("place").agg(
        F.count_if(F.col("use") == "company_location").alias("company_postings"),
        F.count_if(F.col("use") == "job_position").alias("job_postings"),
    )
    found = nowhere.select("place", "location").unionByName(no_province.select("place", "location"))
    return found.join(counts, "place", "left").fillna(0, ["company_postings", "job_postings"])


def pay_band_trend_per_title(postings: DataFrame, history: DataFrame) -> DataFrame:
    """Per job title and year, the mean pay midpoint of its postings beside that of the pay history.

    A posting counts once per URL, title, year and band; postings without a readable date or a stated pay don't count.
    """
    dated = postings.select(
        "details_url", F.col("new_job_name").alias("job_name"),
        F.year(parse_posting_time(F.col("job_date"))).alias("year"), normalize_salary(F.col("job_money")).alias("salary"),
    ).where((F.col("salary") != NEGOTIABLE) & F.col("year").isNotNull())
    bounds = [F.regexp_extract("salary", _MONTHLY_BAND, i).try_cast("double") for i in (1, 2)]
    offered = dated.distinct().withColumn("mid", (bounds[0] + bounds[1]) / 2).groupBy("job_name", "year").agg(
        F.count(F.lit(1)).alias("postings"), F.avg("mid").alias("mid")
    )
    past = parse_pay_history(history).where("mid IS NOT NULL").distinct()
    return offered.join(past.groupBy("job_name", "year").agg(F.avg("mid").alias("history_mid")), ["job_name", "year"], "left")
