"""From fetched pages to the cleaned 21-column posting table, and how archived pages compare with stored postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.text import clean_tags, first_or_null, strip_label, strip_text
from jobloom.operators import crawl as cr
from jobloom.operators.page_fields import POSTING_RULES, Rule, batch_extractor, output_schema
from jobloom.schema import POSTING_FIELDS

LABELLED_FIELDS = ("dead_line", "profile_requirement")


def page_fields(pages: DataFrame, glyphs: DataFrame, rules: dict[str, Rule] = POSTING_RULES) -> DataFrame:
    """``page_id``, ``url`` and each field of ``rules`` for every page of ``pages (page_id, url, html)``.

    A field is its first match; with ``every``, its matches are joined by commas. Edge spaces, line breaks and tabs go,
    and the deadline and résumé requirement keep what follows their full-width colon. What isn't found is ``''``.
    """
    matches = cr.decoded(pages, glyphs).mapInPandas(batch_extractor(rules), output_schema(rules))
    columns = {}
    for name, rule in rules.items():
        value = F.array_join(clean_tags(F.col(name)), ",") if rule.every else strip_text(first_or_null(F.col(name)))
        columns[name] = F.coalesce(strip_text(strip_label(value)) if name in LABELLED_FIELDS else value, F.lit(""))
    return matches.select("page_id", "url", *(c.alias(name) for name, c in columns.items()))


def extract_postings(pages: DataFrame, glyphs: DataFrame, rules: dict[str, Rule] = POSTING_RULES) -> DataFrame:
    """The posting on every detail page, by its newest successful fetch, with its time as ``crawled_at``.

    ``job_type`` is the channel of the listings that link to the page, or else the first part of its path. ``linked`` tells
    whether an allowed link leads to it. Only fields are shuffled, never pages.
    """
    good = pages.where((F.col("status") == 200) & F.col("html").isNotNull() & cr.listing_channel(F.col("url")).isNull())
    newest = good.groupBy("url").agg(F.max(F.struct(F.col("fetched_at").alias("crawled_at"), "page_id")).alias("fetch")).select("fetch.*")
    queue = cr.filter_links(cr.extract_detail_links(pages)).select(F.col("link").alias("url"), "channel")
    path_channel = F.nullif(F.regexp_extract("url", r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/]+/([a-z]+)/", 1), F.lit(""))
    return (
        page_fields(good, glyphs, rules).join(newest, "page_id").join(queue, "url", "left")
        .withColumns({"job_type": F.coalesce("channel", path_channel), "linked": F.col("channel").isNotNull()})
        .withColumnRenamed("url", "details_url").drop("channel", "page_id")
    )


def clean_postings(extracted: DataFrame) -> DataFrame:
    """The 21 posting columns in their order."""
    return extracted.select(*POSTING_FIELDS)


def changed_fields(extracted: DataFrame, stored: DataFrame) -> DataFrame:
    """Where pages and stored postings differ: ``(page_id, url, field, extracted, stored)``.

    ``extracted`` is ``page_fields`` with ``crawled_at``. A page is compared with all stored rows of its URL and crawl, null
    as ``''``; each distinct other value gives a row.
    """
    names = [c for c in extracted.columns if c not in ("page_id", "url", "crawled_at")]
    value = lambda side, name: F.coalesce(F.col(f"{side}.{name}").cast("string"), F.lit(""))
    fields = F.array(
        *(F.struct(F.lit(n).alias("field"), value("page", n).alias("extracted"), value("row", n).alias("stored")) for n in names)
    )
    same = (F.col("page.url") == F.col("row.details_url")) & (F.col("page.crawled_at") == F.col("row.crawled_at"))
    pairs = extracted.alias("page").join(stored.alias("row"), same)
    differing = F.filter(fields, lambda f: f["extracted"] != f["stored"])
    return pairs.select("page.page_id", "page.url", F.inline(differing)).distinct()
