"""Jobs over the fetched-page table: tagging, links, pagination, decoding and crawl checks."""

from pyspark.sql import DataFrame, SparkSession

from jobloom.operators import crawl as cr
from jobloom.operators.pages import changed_fields, clean_postings, extract_postings, page_fields
from jobloom.plans import inputs
from jobloom.session import job_dir
from jobloom.sources.postings import write_postings_csv


def tag_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.tag_listing_pages(inputs.job_pages(spark, data_dir))


def extract_detail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.extract_detail_links(inputs.job_pages(spark, data_dir))


def expand_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.expand_pagination(inputs.job_pages(spark, data_dir))


def filter_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.filter_links(cr.extract_detail_links(inputs.job_pages(spark, data_dir)))


def pending_detail_links(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = inputs.job_pages(spark, data_dir)
    return cr.pending_detail_links(cr.filter_links(cr.extract_detail_links(pages)), pages)


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.decode_pages(inputs.job_pages(spark, data_dir), inputs.glyph_map(spark, data_dir))


def crawl_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.crawl_fetch_report(inputs.job_pages(spark, data_dir))


def extract_postings_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole crawl job: detail pages and the glyph map to the cleaned posting table, written as CSV."""
    postings = clean_postings(extract_postings(inputs.job_pages(spark, data_dir), inputs.glyph_map(spark, data_dir))).persist()
    write_postings_csv(postings, job_dir(spark, "extracted_postings"))
    return postings


def page_extraction_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived detail pages again and list where they differ from the stored postings."""
    archive = inputs.posting_pages(spark, data_dir)
    found = page_fields(archive, inputs.glyph_map(spark, data_dir)).join(archive.select("page_id", "crawled_at"), "page_id")
    return changed_fields(found, inputs.stored_postings(spark, data_dir))
