"""Fields, links and page numbers read from made-up pages, well-formed or not."""

import re
from datetime import datetime
from urllib.parse import urljoin

from pyspark.sql import functions as F

from jobloom.operators import crawl as cr
from jobloom.operators.page_fields import POSTING_RULES, Rule, Step, extract_fields
from jobloom.operators.pages import page_fields
from jobloom.plans import crawl as jobs
from jobloom.schema import JOB_PAGE_SCHEMA


def test_rules_on_a_broken_page():
    page = (
        '<!-- <div class="new_job_name" title="old"> --><script>"<span class=\'job_money\'>1</span>"</script></b>'
        '<div class="x new_job_name" data-a="a > b" title="Tester"><br></div><p>a<p>b<span class="job_money">5\n0</span>'
        '<div class="job_good_list"><span>a</span><em><span>no</span></em><span> b</span></div><div class="job_good_list"><span>c</span></div>'
        '<div class="con-job"><div>1</div><div>2</div></div><div class="con-job"><div>x</div><div>k：v<b>w</b></div><div>no colon</div></div>'
        '<i class="iconfont iconqiyexingzhi"><b></b></i> private<b>!</b><div class="job_detail"><p>one<div>two</div>'
    )
    found = extract_fields(page, POSTING_RULES)
    assert found["new_job_name"] == ["Tester"] and found["job_money"] == ["5\n0"] and found["job_good_list"] == ["a", " b"]
    assert found["profile_requirement"] == ["k：vw"] and found["company_scale"] == [" private"] and found["company_name"] == []
    assert found["job_detail"] == ['<div class="job_detail"><p>one<div>two</div>']


def test_another_site_needs_rules_only(spark):
    rules = {"name": Rule((Step("h1"),)), "skills": Rule((Step("ul", "skills"), Step("li")), every=True), "pay": Rule((Step("td", nth=2),))}
    pages = spark.createDataFrame([(1, "u", "<h1> Cook </h1><ul class=skills><li>a<li>b</ul><td>1<td>&#xe0a1&nbsp;k")], "page_id long, url string, html string")
    glyphs = spark.createDataFrame([("&#xe0a1", "7")], "entity string, replacement string")
    assert list(page_fields(pages, glyphs, rules).first()) == [1, "u", "Cook", "a,b", "7 k"]


def test_pages_that_once_ended_the_job():
    icons = '<div><i class="iconqiyexingzhi"><b></b></i><i class="iconqiyexingzhi"><b></b></i></div>'
    assert extract_fields(icons + "<p>" * 20_000 + "</div>" * 2000, POSTING_RULES)["company_scale"] == [""]


def listing(spark, html, url="https://www.jobsite.example/a/interns?page=1&type=intern"):
    return spark.createDataFrame([(1, url, html, datetime(2021, 1, 1), 200)], JOB_PAGE_SCHEMA)


def test_links_like_urljoin(spark):
    links = ["?id=7", "#top", "../x", "./y?z=../q", "../../../up", "a/../b/.", "/r/./s/..", "//other.example/p", "https://o.example/./k", "", "plain"]
    html = "".join(f'<a class="title ellipsis font" title="how href=/wrong works" href="{x}">' for x in links) + f"<a {'x' * 30_000} class='title ellipsis font'>"
    page = listing(spark, html)
    assert [r.link for r in cr.extract_detail_links(page).collect()] == [urljoin(page.first().url, x) for x in links]


def test_page_numbers(spark):
    items = "".join(f'<li class="number">{i}</li>' for i in (1, 2, 3, 4, 5, 25_000))
    found = cr.expand_pagination(listing(spark, '<!-- <li class="number">9</li> -->' + items))
    assert found.agg(F.count("*"), F.min("page_no"), F.max("page_no"), F.count_distinct("page_no")).first()[:] == (24_999, 2, 25_000, 24_999)


def test_archive_against_stored_postings(spark, sf0001):
    """Only what the archive is known to show otherwise may differ."""
    found = jobs.page_extraction_roundtrip(spark, sf0001)
    assert found.columns == ["page_id", "url", "field", "extracted", "stored"]
    rows = found.collect()
    spaces = [r for r in rows if re.sub(r"^\s+|\s+$|[\n\r\t]", "", r.stored) == r.extracted]
    others = {r.field for r in rows if r not in spaces}
    assert others <= {"job_money", "dead_line", "new_job_name", "company_description"} and len({(r.page_id, r.field, r.stored) for r in rows}) == len(rows)
