"""Crawl steps on small made-up pages."""

import datetime as dt

from jobloom.operators import crawl as cr
from jobloom.schema import JOB_PAGE_SCHEMA

T0 = dt.datetime(2021, 1, 1)

# Made-up listing pages: unclosed tags, look-alike classes, relative and foreign links.
LISTING_1 = (
    '<html><body><br><ul><li><a class="title ellipsis font" href="/intern/inn_a">A</a></li>'
    "<li><a class='title ellipsis font' href='https://www.jobsite.example/intern/inn_b'>B</a>"
    '<li><a class="title ellipsis" href="/intern/inn_c">C</a>'
    '<li><a class="com-name link" href="/company/x">X</a>'
    '<li><a class="title ellipsis font" href="https://ads.other.example/p?x=1&amp;y=2">Ad</a>'
    '<li><a class="title ellipsis font" href="/intern/inn_a">A again</a>'
    '</ul><ul class="pagination"><li class="btn-prev">&lt;</li><li class="number">1</li><li class="number">2</li>'
    '<li class="number">3</li><li class="number">4</li><li class="number">5</li><li class="number">7</li></ul>'
    "<script>var s='</p>';</script></body></html>"
)
LISTING_SHORT = '<li class="number">1</li><li class="number">2</li>'

PAGES = [
    (1, "https://www.jobsite.example/interns?page=1&type=intern&city=c01", LISTING_1, T0, 200),
    (2, "https://www.jobsite.example/interns?page=2&type=intern", '<a class="title ellipsis font" href="/intern/inn_d">', T0, 200),
    (3, "https://www.jobsite.example/interns?page=1&type=school", LISTING_SHORT, T0, 200),
    (4, "https://www.jobsite.example/intern/inn_a", "<div>&#xe0a1&nbsp;a &#xe0a1;</div>", T0, 200),
    (5, "https://www.jobsite.example/intern/inn_b", None, T0, 503),
    (6, "https://www.jobsite.example/intern/inn_b", "<div>b</div>", T0, 200),
    (7, "https://www.jobsite.example/intern/inn_d", "gone", T0, 404),
    (8, "https://www.jobsite.example/interns?Type=intern&page=99999999999", "<p>", T0, 200),
]


def pages(spark):
    return spark.createDataFrame(PAGES, JOB_PAGE_SCHEMA)


def test_tags(spark):
    out = {r["page_id"]: (r["channel"], r["page_no"]) for r in cr.tag_listing_pages(pages(spark)).collect()}
    assert out[1] == ("intern", 1) and out[3] == ("school", 1) and out[4] == (None, None)
    assert out[8] == (None, None)


def test_links_and_queue(spark):
    links = cr.extract_detail_links(pages(spark))
    got = sorted((r["page_id"], r["link"]) for r in links.collect())
    assert got == sorted([
        (1, "https://www.jobsite.example/intern/inn_a"),
        (1, "https://www.jobsite.example/intern/inn_b"),
        (1, "https://ads.other.example/p?x=1&y=2"),
        (1, "https://www.jobsite.example/intern/inn_a"),
        (2, "https://www.jobsite.example/intern/inn_d"),
    ])
    queue = {r["link"]: (r["channel"], r["pages"]) for r in cr.filter_links(links).collect()}
    assert queue == {
        "https://www.jobsite.example/intern/inn_a": ("intern", 1),
        "https://www.jobsite.example/intern/inn_b": ("intern", 1),
        "https://www.jobsite.example/intern/inn_d": ("intern", 1),
    }
    pending = {r["link"] for r in cr.pending_detail_links(cr.filter_links(links), pages(spark)).collect()}
    assert pending == {"https://www.jobsite.example/intern/inn_d"}


def test_pagination(spark):
    out = sorted(tuple(r) for r in cr.expand_pagination(pages(spark)).collect())
    assert out == [(1, p, f"https://www.jobsite.example/interns?page={p}&type=intern") for p in range(2, 8)]


def test_decode(spark):
    glyphs = spark.createDataFrame([("&#xe0a1", "7"), ("&#xe0a", "x")], "entity string, replacement string")
    out = {r["page_id"]: r["html"] for r in cr.decode_pages(pages(spark), glyphs).collect()}
    assert out[4] == "<div>7 a 7;</div>"
    assert 5 not in out and 7 not in out


def test_fetch_report(spark):
    rows = {(r["kind"], r["status"]): tuple(r)[2:] for r in cr.crawl_fetch_report(pages(spark)).collect()}
    assert rows[("detail", 503)] == (1, 1, 1, 1)
    assert rows[("detail", 200)] == (3, 3, 0, 1)
    assert rows[("listing", 200)] == (3, 3, 0, 0)
