"""Crawl steps over a table of fetched pages: tags, links, pagination and decoding.

The crawler's per-page logic becomes DataFrame jobs over pages that were
already fetched, so a crawl of any size is processed in parallel and a stopped
crawl can be resumed from its tables. Nothing here uses the network.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.functions.numbers import parse_int_strict

# Class attribute of a listing page's links to detail pages.
DETAIL_LINK_CLASS = "title ellipsis font"

# Hosts whose links the crawl follows.
ALLOWED_DOMAINS = ("jobsite.example",)

# Any attribute-carrying <a ...> start tag, and any <li ...>text element.
_A_TAG = r"""(?is)<a\s(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
# Parts of a page whose markup isn't content.
_NOT_MARKUP = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
# An attribute's value: in double quotes, in single quotes or bare.
_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s"'>]++)"""
# Most page numbers made from one array.
_BLOCK = 10_000
_LI_ELEMENT = r"(?is)<li(\s[^>]*)?>([^<]*)"


def _after_first(text, marker: str) -> F.Column:
    """The text after the first ``marker``; null when the marker is absent."""
    return F.get(F.split(text, marker, 2), 1)


def _attribute(tag, name: str) -> F.Column:
    """Value of attribute ``name`` in a start tag (double, single or unquoted); null if absent."""
    others = rf"""(?:[\s/]++(?!{name}[\s=])[^\s"'>=/]++(?:\s*+=\s*+{_VALUE})?+)*+"""
    pattern = rf"""(?is)\A<[a-z]++{others}[\s/]++{name}\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
    found = tag.rlike(pattern)
    value = F.concat(
        F.regexp_extract(tag, pattern, 1), F.regexp_extract(tag, pattern, 2), F.regexp_extract(tag, pattern, 3)
    )
    return F.when(found, F.regexp_replace(value, "&amp;", "&"))


def page_site(url) -> F.Column:
    """``scheme://host[:port]`` of a URL."""
    return F.regexp_extract(url, r"\A([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def listing_channel(url) -> F.Column:
    """The letters after a URL's first ``type=``; null for pages that are no listings."""
    return F.nullif(F.regexp_extract(_after_first(url, "type="), r"\A([a-z]+)", 1), F.lit(""))


def tag_listing_pages(pages: DataFrame, *kept: str) -> DataFrame:
    """Each page's id, URL, channel (letters after the first ``type=``) and page number (after ``page=``), then ``kept``."""
    page_no = F.regexp_extract(_after_first(F.col("url"), "page="), r"\A([0-9]+)", 1)
    return pages.select(
        "page_id",
        "url",
        listing_channel(F.col("url")).alias("channel"),
        F.when(page_no != "", page_no.try_cast("int")).alias("page_no"),
        *kept,
    )


def _good_listing_pages(pages: DataFrame) -> DataFrame:
    ok = pages.where((F.col("status") == 200) & F.col("html").isNotNull())
    return tag_listing_pages(ok, "html").where(F.col("channel").isNotNull())


def _without_dots(path) -> F.Column:
    """``path`` with its ``.`` and ``..`` parts carried out."""
    parts = F.split(path, "/")
    up = lambda done: F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
    walked = F.aggregate(
        F.slice(parts, 2, F.size(parts)), F.array(F.lit("")),
        lambda done, part: F.when(part == ".", done).when(part == "..", up(done)).otherwise(F.concat(done, F.array(part))),
    )
    return F.concat(F.array_join(walked, "/"), F.when(F.element_at(parts, -1).isin(".", ".."), "/").otherwise(""))


def resolve_link(href, page_url) -> F.Column:
    """Resolve ``href`` against the URL of its page, as browsers do: full links stay, others take the missing parts from the page."""
    site = page_site(page_url)
    scheme = F.regexp_extract(page_url, r"\A([A-Za-z][A-Za-z0-9+.-]*):", 1)
    page_path = F.regexp_extract(page_url, r"\A[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    folder = F.concat(F.when(page_path.startswith("/"), "").otherwise("/"), F.regexp_extract(page_path, r"\A(.*/)", 1))
    path, rest = (F.regexp_extract(href, r"(?s)\A([^?#]*)(.*)", i) for i in (1, 2))
    return (
        F.when(href.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(site, _without_dots(path), rest))
        .when(href.startswith("?"), F.concat(site, page_path, href))
        .when((href == "") | href.startswith("#"), F.concat(F.regexp_extract(page_url, r"\A([^#]*)", 1), href))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, path)), rest))
    )


def extract_detail_links(pages: DataFrame, link_class: str = DETAIL_LINK_CLASS) -> DataFrame:
    """One row per link of class ``link_class`` on each good listing page, made absolute.

    A link that appears twice on a page gives two rows; hosts are not filtered.
    """
    listing = _good_listing_pages(pages)
    tags = listing.select(
        "page_id", "url", "channel", F.explode(F.regexp_extract_all(F.regexp_replace("html", _NOT_MARKUP, " "), F.lit(_A_TAG), 0)).alias("tag")
    )
    links = tags.where(
        (_attribute(F.col("tag"), "class") == link_class) & _attribute(F.col("tag"), "href").isNotNull()
    )
    return links.select(
        "page_id",
        "channel",
        resolve_link(_attribute(F.col("tag"), "href"), F.col("url")).alias("link"),
    )


def _nth_number_item(html, n: int) -> F.Column:
    items = F.regexp_extract_all(html, F.lit(_LI_ELEMENT), 0)
    numbered = F.filter(
        items,
        lambda li: F.coalesce(
            _attribute(F.regexp_extract(li, r"(?is)\A(<li[^>]*>)", 1), "class") == "number", F.lit(False)
        ),
    )
    text = F.regexp_extract(F.get(numbered, n - 1), r"(?is)\A<li[^>]*>([^<]*)", 1)
    return parse_int_strict(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def expand_pagination(pages: DataFrame, last_item: int = 6) -> DataFrame:
    """From first listing pages, the URLs of listing pages 2 to N.

    N is the integer text of the ``last_item``-th ``li`` of class ``number``. The
    new URL keeps the page's scheme, host and path and carries only ``page`` and
    ``type``.
    """
    first = _good_listing_pages(pages).where(F.col("page_no") == 1)
    with_n = first.select(
        "page_id", "url", "channel", _nth_number_item(F.regexp_replace("html", _NOT_MARKUP, " "), last_item).alias("last_page")
    ).where(F.col("last_page") >= 2)
    # Blocks of numbers first: a page may claim any number of pages.
    blocks = with_n.withColumn("begin", F.explode(F.sequence(F.lit(2).cast("long"), F.col("last_page").cast("long"), F.lit(_BLOCK).cast("long"))))
    numbers = F.sequence("begin", F.least(F.col("begin") + _BLOCK - 1, F.col("last_page")))
    expanded = blocks.select("page_id", "url", "channel", F.explode(numbers).alias("page_no"))
    base = F.regexp_extract(F.col("url"), r"\A([^?#]*)", 1)
    return expanded.select(
        "page_id",
        F.col("page_no").cast("int"),
        F.format_string("%s?page=%d&type=%s", base, F.col("page_no"), F.col("channel")).alias("url"),
    )


def host_allowed(link, domains=ALLOWED_DOMAINS) -> F.Column:
    """True when the link's host is one of ``domains`` or a sub-domain of one (case-insensitive)."""
    host = F.lower(F.regexp_extract(link, r"\A[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    test = F.lit(False)
    for d in domains:
        d = d.lower()
        test = test | (host == d) | host.endswith("." + d)
    return F.coalesce(test, F.lit(False))


def filter_links(links: DataFrame, domains=ALLOWED_DOMAINS) -> DataFrame:
    """The crawl's request queue: each allowed link once, with a channel and its page count."""
    kept = links.where(host_allowed(F.col("link"), domains))
    return kept.groupBy("link").agg(
        F.min("channel").alias("channel"),
        F.count_distinct("page_id").cast("long").alias("pages"),
    )


def pending_detail_links(queue: DataFrame, pages: DataFrame) -> DataFrame:
    """Links of the queue that have no successful fetch yet (status 200 with a body)."""
    done = (
        pages.where((F.col("status") == 200) & F.col("html").isNotNull())
        .select(F.col("url").alias("link"))
        .distinct()
    )
    return queue.join(done, "link", "left_anti").select("link", "channel")


def crawl_fetch_report(pages: DataFrame) -> DataFrame:
    """Fetched pages per page kind and HTTP status, with failed and refetched pages."""
    fetches = pages.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"))
    rows = (
        tag_listing_pages(pages.withColumn("no_html", F.col("html").isNull()), "status", "no_html")
        .join(fetches, "url")
        .select(
            F.when(F.col("channel").isNotNull(), F.lit("listing")).otherwise(F.lit("detail")).alias("kind"),
            "status",
            "url",
            "no_html",
            (F.col("fetches") > 1).alias("refetched"),
        )
    )
    return rows.groupBy("kind", "status").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct("url").cast("long").alias("urls"),
        F.sum(F.col("no_html").cast("long")).alias("empty_html"),
        F.count_distinct(F.when(F.col("refetched"), F.col("url"))).cast("long").alias("refetched_urls"),
    )


def decoded(pages: DataFrame, glyphs: DataFrame) -> DataFrame:
    """``pages (page_id, url, html)`` with web-font character references and ``&nbsp;`` replaced.

    Each entity (such as ``&#xe0a1``, matched without a semicolon) becomes its
    character, longer entities first, then every ``&nbsp;`` becomes a space. The
    map has one entry per character of a web font, so it is gathered into one
    array row for every task, and pages are never shuffled.
    """
    entries = glyphs.agg(
        F.sort_array(
            F.collect_list(F.struct((-F.length("entity")).alias("order"), "entity", "replacement"))
        ).alias("entries")
    )
    html = F.aggregate(
        F.col("entries"), F.col("html"), lambda acc, e: F.replace(acc, e["entity"], e["replacement"])
    )
    return pages.join(F.broadcast(entries)).select("page_id", "url", F.replace(html, F.lit("&nbsp;"), F.lit(" ")).alias("html"))


def decode_pages(pages: DataFrame, glyphs: DataFrame) -> DataFrame:
    """The successfully fetched pages, decoded."""
    return decoded(pages.where((F.col("status") == 200) & F.col("html").isNotNull()), glyphs)
