"""The language of web pages: text, markup, address and host evidence combined by Bayes' rule."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.storage import saved
from jobloom.llm.words import lowered_bytes, text_blocks

# Character trigrams are counted in this many buckets.
BUCKETS = 1 << 14
# Trigrams of a text depend on each other, so a text counts as at most this many independent ones.
MOST_EVIDENCE = 60
# Pages that a host's or a site's prior is worth before the host's own pages are counted.
PRIOR_PAGES = 5.0


def trigram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each three bytes of the lower-cased texts, and the text that each belongs to."""
    data, texts_at = lowered_bytes(texts)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    wide = np.where((data >= 97) | (data == 32), data, 32).astype(np.uint32)
    grams = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)
    text_of = np.repeat(np.arange(len(texts)), np.diff(texts_at))
    inside = np.flatnonzero(text_of[:-2] == text_of[2:])
    return (grams[inside] >> np.uint32(18)).astype(np.int64), text_of[inside]


def trigram_model(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled (text, lang)`` in order, and per language the log probability of each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in text_blocks(batches):
            buckets, text_of = trigram_buckets(block["text"])
            langs = np.array(block["lang"].to_pylist(), object)
            for lang in set(langs):
                totals[lang] = totals.get(lang, 0) + np.bincount(buckets[langs[text_of] == lang], minlength=BUCKETS)
        for lang, n in totals.items():
            seen = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(n[seen])], ["lang", "bucket", "n"])

    rows = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", F.lower("lang").alias("lang"))
        .mapInArrow(counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    )
    langs = sorted(rows["lang"].unique())
    counts = np.full((len(langs), BUCKETS), 0.5)
    counts[rows["lang"].map(langs.index).to_numpy(int), rows["bucket"].to_numpy(int)] += rows["n"].to_numpy(float)
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def page_text(html: Column) -> Column:
    """The visible text of a page, roughly: no comments, scripts, styles, tags or character references."""
    bare = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;?", " ")
    return F.coalesce(bare, F.lit(""))


def page_languages(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """The most probable language of each of ``pages (page_id, url, html)``, out of those in ``labelled (text, lang)``.

    Evidence is taken to be independent given the language. Besides the text's likelihood it is the language
    that the markup declares and the last part of the host name, with likelihoods counted over all pages, and
    a prior from the other pages of the same host. That prior is smoothed by the site's (the last two parts of
    the host name), and the site's by that of all pages. Pages are counted by their text's probabilities.

    Labels that differ only in case are one language, given in lower case. Returns ``(page_id, language, probability, text_language, declared)``, one row per row of ``pages``. A missing url,
    html or declaration is a value like others. Without labelled texts there are no languages, and all are null.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    declared = F.coalesce(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit(""))
    known = pages.select(
        "page_id", host.alias("host"), F.substring_index(host, ".", -2).alias("site"), F.substring_index(host, ".", -1).alias("suffix"),
        declared.alias("declared"), page_text(F.col("html").cast("string")).alias("text"),
    )
    langs, log_p = trigram_model(labelled)
    if not langs:
        return known.select("page_id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_language"), "declared")
    shared = pages.sparkSession.sparkContext.broadcast(log_p)

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            buckets, text_of = trigram_buckets(block["text"])
            n = np.bincount(text_of, minlength=len(block))
            scale = np.minimum(n, MOST_EVIDENCE) / np.maximum(n, 1)
            sums = [np.bincount(text_of, row[buckets], len(block)) * scale for row in shared.value]
            block = block.drop_columns(["text"])
            for lang, column in zip(langs, sums):
                block = block.append_column(f"log_{lang}", pa.array(column))
            yield block

    kind = pages.schema["page_id"].dataType.simpleString()
    schema = f"page_id {kind}, host string, site string, suffix string, declared string, " + ", ".join(f"`log_{x}` double" for x in langs)
    scored = known.mapInArrow(likelihoods, schema)
    best = F.greatest(*(F.col(f"log_{x}") for x in langs)) if len(langs) > 1 else F.col(f"log_{langs[0]}")
    powers = [F.exp(F.col(f"log_{x}") - best) for x in langs]
    scored = saved(scored.select("*", *((p / sum(powers)).alias(f"p_{x}") for p, x in zip(powers, langs))), "page_evidence")

    def counted(column: str) -> DataFrame:
        sums = (F.sum(f"p_{x}").alias(f"{column}_{x}") for x in langs)
        return scored.groupBy(column).agg(F.count("*").alias(f"{column}_pages"), *sums)

    totals = scored.agg(F.count("*"), *(F.sum(f"p_{x}") for x in langs)).first()
    n_pages, shares = totals[0] or 1, {x: (t or 0) + 1e-3 for x, t in zip(langs, totals[1:])}
    joined = scored
    for column in ("host", "site", "suffix", "declared"):
        joined = joined.join(counted(column), column)

    def log_posterior(x: str) -> Column:
        others = lambda level: F.greatest(F.col(f"{level}_{x}") - F.col(f"p_{x}"), F.lit(0.0))
        site = (others("site") + PRIOR_PAGES * shares[x] / n_pages) / (F.col("site_pages") - 1 + PRIOR_PAGES)
        prior = (others("host") + PRIOR_PAGES * site) / (F.col("host_pages") - 1 + PRIOR_PAGES)
        # The chance of this suffix or declaration among pages of language x, one page of each kind added.
        given = lambda level: F.log((others(level) + F.col(f"{level}_pages") / n_pages) / (shares[x] + 1))
        return F.col(f"log_{x}") + F.log(prior) + given("suffix") + given("declared")

    options = F.array(*(F.struct(log_posterior(x).alias("log"), F.lit(x).alias("lang")) for x in langs))
    text_best = F.array_max(F.array(*(F.struct(F.col(f"log_{x}").alias("log"), F.lit(x).alias("lang")) for x in langs)))["lang"]
    result = joined.select("page_id", "declared", text_best.alias("text_language"), options.alias("options"), F.array_max(options).alias("best"))
    total = F.aggregate("options", F.lit(0.0), lambda t, o: t + F.exp(o["log"] - F.col("best.log")))
    return result.select("page_id", F.col("best.lang").alias("language"), (1 / total).alias("probability"), "text_language", "declared")
