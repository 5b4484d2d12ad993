"""Quality rules for documents, with lines that repeat across a host's documents counted and removed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.llm.storage import saved

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# A line is boilerplate if it is in at least this many different documents of its host, however large the host is.
MIN_DOCUMENTS = 10
# A document is depleted if less than this share of its characters is left without boilerplate.
MIN_LEFT_SHARE = 0.2


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered(windows: Column) -> Column:
    """How many positions lie in windows whose hash occurs at least twice."""

    def positions(ordered: Column) -> Column:
        same = lambda i, j: F.get(ordered, i)["hash"] == F.get(ordered, j)["hash"]
        twice = lambda i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False))
        return F.array_sort(
            F.transform(F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), twice), lambda i: F.get(ordered, i)["at"])
        )

    def union(at: Column) -> Column:
        steps = F.transform(at, lambda a, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - a, F.lit(WINDOW_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    ordered = F.array_sort(F.transform(windows, lambda w, i: F.struct(w.alias("hash"), i.alias("at"))))
    return let(let(ordered, positions), union)


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of ``WINDOW_WORDS`` words that occur at least twice, first occurrences included."""
    windows = let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(h) - WINDOW_WORDS, F.lit(0))),
            lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW_WORDS))),
        ),
    )
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_covered(w)))


def base_measures(text: Column) -> Column:
    """A struct of the measures of one text alone; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(
        F.array_remove(F.split(text, SPACES), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def line_key(line: Column) -> Column:
    """The hash of a line without outer spaces and case; null for a blank line."""
    return let(F.lower(F.trim(line)), lambda x: F.when(x != "", F.xxhash64(x)))


def host_key(source: Column) -> Column:
    """A hash of the host; documents without a source have one in common."""
    return F.xxhash64(source.cast("string"), source.isNull())


def _lines(docs: DataFrame) -> DataFrame:
    """``(host, content, at, line, chars)`` for every line of every text that isn't blank."""
    text = F.col("text").cast("string")
    lines = F.transform(F.split(text, "\n"), lambda line: F.struct(line_key(line).alias("line"), F.length(line).alias("chars")))
    rows = docs.where("text IS NOT NULL").select(host_key(F.col("source")).alias("host"), F.xxhash64(text).alias("content"), F.posexplode(lines).alias("at", "part"))
    return rows.select("host", "content", "at", "part.*").where("line IS NOT NULL")


def _common_lines(lines: DataFrame) -> DataFrame:
    counts = lines.groupBy("host", "line").agg(F.count_distinct("content").alias("n"))
    return saved(counts.where(F.col("n") >= MIN_DOCUMENTS).drop("n"), "common_lines")


def verdicts(docs: DataFrame) -> DataFrame:
    """``(doc_id, measures, base_failed, kept)`` per row of ``docs``, as ``judged`` has them.

    Only hashes and lengths of lines are compared, so texts stay where they are read.
    """
    lines = _lines(docs)
    removed = lines.join(_common_lines(lines), ["host", "line"]).select("host", "content", "at", "chars").distinct()
    removed = removed.groupBy("host", "content").agg(F.sum(F.col("chars") + 1).alias("removed"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    measured = docs.select(
        "doc_id", host_key(F.col("source")).alias("host"), F.xxhash64(text).alias("content"), F.length(text).alias("chars"), base_measures(text).alias("measures")
    )
    found = measured.join(removed, ["host", "content"], "left")
    left = F.greatest(F.col("chars") - F.coalesce("removed", F.lit(0)), F.lit(0))
    return found.select("doc_id", "measures", *_decided(F.col("measures"), F.col("chars"), left))


def _decided(measures: Column, chars: Column, left: Column) -> tuple[Column, Column]:
    """``base_failed`` and ``kept`` of a text with ``chars`` characters, ``left`` of them without boilerplate."""
    failed = (measures["n_words"] < MIN_WORDS) | (100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"])
    return failed.alias("base_failed"), (~failed & (left >= MIN_LEFT_SHARE * chars)).alias("kept")


def boilerplate(docs: DataFrame) -> DataFrame:
    """``(host, content, lines)``: per host and text, the keys of its lines that many documents of the host share.

    Documents with the same text count once, so a page that was copied many times doesn't turn its own
    lines into boilerplate. Texts without such lines are left out.
    """
    lines = _lines(docs).select("host", "content", "line")
    return saved(lines.join(_common_lines(lines), ["host", "line"]).groupBy("host", "content").agg(F.collect_set("line").alias("lines")), "boilerplate")


def judged(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its ``measures``, ``text`` without boilerplate, and verdicts.

    ``base_failed`` is true for texts of under ``MIN_WORDS`` words and for those with more than
    ``MAX_REPEATED_PERCENT`` percent of their words in repeated runs. ``kept`` is false for these and for
    documents that are depleted once their host's boilerplate lines are removed.

    A null text counts as empty and fails. Documents without a source form one host. Repeated rows are judged
    alike, each by itself. An empty table gives an empty result, and other columns, whatever their names, only
    pass through.
    """
    rows = docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"))
    text = F.coalesce(F.col("doc.text").cast("string"), F.lit(""))
    keyed = rows.withColumns({"host": host_key(F.col("doc.source")), "content": F.xxhash64(text)})
    left = F.array_join(
        F.filter(F.split(text, "\n"), lambda line: ~F.coalesce(F.array_contains(F.col("lines"), line_key(line)), F.lit(False))), "\n"
    )
    found = keyed.join(boilerplate(docs), ["host", "content"], "left").select(
        "doc", base_measures(text).alias("measures"), F.when(F.col("lines").isNull(), text).otherwise(left).alias("text")
    )
    return found.select("doc", "measures", "text", *_decided(F.col("measures"), F.length(text), F.length("text")))


def passing_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, their texts without boilerplate lines and ``n_chars`` to match."""
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return judged(docs).where("kept").select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
