"""Benchmark passages in training documents, found by winnowed word fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.llm.bitmap import value_filter
from jobloom.llm.storage import saved
from jobloom.llm.words import ALPHANUMERIC, find_words, gram_hashes, lowered_bytes, text_blocks, word_hashes

# Words in a fingerprinted gram of a full window.
GRAM_WORDS = 5

# gram is null in the one row that stands for the text itself; around holds the hashes of the words that
# windows with this gram can reach.
SCHEMA = "id string, n_words long, gram long, window_words int, at long, around binary"


def winnowed(grams: np.ndarray, choices: int) -> np.ndarray:
    """Positions of the smallest hash, the last if tied, of every run of ``choices`` hashes."""
    n = len(grams) - choices + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best, at = grams[:n].copy(), np.arange(n)
    for i in range(1, choices):
        lower = np.flatnonzero(grams[i : i + n] <= best)
        best[lower] = grams[lower + i]
        at[lower] = lower + i
    return at[np.r_[True, at[1:] != at[:-1]]]


def _fingerprints(block: pa.RecordBatch, window: int, short: list[int], items: bool, passes) -> pa.RecordBatch:
    """Rows of ``SCHEMA`` for a block of texts.

    A text's windows of ``window`` words are covered by winnowing: one gram is kept of each, and equal
    windows keep the same. Items of fewer words are one window each, kept whole, so documents keep
    every run of those lengths (``short``) that passes the filter.
    """
    words = find_words(*lowered_bytes(block["text"]), ALPHANUMERIC)
    hashes, text_of, counts = word_hashes(words), words.text_of, words.counts
    reach = window - GRAM_WORDS
    padded = np.concatenate([np.zeros(reach, np.uint64), hashes, np.zeros(window, np.uint64)])
    owner = np.concatenate([np.full(reach, -1), text_of, np.full(window, -1)])
    rows, grams, sizes, starts, around = [np.arange(len(counts))], [], [], [], [None] * len(counts)
    for size in (window, *short):
        gram_words = GRAM_WORDS if size == window else size
        found = gram_hashes(hashes, gram_words) ^ np.uint64(size)
        at = winnowed(found, reach + 1) if size == window else np.arange(len(found))
        at = at[text_of[at] == text_of[at + gram_words - 1]]
        if items:
            at = at[(counts[text_of[at]] >= window) if size == window else (counts[text_of[at]] == size)]
        else:
            at = at[passes(found[at])]
        span = at[:, None] + np.arange(window + reach if size == window else 0)
        near = np.where(owner[span] == text_of[at][:, None], padded[span], np.uint64(0))
        rows.append(text_of[at])
        grams.append(found[at])
        sizes.append(np.full(len(at), size))
        starts.append(at - words.first[text_of[at]])
        around += [x.tobytes() for x in near]
    rows = np.concatenate(rows)
    blank = pa.nulls(len(counts), pa.int64())
    column = lambda parts: pa.concat_arrays([blank, pa.array(np.concatenate(parts).astype(np.int64))])
    return pa.RecordBatch.from_arrays(
        [
            block["id"].take(pa.array(rows)),
            pa.array(counts[rows]),
            pa.concat_arrays([blank, pa.array(np.concatenate(grams).view(np.int64))]),
            column(sizes).cast(pa.int32()),
            column(starts),
            pa.array(around, pa.binary()),
        ],
        ["id", "n_words", "gram", "window_words", "at", "around"],
    )


def _fingerprinted(texts: DataFrame, window: int, short: list[int], passes=None) -> DataFrame:
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            yield _fingerprints(block, window, short, passes is None, passes)

    return texts.mapInArrow(each, SCHEMA)


def _extended(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Extend each shared gram over the equal words on both sides; keep runs of a window or more."""
    reach = window - GRAM_WORDS
    for batch in batches:
        at, size = (batch[c].to_numpy().astype(np.int64) for c in ("at", "window_words"))
        start, stop = at.copy(), at + size
        keep = size < window
        full = np.flatnonzero(~keep)
        if len(full):
            ours, theirs = (
                np.frombuffer(b"".join(batch[c].take(pa.array(full)).to_pylist()), np.uint64).reshape(len(full), -1)
                for c in ("around", "item_around")
            )
            same = (ours == theirs) & (ours != 0)
            left = np.cumprod(same[:, :reach][:, ::-1], axis=1).sum(axis=1)
            right = np.cumprod(same[:, reach + GRAM_WORDS :], axis=1).sum(axis=1)
            start[full] = at[full] - left
            stop[full] = at[full] + GRAM_WORDS + right
            keep[full] = same[:, reach : reach + GRAM_WORDS].all(axis=1) & (left + GRAM_WORDS + right >= window)
        rows = pa.array(np.flatnonzero(keep))
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(rows), batch["item_id"].take(rows), pa.array(start[keep]), pa.array(stop[keep])],
            ["id", "item_id", "start", "stop"],
        )


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document repeats benchmark items, for windows of ``window`` words.

    Words are runs of digits, letters (A-Z lower-cased) and characters outside ASCII. An item's windows are
    its runs of ``window`` consecutive words, or all its words if it has fewer. A document's word is
    hit if it lies inside any occurrence of a window. Returns ``(doc_id, n_words, n_hit, items)`` with the
    sorted ids, as strings, of the items whose windows occur; one row per row of ``docs``.

    Null and empty texts have no words and match nothing. Rows without a ``doc_id`` and items without an
    ``item_id`` are left out. Rows that repeat a ``doc_id`` share their hits, repeated items count once, and
    other columns are not read. Empty tables give no rows or no hits.
    """
    texts = lambda df, key: df.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("id"), F.col("text").cast("string"))
    every = list(range(1, window))
    known = saved(_fingerprinted(texts(benchmark, "item_id"), window, every).where("gram IS NOT NULL"), "benchmark")
    short = sorted(r[0] for r in known.where(F.col("window_words") < window).select("window_words").distinct().collect())
    found = saved(_fingerprinted(texts(docs, "doc_id"), window, short, value_filter(known, "gram")), "fingerprints")

    items = known.select("gram", "window_words", F.col("id").alias("item_id"), F.col("around").alias("item_around")).distinct()
    runs = saved(
        found.where("gram IS NOT NULL").join(items, ["gram", "window_words"])
        .select("id", "item_id", "window_words", "at", "around", "item_around")
        .mapInArrow(lambda b: _extended(b, window), "id string, item_id string, start long, stop long")
        .distinct(),
        "runs",
    )
    before = Window.partitionBy("id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    hit = (
        runs.select("id", "start", "stop").distinct()
        .withColumn("covered", F.coalesce(F.max("stop").over(before), F.lit(0)))
        .groupBy("id").agg(F.sum(F.greatest(F.lit(0), F.col("stop") - F.greatest("start", "covered"))).alias("n_hit"))
    )
    matched = runs.groupBy("id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    return (
        found.where("gram IS NULL").select("id", "n_words").join(hit.join(matched, "id"), "id", "left")
        .select(
            F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` in which no window of a benchmark item occurs, with all their columns.

    Rows without a ``doc_id`` stay.
    """
    hit = saved(benchmark_hits(docs, benchmark, window).where("n_hit > 0").select("doc_id").distinct(), "contaminated")
    return docs.join(hit, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))
