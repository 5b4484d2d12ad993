"""Choose documents that look like a target corpus, by importance weights over hashed words and word pairs."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.storage import saved
from jobloom.llm.words import text_blocks
from jobloom.operators.ranking import number_rows

BUCKETS = 10_000
# What separates words of lower-cased text: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all words, those of the pairs each word forms with the next, and where each text's words begin.

    The last word of a text forms no pair and has bucket -1 there.
    """
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    words, text_of = pc.list_flatten(parts), pc.list_parent_indices(parts)
    full = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(full).dictionary_encode()
    text_of = text_of.filter(full).to_numpy()
    known = [w.encode() for w in coded.dictionary.to_pylist()]
    index = coded.indices.to_numpy().astype(np.int64)

    begun = [zlib.crc32(b" ", zlib.crc32(w)) for w in known]
    same = text_of[1:] == text_of[:-1]
    pairs = pa.array(index[:-1][same] * len(known) + index[1:][same]).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(known), 1))
    pair_crc = np.fromiter((zlib.crc32(known[b], begun[a]) for a, b in zip(first.tolist(), second.tolist())), np.int64, len(first))
    word_crc = np.fromiter(map(zlib.crc32, known), np.int64, len(known))

    paired = np.full(len(index), -1)
    paired[:-1][same] = (pair_crc % BUCKETS)[pairs.indices.to_numpy()]
    return (word_crc % BUCKETS)[index], paired, np.searchsorted(text_of, np.arange(len(texts) + 1))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of ``texts (text)`` fall into each bucket. Each task sends one row for each bucket at most."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for block in text_blocks(batches):
            words, pairs, _ = word_buckets(block["text"])
            counts += np.bincount(np.concatenate([words, pairs]) + 1, minlength=BUCKETS + 1)
        buckets = np.flatnonzero(counts[1:])
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(counts[1:][buckets])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("string")).mapInArrow(each, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.collect():
        totals[bucket] = n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier a feature is in the target than in the source, rounded down."""
    s_all, t_all = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(source.tolist(), target.tolist())])


def weighted_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)``: the mean gain of each document's words and word pairs, rounded down."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.append(gains, 0)
        for block in text_blocks(batches):
            words, pairs, first = word_buckets(block["text"])
            n_words = np.diff(first)
            sums = np.concatenate([[0], np.cumsum(gain.take(words) + gain.take(pairs))])
            n_features = np.maximum(2 * n_words - 1, 0)
            weight = np.diff(sums[first]) // np.maximum(n_features, 1)
            yield pa.RecordBatch.from_arrays(
                [block["doc_id"], *map(pa.array, (n_words, n_features, weight))], ["doc_id", "n_words", "n_features", "weight"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(each, "doc_id long, n_words long, n_features long, weight long")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, likelier the more they look like ``target``.

    Features are a text's words (digits, letters with A-Z lower-cased, characters outside ASCII) and pairs
    of neighbouring words, hashed to ``BUCKETS`` buckets. A document's score is its weight plus Gumbel noise that
    depends on ``seed`` and its id alone; the highest scores are a draw without replacement by weight. Returns
    ``(doc_id, n_words, n_features, weight, score, rank)``, one row per row of ``docs``; rank is null if not drawn.

    Null, empty and wordless texts weigh 0 and can't be drawn, nor can rows without a ``doc_id``, whose score is null. Equal
    scores go to the smaller id, rows that repeat one are drawn on their own. Other columns are not read.
    An empty target makes all features equally rare in it; an empty table gives no rows.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    scored = saved(
        weighted_documents(docs, target).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "weighted"
    )
    able = F.coalesce((F.col("n_words") >= min_words) & F.col("doc_id").isNotNull(), F.lit(False))
    drawn = scored.where(able).count() * percent // 100
    ranked = number_rows(scored.where(able), [F.col("score").desc(), F.col("doc_id"), F.col("weight"), F.col("n_words")], "rank", start=1)
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    )
