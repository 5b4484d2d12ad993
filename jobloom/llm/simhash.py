"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.graph import components
from jobloom.llm.pigeonhole import close_links
from jobloom.llm.storage import saved
from jobloom.llm.words import SPACED, find_words, lowered_bytes, spaced_words, text_blocks
from jobloom.llm.xxh64 import xxh64

# Blocks of a fingerprint: with four differing bits, three of seven blocks agree, a key of about 27 bits.
BLOCKS = 7
SEED = 42


def majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per run ``hashes[first[i]:first[i + 1]]``, the bits set in over half of its hashes; an empty run gives 0.

    Eight counters of a byte each fit in a 64-bit sum, which holds for up to 255 hashes; longer runs are
    summed in pieces.
    """
    counts = np.diff(first)
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    pieces = (counts[full] + 254) // 255
    starts = np.cumsum(pieces) - pieces
    piece_at = np.repeat(first[:-1][full], pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(starts, pieces))
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, piece_at).astype("<u8").view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(sums, starts, axis=0, dtype=np.int64)
        for byte in range(8):
            most = 2 * totals[:, byte] > counts[full]
            out[full] |= most.astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """One fingerprint per text over its shingles, repeats included; a text of fewer words is one shingle."""
    words = spaced_words(find_words(*lowered_bytes(texts), SPACED))
    counts = words.counts
    shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    begin = np.repeat(words.first[:-1] - first[:-1], shingles) + np.arange(first[-1])
    stop = np.minimum(begin + shingle_words, np.repeat(words.first[1:], shingles)) - 1
    return majority_bits(xxh64(words.data, words.start[begin], words.end[stop], SEED), first)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` for each row of ``docs``, read as signed 64-bit integers."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            prints = simhashes(block["text"], shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's SimHash and the smallest id among the documents it is linked to.

    Documents link when their fingerprints differ in at most ``max_bits`` bits, and links chain. Returns
    ``(doc_id, fingerprint, component_id)``, one row per input row, with the fingerprint as 16 hex digits.

    Null, empty and blank texts have fingerprint 0 and link like any other. Rows without a ``doc_id`` are
    left out; rows that repeat one each get the result of their own text. An empty table gives an empty result. Other columns are not read.
    """
    prints = saved(fingerprints(docs.where("doc_id IS NOT NULL"), shingle_words), "fingerprints")
    # One document stands for all with the same fingerprint.
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    near = close_links(classes.select("fingerprint"), max_bits, BLOCKS)
    # A node is a fingerprint until components are known by their smallest fingerprint, then by smallest document.
    groups = components(near)
    member = classes.join(groups, F.col("fingerprint") == F.col("id"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")
    )
    named = saved(
        member.join(member.groupBy("group").agg(F.min("least").alias("component_id")), "group").select("fingerprint", "component_id"),
        "components",
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group of near duplicates, with all their columns.

    Rows without a ``doc_id`` stay, as nothing can be linked to them.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    gone = saved(found.where("doc_id <> component_id").select("doc_id").distinct(), "duplicates")
    return docs.join(gone, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))
