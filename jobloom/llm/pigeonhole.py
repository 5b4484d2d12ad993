"""Links between 64-bit fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobloom.llm.storage import saved

# Fingerprints that share a key are compared with each other in one go up to this number; more are dealt out in parts.
GROUP_ROWS = 1000
# Frequent keys are found in a sample of one row in this many. It only decides how work is split; all rows take part.
SAMPLE = 16


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Masks such that two fingerprints with at most ``max_bits`` differing bits agree under at least one.

    The 64 bits are cut into ``blocks`` blocks. The differing bits touch at most ``max_bits`` of them, so
    the others agree, and each mask keeps one choice of that many blocks.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    signed = [sum(chosen) for chosen in combinations(parts, blocks - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in signed]


def _stars(prints: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all close pairs within groups would, one per fingerprint at most."""
    near = []
    bits = prints.view(np.uint64)
    rows = np.arange(len(group))
    for step in range(1, len(group)):
        rows = rows[: np.searchsorted(rows, len(group) - step)]
        rows = rows[group[rows] == group[rows + step]]
        if not len(rows):
            break
        near.append((rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= max_bits], step))
    left = np.concatenate([r for r, _ in near] or [rows[:0]])
    right = np.concatenate([r + step for r, step in near] or [rows[:0]])
    label = np.arange(len(group))
    while True:
        lowest = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, lowest)
        np.minimum.at(new, right, lowest)
        new = new[new]
        if (new == label).all():
            break
        label = new
    tied = np.flatnonzero(label != np.arange(len(group)))
    return prints[tied], prints[label[tied]]


def _linked(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Batches come sorted by key; the last group of a batch is carried over to the next."""
    kept = np.zeros((2, 0), np.int64)

    def links(rows: np.ndarray) -> pa.RecordBatch:
        a, b = _stars(rows[1], np.cumsum(np.r_[False, rows[0, 1:] != rows[0, :-1]]), max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    for batch in batches:
        new = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(2)])
        rows = np.concatenate([kept, new], axis=1)
        cut = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
        kept = rows[:, cut:]
        if cut:
            yield links(rows[:, :cut])
    if kept.shape[1]:
        yield links(kept)


def dealt(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Replace ``key`` so that rows that shared it still meet in pairs, but at most about ``2 * GROUP_ROWS`` share the new one.

    Keys with over ``GROUP_ROWS`` rows are split into parts by a hash of ``member``, and every pair of parts gets a
    key, so no task has to hold all rows of a frequent key.
    """
    sampled = rows.where(F.pmod(F.xxhash64(member, F.lit("sample")), F.lit(SAMPLE)) == 0).groupBy(key).count()
    parts = F.ceil(F.col("count") * SAMPLE / GROUP_ROWS)
    crowded = saved(sampled.where(F.col("count") > GROUP_ROWS / SAMPLE).select(key, parts.alias("parts")), "crowded")
    part = F.pmod(F.xxhash64(member), F.col("parts"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.xxhash64(key, F.least(part, other), F.greatest(part, other))
    )
    keys = F.when(F.col("parts").isNull(), F.array(F.col(key))).otherwise(pairs)
    return rows.join(crowded, key, "left").withColumn(key, F.explode(keys)).drop("parts")


def close_links(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """``(a, b)`` links between the distinct values of ``prints (fingerprint)``, enough to connect every close pair.

    Fingerprints meet under each mask of ``block_masks``; a true distance check follows. A group of close
    fingerprints yields as many links as members, not all of its pairs.
    """
    masks = F.array(*(F.lit(m) for m in block_masks(blocks, max_bits)))
    keyed = prints.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("bits"))).alias("key"), "fingerprint"
    )
    return (
        dealt(keyed, "key", "fingerprint").select("key", "fingerprint").repartition("key").sortWithinPartitions("key")
        .mapInArrow(lambda batches: _linked(batches, max_bits), "a long, b long")
        .distinct()
    )
