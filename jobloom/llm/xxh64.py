"""XXH64 of many slices of one byte array at once."""

from __future__ import annotations

import numpy as np

P1, P2, P3, P4, P5 = (
    np.uint64(p)
    for p in (
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    )
)


def rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def one_round(acc, lane):
    return rotated(acc + lane * P2, 31) * P1


def xxh64(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """The XXH64 of ``data[start[i]:end[i]]`` for each i, as unsigned 64-bit integers.

    Each step of the algorithm runs over all slices that still have enough bytes for it.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    word_at = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,)).copy()
    with np.errstate(over="ignore"):
        seed = np.uint64(seed)
        size = (end - start).astype(np.uint64)
        at = start.copy()
        acc = np.full(len(start), seed + P5, np.uint64)
        long = np.flatnonzero(size >= 32)
        if len(long):
            lanes = [np.full(len(long), seed + x, np.uint64) for x in (P1 + P2, P2, np.uint64(0), np.uint64(0) - P1)]
            stripes = (size[long] // np.uint64(32)).astype(np.int64)
            rows = np.arange(len(long))
            step = 0
            while len(rows):
                for k in range(4):
                    lanes[k][rows] = one_round(lanes[k][rows], word_at[at[long[rows]] + 8 * k])
                at[long[rows]] += 32
                step += 1
                rows = rows[stripes[rows] > step]
            joined = sum(rotated(x, r) for x, r in zip(lanes, (1, 7, 12, 18)))
            for x in lanes:
                joined = (joined ^ one_round(np.uint64(0), x)) * P1 + P4
            acc[long] = joined
        acc += size
        for _ in range(3):
            if len(rows := np.flatnonzero(end - at >= 8)):
                acc[rows] = rotated(acc[rows] ^ one_round(np.uint64(0), word_at[at[rows]]), 27) * P1 + P4
                at[rows] += 8
        if len(rows := np.flatnonzero(end - at >= 4)):
            acc[rows] = rotated(acc[rows] ^ (word_at[at[rows]] & np.uint64(0xFFFFFFFF)) * P1, 23) * P2 + P3
            at[rows] += 4
        for _ in range(3):
            if len(rows := np.flatnonzero(end > at)):
                acc[rows] = rotated(acc[rows] ^ data[at[rows]].astype(np.uint64) * P5, 11) * P1
                at[rows] += 1
        acc = (acc ^ (acc >> np.uint64(33))) * P2
        acc = (acc ^ (acc >> np.uint64(29))) * P3
        return acc ^ (acc >> np.uint64(32))
