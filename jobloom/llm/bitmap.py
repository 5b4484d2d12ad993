"""A filter of fixed size for 64-bit values, small enough to send to every task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24


def value_filter(values: DataFrame, column: str) -> Callable[[np.ndarray], np.ndarray]:
    """A test that all values of ``column`` pass and, while they are few, hardly any others do.

    The bitmap takes ``SLOTS`` bits however many values there are, so it only saves work: what passes still
    has to be joined.
    """
    slot = F.col(column).bitwiseAND(F.lit(SLOTS - 1))
    rows = (
        values.where(F.col(column).isNotNull())
        .groupBy(F.shiftright(slot, 5).alias("place"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(`{column}` & 31 AS int))")).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(SLOTS // 32, np.uint32)
    bitmap[rows["place"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
    shared = values.sparkSession.sparkContext.broadcast(bitmap)

    def passes(found: np.ndarray) -> np.ndarray:
        slots = found.view(np.uint64) & np.uint64(SLOTS - 1)
        return (shared.value[slots >> np.uint64(5)] >> (slots & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0

    return passes
