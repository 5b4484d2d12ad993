"""Size checks that guard broadcasts and driver-side lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that joins ship to every task instead of shuffling.
BROADCAST_MAX_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; scans at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join when its row count is proven small.

    Larger tables are returned unmarked, and the join falls back to a shuffle
    join that adaptive execution may still turn into a broadcast at run time.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df
