"""Stable surrogate ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_id(kind: str, *keys: Column) -> Column:
    """A 32-character lower-case hex id derived from a table kind and its natural key.

    ``md5`` of the JSON array ``[kind, key1, key2, ...]`` (keys as strings, nulls as
    JSON null). The same key gives the same id on every run and under any
    partitioning, so foreign keys computed in separate jobs always agree, and rows
    can be deduplicated by id without shuffling their long text columns.
    """
    parts = [F.lit(kind)] + [k.cast("string") for k in keys]
    return F.md5(F.to_json(F.array(*parts)))
