"""Numeric helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_int_strict(text: Column) -> Column:
    """Integer of text that is an optional sign and ASCII digits only, else null.

    Spark's own cast trims spaces; this does not, so ``' 7'`` gives null. Values
    outside 32 bits also give null.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def share(count: Column, total: Column, places: int = 3) -> Column:
    """``count / total`` rounded half up to ``places`` decimals, as an exact fraction.

    The rounding is done on integers (``floor((2 * scale * count + total) / (2 * total))``),
    so it does not depend on how the quotient is stored as a binary double.
    A zero total gives null.
    """
    scale = 10**places
    numerator = count.cast("long") * (2 * scale) + total.cast("long")
    denominator = total.cast("long") * 2
    rounded = F.when(total > 0, F.floor(numerator / denominator))
    return rounded.cast("double") / F.lit(float(scale))
