"""Pay rules: free-text pay to a monthly band, and the forecaster's band format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text of a pay value that cannot be read.
NEGOTIABLE = "薪资面议"

# Working days in a month, used to turn daily pay into monthly pay.
WORKDAYS_PER_MONTH = 22

# First occurrence of: integer with optional lower-case k, optional "-" and a
# second such integer, "/", then 天 (day) or 月 (month).
_PAY = r"([0-9]+k?)(-[0-9]+k?)?/([天月])"

# A yearly band in the pay history, such as 8k-12k (thousands a month).
_BAND = r"([0-9]+)k-([0-9]+)k"


def _bound(text: Column) -> Column:
    """A bound as a 32-bit float; a trailing ``k`` multiplies it by 1000."""
    has_k = text.endswith("k")
    number = F.regexp_extract(text, r"([0-9]+)", 1).try_cast("float")
    return F.when(has_k, number * F.lit(1000).cast("float")).otherwise(number)


def normalize_salary(text: Column, workdays: int = WORKDAYS_PER_MONTH) -> Column:
    """Rewrite free-text pay as ``<low>K-<high>K/月`` in thousands a month.

    Rules: the first match of ``_PAY`` anywhere in the text is used; no match
    (including null, upper-case ``K`` and ``100元/天``) gives ``薪资面议``. A missing
    upper bound equals the lower one. ``k`` multiplies only its own bound. Daily
    pay is multiplied by ``workdays``. Bounds are never reordered. Arithmetic is
    in 32-bit floats and each bound prints with one decimal, rounded half up from
    the float's value, so 1,650 a month prints as ``1.6K`` and 2,750 as ``2.8K``.
    """
    low_text = F.regexp_extract(text, _PAY, 1)
    high_part = F.regexp_extract(text, _PAY, 2)
    period = F.regexp_extract(text, _PAY, 3)
    high_text = F.when(high_part == "", low_text).otherwise(F.substring(high_part, 2, 1 << 20))
    factor = F.when(period == "天", F.lit(workdays).cast("float")).otherwise(F.lit(1).cast("float"))
    low = _bound(low_text) * factor
    high = _bound(high_text) * factor
    # Spark divides in double; rounding the double quotient to float gives the
    # same value as a float division, since x / 1000 is never near a float midpoint.
    band = F.format_string(
        "%.1fK-%.1fK/月",
        (low / 1000).cast("float"),
        (high / 1000).cast("float"),
    )
    return F.when(F.coalesce(text.rlike(_PAY), F.lit(False)), band).otherwise(F.lit(NEGOTIABLE))


def parse_salary_band(text: Column) -> Column:
    """Struct ``(low, high, mid, half_range)`` of doubles from a band like ``8k-13k``.

    The first ``<digits>k-<digits>k`` anywhere in the text is used; ``mid`` is the
    band's midpoint and ``half_range = mid - low``. No match (``面议``, upper-case
    ``K``, ``''``, null) gives nulls in all four fields.
    """
    matched = F.coalesce(text.rlike(_BAND), F.lit(False))
    low = F.when(matched, F.regexp_extract(text, _BAND, 1).try_cast("double"))
    high = F.when(matched, F.regexp_extract(text, _BAND, 2).try_cast("double"))
    mid = (low + high) / 2
    return F.struct(
        low.alias("low"),
        high.alias("high"),
        mid.alias("mid"),
        (mid - low).alias("half_range"),
    )


def format_salary_band(mid: Column, half_range: Column) -> Column:
    """Write ``<mid - half_range>k-<mid + half_range>k``, each bound rounded half up.

    Rounding is ``floor(x + 0.5)``, so (1.0, 3.5) gives ``-2k-5k``.
    """
    low = F.floor(mid - half_range + 0.5).cast("long")
    high = F.floor(mid + half_range + 0.5).cast("long")
    return F.concat(low.cast("string"), F.lit("k-"), high.cast("string"), F.lit("k"))
