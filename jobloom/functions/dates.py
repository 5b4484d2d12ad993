"""Posting-time parsing and calendar labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd with an optional " HH:mm:ss", and nothing else around it.
_POSTING_TIME = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})(?: ([0-9]{2}):([0-9]{2}):([0-5][0-9]))?\z"


def parse_posting_time(text: Column) -> Column:
    """Posting time as ``timestamp_ntz``.

    Accepts exactly ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight); anything
    else, such as ``3天前``, ``''``, null or an impossible date, gives null. The
    value is built from its parts, so it does not depend on the session time zone.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _POSTING_TIME, i)

    def clock(i: int) -> Column:
        return F.when(part(i) == "", F.lit(0)).otherwise(part(i).try_cast("int"))

    return F.when(
        text.rlike(_POSTING_TIME),
        F.try_make_timestamp_ntz(
            part(1).try_cast("int"),
            part(2).try_cast("int"),
            part(3).try_cast("int"),
            clock(4),
            clock(5),
            clock(6).cast("decimal(16,6)"),
        ),
    )


def year_month(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp; null stays null."""
    return F.date_format(ts, "yyyy-MM")


def month_label(ts: Column) -> Column:
    """Unpadded month number followed by ``月``; the year is dropped (March gives ``3月``)."""
    return F.concat(F.month(ts).cast("string"), F.lit("月"))
