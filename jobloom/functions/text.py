"""Text cleaning applied to the raw matches of an extracted page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace at either end of a string.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_text(text: Column) -> Column:
    """Strip Unicode whitespace at both ends, then delete every LF, CR and tab.

    Inner spaces stay; ``' a b\\n\\tc '`` becomes ``'a bc'``.
    """
    return F.regexp_replace(F.regexp_replace(text, _EDGE_SPACE, ""), "[\n\r\t]", "")


def first_or_null(matches: Column) -> Column:
    """First element of a match list; an empty or null list gives null."""
    return F.get(matches, 0)


def clean_tags(tags: Column) -> Column:
    """Strip every tag, keeping order, blanks and repeats; an empty list gives null."""
    return F.when(F.size(tags) > 0, F.transform(tags, strip_text))


def strip_label(text: Column) -> Column:
    """The piece after the first full-width colon (``截止：2021-03-01`` gives the date).

    Text without the colon gives null.
    """
    return F.get(F.split(text, "："), 1)
