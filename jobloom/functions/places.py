"""Place rules: free-text place to ``province/city``.

The rewrite has five steps:

1. split on the full-width comma ``，`` and ``/`` and take the last non-empty
   piece, or ``''`` if there is none;
2. delete every ``市`` (city suffix) in that piece, trimming nothing;
3. unless the rest is one or more characters all in U+4E00..U+9FA5, the place
   is ``全国/全区`` (nationwide);
4. a known city gives ``<province>/<city>``;
5. anything else is taken for a province and gives ``<piece>/全区``.

Steps 1-3 and 5 are column expressions here; step 4 is a join with the city
lookup, done in ``jobloom.operators.normalize``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NATIONWIDE = "全国/全区"
WHOLE_REGION = "全区"

# CJK unified ideographs U+4E00..U+9FA5, written as Java regex escapes.
_CHINESE_ONLY = r"\A[\u4e00-\u9fa5]+\z"


def place_piece(text: Column) -> Column:
    """Steps 1 and 2: the last non-empty piece, with every ``市`` deleted."""
    pieces = F.filter(F.split(F.coalesce(text, F.lit("")), "[，/]"), lambda p: p != "")
    last = F.when(F.size(pieces) > 0, F.element_at(pieces, -1)).otherwise(F.lit(""))
    return F.replace(last, F.lit("市"), F.lit(""))


def is_chinese_name(piece: Column) -> Column:
    """Step 3's test: one or more characters, all in U+4E00..U+9FA5."""
    return piece.rlike(_CHINESE_ONLY)


def place_rule_fallback(piece: Column, province: Column) -> Column:
    """Steps 3 to 5, given the piece and the province found for it (or null)."""
    return (
        F.when(~is_chinese_name(piece), F.lit(NATIONWIDE))
        .when(province.isNotNull(), F.concat(province, F.lit("/"), piece))
        .otherwise(F.concat(piece, F.lit("/" + WHOLE_REGION)))
    )
