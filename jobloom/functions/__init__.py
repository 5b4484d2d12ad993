"""Column-to-Column rules, all built from native Spark expressions."""

from jobloom.functions.dates import month_label, parse_posting_time, year_month
from jobloom.functions.ids import surrogate_id
from jobloom.functions.numbers import parse_int_strict, share
from jobloom.functions.pay import format_salary_band, normalize_salary, parse_salary_band
from jobloom.functions.places import place_piece, place_rule_fallback
from jobloom.functions.text import clean_tags, first_or_null, strip_label, strip_text

__all__ = [
    "clean_tags",
    "first_or_null",
    "format_salary_band",
    "month_label",
    "normalize_salary",
    "parse_int_strict",
    "parse_posting_time",
    "parse_salary_band",
    "place_piece",
    "place_rule_fallback",
    "share",
    "strip_label",
    "strip_text",
    "surrogate_id",
    "year_month",
]
