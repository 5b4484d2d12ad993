"""Readers, writers and catalog registration for every table the jobs use."""

from jobloom.sources.cities import load_city_list, read_city_list_json
from jobloom.sources.files import read_input
from jobloom.sources.pay_history import load_pay_history, read_pay_history_json
from jobloom.sources.postings import (
    load_raw_postings,
    read_raw_postings_csv,
    register_raw_postings,
    write_postings_csv,
)

__all__ = [
    "load_city_list",
    "load_pay_history",
    "load_raw_postings",
    "read_city_list_json",
    "read_input",
    "read_pay_history_json",
    "read_raw_postings_csv",
    "register_raw_postings",
    "write_postings_csv",
]
