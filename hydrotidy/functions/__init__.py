"""Column-level functions: each takes and returns a ``Column``."""

from hydrotidy.functions.numbers import clip, fill_constant, is_number_text, round_half_even, to_number
from hydrotidy.functions.text import (
    clean_district,
    clean_header_name,
    clean_state,
    clean_station,
    collapse_line_breaks,
    is_missing_cell,
    sanitize_text,
    strip_ws,
    title_case,
)
from hydrotidy.functions.times import format_timestamp, normalize_date_text, parse_day_first, parse_timestamp

__all__ = [
    "clean_district",
    "clean_header_name",
    "clean_state",
    "clean_station",
    "clip",
    "collapse_line_breaks",
    "fill_constant",
    "format_timestamp",
    "is_missing_cell",
    "is_number_text",
    "normalize_date_text",
    "parse_day_first",
    "parse_timestamp",
    "round_half_even",
    "sanitize_text",
    "strip_ws",
    "title_case",
    "to_number",
]
