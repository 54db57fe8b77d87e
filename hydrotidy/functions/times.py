"""Timestamp parsing and rendering that does not depend on the session time zone.

Feeds write times day first in several layouts.  Each value is matched on its
own against an ordered list of layouts; the first whose shape fits the whole
text and whose fields name a real calendar date and time wins.  Fields are
pulled out with a regular expression and cast in ISO order, so the result is a
wall-clock ``timestamp_ntz`` and invalid dates such as 31 February become null
instead of failing the job.
"""

from __future__ import annotations

import itertools
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrotidy.functions.text import WHITE_SPACE


# Accepted text layouts, written as datetime patterns.  Only the digit fields
# dd, MM, yyyy, HH, mm and ss occur; each must be written with exactly that
# many digits.
DAY_FIRST_LAYOUTS = (
    "dd-MM-yyyy HH:mm:ss",
    "dd-MM-yyyy HH:mm",
    "dd/MM/yyyy HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    "dd-MM-yyyy",
    "dd/MM/yyyy",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd",
)

# Month-first readings of the same shapes, tried first when day_first=False.
MONTH_FIRST_LAYOUTS = (
    "MM-dd-yyyy HH:mm:ss",
    "MM-dd-yyyy HH:mm",
    "MM/dd/yyyy HH:mm:ss",
    "MM/dd/yyyy HH:mm",
    "MM-dd-yyyy",
    "MM/dd/yyyy",
)

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

_DATE_FIELDS = ("yyyy", "MM", "dd")


def _digits(layout: str) -> str:
    """Regular expression of a piece of a layout, which holds only digit fields and separators."""
    return re.sub("[yMdHms]", "[0-9]", layout)


def _year_first(c: Column, layouts: list[str]) -> Column:
    """Text in one of ``layouts`` as ``yyyy-MM-dd``, followed by its time if it has one; any other text becomes ``--``.

    One regular expression takes the text apart and trims it.  ``layouts`` differ in shape, so at most one fits.
    """
    times: dict[str, list[str]] = {}
    for layout in layouts:
        date, space, time = layout.partition(" ")
        times.setdefault(date, []).append(_digits(space + time))
    groups: dict[str, str] = dict.fromkeys((*_DATE_FIELDS, "time"), "")
    numbers = itertools.count(1)
    fits = []
    for date, ends in times.items():
        for field in (*sorted(_DATE_FIELDS, key=date.index), "time"):
            groups[field] += f"${next(numbers)}"
        fits.append(re.sub("(y+|M+|d+)", lambda field: f"({_digits(field[0])})", date) + f"({'|'.join(ends)})")
    blanks = f"[{WHITE_SPACE}]*+"
    pattern = rf"^{blanks}(?:{'|'.join(fits)}){blanks}\z|^[\s\S]*\z"
    return F.regexp_replace(c, pattern, "-".join(groups[field] for field in _DATE_FIELDS) + groups["time"])


def parse_timestamp(c: Column, layouts: tuple[str, ...] = DAY_FIRST_LAYOUTS) -> Column:
    """First layout that fits the trimmed text and names a real instant; else null.

    Fields are put in order by ``_year_first``, and a ``try_cast`` to
    ``timestamp_ntz`` rejects impossible dates such as 31 February.  No time
    zone is involved.  Layouts that share a shape are tried in order.

    The text is named once in the whole expression.  Spark repeats the
    expression in filters, and there it works out each mention anew; many
    mentions also make code that is longer than what the JVM compiles.
    """
    tries: list[dict[str, str]] = []
    for layout in layouts:
        shape = _digits(layout)
        free = next((t for t in tries if shape not in t), None)
        if free is None:
            tries.append(free := {})
        free[shape] = layout
    return F.coalesce(*(_year_first(c, list(t.values())).try_cast("timestamp_ntz") for t in tries))


def parse_day_first(c: Column) -> Column:
    """Parse a day-first feed time (see ``DAY_FIRST_LAYOUTS``) to timestamp_ntz."""
    return parse_timestamp(c, DAY_FIRST_LAYOUTS)


def format_timestamp(c: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss``; null stays null."""
    return F.date_format(c, TIMESTAMP_TEXT)


def normalize_date_text(c: Column, day_first: bool = True) -> Column:
    """Rewrite a date cell as fixed text when it parses; otherwise keep it as is.

    Plain numbers never match a date layout, so numeric columns whose names
    happen to contain 'date' or 'dt' pass through untouched.  With
    ``day_first=False`` a month-first reading is tried first and the
    day-first one only when the month-first date is impossible.
    """
    parsed = parse_day_first(c)
    if not day_first:
        parsed = F.coalesce(parse_timestamp(c, MONTH_FIRST_LAYOUTS), parsed)
    return F.coalesce(format_timestamp(parsed), c)
