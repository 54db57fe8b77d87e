"""Text cleaning expressions for raw feed cells.

Everything here returns a Column built from JVM-side string functions, so it
stays inside whole-stage code generation.  "Whitespace" always means the
Unicode White_Space property, which covers tabs and no-break spaces that the
SQL ``trim`` leaves behind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, in code point order: tab, LF, VT, FF, CR,
# space, NEL, no-break space, ogham space, the spaces U+2000 to U+200A, line
# and paragraph separators, narrow no-break space, math space, ideographic space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_LINE_BREAKS = r"[\r\n]+"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    ``btrim`` with the explicit character set is a plain scan of both ends,
    much cheaper than a regular expression on every cell.
    """
    return F.btrim(c, F.lit(WHITE_SPACE))


def collapse_line_breaks(c: Column) -> Column:
    """Turn every run of CR and LF characters into a single space."""
    return F.regexp_replace(c, _LINE_BREAKS, " ")


def sanitize_text(c: Column) -> Column:
    """Line-break runs become one space, then the outer white space goes.

    The regular expression only runs on cells that hold a line break.
    """
    has_break = c.contains("\n") | c.contains("\r")
    return strip_ws(F.when(has_break, collapse_line_breaks(c)).otherwise(c))


def clean_header_name(c: Column) -> Column:
    """Clean a raw CSV header entry: line breaks to a space, then trim."""
    return sanitize_text(c)


def clean_station(c: Column) -> Column:
    """Trim, then drop every trailing dot, with no second trim.

    ``'A.. '`` gives ``'A'`` while ``'A .'`` gives ``'A '``: the space before
    the dot survives, so two spellings of one gauge stay apart exactly as the
    raw feed wrote them.
    """
    return F.rtrim(strip_ws(c), F.lit("."))


def clean_state(c: Column) -> Column:
    """State text trimmed, case kept."""
    return strip_ws(c)


def clean_district(c: Column) -> Column:
    """District text trimmed and upper-cased (the district-centre join key)."""
    return F.upper(strip_ws(c))


def title_case(c: Column) -> Column:
    """Capitalise each maximal run of letters; other characters unchanged.

    ``initcap`` only splits on spaces, so ``'jammu&kashmir'`` would keep a
    lower-case ``k``.  Splitting before every letter run that follows a
    non-letter gives one array entry per word start, each of which
    ``initcap`` handles.
    """
    pieces = F.split(F.lower(c), r"(?<=[^\p{L}])(?=\p{L})")
    return F.when(
        c.isNotNull(),
        F.array_join(F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))), ""),
    )


# Cell spellings that pandas reads as missing; '-' is deliberately absent,
# because the feeds use it as a literal "unknown" placeholder.
MISSING_TOKENS = ("NA", "N/A", "null", "NaN")


def is_missing_cell(c: Column) -> Column:
    """True when a raw cell is null, blank after trimming, or a null token."""
    s = strip_ws(c)
    return c.isNull() | (s == "") | c.isin(*MISSING_TOKENS)
