"""Station lines: the shared first steps of every station-feed job.

``feed_rows`` holds one row per data line of a station CSV, with columns
named after the header entries.  A cleaning run first builds a *feed plan*
(one row per file: status, role columns and measure, all derived from the
catalog) and then binds each line to its file's roles.  Only the names of
the columns that play a role anywhere (a handful of strings) reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotidy.functions.numbers import to_number
from hydrotidy.functions.text import clean_district, clean_state, clean_station
from hydrotidy.functions.times import parse_day_first
from hydrotidy.operators.dedup import keep_first
from hydrotidy.sources.catalog import is_station_feed_name
from hydrotidy.sources.headers import OTHER_CELLS

ROLE_TARGETS = {
    "station": "station",
    "state": "state",
    "district": "district",
    "time": "acq_time",
    "latitude": "latitude",
    "longitude": "longitude",
    "measure": "reading",
}

DEDUP_KEYS = ["file_name", "station_clean", "acquisition_time"]


def station_feed_rows(feed_rows: DataFrame) -> DataFrame:
    """Lines of station feeds by file name (re-downloaded copies excluded)."""
    return feed_rows.where(is_station_feed_name(F.col("file_name")))


def derive(lines: DataFrame) -> DataFrame:
    """Add the parsed fields every job uses: clean station, time, coordinates, value."""
    return (
        lines.withColumn("station_clean", clean_station(F.col("station")))
        .withColumn("acquisition_time", parse_day_first(F.col("acq_time")))
        .withColumn("lat", to_number(F.col("latitude")))
        .withColumn("lon", to_number(F.col("longitude")))
        .withColumn("v", to_number(F.col("reading")))
    )


def station_lines(feed_rows: DataFrame) -> DataFrame:
    """Every station-feed line with its parsed fields."""
    return derive(station_feed_rows(feed_rows))


def kept_lines(feed_rows: DataFrame) -> DataFrame:
    """Station lines with a valid time, first line per (file, clean station, time)."""
    lines = station_lines(feed_rows).where(F.col("acquisition_time").isNotNull())
    return keep_first(lines, DEDUP_KEYS)


def _role_choices(plan: DataFrame, roles: list[str]) -> dict[str, list[str]]:
    """Distinct line-column names each role takes across files, in one small job."""
    cols = [F.col(f"{r}_col").alias(r) for r in roles]
    rows = plan.select(*cols).distinct().collect()
    return {r: sorted({row[r] for row in rows if row[r] is not None}) for r in roles}


def _pick(name_col: Column, candidates: list[str]) -> Column:
    expr = None
    for c in candidates:
        cond = name_col == F.lit(c)
        expr = F.when(cond, F.col(c)) if expr is None else expr.when(cond, F.col(c))
    return expr if expr is not None else F.lit(None).cast("string")


def bind_lines(feed_rows: DataFrame, plan: DataFrame, roles: dict[str, str] | None = None) -> DataFrame:
    """Join lines to their file's plan and rebind role columns by header name.

    ``plan`` has one row per file with ``<role>_col`` naming the line column
    that plays each role (null when the header lacks it).  After binding,
    ``station``, ``state``, ``district``, ``acq_time``, ``latitude``,
    ``longitude`` and ``reading`` hold the role values whatever the file's
    layout.  The distinct role-column names are read to build a narrow CASE
    per role, so the scan still reads only the columns some header uses.
    """
    roles = roles or ROLE_TARGETS
    choices = _role_choices(plan, [role for role in roles if f"{role}_col" in plan.columns])
    joined = feed_rows.join(plan, "file_name")
    bound = {target: _pick(F.col(f"{role}_col"), choices[role]) for role, target in roles.items() if role in choices}
    if OTHER_CELLS in feed_rows.columns and "measure_column" in plan.columns and "reading" in bound:
        # A file with several measures has one in ``reading``; a cleaner may want another.
        named = F.filter(OTHER_CELLS, lambda cell: cell["name"] == F.col("measure_column"))
        other = F.when(F.col("measure_col").isNull(), F.get(named, F.lit(0))["value"])
        bound["reading"] = F.coalesce(other, bound["reading"])
    keep = [c for c in feed_rows.columns if c not in bound]
    extra = [c for c in plan.columns if c != "file_name" and c not in feed_rows.columns]
    return joined.select(*keep, *[expr.alias(t) for t, expr in bound.items()], *extra)


def canonical_text(lines: DataFrame, clean: bool = True, absent_dash: bool = True) -> DataFrame:
    """Station, state, district and the four place columns as the canonical table shows them."""
    if clean:
        out = lines.withColumn("state", clean_state(F.col("state"))).withColumn("district", clean_district(F.col("district")))
    else:
        out = lines
    for c in ("tehsil", "block", "river", "basin"):
        if absent_dash:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit("-")))
    return out


CANONICAL_COLUMNS = [
    "file_name",
    "line_no",
    "station",
    "state",
    "district",
    "tehsil",
    "block",
    "river",
    "basin",
    "latitude",
    "longitude",
    "acquisition_time",
    "metric",
    "value",
]


def canonical_schema_select(df: DataFrame) -> DataFrame:
    """Project to the canonical observation columns with their fixed types."""
    types = {"line_no": "bigint", "latitude": "double", "longitude": "double", "acquisition_time": "timestamp_ntz", "value": "double"}
    return df.select(*[F.col(c).cast(types.get(c, "string")).alias(c) for c in CANONICAL_COLUMNS])
