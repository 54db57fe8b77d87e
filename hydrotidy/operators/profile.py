"""Per-file statistics of raw station lines, for quality and eligibility reports.

``line_stats`` computes every per-file counter in one partial/final hash
aggregate over the lines; reports select the counters they need and Catalyst
prunes the rest.  Duplicate counts need other grouping keys and are separate
aggregates.  Nothing here sorts or windows the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotidy.functions.numbers import to_number
from hydrotidy.session import cut_lineage
from hydrotidy.functions.text import clean_station, is_missing_cell
from hydrotidy.functions.times import parse_day_first
from hydrotidy.sources.headers import LINE_COLUMNS, line_columns

EVENT_THRESHOLDS = (50.0, 100.0)


def line_stats(lines: DataFrame, thresholds: tuple[float, float] = EVENT_THRESHOLDS) -> DataFrame:
    """One row per file that has lines, with every raw-line counter.

    ``rows``; ``invalid_times``; time, latitude and longitude extremes;
    ``stations`` (distinct raw non-null names); ``valid`` readings;
    ``events_50``/``events_100`` (readings at or above each threshold,
    unclipped); ``rain_missing`` (missing reading cells); ``coords_ok``
    (every line has both coordinates above 0); ``first_state`` (state of the
    first line that has one); and ``m_<column>`` missing-cell counts.

    Lines are summed up per station and state first, in numbers only: Spark would sort all
    lines of a scan task to keep a text, such as the first state, while it reads them.
    """
    t = parse_day_first(F.col("acq_time"))
    lat = to_number(F.col("latitude"))
    lon = to_number(F.col("longitude"))
    v = to_number(F.col("reading"))
    lo, hi = thresholds
    counts = {
        "rows": F.count(F.lit(1)),
        "invalid_times": F.count_if(t.isNull()),
        "valid": F.count_if(v.isNotNull()),
        "events_50": F.count_if(v >= lo),
        "events_100": F.count_if(v >= hi),
        "rain_missing": F.count_if(is_missing_cell(F.col("reading"))),
        "rain_present": F.count_if(~is_missing_cell(F.col("reading"))),
        **{f"m_{c}": F.count_if(is_missing_cell(F.col(c))) for c in LINE_COLUMNS},
    }
    ranges = {"time": t, "lat": lat, "lon": lon}
    parts = lines.groupBy("file_name", "station", "state").agg(
        *[count.alias(name) for name, count in counts.items()],
        *[end(value).alias(f"{side}_{name}") for name, value in ranges.items() for side, end in (("min", F.min), ("max", F.max))],
        F.bool_and(F.coalesce((lat > 0) & (lon > 0), F.lit(False))).alias("coords_ok"),
        F.min("line_no").alias("_first"),
    )
    return parts.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in counts],
        *[end(f"{side}_{name}").alias(f"{side}_{name}") for name in ranges for side, end in (("min", F.min), ("max", F.max))],
        F.count_distinct("station").alias("stations"),
        F.bool_and("coords_ok").alias("coords_ok"),
        F.min_by("state", F.when(F.col("state").isNotNull(), F.col("_first"))).alias("first_state"),
    )


def missing_cells_over_header(stats: DataFrame, catalog: DataFrame) -> Column:
    """Sum of the ``m_<column>`` counters over the columns a file's header names.

    Evaluated per catalog row with a map from column name to its counter, so
    a header that names a column twice counts it twice, as the CSV does.
    """
    counts = F.create_map(*[x for c in LINE_COLUMNS for x in (F.lit(c), F.coalesce(F.col(f"m_{c}"), F.lit(0)))])
    cols = line_columns(F.col("header"))
    return F.aggregate(
        F.transform(cols, lambda c: F.coalesce(F.try_element_at(counts, c), F.lit(0).cast("long"))),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )


def _marked(c: str) -> Column:
    """A cell as hash input that keeps null apart from every text (the hash skips nulls)."""
    return F.coalesce(F.concat(F.lit("v"), F.col(c).cast("string")), F.lit("n"))


def repeated_line_counts(lines: DataFrame, by: str = "file_name") -> DataFrame:
    """Per ``by`` group: lines beyond the first among lines equal in every other column but ``line_no``.

    Exact, in two steps.  Lines are first grouped by two independent 64-bit
    hashes of all their cells, so the shuffle carries three narrow columns
    instead of every cell.  Only lines whose hash group has more than one
    member can be repeats; those alone are compared on their full cells
    (nulls equal), which also rules out hash collisions.
    """
    data_cols = [c for c in lines.columns if c not in (by, "line_no")]
    marked = [_marked(c) for c in data_cols]
    keyed = lines.select(
        by, *data_cols, F.xxhash64(*marked).alias("_h1"), F.xxhash64(F.lit("salt"), *marked).alias("_h2")
    )
    shared = keyed.groupBy(by, "_h1", "_h2").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    # Written once, so that its size is known when the join is planned.
    shared = cut_lineage(shared)
    candidates = keyed.join(shared, [by, "_h1", "_h2"], "left_semi")
    repeats = (
        candidates.groupBy(by, *data_cols)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(by)
        .agg(F.sum(F.col("_n") - 1).cast("long").alias("duplicate_lines"))
    )
    files = lines.select(by).distinct()
    return files.join(repeats, by, "left").select(by, F.coalesce(F.col("duplicate_lines"), F.lit(0)).cast("long").alias("duplicate_lines"))


def duplicate_counts(lines: DataFrame) -> DataFrame:
    """Per file: ``duplicate_keys`` (repeated clean station and valid time) and ``duplicate_lines``.

    ``duplicate_lines`` counts lines beyond the first among lines equal in
    every column except ``line_no``, nulls equal (``repeated_line_counts``).
    """
    dup_lines = repeated_line_counts(lines)
    keyed = lines.select(
        "file_name",
        clean_station(F.col("station")).alias("_st"),
        parse_day_first(F.col("acq_time")).alias("_t"),
    ).where(F.col("_t").isNotNull())
    dup_keys = (
        keyed.groupBy("file_name", "_st", "_t")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("file_name")
        .agg(F.sum(F.col("_n") - 1).cast("long").alias("duplicate_keys"))
    )
    return dup_lines.join(dup_keys, "file_name", "full")


def half_even_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half to even at ``places`` decimals, as a long count of units.

    Pure integer arithmetic, so the rounding is that of the exact decimal
    quotient: the result is the number of ``10**-places`` units.
    """
    scaled = num.cast("long") * F.lit(10**places)
    d = den.cast("long")
    q = F.call_function("div", scaled, d)
    rem = scaled - q * d
    bump = F.when(rem * 2 > d, 1).when((rem * 2 == d) & (q % 2 == 1), 1).otherwise(0)
    return q + bump


def units_text(units: Column, places: int = 2) -> Column:
    """Render a non-negative count of ``10**-places`` units as fixed decimal text."""
    scale = 10**places
    return F.concat((units / F.lit(scale)).cast("long").cast("string"), F.lit("."), F.lpad((units % F.lit(scale)).cast("string"), places, "0"))


def size_text(size_bytes: Column) -> Column:
    """``x.xx MB`` from 1 MiB up, otherwise ``x.xx KB`` (binary units, half-even)."""
    mib = 1 << 20
    return F.when(size_bytes >= mib, F.concat(units_text(half_even_ratio(size_bytes, F.lit(mib))), F.lit(" MB"))).otherwise(
        F.concat(units_text(half_even_ratio(size_bytes, F.lit(1024))), F.lit(" KB"))
    )
