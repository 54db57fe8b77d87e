"""Work and memory of single tasks: compiled code, no sorting of whole scans, lines read once."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from hydrotidy.functions import is_number_text, parse_day_first
from hydrotidy.jobs import feeds
from hydrotidy.jobs import readings as reading_jobs
from hydrotidy.operators.dedup import keep_first
from hydrotidy.operators.profile import line_stats
from hydrotidy.plans import readings, telemetry
from hydrotidy.sources.tables import Tables

# The JVM never compiles a longer method, it only interprets it.
LONGEST_COMPILED = 8000


@pytest.fixture
def static_plans(spark):
    """Plans as they run, without adaptive re-planning."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.fixture
def small(spark, data_dir) -> Tables:
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def longest_method(df) -> int:
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def operators(df) -> list[str]:
    return [n["class"].rsplit(".", 1)[-1] for n in json.loads(df._jdf.queryExecution().executedPlan().toJSON())]


def scan_steps(df) -> list[str]:
    """What the tasks that read the input do before the first shuffle."""
    plan = operators(df)
    return plan[len(plan) - plan[::-1].index("ShuffleExchangeExec") :]


def written_tables(monkeypatch, module) -> list:
    """The tables that ``module`` writes in between, as they come."""
    tables, cut = [], module.cut_lineage
    monkeypatch.setattr(module, "cut_lineage", lambda df: (tables.append(df), cut(df))[1])
    return tables


@pytest.mark.parametrize("parse", [parse_day_first, is_number_text])
def test_parsers_name_their_text_once(spark, parse):
    assert str(parse(F.col("cell"))).count("cell") == 1


def test_first_lines_are_picked_after_the_shuffle_only(static_plans, spark):
    plan = operators(keep_first(spark.range(9).select(F.col("id").alias("line_no"), (F.col("id") % 2).alias("k")), ["k"]))
    assert not {"SortExec", "WindowGroupLimitExec"} & set(plan[plan.index("ShuffleExchangeExec") :])


def test_first_lines_are_picked_in_as_many_tasks_as_the_session_shuffles_to(spark):
    lines = spark.range(1000).select(F.col("id").alias("line_no"), (F.col("id") % 100).alias("k"))
    assert keep_first(lines, ["k"]).rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_carried_readings_are_written_without_the_other_columns(monkeypatch, small):
    tables = written_tables(monkeypatch, telemetry)
    telemetry.clean_telemetry(small.feed_files, small.feed_rows, small.district_centres)
    carried = [t.columns for t in tables if "_ff" in t.columns]
    assert carried and max(map(len, carried)) <= 7


def test_carried_readings_meet_lines_without_a_station(spark):
    rows = [("f", None, 1, 5.0), ("f", None, 2, None), ("f", "a", 3, None), ("f", "a", 4, 7.0), ("g", "a", 5, None)]
    lines = spark.createDataFrame(rows, "file_name string, station_clean string, line_no long, v double")
    lines = lines.withColumn("acquisition_time", F.timestamp_seconds("line_no").cast("timestamp_ntz")).withColumn("river", F.lit("r"))
    filled = telemetry.carry_and_median(lines, telemetry.FillSettings()).select("line_no", "value", "river").collect()
    assert sorted(map(tuple, filled)) == [(1, 5.0, "r"), (2, 5.0, "r"), (3, 7.0, "r"), (4, 7.0, "r"), (5, 0.0, "r")]


def test_national_readings_shuffle_lines_once_and_never_multiply_them(static_plans, spark):
    lines = spark.createDataFrame([], "station string, measure string, acquisition_time timestamp_ntz, value double, file_name string, line_no long")
    plan = operators(readings.first_numbers(readings.numbers_by_file(lines)))
    assert plan.count("ShuffleExchangeExec") == 1 and "ExpandExec" not in plan


def test_overlapping_files_read_the_lines_once(spark, data_dir):
    found = reading_jobs.find_overlapping_files(spark, os.path.join(data_dir, "sf0.001"))
    assert not any("feed_rows" in f for f in found.inputFiles())


@pytest.mark.parametrize("job", ["forward_fill", "backward_fill", "fill_median", "fill_coords_from_district"])
def test_fills_write_only_the_columns_they_use(spark, data_dir, monkeypatch, job):
    tables = written_tables(monkeypatch, feeds)
    getattr(feeds, job)(spark, os.path.join(data_dir, "sf0.001"))
    assert len(tables[0].columns) <= 5


def test_audits_count_on_the_lines_of_their_cleaner(spark, small):
    # Made-up lines: every line comes again without a time.
    lines = small.feed_rows.withColumn("acq_time", F.lit("no time")).unionByName(small.feed_rows)
    counts = telemetry.cut_lineage(lines.groupBy("file_name").agg(F.count("*").alias("lines")))
    first = telemetry.climate_lines(small.feed_files, lines)
    audit = telemetry.audit_first_lines(first, counts)
    assert not any("feed_rows" in f for f in audit.inputFiles())
    rows = audit.where("rows_before > 0").collect()
    assert rows and all(r["invalid_times"] * 2 >= r["rows_before"] for r in rows)


def test_line_counters_never_sort_a_scan(static_plans, spark, small):
    assert "SortExec" not in scan_steps(line_stats(spark.createDataFrame([], small.feed_rows.schema)))
