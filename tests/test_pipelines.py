"""Pipelines end to end on the test tables: laws, round trips, incremental runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hydrotidy.plans import outputs, telemetry
from hydrotidy.sources.tables import Tables
from hydrotidy.streaming import incremental
from tests.conftest import normalized


def test_audit_law_and_statuses(spark, sf001):
    t = Tables(spark, sf001)
    audit = telemetry.cleaning_audit(t.feed_files, t.feed_rows).collect()
    assert {r["status"] for r in audit} <= {"cleaned", "skipped", "failed"}
    for r in audit:
        if r["status"] == "cleaned":
            assert r["rows_before"] == r["rows_after"] + r["invalid_times"] + r["duplicates_removed"]
        else:
            assert r["rows_before"] is None


def test_master_cleaner_rules(spark, sf001):
    t = Tables(spark, sf001)
    obs = telemetry.clean_telemetry(t.feed_files, t.feed_rows, t.district_centres)
    assert obs.where(F.col("value").isNull() | F.col("acquisition_time").isNull()).count() == 0
    rain = obs.where(F.col("metric") == "Hourly_Rainfall_mm")
    assert rain.where((F.col("value") < 0) | (F.col("value") > 400)).count() == 0
    keys = obs.where(F.col("station") != "General").groupBy("file_name", "station", "acquisition_time").count()
    assert keys.where(F.col("count") > 1).count() == 0
    audit = {r["file_name"]: r for r in telemetry.cleaning_audit(t.feed_files, t.feed_rows).collect()}
    per_file = {r["file_name"]: r["count"] for r in obs.groupBy("file_name").count().collect()}
    for name, n in per_file.items():
        assert n == audit[name]["rows_after"]


@pytest.mark.parametrize("place,name", [(0, "Update No"), (1, "Site Name"), (1, "Site")])
def test_rainfall_keeps_every_line_under_other_column_names(spark, data_dir, place, name):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    # A made-up name for the serial number or the station column.
    renamed = t.feed_files.withColumn("header", F.transform("header", lambda h, i: F.when(i == place, name).otherwise(h)))
    expected = telemetry.clean_rainfall_idw(t.feed_files, t.feed_rows, t.district_centres)
    found = telemetry.clean_rainfall_idw(renamed, t.feed_rows, t.district_centres)
    assert expected.count() > 0
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    base = telemetry.clean_hydrology(t.feed_files, t.feed_rows)
    rows = t.feed_rows.repartition(13)
    small_blocks = telemetry.FillSettings(18.0, 79.0, block_lines=7)
    other = telemetry.clean_hydrology(t.feed_files, rows, small_blocks)
    assert normalized(base.collect()) == normalized(other.collect())


def test_written_feeds_read_back_exactly(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    out = tempfile.mkdtemp(prefix="feeds-") + "/out"
    report = outputs.write_cleaned_feeds(t.feed_files, t.feed_rows, t.district_centres, out)
    obs = telemetry.clean_telemetry(t.feed_files, t.feed_rows, t.district_centres)
    counts = {r["file_name"]: r["count"] for r in obs.groupBy("file_name").count().collect()}
    assert {r["dataset"]: r["rows_written"] for r in report.collect()} == counts
    back = outputs.written_rows(spark, out).select(
        F.col("dataset").alias("file_name"), "line_no", "station", "state", "district", "tehsil", "block", "river", "basin",
        "latitude", "longitude", "acquisition_time", "value",
    )
    want = obs.drop("metric")
    assert normalized(back.collect()) == normalized(want.collect())
    again = outputs.write_cleaned_feeds(t.feed_files, t.feed_rows, t.district_centres, out)
    assert sorted(again.collect()) == sorted(report.collect())


def test_resume_finishes_only_unfinished_files(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    out = tempfile.mkdtemp(prefix="resume-") + "/out"
    obs = telemetry.clean_telemetry(t.feed_files, t.feed_rows, t.district_centres)
    names = sorted(r[0] for r in obs.select("file_name").distinct().collect())
    first = names[: len(names) // 2]
    outputs.write_observations(obs.where(F.col("file_name").isin(*first)), out)
    finished = incremental.resume_cleaning_run(t.feed_files, t.feed_rows, t.district_centres, out)
    assert sorted(r["dataset"] for r in finished.collect()) == names[len(names) // 2 :]
    total = outputs.written_rows(spark, out).count()
    assert total == obs.count()
    assert incremental.resume_cleaning_run(t.feed_files, t.feed_rows, t.district_centres, out).count() == 0


def test_refresh_equals_full_run_restricted(spark, sf001):
    t = Tables(spark, sf001)
    since = "2024-01-01 00:00:00"
    fresh = incremental.refresh_changed_feeds(t.feed_files, t.feed_rows, t.district_centres, since)
    changed = [r[0] for r in incremental.changed_files(t.feed_files, since).select("file_name").collect()]
    full = telemetry.clean_telemetry(t.feed_files, t.feed_rows, t.district_centres).where(F.col("file_name").isin(*changed))
    assert normalized(fresh.collect()) == normalized(full.collect())


def test_bounded_parts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    out = tempfile.mkdtemp(prefix="bounded-") + "/out"
    limit = 20_000
    report = outputs.write_bounded(t.feed_files, t.feed_rows, t.district_centres, out, max_bytes=limit).collect()
    obs = telemetry.clean_telemetry(t.feed_files, t.feed_rows, t.district_centres)
    counts = {r["file_name"]: r["count"] for r in obs.groupBy("file_name").count().collect()}
    assert {r["dataset"]: r["rows_written"] for r in report} == counts
    assert all(r["max_part_bytes"] <= limit for r in report)
    assert any(r["parts"] > 1 for r in report)
    for dirpath, _dirs, files in os.walk(out):
        for name in files:
            if name.endswith(".csv"):
                with open(os.path.join(dirpath, name), encoding="utf-8") as fh:
                    assert fh.readline().startswith("line_no,station,")


@pytest.mark.parametrize("group_job,master_job", [("build_waterbody_atlas", "atlas_master"), ("build_wetland_atlas", "wetland_master")])
def test_national_masters_equal_brute_force_union(spark, sf001, group_job, master_job):
    from hydrotidy.jobs import gis as gis_jobs

    long = getattr(gis_jobs, group_job)(spark, sf001).select("group_key", "record_no", "column_name", "value", "number").collect()
    records: dict[tuple, set] = {}
    for r in long:
        cells = records.setdefault((r["group_key"], r["record_no"]), set())
        if r["value"] is not None or r["number"] is not None:
            cells.add((r["column_name"], r["value"], r["number"]))
    first: dict[frozenset, tuple] = {}
    for key in sorted(records):
        first.setdefault(frozenset(records[key]), key)
    expected = sorted((g, n, *cell) for cells, (g, n) in first.items() for cell in cells)
    got = getattr(gis_jobs, master_job)(spark, sf001).collect()
    assert sorted((r["group_key"], r["record_no"], r["column_name"], r["value"], r["number"]) for r in got) == expected


def test_gis_tables_read_back_as_their_long_form(spark, sf001):
    from hydrotidy.plans import gis

    t = Tables(spark, sf001)
    out = tempfile.mkdtemp(prefix="gis-tables-")
    manifest = {r["dataset"]: r for r in outputs.write_gis_tables(t.feed_files, t.gis_features, out).collect()}
    long = gis.build_waterbody_atlas(t.feed_files, t.gis_features).collect()
    groups = {r["group_key"] for r in long}
    assert groups and groups <= set(manifest)
    for group in groups:
        expected_cols = [c for _, c in sorted({(r["position"], r["column_name"]) for r in long if r["group_key"] == group})]
        expected = {}
        for r in long:
            if r["group_key"] == group:
                text = r["value"] if r["value"] is not None else (None if r["number"] is None else str(r["number"]))
                expected.setdefault(r["record_no"], {})[r["column_name"]] = text
        written = spark.read.option("header", True).option("escape", '"').csv(os.path.join(out, f"dataset={group}"))
        assert written.columns == expected_cols
        got = sorted(tuple(row) for row in written.collect())
        want = sorted(tuple(rec.get(c) for c in expected_cols) for rec in expected.values())
        assert got == want
        assert manifest[group]["records"] == len(expected) and manifest[group]["bytes"] > 0
    assert manifest["atlas_master"]["records"] <= sum(manifest[g]["records"] for g in groups)
    assert {"dam", "atlas_master", "wetland_master"} <= set(manifest)


def _read_table(spark, folder):
    return spark.read.option("header", True).option("escape", '"').option("enforceSchema", False).csv(folder)
