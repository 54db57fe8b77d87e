"""Tables that grow with their files equal a full rebuild after any change. All lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hydrotidy.plans import readings
from hydrotidy.sinks import growing
from tests.conftest import normalized

CATALOG = "file_name string, size_bytes long, modified_at timestamp_ntz, header array<string>"
LINES = "file_name string, line_no long, station string, acq_time string, reading string"
HEADER = ["Station", "Data Acquisition Time", "Telemetry Hourly Rainfall (mm)"]


def made_up_lines(name: str, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    times = [f"{day:02}-{month:02}-2022 05:00" for day in (1, 28) for month in (seed % 4 + 1, seed % 4 + 2)] + ["bad", None]
    return [(name, n, rng.choice(["Kolta..", " Ruva ", "", None]), rng.choice(times), rng.choice(["3", "3.0", "7.5", "999", "-", None])) for n in range(1, 40)]


def catalog(spark, versions: dict[str, int]):
    rows = [(name, 5000, dt.datetime(2024, 1, 1) + dt.timedelta(days=seed), HEADER) for name, seed in versions.items()]
    return spark.createDataFrame(rows, CATALOG)


def test_national_readings_grow_like_a_rebuild(spark, tmp_path):
    out = str(tmp_path / "readings")
    a, b, c = "hourly_rainfall_a.csv", "rainfall_b.csv", "rainfall_c.csv"
    # New files, a changed file, one that left, nothing new, no file at all, and a fresh start.
    for versions in ({b: 1}, {b: 1, a: 2}, {b: 3, a: 2}, {b: 3, c: 4}, {b: 3, c: 4}, {}, {a: 6, c: 4}):
        files = catalog(spark, versions)
        lines = spark.createDataFrame([r for name, seed in versions.items() for r in made_up_lines(name, seed)], LINES)
        readings.grow_national_readings(files, lines, out)
        grown = growing.read_grown(spark, out)
        rebuilt = readings.national_readings(files, lines)
        assert grown.columns == rebuilt.columns
        assert normalized(tuple(r) for r in grown.collect()) == normalized(tuple(r) for r in rebuilt.collect())


def test_only_changed_files_are_read_and_stopped_runs_do_no_harm(spark, tmp_path):
    out = str(tmp_path / "sums")
    seen: list[set[str]] = []

    def grow(values: dict[str, tuple[int, int]], fail: bool = False) -> dict[str, int]:
        files = spark.createDataFrame([(name, *v) for name, v in values.items()], "file_name string, stamp_no int, n int")

        def rows_of(some):
            seen.append({r.file_name for r in some.collect()})
            return some.select("file_name", F.substring("file_name", 1, 1).alias("letter"), "n")

        def finish(rows):
            if fail:
                raise InterruptedError
            return rows.groupBy("letter").agg(F.sum("n").alias("n"))

        growing.grow(out, files, ["stamp_no"], rows_of, finish, F.col("letter"))
        return {r.letter: r.n for r in growing.read_grown(spark, out).collect()}

    with pytest.raises(FileNotFoundError):
        growing.read_grown(spark, out)
    assert grow({"a1": (1, 5), "b1": (1, 7)}) == {"a": 5, "b": 7}
    with pytest.raises(InterruptedError):
        grow({"a1": (1, 5), "b1": (1, 7), "a2": (1, 1)}, fail=True)
    assert {r.letter: r.n for r in growing.read_grown(spark, out).collect()} == {"a": 5, "b": 7}
    assert grow({"a1": (1, 5), "b1": (1, 7), "a2": (1, 1)}) == {"a": 6, "b": 7}
    assert grow({"a1": (1, 5), "b1": (2, 8), "a2": (1, 1)}) == {"a": 6, "b": 8}
    assert seen == [{"a1", "b1"}, {"a2"}, {"a2"}, {"b1"}]
    # The bucket that no change touched is still the one of an earlier run.
    assert {r.bucket: r.run for r in spark.read.parquet(f"{out}/run=4/buckets").collect()} == {"a": 3, "b": 4}
