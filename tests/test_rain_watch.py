"""Flood alerts from a stream: any order and split of the lines, and any stop, leave the same alerts. Lines are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hydrotidy.streaming import rain_watch

SCHEMA = "file_name string, station string, acq_time string, reading string"


def made_up_lines() -> list[tuple]:
    rng = random.Random(8)
    files = ["hourly_rainfall_a.csv", "Rainfall_b.csv", "rainfall_a (1).csv", ".rainfall.csv", "rwl_c.csv"]
    times = [f"{day:02}-07-2022 {hour:02}:00" for day in (1, 2) for hour in range(4)] + ["bad", None]
    lines = [(rng.choice(files), rng.choice(["Kolta..", " Kolta", None, "Ruva"]), rng.choice(times), rng.choice(["12", "50", "99.9", "100", "777", "-", None])) for _ in range(300)]
    return lines + lines[:40]


def alerts_by_hand(lines: list[tuple]) -> set[tuple]:
    days: dict[tuple, dict] = {}
    for name, station, time, reading in lines:
        if "rainfall" in name.lower() and "(1)" not in name and name[0] != "." and time not in ("bad", None) and reading not in ("-", None) and float(reading) >= 50:
            at = dt.datetime.strptime(time, "%d-%m-%Y %H:%M")
            of_day = days.setdefault((station and station.strip().rstrip("."), at.date()), {})
            of_day[at] = max(of_day.get(at, 0), float(reading))
    return {(*key, len(d), sum(v >= 100 for v in d.values()), min(400.0, max(d.values()))) for key, d in days.items()}


@pytest.mark.parametrize("parts", [1, 5])
def test_alerts_survive_any_split_and_stop(spark, tmp_path, parts):
    lines = made_up_lines()
    random.Random(parts).shuffle(lines)
    schema = spark.createDataFrame([], SCHEMA).schema
    source, out, progress = (str(tmp_path / name) for name in ("lines", "alerts", "progress"))

    def arrive(part: int) -> None:
        spark.createDataFrame(lines[part::parts], SCHEMA).coalesce(1).write.mode("append").parquet(source)

    def watch() -> set[tuple]:
        rain_watch.watch_heavy_rain(rain_watch.arriving_lines(spark, source, schema, files_per_batch=1), out, progress)
        return {tuple(r) for r in rain_watch.read_alerts(spark, out).collect()}

    for part in range(parts):
        arrive(part)
        if part % 2 == 0:
            watch()
    expected = alerts_by_hand(lines)
    assert watch() == expected
    # A stop after writing a batch and before noting it as done makes that batch run again.
    done = sorted((tmp_path / "progress" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    done[-1].unlink()
    (done[-1].parent / f".{done[-1].name}.crc").unlink(missing_ok=True)
    assert watch() == expected


def test_nothing_arrives(spark, tmp_path):
    (tmp_path / "lines").mkdir()
    schema = spark.createDataFrame([], SCHEMA).schema
    rain_watch.watch_heavy_rain(rain_watch.arriving_lines(spark, str(tmp_path / "lines"), schema), str(tmp_path / "out"), str(tmp_path / "progress"))
    assert rain_watch.read_alerts(spark, str(tmp_path / "out")).count() == 0
