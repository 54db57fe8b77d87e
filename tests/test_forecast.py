"""River level forecasts beat simple guesses and don't know what they forecast. All readings are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from hydrotidy.plans import forecast

RIVER, RAIN = "River Water Level (m)", "Hourly Rainfall (mm)"
CASES = "station string, measure string, acquisition_time timestamp_ntz, value double"


@pytest.fixture(scope="module")
def catalog(spark):
    return spark.createDataFrame([("rwl_a.csv", [RIVER]), ("rainfall_a.csv", [RAIN])], "file_name string, header array<string>")


def made_up_readings() -> list[tuple]:
    """Levels that return to a station's usual one and rise on the day after rain; some days are absent."""
    rng = random.Random(5)
    rows = []
    for station, usual in (("Kolta", 10.0), ("Ruva", 300.0), ("Senti", 2.0)):
        level, rain = usual, 0.0
        for day in range(120):
            level += 0.4 * (usual - level) + 0.02 * rain + rng.gauss(0, 0.05)
            rain = rng.choice([0.0, 0.0, 50.0])
            at = dt.datetime(2022, 1, 1) + dt.timedelta(days=day)
            if day % 17:
                rows += [(station, RIVER, at.replace(hour=h), level + h / 100 - 0.06) for h in (0, 12)]
            rows.append((station, RAIN, at, rain))
    return rows + [("Once", RIVER, dt.datetime(2022, 1, 1), 5.0)]


def forecasts(spark, catalog, rows, folder: str) -> dict[tuple, tuple]:
    cases = forecast.level_cases(catalog, spark.createDataFrame(rows, CASES))
    forecast.train_level_model(cases, folder)
    return {(r.station, r.day): (r.actual, r.last_level, r.forecast) for r in forecast.forecast_levels(cases.where("held_out"), folder).collect()}


def test_forecasts(spark, catalog, tmp_path):
    rows = made_up_readings()
    found = forecasts(spark, catalog, rows, str(tmp_path / "a"))
    assert {station for station, _ in found} == {"Kolta", "Ruva", "Senti"}
    # Of 120 days, 8 are absent and 7 follow an absent one.
    assert len(found) == 3 * ((120 - 8 - 7) // 5)
    error = lambda guess: math.sqrt(sum((v[0] - v[guess]) ** 2 for v in found.values()) / len(found))
    assert error(2) < 0.3 * error(1)

    # Another level on the last day changes no forecast of that day.
    latest = max(day for station, day in found if station == "Ruva")
    changed = [(s, m, t, v + 50 if (s, m, t.date()) == ("Ruva", RIVER, latest) else v) for s, m, t, v in rows]
    again = forecasts(spark, catalog, changed, str(tmp_path / "b"))
    assert again["Ruva", latest][0] == pytest.approx(found["Ruva", latest][0] + 50)
    assert all(again[key][2] == pytest.approx(found[key][2], abs=1e-9) for key in found)
