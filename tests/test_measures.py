"""Every measure of delivered station files, against plain Python over the same bytes. Small files are made up."""

from __future__ import annotations

import datetime as dt
import os
import re

from hydrotidy.functions.text import WHITE_SPACE
from hydrotidy.plans.measures import clean_all_measures
from tests.test_csv_bytes import cells_by_hand

TIMES = ("%d-%m-%Y %H:%M:%S", "%d-%m-%Y %H:%M", "%d/%m/%Y %H:%M:%S", "%d/%m/%Y %H:%M", "%d-%m-%Y", "%d/%m/%Y", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d")


def number(text: str | None) -> float | None:
    text = (text or "").strip(WHITE_SPACE)
    return float(text) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", text) else None


def time(text: str | None) -> dt.datetime | None:
    for layout in TIMES:
        try:
            return dt.datetime.strptime((text or "").strip(WHITE_SPACE), layout)
        except ValueError:
            pass
    return None


def tidy(text: str | None) -> str | None:
    return re.sub(r"[\r\n]+", " ", text or "").strip(WHITE_SPACE) or None


def observed_by_hand(name: str, content: bytes) -> list[tuple]:
    records: dict[int, dict] = {}
    seen, out = set(), []
    for _, n, place, column, value in cells_by_hand(name, content):
        records.setdefault(n, {}).setdefault(tidy(column), value)
        records[n][place] = value
    for n, cells in records.items():
        raw = tuple(v for k, v in cells.items() if isinstance(k, int))
        columns = [c for c in cells if not isinstance(c, int)]
        roles = ["Station", "Data Acquisition Time", "Latitude", "Longitude"]
        at = time(cells.get(roles[1]))
        if raw in seen or at is None:
            seen.add(raw)
            continue
        seen.add(raw)
        cut = columns.index(roles[1])
        details = [(c, tidy(cells[c])) for c in sorted(columns[:cut]) if c not in roles]
        station = cells.get("Station")
        station = station if station is None else station.strip(WHITE_SPACE).rstrip(".")
        for c in columns[cut + 1 :]:
            if c not in roles and number(cells[c]) is not None:
                out.append((name, n, c, station, at, number(cells.get("Latitude")), number(cells.get("Longitude")), number(cells[c]), details))
    return out


def test_column_order_of_coordinates_does_not_matter_and_bad_files_stand_alone(spark):
    line = '"A,\nB..",{0},{1},x,01-02-2020 10:00,{2},7\n'
    files = [
        ("plain.csv", "Station,Latitude,Longitude,Note,Data Acquisition Time,Level (m),Flow\n" + line.format(20.5, 78, 3) * 2 + line.format(20.5, 78, "NA")),
        ("swapped.csv", "Station,Longitude,Latitude,Note,Data Acquisition Time,Level (m),Flow\n" + line.format(78, 20.5, 3)),
        ("timeless.csv", "Station,Level (m)\nA,3\n"),
        ("header.csv", "Station,Data Acquisition Time,Level (m)\n"),
        ("empty.csv", ""),
    ]
    frame = spark.createDataFrame([(name, text.encode()) for name, text in files], "file_name string, content binary")
    observations, status = clean_all_measures(frame)
    rows = {(r["file_name"], r["record_no"], r["measure"]): tuple(r[3:8]) for r in observations.collect()}
    at = dt.datetime(2020, 2, 1, 10)
    assert rows == {
        ("plain.csv", 1, "Level (m)"): ("A,\nB", at, 20.5, 78.0, 3.0),
        ("plain.csv", 1, "Flow"): ("A,\nB", at, 20.5, 78.0, 7.0),
        ("plain.csv", 3, "Flow"): ("A,\nB", at, 20.5, 78.0, 7.0),
        ("swapped.csv", 1, "Level (m)"): ("A,\nB", at, 20.5, 78.0, 3.0),
        ("swapped.csv", 1, "Flow"): ("A,\nB", at, 20.5, 78.0, 7.0),
    }
    assert {r["file_name"]: tuple(r[1:]) for r in status.collect()} == {
        "plain.csv": ("cleaned", 3, 3),
        "swapped.csv": ("cleaned", 1, 2),
        "timeless.csv": ("failed", 1, 0),
        "header.csv": ("skipped", 0, 0),
        "empty.csv": ("skipped", 0, 0),
    }
