"""Operators on small hand-built inputs, and the scale paths checked against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from hydrotidy.functions import numbers, text, times
from hydrotidy.operators.dedup import keep_first
from hydrotidy.operators.profile import half_even_ratio, units_text
from hydrotidy.operators.records import merge_record_keys, widen_records
from hydrotidy.sources.headers import MASTER_METRICS, detect_metric


def col_values(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_clean_station_keeps_inner_space(spark):
    assert col_values(spark, ["A.. ", "A .", "\tB ", None], text.clean_station) == ["A", "A ", "B", None]


def test_clean_district_upper_and_blank(spark):
    assert col_values(spark, ["  agra ", "   ", None], text.clean_district) == ["AGRA", "", None]


def test_to_number_accepts_only_plain_decimals(spark):
    good = ["12.5", " 3 ", "-0.25", "1e3", ".5", "+4"]
    bad = ["-", "NA", "", "1d", "NaN", "Infinity", "2,101.50", None]
    assert col_values(spark, good, numbers.to_number) == [12.5, 3.0, -0.25, 1000.0, 0.5, 4.0]
    assert col_values(spark, bad, numbers.to_number) == [None] * len(bad)


def test_clip_keeps_null(spark):
    got = col_values(spark, [-1.0, 0.0, 400.0, 401.0, None], lambda c: numbers.clip(c, 0.0, 400.0), "x double")
    assert got == [0.0, 0.0, 400.0, 400.0, None]


def test_round_half_even(spark):
    got = col_values(spark, [0.0625, 0.0635, 2.5], lambda c: numbers.round_half_even(c, 3), "x double")
    assert got[0] == 0.062 and got[2] == 2.5


def test_parse_day_first_layouts_and_invalid_dates(spark):
    values = ["02-01-2021", "31-02-2021 10:00", "29-02-2024 10:00", "03/06/2020 00:00:00", "2023-08-29 02:00:00", "1-2-2021", "bad", "", None, " 28-08-2023 15:00 "]
    got = col_values(spark, values, times.parse_day_first)
    assert got == [
        dt.datetime(2021, 1, 2),
        None,
        dt.datetime(2024, 2, 29, 10, 0),
        dt.datetime(2020, 6, 3),
        dt.datetime(2023, 8, 29, 2, 0),
        None,
        None,
        None,
        None,
        dt.datetime(2023, 8, 28, 15, 0),
    ]


def test_normalize_date_text_keeps_unparsed(spark):
    got = col_values(spark, ["02-01-2021", "31-02-2021", "12", None], times.normalize_date_text)
    assert got == ["2021-01-02 00:00:00", "31-02-2021", "12", None]
    month_first = col_values(spark, ["02-01-2021", "13-01-2021"], lambda c: times.normalize_date_text(c, day_first=False))
    assert month_first == ["2021-02-01 00:00:00", "2021-01-13 00:00:00"]


def test_title_case_runs_of_letters(spark):
    got = col_values(spark, ["NAGPAN & MALSIM ISLANDS", "jammu&kashmir", None], text.title_case)
    assert got == ["Nagpan & Malsim Islands", "Jammu&Kashmir", None]


def test_half_even_ratio_ties(spark):
    df = spark.createDataFrame([(1, 8), (3, 8), (1, 3), (2, 3)], "n long, d long")
    got = [r[0] for r in df.select(units_text(half_even_ratio(F.col("n"), F.col("d")))).collect()]
    assert got == ["0.12", "0.38", "0.33", "0.67"]


def test_keep_first_keeps_null_reading(spark):
    df = spark.createDataFrame([("f", 1, "A", None), ("f", 2, "A", 5.0), ("f", 3, None, 1.0), ("f", 4, None, 2.0)], "file_name string, line_no long, k string, v double")
    got = sorted(tuple(r) for r in keep_first(df, ["file_name", "k"]).collect())
    assert got == [("f", 1, "A", None), ("f", 3, None, 1.0)]


def _fill_input(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, station string, v double")


def _brute_fills(rows):
    by_file: dict = {}
    for f, ln, st, v in rows:
        by_file.setdefault(f, []).append((ln, st, v))
    ff, bf = {}, {}
    for f, lines in by_file.items():
        lines.sort()
        last: dict = {}
        for ln, st, v in lines:
            if v is not None:
                last[st] = v
            ff[(f, ln)] = v if v is not None else last.get(st)
        nxt = None
        for ln, _st, _v in reversed(lines):
            if ff[(f, ln)] is not None:
                nxt = ff[(f, ln)]
            bf[(f, ln)] = ff[(f, ln)] if ff[(f, ln)] is not None else nxt
    return ff, bf


def _idw_input(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, lat double, lon double, v double")


def _brute_idw(rows, k=3, eps=1e-5, min_known=11):
    out = {}
    for f in {r[0] for r in rows}:
        lines = [r for r in rows if r[0] == f]
        known = [r for r in lines if r[2] is not None and r[3] is not None and r[4] is not None]
        for _, ln, la, lo, v in lines:
            if v is not None:
                continue
            if len(known) < min_known or la is None or lo is None:
                out[(f, ln)] = 0.0
                continue
            near = sorted(known, key=lambda r: (math.sqrt((la - r[2]) ** 2 + (lo - r[3]) ** 2), r[1]))[:k]
            ws = [1 / (math.sqrt((la - r[2]) ** 2 + (lo - r[3]) ** 2) + eps) for r in near]
            out[(f, ln)] = max(0.0, sum(w * r[4] for w, r in zip(ws, near)) / sum(ws))
    return out


def test_detect_metric_skips_flag_column(spark):
    header = ["SlNo", "Station", "Latitude", "Longitude", "Is_DischargeDataAvailable", "Data Acquisition Time", "River Water Level Telemetry Hourly (meter)"]
    cat = spark.createDataFrame([("rwl_x.csv", 500, header)], "file_name string, size_bytes long, header array<string>")
    row = detect_metric(cat, MASTER_METRICS).collect()[0]
    assert row["metric"] == "Water_Level_m"
    assert row["measure_column"] == "River Water Level Telemetry Hourly (meter)"


def test_merge_and_widen_records(spark):
    # Attribute records made up for the test: a repeated key, a null value and a missing key.
    feats = spark.createDataFrame(
        [
            ("arc", 1, [("a", "1"), ("b", "x"), ("a", None)]),
            ("arc", 2, [("b", "y"), ("c", "z")]),
            ("arc", 3, []),
        ],
        "archive_name string, record_no long, attrs array<struct<key:string,value:string>>",
    )
    merged = sorted(tuple(r) for r in merge_record_keys(feats).collect())
    assert merged == [("arc", 1, "a", None, 1), ("arc", 1, "b", "x", 2), ("arc", 2, "b", "y", 1), ("arc", 2, "c", "z", 2)]
    wide = sorted(tuple(r) for r in widen_records(feats).collect())
    assert [r for r in wide if r[1] == 2] == [("arc", 2, 1, "a", None), ("arc", 2, 2, "b", "y"), ("arc", 2, 3, "c", "z")]
    assert len(wide) == 9


def test_spread_lines_only_when_the_scan_has_fewer_splits_than_cores(spark, tmp_path):
    from hydrotidy.sources.tables import spread_lines

    cores = spark.sparkContext.defaultParallelism
    one_file = str(tmp_path / "one")
    spark.range(1000).selectExpr("'f' AS file_name", "id AS line_no").coalesce(1).write.parquet(one_file)
    small = spark.read.parquet(one_file)
    spread = spread_lines(small, ("file_name", "line_no"))
    assert spread.rdd.getNumPartitions() == cores
    assert sorted(r.line_no for r in spread.collect()) == list(range(1000))

    many_files = str(tmp_path / "many")
    spark.range(1000).selectExpr("'f' AS file_name", "id AS line_no").repartition(cores * 2).write.parquet(many_files)
    wide = spark.read.parquet(many_files)
    assert spread_lines(wide, ("file_name", "line_no")) is wide


def test_repeated_line_counts_equal_brute_force(spark):
    from collections import Counter

    from hydrotidy.operators.profile import repeated_line_counts

    # Made-up lines: swapped nulls, empty text against null, exact repeats and a file with none.
    rows = [
        ("a", 1, "x", None), ("a", 2, None, "x"), ("a", 3, "x", None), ("a", 4, "", None),
        ("a", 5, None, None), ("a", 6, None, None), ("a", 7, None, None), ("b", 1, "x", "y"), ("b", 2, "y", "x"),
    ]
    rnd = random.Random(7)
    rows += [("c", i, rnd.choice(["p", "q", None]), rnd.choice(["1", "1.0", None])) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, u string, w string")
    want = {}
    for f in {r[0] for r in rows}:
        counts = Counter((r[2], r[3]) for r in rows if r[0] == f)
        want[f] = sum(n - 1 for n in counts.values())
    got = {r["file_name"]: r["duplicate_lines"] for r in repeated_line_counts(df).collect()}
    assert got == want
    assert want["a"] == 3 and want["b"] == 0
