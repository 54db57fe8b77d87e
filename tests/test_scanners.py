"""Raw scanners on small hand-built files: KML and GeoJSON records, CSV binding."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from hydrotidy.sources import feed_csv


def _attrs(row):
    return [(a["key"], a["value"]) for a in row["attrs"]]


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as f:
        f.write(text)
    return path


def test_csv_scan_binds_by_name_and_numbers_lines(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-")
    # Made-up station files: the same columns in two orders, a header-only file, names with a space and a plus.
    a = _write(folder, "rainfall a (1).csv", 'Station,Data Acquisition Time,Rain (mm)\n"Gauge, North",01-01-2021 10:00,1.5\nWeir ,,NA\n')
    b = _write(folder, "rainfall+b.csv", 'Data Acquisition Time, Station ,Rain (mm)\n02-01-2021,"Say ""Hi""",-\n')
    c = _write(folder, "rainfall_c.csv", "Station,Data Acquisition Time,Rain (mm)\n")
    listed = spark.read.format("binaryFile").load(folder).select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"))
    headers = spark.createDataFrame(
        [
            (os.path.basename(a), ["Station", "Data Acquisition Time", "Rain (mm)"]),
            (os.path.basename(b), ["Data Acquisition Time", " Station ", "Rain (mm)"]),
            (os.path.basename(c), ["Station", "Data Acquisition Time", "Rain (mm)"]),
        ],
        "file_name string, header array<string>",
    )
    got = feed_csv.scan_feed_files(spark, listed.join(headers, "file_name"))
    rows = sorted((r["file_name"], r["line_no"], r["station"], r["acq_time"], r["reading"]) for r in got.collect())
    assert rows == [
        ("rainfall a (1).csv", 1, "Gauge, North", "01-01-2021 10:00", "1.5"),
        ("rainfall a (1).csv", 2, "Weir ", None, "NA"),
        ("rainfall+b.csv", 1, 'Say "Hi"', "02-01-2021", "-"),
    ]
    assert got.where(F.col("latitude").isNotNull()).count() == 0


def test_csv_line_numbers_follow_file_order_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-")
    lines = "".join(f"S{i % 7},{i:06d},{i}\n" for i in range(1, 20001))
    path = _write(folder, "rainfall_big.csv", "Station,Date,Rain\n" + lines)
    listed = spark.read.format("binaryFile").load(path).select("path", F.lit("rainfall_big.csv").alias("file_name"))
    catalog = listed.withColumn("header", F.array(F.lit("Station"), F.lit("Date"), F.lit("Rain")))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = feed_csv.scan_feed_files(spark, catalog)
        assert got.count() == 20000
        assert got.where(F.col("line_no") != F.col("reading").cast("long")).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_csv_header_spanning_lines_reads_in_multi_line_mode(spark):
    folder = tempfile.mkdtemp(prefix="feed-csv-")
    # Made-up files whose header quotes a name over two physical lines, one with LF and one with CR LF line ends.
    head = 'Station,"Data Acquisition\r\nTime",Rain (mm)'
    body = ['Gauge A,01-01-2021 10:00,1.5', '"Gauge ""B""",01-01-2021 11:00,', 'Gauge C,01-01-2021 12:00,2']
    lf = _write(folder, "rainfall_lf.csv", head + "\n" + "\n".join(body) + "\n")
    crlf = _write(folder, "rainfall_crlf.csv", head + "\r\n" + "\r\n".join(body) + "\r\n")
    header = ["Station", "Data Acquisition\r\nTime", "Rain (mm)"]
    listed = spark.read.format("binaryFile").load([lf, crlf]).select("path", F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"))
    got = feed_csv.scan_feed_files(spark, listed.withColumn("header", F.array(*[F.lit(h) for h in header])))
    rows = sorted((r["file_name"], r["line_no"], r["station"], r["acq_time"], r["reading"]) for r in got.collect())
    expected = [(1, "Gauge A", "01-01-2021 10:00", "1.5"), (2, 'Gauge "B"', "01-01-2021 11:00", None), (3, "Gauge C", "01-01-2021 12:00", "2")]
    assert rows == sorted([("rainfall_crlf.csv", *e) for e in expected] + [("rainfall_lf.csv", *e) for e in expected])


def test_listing_reads_headers_from_first_bytes_and_feeds_the_scan(spark):
    from hydrotidy.sources import listing

    folder = tempfile.mkdtemp(prefix="raw-folder-")
    # Made-up raw folder: two station files with padded and multi-line header names, and an archive.
    _write(folder, "rainfall_a.csv", ' Station ,"Data Acquisition\r\nTime",Rain (mm)\nG1,01-01-2021 10:00,1.5\nG2,01-01-2021 11:00,2\n')
    _write(folder, "rwl_b.csv", "Station,Date,Level\nW1,02-01-2021,3.25\n")
    with open(os.path.join(folder, "wb_x.kml"), "w") as f:
        f.write("<kml></kml>")
    cat = listing.list_raw_files(spark, folder)
    rows = {r["file_name"]: r for r in cat.collect()}
    assert set(rows) == {"rainfall_a.csv", "rwl_b.csv", "wb_x.kml"}
    assert rows["rainfall_a.csv"]["header"] == [" Station ", "Data Acquisition\r\nTime", "Rain (mm)"]
    assert rows["wb_x.kml"]["header"] is None and rows["wb_x.kml"]["size_bytes"] == 11
    lines = feed_csv.scan_feed_files(spark, cat)
    got = sorted((r["file_name"], r["line_no"], r["station"], r["acq_time"], r["reading"]) for r in lines.collect())
    assert got == [
        ("rainfall_a.csv", 1, "G1", "01-01-2021 10:00", "1.5"),
        ("rainfall_a.csv", 2, "G2", "01-01-2021 11:00", "2"),
        ("rwl_b.csv", 1, "W1", "02-01-2021", "3.25"),
    ]


RIVER_HEADER = (
    "SlNo,Station,Agency,State LGD Code,State,District LGD Code,District,Tehsil,Block,Village,River,Basin,Tributary,"
    "Local River,Latitude,Longitude,Is_DischargeDataAvailable,River Water Level Telemetry Hourly (meter),MeanSeaLevel,Data Acquisition Time"
)


def test_a_header_of_any_length_is_read_whole(spark):
    from hydrotidy.sources import listing

    folder = tempfile.mkdtemp(prefix="wide-feed-")
    names = [f"made up column {i} " + "x" * 80 for i in range(2000)]
    _write(folder, "rainfall_wide.csv", ",".join(names) + "\n" + ",".join("1" for _ in names) + "\n")
    assert listing.list_raw_files(spark, folder).collect()[0]["header"] == names
