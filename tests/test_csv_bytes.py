"""Whole CSV files read from bytes, against a reader that walks them character by character. All files are made up."""

from __future__ import annotations

import random

import pytest

from hydrotidy.sources.csv_bytes import scan_csv_bytes


def cells_by_hand(name: str, content: bytes | None) -> list[tuple]:
    """Every cell below the header, by one walk over the file."""
    text = (content or b"").decode("utf-8-sig")
    records, cells, cell, quoted, i = [], [], "", False, 0
    blank = True
    while i <= len(text):
        end = text.startswith("\r\n", i) * 2 or text.startswith("\n", i) * 1 or i == len(text)
        if i < len(text) and text[i] == '"':
            blank = False
            if quoted and text.startswith('""', i):
                cell, i = cell + '"', i + 1
            else:
                quoted = not quoted
        elif quoted and i < len(text):
            cell += text[i]
        elif end:
            if not blank:
                records.append([*cells, cell])
            cells, cell, blank = [], "", True
            i += int(end) - 1
        else:
            blank = False
            cells, cell = ([*cells, cell], "") if text[i] == "," else (cells, cell + text[i])
        i += 1
    header = records[0] if records else []
    return [(name, n, p + 1, column, (r[p] if p < len(r) else "") or None) for n, r in enumerate(records[1:], 1) for p, column in enumerate(header)]


FILES = [
    ("a.csv", '﻿Station,"Data\nTime",Level\r\n"A, ""x""\r\nB", 1 ,\r\n\r\nC\r\n'.encode()),
    ("carriage.csv", b'S,T\na\rb,"c\rd"\r\n\r"e",\r\n""""\n"","",more\nlast\r'),
    ("header.csv", b"Station,Level\n"),
    ("blank.csv", b"\n\r\n"),
    ("empty.csv", b""),
    ("null.csv", None),
    ("long.csv", b'S\n"' + b"x" * 20_000 + b'"\nNA\nNA'),
]


@pytest.mark.parametrize("range_bytes", [3, 7, 64, 1 << 20])
def test_cells_at_any_range_size(spark, range_bytes):
    rng = random.Random(range_bytes)
    pieces = ['"', '""', ",", "\n", "\r\n", "\r", "é", "水", "a", " "]
    made = []
    for k in range(40):
        cells = [["".join(rng.choices(pieces, k=rng.randrange(5))) for _ in range(3)] for _ in range(8)]
        body = "".join(",".join('"' + c.replace('"', '""') + '"' for c in row) + rng.choice(["\n", "\r\n"]) for row in cells)
        made.append((f"{k}.csv", body.encode()))
    files = [f for f in FILES + made if range_bytes > 3 or f[0] != "long.csv"]
    found = scan_csv_bytes(spark.createDataFrame(files, "file_name string, content binary"), range_bytes)
    assert sorted(map(tuple, found.collect()), key=str) == sorted((c for f in files for c in cells_by_hand(*f)), key=str)


def test_no_files(spark):
    assert scan_csv_bytes(spark.createDataFrame([], "file_name string, content binary")).count() == 0
