"""Nearest sites against a search over all pairs, with poles, the date line, far places and ties. Places are made up."""

from __future__ import annotations

import math
import random

from hydrotidy.operators.sphere import nearest_sites


def km(a: tuple, b: tuple) -> float:
    (lat1, lon1), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_equals_a_search_over_all_pairs(spark):
    rng = random.Random(2)
    spread = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(60)]
    cluster = [(20 + rng.random() / 1000, 78 + rng.random() / 1000) for _ in range(200)]
    sites = [(i, *p) for i, p in enumerate([*cluster, *spread[:30], (90.0, 10.0), (0.0, 179.99), (1.0, 50.0), (-1.0, 50.0), (1.0, 50.0)])]
    places = [*spread[30:], *cluster[:20], (89.9, -100.0), (0.0, -179.99), (0.0, 50.0), (-20.0, -102.0), (20.0, 78.0), (20.0, 78.0)]
    found = nearest_sites(
        spark.createDataFrame([*places, (None, 1.0)], "lat double, lon double"),
        spark.createDataFrame([*sites, (999, None, 78.0), (None, 20.0, 78.0)], "id long, lat double, lon double"),
    )
    rows = {(r["lat"], r["lon"]): (r["id"], r["distance_km"]) for r in found.collect()}
    assert rows.keys() == set(places)
    for place, (site, distance) in rows.items():
        least = min(km(place, s[1:]) for s in sites)
        assert abs(distance - least) < 1e-6
        assert site == min(s[0] for s in sites if km(place, s[1:]) < least + 1e-6)


def test_without_sites_there_are_no_rows(spark):
    places = spark.createDataFrame([(1.0, 2.0)], "lat double, lon double")
    assert nearest_sites(places, places.selectExpr("1 as id", "lat", "lon").limit(0)).count() == 0
