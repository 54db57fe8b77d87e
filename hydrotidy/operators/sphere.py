"""The nearest site on a sphere for every place, without comparing all of them.

Places become points on the unit sphere, where straight distances rise with great-circle distances and neither poles nor
the date line need care. The sites' points stand in cubes that split into 4 x 4 x 4 smaller ones, level by level. A search
goes down these levels: of the cubes still open to a place it looks at the smaller ones within. The nearest site is no
farther than one sample site of any cube, and no nearer than the box around a cube's points; so all cubes whose box lies
beyond the nearest sample are dropped. Far places take no more steps than near ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrotidy.session import cut_lineage

EARTH_RADIUS_KM = 6371.0
# Cubes of the last level are 50 metres wide on Earth.
LEVELS = 9
SPLIT = 4
AXES = ("x", "y", "z")
# Rounding of a straight distance on the unit sphere, amply: 6 millimetres on Earth.
MARGIN = 1e-9


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Distance along the surface, by the haversine formula; coordinates in degrees."""
    rise, run = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    h = rise * rise + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * run * run
    return 2 * radius_km * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _with_point(places: DataFrame) -> DataFrame:
    """Add the place's point on the unit sphere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def _cube(level: int) -> Column:
    """Number of the cube that holds a point, on a level."""
    side = SPLIT**level
    at = [F.least(F.floor((F.col(a) + 1) / 2 * side), F.lit(side - 1)).cast("long") for a in AXES]
    return (at[0] * side + at[1]) * side + at[2]


def _cubes(points: DataFrame) -> DataFrame:
    """Every cube with sites, on all levels: its parent, the box around its points and one of them."""
    every = F.array(*(F.struct(F.lit(n).alias("level"), _cube(n - 1).alias("parent"), _cube(n).alias("cube")) for n in range(1, LEVELS + 1)))
    placed = points.select(F.explode(every).alias("at"), *AXES).select("at.*", *AXES)
    box = [f(a).alias(f"{side}_{a}") for a in AXES for side, f in (("low", F.min), ("high", F.max))]
    return placed.groupBy("level", "parent", "cube").agg(*box, F.min(F.struct(*AXES)).alias("sample"))


def nearest_sites(places: DataFrame, sites: DataFrame) -> DataFrame:
    """For every row of ``places`` (``lat, lon``), the nearest of ``sites`` (``id, lat, lon``): ``lat, lon, id, distance_km``.

    Coordinates are degrees. Ties go to the smallest id. Equal places give one row. Rows without an id or coordinate take
    no part; without sites there are no rows.
    """
    sites = sites.where("id is not null and lat is not null and lon is not null").groupBy("lat", "lon").agg(F.min("id").alias("id"))
    sites = cut_lineage(_with_point(sites).withColumn("cube", _cube(LEVELS)))
    cubes = cut_lineage(_cubes(sites))
    open_ = _with_point(places.select("lat", "lon").where("lat is not null and lon is not null").distinct()).withColumn("cube", _cube(0))
    of_place = Window.partitionBy("lat", "lon")
    for level in range(1, LEVELS + 1):
        inner = cubes.where(F.col("level") == level).drop("level").withColumnRenamed("cube", "inner")
        met = open_.join(inner, F.col("cube") == F.col("parent"))
        outside = [F.greatest(F.col(f"low_{a}") - F.col(a), F.col(a) - F.col(f"high_{a}"), F.lit(0.0)) for a in AXES]
        to_sample = [F.col(a) - F.col(f"sample.{a}") for a in AXES]
        length = lambda parts: F.sqrt(sum((p * p for p in parts), F.lit(0.0)))
        met = met.select("lat", "lon", *AXES, F.col("inner").alias("cube"), length(outside).alias("least"), length(to_sample).alias("most"))
        open_ = met.withColumn("bound", F.min("most").over(of_place)).where(F.col("least") <= F.col("bound") + MARGIN).drop("least", "most", "bound")
    last = sites.select("cube", "id", F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"))
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("site_lat"), F.col("site_lon"))
    found = open_.join(last, "cube").groupBy("lat", "lon").agg(F.min(F.struct(distance.alias("distance_km"), "id")).alias("best"))
    return found.select("lat", "lon", "best.id", "best.distance_km")
