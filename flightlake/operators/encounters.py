"""Close encounters: pairs of aircraft near each other in space, height and time.

A grid join instead of comparing all pairs. Every position falls in a cell of
10 s of receiver time by 2 nm by 2 nm: each cell is twice the matching
threshold in its dimension. A matching pair is then in the same cell or in
adjacent cells, and a point can only match across the boundary it lies closer
to. So one side keeps its home cell and the other side is copied to its home
cell plus, per dimension, the nearer neighbour: 2^3 = 8 copies, each pair is met
exactly once, and the exact distance, height and time tests run only inside a
cell. The horizontal cells lie on the plane of the equator, seen from above the
pole. Two points are never farther apart there than on the ground, so neither
the date line nor the poles need care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.geo import EARTH_RADIUS_KM, KM_TO_NM, haversine_km
from flightlake.functions.keys import with_aircraft
from flightlake.functions.times import generated_ts, micros

MAX_SECONDS = 5
MAX_NM = 1.0
MAX_FEET = 1000

# The horizontal bound as a share of the Earth's radius, with room for rounding.
_BOUND = MAX_NM / KM_TO_NM / EARTH_RADIUS_KM * 1.01
_WIDTH = {"t": 2 * MAX_SECONDS * 1_000_000, "x": 2 * _BOUND, "y": 2 * _BOUND}


def _cell(value: Column, width: float) -> tuple[Column, Column]:
    """(home cell, nearer neighbour cell) of a value for cells of ``width``."""
    scaled = value / F.lit(width)
    home = F.floor(scaled).cast("long")
    nearer = F.when(scaled - home < 0.5, home - 1).otherwise(home + 1)
    return home, nearer


def close_encounters(squitters: DataFrame) -> DataFrame:
    points = (
        with_aircraft(squitters)
        .where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("altitude").isNotNull())
        .select("aircraft", generated_ts().alias("ts"), "generated_date", "lat", "lon", "altitude")
        .where(F.col("ts").isNotNull())
        .distinct()
    )
    lat, lon = F.radians("lat"), F.radians("lon")
    coords = {"t": micros(F.col("ts")), "x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon)}
    cells = {}
    for dim, expr in coords.items():
        cells[dim] = _cell(expr, _WIDTH[dim])
    home = points.select("*", *[cells[d][0].alias(f"c{d}") for d in coords])
    copies = points.select(
        "*",
        *[F.array(cells[d][0], cells[d][1]).alias(f"k{d}") for d in coords],
    )
    for d in coords:
        copies = copies.withColumn(f"c{d}", F.explode(f"k{d}")).drop(f"k{d}")
    a = home.alias("a")
    b = copies.alias("b")
    key = [F.col(f"a.c{d}") == F.col(f"b.c{d}") for d in coords]
    cond = key[0] & key[1] & key[2] & (F.col("a.aircraft") < F.col("b.aircraft"))
    pairs = a.join(b, cond, "inner")
    dist = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon")) * KM_TO_NM
    dt = F.abs(micros(F.col("a.ts")) - micros(F.col("b.ts")))
    matched = pairs.select(
        F.col("a.aircraft").alias("aircraft_a"),
        F.col("b.aircraft").alias("aircraft_b"),
        F.col("a.generated_date").alias("day"),
        F.col("a.ts").alias("ts"),
        dist.alias("d"),
        dt.alias("dt"),
        F.abs(F.col("a.altitude") - F.col("b.altitude")).alias("dz"),
    ).where((F.col("dt") <= MAX_SECONDS * 1_000_000) & (F.col("d") < MAX_NM) & (F.col("dz") < MAX_FEET))
    return matched.groupBy("aircraft_a", "aircraft_b", "day").agg(
        F.min("ts").alias("first_time"),
        F.min("d").alias("min_distance_nm"),
        F.count(F.lit(1)).alias("matches"),
    )


# Reference SQL (DuckDB): the plain pairwise definition, for small tables.
CLOSE_ENCOUNTERS_SQL = """
WITH p AS (SELECT DISTINCT upper(hex_ident) AS a, generated_date + CAST(generated_time AS TIME) AS ts,
                  generated_date AS day, lat, lon, altitude
           FROM squitters WHERE hex_ident <> '' AND lat IS NOT NULL AND lon IS NOT NULL
             AND altitude IS NOT NULL),
     m AS (SELECT x.a AS aircraft_a, y.a AS aircraft_b, x.day, x.ts,
                  2 * 6371.0088 * asin(sqrt(least(1.0,
                    pow(sin((radians(y.lat) - radians(x.lat)) / 2), 2)
                    + cos(radians(x.lat)) * cos(radians(y.lat))
                      * pow(sin((radians(y.lon) - radians(x.lon)) / 2), 2)))) * 0.539956803 AS d
           FROM p x JOIN p y ON x.a < y.a
            AND abs(epoch_us(x.ts) - epoch_us(y.ts)) <= 5000000
            AND abs(x.altitude - y.altitude) < 1000
            AND abs(x.lat - y.lat) < 0.02)
SELECT aircraft_a, aircraft_b, day, min(ts) AS first_time, min(d) AS min_distance_nm, count(*) AS matches
FROM m WHERE d < 1 GROUP BY 1, 2, 3
"""
