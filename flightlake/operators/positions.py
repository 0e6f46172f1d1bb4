"""Position reports: last known positions, snapshots, closest approaches, ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.config import CORRECTED_RECEIVER, Receiver
from flightlake.functions.geo import KM_TO_MILES, KM_TO_NM, haversine_km
from flightlake.functions.keys import day_of, with_aircraft
from flightlake.schemas import SQUITTER_COLUMNS

POSITION_COLUMNS = ["hex_ident", "n_num", "parsed_time", "lat", "lon", "altitude"]


def _has_position(df: DataFrame) -> DataFrame:
    return df.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def _last_position(rows: DataFrame) -> DataFrame:
    """Per aircraft, the row with the greatest parsed_time.

    Ties go to the greatest generated date and time, then lat, then lon. A
    ``max`` over a struct led by the ordering keys is a partial aggregate,
    so even an aircraft sending a third of all rows is reduced per task
    before anything is shuffled.
    """
    best = F.max(
        F.struct("parsed_time", "generated_date", "generated_time", "lat", "lon", "n_num", "altitude")
    )
    return (
        with_aircraft(_has_position(rows))
        .groupBy("aircraft")
        .agg(best.alias("b"))
        .select(
            F.col("aircraft").alias("hex_ident"),
            F.col("b.n_num").alias("n_num"),
            F.col("b.parsed_time").alias("parsed_time"),
            F.col("b.lat").alias("lat"),
            F.col("b.lon").alias("lon"),
            F.col("b.altitude").alias("altitude"),
        )
    )


def latest_positions(squitters: DataFrame) -> DataFrame:
    """The last known position of every aircraft, for a live map."""
    return _last_position(squitters)


def positions_as_of(squitters: DataFrame, instant: dt.datetime, lookback_minutes: int = 5) -> DataFrame:
    """Where every aircraft was at ``instant``: its last position in the lookback.

    Only rows with ``instant - lookback < parsed_time <= instant`` are read;
    the bound on ``parsed_time`` is pushed into the Parquet scan, and the
    date range on ``ingest_date`` lets day partitions be pruned.
    """
    start = instant - dt.timedelta(minutes=lookback_minutes)
    window = (F.col("parsed_time") > F.lit(start).cast("timestamp_ntz")) & (
        F.col("parsed_time") <= F.lit(instant).cast("timestamp_ntz")
    )
    days = F.col("ingest_date").between(F.lit(start.date()), F.lit(instant.date()))
    return _last_position(squitters.where(days & window))


def closest_approaches_daily(squitters: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC day's ``k`` closest distinct positions to the receiver.

    ``dense_rank`` ordered by the report keys and then every other column
    gives identical rows the same rank and distinct rows distinct ranks, so
    ``<= k`` keeps exactly the ``k`` closest distinct rows (with their copies)
    without a full DISTINCT over the table. Spark plans the rank filter with
    a partial window group limit before the shuffle, so each task sends only
    its own top rows per day.
    """
    keys = [
        F.col("distance_nm").asc(),
        F.col("parsed_time").asc(),
        F.col("hex_ident").asc(),
        F.col("altitude").asc_nulls_first(),
    ]
    others = [F.col(c).asc_nulls_first() for c in SQUITTER_COLUMNS if c not in ("distance_nm", "parsed_time", "hex_ident", "altitude")]
    w = Window.partitionBy("day").orderBy(*keys, *others)
    candidates = (
        squitters.where(F.col("distance_nm").isNotNull())
        .withColumn("day", day_of())
        .withColumn("_dr", F.dense_rank().over(w))
        .where(F.col("_dr") <= k)
        .drop("_dr")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("day").orderBy(*keys, *others))
    return candidates.select(
        "day", rank.cast("int").alias("rank"), "hex_ident", "parsed_time", "distance_nm", "altitude"
    )


def receiver_range_recompute(squitters: DataFrame, receiver: Receiver = CORRECTED_RECEIVER) -> DataFrame:
    """Every message's distance from a moved or corrected receiver position."""
    km = haversine_km(F.lit(receiver.lat), F.lit(receiver.lon), F.col("lat"), F.col("lon"))
    return (
        squitters.select("hex_ident", "parsed_time", "lat", "lon")
        .withColumn("_km", km)
        .select(
            "hex_ident",
            "parsed_time",
            "lat",
            "lon",
            (F.col("_km") * KM_TO_NM).alias("distance_nm"),
            (F.col("_km") * KM_TO_MILES).alias("distance_miles"),
        )
    )


# Reference SQL (DuckDB) ---------------------------------------------------------

LATEST_POSITIONS_SQL = """
SELECT hex_ident, n_num, parsed_time, lat, lon, altitude FROM (
  SELECT upper(hex_ident) AS hex_ident, n_num, parsed_time, lat, lon, altitude,
         row_number() OVER (PARTITION BY upper(hex_ident)
           ORDER BY parsed_time DESC, generated_date DESC, generated_time DESC, lat DESC, lon DESC,
                    n_num DESC NULLS LAST, altitude DESC NULLS LAST) AS rn
  FROM squitters WHERE hex_ident <> '' AND lat IS NOT NULL AND lon IS NOT NULL) WHERE rn = 1
"""

POSITIONS_AS_OF_SQL = """
SELECT hex_ident, n_num, parsed_time, lat, lon, altitude FROM (
  SELECT upper(hex_ident) AS hex_ident, n_num, parsed_time, lat, lon, altitude,
         row_number() OVER (PARTITION BY upper(hex_ident)
           ORDER BY parsed_time DESC, generated_date DESC, generated_time DESC, lat DESC, lon DESC,
                    n_num DESC NULLS LAST, altitude DESC NULLS LAST) AS rn
  FROM squitters WHERE hex_ident <> '' AND lat IS NOT NULL AND lon IS NOT NULL
    AND parsed_time > TIMESTAMP '2026-06-15 11:55:00' AND parsed_time <= TIMESTAMP '2026-06-15 12:00:00'
) WHERE rn = 1
"""

CLOSEST_APPROACHES_DAILY_SQL = """
SELECT day, CAST(rn AS INTEGER) AS rank, hex_ident, parsed_time, distance_nm, altitude FROM (
  SELECT CAST(parsed_time AS DATE) AS day, hex_ident, parsed_time, distance_nm, altitude,
         row_number() OVER (PARTITION BY CAST(parsed_time AS DATE)
           ORDER BY distance_nm, parsed_time, hex_ident, altitude NULLS FIRST) AS rn
  FROM (SELECT DISTINCT * FROM squitters WHERE distance_nm IS NOT NULL)) WHERE rn <= 10
"""

RECEIVER_RANGE_RECOMPUTE_SQL = """
WITH k AS (
  SELECT hex_ident, parsed_time, lat, lon,
         2 * 6371.0088 * asin(sqrt(least(1.0,
           pow(sin((radians(lat) - radians(39.62)) / 2), 2)
           + cos(radians(39.62)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(-98.05)) / 2), 2))))
           AS km
  FROM squitters)
SELECT hex_ident, parsed_time, lat, lon,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN km * 0.539956803 END AS distance_nm,
       CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN km * 0.621371192 END AS distance_miles
FROM k
"""
