"""Traffic reports: counts and extremes per day, hour, type, band and cell.

All are single aggregations with map-side partial aggregation, so a hot
aircraft or a busy day costs one hash-map entry per task before the shuffle;
exact distinct counts are planned by Spark as a two-level aggregate. Extremes
with tie-breaks use ``max``/``min`` of a struct whose leading fields are the
ordering keys, which is also partial and needs no window or sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.config import HOME_RECEIVER, Receiver
from flightlake.functions.geo import initial_bearing_deg
from flightlake.functions.keys import aircraft_or_null, day_of, with_aircraft


def aircraft_daily_summary(squitters: DataFrame) -> DataFrame:
    """Per aircraft and UTC day: messages, arrival span, top altitude and range."""
    return (
        with_aircraft(squitters)
        .groupBy(F.col("aircraft").alias("hex_ident"), day_of().alias("day"))
        .agg(
            F.max("n_num").alias("n_num"),
            F.count(F.lit(1)).alias("messages"),
            F.min("parsed_time").alias("first_seen"),
            F.max("parsed_time").alias("last_seen"),
            F.max("altitude").alias("max_altitude"),
            F.max("distance_nm").alias("max_distance_nm"),
        )
    )


def daily_traffic(squitters: DataFrame) -> DataFrame:
    """Messages and distinct aircraft per UTC day and transmission type."""
    return squitters.groupBy(day_of().alias("day"), "transmission_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(aircraft_or_null()).alias("aircraft"),
    )


def traffic_rollup(squitters: DataFrame) -> DataFrame:
    """Messages per (day, type), per day and overall, in one ROLLUP aggregate."""
    rolled = squitters.rollup("ingest_date", "transmission_type").agg(
        F.count(F.lit(1)).alias("messages"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("type"))
        .when(F.col("_gid") == 1, F.lit("day"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(
        level.alias("level"), "ingest_date", F.col("transmission_type").cast("int"), "messages"
    )


def hourly_message_rate(squitters: DataFrame) -> DataFrame:
    """Average messages per UTC hour of day across the days that hour was seen."""
    return (
        squitters.groupBy(F.hour("parsed_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(day_of()).alias("days"),
        )
        .withColumn("per_day", F.col("messages") / F.col("days"))
    )


def max_range_daily(squitters: DataFrame) -> DataFrame:
    """Each UTC day's farthest reception and the message that set it.

    Ties: earliest arrival, then least address.
    """
    best = F.min(
        F.struct(
            (-F.col("distance_nm")).alias("neg"),
            F.col("parsed_time"),
            F.col("hex_ident"),
            F.col("lat"),
            F.col("lon"),
        )
    )
    return (
        squitters.where(F.col("distance_nm").isNotNull())
        .groupBy(day_of().alias("day"))
        .agg(best.alias("b"))
        .select(
            "day",
            (-F.col("b.neg")).alias("max_distance_nm"),
            F.col("b.hex_ident").alias("hex_ident"),
            F.col("b.parsed_time").alias("parsed_time"),
            F.col("b.lat").alias("lat"),
            F.col("b.lon").alias("lon"),
        )
    )


def range_by_bearing(squitters: DataFrame, receiver: Receiver = HOME_RECEIVER) -> DataFrame:
    """Positions and farthest distance per 10-degree bearing sector."""
    bearing = initial_bearing_deg(receiver.lat, receiver.lon, F.col("lat"), F.col("lon"))
    return (
        squitters.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(F.floor(bearing / 10).cast("int").alias("sector"))
        .agg(F.count(F.lit(1)).alias("positions"), F.max("distance_nm").alias("max_distance_nm"))
    )


def position_heatmap(squitters: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """Positions and distinct aircraft per lat/lon cell (0.1 degree by default)."""
    return (
        squitters.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .groupBy(
            F.floor(F.col("lat") * cells_per_degree).cast("long").alias("lat_cell"),
            F.floor(F.col("lon") * cells_per_degree).cast("long").alias("lon_cell"),
        )
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.count_distinct(aircraft_or_null()).alias("aircraft"),
        )
    )


def altitude_band_counts(squitters: DataFrame, band_ft: int = 5000) -> DataFrame:
    """Messages and aircraft per UTC day and altitude band."""
    band = (F.floor(F.col("altitude") / band_ft) * band_ft).cast("int")
    return (
        squitters.where(F.col("altitude").isNotNull())
        .groupBy(day_of().alias("day"), band.alias("band"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(aircraft_or_null()).alias("aircraft"),
        )
    )


def top_aircraft_by_messages(squitters: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` aircraft with the most messages, ranked 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task
    (TakeOrderedAndProject), so only ``k`` rows per partition move.
    """
    counts = (
        with_aircraft(squitters)
        .groupBy(F.col("aircraft").alias("hex_ident"))
        .agg(F.count(F.lit(1)).alias("messages"), F.max("n_num").alias("n_num"))
    )
    top = counts.orderBy(F.col("messages").desc(), F.col("hex_ident").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("hex_ident").asc()))
    return top.select(rank.cast("int").alias("rank"), "hex_ident", "n_num", "messages")


def non_us_aircraft(squitters: DataFrame) -> DataFrame:
    """Aircraft none of whose messages maps to a US tail number."""
    return (
        with_aircraft(squitters)
        .groupBy(F.col("aircraft").alias("hex_ident"))
        .agg(
            F.max("n_num").alias("_any_tail"),
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("generated_date").alias("days"),
            F.min("parsed_time").alias("first_seen"),
            F.max("parsed_time").alias("last_seen"),
        )
        .where(F.col("_any_tail").isNull())
        .drop("_any_tail")
    )


def hex_case_conflicts(squitters: DataFrame) -> DataFrame:
    """Addresses stored under more than one letter case."""
    return (
        with_aircraft(squitters)
        .groupBy(F.col("aircraft").alias("hex_ident"))
        .agg(
            F.count_distinct(F.col("hex_ident")).alias("spellings"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("hex_ident") != F.col("aircraft")).alias("lower_rows"),
        )
        .where(F.col("spellings") > 1)
    )


def new_aircraft_daily(squitters: DataFrame) -> DataFrame:
    """Each aircraft's first UTC day, its messages that day, and its tail number.

    Two partial aggregates (per aircraft-day, then per aircraft) instead of a
    window, so a hot aircraft never lands whole on one task.
    """
    per_day = (
        with_aircraft(squitters)
        .groupBy("aircraft", day_of().alias("day"))
        .agg(F.count(F.lit(1)).alias("messages"), F.max("n_num").alias("n_num"))
    )
    return (
        per_day.groupBy(F.col("aircraft").alias("hex_ident"))
        .agg(F.min(F.struct("day", "messages")).alias("first"), F.max("n_num").alias("n_num"))
        .select(
            "hex_ident",
            F.col("first.day").alias("first_day"),
            F.col("first.messages").alias("messages_first_day"),
            "n_num",
        )
    )


def emergency_events(squitters: DataFrame) -> DataFrame:
    """Messages declaring an emergency by flag or by squawk 7500/7600/7700.

    Squawk holds the octal digits read as decimal, so the codes compare as
    written.
    """
    cond = (F.col("emergency") == -1) | F.col("squawk").isin(7500, 7600, 7700)
    return squitters.where(cond).select(
        "hex_ident", "n_num", "parsed_time", "squawk", "emergency", "altitude", "lat", "lon"
    )


# Reference SQL (DuckDB) ---------------------------------------------------------

AIRCRAFT_DAILY_SUMMARY_SQL = """
SELECT upper(hex_ident) AS hex_ident, CAST(parsed_time AS DATE) AS day, max(n_num) AS n_num,
       count(*) AS messages, min(parsed_time) AS first_seen, max(parsed_time) AS last_seen,
       max(altitude) AS max_altitude, max(distance_nm) AS max_distance_nm
FROM squitters WHERE hex_ident <> '' GROUP BY 1, 2
"""

DAILY_TRAFFIC_SQL = """
SELECT CAST(parsed_time AS DATE) AS day, transmission_type, count(*) AS messages,
       count(DISTINCT CASE WHEN hex_ident <> '' THEN upper(hex_ident) END) AS aircraft
FROM squitters GROUP BY 1, 2
"""

TRAFFIC_ROLLUP_SQL = """
SELECT 'type' AS level, ingest_date, transmission_type, count(*) AS messages
FROM squitters GROUP BY ingest_date, transmission_type
UNION ALL
SELECT 'day', ingest_date, NULL, count(*) FROM squitters GROUP BY ingest_date
UNION ALL
SELECT 'all', NULL, NULL, count(*) FROM squitters
"""

HOURLY_MESSAGE_RATE_SQL = """
SELECT CAST(hour(parsed_time) AS INTEGER) AS hour, count(*) AS messages,
       count(DISTINCT CAST(parsed_time AS DATE)) AS days,
       count(*) / count(DISTINCT CAST(parsed_time AS DATE)) AS per_day
FROM squitters GROUP BY 1
"""

MAX_RANGE_DAILY_SQL = """
SELECT day, distance_nm AS max_distance_nm, hex_ident, parsed_time, lat, lon FROM (
  SELECT CAST(parsed_time AS DATE) AS day, distance_nm, hex_ident, parsed_time, lat, lon,
         row_number() OVER (PARTITION BY CAST(parsed_time AS DATE)
                            ORDER BY distance_nm DESC, parsed_time, hex_ident, lat, lon) AS rn
  FROM squitters WHERE distance_nm IS NOT NULL) WHERE rn = 1
"""

RANGE_BY_BEARING_SQL = """
WITH p AS (
  SELECT distance_nm,
         degrees(atan2(sin(radians(lon) - radians(-98.3)) * cos(radians(lat)),
                       cos(radians(39.5)) * sin(radians(lat))
                       - sin(radians(39.5)) * cos(radians(lat)) * cos(radians(lon) - radians(-98.3))))
           AS b
  FROM squitters WHERE lat IS NOT NULL AND lon IS NOT NULL)
SELECT CAST(floor(((b + 360) - 360 * floor((b + 360) / 360)) / 10) AS INTEGER) AS sector,
       count(*) AS positions, max(distance_nm) AS max_distance_nm
FROM p GROUP BY 1
"""

POSITION_HEATMAP_SQL = """
SELECT CAST(floor(lat * 10) AS BIGINT) AS lat_cell, CAST(floor(lon * 10) AS BIGINT) AS lon_cell,
       count(*) AS positions,
       count(DISTINCT CASE WHEN hex_ident <> '' THEN upper(hex_ident) END) AS aircraft
FROM squitters WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2
"""

ALTITUDE_BAND_COUNTS_SQL = """
SELECT CAST(parsed_time AS DATE) AS day, CAST(floor(altitude / 5000) * 5000 AS INTEGER) AS band,
       count(*) AS messages,
       count(DISTINCT CASE WHEN hex_ident <> '' THEN upper(hex_ident) END) AS aircraft
FROM squitters WHERE altitude IS NOT NULL GROUP BY 1, 2
"""

TOP_AIRCRAFT_BY_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, upper(hex_ident)) AS INTEGER) AS rank,
       upper(hex_ident) AS hex_ident, max(n_num) AS n_num, count(*) AS messages
FROM squitters WHERE hex_ident <> '' GROUP BY upper(hex_ident)
ORDER BY rank LIMIT 20
"""

NON_US_AIRCRAFT_SQL = """
SELECT upper(hex_ident) AS hex_ident, count(*) AS messages,
       count(DISTINCT generated_date) AS days, min(parsed_time) AS first_seen,
       max(parsed_time) AS last_seen
FROM squitters WHERE hex_ident <> '' GROUP BY 1 HAVING max(n_num) IS NULL
"""

HEX_CASE_CONFLICTS_SQL = """
SELECT upper(hex_ident) AS hex_ident, count(DISTINCT hex_ident) AS spellings, count(*) AS rows,
       count(*) FILTER (WHERE hex_ident <> upper(hex_ident)) AS lower_rows
FROM squitters WHERE hex_ident <> '' GROUP BY 1 HAVING count(DISTINCT hex_ident) > 1
"""

NEW_AIRCRAFT_DAILY_SQL = """
WITH d AS (SELECT upper(hex_ident) AS a, CAST(parsed_time AS DATE) AS day, count(*) AS n
           FROM squitters WHERE hex_ident <> '' GROUP BY 1, 2),
     f AS (SELECT a, min(day) AS first_day FROM d GROUP BY a),
     t AS (SELECT upper(hex_ident) AS a, max(n_num) AS n_num
           FROM squitters WHERE hex_ident <> '' GROUP BY 1)
SELECT f.a AS hex_ident, f.first_day, d.n AS messages_first_day, t.n_num
FROM f JOIN d ON d.a = f.a AND d.day = f.first_day JOIN t ON t.a = f.a
"""

EMERGENCY_EVENTS_SQL = """
SELECT hex_ident, n_num, parsed_time, squawk, emergency, altitude, lat, lon
FROM squitters WHERE emergency = -1 OR squawk IN (7500, 7600, 7700)
"""
