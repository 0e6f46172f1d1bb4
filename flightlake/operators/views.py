"""The five query views over the stored tables.

Each is a plain ``DataFrame -> DataFrame`` function, published to SQL by
:mod:`flightlake.plans.catalog`. Filters are written so Catalyst pushes them
into the Parquet scan (``lat >= 0``, ``callsign != ''``), and the joins use
equality keys so they plan as hash joins, never nested loops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.schemas import MESSAGE_VIEW_COLUMNS

LOCATION_COLUMNS = ["hex_ident", "n_num", "parsed_time", "lon", "lat", "altitude", "distance_nm"]


def locations(squitters: DataFrame, include_south: bool = False) -> DataFrame:
    """Positions in the northern hemisphere (``lat >= 0``), rows as stored.

    NULL latitudes are dropped with the southern ones; ``include_south``
    keeps every row that has a latitude.
    """
    cond = F.col("lat").isNotNull() if include_south else F.col("lat") >= 0
    return squitters.where(cond).select(*LOCATION_COLUMNS)


def callsigns(squitters: DataFrame) -> DataFrame:
    """First and last sighting per exact callsign, address, tail and UTC day.

    Callsigns and addresses are grouped exactly as stored, so padding and
    letter case form separate groups; only NULL and '' callsigns are dropped.
    The aggregate is partial (map-side) then final, so a busy callsign never
    ships its rows to one task.
    """
    return (
        squitters.where(F.col("callsign") != "")
        .groupBy("callsign", "hex_ident", "n_num", F.to_date("parsed_time").alias("date_seen"))
        .agg(F.max("parsed_time").alias("last_seen"), F.min("parsed_time").alias("first_seen"))
    )


def arrival_day(squitters: DataFrame) -> Column:
    """The day of arrival: the partition column of stored messages, or the date of those without one."""
    return F.col("ingest_date") if "ingest_date" in squitters.columns else F.to_date("parsed_time")


def by_day(flight_log: DataFrame, squitters: DataFrame) -> DataFrame:
    """Closed logged flights with a tail, one row per ``_day`` that they touch.

    Days are limited to those on which messages arrived, so an end time typed
    centuries ahead does not multiply the row. The days come from ``ingest_date``,
    which stored tables are partitioned by, so no message is read for them.
    """
    day = arrival_day(squitters)
    heard = squitters.agg(F.min(day).alias("_from"), F.max(day).alias("_to"))
    # One row: the span of the stored messages.
    closed = flight_log.where(F.col("n_num_log").isNotNull() & (F.col("start_time") < F.col("end_time")))
    first = F.greatest(F.to_date("start_time"), F.col("_from"))
    last = F.least(F.to_date("end_time"), F.col("_to"))
    spans = closed.join(F.broadcast(heard)).where((first <= last) & F.col("_from").isNotNull())
    return spans.withColumn("_day", F.explode(F.sequence(first, last))).drop("_from", "_to")


def during_flight(tail: Column, time: Column, day: Column) -> Column:
    """Whether a message of the given day was sent during a flight of :func:`by_day`; both bounds are exclusive."""
    return (
        (tail == F.col("n_num_log"))
        & (day == F.col("_day"))
        & (time > F.col("start_time"))
        & (time < F.col("end_time"))
    )


def log_view(squitters: DataFrame, flight_log: DataFrame) -> DataFrame:
    """Messages sent during each logged flight, oldest first.

    Inner interval join on the exact tail number with both bounds exclusive;
    a message inside two overlapping flights appears twice. Flights are cut
    into their days, so a message meets only flights of its own tail and day.
    """
    flights = by_day(flight_log.select("n_num_log", "start_time", "end_time"), squitters).alias("f")
    s = squitters.where(F.col("n_num").isNotNull()).withColumn("ingest_date", arrival_day(squitters)).alias("s")
    joined = s.join(flights, during_flight(F.col("s.n_num"), F.col("s.parsed_time"), F.col("s.ingest_date")))
    return joined.select(*[F.col(f"s.{c}") for c in MESSAGE_VIEW_COLUMNS]).orderBy(
        F.col("parsed_time").asc_nulls_last()
    )


def most_seen(squitters: DataFrame) -> DataFrame:
    """Tail numbers by the number of distinct receiver dates they were heard on.

    NULL is one group (all non-US aircraft together). Highest count first.
    """
    return (
        squitters.groupBy("n_num")
        .agg(F.count_distinct("generated_date").alias("count"))
        .orderBy(F.col("count").desc())
    )


def tracked_planes(squitters: DataFrame, plane_tracker: DataFrame) -> DataFrame:
    """Messages of aircraft on the active watchlist, newest first.

    ``n_num_tracked`` is unique, so a left-semi join returns exactly the rows
    of the inner join without widening them.
    """
    active = plane_tracker.where(F.col("active")).select(F.col("n_num_tracked").alias("n_num"))
    return (
        squitters.join(active, "n_num", "left_semi")
        .select(*MESSAGE_VIEW_COLUMNS)
        .orderBy(F.col("parsed_time").desc_nulls_first())
    )


# Reference SQL (DuckDB) for the views, over tables registered under their names.

LOCATIONS_SQL = """
SELECT hex_ident, n_num, parsed_time, lon, lat, altitude, distance_nm
FROM squitters WHERE lat >= 0
"""

CALLSIGNS_SQL = """
SELECT callsign, hex_ident, n_num, CAST(parsed_time AS DATE) AS date_seen,
       max(parsed_time) AS last_seen, min(parsed_time) AS first_seen
FROM squitters WHERE callsign <> ''
GROUP BY callsign, hex_ident, n_num, CAST(parsed_time AS DATE)
"""

LOG_VIEW_SQL = """
SELECT s.hex_ident, s.n_num, s.altitude, s.ground_speed, s.track, s.lat, s.lon, s.distance_nm,
       s.vertical_rate, s.squawk, s.emergency, s.spi, s.is_on_ground, s.generated_date,
       s.generated_time, s.parsed_time
FROM squitters s JOIN flight_log f
  ON s.parsed_time > f.start_time AND s.parsed_time < f.end_time AND s.n_num = f.n_num_log
ORDER BY s.parsed_time
"""

MOST_SEEN_SQL = """
SELECT n_num, count(DISTINCT generated_date) AS "count"
FROM squitters GROUP BY n_num ORDER BY 2 DESC
"""

TRACKED_PLANES_SQL = """
SELECT s.hex_ident, s.n_num, s.altitude, s.ground_speed, s.track, s.lat, s.lon, s.distance_nm,
       s.vertical_rate, s.squawk, s.emergency, s.spi, s.is_on_ground, s.generated_date,
       s.generated_time, s.parsed_time
FROM squitters s JOIN plane_tracker t ON s.n_num = t.n_num_tracked AND t.active
ORDER BY s.parsed_time DESC
"""
