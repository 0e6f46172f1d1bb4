"""What aircraft and operators did: states per minute, take-offs, landings and go-arounds, flight numbers, coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.config import HOME_RECEIVER, Receiver
from flightlake.functions.geo import haversine_nm, initial_bearing_deg
from flightlake.functions.keys import with_aircraft
from flightlake.functions.times import epoch_bucket, micros, seconds_between
from flightlake.operators.ordered import ordered_scan, previous_row
from flightlake.operators.quality import generated_utc
from flightlake.operators.sessions import BUCKET_SECONDS, is_jump, position_steps

STATE_COLUMNS = (
    "n_num", "callsign", "position", "altitude", "ground_speed", "track", "vertical_rate", "squawk", "is_on_ground",
)
GAP_SECONDS = 30 * 60


def state_vectors(squitters: DataFrame, carry_minutes: int = 4) -> DataFrame:
    """One complete state per aircraft and minute with messages, joined from its sparse messages.

    Each value is the latest one known in the minute or the ``carry_minutes``
    before it. Messages are first reduced to one row per aircraft and minute;
    only those rows are searched for earlier values.
    """
    has_callsign = F.trim("callsign") != ""
    has_position = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    rows = (
        with_aircraft(squitters)
        .withColumn("t", generated_utc())
        .where(F.col("t").isNotNull())
        .withColumn("callsign", F.when(has_callsign, F.trim("callsign")))
        .withColumn("position", F.when(has_position, F.struct("lat", "lon")))
        .withColumn("minute", F.date_trunc("minute", "t").cast("timestamp_ntz"))
    )

    def latest(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("t", F.col(name).alias("value")))).alias(name)

    minutes = rows.groupBy("aircraft", "minute").agg(F.count(F.lit(1)).alias("messages"), *map(latest, STATE_COLUMNS))
    # An aircraft's hours are worked on apart, each with the minutes before it that reach into it.
    number = F.floor(micros(F.col("minute")) / F.lit(60_000_000))
    hours = F.sequence(F.floor(F.col("number") / 60), F.floor((F.col("number") + carry_minutes) / 60))
    spread = minutes.withColumn("number", number).withColumn("hour", F.explode(hours))
    up_to_now = Window.partitionBy("aircraft", "hour").orderBy("number").rangeBetween(-carry_minutes, 0)
    carried = spread.withColumns({c: F.max(c).over(up_to_now) for c in STATE_COLUMNS})
    states = carried.where(F.col("hour") == F.floor(F.col("number") / 60))
    values = [F.col(f"{c}.value").alias(c) for c in STATE_COLUMNS if c != "position"]
    place = [F.col("position.value.lat").alias("lat"), F.col("position.value.lon").alias("lon")]
    return states.select(
        F.col("aircraft").alias("hex_ident"), "minute", "messages", *values[:2], *place, *values[2:]
    )


def with_latest_position(events: DataFrame, rows: DataFrame, lookback_seconds: int = 300) -> DataFrame:
    """Adds ``_at``: the aircraft's latest position in the ``lookback_seconds`` up to each ``event_time``."""
    # A position at most one bucket old lies in the event's own bucket or the one before.
    bucket = epoch_bucket(F.col("event_time"), lookback_seconds)
    wanted = events.select("aircraft", "event_time", F.explode(F.array(bucket, bucket - 1)).alias("_bucket"))
    points = rows.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        "aircraft", "t", "lat", "lon", epoch_bucket(F.col("t"), lookback_seconds).alias("_bucket")
    )
    age = seconds_between(F.col("event_time"), F.col("t"))
    latest = (
        wanted.join(points, ["aircraft", "_bucket"])
        .where((age >= 0) & (age <= lookback_seconds))
        .groupBy("aircraft", "event_time")
        .agg(F.max(F.struct("t", "lat", "lon")).alias("_at"))
    )
    return events.join(latest, ["aircraft", "event_time"], "left")


def takeoffs_landings(squitters: DataFrame, lookback_seconds: int = 300) -> DataFrame:
    """Changes between ground and air at most 30 minutes apart, with the aircraft's latest position."""
    rows = with_aircraft(squitters).withColumn("t", generated_utc()).where(F.col("t").isNotNull())
    instants = (
        rows.where(F.col("is_on_ground").isNotNull())
        .groupBy("aircraft", "t")
        .agg(F.max(F.col("is_on_ground") != 0).alias("ground"))
        .withColumn("_bucket", epoch_bucket(F.col("t"), BUCKET_SECONDS))
    )
    changes = previous_row(instants, ["aircraft"], "_bucket", ["t", "ground"]).where(
        (F.col("_prev.ground") != F.col("ground")) & (seconds_between(F.col("t"), F.col("_prev.t")) <= GAP_SECONDS)
    )
    events = changes.select(
        "aircraft",
        F.col("t").alias("event_time"),
        F.when(F.col("ground"), "landing").otherwise("takeoff").alias("movement"),
        F.col("_prev.t").alias("before_time"),
    )
    return with_latest_position(events, rows, lookback_seconds).select(
        F.col("aircraft").alias("hex_ident"), "event_time", "movement", "before_time", "_at.lat", "_at.lon"
    )


def go_arounds(squitters: DataFrame, below_feet: int = 2500, rise_feet: int = 1000, minutes: int = 10) -> DataFrame:
    """Lowest points of approaches that were broken off: down low, then up again without touching the ground.

    The aircraft came down by ``rise_feet`` in the ``minutes`` before and climbed as
    much in the ``minutes`` after. Each hour of an aircraft is searched on its own,
    with the minutes around it, so its whole history is never sorted in one task.
    """
    reach = minutes * 60
    rows = with_aircraft(squitters).withColumn("t", generated_utc()).where(F.col("t").isNotNull())
    instants = rows.groupBy("aircraft", "t").agg(F.min("altitude").alias("low"), F.max(F.col("is_on_ground") != 0).alias("ground"))
    at = micros(F.col("t"))
    hours = F.array_distinct(F.array(*(F.floor((at + s * 1_000_000) / F.lit(BUCKET_SECONDS * 1_000_000)) for s in (-reach, 0, reach))))
    spread = instants.withColumns({"us": at, "own": epoch_bucket(F.col("t"), BUCKET_SECONDS)}).withColumn("hour", F.explode(hours))

    in_order = Window.partitionBy("aircraft", "hour").orderBy("us")
    before, after = in_order.rangeBetween(-reach * 1_000_000, -1), in_order.rangeBetween(1, reach * 1_000_000)
    around = in_order.rangeBetween(-reach * 1_000_000, reach * 1_000_000)
    scanned = spread.withColumns({
        "low_before": F.min("low").over(before), "high_before": F.max("low").over(before),
        "low_after": F.min("low").over(after), "high_after": F.max("low").over(after), "touched": F.max("ground").over(around),
    })
    turned = (
        (F.col("low") <= below_feet) & (F.col("low_before") > F.col("low")) & (F.col("low_after") >= F.col("low"))
        & (F.col("high_before") >= F.col("low") + rise_feet) & (F.col("high_after") >= F.col("low") + rise_feet)
        & ~F.coalesce("touched", F.lit(False))
    )
    events = scanned.where((F.col("hour") == F.col("own")) & turned).select("aircraft", F.col("t").alias("event_time"), F.col("low").alias("low_altitude"))
    return with_latest_position(events, rows).select(
        F.col("aircraft").alias("hex_ident"), "event_time", "low_altitude", "_at.lat", "_at.lon"
    )


def callsign_flight_numbers(squitters: DataFrame) -> DataFrame:
    """Per operator and day: its distinct flight numbers and messages, from airline callsigns.

    An airline callsign is three letters and up to four characters that begin
    with a digit. Messages are counted per flight number before the operator's
    numbers are listed, so the list is built from few rows.
    """
    callsign = F.translate(F.trim("callsign"), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    named = squitters.select(F.to_date("parsed_time").alias("day"), callsign.alias("c")).where(
        F.col("c").rlike(r"^[A-Z]{3}[0-9][0-9A-Z]{0,3}\z")
    )
    numbers = named.groupBy("day", F.substring("c", 1, 3).alias("operator"), F.substring("c", 4, 4).alias("number")).count()
    return numbers.groupBy("day", "operator").agg(
        F.count(F.lit(1)).alias("flights"),
        F.array_sort(F.collect_list("number")).alias("flight_numbers"),
        F.sum("count").alias("messages"),
    )


def receiver_coverage_daily(squitters: DataFrame, receiver: Receiver = HOME_RECEIVER, least: int = 3) -> DataFrame:
    """Per receiver day and 10-degree sector: reliable positions and the farthest of them.

    An aircraft's positions are cut wherever it was silent for 30 minutes or
    jumped impossibly. Pieces with fewer than ``least`` positions are left out.
    """
    steps = position_steps(squitters)
    cut = F.col("_prev").isNull() | (F.col("_dt") > GAP_SECONDS) | is_jump()
    here = F.struct("generated_ts", "lat", "lon")
    pieces = ordered_scan(
        steps.withColumn("_cut", F.when(cut, here)), ["aircraft"], "_bucket", [F.col(c) for c in ("generated_ts", "lat", "lon")],
        F.col("_cut"), "_piece", agg="max", inclusive=True,
    )
    bearing = initial_bearing_deg(receiver.lat, receiver.lon, F.col("lat"), F.col("lon"))
    distance = haversine_nm(receiver.lat, receiver.lon, F.col("lat"), F.col("lon"))
    farthest = F.min(F.struct((-distance).alias("far"), "generated_ts", F.col("aircraft").alias("hex_ident"), "lat", "lon"))
    parts = pieces.groupBy(
        "aircraft", "_piece", F.to_date("generated_ts").alias("day"), F.floor(bearing / 10).cast("int").alias("sector")
    ).agg(F.count(F.lit(1)).alias("n"), farthest.alias("best"))
    size = F.sum("n").over(Window.partitionBy("aircraft", "_piece"))
    return (
        parts.withColumn("_size", size)
        .where(F.col("_size") >= least)
        .groupBy("day", "sector")
        .agg(F.sum("n").alias("positions"), F.min("best").alias("best"))
        .select("day", "sector", "positions", (-F.col("best.far")).alias("max_distance_nm"), "best.hex_ident",
                "best.generated_ts", "best.lat", "best.lon")
    )


# Reference SQL (DuckDB) ---------------------------------------------------------

STATE_VECTORS_SQL = """
WITH r AS (SELECT upper(hex_ident) AS a, generated_date + CAST(generated_time AS TIME) + INTERVAL 5 HOUR AS t, *
           FROM squitters WHERE hex_ident <> ''),
     m AS (SELECT a, date_trunc('minute', t) AS minute, count(*) AS messages FROM r GROUP BY 1, 2)
SELECT m.a AS hex_ident, m.minute, m.messages,
       max({'t': t, 'v': n_num}) FILTER (n_num IS NOT NULL).v AS n_num,
       max({'t': t, 'v': trim(callsign)}) FILTER (trim(callsign) <> '').v AS callsign,
       max({'t': t, 'v': lat, 'w': lon}) FILTER (lat IS NOT NULL AND lon IS NOT NULL).v AS lat,
       max({'t': t, 'v': lat, 'w': lon}) FILTER (lat IS NOT NULL AND lon IS NOT NULL).w AS lon,
       max({'t': t, 'v': altitude}) FILTER (altitude IS NOT NULL).v AS altitude,
       max({'t': t, 'v': ground_speed}) FILTER (ground_speed IS NOT NULL).v AS ground_speed,
       max({'t': t, 'v': track}) FILTER (track IS NOT NULL).v AS track,
       max({'t': t, 'v': vertical_rate}) FILTER (vertical_rate IS NOT NULL).v AS vertical_rate,
       max({'t': t, 'v': squawk}) FILTER (squawk IS NOT NULL).v AS squawk,
       max({'t': t, 'v': is_on_ground}) FILTER (is_on_ground IS NOT NULL).v AS is_on_ground
FROM m JOIN r ON r.a = m.a AND r.t >= m.minute - INTERVAL 4 MINUTE AND r.t < m.minute + INTERVAL 1 MINUTE
GROUP BY m.a, m.minute, m.messages
"""

TAKEOFFS_LANDINGS_SQL = """
WITH r AS (SELECT upper(hex_ident) AS a, generated_date + CAST(generated_time AS TIME) + INTERVAL 5 HOUR AS t,
                  is_on_ground, lat, lon FROM squitters WHERE hex_ident <> ''),
     g AS (SELECT a, t, bool_or(is_on_ground <> 0) AS ground FROM r WHERE is_on_ground IS NOT NULL GROUP BY 1, 2),
     l AS (SELECT *, lag(t) OVER w AS pt, lag(ground) OVER w AS pg FROM g WINDOW w AS (PARTITION BY a ORDER BY t)),
     e AS (SELECT * FROM l WHERE pg <> ground AND t - pt <= INTERVAL 30 MINUTE),
     p AS (SELECT e.a, e.t, max({'t': r.t, 'lat': lat, 'lon': lon}) AS place
           FROM e JOIN r ON r.a = e.a AND r.t BETWEEN e.t - INTERVAL 5 MINUTE AND e.t
           WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2)
SELECT e.a AS hex_ident, e.t AS event_time, CASE WHEN ground THEN 'landing' ELSE 'takeoff' END AS movement,
       pt AS before_time, place.lat AS lat, place.lon AS lon
FROM e LEFT JOIN p ON p.a = e.a AND p.t = e.t
"""

GO_AROUNDS_SQL = """
WITH r AS (SELECT upper(hex_ident) AS a, generated_date + CAST(generated_time AS TIME) + INTERVAL 5 HOUR AS t,
                  altitude, is_on_ground, lat, lon FROM squitters WHERE hex_ident <> ''),
     i AS (SELECT a, t, min(altitude) AS low, coalesce(bool_or(is_on_ground <> 0), false) AS ground FROM r GROUP BY 1, 2),
     e AS (SELECT e.a, e.t, e.low FROM i AS e JOIN i AS o ON o.a = e.a AND o.t BETWEEN e.t - INTERVAL 10 MINUTE AND e.t + INTERVAL 10 MINUTE
           WHERE e.low <= 2500 GROUP BY 1, 2, 3
           HAVING NOT bool_or(o.ground) AND min(o.low) = e.low
              AND coalesce(bool_and(o.low > e.low) FILTER (o.t < e.t AND o.low IS NOT NULL), true)
              AND max(o.low) FILTER (o.t < e.t) >= e.low + 1000 AND max(o.low) FILTER (o.t > e.t) >= e.low + 1000),
     p AS (SELECT e.a, e.t, max({'t': r.t, 'lat': lat, 'lon': lon}) AS place
           FROM e JOIN r ON r.a = e.a AND r.t BETWEEN e.t - INTERVAL 5 MINUTE AND e.t
           WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY 1, 2)
SELECT e.a AS hex_ident, e.t AS event_time, low AS low_altitude, place.lat AS lat, place.lon AS lon
FROM e LEFT JOIN p ON p.a = e.a AND p.t = e.t
"""

CALLSIGN_FLIGHT_NUMBERS_SQL = r"""
WITH c AS (SELECT CAST(parsed_time AS DATE) AS day, upper(trim(callsign)) AS c FROM squitters)
SELECT day, c[1:3] AS operator, count(DISTINCT c[4:]) AS flights, list_sort(list(DISTINCT c[4:])) AS flight_numbers,
       count(*) AS messages
FROM c WHERE regexp_full_match(c, '[A-Z]{3}[0-9][0-9A-Z]{0,3}') GROUP BY 1, 2
"""

RECEIVER_COVERAGE_DAILY_SQL = """
WITH p AS (SELECT DISTINCT upper(hex_ident) AS a, generated_date + CAST(generated_time AS TIME) AS ts, lat, lon
           FROM squitters WHERE hex_ident <> '' AND lat IS NOT NULL AND lon IS NOT NULL),
     l AS (SELECT *, lag(ts) OVER w AS pts, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
           FROM p WINDOW w AS (PARTITION BY a ORDER BY ts, lat, lon)),
     d AS (SELECT *, 2 * 6371.0088 * 0.539956803 * asin(sqrt(least(1.0,
                   pow(sin((radians(lat) - radians(plat)) / 2), 2)
                   + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))) AS jump,
                  (epoch_us(ts) - epoch_us(pts)) / 1e6 AS dt FROM l),
     n AS (SELECT *, sum(CASE WHEN pts IS NULL OR dt > 1800 OR jump > 1 AND (dt = 0 OR jump / (dt / 3600) > 1000)
                              THEN 1 ELSE 0 END) OVER (PARTITION BY a ORDER BY ts, lat, lon) AS piece FROM d),
     k AS (SELECT *, count(*) OVER (PARTITION BY a, piece) AS size,
                  2 * 6371.0088 * 0.539956803 * asin(sqrt(least(1.0, pow(sin((radians(lat) - radians(39.5)) / 2), 2)
                   + cos(radians(39.5)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(-98.3)) / 2), 2)))) AS far,
                  degrees(atan2(sin(radians(lon) - radians(-98.3)) * cos(radians(lat)),
                       cos(radians(39.5)) * sin(radians(lat))
                       - sin(radians(39.5)) * cos(radians(lat)) * cos(radians(lon) - radians(-98.3)))) + 360 AS b FROM n),
     s AS (SELECT *, CAST(ts AS DATE) AS day, CAST(floor((b - 360 * floor(b / 360)) / 10) AS INTEGER) AS sector
           FROM k WHERE size >= 3)
SELECT day, sector, count(*) AS positions, max(far) AS max_distance_nm,
       first(a ORDER BY far DESC, ts, a, lat, lon) AS hex_ident,
       first(ts ORDER BY far DESC, ts, a, lat, lon) AS generated_ts,
       first(lat ORDER BY far DESC, ts, a, lat, lon) AS lat, first(lon ORDER BY far DESC, ts, a, lat, lon) AS lon
FROM s GROUP BY 1, 2
"""
