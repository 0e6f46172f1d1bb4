"""Dimension tables: flight log, watchlist and fleet roster jobs and reports.

The loads give the guarantees a Parquet table cannot declare: a unique,
gap-free ``log_id`` and a unique, non-NULL watchlist key. Lookups against
the message table pre-filter it with a semi join on the (small) dimension
and aggregate before joining back, so the large side is never widened.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.keys import aircraft, day_of
from flightlake.functions.tail_numbers import REGISTRATION_COUNT, icao_to_tail, tail_to_icao, with_tail_number
from flightlake.functions.times import epoch_bucket
from flightlake.operators.ordered import ordered_scan
from flightlake.operators.views import arrival_day, by_day, during_flight

# --------------------------------------------------------------------------- ids


def sequence_numbers(df: DataFrame, order: Sequence[Column], start: Column, out: str) -> DataFrame:
    """Number rows ``start + 1, start + 2, ..`` in a total ``order``, without gaps.

    Distributed: rows are range-partitioned and sorted, the partitioning is
    frozen with a reliable checkpoint (so a retried task sees the same
    partitions), each partition numbers its own rows, and a per-partition
    count table (one row per partition) supplies the offsets. No step moves
    all rows to one task.
    """
    spark = df.sparkSession
    from flightlake.session import checkpoint_root

    checkpoint_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    # One row per partition: a bounded table, safe to broadcast.
    numbered = local.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out, (start + F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_offset"
    )


def numbered_requests(flight_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests with their new ``log_id``, above the greatest existing one.

    They are numbered by start time (NULLs last) then request id.
    """
    top = flight_log.select(F.coalesce(F.max("log_id"), F.lit(0)).cast("long")).scalar()
    order = [F.col("start_time").asc_nulls_last(), F.col("request_id").asc()]
    return sequence_numbers(requests, order, top, "log_id")


def with_flights(flight_log: DataFrame, numbered: DataFrame) -> DataFrame:
    """The flight log with the requests of :func:`numbered_requests` appended."""
    columns = ["log_id", "n_num_log", "pilot_name", "start_time", "end_time"]
    return flight_log.select(*columns).unionByName(numbered.select(*columns))


def flight_log_load(flight_log: DataFrame, requests: DataFrame) -> DataFrame:
    """The flight log with every request appended under a new ``log_id``."""
    return with_flights(flight_log, numbered_requests(flight_log, requests))


# --------------------------------------------------------------------- watchlist

NULL_KEY = "null_key"
DUPLICATE_IN_BATCH = "duplicate_in_batch"
ALREADY_TRACKED = "already_tracked"


def flag_requests(plane_tracker: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests with the first ``reason`` to refuse them, NULL for those to accept."""
    counts = (
        requests.where(F.col("n_num_tracked").isNotNull())
        .groupBy("n_num_tracked")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    tracked = plane_tracker.select("n_num_tracked").distinct().withColumn("_tracked", F.lit(True))
    flagged = requests.join(counts, "n_num_tracked", "left").join(tracked, "n_num_tracked", "left")
    reason = (
        F.when(F.col("n_num_tracked").isNull(), F.lit(NULL_KEY))
        .when(F.col("_copies") > 1, F.lit(DUPLICATE_IN_BATCH))
        .when(F.col("_tracked"), F.lit(ALREADY_TRACKED))
    )
    return flagged.withColumn("reason", reason)


def watchlist_violations(plane_tracker: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests a load must refuse, each with the first reason that applies."""
    return flag_requests(plane_tracker, requests).where(F.col("reason").isNotNull()).select(
        "request_id", "n_num_tracked", "reason"
    )


def watchlist_load(plane_tracker: DataFrame, requests: DataFrame) -> DataFrame:
    """The watchlist with every acceptable request added (exact-text keys)."""
    accepted = flag_requests(plane_tracker, requests).where(F.col("reason").isNull())
    return plane_tracker.select("n_num_tracked", "active").unionByName(
        accepted.select("n_num_tracked", "active")
    )


# -------------------------------------------------------------------- flight log

NULL_TAIL = "null_tail"
OPEN = "open"
REVERSED = "reversed"
OVERLAP = "overlap"


def _valid_intervals(flight_log: DataFrame) -> DataFrame:
    return flight_log.where(
        F.col("n_num_log").isNotNull()
        & F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("start_time") < F.col("end_time"))
    )


def flight_log_validate(flight_log: DataFrame) -> DataFrame:
    """One row per (log entry, problem): null_tail, open, reversed, overlap.

    Overlap without comparing all pairs: in (start, end, id) order an entry
    overlaps an earlier one iff the running max of earlier ends exceeds its
    start, and a later one iff the running min of later starts is below its
    end. Both scans run per tail and start day, carried across days.
    """
    valid = _valid_intervals(flight_log).withColumn("_bucket", epoch_bucket(F.col("start_time"), 86400))
    forward = [F.col("start_time").asc(), F.col("end_time").asc(), F.col("log_id").asc()]
    backward = [F.col("start_time").desc(), F.col("end_time").desc(), F.col("log_id").desc()]
    scanned = ordered_scan(valid, ["n_num_log"], "_bucket", forward, F.col("end_time"), "_max_end_before")
    scanned = ordered_scan(
        scanned,
        ["n_num_log"],
        "_bucket",
        backward,
        F.col("start_time"),
        "_min_start_after",
        agg="min",
        buckets_descending=True,
    )
    overlap = scanned.where(
        (F.col("_max_end_before") > F.col("start_time")) | (F.col("_min_start_after") < F.col("end_time"))
    ).select("log_id", "n_num_log", F.lit(OVERLAP).alias("problem"))

    basic = flight_log.select(
        "log_id",
        "n_num_log",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("n_num_log").isNull(), F.lit(NULL_TAIL)),
                    F.when(F.col("start_time").isNull() | F.col("end_time").isNull(), F.lit(OPEN)),
                    F.when(F.col("end_time") <= F.col("start_time"), F.lit(REVERSED)),
                )
            )
        ).alias("problem"),
    )
    return basic.unionByName(overlap)


def flight_interval_merge(flight_log: DataFrame) -> DataFrame:
    """Maximal flying intervals per tail: overlapping entries merged, touching kept apart."""
    valid = _valid_intervals(flight_log).withColumn("_bucket", epoch_bucket(F.col("start_time"), 86400))
    order = [F.col("start_time").asc(), F.col("end_time").asc(), F.col("log_id").asc()]
    scanned = ordered_scan(valid, ["n_num_log"], "_bucket", order, F.col("end_time"), "_max_end_before")
    starts = scanned.withColumn(
        "_group_start",
        F.when(
            F.col("_max_end_before").isNull() | (F.col("start_time") >= F.col("_max_end_before")),
            F.col("start_time"),
        ),
    )
    grouped = ordered_scan(
        starts, ["n_num_log"], "_bucket", order, F.col("_group_start"), "_group", agg="max", inclusive=True
    )
    return grouped.groupBy("n_num_log", "_group").agg(
        F.min("start_time").alias("start_time"),
        F.max("end_time").alias("end_time"),
        F.count(F.lit(1)).alias("entries"),
    ).drop("_group")


def flight_log_summary(squitters: DataFrame, flight_log: DataFrame) -> DataFrame:
    """Per flight-log entry: messages during it, their span, top altitude and range."""
    flights = by_day(_log_bounds(flight_log), squitters)
    s = squitters.where(F.col("n_num").isNotNull()).select(
        "n_num", "parsed_time", arrival_day(squitters).alias("ingest_date"), "altitude", "distance_nm"
    )
    pairs = s.join(flights, during_flight(F.col("n_num"), F.col("parsed_time"), F.col("ingest_date")))
    per_flight = pairs.groupBy("log_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("parsed_time").alias("first_message"),
        F.max("parsed_time").alias("last_message"),
        F.max("altitude").alias("max_altitude"),
        F.max("distance_nm").alias("max_distance_nm"),
    )
    return (
        flight_log.select("log_id", "n_num_log")
        .join(per_flight, "log_id", "left")
        .withColumn("messages", F.coalesce(F.col("messages"), F.lit(0)).cast("long"))
        .select("log_id", "n_num_log", "messages", "first_message", "last_message", "max_altitude", "max_distance_nm")
    )


def _log_bounds(flight_log: DataFrame) -> DataFrame:
    return flight_log.where(
        F.col("n_num_log").isNotNull() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    ).select("log_id", "n_num_log", "start_time", "end_time")


def unlogged_activity(segments: DataFrame, plane_tracker: DataFrame, flight_log: DataFrame) -> DataFrame:
    """Flight segments of watchlisted tails that no flight-log entry touches."""
    watched = plane_tracker.select(F.col("n_num_tracked").alias("n_num")).distinct()
    seg = segments.join(watched, "n_num", "left_semi")
    logs = _log_bounds(flight_log)
    uncovered = seg.join(
        logs,
        (seg.n_num == logs.n_num_log)
        & (logs.start_time <= seg.segment_end)
        & (logs.end_time >= seg.segment_start),
        "left_anti",
    )
    return uncovered.select("hex_ident", "n_num", "segment_start", "segment_end", "messages")


def watchlist_last_seen(plane_tracker: DataFrame, squitters: DataFrame) -> DataFrame:
    """Every watchlisted tail with its message count, days heard and last arrival."""
    tails = plane_tracker.select(F.col("n_num_tracked").alias("n_num")).distinct()
    heard = (
        squitters.join(tails, "n_num", "left_semi")
        .groupBy("n_num")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(day_of()).alias("days_seen"),
            F.max("parsed_time").alias("last_seen"),
        )
    )
    joined = plane_tracker.join(heard, plane_tracker.n_num_tracked == heard.n_num, "left")
    return joined.select(
        "n_num_tracked",
        "active",
        F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
        F.coalesce(F.col("days_seen"), F.lit(0)).cast("long").alias("days_seen"),
        "last_seen",
    )


# ------------------------------------------------------------------ fleet roster


def fleet_roster_latest(roster: DataFrame) -> DataFrame:
    """The newest version of each roster entry per exact tail number text."""
    best = F.max(F.struct("updated_at", "roster_id", "operator", "icao_hex", "category"))
    return roster.groupBy("tail_number").agg(best.alias("b")).select(
        F.col("b.roster_id").alias("roster_id"),
        F.col("b.operator").alias("operator"),
        "tail_number",
        F.col("b.icao_hex").alias("icao_hex"),
        F.col("b.category").alias("category"),
        F.col("b.updated_at").alias("updated_at"),
    )


def roster_tail_numbers(roster: DataFrame) -> DataFrame:
    """Each roster entry's recorded address with its implied US tail number."""
    return roster.select("roster_id", "icao_hex", icao_to_tail(F.col("icao_hex")).alias("n_num"))


def roster_addresses(roster: DataFrame) -> DataFrame:
    """Each roster entry's tail number with its implied ICAO address."""
    return roster.select("roster_id", "tail_number", tail_to_icao(F.col("tail_number")).alias("icao"))


def fleet_code_mismatch(roster: DataFrame) -> DataFrame:
    """Roster entries whose recorded address disagrees with their tail number's."""
    implied = F.upper(tail_to_icao(F.col("tail_number")))
    return (
        roster.withColumn("expected_hex", implied)
        .where(
            F.col("expected_hex").isNotNull()
            & F.col("icao_hex").isNotNull()
            & (F.upper(F.col("icao_hex")) != F.col("expected_hex"))
        )
        .select("roster_id", "tail_number", "icao_hex", "expected_hex")
    )


def fleet_activity(roster: DataFrame, squitters: DataFrame) -> DataFrame:
    """Messages, days and last arrival of each operator's aircraft (by implied address)."""
    entries = (
        fleet_roster_latest(roster)
        .withColumn("icao", F.upper(tail_to_icao(F.col("tail_number"))))
        .where(F.col("icao").isNotNull())
        .select("tail_number", "operator", "icao")
    )
    fleet = entries.select(F.col("icao").alias("aircraft")).distinct()
    heard = (
        squitters.withColumn("aircraft", aircraft())
        .join(fleet, "aircraft", "left_semi")
        .groupBy("aircraft")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct(day_of()).alias("days_seen"),
            F.max("parsed_time").alias("last_seen"),
        )
    )
    joined = entries.join(heard, entries.icao == heard.aircraft, "left")
    return joined.select(
        "tail_number",
        "operator",
        "icao",
        F.coalesce(F.col("messages"), F.lit(0)).cast("long").alias("messages"),
        F.coalesce(F.col("days_seen"), F.lit(0)).cast("long").alias("days_seen"),
        "last_seen",
    )


def registration_catalog(spark, squitters: DataFrame) -> DataFrame:
    """Every US registration with its address and whether the feed has heard it.

    The 915,399 addresses are generated by ``spark.range`` on executors; the
    distinct heard addresses are reduced by a partial aggregate before the
    join.
    """
    codes = spark.range(1, REGISTRATION_COUNT + 1).select(
        F.concat(F.lit("A"), F.lpad(F.hex(F.col("id")), 5, "0")).alias("icao")
    )
    heard = squitters.select(aircraft().alias("icao")).where(F.col("icao") != "").distinct()
    heard = heard.withColumn("seen", F.lit(True))
    joined = codes.join(heard, "icao", "left")
    return with_tail_number(joined, "icao", "n_num").select(
        "icao", "n_num", F.coalesce(F.col("seen"), F.lit(False)).alias("seen")
    )


# Reference SQL (DuckDB) ---------------------------------------------------------

FLIGHT_LOG_LOAD_SQL = """
WITH m AS (SELECT coalesce(max(log_id), 0) AS top FROM flight_log)
SELECT log_id, n_num_log, pilot_name, start_time, end_time FROM flight_log
UNION ALL
SELECT m.top + row_number() OVER (ORDER BY start_time ASC NULLS LAST, request_id),
       n_num_log, pilot_name, start_time, end_time
FROM flight_requests, m
"""

WATCHLIST_VIOLATIONS_SQL = """
WITH c AS (SELECT n_num_tracked, count(*) AS n FROM tracker_requests
           WHERE n_num_tracked IS NOT NULL GROUP BY 1)
SELECT r.request_id, r.n_num_tracked,
       CASE WHEN r.n_num_tracked IS NULL THEN 'null_key'
            WHEN c.n > 1 THEN 'duplicate_in_batch'
            ELSE 'already_tracked' END AS reason
FROM tracker_requests r LEFT JOIN c ON c.n_num_tracked = r.n_num_tracked
WHERE r.n_num_tracked IS NULL OR c.n > 1
   OR r.n_num_tracked IN (SELECT n_num_tracked FROM plane_tracker)
"""

WATCHLIST_LOAD_SQL = """
WITH c AS (SELECT n_num_tracked, count(*) AS n FROM tracker_requests
           WHERE n_num_tracked IS NOT NULL GROUP BY 1)
SELECT n_num_tracked, active FROM plane_tracker
UNION ALL
SELECT r.n_num_tracked, r.active FROM tracker_requests r JOIN c ON c.n_num_tracked = r.n_num_tracked
WHERE c.n = 1 AND r.n_num_tracked NOT IN (SELECT n_num_tracked FROM plane_tracker)
"""

FLIGHT_LOG_VALIDATE_SQL = """
WITH v AS (SELECT * FROM flight_log WHERE n_num_log IS NOT NULL AND start_time IS NOT NULL
           AND end_time IS NOT NULL AND start_time < end_time)
SELECT log_id, n_num_log, 'null_tail' AS problem FROM flight_log WHERE n_num_log IS NULL
UNION ALL
SELECT log_id, n_num_log, 'open' FROM flight_log WHERE start_time IS NULL OR end_time IS NULL
UNION ALL
SELECT log_id, n_num_log, 'reversed' FROM flight_log WHERE end_time <= start_time
UNION ALL
SELECT DISTINCT a.log_id, a.n_num_log, 'overlap' FROM v a JOIN v b
  ON a.n_num_log = b.n_num_log AND a.log_id <> b.log_id
 AND a.start_time < b.end_time AND b.start_time < a.end_time
"""

FLIGHT_INTERVAL_MERGE_SQL = """
WITH v AS (SELECT * FROM flight_log WHERE n_num_log IS NOT NULL AND start_time IS NOT NULL
           AND end_time IS NOT NULL AND start_time < end_time),
     p AS (SELECT *, max(end_time) OVER (PARTITION BY n_num_log ORDER BY start_time, end_time, log_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM v),
     g AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR start_time >= prev_end THEN 1 ELSE 0 END)
                     OVER (PARTITION BY n_num_log ORDER BY start_time, end_time, log_id
                     ROWS UNBOUNDED PRECEDING) AS grp FROM p)
SELECT n_num_log, min(start_time) AS start_time, max(end_time) AS end_time, count(*) AS entries
FROM g GROUP BY n_num_log, grp
"""

FLIGHT_LOG_SUMMARY_SQL = """
WITH p AS (SELECT f.log_id, s.parsed_time, s.altitude, s.distance_nm
           FROM squitters s JOIN flight_log f ON s.n_num = f.n_num_log
            AND s.parsed_time > f.start_time AND s.parsed_time < f.end_time)
SELECT f.log_id, f.n_num_log, count(p.log_id) AS messages, min(p.parsed_time) AS first_message,
       max(p.parsed_time) AS last_message, max(p.altitude) AS max_altitude,
       max(p.distance_nm) AS max_distance_nm
FROM flight_log f LEFT JOIN p ON p.log_id = f.log_id GROUP BY f.log_id, f.n_num_log
"""

WATCHLIST_LAST_SEEN_SQL = """
SELECT t.n_num_tracked, t.active, count(s.n_num) AS messages,
       count(DISTINCT CAST(s.parsed_time AS DATE)) AS days_seen, max(s.parsed_time) AS last_seen
FROM plane_tracker t LEFT JOIN squitters s ON s.n_num = t.n_num_tracked
GROUP BY t.n_num_tracked, t.active
"""

FLEET_ROSTER_LATEST_SQL = """
SELECT roster_id, operator, tail_number, icao_hex, category, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tail_number ORDER BY updated_at DESC, roster_id DESC) AS rn
  FROM fleet_roster) WHERE rn = 1
"""
