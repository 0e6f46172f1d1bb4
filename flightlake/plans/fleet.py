"""Flight log, watchlist and fleet jobs over a warehouse folder.

Loads write their new table (and, for the watchlist, the refused requests)
and return the table read back. Without an explicit target they write
below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake import schemas
from flightlake.operators import dimensions, log_repair, sessions
from flightlake.session import scratch_dir
from flightlake.sources import tables


def load_flight_log(spark: SparkSession, warehouse: str, target: str | None = None) -> DataFrame:
    """Write the flight log with the submitted flights appended; return it.

    ``target`` must not exist yet: the stored log is an input and stays as it
    is until readers are pointed at the new one.
    """
    target = target or scratch_dir(spark, "flight_log")
    new = dimensions.flight_log_load(tables.flight_log(spark, warehouse), tables.flight_requests(spark, warehouse))
    new.write.mode("errorifexists").parquet(target)
    return spark.read.schema(schemas.FLIGHT_LOG).parquet(target)


def load_watchlist(spark: SparkSession, warehouse: str, target: str | None = None) -> DataFrame:
    """Write the merged watchlist and its refused requests below a new folder; return the watchlist."""
    target = target or scratch_dir(spark, "plane_tracker")
    tracker = tables.plane_tracker(spark, warehouse)
    requests = tables.tracker_requests(spark, warehouse)
    dimensions.watchlist_load(tracker, requests).write.mode("errorifexists").parquet(f"{target}/plane_tracker")
    dimensions.watchlist_violations(tracker, requests).write.mode("errorifexists").parquet(f"{target}/refused")
    return spark.read.schema(schemas.PLANE_TRACKER).parquet(f"{target}/plane_tracker")


def watchlist_violations(spark: SparkSession, warehouse: str) -> DataFrame:
    return dimensions.watchlist_violations(
        tables.plane_tracker(spark, warehouse), tables.tracker_requests(spark, warehouse)
    )


def flight_log_validate(spark: SparkSession, warehouse: str) -> DataFrame:
    return dimensions.flight_log_validate(tables.flight_log(spark, warehouse))


def flight_interval_merge(spark: SparkSession, warehouse: str) -> DataFrame:
    return dimensions.flight_interval_merge(tables.flight_log(spark, warehouse))


def flight_log_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    return dimensions.flight_log_summary(tables.squitters(spark, warehouse), tables.flight_log(spark, warehouse))


def unlogged_activity(spark: SparkSession, warehouse: str) -> DataFrame:
    segments = sessions.flight_segments(tables.squitters(spark, warehouse))
    return dimensions.unlogged_activity(
        segments, tables.plane_tracker(spark, warehouse), tables.flight_log(spark, warehouse)
    )


def flight_log_repair(spark: SparkSession, warehouse: str, target: str | None = None) -> DataFrame:
    """Write the repaired flight log to a new folder and return it; the stored log stays as it is."""
    target = target or scratch_dir(spark, "flight_log_repair")
    segments = sessions.flight_segments(tables.squitters(spark, warehouse))
    log_repair.repair_flight_log(tables.flight_log(spark, warehouse), segments).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def watchlist_last_seen(spark: SparkSession, warehouse: str) -> DataFrame:
    return dimensions.watchlist_last_seen(tables.plane_tracker(spark, warehouse), tables.squitters(spark, warehouse))


def fleet_roster_latest(spark: SparkSession, warehouse: str) -> DataFrame:
    return dimensions.fleet_roster_latest(tables.fleet_roster(spark, warehouse))


def tail_number_enrich(spark: SparkSession, warehouse: str) -> DataFrame:
    return dimensions.roster_tail_numbers(tables.fleet_roster(spark, warehouse))


def icao_address_enrich(spark: SparkSession, warehouse: str) -> DataFrame:
    return dimensions.roster_addresses(tables.fleet_roster(spark, warehouse))


def fleet_code_mismatch(spark: SparkSession, warehouse: str) -> DataFrame:
    return dimensions.fleet_code_mismatch(tables.fleet_roster(spark, warehouse))


def fleet_activity(spark: SparkSession, warehouse: str) -> DataFrame:
    return dimensions.fleet_activity(tables.fleet_roster(spark, warehouse), tables.squitters(spark, warehouse))


def registration_catalog(spark: SparkSession, warehouse: str) -> DataFrame:
    return dimensions.registration_catalog(spark, tables.squitters(spark, warehouse))


# Reference SQL (DuckDB) ---------------------------------------------------------

# Every US registration, ranked in FAA order (letters sort before digits): the
# rank is the address offset from A00000. Built from the numbering rule alone.
REGISTRY_STEPS = r"""
n AS (SELECT CAST(i AS VARCHAR) AS d FROM range(1, 100000) t(i)),
l AS (SELECT unnest(string_split('A,B,C,D,E,F,G,H,J,K,L,M,N,P,Q,R,S,T,U,V,W,X,Y,Z', ',')) AS c),
s AS (SELECT '' AS x UNION ALL SELECT c FROM l UNION ALL SELECT a.c || b.c FROM l a, l b),
reg0 AS (SELECT 'N' || d || x AS tail FROM n, s WHERE length(d) <= 3
         UNION ALL SELECT 'N' || d || x FROM n, s WHERE length(d) = 4 AND length(x) <= 1
         UNION ALL SELECT 'N' || d FROM n WHERE length(d) = 5),
reg AS (SELECT tail, row_number() OVER (ORDER BY translate(tail,
          'ABCDEFGHJKLMNPQRSTUVWXYZ0123456789', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ[\]^_`ab')) AS k FROM reg0),
regx AS (SELECT tail, k, 'A' || printf('%05X', k) AS icao FROM reg)"""

REGISTRATION_CATALOG_SQL = f"""
WITH {REGISTRY_STEPS},
heard AS (SELECT DISTINCT upper(hex_ident) AS h FROM squitters)
SELECT regx.icao, regx.tail AS n_num, heard.h IS NOT NULL AS seen
FROM regx LEFT JOIN heard ON heard.h = regx.icao
"""

ICAO_ADDRESS_ENRICH_SQL = f"""
WITH {REGISTRY_STEPS},
letters AS (SELECT 'N' AS t, 0 AS k
            UNION ALL SELECT 'N' || substr(tail, 3), k FROM reg
            WHERE regexp_full_match(tail, 'N1[A-HJ-NP-Z]{{1,2}}'))
SELECT r.roster_id, r.tail_number,
       coalesce('a' || lower(printf('%05X', g.k)), 'a' || lower(printf('%05X', x.k))) AS icao
FROM fleet_roster r LEFT JOIN reg g ON g.tail = r.tail_number
LEFT JOIN letters x ON x.t = r.tail_number
"""

FLEET_CODE_MISMATCH_SQL = f"""
WITH {REGISTRY_STEPS},
letters AS (SELECT 'N' AS t, 0 AS k
            UNION ALL SELECT 'N' || substr(tail, 3), k FROM reg
            WHERE regexp_full_match(tail, 'N1[A-HJ-NP-Z]{{1,2}}')),
e AS (SELECT r.*, coalesce('A' || printf('%05X', g.k), 'A' || printf('%05X', x.k)) AS expected_hex
      FROM fleet_roster r LEFT JOIN reg g ON g.tail = r.tail_number
      LEFT JOIN letters x ON x.t = r.tail_number)
SELECT roster_id, tail_number, icao_hex, expected_hex FROM e
WHERE expected_hex IS NOT NULL AND icao_hex IS NOT NULL AND upper(icao_hex) <> expected_hex
"""

FLEET_ACTIVITY_SQL = f"""
WITH {REGISTRY_STEPS},
letters AS (SELECT 'N' AS t, 0 AS k
            UNION ALL SELECT 'N' || substr(tail, 3), k FROM reg
            WHERE regexp_full_match(tail, 'N1[A-HJ-NP-Z]{{1,2}}')),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tail_number
             ORDER BY updated_at DESC, roster_id DESC) AS rn FROM fleet_roster) WHERE rn = 1),
e AS (SELECT l.tail_number, l.operator,
             coalesce('A' || printf('%05X', g.k), 'A' || printf('%05X', x.k)) AS icao
      FROM latest l LEFT JOIN reg g ON g.tail = l.tail_number LEFT JOIN letters x ON x.t = l.tail_number)
SELECT e.tail_number, e.operator, e.icao, count(s.hex_ident) AS messages,
       count(DISTINCT CAST(s.parsed_time AS DATE)) AS days_seen, max(s.parsed_time) AS last_seen
FROM e LEFT JOIN squitters s ON upper(s.hex_ident) = e.icao
WHERE e.icao IS NOT NULL GROUP BY 1, 2, 3
"""

UNLOGGED_ACTIVITY_SQL = """
WITH r AS (SELECT upper(hex_ident) AS a, parsed_time AS t, n_num
           FROM squitters WHERE hex_ident <> ''),
     l AS (SELECT *, lag(t) OVER (PARTITION BY a ORDER BY t) AS pt FROM r),
     g AS (SELECT *, sum(CASE WHEN pt IS NULL OR epoch_us(t) - epoch_us(pt) > 1800000000
                              THEN 1 ELSE 0 END)
                     OVER (PARTITION BY a ORDER BY t ROWS UNBOUNDED PRECEDING) AS grp FROM l),
     seg AS (SELECT a AS hex_ident, max(n_num) AS n_num, min(t) AS segment_start,
                    max(t) AS segment_end, count(*) AS messages FROM g GROUP BY a, grp)
SELECT hex_ident, n_num, segment_start, segment_end, messages FROM seg
WHERE n_num IN (SELECT n_num_tracked FROM plane_tracker)
  AND NOT EXISTS (SELECT 1 FROM flight_log f WHERE f.n_num_log = seg.n_num
                  AND f.start_time IS NOT NULL AND f.end_time IS NOT NULL
                  AND f.start_time <= seg.segment_end AND f.end_time >= seg.segment_start)
"""


FLIGHT_LOG_REPAIR_SQL = f"""
WITH {REGISTRY_STEPS},
valid AS (SELECT tail FROM reg UNION SELECT 'N' UNION
          SELECT 'N' || substr(tail, 3) FROM reg WHERE regexp_full_match(tail, 'N1[A-HJ-NP-Z]{{1,2}}')),
seg AS ({sessions.FLIGHT_SEGMENTS_SQL}),
typed AS (SELECT *, upper(trim(n_num_log, ' ')) AS t FROM flight_log),
mended AS (SELECT *, CASE WHEN t IN (SELECT tail FROM valid) THEN t
                          WHEN 'N' || t IN (SELECT tail FROM valid) THEN 'N' || t
                          ELSE n_num_log END AS tail FROM typed),
closed AS (SELECT m.log_id, s.segment_end, row_number() OVER (
             PARTITION BY m.log_id ORDER BY s.segment_start, s.segment_end DESC) AS rn
           FROM mended m JOIN seg s ON s.n_num = m.tail AND s.segment_end > m.start_time
            AND s.segment_start <= m.start_time + INTERVAL 1 HOUR
           WHERE m.end_time IS NULL OR m.end_time <= m.start_time)
SELECT m.log_id, m.tail AS n_num_log, m.pilot_name, m.start_time,
       coalesce(c.segment_end, m.end_time) AS end_time,
       m.tail IS DISTINCT FROM m.n_num_log AS tail_changed,
       coalesce(c.segment_end, m.end_time) IS DISTINCT FROM m.end_time AS end_changed
FROM mended m LEFT JOIN closed c ON c.log_id = m.log_id AND c.rn = 1
"""


def _tail_number_enrich_sql() -> str:
    from flightlake.plans.ingest_sql import TAIL_NUMBER_STEPS

    steps = TAIL_NUMBER_STEPS.format(src="src", col="icao_hex", out="n_num")
    return f"WITH src AS (SELECT roster_id, icao_hex FROM fleet_roster), {steps}\nSELECT roster_id, icao_hex, n_num FROM tn"


TAIL_NUMBER_ENRICH_SQL = _tail_number_enrich_sql()
