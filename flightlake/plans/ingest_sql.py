"""Reference SQL (DuckDB) for the feed decode and ingest queries.

Written independently of the Spark code from the wire-format rules, over the
tables registered under their names. ``TAIL_NUMBER_STEPS`` states the
address-to-tail arithmetic as staged CTEs over a relation ``{src}`` with an
address column ``{col}``; the ingest and enrichment references reuse it.
"""

from __future__ import annotations

_LETTERS = "'ABCDEFGHJKLMNPQRSTUVWXYZ'"
_LETTERS_DIGITS = "'ABCDEFGHJKLMNPQRSTUVWXYZ0123456789'"


def _suffix(k: str) -> str:
    return (
        f"(CASE WHEN {k} = 0 THEN '' ELSE substr({_LETTERS}, ({k} - 1) // 25 + 1, 1) || "
        f"CASE WHEN ({k} - 1) % 25 > 0 THEN substr({_LETTERS}, ({k} - 1) % 25, 1) ELSE '' END END)"
    )


TAIL_NUMBER_STEPS = (
    """
t0 AS (SELECT *, CASE WHEN regexp_full_match(upper({col}), 'A[0-9A-F]{{5}}')
                      THEN ('0x' || substr(upper({col}), 2))::BIGINT - 1 END AS _i FROM {src}),
t1 AS (SELECT *, _i // 101711 + 1 AS _d1, _i % 101711 AS _r1 FROM t0),
t2 AS (SELECT *, (_r1 - 601) // 10111 AS _d2, (_r1 - 601) % 10111 AS _r2 FROM t1),
t3 AS (SELECT *, (_r2 - 601) // 951 AS _d3, (_r2 - 601) % 951 AS _r3 FROM t2),
t4 AS (SELECT *, (_r3 - 601) // 35 AS _d4, (_r3 - 601) % 35 AS _r4 FROM t3),
tn AS (SELECT * EXCLUDE (_i, _d1, _r1, _d2, _r2, _d3, _r3, _d4, _r4),
  CASE WHEN _i IS NULL THEN NULL
       WHEN _i < 0 THEN 'N'
       WHEN _r1 < 601 THEN 'N' || _d1 || """
    + _suffix("_r1")
    + """
       WHEN _r2 < 601 THEN 'N' || _d1 || _d2 || """
    + _suffix("_r2")
    + """
       WHEN _r3 < 601 THEN 'N' || _d1 || _d2 || _d3 || """
    + _suffix("_r3")
    + f"""
       ELSE 'N' || _d1 || _d2 || _d3 || _d4 ||
            CASE WHEN _r4 > 0 THEN substr({_LETTERS_DIGITS}, CAST(_r4 AS INTEGER), 1) ELSE '' END
  END AS {{out}}
FROM t4)"""
)

# Split, type and classify every feed line (positions are 1-based in DuckDB lists).
_DECODE_STEPS = r"""
f AS (SELECT source_file, line_no, received_at, line,
             string_split(replace(line, chr(13), ''), ',') AS fs FROM feed_lines),
v AS (SELECT *,
  len(fs) = 22 AS arity_ok,
  (fs[2] <> '' AND fs[3] <> '' AND fs[4] <> '' AND fs[7] <> '' AND fs[8] <> '' AND fs[9] <> ''
   AND fs[10] <> '') AS required_ok,
  CASE WHEN regexp_full_match(fs[2], '[+-]?[0-9]+') THEN try_cast(fs[2] AS INTEGER) END AS transmission_type,
  CASE WHEN regexp_full_match(fs[3], '[+-]?[0-9]+') THEN try_cast(fs[3] AS INTEGER) END AS session_id,
  CASE WHEN regexp_full_match(fs[4], '[+-]?[0-9]+') THEN try_cast(fs[4] AS INTEGER) END AS aircraft_id,
  fs[5] AS hex_ident,
  CASE WHEN regexp_full_match(fs[6], '[+-]?[0-9]+') THEN try_cast(fs[6] AS SMALLINT) END AS flight_id,
  CASE WHEN regexp_full_match(fs[7], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
       THEN CAST(try_strptime(fs[7], '%Y/%m/%d') AS DATE) END AS generated_date,
  CASE WHEN regexp_full_match(fs[8], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
       THEN substr(fs[8], 1, 8) || '.' || rpad(regexp_extract(fs[8], '\.([0-9]+)$', 1), 6, '0') END
    AS generated_time,
  CASE WHEN regexp_full_match(fs[9], '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
       THEN CAST(try_strptime(fs[9], '%Y/%m/%d') AS DATE) END AS logged_date,
  CASE WHEN regexp_full_match(fs[10], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?')
       THEN substr(fs[10], 1, 8) || '.' || rpad(regexp_extract(fs[10], '\.([0-9]+)$', 1), 6, '0') END
    AS logged_time,
  fs[11] AS callsign,
  CASE WHEN regexp_full_match(fs[12], '[+-]?[0-9]+') THEN try_cast(fs[12] AS INTEGER) END AS altitude,
  CASE WHEN regexp_full_match(fs[13], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND abs(try_cast(fs[13] AS DOUBLE)) <= 3.4028234663852886e38
       THEN CAST(try_cast(fs[13] AS DOUBLE) AS FLOAT) END AS ground_speed,
  CASE WHEN regexp_full_match(fs[14], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND abs(try_cast(fs[14] AS DOUBLE)) <= 3.4028234663852886e38
       THEN CAST(try_cast(fs[14] AS DOUBLE) AS FLOAT) END AS track,
  CASE WHEN regexp_full_match(fs[15], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(fs[15] AS DOUBLE)) THEN try_cast(fs[15] AS DOUBLE) END AS lat,
  CASE WHEN regexp_full_match(fs[16], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(fs[16] AS DOUBLE)) THEN try_cast(fs[16] AS DOUBLE) END AS lon,
  CASE WHEN regexp_full_match(fs[17], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND round(try_cast(fs[17] AS DOUBLE)) BETWEEN -32768 AND 32767
       THEN CAST(round(try_cast(fs[17] AS DOUBLE)) AS SMALLINT) END AS vertical_rate,
  CASE WHEN regexp_full_match(fs[18], '[+-]?[0-9]+') THEN try_cast(fs[18] AS SMALLINT) END AS squawk,
  CASE WHEN regexp_full_match(fs[19], '[+-]?[0-9]+') THEN try_cast(fs[19] AS SMALLINT) END AS alert,
  CASE WHEN regexp_full_match(fs[20], '[+-]?[0-9]+') THEN try_cast(fs[20] AS SMALLINT) END AS emergency,
  CASE WHEN regexp_full_match(fs[21], '[+-]?[0-9]+') THEN try_cast(fs[21] AS SMALLINT) END AS spi,
  CASE WHEN regexp_full_match(fs[22], '[+-]?[0-9]+') THEN try_cast(fs[22] AS SMALLINT) END AS is_on_ground
FROM f),
c AS (SELECT *,
  CASE WHEN NOT arity_ok THEN 'bad_arity'
       WHEN NOT required_ok THEN 'missing_required'
       WHEN (fs[2] <> '' AND transmission_type IS NULL) OR (fs[3] <> '' AND session_id IS NULL)
         OR (fs[4] <> '' AND aircraft_id IS NULL) OR (fs[6] <> '' AND flight_id IS NULL)
         OR (fs[7] <> '' AND generated_date IS NULL) OR (fs[8] <> '' AND generated_time IS NULL)
         OR (fs[9] <> '' AND logged_date IS NULL) OR (fs[10] <> '' AND logged_time IS NULL)
         OR (fs[12] <> '' AND altitude IS NULL) OR (fs[13] <> '' AND ground_speed IS NULL)
         OR (fs[14] <> '' AND track IS NULL) OR (fs[15] <> '' AND lat IS NULL)
         OR (fs[16] <> '' AND lon IS NULL) OR (fs[17] <> '' AND vertical_rate IS NULL)
         OR (fs[18] <> '' AND squawk IS NULL) OR (fs[19] <> '' AND alert IS NULL)
         OR (fs[20] <> '' AND emergency IS NULL) OR (fs[21] <> '' AND spi IS NULL)
         OR (fs[22] <> '' AND is_on_ground IS NULL) THEN 'bad_value'
       WHEN fs[15] <> '' AND fs[16] = '' THEN 'lat_without_lon'
  END AS reason
FROM v)"""

_WIRE = """'MSG' AS message_type, transmission_type, session_id, aircraft_id, hex_ident, flight_id,
  generated_date, generated_time, logged_date, logged_time, callsign, altitude, ground_speed, track,
  lat, lon, vertical_rate, squawk, alert, emergency, spi, is_on_ground"""

FEED_REJECTS_SQL = f"""
WITH {_DECODE_STEPS}
SELECT source_file, line_no, received_at, line, reason FROM c WHERE reason IS NOT NULL
"""

SQUITTER_DECODE_SQL = f"""
WITH {_DECODE_STEPS}
SELECT source_file, line_no, {_WIRE}, received_at AS parsed_time FROM c WHERE reason IS NULL
"""

INGEST_COUNTS_SQL = f"""
WITH {_DECODE_STEPS}
SELECT count(*) AS lines_read, count(*) FILTER (WHERE reason IS NULL) AS rows_added,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rows_rejected FROM c
"""

FEED_FILE_REPORT_SQL = f"""
WITH {_DECODE_STEPS}
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE reason IS NULL) AS stored,
       count(*) FILTER (WHERE reason = 'bad_arity') AS bad_arity,
       count(*) FILTER (WHERE reason = 'missing_required') AS missing_required,
       count(*) FILTER (WHERE reason = 'bad_value') AS bad_value,
       count(*) FILTER (WHERE reason = 'lat_without_lon') AS lat_without_lon,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM c GROUP BY source_file
"""

FEED_INGEST_BATCH_SQL = (
    f"""
WITH {_DECODE_STEPS},
ok AS (SELECT {_WIRE}, received_at AS parsed_time FROM c WHERE reason IS NULL),
"""
    + TAIL_NUMBER_STEPS.format(src="ok", col="hex_ident", out="n_num")
    + """,
d AS (SELECT *, 2 * 6371.0088 * asin(sqrt(least(1.0,
        pow(sin((radians(lat) - radians(39.5)) / 2), 2)
        + cos(radians(39.5)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(-98.3)) / 2), 2))))
        AS km FROM tn)
SELECT message_type, transmission_type, session_id, aircraft_id, hex_ident, n_num, flight_id,
       generated_date, generated_time, logged_date, logged_time, callsign, altitude, ground_speed,
       track, lat, lon, vertical_rate,
       CASE WHEN lat IS NOT NULL THEN km * 0.539956803 END AS distance_nm,
       CASE WHEN lat IS NOT NULL THEN km * 0.621371192 END AS distance_miles,
       squawk, alert, emergency, spi, is_on_ground, parsed_time, CAST(parsed_time AS DATE) AS ingest_date
FROM d
"""
)
