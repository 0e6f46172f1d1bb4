"""Explicit schemas of every stored table and of the landed feed.

Nothing in the package infers a schema: readers pass these, writers select
columns by these names, so a column reordering in a file never shifts data.
"""

from __future__ import annotations

from pyspark.sql import types as T

FEED_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

# The 22 typed wire fields of one SBS-1 message, in wire order.
WIRE_FIELDS = [
    ("message_type", T.StringType()),
    ("transmission_type", T.IntegerType()),
    ("session_id", T.IntegerType()),
    ("aircraft_id", T.IntegerType()),
    ("hex_ident", T.StringType()),
    ("flight_id", T.ShortType()),
    ("generated_date", T.DateType()),
    ("generated_time", T.StringType()),
    ("logged_date", T.DateType()),
    ("logged_time", T.StringType()),
    ("callsign", T.StringType()),
    ("altitude", T.IntegerType()),
    ("ground_speed", T.FloatType()),
    ("track", T.FloatType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("vertical_rate", T.ShortType()),
    ("squawk", T.ShortType()),
    ("alert", T.ShortType()),
    ("emergency", T.ShortType()),
    ("spi", T.ShortType()),
    ("is_on_ground", T.ShortType()),
]

# Stored message table, in table order (ingest_date is the partition column).
SQUITTERS = T.StructType(
    [
        T.StructField("message_type", T.StringType()),
        T.StructField("transmission_type", T.IntegerType()),
        T.StructField("session_id", T.IntegerType()),
        T.StructField("aircraft_id", T.IntegerType()),
        T.StructField("hex_ident", T.StringType()),
        T.StructField("n_num", T.StringType()),
        T.StructField("flight_id", T.ShortType()),
        T.StructField("generated_date", T.DateType()),
        T.StructField("generated_time", T.StringType()),
        T.StructField("logged_date", T.DateType()),
        T.StructField("logged_time", T.StringType()),
        T.StructField("callsign", T.StringType()),
        T.StructField("altitude", T.IntegerType()),
        T.StructField("ground_speed", T.FloatType()),
        T.StructField("track", T.FloatType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("vertical_rate", T.ShortType()),
        T.StructField("distance_nm", T.DoubleType()),
        T.StructField("distance_miles", T.DoubleType()),
        T.StructField("squawk", T.ShortType()),
        T.StructField("alert", T.ShortType()),
        T.StructField("emergency", T.ShortType()),
        T.StructField("spi", T.ShortType()),
        T.StructField("is_on_ground", T.ShortType()),
        T.StructField("parsed_time", T.TimestampNTZType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)

SQUITTER_COLUMNS = [f.name for f in SQUITTERS.fields]
# The 26 columns a relational target holds (no partition column).
SQUITTER_ROW_COLUMNS = [c for c in SQUITTER_COLUMNS if c != "ingest_date"]

# Columns returned by the two message views (log_view, tracked_planes).
MESSAGE_VIEW_COLUMNS = [
    "hex_ident",
    "n_num",
    "altitude",
    "ground_speed",
    "track",
    "lat",
    "lon",
    "distance_nm",
    "vertical_rate",
    "squawk",
    "emergency",
    "spi",
    "is_on_ground",
    "generated_date",
    "generated_time",
    "parsed_time",
]

FLIGHT_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("n_num_log", T.StringType()),
        T.StructField("pilot_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
    ]
)

FLIGHT_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("n_num_log", T.StringType()),
        T.StructField("pilot_name", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
    ]
)

PLANE_TRACKER = T.StructType(
    [
        T.StructField("n_num_tracked", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

TRACKER_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("n_num_tracked", T.StringType()),
        T.StructField("active", T.BooleanType()),
    ]
)

FLEET_ROSTER = T.StructType(
    [
        T.StructField("roster_id", T.LongType()),
        T.StructField("operator", T.StringType()),
        T.StructField("tail_number", T.StringType()),
        T.StructField("icao_hex", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

TABLES = {
    "feed_lines": FEED_LINES,
    "squitters": SQUITTERS,
    "flight_log": FLIGHT_LOG,
    "flight_requests": FLIGHT_REQUESTS,
    "plane_tracker": PLANE_TRACKER,
    "tracker_requests": TRACKER_REQUESTS,
    "fleet_roster": FLEET_ROSTER,
}
