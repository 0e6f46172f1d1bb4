"""Publish the stored tables and the five query views to the SQL catalog.

Tables are registered as external Parquet tables over the stored data with
``CREATE TABLE IF NOT EXISTS`` and the declared columns, so publishing never
touches or replaces data. Views are created with ``CREATE OR REPLACE VIEW``
so a rerun updates their definitions. Running it twice gives the same
catalog.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flightlake import schemas
from flightlake.sources.tables import table_path

PUBLISHED_TABLES = ("squitters", "flight_log", "plane_tracker")

# Spark SQL of the five views; each returns what the function of the same
# name in flightlake.operators.views returns. In log_view, flights are cut into the
# days that they touch, so a message meets only flights of its own tail and day,
# and only those days' partitions are read.
VIEW_SQL = {
    "callsigns": """
        SELECT callsign, hex_ident, n_num, to_date(parsed_time) AS date_seen,
               max(parsed_time) AS last_seen, min(parsed_time) AS first_seen
        FROM {db}.squitters WHERE callsign != ''
        GROUP BY callsign, hex_ident, n_num, to_date(parsed_time)""",
    "locations": """
        SELECT hex_ident, n_num, parsed_time, lon, lat, altitude, distance_nm
        FROM {db}.squitters WHERE lat >= 0""",
    "log_view": """
        SELECT s.hex_ident, s.n_num, s.altitude, s.ground_speed, s.track, s.lat, s.lon,
               s.distance_nm, s.vertical_rate, s.squawk, s.emergency, s.spi, s.is_on_ground,
               s.generated_date, s.generated_time, s.parsed_time
        FROM {db}.squitters s JOIN
             (SELECT n_num_log, start_time, end_time, explode(sequence(first, last)) AS day
              FROM (SELECT *, greatest(to_date(start_time), (SELECT min(ingest_date) FROM {db}.squitters)) AS first,
                           least(to_date(end_time), (SELECT max(ingest_date) FROM {db}.squitters)) AS last
                    FROM {db}.flight_log WHERE start_time < end_time) WHERE first <= last) f
          ON s.n_num = f.n_num_log AND s.ingest_date = f.day
             AND s.parsed_time > f.start_time AND s.parsed_time < f.end_time
        ORDER BY s.parsed_time""",
    "most_seen": """
        SELECT n_num, count(DISTINCT generated_date) AS count
        FROM {db}.squitters GROUP BY n_num ORDER BY count DESC""",
    "tracked_planes": """
        SELECT s.hex_ident, s.n_num, s.altitude, s.ground_speed, s.track, s.lat, s.lon,
               s.distance_nm, s.vertical_rate, s.squawk, s.emergency, s.spi, s.is_on_ground,
               s.generated_date, s.generated_time, s.parsed_time
        FROM {db}.squitters s LEFT SEMI JOIN
             (SELECT n_num_tracked FROM {db}.plane_tracker WHERE active) t
          ON s.n_num = t.n_num_tracked
        ORDER BY s.parsed_time DESC NULLS FIRST""",
}


def database_for(warehouse: str) -> str:
    """A catalog database name stable for one warehouse folder."""
    return "flightlake_" + hashlib.sha1(warehouse.rstrip("/").encode()).hexdigest()[:10]


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def publish(spark: SparkSession, warehouse: str, database: str | None = None) -> DataFrame:
    """Register the three tables if absent and (re)create the five views.

    Returns one row per published object (name, kind).
    """
    db = database or database_for(warehouse)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    for name in PUBLISHED_TABLES:
        schema = schemas.TABLES[name]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {db}.{name} ({_ddl(schema)}) USING parquet "
            f"LOCATION '{table_path(warehouse, name)}'"
        )
    for name, sql in VIEW_SQL.items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {sql.format(db=db)}")
    published = [
        (t.name, "view" if t.tableType == "VIEW" else "table")
        for t in spark.catalog.listTables(db)
        if t.name in PUBLISHED_TABLES or t.name in VIEW_SQL
    ]
    return spark.createDataFrame(sorted(published), "name string, kind string")


def catalog_publish(spark: SparkSession, warehouse: str) -> DataFrame:
    return publish(spark, warehouse)
