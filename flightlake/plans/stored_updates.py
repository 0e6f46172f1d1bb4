"""Updates of the current stored tables, as readers see them through the SQL catalog.

A table that takes requests is rewritten into a new folder, together with a
record of every request applied so far. Pointing the catalog table at that
folder is the only step that readers notice, and it switches both at once. A
run that fails before it leaves the old table current, and the next run
completes the update. No file of an earlier version is removed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake.operators import dimensions
from flightlake.session import checkpoint_root
from flightlake.sources.sinks import path_exists

OUTCOMES = "request_id long, outcome string, log_id long"
ADDED = "added"


def _described(spark: SparkSession, table: str, field: str) -> str:
    """A property of a catalog table, such as its ``Location``."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where(F.col("col_name") == field).first().data_type


def _new_flights(log: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    numbered = dimensions.numbered_requests(log, requests)
    return dimensions.with_flights(log, numbered), numbered.select("request_id", F.lit(ADDED).alias("outcome"), "log_id")


def _new_watchlist(tracker: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    outcome = F.coalesce("reason", F.lit(ADDED)).alias("outcome")
    outcomes = dimensions.flag_requests(tracker, requests).select(
        "request_id", outcome, F.lit(None).cast("long").alias("log_id")
    )
    return dimensions.watchlist_load(tracker, requests), outcomes


def apply_requests(
    spark: SparkSession,
    table: str,
    requests: DataFrame,
    change: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
    folder: str,
) -> DataFrame:
    """Apply the requests that are new to a catalog table; return the outcome of each request.

    ``change`` gives the new table and the outcomes. A request is applied once,
    so a second run changes nothing.
    """
    record = f"{_described(spark, table, 'Location').rsplit('/', 1)[0]}/requests-{table.rsplit('.', 1)[-1]}"
    known = spark.read.schema(OUTCOMES).parquet(record) if path_exists(spark, record) else spark.createDataFrame([], OUTCOMES)
    pending = requests.join(known, "request_id", "left_anti")
    if not pending.isEmpty():
        version = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
        record = f"{version}/requests-{table.rsplit('.', 1)[-1]}"
        rows, outcomes = change(spark.table(table), pending)
        rows.write.parquet(f"{version}/table")
        outcomes.unionByName(known).write.parquet(record)
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{version}/table'")
        known = spark.read.schema(OUTCOMES).parquet(record)
    return known.join(requests, "request_id", "left_semi")


def update_log_and_watchlist(
    spark: SparkSession, database: str, flight_requests: DataFrame, tracker_requests: DataFrame, folder: str
) -> DataFrame:
    """Bring the published flight log and watchlist up to date with their requests.

    ``folder`` takes the new versions of both tables. Returned is the outcome
    of each request, with the ``log_id`` that a flight got.
    """
    flights = apply_requests(spark, f"{database}.flight_log", flight_requests, _new_flights, folder)
    tracked = apply_requests(spark, f"{database}.plane_tracker", tracker_requests, _new_watchlist, folder)
    return flights.select(F.lit("flight_requests").alias("request_table"), "*").unionByName(
        tracked.select(F.lit("tracker_requests").alias("request_table"), "*")
    )


def drop_expired_days(spark: SparkSession, table: str, as_of: dt.date, keep_days: int = 14) -> DataFrame:
    """Drop the days of a partitioned catalog table that are more than ``keep_days`` before ``as_of``.

    Returned is what each dropped day held. The table must be external: its
    readers no longer see those days, while the files stay for the storage's
    own expiry rule.
    """
    if _described(spark, table, "Type") != "EXTERNAL":
        raise ValueError(f"{table} is not an external table, so dropping its days would delete their files")
    checkpoint_root(spark)
    expired = (
        spark.table(table)
        .where(F.col("ingest_date") < F.lit(as_of - dt.timedelta(days=keep_days)))
        .groupBy("ingest_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("parsed_time").alias("first_received"),
            F.max("parsed_time").alias("last_received"),
        )
        .checkpoint()
    )
    # One row per day: bounded by the table's time span.
    days = [f"PARTITION (ingest_date = DATE'{row.ingest_date}')" for row in expired.select("ingest_date").collect()]
    if days:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(days)}")
    return expired
