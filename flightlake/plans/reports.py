"""Read-only reports over a warehouse folder: ``report(spark, warehouse)``.

Each function reads the stored tables it needs (explicit schemas, so only
the referenced columns are scanned) and returns a lazy DataFrame; nothing
is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from flightlake.operators import movements, positions, quality, sessions, traffic, views
from flightlake.sources import tables

# Instant of the map snapshot report.
SNAPSHOT_INSTANT = dt.datetime(2026, 6, 15, 12, 0, 0)


def locations(spark: SparkSession, warehouse: str) -> DataFrame:
    return views.locations(tables.squitters(spark, warehouse))


def callsigns(spark: SparkSession, warehouse: str) -> DataFrame:
    return views.callsigns(tables.squitters(spark, warehouse))


def log_view(spark: SparkSession, warehouse: str) -> DataFrame:
    return views.log_view(tables.squitters(spark, warehouse), tables.flight_log(spark, warehouse))


def most_seen(spark: SparkSession, warehouse: str) -> DataFrame:
    return views.most_seen(tables.squitters(spark, warehouse))


def tracked_planes(spark: SparkSession, warehouse: str) -> DataFrame:
    return views.tracked_planes(tables.squitters(spark, warehouse), tables.plane_tracker(spark, warehouse))


def aircraft_daily_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.aircraft_daily_summary(tables.squitters(spark, warehouse))


def daily_traffic(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.daily_traffic(tables.squitters(spark, warehouse))


def traffic_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.traffic_rollup(tables.squitters(spark, warehouse))


def hourly_message_rate(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.hourly_message_rate(tables.squitters(spark, warehouse))


def max_range_daily(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.max_range_daily(tables.squitters(spark, warehouse))


def range_by_bearing(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.range_by_bearing(tables.squitters(spark, warehouse))


def position_heatmap(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.position_heatmap(tables.squitters(spark, warehouse))


def altitude_band_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.altitude_band_counts(tables.squitters(spark, warehouse))


def top_aircraft_by_messages(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.top_aircraft_by_messages(tables.squitters(spark, warehouse))


def non_us_aircraft(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.non_us_aircraft(tables.squitters(spark, warehouse))


def hex_case_conflicts(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.hex_case_conflicts(tables.squitters(spark, warehouse))


def new_aircraft_daily(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.new_aircraft_daily(tables.squitters(spark, warehouse))


def emergency_events(spark: SparkSession, warehouse: str) -> DataFrame:
    return traffic.emergency_events(tables.squitters(spark, warehouse))


def latest_positions(spark: SparkSession, warehouse: str) -> DataFrame:
    return positions.latest_positions(tables.squitters(spark, warehouse))


def positions_as_of(spark: SparkSession, warehouse: str) -> DataFrame:
    return positions.positions_as_of(tables.squitters(spark, warehouse), SNAPSHOT_INSTANT)


def closest_approaches_daily(spark: SparkSession, warehouse: str) -> DataFrame:
    return positions.closest_approaches_daily(tables.squitters(spark, warehouse))


def receiver_range_recompute(spark: SparkSession, warehouse: str) -> DataFrame:
    return positions.receiver_range_recompute(tables.squitters(spark, warehouse))


def late_arrivals(spark: SparkSession, warehouse: str) -> DataFrame:
    return quality.late_arrivals(tables.squitters(spark, warehouse))


def receiver_clock_offset(spark: SparkSession, warehouse: str) -> DataFrame:
    return quality.receiver_clock_offset(tables.squitters(spark, warehouse))


def squitter_quality_report(spark: SparkSession, warehouse: str) -> DataFrame:
    return quality.squitter_quality_report(tables.squitters(spark, warehouse))


def flight_segments(spark: SparkSession, warehouse: str) -> DataFrame:
    return sessions.flight_segments(tables.squitters(spark, warehouse))


def flight_tracks(spark: SparkSession, warehouse: str) -> DataFrame:
    return sessions.flight_tracks(tables.squitters(spark, warehouse))


def receiver_outages(spark: SparkSession, warehouse: str) -> DataFrame:
    return sessions.receiver_outages(tables.squitters(spark, warehouse))


def implausible_positions(spark: SparkSession, warehouse: str) -> DataFrame:
    return sessions.implausible_positions(tables.squitters(spark, warehouse))


def state_vectors(spark: SparkSession, warehouse: str) -> DataFrame:
    return movements.state_vectors(tables.squitters(spark, warehouse))


def takeoffs_landings(spark: SparkSession, warehouse: str) -> DataFrame:
    return movements.takeoffs_landings(tables.squitters(spark, warehouse))


def callsign_flight_numbers(spark: SparkSession, warehouse: str) -> DataFrame:
    return movements.callsign_flight_numbers(tables.squitters(spark, warehouse))


def receiver_coverage_daily(spark: SparkSession, warehouse: str) -> DataFrame:
    return movements.receiver_coverage_daily(tables.squitters(spark, warehouse))
