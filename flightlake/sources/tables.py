"""Readers for the stored tables of a warehouse folder.

A warehouse is a folder holding one Parquet dataset per table
(``<warehouse>/<name>.parquet``). Every read passes the explicit schema from
:mod:`flightlake.schemas`, so Parquet column pruning and filter pushdown apply
and no file is opened just to infer types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from flightlake import schemas


def table_path(warehouse: str, name: str) -> str:
    return os.path.join(warehouse, f"{name}.parquet")


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(warehouse, name))


def squitters(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "squitters")


def feed_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "feed_lines")


def flight_log(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "flight_log")


def flight_requests(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "flight_requests")


def plane_tracker(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "plane_tracker")


def tracker_requests(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "tracker_requests")


def fleet_roster(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, "fleet_roster")
