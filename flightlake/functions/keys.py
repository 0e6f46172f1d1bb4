"""The aircraft key shared by the reports.

An aircraft is its address upper-cased: the feed carries both cases for the
same transponder. Rows with an empty address belong to no aircraft.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aircraft() -> Column:
    return F.upper(F.col("hex_ident"))


def aircraft_or_null() -> Column:
    """The aircraft key, NULL for an empty address (for distinct counts)."""
    return F.when(F.col("hex_ident") != "", aircraft())


def with_aircraft(df: DataFrame, out: str = "aircraft") -> DataFrame:
    """Rows that have an address, with the aircraft key added."""
    return df.where(F.col("hex_ident") != "").withColumn(out, aircraft())


def day_of(col: str = "parsed_time") -> Column:
    return F.to_date(F.col(col))
