"""Data-quality reports over the stored messages: delays, clock drift, defects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.config import RECEIVER_UTC_OFFSET_HOURS
from flightlake.functions.times import generated_ts, seconds_between
from flightlake.schemas import SQUITTER_COLUMNS


def generated_utc() -> Column:
    """The receiver's generated timestamp shifted from its local clock to UTC."""
    return generated_ts() - F.make_dt_interval(F.lit(0), F.lit(RECEIVER_UTC_OFFSET_HOURS))


def delay_seconds() -> Column:
    return seconds_between(F.col("parsed_time"), generated_utc())


def late_arrivals(squitters: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Messages stored more than ``threshold_seconds`` after the receiver made them."""
    return (
        squitters.select(
            "hex_ident",
            "n_num",
            generated_utc().alias("generated_utc"),
            "parsed_time",
            delay_seconds().alias("delay_seconds"),
        )
        .where(F.col("delay_seconds") > threshold_seconds)
    )


def receiver_clock_offset(squitters: DataFrame) -> DataFrame:
    """Daily spread of ``parsed_time - generated timestamp``, in seconds."""
    offset = seconds_between(F.col("parsed_time"), generated_ts())
    return (
        squitters.select("ingest_date", offset.alias("offset"))
        .groupBy("ingest_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.avg("offset").alias("avg_offset"),
        )
    )


def squitter_quality_report(squitters: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Daily counts of the known defects in the stored messages.

    Rows are first collapsed to distinct rows with a multiplicity (one
    shuffle that also yields the duplicate count), then every defect is a
    weighted sum per day (a second, tiny shuffle).
    """
    grouped = squitters.groupBy(*SQUITTER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))

    def weighted(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("_n")).otherwise(0)), F.lit(0)).cast("long")

    return grouped.groupBy("ingest_date").agg(
        F.sum("_n").cast("long").alias("rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        weighted(F.col("hex_ident").rlike("[a-f]")).alias("lower_hex"),
        weighted(F.col("hex_ident") == "").alias("empty_hex"),
        weighted(F.col("n_num").isNull()).alias("null_n_num"),
        weighted(F.col("lat") < 0).alias("south"),
        weighted(F.col("lon").isNotNull() & F.col("lat").isNull()).alias("lon_without_lat"),
        weighted((F.col("callsign") != "") & (F.trim(F.col("callsign")) == "")).alias("blank_callsign"),
        weighted(F.coalesce(delay_seconds() > late_seconds, F.lit(False))).alias("late"),
    )


def squitter_dedup(squitters: DataFrame) -> DataFrame:
    """One row per distinct stored row, comparing all 27 columns exactly."""
    return squitters.select(*SQUITTER_COLUMNS).distinct()


# Reference SQL (DuckDB) ---------------------------------------------------------

LATE_ARRIVALS_SQL = """
WITH g AS (SELECT hex_ident, n_num, parsed_time,
                  generated_date + CAST(generated_time AS TIME) + INTERVAL 5 HOUR AS generated_utc
           FROM squitters)
SELECT hex_ident, n_num, generated_utc, parsed_time,
       (epoch_us(parsed_time) - epoch_us(generated_utc)) / 1e6 AS delay_seconds
FROM g WHERE (epoch_us(parsed_time) - epoch_us(generated_utc)) / 1e6 > 3600
"""

RECEIVER_CLOCK_OFFSET_SQL = """
WITH o AS (SELECT ingest_date,
                  (epoch_us(parsed_time) - epoch_us(generated_date + CAST(generated_time AS TIME))) / 1e6
                    AS off
           FROM squitters)
SELECT ingest_date, count(*) AS rows, min(off) AS min_offset, max(off) AS max_offset,
       avg(off) AS avg_offset
FROM o GROUP BY 1
"""

SQUITTER_QUALITY_REPORT_SQL = """
WITH d AS (SELECT ingest_date, count(*) AS n FROM (SELECT DISTINCT * FROM squitters) GROUP BY 1)
SELECT s.ingest_date, count(*) AS rows, count(*) - any_value(d.n) AS duplicate_rows,
       count(*) FILTER (WHERE regexp_matches(hex_ident, '[a-f]')) AS lower_hex,
       count(*) FILTER (WHERE hex_ident = '') AS empty_hex,
       count(*) FILTER (WHERE n_num IS NULL) AS null_n_num,
       count(*) FILTER (WHERE lat < 0) AS south,
       count(*) FILTER (WHERE lon IS NOT NULL AND lat IS NULL) AS lon_without_lat,
       count(*) FILTER (WHERE callsign <> '' AND trim(callsign) = '') AS blank_callsign,
       count(*) FILTER (WHERE (epoch_us(parsed_time)
            - epoch_us(generated_date + CAST(generated_time AS TIME) + INTERVAL 5 HOUR)) / 1e6 > 3600)
         AS late
FROM squitters s JOIN d ON d.ingest_date = s.ingest_date GROUP BY 1
"""

SQUITTER_DEDUP_SQL = "SELECT DISTINCT * FROM squitters"
