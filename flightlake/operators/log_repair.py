"""Repairs of logged flights that match no message because of how they were typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.functions.tail_numbers import tail_to_icao
from flightlake.functions.times import micros


def mended_tail(typed: Column) -> Column:
    """The US registration meant by a typed tail number; the text itself if there is none.

    Outer spaces, lower case and a missing ``N`` are mended.
    """
    plain = F.upper(F.trim(typed))
    with_n = F.concat(F.lit("N"), plain)
    return (
        F.when(tail_to_icao(plain).isNotNull(), plain).when(tail_to_icao(with_n).isNotNull(), with_n).otherwise(typed)
    )


def repair_flight_log(flight_log: DataFrame, segments: DataFrame) -> DataFrame:
    """The flight log with mended tails, and its open or reversed flights closed.

    Such a flight ends when its aircraft fell silent: at the end of the first
    flight segment that was under way at its start or began within an hour of
    it. Without one it stays open. Repairing twice changes nothing more.
    """
    log = flight_log.withColumn("_tail", mended_tail(F.col("n_num_log")))
    unclosed = log.where(F.col("end_time").isNull() | (F.col("end_time") <= F.col("start_time")))
    heard = (
        (F.col("n_num") == F.col("_tail"))
        & (F.col("segment_end") > F.col("start_time"))
        & (F.col("segment_start") <= F.col("start_time") + F.make_dt_interval(hours=F.lit(1)))
    )
    first = F.struct("segment_start", -micros(F.col("segment_end")))
    silent = (
        unclosed.select("log_id", "_tail", "start_time")
        .join(segments.select("n_num", "segment_start", "segment_end"), heard)
        .groupBy("log_id")
        .agg(F.min_by("segment_end", first).alias("_silent"))
    )
    end_time = F.coalesce("_silent", "end_time")
    return log.join(silent, "log_id", "left").select(
        "log_id",
        F.col("_tail").alias("n_num_log"),
        "pilot_name",
        "start_time",
        end_time.alias("end_time"),
        (~F.col("_tail").eqNullSafe(F.col("n_num_log"))).alias("tail_changed"),
        (~end_time.eqNullSafe(F.col("end_time"))).alias("end_changed"),
    )
