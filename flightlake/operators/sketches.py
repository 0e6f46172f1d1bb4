"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All are single-pass partial aggregates: HyperLogLog++ sketches and
quantile summaries are built per task and merged, so their cost is a few
kilobytes per task and group, whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.keys import aircraft_or_null, day_of, with_aircraft

# Relative standard deviation of the HyperLogLog++ estimate (1%: five sigma is 5%).
DISTINCT_RSD = 0.01
# Size of a stored sketch: 2**14 registers have a standard error below 1%.
SKETCH_BITS = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_aircraft_daily(squitters: DataFrame) -> DataFrame:
    """Estimated distinct aircraft per UTC day (HyperLogLog++)."""
    return squitters.groupBy(day_of().alias("day")).agg(
        F.approx_count_distinct(aircraft_or_null(), rsd=DISTINCT_RSD).alias("aircraft_estimate")
    ).where(F.col("aircraft_estimate") > 0)


def daily_aircraft_sketches(squitters: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of the aircraft heard per UTC day, at most 16 KB each."""
    heard = with_aircraft(squitters).groupBy(day_of().alias("day"))
    return heard.agg(F.hll_sketch_agg("aircraft", F.lit(SKETCH_BITS)).alias("aircraft"))


def store_daily_aircraft(squitters: DataFrame, path: str) -> None:
    """Write the days' sketches to ``path``. Days that ``squitters`` doesn't hold keep theirs."""
    days = daily_aircraft_sketches(squitters).repartition("day")
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def distinct_aircraft_between(sketches: DataFrame) -> DataFrame:
    """Estimated distinct aircraft from every first to every later last day, from stored sketches alone.

    Each sketch is handed to the ranges that it can extend, and a running union
    adds one day after the other, so no range is put together from scratch.
    """
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    longer = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    firsts = sketches.withColumn("firsts", F.collect_list("day").over(so_far))
    return firsts.withColumn("first_day", F.explode("firsts")).select(
        "first_day",
        F.col("day").alias("last_day"),
        F.count(F.lit(1)).over(longer).alias("days"),
        F.hll_sketch_estimate(F.hll_union_agg("aircraft").over(longer)).alias("aircraft_estimate"),
    )


def approx_altitude_quantiles(squitters: DataFrame) -> DataFrame:
    """Approximate daily median, 90th and 99th percentile altitude."""
    q = F.percentile_approx("altitude", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        squitters.where(F.col("altitude").isNotNull())
        .groupBy(day_of().alias("day"))
        .agg(q.alias("q"))
        .select(
            "day",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def approx_frequent_aircraft(squitters: DataFrame, share: float = 0.01) -> DataFrame:
    """Aircraft sending at least ``share`` of all addressed messages.

    One pass of a partial count per aircraft (a per-task hash map, merged
    after the shuffle), filtered against the total row count, which Spark
    evaluates once as a scalar subquery. The counts it reports are exact,
    which is within any error bound.
    """
    rows = with_aircraft(squitters)
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy(F.col("aircraft").alias("hex_ident")).agg(F.count(F.lit(1)).alias("est_messages"))
    return counts.where(F.col("est_messages") >= total * F.lit(share))
