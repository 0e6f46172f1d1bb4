"""Expected traffic per hour, to notice a failing antenna or receiver."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS_A_DAY = 24
LEVEL_GAIN, SEASON_GAIN = 0.1, 0.3
LEAST_EXPECTED = 10


def expected_counts(counts: np.ndarray) -> np.ndarray:
    """Each hour's count as foretold by the hours before it; the first day only starts the forecast.

    Exponential smoothing with a level and a daily season that is added to it.
    """
    if len(counts) <= HOURS_A_DAY:
        return np.empty(0)
    level = counts[:HOURS_A_DAY].mean()
    season = counts[:HOURS_A_DAY] - level
    expected = np.empty(len(counts) - HOURS_A_DAY)
    for i, count in enumerate(counts[HOURS_A_DAY:]):
        hour = i % HOURS_A_DAY
        expected[i] = level + season[hour]
        error = count - expected[i]
        season[hour] += SEASON_GAIN * error
        level += LEVEL_GAIN * error
    return expected


def _forecast(hours: pd.DataFrame) -> pd.DataFrame:
    series = hours.set_index("number")["messages"].sort_index()
    series = series.reindex(range(series.index[0], series.index[-1] + 1), fill_value=0)
    later = series.iloc[HOURS_A_DAY:]
    return pd.DataFrame({"number": later.index, "messages": later.to_numpy(), "expected": expected_counts(series.to_numpy(float))})


def traffic_forecast(squitters: DataFrame) -> DataFrame:
    """Messages and expected messages of every hour but those of the first 24; ``low`` marks less than half.

    Messages are counted in parallel. The forecast then goes through one small row
    per hour in order, 8,760 a year.
    """
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    number = F.timestamp_diff("HOUR", start, F.date_trunc("hour", "parsed_time").cast("timestamp_ntz"))
    hours = squitters.groupBy(number.alias("number")).agg(F.count(F.lit(1)).alias("messages"))
    found = hours.groupBy().applyInPandas(_forecast, "number long, messages long, expected double")
    low = (F.col("expected") >= LEAST_EXPECTED) & (F.col("messages") < F.col("expected") / 2)
    return found.select((start + F.make_dt_interval(hours=F.col("number").cast("int"))).alias("hour"), "messages", "expected", low.alias("low"))
