"""Flight phases per minute, from sparse and noisy messages."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.functions.times import seconds_between
from flightlake.operators.movements import GAP_SECONDS, state_vectors

PHASES = ("ground", "climb", "cruise", "descent")
CHANGE_COST = 2
STEADY_FEET_PER_MINUTE = 250

_UNKNOWN = "-"


def likeliest_phases(evidence: str) -> str:
    """The phase of each minute, as digits into :data:`PHASES`, for one digit or ``-`` of evidence each.

    A hidden Markov model: a phase that differs from its evidence costs 1, a change
    of phase costs 2, and the cheapest sequence wins (the Viterbi path). Of equally
    cheap ones the first in the order of :data:`PHASES` is taken. Costs are summed
    from the end, so that this choice can be made from the start.
    """
    rest, costs = [0] * len(PHASES), []
    for seen in reversed(evidence):
        change = min(rest) + CHANGE_COST
        rest = [min(own, change) + (seen != _UNKNOWN and int(seen) != k) for k, own in enumerate(rest)]
        costs.append(rest)
    path, before = [], None
    for options in reversed(costs):
        totals = [cost + CHANGE_COST * (before is not None and before != k) for k, cost in enumerate(options)]
        before = totals.index(min(totals))
        path.append(str(before))
    return "".join(path)


def flight_phases(squitters: DataFrame) -> DataFrame:
    """Whether each aircraft was on the ground, climbing, cruising or descending, per minute with messages.

    Minutes belong together while each is at most 30 minutes after the one before.
    Only a character per minute is gathered for each such sequence. The phase is
    NULL if nothing in the sequence tells it.
    """
    rate = F.col("vertical_rate")
    evidence = (
        F.when(F.coalesce(F.col("is_on_ground") != 0, F.lit(False)), "0")
        .when(rate > STEADY_FEET_PER_MINUTE, "1")
        .when(rate < -STEADY_FEET_PER_MINUTE, "3")
        .when(rate.isNotNull(), "2")
        .otherwise(_UNKNOWN)
    )
    minutes = state_vectors(squitters).select("hex_ident", "minute", evidence.alias("evidence"))
    in_order = Window.partitionBy("hex_ident").orderBy("minute")  # one row per minute, however many messages
    gap = seconds_between(F.col("minute"), F.lag("minute").over(in_order))
    start = F.when(gap.isNull() | (gap > GAP_SECONDS), F.col("minute"))
    sequences = (
        minutes.withColumn("start", start)
        .withColumn("start", F.max("start").over(in_order))
        .groupBy("hex_ident", "start")
        .agg(F.array_sort(F.collect_list(F.struct("minute", "evidence"))).alias("minutes"))
    )

    @F.pandas_udf("string")
    def decode(evidence: pd.Series) -> pd.Series:
        return evidence.map(likeliest_phases)

    seen = F.array_join("minutes.evidence", "")
    decoded = sequences.withColumn("path", F.when(seen.rlike("[0-3]"), decode(seen)))
    names = F.array(*map(F.lit, PHASES))
    each = decoded.select("hex_ident", "path", F.posexplode("minutes.minute").alias("place", "minute"))
    return each.select("hex_ident", "minute", F.get(names, F.substring("path", F.col("place") + 1, F.lit(1)).cast("int")).alias("phase"))
