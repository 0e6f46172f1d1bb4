"""Ordered scans (previous row, running max/min) that survive hot keys.

A plain ``Window.partitionBy(aircraft).orderBy(time)`` sends every row of an
aircraft to one task; an aircraft that sends a third of all messages then
becomes one giant sort. These helpers split each key into buckets (normally
a time bucket), scan inside ``(key, bucket)`` partitions, and carry the
value across buckets through a small per-bucket table:

1. inside each bucket, a running ``max``/``min`` over the rows before (or up
   to) the current one;
2. per bucket, the aggregate of the whole bucket (a partial aggregate);
3. across buckets, a running aggregate over the per-bucket table, which has
   one row per key and bucket, not per message;
4. a join on ``(key, bucket)`` that reuses the partitioning of step 1.

The previous row's value under a total order is the running ``max`` of a
struct whose leading fields are the ordering keys, so the same helper gives
``lag`` semantics without a per-key sort of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[Column],
    value: Column,
    out: str,
    agg: str = "max",
    inclusive: bool = False,
    buckets_descending: bool = False,
) -> DataFrame:
    """Add ``out`` = ``agg`` of ``value`` over the rows ordered before each row.

    ``order`` must be consistent with ``bucket``: every row of an earlier
    bucket (later when ``buckets_descending``) comes before every row of a
    later one. ``inclusive`` also counts the current row.
    """
    fn = F.max if agg == "max" else F.min
    combine = F.greatest if agg == "max" else F.least
    frame_end = Window.currentRow if inclusive else -1

    within = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    tmp_value = f"{out}__v"
    scanned = df.withColumn(tmp_value, value).withColumn(f"{out}__in", fn(F.col(tmp_value)).over(within))

    bucket_order = F.col(bucket).desc() if buckets_descending else F.col(bucket).asc()
    per_bucket = scanned.groupBy(*keys, bucket).agg(fn(F.col(tmp_value)).alias(f"{out}__b"))
    across = Window.partitionBy(*keys).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*keys, bucket, fn(F.col(f"{out}__b")).over(across).alias(f"{out}__c"))

    joined = scanned.join(carried, [*keys, bucket], "left")
    return joined.withColumn(out, combine(F.col(f"{out}__in"), F.col(f"{out}__c"))).drop(
        tmp_value, f"{out}__in", f"{out}__c"
    )


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order_cols: Sequence[str],
    out: str = "_prev",
) -> DataFrame:
    """Add ``out``: a struct of ``order_cols`` of the previous row per key.

    The order is ``order_cols`` ascending; it should be total (ties among
    exactly equal rows are harmless). NULL for the first row of a key.
    """
    order = [F.col(c).asc() for c in order_cols]
    return ordered_scan(df, keys, bucket, order, F.struct(*order_cols), out, agg="max")
