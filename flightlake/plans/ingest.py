"""Batch ingest: landed feed lines -> stored ``squitters`` plus a reject table.

The whole ingest is one narrow stage per output (scan -> decode -> enrich ->
write); it scales with the number of feed files. Lines are shuffled only if the
files are so large that a task could not sort its rows by day in little memory.
Rows are appended by column name and partitioned by ``ingest_date`` so readers
prune whole days.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flightlake.config import HOME_RECEIVER, Receiver
from flightlake.operators import decode
from flightlake.operators.enrich import to_squitters
from flightlake.schemas import SQUITTER_COLUMNS
from flightlake.session import scratch_dir
from flightlake.sources import tables
from flightlake.sources.sinks import append_squitters, in_small_tasks, read_squitters_at


def stored_rows(feed: DataFrame, receiver: Receiver = HOME_RECEIVER) -> DataFrame:
    """Decoded and enriched rows for every storable feed line (26 + ingest_date)."""
    return to_squitters(decode.decode_messages(feed), receiver)


def decoded_rows(feed: DataFrame) -> DataFrame:
    """Typed wire fields of every storable line, keyed by file and line number."""
    return decode.decode_messages(feed, keep=("source_file", "line_no"))


def rejected_rows(feed: DataFrame) -> DataFrame:
    """Every unstorable line with its first failing reason."""
    return decode.reject_lines(feed).select("source_file", "line_no", "received_at", "line", "reason")


@dataclass
class IngestReport:
    lines_read: int
    rows_added: int
    rows_rejected: int


def run_batch_ingest(
    feed: DataFrame,
    squitters_path: str,
    rejects_path: str,
    receiver: Receiver = HOME_RECEIVER,
) -> IngestReport:
    """Append the storable rows to ``squitters_path`` and quarantine the rest.

    The rows are counted as they are written, so nothing is decoded again for the
    report. Each output is its own narrow job over the feed; the feed is
    re-read rather than cached, which keeps executor memory flat.
    """
    added, refused = Observation(), Observation()
    total = F.count(F.lit(1)).alias("rows")
    append_squitters(stored_rows(in_small_tasks(feed), receiver).observe(added, total), squitters_path)
    rejected_rows(feed).observe(refused, total).write.mode("append").parquet(rejects_path)
    rows_added, rows_rejected = added.get["rows"], refused.get["rows"]
    return IngestReport(rows_added + rows_rejected, rows_added, rows_rejected)


def ingest_counts_of(feed: DataFrame) -> DataFrame:
    """One row: lines read, rows stored and lines rejected, in one pass.

    The three counts come from a single aggregate over the shared validity
    expression, so the feed is scanned once and ``lines_read`` always equals
    ``rows_added + rows_rejected``.
    """
    flagged = decode.with_reason(feed)
    return flagged.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("_reason").isNull()).alias("rows_added"),
        F.count_if(F.col("_reason").isNotNull()).alias("rows_rejected"),
    )


def feed_file_report_of(feed: DataFrame) -> DataFrame:
    """Per landed file: lines, stored rows, rejects by reason, arrival span."""
    flagged = decode.with_reason(feed)
    counts = [
        F.count_if(F.col("_reason") == F.lit(reason)).alias(reason) for reason in decode.REJECT_REASONS
    ]
    return flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_reason").isNull()).alias("stored"),
        *counts,
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


# Queries over a warehouse folder ------------------------------------------------


def feed_ingest_batch(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ingest all landed feed lines into a new squitters table and return its rows.

    The rows are appended to a fresh table under the shared scratch folder,
    then read back, so the result is exactly what the append wrote. The
    rejects and a one-row report of the counts lie beside it.
    """
    target = scratch_dir(spark, "squitters")
    report = run_batch_ingest(tables.feed_lines(spark, warehouse), f"{target}/squitters", f"{target}/rejects")
    counts = {name: F.lit(value).cast("long") for name, value in asdict(report).items()}
    spark.range(1).select(*(value.alias(name) for name, value in counts.items())).write.parquet(f"{target}/report")
    return read_squitters_at(spark, f"{target}/squitters").select(*SQUITTER_COLUMNS)


def feed_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    return rejected_rows(tables.feed_lines(spark, warehouse))


def squitter_decode(spark: SparkSession, warehouse: str) -> DataFrame:
    return decoded_rows(tables.feed_lines(spark, warehouse))


def ingest_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    return ingest_counts_of(tables.feed_lines(spark, warehouse))


def feed_file_report(spark: SparkSession, warehouse: str) -> DataFrame:
    return feed_file_report_of(tables.feed_lines(spark, warehouse))
