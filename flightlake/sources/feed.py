"""Readers for raw landed SBS-1 text files (the receiver's wire format).

Each landed file is one rotation of the receiver's port output, one message
per line. Lines end with ``\\n`` only; a lone ``\\r`` inside a field is data. The
arrival time of a line is the file's modification time, converted to UTC wall
clock; collectors that know per-line arrival times should land the
``feed_lines`` Parquet layout instead.

Files may lie in folders, such as one per day.

A batch read splits large files over several tasks. Line numbers come from the
lines' places in their split and the number of lines in earlier splits, so
nothing is sorted or shuffled. The stream reads each file whole, in one task:
what lands continuously is rotated every few minutes and stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _arrived() -> Column:
    modified = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), modified)


def read_feed_text(spark: SparkSession, path: str) -> DataFrame:
    """Landed text files as feed lines (source_file, line_no, received_at, line)."""
    # The id counts the lines of a task in the order they are read.
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("split"),
        _arrived().alias("received_at"), F.col("value").alias("line"), F.monotonically_increasing_id().alias("id"),
    )
    splits = lines.groupBy("source_file", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    # One row per split of the files, which is 128 MB of text by default.
    numbered = lines.join(F.broadcast(splits), ["source_file", "split"])
    line_no = F.col("id") - F.col("first") + F.col("before") + 1
    return numbered.select("source_file", line_no.cast("int").alias("line_no"), "received_at", "line")


def _lines(files: DataFrame) -> DataFrame:
    """The lines of files that were read whole.

    All that needs the whole text is done once per file, before it is taken
    apart, so that the work grows with the length of a file and not its square.
    """
    # A trailing newline ends the last line; it does not start an empty one.
    text = F.regexp_replace("value", r"\n\z", "")
    lines = files.where(F.col("value") != "").select(
        F.col("_metadata.file_path").alias("source_file"),
        _arrived().alias("received_at"),
        F.posexplode(F.split(text, "\n", -1)).alias("pos", "line"),
    )
    return lines.select("source_file", (F.col("pos") + 1).cast("int").alias("line_no"), "received_at", "line")


def read_feed_text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed text files as a stream of feed lines."""
    reader = spark.readStream.schema("value string").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _lines(reader.text(path, wholetext=True))
