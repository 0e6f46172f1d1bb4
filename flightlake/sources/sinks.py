"""Writers and path helpers for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlake import schemas
from flightlake.schemas import SQUITTER_COLUMNS

# Rows that one task sorts by day while it writes them (about 330 MB of memory). With
# more than 200 tasks, Spark also holds an input task's rows in memory to deal them.
ROWS_PER_TASK = 750_000


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files (recursively) under a folder, skipping hidden and marker files."""
    fs, hpath = _hadoop_path(spark, path)
    found = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        leaf = name.rsplit("/", 1)[-1]
        if not leaf.startswith(("_", ".")):
            found.append(name)
    return found


def refuse_stream_table(spark: SparkSession, path: str) -> None:
    """Raise if a stream writes the table at ``path``.

    Readers of such a table see only the files in the stream's commit log, so
    rows from a batch job would be invisible, and replaced days unreadable.
    Compacting it makes a copy that batch jobs may write.
    """
    if path_exists(spark, f"{path.rstrip('/')}/_spark_metadata"):
        raise ValueError(f"{path} is written by a stream; compact it into a new table before a batch job writes to it")


def in_small_tasks(rows: DataFrame) -> DataFrame:
    """The rows in tasks small enough to sort theirs by day in memory before writing them.

    Rows stay where they are unless a task would get more than ``ROWS_PER_TASK``.
    They are dealt by their values, as Spark would sort them first to deal them in turn.
    """
    per_task = rows.groupBy(F.spark_partition_id()).count()
    total, most = per_task.agg(F.sum("count"), F.max("count")).first()
    if (most or 0) <= ROWS_PER_TASK:
        return rows
    return rows.repartition(-(-total // ROWS_PER_TASK), *rows.columns)


def append_squitters(rows: DataFrame, path: str) -> None:
    """Append rows to a squitters table, by column name, partitioned by day."""
    refuse_stream_table(rows.sparkSession, path)
    rows.select(*SQUITTER_COLUMNS).write.mode("append").partitionBy("ingest_date").parquet(path)


def read_squitters_at(spark: SparkSession, path: str) -> DataFrame:
    """Read a squitters table written by this package (day-partitioned Parquet)."""
    return spark.read.schema(schemas.SQUITTERS).parquet(path).select(*SQUITTER_COLUMNS)


def write_table(df: DataFrame, path: str, partition_by: str | None = None, mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def with_ingest_date(df: DataFrame) -> DataFrame:
    return df.withColumn("ingest_date", F.to_date("parsed_time"))
