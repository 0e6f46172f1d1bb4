"""Turns raw documents into token ids for training, in stages that each write a table.

Toxic documents go, one of each group of near-duplicates stays, passages that
several documents share stay in the first one only, the sources are mixed, and
the texts are encoded. Every text keeps its place in the mixed order as ``slot``
and ``place``, as files are not read back in the order they were written. A stage reads what the previous one wrote, so a failed
run can go on from the last complete table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlake.llm import byte_pairs, mixing, near_dedup, passage_dedup, toxicity
from flightlake.llm.corpus import token_ranks
from flightlake.session import scratch_dir
from flightlake.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.fit_from_labels(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return passage_dedup.drop_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed(docs, with_place=True)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return byte_pairs.encode(docs.sort("slot", "place"), token_ranks(), keep=("slot", "place"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the tables between them go to the shared checkpoint folder."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}.parquet")
        docs = spark.read.parquet(f"{folder}/{name}.parquet")
    return STAGES[-1][1](spark, docs, sf_dir)
