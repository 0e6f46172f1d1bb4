"""Exact duplicate documents, found by refining groups step by step.

1. Documents are grouped by the length of their text and a hash of its
   beginning. A beginning's groups lie inside one length, so both steps take
   one pass and one small shuffle. Most documents are alone after it.
2. Only texts whose group has another member are read in full, for a SHA-256.
   Equal digests are duplicates.

Texts stay where they are read: lengths, hashes and ids are all that moves, as
long as the list of shared groups fits into every task's memory. Beyond that
bound the texts are joined with the list by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.session import checkpoint_root

#: Characters of the beginning that the second step compares.
HEAD_CHARS = 256

#: Shared groups that are sent to every task, 8 bytes each; a longer list is joined by key.
BROADCAST_GROUPS = 4_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are; null reads as empty."""
    text = F.coalesce(text, F.lit(""))
    # In a text of one-byte characters, lower() changes A-Z alone and is much faster.
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: Sequence[str] = ()
) -> DataFrame:
    """Per row: ``keep_id``, ``group_size`` and ``kept``, with the columns named in ``keep``.

    Texts are equal if they are identical after lower-casing A-Z; a null text is
    an empty one. Of equal texts the one with the largest id stays, and
    ``group_size`` counts their rows. Rows repeated under one id get the same
    answer. A row whose id is null stays only if none of its equals has an id.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    head = F.xxhash64(F.octet_length(text), normalised(F.substring(text, 1, HEAD_CHARS)))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), head.alias("head"), F.struct(F.lit(0), *keep).alias("more"))

    shared = rows.groupBy("head").count().where("count > 1").select("head", F.lit(True).alias("shared")).checkpoint()
    if shared.count() <= BROADCAST_GROUPS:
        shared = F.broadcast(shared)
    digest = F.when(F.col("shared"), F.unhex(F.sha2(normalised(F.col("text")).cast("binary"), 256)))
    refined = rows.join(shared, "head", "left").select("id", digest.alias("digest"), "more").checkpoint()

    equal = refined.where("digest is not null").groupBy("digest").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    ).checkpoint()  # a stored table, so that Spark can split the rows of a large group in the join
    alone = refined.where("digest is null").select("id", "more", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    found = refined.join(equal, "digest").select("id", "more", "keep_id", "group_size").union(alone)
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *(F.col("more")[name].alias(name) for name in keep),
    )
