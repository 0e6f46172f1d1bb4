"""Helpers for tables of conversation turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def turn_digest(role: Column, text: Column) -> Column:
    """32 bytes that stand for a turn's role and text."""
    return F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))


def joined_digests(rows: DataFrame, keys: Sequence[str], order: Sequence[str], text_col: str, separator: str) -> DataFrame:
    """Per group: ``sha256``, the lowercase hex digest of its texts joined in order.

    The texts are hashed as they are read, so a group's size doesn't matter for memory.
    """
    schema = rows.select(*keys).schema.add("sha256", "string")
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *own, text in zip(*(column.to_pylist() for column in batch.columns)):
                if own != key:
                    if key is not None:
                        done.append((*key, digest.hexdigest()))
                    key, digest = own, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update(text.encode())
            yield table(batch, done)
        if key is not None:
            yield table(batch, [(*key, digest.hexdigest())])

    def table(batch: pa.RecordBatch, done: list[tuple]) -> pa.RecordBatch:
        kinds = [*(batch.schema.field(k).type for k in range(len(keys))), pa.string()]
        columns = list(zip(*done)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], schema.names)

    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order)
    return sorted_rows.select(*keys, text_col).mapInArrow(run, schema)
