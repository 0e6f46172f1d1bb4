"""Repeated passages, found by content-defined chunks.

A gear rolling hash cuts each text into chunks of one to three words: of any
three neighbouring words, a chunk begins at the one whose first bytes have the
least hash. So a passage is cut at the same words wherever it stands, and an
insertion moves no cut behind it. Chunks are compared by digest. As single
chunks are common phrases, what counts is a run of neighbouring chunks that
together have ``min_words`` words or just more, all in another document in the
same order. Such runs begin at every chunk, and overlapping ones join into one
passage.

Each block of texts first settles its own repeats. Only one document per block
and run takes part in the comparison across blocks, so a passage that millions
of documents share does not gather in one task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from flightlake.llm.blocks import text_blocks

#: Words that a passage must have in common with another document at least.
MIN_WORDS = 20

#: Passages with this many words more than ``min_words`` are always found.
MARGIN = 10

_BLOCK_BYTES = 2 << 20
_REACH = 4  # bytes that the hash at one place depends on
_CHUNK_WORDS = 3  # words of the longest chunk
_GEAR = np.array([xxhash.xxh3_64_intdigest(bytes([b])) & 0xFFFFFFFF for b in range(256)], np.uint32)
_GEAR[0] = 0  # zero bytes between texts leave no trace in the hash
_SPACE = np.isin(np.arange(256), list(b"\0 \t\n\v\f\r"))
_BLANK = re.compile(rb"[\0 \t\n\v\f\r]*")
_BASE = 0x9E3779B97F4A7C13  # odd, so that it has an inverse among 64-bit numbers
_INVERSE = pow(_BASE, -1, 1 << 64)


def _cuts(gear: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Words that begin a chunk, given each word's hash and text. The first word of a text always does."""
    taken = [np.flatnonzero(np.diff(owners, prepend=-1))]
    if len(owners) >= _CHUNK_WORDS:
        near = np.flatnonzero(owners[: 1 - _CHUNK_WORDS] == owners[_CHUNK_WORDS - 1 :])
        taken.append(near + sliding_window_view(gear, _CHUNK_WORDS)[near].argmin(axis=1))
    return np.unique(np.concatenate(taken))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64)), dtype=np.uint64)


def runs(texts: list[bytes], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring chunks: text, start and end in its bytes, and digest of each.

    From each chunk on, a run takes as many as it needs for ``min_words``
    words. One more run ends with the text. A text with fewer words has none.
    """
    gap = bytes(_REACH)
    held = gap + gap.join(texts) + gap
    codes = np.frombuffer(held, np.uint8)
    gear = _GEAR[codes]
    reach = 1
    while reach < _REACH:
        wider = gear.copy()
        wider[reach:] += gear[:-reach] << np.uint32(reach)
        gear, reach = wider, 2 * reach
    blank = _SPACE[codes]
    starts = np.flatnonzero(~blank[1:] & blank[:-1]) + 1
    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = np.cumsum(sizes + _REACH) - sizes
    owners = np.searchsorted(offsets, starts, side="right") - 1

    cuts = _cuts(gear[starts + _REACH - 1], owners)
    bounds = np.append(cuts, len(starts))
    digest = xxhash.xxh3_64_intdigest
    spans = zip(starts[cuts].tolist(), ends[bounds[1:] - 1].tolist())
    chunks = np.fromiter((digest(held[a:b]) for a, b in spans), np.uint64, len(cuts))

    text_ends = np.searchsorted(owners, np.arange(len(texts)), side="right")
    first, stop = np.arange(len(cuts)), np.searchsorted(bounds, cuts + min_words)
    whole = cuts + min_words <= text_ends[owners[cuts]]
    long = text_ends - np.searchsorted(owners, np.arange(len(texts))) >= min_words
    last = np.searchsorted(bounds, text_ends[long] - min_words, side="right") - 1
    pairs = np.stack([np.append(first[whole], last), np.append(stop[whole], np.searchsorted(bounds, text_ends[long]))])
    first, stop = np.unique(pairs, axis=1) if pairs.size else pairs

    # The digest of a run is a polynomial of its chunks' digests, taken from running sums.
    sums = np.append(np.uint64(0), np.cumsum(chunks * _powers(_BASE, len(chunks))[:-1], dtype=np.uint64))
    found = (sums[stop] - sums[first]) * _powers(_INVERSE, len(chunks))[first]
    own = owners[cuts[first]]
    return own, starts[cuts[first]] - offsets[own], ends[bounds[stop] - 1] - offsets[own], found.view(np.int64)


def _passages(text: str, marked: np.ndarray, min_words: int) -> list[tuple[int, int, int]]:
    """``(start, end, words)`` in bytes of the passages that marked runs cover, with the white space behind them."""
    if not len(marked):
        return []
    data = text.encode()
    _, starts, ends, digests = runs([data], min_words)
    hit = np.isin(digests, marked)
    found: list[list[int]] = []
    for start, end in zip(starts[hit].tolist(), ends[hit].tolist()):
        end = _BLANK.match(data, end).end()
        if found and start <= found[-1][1]:
            found[-1][1] = max(end, found[-1][1])
        else:
            found.append([start, end])
    return [(start, end, len(data[start:end].split())) for start, end in found]


def _new_words(data: bytes, passage: tuple[int, int, int], repeats: list[tuple[int, int, int]]) -> int:
    """Words of a passage that stand in none of the repeated ones."""
    start, end, words = passage
    return words - sum(len(data[max(start, a) : min(end, b)].split()) for a, b, _ in repeats if a < end and start < b)


def _shared_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Per document the digests that repeat an earlier one, and those that later documents repeat.

    ``id, repeats, originals``; documents without either are left out. The
    earliest document is the one with the smallest id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches, _BLOCK_BYTES):
            owners, _, _, found = runs([text.encode() for text in texts], min_words)
            ids = rows.column(0).to_numpy()[owners]
            order = np.lexsort((ids, found))
            ids, found = ids[order], found[order]
            new = np.append(True, (found[1:] != found[:-1]) | (ids[1:] != ids[:-1]))[: len(ids)]
            ids, found = ids[new], found[new]
            first = np.append(True, found[1:] != found[:-1])[: len(ids)]
            shared = first & np.append(~first[1:], False)[: len(ids)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(found), pa.array(ids, mask=first), pa.array(shared)],
                ["id", "digest", "settled", "shared"],
            )

    rows = docs.where(F.col("id").isNotNull()).mapInArrow(
        run, "id bigint, digest bigint, settled bigint, shared boolean"
    )
    # Rows that their block has settled stand alone here; the rest meet by digest.
    same = Window.partitionBy("digest", "settled")
    marked = rows.select(
        "id",
        "digest",
        (F.col("settled").isNotNull() | (F.col("id") > F.min("id").over(same))).alias("repeats"),
        (F.col("shared") | (F.min("id").over(same) < F.max("id").over(same))).alias("shared"),
    )
    return (
        marked.where("repeats or shared")
        .groupBy("id")
        .agg(
            F.collect_list(F.when(F.col("repeats"), F.col("digest"))).alias("repeats"),
            F.collect_list(F.when(~F.col("repeats"), F.col("digest"))).alias("originals"),
        )
    )


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))


def repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every passage that several documents share, once for each document that holds it.

    Each reported passage consists of sequences of ``min_words`` words or more
    that another document has too. Every shared passage with ``MARGIN`` words
    more is found, wherever it stands. Two words at its start and some six at
    its end may be left out, where no run of chunks begins or ends.
    ``start`` and ``n_chars`` locate it in the text, ``is_first`` marks the
    copy that deduplication leaves in place: the one in the document with the
    smallest id. A first copy may hold words of a still earlier document, which
    are then reported as well, but at least ``min_words`` of its words are new.
    Documents without such a passage have no row, so null, empty
    and unique texts are absent. Repeated rows of one id are one document; rows
    with a null id are left out.
    """
    texts = _texts(docs, id_col, text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, own in text_blocks(batches, _BLOCK_BYTES):
            ids, marks = rows.column(0).to_pylist(), [rows.column(1), rows.column(2)]
            found = []
            for k, (id_, text) in enumerate(zip(ids, own)):
                data = text.encode()
                repeats, firsts = (_passages(text, column[k].values.to_numpy(), min_words) for column in marks)
                firsts = [own for own in firsts if _new_words(data, own, repeats) >= min_words]
                for passages, is_first in ((repeats, False), (firsts, True)):
                    for start, end, words in passages:
                        place = len(data[:start].decode()), len(data[start:end].decode())
                        found.append(dict(zip(schema.names, (id_, *place, words, is_first))))
            yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema(
        [(id_col, pa.int64()), ("start", pa.int64()), ("n_chars", pa.int64()), ("n_words", pa.int64()),
         ("is_first", pa.bool_())]
    )
    holders = texts.join(_shared_runs(texts, min_words), "id").select("id", "repeats", "originals", "text")
    return holders.mapInArrow(
        run, f"`{id_col}` bigint, start bigint, n_chars bigint, n_words bigint, is_first boolean"
    )


def drop_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with repeated passages cut from all but the first document that has them.

    All rows and columns stay. A text that consists of repeated passages only
    becomes empty; null texts, and rows with a null id, stay as they are.
    """

    @pandas_udf("string")
    def cut(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        out = []
        for text, marked in zip(texts, repeats):
            if text is not None and marked is not None:
                data, end, parts = text.encode(), 0, []
                for start, stop, _ in _passages(text, marked, min_words):
                    parts.append(data[end:start])
                    end = stop
                text = (b"".join(parts) + data[end:]).decode()
            out.append(text)
        return pd.Series(out, dtype=object)

    shared = _shared_runs(_texts(docs, id_col, text_col), min_words).where(F.size("repeats") > 0)
    # Packed into one column, the rows can't clash with the names used here.
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.struct("*").alias("row"))
    text = cut(F.col("row").getField(text_col), F.col("repeats"))
    return rows.join(shared.select("id", "repeats"), "id", "left").select(
        *((text if name == text_col else F.col("row").getField(name)).alias(name) for name in docs.columns)
    )
