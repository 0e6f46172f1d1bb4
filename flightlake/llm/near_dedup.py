"""Near-duplicate documents by SuperMinHash signatures, banding and exact checks.

1. Each text becomes its set of word shingles. Texts with equal sets form one
   class, and only one member of each class is compared further.
2. A SuperMinHash signature sums up each set. Every element visits the slots
   in its own random order, so the values of a signature are correlated and
   its similarity estimate varies less than with independent hashes. An
   element stops as soon as later visits can't lower any slot.
3. Texts that agree in all values of one band are tied together. Tied groups
   are only candidates.
4. Inside each tied group, the full sets are intersected. Links that reach the
   wanted similarity are joined into components.

Large groups are checked in blocks of bounded size, each pair of blocks in a
task of its own, and a task returns at most one link per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.blocks import Numbering, text_blocks
from flightlake.llm.components import components
from flightlake.session import checkpoint_root

#: A pair at similarity 0.8 misses all 36 bands of 6 values once in 50,000 cases.
BANDS, ROWS = 36, 6
SLOTS = BANDS * ROWS

#: Shingles that one block of a tied group may hold.
BLOCK_SHINGLES = 1_000_000

#: Set elements that are hashed into signatures at once.
_CHUNK = 20_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX1, _MIX2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit numbers (the splitmix64 finalizer)."""
    x = (x ^ x >> np.uint64(30)) * _MIX1
    x = (x ^ x >> np.uint64(27)) * _MIX2
    return x ^ x >> np.uint64(31)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A-Z is lower-cased and words are separated by ASCII white space. A text
    with fewer than ``size`` words has its whole sequence as one shingle; a
    text without words has none.
    """
    words = Numbering()
    codes = [words.codes(text.encode().lower().split()) for text in texts]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    sets = []
    for own in codes:
        own, width = hashes[own], min(size, len(own))
        if width:
            total = own[: len(own) - width + 1]
            for k in range(1, width):
                total = _mixed(total + _GOLDEN) + own[k : len(own) - width + 1 + k]
            total = np.unique(_mixed(total + np.uint64(width)))
            own = total
        sets.append(own)
    return sets


def _chunk_signatures(elements: np.ndarray, owners: np.ndarray, n_sets: int) -> np.ndarray:
    """Signatures of whole sets; a value is the step in its high half, a random draw in its low half."""
    low = np.full(n_sets * SLOTS, SLOTS << 32, np.int64)
    order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(elements), 1))
    row = np.arange(len(elements))
    for step in range(SLOTS):
        draw = _mixed(elements + np.uint64((step + 1) * int(_GOLDEN) % 2**64))
        pick = step + ((draw >> np.uint64(40)) * np.uint64(SLOTS - step) >> np.uint64(24)).astype(np.int64)
        slot = order[row, pick]
        order[row, pick] = order[row, step]
        value = np.int64(step) << 32 | (draw & np.uint64(0xFFFFFFFF)).astype(np.int64)
        np.minimum.at(low, owners * SLOTS + slot, value)
        open_sets = low.reshape(n_sets, SLOTS).max(axis=1) >> 32 > step
        going = open_sets[owners]
        if not going.any():
            break
        if not going.all():
            elements, owners, row = elements[going], owners[going], row[going]
    return low.reshape(n_sets, SLOTS)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` values per set. Sets of like size are hashed together."""
    out = np.zeros((len(sets), SLOTS), np.int64)
    by_size = sorted(range(len(sets)), key=lambda k: len(sets[k]))
    start = 0
    while start < len(by_size):
        stop, held = start, 0
        while stop < len(by_size) and (stop == start or held + len(sets[by_size[stop]]) <= _CHUNK):
            held += len(sets[by_size[stop]])
            stop += 1
        part = by_size[start:stop]
        if held > 10 * _CHUNK:  # one very long text: its parts' signatures combine by their minimum
            whole = sets[part[0]]
            cuts = [whole[k : k + _CHUNK] for k in range(0, len(whole), _CHUNK)]
            rows = [_chunk_signatures(cut, np.zeros(len(cut), np.int64), 1) for cut in cuts]
            out[part] = np.minimum.reduce(rows)
        elif held:
            owners = np.repeat(np.arange(len(part)), [len(sets[k]) for k in part])
            out[part] = _chunk_signatures(np.concatenate([sets[k] for k in part]), owners, len(part))
        start = stop
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One hash per band and set."""
    bands = values.astype(np.uint64).reshape(len(values), BANDS, ROWS)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(values), BANDS))
    for k in range(ROWS):
        key = _mixed(key * _GOLDEN + bands[:, :, k])
    return key.view(np.int64)


def _mark(id_: Column, text: Column) -> Column:
    """Tells rows without an id apart, by their text; null for all others."""
    return F.when(id_.isNull(), F.sha2(text.cast("binary"), 256))


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``id, mark, n_shingles, digest, bands`` of every row; the last two are null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            sets = shingle_sets(texts, size)
            keys = band_keys(signatures(sets))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column(0),
                    rows.column(1),
                    pa.array([len(own) for own in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None for own in sets], pa.binary()),
                    pa.array([key if len(own) else None for own, key in zip(sets, keys)], pa.list_(pa.int64())),
                ],
                ["id", "mark", "n_shingles", "digest", "bands"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, mark string, n_shingles bigint, digest binary, bands array<bigint>")


def _sets_of(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            sets = [own.view(np.int64) for own in shingle_sets(texts, size)]
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(sets, pa.list_(pa.int64()))], [*rows.schema.names[:-1], "shingles"]
            )

    kinds = ", ".join(f"{c} {t}" for c, t in docs.dtypes[:-1])
    return docs.mapInArrow(run, f"{kinds}, shingles array<bigint>")


def linked_rows(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Positions of similar sets, as links that join each component (at most one per set).

    An index from shingle to sets gives the intersections of one set with all
    others at once.
    """
    sizes = np.array([len(own) for own in sets], np.int64)
    if len(sets) < 2:
        return []
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)
    holders = owners[np.argsort(codes, kind="stable")]
    counts = np.bincount(codes)
    firsts = np.cumsum(counts) - counts
    root = np.arange(len(sets))
    links = []
    ends = np.cumsum(sizes)
    for k in range(len(sets) - 1):
        own = codes[ends[k] - sizes[k] : ends[k]]
        own = own[counts[own] > 1]
        if not len(own):
            continue
        many = counts[own]
        at = np.repeat(firsts[own] - np.cumsum(many) + many, many) + np.arange(many.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        near = np.flatnonzero(100 * common >= percent * (sizes[k] + sizes - common))
        for other in np.unique(root[near]).tolist():
            if other != root[k]:
                links.append((k, int(near[root[near] == other][0])))
                root[root == other] = root[k]
        if len(links) == len(sets) - 1:  # all are joined
            break
    return links


def _checked_links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` inside each ``(tie, part)`` group of ``(tie, part, id, shingles)`` rows."""

    def links(ids: list, sets: list[np.ndarray]) -> list[tuple]:
        return [(ids[a], ids[b]) for a, b in linked_rows(sets, percent)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets, found = None, [], [], []
        for rows in batches:
            ties = zip(rows.column(0).to_pylist(), rows.column(1).to_pylist())
            for key, id_, own in zip(ties, rows.column(2).to_pylist(), rows.column(3)):
                if key != group:
                    found += links(ids, sets)
                    group, ids, sets = key, [], []
                ids.append(id_)
                sets.append(own.values.to_numpy())
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found], schema)
            found = []
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links(ids, sets)], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    grouped = members.repartition("tie", "part").sortWithinPartitions("tie", "part", "id")
    return grouped.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked if their sets of ``size``-word shingles share at least
    ``percent`` % of their union. ``component_id`` is the smallest id reachable
    over links, and that document is the one kept. A null or empty text is
    linked with nothing. Repeated rows of one id are one document and get the
    same answer; a row whose id is null joins the component of its text's
    equals and is not kept, unless it has none. Ids are integers.
    """
    return _verdicts(docs, size, percent, id_col, text_col).drop("mark")


def _ties(keyed: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all documents with a common band, from ``(first, band)`` rows.

    Each band is headed by its smallest document. A document and the heads of
    its bands are all linked to the smallest of them, so a document adds one link
    of its own, however many of its bands others share.
    """
    heads = keyed.groupBy("band").agg(F.min("first").alias("head"), F.max("first").alias("last")).where("head < last")
    headed = keyed.join(heads.drop("last"), "band").groupBy("first").agg(F.collect_set("head").alias("heads"))
    return headed.select(F.array_min("heads").alias("a"), F.explode(F.array_append("heads", F.col("first"))).alias("b")).distinct()


def _verdicts(docs: DataFrame, size: int, percent: int, id_col: str, text_col: str) -> DataFrame:
    """``near_duplicates`` with the ``mark`` of each row."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = _sketches(texts.select("id", _mark(F.col("id"), F.col("text")).alias("mark"), "text"), size).checkpoint()

    # One document stands for all with the same set. A row without an id can't, as links are between ids.
    classes = (
        sketches.where("digest is not null")
        .groupBy("digest")
        .agg(F.min(F.when(F.col("id").isNotNull(), F.struct("id", "bands"))).alias("best"))
        .select("digest", F.col("best.id").alias("first"), "best.bands")
    )
    keyed = classes.where("first is not null").select("first", F.explode("bands").alias("band"))
    tied = components(_ties(keyed))

    # Tied groups are cut into blocks, and each pair of blocks is one task's work.
    tied = tied.join(sketches.select(F.col("id").alias("node"), "n_shingles").distinct(), "node")
    sizes = tied.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
    placed = tied.join(sizes, "root").select(
        F.col("node").alias("id"),
        F.col("root").alias("tie"),
        "n_blocks",
        F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int").alias("block"),
    )
    members = _sets_of(placed.join(texts, "id").select("id", "tie", "n_blocks", "block", "text"), size)
    others = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    parts = members.withColumn("other", others).select(
        "tie",
        (F.least("block", "other") * F.col("n_blocks") + F.greatest("block", "other")).alias("part"),
        "id",
        "shingles",
    )
    roots = components(_checked_links(parts, percent))

    rows = sketches.select("id", "mark", "n_shingles", "digest")
    found = rows.join(classes.select("digest", "first"), "digest", "left").join(
        roots.withColumnRenamed("node", "first"), "first", "left"
    )
    component = F.coalesce("root", "first", "id")
    return found.select(
        F.col("id").alias(id_col), "mark", "n_shingles", component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with one of each near-duplicate group left, all columns kept."""
    verdicts = _verdicts(docs, size, percent, id_col, text_col)
    gone = verdicts.where(~F.col("kept")).select(F.col(id_col).alias("gone"), F.col("mark").alias("gone_mark")).distinct()
    # Packed into one column, the rows can't clash with the names used here.
    id_ = F.col(id_col).cast("long")
    rows = docs.select(id_.alias("id"), _mark(id_, F.col(text_col)).alias("mark"), F.struct("*").alias("row"))
    same = F.col("id").eqNullSafe(F.col("gone")) & F.col("mark").eqNullSafe(F.col("gone_mark"))
    return rows.join(gone, same, "left_anti").select("row.*")
