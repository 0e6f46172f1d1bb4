"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector is quantised with a codebook of its own. The product of
both codebooks is a fine grid of cells at the cost of two small codebooks. A
vector is stored in one cell and, as a query, visits the cells nearest to it in
order of their distance. How many it must visit to find a partner at the
wanted cosine is measured on a sample. Cosines are then computed in double
precision against every vector of the visited cells.

Cells with the same first codeword form a shelf. A query travels once to each
shelf that it visits, and shelves with many vectors are cut into parts, so no
task holds more than ``PART_ROWS`` stored vectors. Vectors of each length have
codebooks and shelves of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.components import components
from flightlake.session import checkpoint_root

PART_ROWS = 4096


@dataclass(frozen=True)
class MultiIndex:
    """``first`` and ``second``: codebooks of the vector halves; ``visits``: cells that a query visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int

    def nearest_cells(self, units: np.ndarray, visits: int) -> tuple[np.ndarray, np.ndarray]:
        """Codewords ``(i, j)`` of the ``visits`` nearest cells of each row, nearest first.

        The cell at places ``a`` and ``b`` of the two sorted codeword lists
        has ``a * b - 1`` cells before it, so only places with
        ``a * b <= visits`` can be among the nearest.
        """
        half = self.first.shape[1]
        far1, far2 = _distances(units[:, :half], self.first), _distances(units[:, half:], self.second)
        order1, order2 = far1.argsort(axis=1, kind="stable"), far2.argsort(axis=1, kind="stable")
        places = [
            (a, b)
            for a in range(min(visits, len(self.first)))
            for b in range(min(visits // (a + 1), len(self.second)))
        ]
        a, b = np.array(places).T
        total = np.take_along_axis(far1, order1, 1)[:, a] + np.take_along_axis(far2, order2, 1)[:, b]
        best = total.argsort(axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(order1, a[best], 1), np.take_along_axis(order2, b[best], 1)


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def _codebook(rows: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """Plain k-means; a centre that loses all its rows stays where it is."""
    centres = rows[rng.choice(len(rows), size, replace=False)].copy()
    for _ in range(rounds):
        nearest = _distances(rows, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_index(sample: np.ndarray, n_vectors: int, cosine: float, recall: float = 0.995) -> MultiIndex:
    """Codebooks and visits for ``n_vectors`` from a bounded sample of them.

    Recall is measured where finding is hardest: on artificial partners of the
    sample vectors, in random directions, exactly at the wanted cosine.
    """
    rng = np.random.default_rng(1)
    units = _units(sample)
    half = units.shape[1] // 2
    size = max(1, min(256, len(units) // 8, int((n_vectors / 64) ** 0.5)))
    first, second = (_codebook(part, size, rng) for part in (units[:, :half], units[:, half:]))
    probes = units[rng.choice(len(units), min(1000, len(units)), replace=False)]
    aside = rng.standard_normal(probes.shape)
    aside -= (aside * probes).sum(axis=1, keepdims=True) * probes
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    partners = cosine * probes + (1 - cosine**2) ** 0.5 * aside / np.where(length > 0, length, 1)
    near1, near2 = _distances(probes[:, :half], first), _distances(probes[:, half:], second)
    own1 = _distances(partners[:, :half], first).argmin(axis=1)
    own2 = _distances(partners[:, half:], second).argmin(axis=1)
    row = np.arange(len(probes))
    depth = [
        int((a[:, None] + b[None, :] <= a[i] + b[j]).sum()) for a, b, i, j in zip(near1, near2, own1[row], own2[row])
    ]
    return MultiIndex(first, second, max(1, int(np.quantile(depth, recall, method="higher"))))


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Up to 1000 rows at a time whose vectors, in the last column, have one length."""
    for start in range(0, batch.num_rows, 1000):
        rows = batch.slice(start, 1000)
        lengths = pc.list_value_length(rows.column(rows.num_columns - 1))
        for length in lengths.unique():
            yield rows.filter(pc.equal(lengths, length))


def _index_of(classes: DataFrame, length: int, n_vectors: int, cosine: float, sample_rows: int) -> MultiIndex:
    """The index for the vectors of one length; a few share a single cell and are all compared."""
    if n_vectors < 256:
        return MultiIndex(np.zeros((1, length // 2)), np.zeros((1, length - length // 2)), 1)
    own = classes.where(F.size("vector") == length)
    every = max(1, n_vectors // sample_rows)
    sample = own.where(F.pmod(F.xxhash64("first"), F.lit(every)) == 0).select("vector").collect()
    sample = sample or own.select("vector").limit(1000).collect()
    return fit_index(np.array([row.vector for row in sample], np.float64), n_vectors, cosine)


def _shelved(classes: DataFrame, indexes: dict[int, tuple[int, MultiIndex]], n_parts: dict[int, int]) -> DataFrame:
    """Each vector once as stored and once per part of each shelf that it visits.

    ``indexes`` has the number of the first shelf and the index for each length.
    """
    shared = classes.sparkSession.sparkContext.broadcast((indexes, n_parts))
    names = ["shelf", "part", "is_query", "id", "copies", "cells", "unit"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes, n_parts = shared.value
        for batch in batches:
            for rows in _by_length(batch):
                units = _units(_vectors(rows.column(2)))
                first_shelf, index = indexes[units.shape[1]]
                cells1, cells2 = index.nearest_cells(units, index.visits)
                cells1 = cells1 + first_shelf
                out: list[list] = [[] for _ in names]
                picked = []
                for k, (id_, copies) in enumerate(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist())):
                    shelf = int(cells1[k, 0])
                    places = [(shelf, id_ % n_parts.get(shelf, 1), False, [int(cells2[k, 0])])]
                    for shelf in np.unique(cells1[k]).tolist():
                        seconds = cells2[k][cells1[k] == shelf].tolist()
                        places += [(shelf, part, True, seconds) for part in range(n_parts.get(shelf, 0))]
                    for shelf, part, is_query, seconds in places:
                        for column, value in zip(out, (shelf, part, is_query, id_, copies, seconds)):
                            column.append(value)
                        picked.append(k)
                flat = units[picked]
                vectors = pa.ListArray.from_arrays(
                    pa.array(np.arange(len(picked) + 1, dtype=np.int32) * flat.shape[1]), pa.array(flat.ravel())
                )
                kinds = [pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(column, kind) for column, kind in zip(out, kinds)), vectors], names
                )

    return classes.select("first", "copies", "vector").mapInArrow(
        run, "shelf int, part int, is_query boolean, id bigint, copies bigint, cells array<int>, unit array<double>"
    )


class _Part:
    """The stored vectors of one part of a shelf, by cell, and the links found among them so far."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, cells: np.ndarray, units: np.ndarray) -> None:
        self.cells = {
            int(cell): (ids[at], copies[at], units[at], np.arange(at.sum()))
            for cell in np.unique(cells)
            for at in [cells == cell]
        }

    def search(self, ids: np.ndarray, cells: list[list[int]], units: np.ndarray, cosine: float) -> Iterator[tuple]:
        """``(id, other, n)``: copies found by a query; ``other`` joins components, null if nothing is left to join."""
        visitors: dict[int, list[int]] = {}
        for k, own in enumerate(cells):
            for cell in own:
                if cell in self.cells:
                    visitors.setdefault(cell, []).append(k)
        for cell, own in visitors.items():
            stored, copies, vectors, root = self.cells[cell]
            near = units[own] @ vectors.T >= cosine
            found = near @ copies
            for k in np.flatnonzero(found).tolist():
                hits = np.flatnonzero(near[k])
                id_, n = int(ids[own[k]]), int(found[k])
                if len(hits) == 1 and stored[hits[0]] == id_:
                    yield id_, None, n
                    continue
                roots, at = np.unique(root[hits], return_index=True)
                for other in stored[hits[at]].tolist():
                    yield id_, other, n
                    n = 0
                if len(roots) > 1:
                    root[np.isin(root, roots)] = roots[0]


def _found(shelved: DataFrame, cosine: float) -> DataFrame:
    """Runs every query against the stored vectors of its part; stored vectors are read first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, part = None, [], None
        for batch in batches:
            places = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in range(3)], 1)
            cuts = np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1
            for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(places)]):
                if stop == start:
                    continue
                rows = batch.slice(start, stop - start)
                ids, copies = rows.column(3).to_numpy(), rows.column(4).to_numpy()
                cells, units = rows.column(5).to_pylist(), _vectors(rows.column(6))
                if (own := tuple(places[start, :2])) != key:
                    key, held, part = own, [], None
                if not places[start, 2]:
                    held.append((ids, copies, np.array([c[0] for c in cells]), units))
                    continue
                part = part or _Part(*map(np.concatenate, zip(*held))) if held else None
                if part:
                    found = list(part.search(ids, cells, units, cosine))
                    yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "n"), row)) for row in found], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])
    grouped = shelved.repartition("shelf", "part").sortWithinPartitions("shelf", "part", "is_query")
    return grouped.mapInArrow(run, "a bigint, b bigint, n bigint")


def vector_duplicates(
    vectors: DataFrame, cosine: float = 0.95, sample_rows: int = 20_000,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Per vector: ``n_links``, ``component_id`` and ``kept``.

    Vectors of one length are linked if found and their cosine is at least ``cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is
    the smallest id reachable over links, and that vector is kept. Equal
    vectors are searched once and count as many. A vector that is null, empty
    or zero, or holds a null or non-finite component is linked with nothing.
    Ids are integers; rows with a null id are not searched. The codebooks are
    fitted on about ``sample_rows`` vectors of each length, chosen by a hash of
    the id.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    classes = usable.groupBy("vector").agg(F.min("id").alias("first"), F.count("id").alias("copies")).checkpoint()
    lengths = classes.groupBy(F.size("vector").alias("length")).count().collect()  # one row per length
    none = rows.select(
        F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"),
        F.lit(True).alias("kept"),
    )
    if not lengths:
        return none
    indexes, n_shelves = {}, 0
    for length, n_vectors in lengths:
        index = _index_of(classes, length, n_vectors, cosine, sample_rows)
        indexes[length] = n_shelves, index
        n_shelves += len(index.first)

    everything = {shelf: 1 for shelf in range(n_shelves)}
    homes = {length: (shelf, replace(index, visits=1)) for length, (shelf, index) in indexes.items()}
    stored = _shelved(classes, homes, {}).where("not is_query")
    sizes = stored.groupBy("shelf").count().collect()  # one row per codeword
    n_parts = {**everything, **{row.shelf: -(-row["count"] // PART_ROWS) for row in sizes}}
    found = _found(_shelved(classes, indexes, n_parts), cosine).checkpoint()

    counts = found.groupBy(F.col("a").alias("first")).agg((F.sum("n") - 1).alias("n_links"))
    roots = components(found.where("b is not null").select("a", "b")).withColumnRenamed("node", "first")
    answers = classes.join(counts, "first", "left").join(roots, "first", "left")
    answers = answers.select("vector", "first", "n_links", F.coalesce("root", "first").alias("root"))
    component = F.coalesce("root", "id")
    return (
        rows.join(answers, (rows.vector == answers.vector) & rows.id.isNotNull(), "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            component.alias("component_id"),
            F.col("id").eqNullSafe(component).alias("kept"),
        )
    )
