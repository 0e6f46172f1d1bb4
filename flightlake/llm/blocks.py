"""Texts handed to Python tasks in blocks of bounded size.

Arrow batches hold a fixed number of rows, whatever their length. The
operators here keep tables per block (distinct words, windows, links), so
blocks are cut by bytes instead. One text is never split: a text longer than
the limit is a block of its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """``(rows, texts)`` blocks; the text is the last column, null reads as empty."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        column = batch.column(batch.num_columns - 1)
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
            rows = batch.slice(start, stop - start)
            yield rows, [text or "" for text in column.slice(start, stop - start).to_pylist()]
            start = stop


class Numbering(defaultdict):
    """Numbers values from 0 in the order they are first looked up."""

    def __init__(self) -> None:
        super().__init__()
        self.default_factory = self.__len__

    def codes(self, values: Iterable) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, values), np.int64)


def sum_per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; run ``i`` has ``counts[i]`` of them."""
    totals = np.concatenate([[0], np.cumsum(values)])
    ends = np.cumsum(counts)
    return totals[ends] - totals[ends - counts]
