"""Counts of 64-bit keys over a corpus, and the choice of those that every worker may hold."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

#: A key is frequent if it makes up at least one part in this many of all that was counted, so
#: there are never more frequent keys than this, however large the corpus.
FREQUENT_PARTS = 1 << 20

#: Keys that a task gathers before it counts them and hands the counts on.
TALLY_KEYS = 1_000_000


def is_frequent(count: Column, total: int, parts: int = FREQUENT_PARTS) -> Column:
    """Whether a count makes up at least one of ``parts`` parts of ``total``."""
    return count.cast("decimal(38)") * parts >= F.lit(total).cast("decimal(38)")


class Tally:
    """Counts rows of keys in blocks, so that a task hands on few repeated ones.

    Each row has one value per column; rows are equal if their ``mark`` is. ``add`` gives the
    full blocks and ``rest`` the last one, as batches of the columns and ``n``.
    """

    def __init__(self, names: Sequence[str]):
        self.names = [*names, "n"]
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, mark: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.parts.append((mark, *columns))
        self.size += len(mark)
        if self.size >= TALLY_KEYS:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            mark, *columns = (np.concatenate(column) for column in zip(*self.parts))
            _, first, counts = np.unique(mark, return_index=True, return_counts=True)
            self.parts, self.size = [], 0
            columns = [pa.array(column[first]) for column in columns]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.astype(np.int64))], self.names)
