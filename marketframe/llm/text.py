"""Word hashing and per-document passes shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

#: Documents handled at once inside a task, so long texts do not pile up in memory.
SLICE_ROWS = 256

_STEP = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def word_hashes(text: str | None, *, lower: bool = True) -> np.ndarray:
    """64-bit hashes of the words of a text, split at ASCII white space.

    Only A-Z are lower-cased. Null and blank texts have no words.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = (data.lower() if lower else data).split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words, in text order.

    A text of fewer words gives one shingle, the whole sequence; no words, none.
    """
    if len(words) == 0:
        return words
    width = min(size, len(words))
    count = len(words) - width + 1
    mixed = np.full(count, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> _HALF)) * _STEP + words[i : i + count]
    return finish(mixed)


def finish(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> _HALF)) * _STEP
    return values ^ (values >> np.uint64(29))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def map_texts(
    docs: DataFrame,
    schema: str,
    score: Callable[[list[str | None]], Sequence],
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """One output row per document: the ``keep`` columns, then those of ``schema``.

    ``score`` takes the texts of some documents and returns one array per column
    of ``schema``. Other columns of ``docs`` are not read.
    """
    kept = [docs.schema[name] for name in keep]
    names = [*keep, *[part.split()[0] for part in schema.split(",")]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [pa.array(column) for column in score(part.column(len(keep)).to_pylist())]
            yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *found], names)

    before = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.select(*keep, F.col("text")).mapInArrow(run, before + schema)


def filter_texts(docs: DataFrame, keep: Callable[[list[str | None]], np.ndarray]) -> DataFrame:
    """The documents whose text ``keep`` accepts, with all their columns unchanged."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield part.filter(pa.array(keep(part.column(at).to_pylist()), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
