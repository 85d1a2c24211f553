"""Benchmark items that leaked into documents, found by containment.

An item is short and a document may be long, so their overlap is measured against the item
alone. Each item is known by its minhash sketch, its k least shingle hashes. If a document
holds a share t of the item's s shingles, at most (1 - t) s are missing, so with one sketch
entry more than that some entry must occur in the document. Items are partitioned by size,
and each partition has the sketch length its largest size needs: nothing is missed. Items
found this way are then checked by the exact containment of their shingles. An item of fewer
words than a shingle is looked for as a whole, as one run of just its words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from marketframe.llm.text import filter_texts, map_texts, shingle_hashes, slices, word_hashes

#: Characters of items that are searched for in one pass over the documents, about.
PASS_CHARS = 64_000_000

_PREFIX_BITS = 20


@dataclass(frozen=True)
class ItemIndex:
    """Sketches and full shingle sets of some items."""

    items: list[np.ndarray]
    entries: np.ndarray  # sketch entries, sorted
    owners: np.ndarray  # item of each entry
    prefixes: np.ndarray  # whether any entry starts with these bits
    words: int
    least: float
    #: Items of fewer words than a shingle, by their number of words: hashes and items.
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, items: list[np.ndarray], sizes: Sequence[int], words: int, least: float) -> ItemIndex:
        """An index over the sorted, distinct shingle hashes of each item, and its number of words."""
        sizes = np.asarray(sizes, np.int64)
        short = {}
        for size in np.unique(sizes[(sizes > 0) & (sizes < words)]).tolist():
            owners = np.flatnonzero(sizes == size)
            short[size] = np.concatenate([items[i] for i in owners]), owners
        sketches = [
            item[: sketch_length(len(item), least)] if size >= words else item[:0] for item, size in zip(items, sizes)
        ]
        entries = np.concatenate([np.empty(0, np.uint64), *sketches])
        owners = np.repeat(np.arange(len(items)), [len(sketch) for sketch in sketches])
        order = np.argsort(entries, kind="stable")
        prefixes = np.zeros(1 << _PREFIX_BITS, bool)
        prefixes[_prefix(entries)] = True
        return cls(items, entries[order], owners[order], prefixes, words, least, short)

    def find(self, text: str | None) -> list[tuple[int, float]]:
        """Items that the text holds, each with the share of its shingles found."""
        hashes, found = word_hashes(text), []
        for size, (wholes, owners) in self.short.items():
            if len(hashes) >= size:
                held = owners[np.isin(wholes, shingle_hashes(hashes, size))]
                found += [(int(i), 1.0) for i in held]
        if len(hashes) < self.words:
            return found
        shingles = shingle_hashes(hashes, self.words)
        likely = shingles[self.prefixes[_prefix(shingles)]]
        first = np.searchsorted(self.entries, likely, "left")
        last = np.searchsorted(self.entries, likely, "right")
        if not (last > first).any():
            return found
        owners = np.unique(np.concatenate([self.owners[a:b] for a, b in zip(first, last) if b > a]))
        shingles = np.unique(shingles)
        shares = [(int(i), self._share(self.items[i], shingles)) for i in owners]
        return found + [(i, share) for i, share in shares if share >= self.least]

    @staticmethod
    def _share(item: np.ndarray, shingles: np.ndarray) -> float:
        at = np.minimum(np.searchsorted(shingles, item), len(shingles) - 1)
        return float((shingles[at] == item).mean())


def _prefix(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _PREFIX_BITS)).astype(np.int64)


def sketch_length(size: int, least: float) -> int:
    """Sketch entries of an item, set by the largest size of its partition (a power of two)."""
    largest = 1 << max(0, size - 1).bit_length()
    return int((1 - least) * largest + 1e-9) + 1


def count_passes(items: DataFrame) -> int:
    """Passes over the documents, so that every task and the driver can hold the items of one.

    Together they cover every item; more items make more passes, not larger ones.
    """
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    return -(-chars // PASS_CHARS)


def share_index(items: DataFrame, turn: int, passes: int, words: int, least: float) -> Broadcast:
    """The item ids and the index of one pass, held by the executors and not by the driver."""

    def hash_items(texts):
        hashes = [word_hashes(text) for text in texts]
        shingles = [np.unique(shingle_hashes(item, words)).view(np.int64) for item in hashes]
        return [len(item) for item in hashes], shingles

    part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn)
    rows = map_texts(
        part.select("item_id", "text").distinct(), "size long, shingles array<bigint>", hash_items, ["item_id"]
    ).toArrow()
    hashes = [item.values.to_numpy().view(np.uint64) for item in rows["shingles"]]
    index = ItemIndex.build(hashes, rows["size"].to_pylist(), words, least)
    return items.sparkSession.sparkContext.broadcast((rows["item_id"].combine_chunks(), index))


def find_leaks(docs: DataFrame, items: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    A document holds an item when at least a share ``least`` of the item's runs of ``words``
    words occur anywhere in its whole text. Returns doc_id, item_id and containment. Null and
    blank texts hold nothing and are held by nothing. An item with fewer words is held where all
    of them occur in a row. Ids may have any type. Repeated documents give repeated pairs,
    repeated items do not.
    """
    ids = [docs.schema["doc_id"].dataType, items.schema["item_id"].dataType]
    schema = f"doc_id {ids[0].simpleString()}, item_id {ids[1].simpleString()}, containment double"
    found = docs.sparkSession.createDataFrame([], schema)
    passes = count_passes(items)
    for turn in range(passes):
        shared = share_index(items, turn, passes, words, least)

        def search(batches, shared=shared):
            names, index = shared.value
            for part in slices(batches):
                rows, found, shares = [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    for item, share in index.find(text):
                        rows.append(i)
                        found.append(item)
                        shares.append(share)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), names.take(pa.array(found, pa.int64())),
                     pa.array(shares, pa.float64())],
                    ["doc_id", "item_id", "containment"],
                )

        leaks = docs.select("doc_id", "text").mapInArrow(search, schema)
        if turn < passes - 1:  # written, so that the index can go before the next one comes
            leaks = leaks.checkpoint()
            shared.destroy()
        found = found.union(leaks)
    return found


def drop_leaks(docs: DataFrame, items: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns unchanged.

    Null and blank texts hold nothing and stay; of repeated rows all stay or none.
    """
    passes = count_passes(items)
    for turn in range(passes):
        shared = share_index(items, turn, passes, words, least)

        def clean(texts, shared=shared):
            _, index = shared.value
            return np.array([not index.find(text) for text in texts], bool)

        docs = filter_texts(docs, clean)
        if turn < passes - 1:
            docs = docs.checkpoint()
            shared.destroy()
    return docs
