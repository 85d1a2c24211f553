"""Groups of near copies: documents whose shingle sets have a high Jaccard similarity.

The join treats sets by their size. A small set lists all its subsets of the size that an
intersection must have; sets with a subset in common are linked. For a large set that is
too many, so it is found through the inverted lists of its rarest shared shingles. The size
that divides the two is the one with the least total cost.

Only the groups matter, so a list never becomes all its pairs. Its most typical set is its
hub: sets linked to the hub need no comparison with each other, and only those that are not
are compared with the rest, exactly and in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketframe.llm.components import connected_components
from marketframe.llm.text import finish, map_texts, shingle_hashes, slices, word_hashes

#: Shingles that a task gathers before it hands them on.
BLOCK_SHINGLES = 2_000_000

#: Shingles of one range of hashes, about, at most.
RANGE_SHINGLES = 1 << 23

#: Sets above this size are always found through inverted lists.
MOST_SMALL = 64

#: Shingles of the sets that are compared in one block, about, at most.
COMPARED_SHINGLES = 2_000_000

#: Smaller groups are cut as well, into at most so many blocks of this size, to share the work.
SHARED_BLOCKS, SHARED_SHINGLES = 8, 32_768

_BLOCK = "part int, sets binary, sizes binary, counts binary, keys binary"


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The distinct shingles of a text, sorted."""
    return np.unique(shingle_hashes(word_hashes(text), words))


def set_id(shingles: np.ndarray) -> int:
    """Id of a shingle set; equal sets have the same. An empty set has 0."""
    total = finish(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(total.astype(np.int64))


def document_sets(docs: DataFrame, words: int, keep=("doc_id",)) -> DataFrame:
    """The ``keep`` columns, n_shingles and set_id of each document."""

    def score(texts):
        sets = [shingle_set(text, words) for text in texts]
        return [len(s) for s in sets], [set_id(s) for s in sets]

    return map_texts(docs, "n_shingles long, set_id long", score, keep)


def _blocks(sets, sizes, owners, parts, keys, names) -> Iterator[pa.RecordBatch]:
    """Rows of (part, sets, sizes, counts, keys...): per part, the keys of each set in it."""
    order = np.argsort(parts, kind="stable")
    parts, owners, keys = parts[order], owners[order], [key[order] for key in keys]
    runs = np.flatnonzero(np.diff(parts, prepend=-1) | np.diff(owners, prepend=-1))
    run_parts, run_owners = parts[runs], owners[runs]
    counts = np.diff(runs, append=len(parts)).astype(np.uint32)
    present, first = np.unique(run_parts, return_index=True)
    last = np.append(first[1:], len(runs))
    ends = np.append(runs, len(parts))
    rows = [
        (
            int(part),
            sets[run_owners[a:b]].tobytes(), sizes[run_owners[a:b]].tobytes(),
            counts[a:b].tobytes(), *(key[ends[a] : ends[b]].tobytes() for key in keys),
        )
        for part, a, b in zip(present, first, last)
    ]
    if rows:
        types = [pa.int32(), *[pa.binary()] * (3 + len(keys))]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def shared_shingles(docs: DataFrame, words: int, percent: int, total: int) -> DataFrame:
    """The sets that may have a partner, with their shingles that other sets have too.

    A shingle found in one set alone can't be in an intersection. A set with fewer shared
    shingles than ``percent`` of its size has no partner and is left out, which is most
    sets. Returns set_id, size, keys (shared shingles, sorted), rare (those of them by
    which partners find each other, rarest first) and shared (their share of the set).
    """
    bits = max(8, int(np.ceil(np.log2(max(1, total / RANGE_SHINGLES)))))
    low = np.uint64(32 - bits)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["part", "sets", "sizes", "counts", "keys"]
        found, gathered = {}, 0

        def flush():
            sizes = np.array([len(s) for s in found.values()], np.uint32)
            keys = np.concatenate([*found.values()]) >> low
            return _blocks(
                np.array([*found], np.int64), sizes, np.repeat(np.arange(len(found)), sizes),
                (keys >> np.uint64(32)).astype(np.int64), [keys.astype(np.uint32)], names,
            )

        for part in slices(batches):
            for text in part.column(0).to_pylist():
                shingles = shingle_set(text, words)
                # Copies of a set would only repeat its shingles.
                if len(shingles) and (own := set_id(shingles)) not in found:
                    found[own] = shingles
                    gathered += len(shingles)
            if gathered >= BLOCK_SHINGLES:
                yield from flush()
                found, gathered = {}, 0
        if found:
            yield from flush()

    def count(table: pa.Table) -> pa.Table:
        """Of one range of shingles: those in two sets or more, dealt out by set."""
        names = ["part", "sets", "sizes", "counts", "keys", "times"]
        sets, first = np.unique(_joined(table, "sets", np.int64), return_index=True)
        sizes = _joined(table, "sizes", np.uint32)
        counts = _joined(table, "counts", np.uint32).astype(np.int64)
        keys = _joined(table, "keys", np.uint32)
        starts = np.cumsum(counts) - counts
        # Copies of a set bring the same keys; one is enough.
        once = np.repeat(starts[first], counts[first]) + _within(counts[first])
        owners, keys = np.repeat(np.arange(len(sets)), counts[first]), keys[once]
        _, where, times = np.unique(keys, return_inverse=True, return_counts=True)
        times = times[where]
        shared = times > 1
        full = keys[shared].astype(np.uint64) | np.uint64(table.column("part")[0].as_py() << 32)
        owners = owners[shared]
        made = _blocks(
            sets, sizes[first], owners, (sets[owners] & (2 ** (bits - 2) - 1)),
            [full, times[shared].astype(np.uint32)], names,
        )
        return pa.Table.from_batches(made, _arrow(names))

    def choose(table: pa.Table) -> pa.Table:
        """Of some sets: those with enough shared shingles."""
        sets, where = np.unique(_joined(table, "sets", np.int64), return_inverse=True)
        sizes = np.zeros(len(sets), np.int64)
        sizes[where] = _joined(table, "sizes", np.uint32)
        owners = np.repeat(where, _joined(table, "counts", np.uint32))
        keys, times = _joined(table, "keys", np.uint64), _joined(table, "times", np.uint32)
        counts = np.bincount(owners, minlength=len(sets))
        order = np.lexsort((keys, times, owners))
        keys, starts = keys[order], np.cumsum(counts) - counts
        rows = []
        for i in np.flatnonzero(100 * counts >= percent * sizes):
            own = keys[starts[i] : starts[i] + counts[i]]
            needed = -(-percent * int(sizes[i]) // 100)
            rare = own[: counts[i] - needed + 1].astype(np.int64)
            rows.append((
                int(sets[i]), int(sizes[i]), np.sort(own).tobytes(), rare.tolist(),
                counts[i] / sizes[i],
            ))
        columns = zip(*rows) if rows else [[]] * 5
        types = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.float64()]
        return pa.Table.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)],
            ["set_id", "size", "keys", "rare", "shared"],
        )

    return (
        docs.select("text")
        .mapInArrow(post, _BLOCK)
        .groupBy("part")
        .applyInArrow(count, _BLOCK + ", times binary")
        .groupBy("part")
        .applyInArrow(
            choose, "set_id long, size long, keys binary, rare array<long>, shared double"
        )
    )


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each run of the given lengths."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _arrow(names: list[str]) -> pa.Schema:
    return pa.schema([(n, pa.int32() if n == "part" else pa.binary()) for n in names])


def least_overlap(a: int, b: int, percent: int) -> int:
    """Shingles that linked sets of these sizes share at least."""
    return -(-percent * (a + b) // (100 + percent))


def _partner_sizes(size: int, percent: int) -> range:
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def _subset_count(size: int, percent: int) -> int:
    return sum(comb(size, least_overlap(size, b, percent)) for b in _partner_sizes(size, percent))


def size_boundary(candidates: DataFrame, percent: int) -> int:
    """Size up to which listing subsets costs less than scanning inverted lists.

    The cost of a size is the number of subsets of its sets, or the number of entries in
    the lists that they would scan.
    """
    rare = candidates.where(F.col("size") <= MOST_SMALL).select("size", F.explode("rare").alias("key"))
    lengths = rare.groupBy("key").agg(F.count("*").alias("entries"))
    scans = dict(rare.join(lengths, "key").groupBy("size").agg(F.sum("entries")).collect())
    sets = dict(
        candidates.where(F.col("size") <= MOST_SMALL).groupBy("size").agg(F.count("*")).collect()
    )
    costs, listing, scanning = {}, 0, sum(scans.values())
    for size in range(MOST_SMALL + 1):
        if size in sets:
            listing += sets[size] * _subset_count(size, percent)
            scanning -= scans.get(size, 0)
        costs[size] = listing + scanning
    return min(costs, key=lambda size: (costs[size], -size))


def _small_links(candidates: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Links between small sets: those with a common subset of the least overlap's size."""

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for owner, size, keys in zip(*(column.to_pylist() for column in part.columns)):
                values = finish(np.frombuffer(keys, np.uint64)).tolist()
                total = sum(values)
                for other in _partner_sizes(size, percent):
                    left_out = len(values) - least_overlap(size, other, percent)
                    if left_out >= 0:
                        pair = (min(size, other), max(size, other))
                        rows += [
                            (*pair, (total - sum(out)) % 2**64 - 2**63, size, owner)
                            for out in combinations(values, left_out)
                        ]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns], ["low", "high", "subset", "size", "owner"]
            )

    found = (
        candidates.where(F.col("size") <= boundary)
        .select("set_id", "size", "keys")
        .mapInArrow(subsets, "low long, high long, subset long, size long, owner long")
    )
    hubs = found.groupBy("low", "high", "subset").agg(
        F.min(F.when(F.col("size") == F.col("low"), F.col("owner"))).alias("of_low"),
        F.min(F.when(F.col("size") == F.col("high"), F.col("owner"))).alias("of_high"),
    )
    # Every set is linked to the least one of the other size; within one size, to the least.
    hub = F.when(F.col("size") == F.col("low"), F.col("of_high")).otherwise(F.col("of_low"))
    return (
        found.join(hubs, ["low", "high", "subset"])
        .select(F.col("owner").alias("a"), hub.alias("b"))
        .where("a <> b")
    )


def _overlaps(members: list[np.ndarray]):
    """A function that gives the overlap of a set with each of the members."""
    flat = np.concatenate(members)
    names, flat = np.unique(flat, return_inverse=True)
    starts = np.cumsum([0, *map(len, members[:-1])])
    mark = np.zeros(len(names) + 1, np.int64)

    def overlaps(keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(names, keys)
        at = at[(at < len(names)) & (names[np.minimum(at, len(names) - 1)] == keys)]
        mark[at] = 1
        counts = np.add.reduceat(mark[flat], starts)
        mark[at] = 0
        return counts

    return overlaps


def _large_links(candidates: DataFrame, boundary: int, percent: int) -> DataFrame:
    """Links of large sets, found through inverted lists and their hubs."""
    rare = candidates.where(F.floor(100 * F.col("size") / percent) > boundary).select(
        "set_id", F.struct("shared", "set_id").alias("rank"), F.explode("rare").alias("key")
    )
    hubs = rare.groupBy("key").agg(F.max("rank")["set_id"].alias("hub"), F.count("*").alias("n"))
    members = (
        rare.join(hubs.where("n > 1"), "key")
        .select("hub", "set_id")
        .distinct()
        .join(candidates.select("set_id", "size", "keys"), "set_id")
    )
    shared = F.least(F.lit(SHARED_BLOCKS), F.ceil(F.sum("size") / SHARED_SHINGLES))
    blocks = members.groupBy("hub").agg(
        F.greatest(F.ceil(F.sum("size") / COMPARED_SHINGLES), shared).cast("int").alias("blocks")
    )
    at = F.when(
        F.col("set_id") == F.col("hub"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("set_id"), "blocks").cast("int")))
    members = members.join(blocks, "hub").withColumn("block", F.explode(at))
    schema = "hub long, a long, b long, block int, blocks int"

    def linked(counts, size, sizes):
        return 100 * counts >= percent * (sizes + size - counts)

    def read(table):
        ids, sizes = (table.column(name).to_numpy() for name in ("set_id", "size"))
        return ids, sizes, [np.frombuffer(k, np.uint64) for k in table.column("keys").to_pylist()]

    def result(table, pairs):
        hub, blocks = table.column("hub")[0].as_py(), table.column("blocks")[0].as_py()
        rows = [(hub, a, b, block, blocks) for a, b, block in pairs]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
        columns = zip(*rows) if rows else [[]] * 5
        return pa.Table.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["hub", "a", "b", "block", "blocks"]
        )

    def compare(table: pa.Table) -> pa.Table:
        """Links within a block; a set not linked to the hub meets the other blocks later,
        and is returned without a partner."""
        ids, sizes, sets = read(table)
        hub, block = table.column("hub")[0].as_py(), table.column("block")[0].as_py()
        overlaps = _overlaps(sets)
        at = int(np.flatnonzero(ids == hub)[0])
        near = linked(overlaps(sets[at]), sizes[at], sizes)
        pairs = [(int(a), hub, block) for a in ids[near] if a != hub]
        for i in np.flatnonzero(~near):
            found = linked(overlaps(sets[i]), sizes[i], sizes)
            pairs += [(int(ids[i]), int(b), block) for b in ids[found] if b != ids[i]]
            if table.column("blocks")[0].as_py() > 1:
                pairs.append((int(ids[i]), None, block))
        return result(table, pairs)

    def visit(table: pa.Table) -> pa.Table:
        """Links between the sets of one block that are not linked to the hub and another block."""
        ids, sizes, sets = read(table)
        visitor = table.column("visitor").to_numpy(zero_copy_only=False)
        home = np.flatnonzero(~visitor)
        pairs = []
        if len(home):
            overlaps = _overlaps([sets[i] for i in home])
            for i in np.flatnonzero(visitor):
                found = linked(overlaps(sets[i]), sizes[i], sizes[home])
                pairs += [(int(ids[i]), int(b), 0) for b in ids[home][found]]
        return result(table, pairs)

    first = members.groupBy("hub", "block").applyInArrow(compare, schema).checkpoint()
    left = first.where("b is null").select("hub", F.col("a").alias("set_id"), "block", "blocks")
    places = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    visitors = (
        left.join(candidates.select("set_id", "size", "keys"), "set_id")
        .select("*", F.col("block").alias("source"), F.lit(True).alias("visitor"), places.alias("target"))
    )
    sources = left.select("hub", F.col("block").alias("source")).distinct()
    homes = members.join(sources, "hub").select(
        "*", F.lit(False).alias("visitor"), F.col("block").alias("target")
    )
    columns = ["hub", "source", "target", "blocks", "set_id", "size", "keys", "visitor"]
    second = (
        visitors.select(columns)
        .union(homes.select(columns))
        .where("source <> target")
        .groupBy("hub", "source", "target")
        .applyInArrow(visit, schema)
    )
    return first.where("b is not null").union(second).select("a", "b")


def group_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, keep=("doc_id",)) -> DataFrame:
    """Groups of documents linked by a similarity of their shingle sets.

    A set holds the distinct runs of ``words`` words of the whole text, A-Z lower-cased; a
    shorter text is one run. Two documents are linked when their sets' intersection is at
    least ``percent`` percent of their union, and grouped when links connect them. Returns
    the ``keep`` columns, n_shingles and set_id of each row, and root, which is the same for
    all members of a group. Null and blank texts have no shingles, set_id 0, and a null root:
    they are linked with nothing. Repeated rows fall into one group.
    """
    sets = document_sets(docs, words, keep).checkpoint()
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    candidates = shared_shingles(docs, words, percent, total).checkpoint()
    boundary = size_boundary(candidates, percent)
    links = _small_links(candidates, boundary, percent).union(
        _large_links(candidates, boundary, percent)
    )
    roots = connected_components(links).withColumnRenamed("node", "set_id")
    filled = sets.where("n_shingles > 0").join(roots, "set_id", "left")
    blank = sets.where("n_shingles = 0").withColumn("root", F.lit(None).cast("long"))
    filled = filled.withColumn("root", F.coalesce("root", "set_id"))
    return filled.select(*sets.columns, "root").union(blank)


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with all its columns: that of least doc_id.

    Of repeated rows one stays, too. Null and blank texts are copies of nothing and all stay;
    a null doc_id only stands for its group where no other does.
    """
    row = F.xxhash64("doc_id", "text")
    keyed = docs.select(row.alias("row"), "doc_id", "text")
    found = group_near_copies(keyed, words, percent, keep=("row", "doc_id")).checkpoint()
    first = (
        found.where("root is not null")
        .groupBy("root", "row")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
        .groupBy("root")
        .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row", "rows")).alias("first"))
        .select("first.row", (F.col("first.rows") > 1).alias("repeated"))
    )
    blank = found.where("root is null").select("row", F.lit(False).alias("repeated")).distinct()
    chosen = first.union(blank).select(F.struct("*").alias("chosen_row")).checkpoint()

    def rows_of(chosen: DataFrame) -> DataFrame:
        return docs.join(chosen, row == chosen["chosen_row.row"], "left_semi")

    kept = rows_of(chosen.where("not chosen_row.repeated"))
    repeated = chosen.where("chosen_row.repeated")
    if not repeated.isEmpty():
        kept = kept.union(rows_of(repeated).dropDuplicates(["doc_id", "text"]))
    return kept
