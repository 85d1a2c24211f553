"""Shards of near-equal size by consistent hashing with bounded loads.

Texts and virtual nodes of the shards lie on a ring. A text belongs to the next node
clockwise, so a change of the shards moves few texts. A shard takes no more than its bound;
what overflows continues clockwise to the next node with room. That also splits a group of
equal texts larger than a shard, while smaller groups stay together where there is room.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Places on the ring, and cells into which the texts of a place are dealt. A cell is the
#: least that moves, so equal texts stay together. Only a cell that holds more than one part
#: in LARGE of a shard is dealt further, by document. So there are at most
#: CELLS x (ARCS + LARGE x shards) cells, whatever the input.
ARCS = 1 << 10
CELLS = 1 << 8
LARGE = 100

#: Virtual nodes of a shard, and how far a shard may exceed the mean size.
NODES = 64
SLACK = 0.002


def fill_ring(loads: dict[int, int], shards: int, slack: float = SLACK) -> list[tuple[int, int, int, int]]:
    """Where the load of each arc of the ring goes.

    Returns (arc, start, end, shard): the bytes from start to end of the arc's load belong to
    the shard. No shard gets more than (1 + slack) times the mean, rounded up.
    """
    nodes = sorted((crc32(f"{shard}/{i}".encode()) % ARCS, shard) for shard in range(shards) for i in range(NODES))
    room = [int((1 + slack) * sum(loads.values()) / shards) + 1] * shards
    parts, node = [], 0
    for arc in sorted(loads):
        while node < len(nodes) and nodes[node][0] < arc:
            node += 1
        start, step = 0, node
        while start < loads[arc]:
            shard = nodes[step % len(nodes)][1]
            taken = min(room[shard], loads[arc] - start)
            if taken:
                parts.append((arc, start, start + taken, shard))
                room[shard] -= taken
                start += taken
            step += 1
    return parts


def text_size() -> Column:
    """UTF-8 bytes of a text plus 1; null has none."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def assign_shards(
    docs: DataFrame, shards: int, slack: float = SLACK, size: Column | None = None, spot: Column | None = None
) -> DataFrame:
    """Shard and slot of each document.

    Returns the columns of ``docs`` with a struct ``placed`` of size (UTF-8 bytes of the text
    plus 1; null has none), shard (from 0) and slot (place in the shard, gapless from 0). The
    sizes of the shards differ by the slack and one cell of texts. Equal texts share a shard
    unless they are many. Null texts lie together on the ring. Repeated rows get slots of their
    own. Columns called placed or large_cell are replaced or left out.

    Documents without their texts can be placed by ``size`` and ``spot``, columns of ``docs`` that
    hold the text_size and the xxhash64 of the text. Then no text is shuffled.
    """
    docs = docs.drop("placed", "large_cell")
    size = text_size() if size is None else size
    spot = F.xxhash64("text") if spot is None else spot
    arc, cell = F.pmod(spot, F.lit(ARCS)).cast("int"), F.pmod(F.shiftright(spot, 10), F.lit(CELLS)).cast("int")
    texts = (
        docs.select(arc.alias("arc"), cell.alias("cell"), size.alias("size"))
        .groupBy("arc", "cell")
        .agg(F.sum("size").alias("bytes"))
        .checkpoint()
    )
    total = texts.agg(F.sum("bytes")).first()[0] or 0
    large = texts.where(F.col("bytes") * LARGE * shards > total)  # LARGE x shards rows at most
    large = large.select(F.struct("arc", "cell").alias("large_cell"))
    part = F.when(F.col("large_cell").isNotNull(), F.pmod(F.xxhash64("doc_id", F.lit("cell")), F.lit(CELLS)))
    keyed = docs.join(
        F.broadcast(large), (arc == F.col("large_cell.arc")) & (cell == F.col("large_cell.cell")), "left"
    )
    cell = (cell * CELLS + F.coalesce(part, F.lit(0))).cast("int")
    cells = (
        keyed.select(arc.alias("arc"), cell.alias("cell"), size.alias("size"))
        .groupBy("arc", "cell")
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
        .checkpoint()
    )
    loads = dict(cells.groupBy("arc").agg(F.sum("bytes")).collect())  # ARCS rows at most
    parts = docs.sparkSession.createDataFrame(
        fill_ring(loads, shards, slack), "arc int, start long, end long, shard int"
    )
    before = "coalesce(sum({}) over (partition by {} rows between unbounded preceding and 1 preceding), 0)"
    cells = (
        cells.withColumn("at", F.expr(before.format("bytes", "arc order by cell")))
        .join(F.broadcast(parts), "arc")
        .where("at >= start and at < end")
        .withColumn("in_arc", F.expr(before.format("rows", "shard, arc order by cell")))
    )
    arcs = cells.groupBy("shard", "arc").agg(F.sum("rows").alias("rows"))
    arcs = arcs.select("shard", "arc", F.expr(before.format("rows", "shard order by arc")).alias("first"))
    placed = cells.join(arcs, ["shard", "arc"]).select(
        F.struct("arc", "cell", "shard", (F.col("first") + F.col("in_arc")).alias("first")).alias("placed")
    )
    of = F.col("placed")
    # The number of cells is bounded, so every executor can hold them.
    joined = keyed.join(F.broadcast(placed), (arc == of["arc"]) & (cell == of["cell"]))
    order = F.row_number().over(Window.partitionBy("placed.arc", "placed.cell").orderBy("doc_id", spot))
    slot = (of["first"] + order - 1).alias("slot")
    return joined.select(
        *[docs[name] for name in docs.columns],
        F.struct(size.alias("size"), of["shard"].alias("shard"), slot).alias("placed"),
    )
