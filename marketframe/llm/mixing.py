"""Mixing of sources to target weights.

A source's weight is its share of all tokens raised to an exponent and normalised: 1 keeps
the natural shares, 0 makes all sources equal. The exponent is bisected until the mix has the
wanted entropy without repeating any source too often. The weights are then realised within a
token budget: each source is dealt into blocks, passed through in another block order each
time, and stopped where its budget ends.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from marketframe.operators.tables import broadcast_if_small

#: Blocks of a source, and cells of a block; both powers of two.
BLOCKS = 1 << 10
CELLS = 1 << 16

WORDS = r"[^\x20\x09-\x0D]+"

#: Exponents tried in one pass over the sources, and the passes: 16 to the power 6 steps.
TRIALS = 15
PASSES = 6


@dataclass(frozen=True)
class MixTarget:
    """``entropy`` as a share of that of equal weights; ``repeats`` is the most times that a
    source may be passed through; ``budget`` is in multiples of all tokens."""

    entropy: float = 0.9
    repeats: float = 4.0
    budget: float = 1.0


def find_exponent(sources: DataFrame, target: MixTarget) -> float:
    """The largest exponent that reaches the target's entropy, or the least one above it that
    keeps to its repeats. ``sources`` has one row per source, with its tokens and share.

    Entropy and repeats both fall as the exponent rises, so intervals of it can be halved;
    each pass over the sources tries the points of several halvings at once.
    """

    def narrowed(low: float, high: float, passes_at) -> tuple[float, float]:
        for _ in range(PASSES):
            step = (high - low) / (TRIALS + 1)
            points = [low + step * i for i in range(1, TRIALS + 1)]
            held = sources.agg(*[passes_at(x).alias(f"at{i}") for i, x in enumerate(points)]).first()
            reached = sum(1 for value in held if value)
            low, high = low + step * reached, low + step * (reached + 1)
        return low, high

    def mixed_enough(x: float) -> Column:
        power = F.pow("share", F.lit(x))
        entropy = F.log(F.sum(power)) - x * F.sum(power * F.log("share")) / F.sum(power)
        return entropy >= target.entropy * F.log(F.count("*"))

    def repeats_too_much(x: float) -> Column:
        power = F.pow("share", F.lit(x))
        return target.budget * F.max(power / F.col("share")) / F.sum(power) > target.repeats

    exponent, _ = narrowed(0.0, 1.0, mixed_enough)
    if sources.agg(repeats_too_much(exponent)).first()[0]:
        _, exponent = narrowed(exponent, 1.0, repeats_too_much)
    return exponent


def _block_order(block: Column, source: Column, turn: Column, seed: int) -> Column:
    """Place of a block in a source's turn-th pass: an affine permutation of the blocks."""
    mixed = F.xxhash64(source, turn.cast("long"), F.lit(seed))
    factor, offset = F.pmod(mixed, F.lit(BLOCKS)), F.pmod(F.shiftright(mixed, 20), F.lit(BLOCKS))
    return F.pmod(block * (2 * factor + 1) + offset, F.lit(BLOCKS)).cast("int")


def mix_sources(docs: DataFrame, target: MixTarget = MixTarget(), seed: int = 0) -> DataFrame:
    """Documents repeated or left out so that their sources have the target's weights.

    Returns the columns of ``docs`` with a struct ``mix`` of turn (the pass through the
    source, from 0) and place (of the document's block in that pass); reading by turn and
    place gives the permuted order. Tokens are words of the whole text. Each source meets its
    budget to within one cell of documents. A null source is a source of its own; null and
    blank texts have no tokens and come as often as their neighbours. Repeated rows stand
    together in a cell. An empty table gives an empty one. A column called mix is replaced.
    """
    docs = docs.drop("mix", "mix_plan")
    spread = F.xxhash64("doc_id", "text", F.lit(seed))
    tokens = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    block = F.pmod(spread, F.lit(BLOCKS)).cast("int")
    cell = F.pmod(F.shiftright(spread, 20), F.lit(CELLS)).cast("int")

    cells = (
        docs.select(source.alias("source"), block.alias("block"), cell.alias("cell"), tokens.alias("tokens"))
        .groupBy("source", "block", "cell")
        .agg(F.sum("tokens").alias("tokens"))
        .checkpoint()
    )
    blocks = cells.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")).checkpoint()
    sizes = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    filled = sizes.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(float(max(1, total))))
    exponent = find_exponent(filled, target) if total else 1.0
    scale = filled.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1.0

    # How often each source is passed through in whole, and what its last pass may still take.
    passes = target.budget * F.pow("share", F.lit(exponent)) / F.lit(scale) / F.col("share")
    plan = filled.withColumn("turns", F.floor(passes + 1e-9).cast("int")).withColumn(
        "left", F.greatest(F.lit(0.0), (passes - F.col("turns")) * F.col("tokens"))
    )
    ordered = blocks.join(plan.select("source", "turns", "left"), "source").withColumn(
        "place", _block_order(F.col("block"), F.col("source"), F.col("turns"), seed)
    )
    before = "coalesce(sum(tokens) over (partition by source order by {} rows between unbounded preceding and 1 preceding), 0)"
    last = (
        ordered.withColumn("before", F.expr(before.format("place")))
        .where("before <= left and before + tokens > left")
        .select("source", "block", "place", (F.col("left") - F.col("before")).alias("left"))
    )
    last_cell = (
        cells.join(last, ["source", "block"])
        .withColumn("before", F.expr(before.format("cell")))
        .where("before + tokens / 2 <= left")
        .groupBy("source")
        .agg(F.max("cell").alias("last_cell"))
    )
    plan = (
        sizes.select("source")
        .join(plan.select("source", "turns"), "source", "left")
        .join(last.select("source", F.col("place").alias("last_place")), "source", "left")
        .join(last_cell, "source", "left")
        .select(
            F.struct(
                "source", F.coalesce("turns", F.lit(1)).alias("turns"),
                F.coalesce("last_place", F.lit(0)).alias("last_place"),
                F.coalesce("last_cell", F.lit(-1)).alias("last_cell"),
            ).alias("mix_plan")
        )
    )
    plan = broadcast_if_small(plan)
    of = F.col("mix_plan")
    place = _block_order(block, source, of["turns"], seed)
    in_last = (place < of["last_place"]) | ((place == of["last_place"]) & (cell <= of["last_cell"]))
    times = of["turns"] + F.when(in_last, 1).otherwise(0)
    turns = F.when(times > 0, F.sequence(F.lit(0), times - 1)).otherwise(F.array().cast("array<int>"))
    mixed = F.transform(
        turns,
        lambda turn: F.struct(
            turn.alias("turn"), _block_order(block, source, turn, seed).alias("place")
        ),
    )
    return docs.join(plan, source == of["source"]).select(
        *[docs[name] for name in docs.columns], F.explode(mixed).alias("mix")
    )
