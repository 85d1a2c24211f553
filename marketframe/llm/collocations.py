"""The strongest phrases of each language, grown from their first words.

A phrase scores high if its parts rarely stand apart: a * a / (l * r), where the phrase occurs
a times and its weakest cut leaves parts that occur l and r times. Growing is best first. A
pair of words that occurs p times, while its first word occurs f times, only grows into phrases
that score p / f or less, as no longer phrase is more frequent than the pair. So pairs are grown
from the best such bound down to the score of the last phrase wanted. A first guess at that
score comes from the pairs themselves. Where too few phrases reach it, growing goes on further
down, until enough do or no pair is left.

Spark counts words, pairs and grown phrases by 64-bit keys. Tasks learn from bit tables of fixed
size which words and pairs matter; one let through by chance costs work but changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from marketframe.llm.counting import Tally, is_frequent
from marketframe.llm.text import finish, slices
from marketframe.operators.tables import broadcast_if_small

#: Occurrences that a phrase needs, and phrases wanted of each language.
LEAST_COUNT, WANTED = 10, 2000

#: A phrase goes if a longer one around it has this percentage of its occurrences.
COVERED_PERCENT = 50

SCALE = 1_000_000

#: The first guess at the last wanted score is that of the pair with so many times its rank; each
#: further guess goes down to so many times the rank before.
FIRST_MARGIN, NEXT_MARGIN = 2, 4

TABLE_BITS = 26

_BREAK = b"\xff"  # occurs in no UTF-8 text
_PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _BREAK
)


def words_and_breaks(text: str | None) -> list[bytes]:
    """The words of a text, with A-Z in lower case, and a break wherever no phrase goes on."""
    plain = (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN)
    return plain.replace(_BREAK, b" \xff ").split()


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return finish(finish(first) ^ second)


def _read(part: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words and breaks of some texts, with the key of each word in its language (0 at breaks)
    and the row of its text."""
    words, rows, salts = [], [], []
    for text, lang in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
        found = [*words_and_breaks(text), _BREAK]
        words += found
        rows.append(len(found))
        salts.append(xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass")))
    keys = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    breaks = keys == np.uint64(xxh3_64_intdigest(_BREAK))
    keys = pair_keys(np.repeat(np.array(salts, np.uint64), rows), keys)
    keys[breaks] = 0
    return words, keys, np.repeat(np.arange(len(rows)), rows)


class BitTable:
    """Tells whether a key may be among those it was made from, and never misses one."""

    def __init__(self, positions: DataFrame):
        """``positions`` holds one column, place, from 0 below 2 ** TABLE_BITS."""
        place = F.col("place") + 1
        parts = positions.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
        )
        self.bits = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
        for part, bits in parts.toLocalIterator():  # 2 ** TABLE_BITS bits in all
            self.bits[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)

    def has(self, places: np.ndarray) -> np.ndarray:
        return (self.bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 == 1


_MASK = (1 << TABLE_BITS) - 1


def _pair_places(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ (second >> np.uint64(16))) & np.uint64(_MASK)


#: The same place in SQL.
_PAIR_PLACE = f"((first ^ shiftright(second, 16)) & {_MASK}) as place"


def _count(docs: DataFrame, names: list[str], find: Callable) -> DataFrame:
    """Occurrences n of what ``find`` gives for the keys of some texts: a mark of each row, then
    its columns. Only what occurs LEAST_COUNT times or more is returned."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(names)
        for part in slices(batches):
            _, keys, _ = _read(part)
            mark, *columns = find(keys)
            yield from tally.add(mark, *[column.view(np.int64) for column in columns])
        yield from tally.rest()

    fields = ", ".join(f"{name} long" for name in [*names, "n"])
    # Tasks have counted what repeats, so the rows are dealt out before Spark adds them up.
    found = docs.mapInArrow(count, fields).repartition(*names).groupBy(*names).agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= LEAST_COUNT)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences n of each word (a key) of each lang, with its letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(["word", "letters", "lang"])
        for part in slices(batches):
            words, keys, rows = _read(part)
            real = np.flatnonzero(keys)
            letters = np.array(words, object)[real]
            langs = np.array(part.column(1).to_pylist(), object)[rows[real]]
            yield from tally.add(keys[real], keys[real].view(np.int64), letters, langs)
        yield from tally.rest()

    return (
        docs.mapInArrow(count, "word long, letters binary, lang string, n long")
        .repartition("word")
        .groupBy("word")
        .agg(F.first("letters").alias("letters"), F.first("lang").alias("lang"), F.sum("n").alias("n"))
    )


def count_pairs(docs: DataFrame, words: Broadcast) -> DataFrame:
    """Occurrences n of each pair of words (first, second) that are frequent enough."""

    def find(keys: np.ndarray) -> tuple[np.ndarray, ...]:
        fits = words.value.has(keys & np.uint64(_MASK)) & (keys != 0)
        at = np.flatnonzero(fits[:-1] & fits[1:])
        return pair_keys(keys[at], keys[at + 1]), keys[at], keys[at + 1]

    return _count(docs, ["first", "second"], find)


def count_triples(docs: DataFrame, tables: Broadcast) -> DataFrame:
    """Occurrences n of each run of three words that may matter: its first pair is grown and its
    last one too, read backwards, or one of its pairs is strong and might be covered by it."""

    def find(keys: np.ndarray) -> tuple[np.ndarray, ...]:
        places = _pair_places(keys[:-1], keys[1:])
        real = (keys[:-1] != 0) & (keys[1:] != 0)
        counted, onward, backward, strong = (table.has(places) & real for table in tables.value)
        fits = (onward[:-1] & backward[1:]) | (strong[:-1] & counted[1:]) | (counted[:-1] & strong[1:])
        at = np.flatnonzero(fits)
        first, second, third = keys[at], keys[at + 1], keys[at + 2]
        return pair_keys(pair_keys(first, second), third), first, second, third

    return _count(docs, ["first", "second", "third"], find)


def with_counts(rows: DataFrame, key: str, name: str, words: DataFrame, total: int, *more: str) -> DataFrame:
    """The count of the word in the column ``key``, as ``name``, and ``more`` columns of its.

    Frequent words, which many rows may hold, are looked up without a shuffle; their number is
    bounded.
    """
    often = is_frequent(F.col("n"), total)
    known = words.select(F.col("word").alias(key), F.col("n").alias(name), *more, often.alias("often"))
    frequent = F.broadcast(known.where("often").drop("often"))
    return rows.join(frequent, key).unionByName(
        rows.join(frequent, key, "left_anti").join(known.where("not often").drop("often"), key)
    )


def _score(a: str, left: str, right: str) -> Column:
    """a * a / (left * right) in millionths, rounded down; exact for counts of up to 15 digits."""
    a, left, right = (f"cast({column} as decimal(15))" for column in (a, left, right))
    return F.expr(f"cast({SCALE} as decimal(7)) * {a} * {a} div ({left} * {right})")


def _score_triples(triples: DataFrame, pairs: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """Phrases of three words with the counts around their weakest cut; of two equally weak ones,
    the earlier cut counts."""
    counted = pairs.select("first", "second", "n")
    rows = triples.withColumnRenamed("n", "a")
    rows = rows.join(counted.toDF("first", "second", "start"), ["first", "second"])
    rows = rows.join(counted.toDF("second", "third", "rest"), ["second", "third"])
    rows = with_counts(with_counts(rows, "first", "head", words, total, "lang"), "third", "tail", words, total)
    early, late = _score("a", "head", "rest"), _score("a", "start", "tail")
    return rows.withColumns({"score": F.least(early, late), "is_early": early <= late}).select(
        "lang", "first", "second", "third", "a", "score",
        F.expr("if(is_early, head, start)").alias("l"), F.expr("if(is_early, rest, tail)").alias("r"),
    )


def _grow(
    docs: DataFrame, open_pairs: DataFrame, pairs: DataFrame, words: DataFrame, total: int, wanted: int, margin: int
) -> tuple[DataFrame, DataFrame]:
    """Phrases of the languages of ``open_pairs`` down to a score, and the languages for which that
    is enough. The score is that of the pair of rank margin * wanted, or 0 with fewer pairs."""
    order = F.expr("row_number() over (partition by lang order by score desc)")
    ranked = open_pairs.select("lang", "score", order.alias("at")).where(F.col("at") <= margin * wanted)
    least = F.when(F.count("*") == margin * wanted, F.min("score")).otherwise(0)
    floors = broadcast_if_small(ranked.groupBy("lang").agg(least.alias("floor")))
    bounded = open_pairs.join(floors, "lang")
    reaches = f"cast(a as decimal(22)) * {SCALE} >= cast({{}} as decimal(22)) * floor"
    tests = ("true", reaches.format("l"), reaches.format("r"), "score >= floor")
    tables = docs.sparkSession.sparkContext.broadcast(
        [BitTable(bounded.where(test).selectExpr(_PAIR_PLACE)) for test in tests]
    )
    triples = count_triples(docs, tables).checkpoint()
    tables.destroy()
    around = triples.select("first", "second", "n").union(triples.select("second", "third", "n"))
    around = around.groupBy("first", "second").agg(F.max("n").alias("around"))
    alone = bounded.where("score >= floor").join(around, ["first", "second"], "left")
    alone = alone.where(f"around is null or 100 * around < {COVERED_PERCENT} * a")
    longer = _score_triples(triples, pairs, words, total).join(floors, "lang").where("score >= floor")
    phrases = alone.drop("around").withColumn("third", F.lit(None).cast("long")).unionByName(longer).checkpoint()
    enough = phrases.groupBy("lang").count().where(F.col("count") >= wanted).select("lang")
    return phrases.drop("floor"), broadcast_if_small(
        floors.where("floor = 0").select("lang").union(enough).distinct()
    )


def strongest_phrases(docs: DataFrame, wanted: int = WANTED) -> DataFrame:
    """The first ``wanted`` phrases of two or three words of each language.

    Words are read in lower case (A-Z) from whole texts; no phrase goes across a line break or
    one of ``.,;:!?``. A phrase occurs LEAST_COUNT times or more, and is left out if a longer one
    around it has half of its occurrences. Returns lang, rank (from 1), phrase, a (its count), l
    and r (counts of the parts of its weakest cut), n (words of the language) and score (in
    millionths). Phrases are ranked by score, then count, then letters. A null lang is ``und``;
    null and empty texts have no words. Repeated rows count repeatedly.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    all_words = count_words(docs).checkpoint()
    totals = broadcast_if_small(all_words.groupBy("lang").agg(F.sum("n").alias("n")))
    total = int(totals.agg(F.sum("n")).first()[0] or 0)
    words = all_words.where(F.col("n") >= LEAST_COUNT)
    table = docs.sparkSession.sparkContext.broadcast(BitTable(words.selectExpr(f"word & {_MASK} as place")))
    pairs = count_pairs(docs, table).checkpoint()
    table.destroy()
    scored = with_counts(pairs.withColumnRenamed("n", "a"), "first", "l", words, total, "lang")
    scored = with_counts(scored, "second", "r", words, total).withColumn("score", _score("a", "l", "r"))
    open_pairs, found, margin = scored.checkpoint(), [], FIRST_MARGIN
    while not open_pairs.isEmpty():
        phrases, settled = _grow(docs, open_pairs, pairs, words, total, wanted, margin)
        found.append(phrases.join(settled, "lang", "left_semi"))
        open_pairs = open_pairs.join(settled, "lang", "left_anti").checkpoint()
        margin *= NEXT_MARGIN
    if not found:
        found = [open_pairs.withColumn("third", F.lit(None).cast("long"))]
    best = reduce(DataFrame.unionByName, found).withColumn(
        "place", F.expr("rank() over (partition by lang order by score desc, a desc)")
    )
    best = best.where(F.col("place") <= wanted)  # with all that tie for the last place
    for column in ("first", "second", "third"):
        letters = all_words.select(F.col("word").alias(column), F.col("letters").cast("string").alias(f"{column}_word"))
        best = best.join(letters, column, "left")
    best = best.withColumn("phrase", F.concat_ws(" ", "first_word", "second_word", "third_word"))
    order = F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")
    return (
        best.withColumn("rank", order.cast("long"))
        .where(F.col("rank") <= wanted)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
