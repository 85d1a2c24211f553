"""How the tokens of two tokenizers match in the same texts.

Both token sequences of a text cover the same bytes. Wherever a token of each ends at the same
byte, the text is cut, and the tokens between two cuts form a group. Tokens of one group are
linked; how many documents of the corpus link two token ids tells how well they match.

Where a token ends follows from the bytes that the tokens before it stand for. That also holds
inside a character of several bytes, which tokens may share and where the character spans that
the tokenizers report say nothing.

Texts are encoded once. No token of either vocabulary goes across the start of a word after a
space, so words met before are looked up. The ids are written, counted and then scored.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketframe.llm.counting import Tally, is_frequent
from marketframe.llm.text import slices
from marketframe.llm.token_counts import stable_pieces
from marketframe.session import new_run_folder

#: Words that a worker remembers; with more it starts afresh.
REMEMBERED = 400_000

#: A pair of ids as one number: id of the byte-level tokenizer, then id of the other.
ID_BITS = 20

#: Groups with more links than this are linked by their different ids instead of token by token.
LARGE_GROUP = 4096


def _character_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1
    characters are themselves, the other bytes follow in order from U+0100."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPair:
    """A byte-level tokenizer (a tokenizers file) and a sentencepiece model.

    The byte-level one reads each text with a space before it, which the other adds itself.
    """

    def __init__(self, byte_level_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker on each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_level_path)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        self.b = SentencePieceProcessor(model_file=piece_path)
        of = _character_bytes()
        self.a_bytes = [
            bytes(of.get(char, 0) for char in self.a.id_to_token(i) or "") for i in range(self.a.get_vocab_size())
        ]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))
        ]
        self.a_sizes, self.b_sizes = (np.array([*map(len, part)]) for part in (self.a_bytes, self.b_bytes))
        self.space = self.b.piece_to_id("▁")
        #: How ids are shown: those of the one tokenizer inside and at the end of a group, then the other's.
        self.shown = [
            f"{i}{sign}" for part, signs in ((self.a_bytes, ",|"), (self.b_bytes, ",;")) for sign in signs
            for i in range(len(part))
        ]
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Ids of each text by both tokenizers, four bytes each. A null or empty text, or one whose
        bytes a tokenizer changes, has none."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        words = [stable_pieces(text) if text else [] for text in texts]
        new = [word for word in dict.fromkeys(w for some in words for w in some) if word not in self.known]
        spaced = [" " + word for word in new]
        a = self.a.encode_batch_fast(spaced, add_special_tokens=False)
        for word, text, left, right in zip(new, spaced, a, self.b.encode(new, num_threads=1) if new else []):
            left, right, data = left.ids, right if word else [self.space], text.encode("utf-8", "surrogatepass")
            same = data == b"".join([self.a_bytes[i] for i in left]) == b"".join([self.b_bytes[i] for i in right])
            self.known[word] = (array("I", left).tobytes(), array("I", right).tobytes()) if same else None
        found = [[self.known[word] for word in some] for some in words]
        return [(b"", b"") if None in some else tuple(map(b"".join, zip(*some))) or (b"", b"") for some in found]


@dataclass(frozen=True)
class Alignment:
    """Tokens of some texts and the groups that they fall into, all in text order."""

    a: np.ndarray
    b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    a_starts: np.ndarray  # where the tokens of each group begin, and their number at the end
    b_starts: np.ndarray
    text: np.ndarray  # of each group

    @classmethod
    def of(cls, pair: TokenPair, encoded: list[tuple[bytes, bytes]]) -> Alignment:
        a, b = (np.frombuffer(b"".join(side), np.uint32).astype(np.int64) for side in zip(*encoded))
        a_ends, b_ends = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b])
        ends = np.zeros((2, a_ends[-1] + 1 if len(a_ends) else 0), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        a_last, b_last = ends[1, a_ends], ends[0, b_ends]
        a_starts, b_starts = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (a_last, b_last))
        tokens = np.cumsum([len(ids) // 4 for ids, _ in encoded])
        return cls(
            a, b, np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last, a_starts, b_starts,
            np.searchsorted(tokens, a_starts[:-1], "right"),
        )

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked pairs of ids, how many links each row stands for, and its text."""
        a_sizes, b_sizes = np.diff(self.a_starts), np.diff(self.b_starts)
        large = a_sizes * b_sizes > LARGE_GROUP
        partners = np.where(large, 0, b_sizes)[self.a_group]
        owner = np.repeat(np.arange(len(self.a)), partners)
        group = self.a_group[owner]
        at = np.arange(len(owner)) - np.repeat(np.cumsum(partners) - partners, partners) + self.b_starts[group]
        found = [(self.a[owner] << ID_BITS | self.b[at], np.ones(len(owner), np.int64), self.text[group])]
        for i in np.flatnonzero(large):
            a, n = np.unique(self.a[self.a_starts[i] : self.a_starts[i + 1]], return_counts=True)
            b, m = np.unique(self.b[self.b_starts[i] : self.b_starts[i + 1]], return_counts=True)
            pairs = (a[:, None] << ID_BITS | b).ravel()
            found.append((pairs, np.outer(n, m).ravel(), np.full(len(pairs), self.text[i])))
        return tuple(map(np.concatenate, zip(*found)))

    def shown(self, pair: TokenPair, texts: int) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2``."""
        kinds = len(pair.a_bytes)
        order = np.empty(len(self.a) + len(self.b), np.int64)
        a_last = np.diff(self.a_group, append=len(self.text)) > 0
        b_last = np.diff(self.b_group, append=len(self.text)) > 0
        order[np.arange(len(self.a)) + self.b_starts[self.a_group]] = self.a + kinds * a_last
        order[np.arange(len(self.b)) + self.a_starts[self.b_group + 1]] = (
            self.b + 2 * kinds + len(pair.b_bytes) * b_last
        )
        starts = np.searchsorted(self.text, np.arange(texts + 1))
        cuts = (self.a_starts[starts] + self.b_starts[starts]).tolist()
        parts = [*map(pair.shown.__getitem__, order.tolist())]
        return ["".join(parts[start:end])[:-1] for start, end in zip(cuts, cuts[1:])]


@lru_cache(1)
def _token_pair(*paths: str) -> TokenPair:
    """The tokenizers of this worker; they stay between tasks, with the words they remember."""
    return TokenPair(*paths)


def encode_texts(docs: DataFrame, *paths: str) -> DataFrame:
    """doc_id and the ids of each text by both tokenizers, a and b."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sides = zip(*_token_pair(*paths).encode(part.column(1).to_pylist()))
            # Most ids need two bytes; Parquet's codec removes the rest.
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *[pa.array(side, pa.binary()) for side in sides]], ["doc_id", "a", "b"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, a binary, b binary")


def count_links(encoded: DataFrame, *paths: str) -> DataFrame:
    """How many documents link each pair of ids (one number), as n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally(["pair"])
        for part in slices(batches):
            texts = [*zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
            pairs, _, text = Alignment.of(_token_pair(*paths), texts).links()
            pairs = np.unique(text << 2 * ID_BITS | pairs) & ((1 << 2 * ID_BITS) - 1)  # once a document
            yield from tally.add(pairs, pairs)
        yield from tally.rest()

    return encoded.select("a", "b").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """How the tokens of each whole text match, measured against the whole corpus.

    Both paths must be readable on every executor. Returns doc_id, n_a and n_b (tokens of the
    byte-level tokenizer and of the other), n_groups, n_links (pairs of tokens of one group),
    n_best (links to the partner that most documents give to the first id, or one of several),
    count_sum (documents that have the same link, summed over the links) and groups_sha256
    (digest of the groups as ``a1,a2|b1;a3|b2``). A null or empty text, and one whose bytes a
    tokenizer changes, has no tokens and an empty digest. Repeated rows count repeatedly.
    """
    spark, paths = docs.sparkSession, (byte_level_path, piece_path)
    folder = new_run_folder(spark, "tokens")
    encode_texts(docs, *paths).write.option("compression", "zstd").parquet(folder)
    encoded = spark.read.parquet(folder)
    linked = count_links(encoded, *paths).checkpoint()
    first = F.shiftright("pair", ID_BITS).alias("first")
    most = F.broadcast(linked.groupBy(first).agg(F.max("n").alias("most")))  # one row per id of the vocabulary
    linked = linked.withColumn("first", first).join(most, "first")
    linked = linked.select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best")).checkpoint()
    total = linked.agg(F.sum("n")).first()[0] or 0
    often = is_frequent(F.col("n"), total)
    frequent = linked.where(often).orderBy("pair").toArrow()  # a bounded number, see is_frequent
    shared = spark.sparkContext.broadcast([frequent[name].to_numpy().astype(np.int64) for name in linked.columns])
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rare"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, (keys, counts, best) = _token_pair(*paths), shared.value
        for part in slices(batches):
            texts = [*zip(part.column(1).to_pylist(), part.column(2).to_pylist())]
            found = Alignment.of(pair, texts)
            pairs, times, text = found.links()
            at = np.minimum(np.searchsorted(keys, pairs), max(0, len(keys) - 1))
            known = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)

            def total_of(values: np.ndarray, of: np.ndarray) -> pa.Array:
                """The exact sum of each text."""
                sums = np.zeros(len(texts), np.int64)
                np.add.at(sums, of, values)
                return pa.array(sums)

            rare = np.flatnonzero(~known)
            rare = rare[np.argsort(text[rare], kind="stable")]  # left to a join
            ends = np.searchsorted(text[rare], np.arange(len(texts) + 1)).astype(np.int32)
            links = pa.StructArray.from_arrays([pa.array(pairs[rare]), pa.array(times[rare])], ["pair", "times"])
            at, often, of = at[known], times[known], text[known]
            digests = [sha256(s.encode()).hexdigest() if s else "" for s in found.shown(pair, len(texts))]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0), *[pa.array([len(ids) // 4 for ids in side], pa.int64()) for side in zip(*texts)],
                    pa.array(np.bincount(found.text, minlength=len(texts))), total_of(times, text),
                    total_of(best[at] * often, of), total_of(counts[at] * often, of),
                    pa.array(digests), pa.ListArray.from_arrays(pa.array(ends), links),
                ],
                names,
            )

    fields = ", ".join(f"{name} long" for name in names[1:7])
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = encoded.mapInArrow(
        score, f"doc_id {kind}, {fields}, groups_sha256 string, rare array<struct<pair: long, times: long>>"
    )
    # Written once, so the row numbers stay the same in both branches below.
    scored = scored.checkpoint().withColumn("row", F.monotonically_increasing_id())
    rare = (
        scored.select("row", F.inline("rare"))
        .join(linked.where(~often), "pair")
        .groupBy("row")
        .agg(F.sum(F.col("best") * F.col("times")).alias("more_best"), F.sum(F.col("n") * F.col("times")).alias("more"))
    )
    return scored.drop("rare").join(rare, "row", "left").select(
        *names[:5], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256",
    )
