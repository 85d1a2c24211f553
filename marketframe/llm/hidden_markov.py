"""Likelihood of texts under a hidden Markov language model trained on the corpus.

A text is a walk through latent states, each of which emits one word, until one emits the end
of the text. Training repeats the Baum-Welch step: tasks compute the expected transitions and
emissions of their documents, Spark adds them up, and the sums give the next parameters.

Frequent words have emission chances of their own. Any other word belongs to the class of its
last letters: a state emits the class, and the class emits the word by its count in the whole
corpus. That keeps the parameters small enough for every worker, while the counts, which grow
with the corpus, stay distributed and are joined to the words of each text. The likelihood of
a text is exact: the scaled forward recursion sums over all walks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_64_intdigest

from marketframe.llm.counting import TALLY_KEYS, is_frequent
from marketframe.llm.text import finish, slices

STATES = 16

#: Passes over all training documents.
PASSES = 2

#: A frequent word has an emission chance of its own from this count on.
LEAST_COUNT = 5

#: Classes of the words without one, by their last letters.
ENDINGS = 1024

#: The passes start from parameters found on about so many words, with so many steps.
START_WORDS, START_STEPS = 400_000, 10
#: Longer documents (in characters) are left out of that start, so that its size is bounded.
START_CHARS = 50_000

#: Part of each emission that follows the plain frequency of words, whatever the state.
PLAIN_PART = 0.02

#: Words of the documents that are walked side by side, and of a stretch whose states are kept at once.
BATCH_WORDS, STRETCH_WORDS = 700_000, 1_000_000

#: Words whose classes are looked up at once, about.
LOOKUP_WORDS = 50_000

END = 0  # class of the end of a text; those of the endings follow, then the frequent words


@dataclass(frozen=True)
class WordCounts:
    """Counts of the training words, as far as every worker needs them."""

    words: np.ndarray  # hashes of the frequent words, sorted
    class_counts: np.ndarray  # words of each class
    kinds: np.ndarray  # different words of each class
    total: int  # all words and ends
    distinct: int

    @property
    def classes(self) -> int:
        return len(self.class_counts)


@dataclass(frozen=True)
class Parameters:
    start: np.ndarray  # of each state
    moves: np.ndarray  # from state to state
    emissions: np.ndarray  # of each class (rows) by each state


@dataclass(frozen=True)
class LanguageModel:
    counts: WordCounts
    parameters: Parameters
    rare: DataFrame  # word (hash) and n of all words that are not frequent


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, split at ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def hashes_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def endings_of(words: list[bytes]) -> np.ndarray:
    """The class of each word by its last three bytes."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters, ends = np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes)
    last = np.zeros(len(words), np.uint64)
    for back in range(1, 4):
        last = (last << np.uint64(8)) | np.where(sizes >= back, letters[np.maximum(ends - back, 0)], 0).astype(np.uint64)
    return 1 + (finish(last) % np.uint64(ENDINGS)).astype(np.int32)


def count_words(docs: DataFrame) -> DataFrame:
    """Occurrences n of each word (hash) in ``docs``, with its ending; the end of a text is the
    word null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["word", "ending", "n"]
        found, size, ends = Counter(), 0, 0

        def counted() -> pa.RecordBatch:
            words = [*found]
            columns = [hashes_of(words).view(np.int64), endings_of(words), np.fromiter(found.values(), np.int64, len(words))]
            return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

        for part in slices(batches):
            for text in part.column(0).to_pylist():
                words = words_of(text)
                found.update(words)
                size, ends = size + len(words), ends + 1
                if size >= TALLY_KEYS:
                    yield counted()
                    found, size = Counter(), 0
        if found:
            yield counted()
        yield pa.RecordBatch.from_arrays(
            [pa.array([None], pa.int64()), pa.array([END], pa.int32()), pa.array([ends])], names
        )

    found = docs.select("text").mapInArrow(count, "word long, ending int, n long")
    return found.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).where("n > 0")


def gather_counts(docs: DataFrame) -> tuple[WordCounts, DataFrame]:
    """Word counts of ``docs``: what every worker holds, and the table of all other words."""
    counted = count_words(docs).checkpoint()
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    own = is_frequent(F.col("n"), total) & (F.col("n") >= LEAST_COUNT)
    words = counted.where("word is not null")
    frequent = words.where(own).select("word", "n").toArrow()
    rare = words.where(~own)
    endings = rare.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
    hashes = frequent["word"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    class_counts = np.zeros(1 + ENDINGS + len(hashes), np.int64)
    kinds = np.ones_like(class_counts)
    class_counts[END] = total - (words.agg(F.sum("n")).first()[0] or 0)
    kinds[1 : 1 + ENDINGS] = 0
    at = endings["ending"].to_numpy()
    class_counts[at], kinds[at] = endings["n"].to_numpy(), endings["kinds"].to_numpy()
    class_counts[1 + ENDINGS :] = frequent["n"].to_numpy()[order]
    return WordCounts(hashes[order], class_counts, kinds, total, distinct), rare.select("word", "n")


def classes_of(texts: Iterable[str | None], counts: WordCounts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text: the class of each word and of its end, and the hashes of its words that are
    not frequent. Short texts are looked up together."""
    gathered: list[list[bytes]] = []
    size = 0
    for text in texts:
        gathered.append(words_of(text))
        size += len(gathered[-1])
        if size >= LOOKUP_WORDS:
            yield from _look_up(gathered, counts)
            gathered, size = [], 0
    yield from _look_up(gathered, counts)


def _look_up(texts: list[list[bytes]], counts: WordCounts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words = [*chain.from_iterable(texts)]
    hashes, classes = hashes_of(words), np.zeros(len(words), np.int32)
    other = np.ones(len(words), bool)
    if len(counts.words):
        at = np.minimum(np.searchsorted(counts.words, hashes), len(counts.words) - 1)
        other = counts.words[at] != hashes
        classes = (at + 1 + ENDINGS).astype(np.int32)
    if other.any():
        classes[other] = endings_of([*compress(words, other.tolist())])
    rare, before = hashes[other], np.concatenate([[0], np.cumsum(other)])
    start = 0
    for text in texts:
        end = start + len(text)
        yield np.append(classes[start:end], np.int32(END)), rare[before[start] : before[end]]
        start = end


class Walks:
    """Some documents side by side, the longest first, so that each step takes one word of all."""

    def __init__(self, documents: list[np.ndarray]):
        sizes = np.array([len(d) for d in documents])
        self.order = np.argsort(-sizes, kind="stable")
        self.words = np.concatenate(documents)
        self.starts = (np.cumsum(sizes) - sizes)[self.order]
        #: Documents that have a word at each step.
        self.active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(sizes.max()), "right")

    def stretches(self) -> list[tuple[int, int]]:
        """Steps in a row that together have about STRETCH_WORDS words."""
        part = np.cumsum(self.active) // STRETCH_WORDS
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        return list(zip(cuts, cuts[1:]))

    def forward(self, model: Parameters, first: int, last: int, before: np.ndarray | None) -> Stretch:
        """Chances of the states after each word given the words so far, and of each word given
        the earlier ones; ``before`` holds the states after the step before the first."""
        active = self.active[first:last]
        cuts = np.concatenate([[0], np.cumsum(active)])
        document = np.arange(cuts[-1]) - np.repeat(cuts[:-1], active)
        classes = self.words[self.starts[document] + np.repeat(np.arange(first, last), active)]
        states, chances = model.emissions[classes], np.empty(len(classes), model.emissions.dtype)
        ones = np.ones(len(model.start), states.dtype)
        for start, end in zip(cuts.tolist(), cuts[1:].tolist()):
            here, chance = states[start:end], chances[start:end]
            here *= model.start if before is None else before[: end - start] @ model.moves
            np.matmul(here, ones, out=chance)
            here /= chance[:, None]
            before = here
        return Stretch(cuts.tolist(), document, classes, states, chances)


@dataclass(frozen=True)
class Stretch:
    """The words of some steps, step by step."""

    cuts: list[int]  # where the words of each step begin
    document: np.ndarray
    classes: np.ndarray
    states: np.ndarray
    chances: np.ndarray

    def last(self) -> np.ndarray:
        return self.states[self.cuts[-2] :]


def log_likelihoods(documents: list[np.ndarray], model: Parameters) -> np.ndarray:
    """Log10 of the chance of each document's classes, by the scaled forward recursion."""
    walks, before = Walks(documents), None
    total = np.zeros(len(documents))
    for first, last in walks.stretches():
        stretch = walks.forward(model, first, last, before)
        before = stretch.last().copy()
        total += np.bincount(stretch.document, np.log10(stretch.chances), len(total))
    result = np.empty(len(documents))
    result[walks.order] = total
    return result


class Expected:
    """Expected starts, transitions and emissions of the documents added."""

    def __init__(self, classes: int, states: int):
        self.start = np.zeros(states)
        self.moves = np.zeros((states, states))
        self.emissions = np.zeros((classes, states))

    def add(self, documents: list[np.ndarray], model: Parameters) -> None:
        """One forward and one backward run. The states of long documents are kept for one
        stretch at a time, and found again from those before it."""
        walks = Walks(documents)
        stretches, before = walks.stretches(), [None]
        for first, last in stretches[:-1]:
            before.append(walks.forward(model, first, last, before[-1]).last().copy())
        later = np.ones((0, len(model.start)), model.moves.dtype)  # chance of the later words by state, scaled
        back = model.moves.T.copy()
        for (first, last), earlier in zip(reversed(stretches), reversed(before)):
            run = walks.forward(model, first, last, earlier)
            weights = model.emissions[run.classes]
            weights /= run.chances[:, None]
            for step in range(last - first - 1, -1, -1):
                start, end = run.cuts[step], run.cuts[step + 1]
                here, reached = run.states[start:end], weights[start:end]
                here[: len(later)] *= later
                reached[: len(later)] *= later
                if step or earlier is not None:
                    previous = run.states[run.cuts[step - 1] : start] if step else earlier
                    self.moves += previous[: len(reached)].T @ reached
                    later = reached @ back
                else:
                    self.start += here.sum(0)
            for state in range(run.states.shape[1]):
                self.emissions[:, state] += np.bincount(run.classes, run.states[:, state], len(self.emissions))

    def next_parameters(self, model: Parameters, counts: WordCounts) -> Parameters:
        """The parameters that make what was expected most likely."""
        return parameters_from(self.start, self.moves * model.moves, self.emissions, counts)


def parameters_from(start, moves, emissions, counts: WordCounts) -> Parameters:
    """Chances in proportion to the given weights; no move and no known class gets the chance 0."""
    plain = (counts.class_counts + 1) / (counts.class_counts + 1).sum()
    emissions = emissions / np.maximum(emissions.sum(0), 1e-9)
    emissions = (1 - PLAIN_PART) * emissions + PLAIN_PART * plain[:, None]
    moves, start = moves + 1e-3, start + 1e-3
    return Parameters(
        (start / start.sum()).astype(np.float32),
        (moves / moves.sum(1, keepdims=True)).astype(np.float32),
        (emissions / emissions.sum(0)).astype(np.float32),
    )


def _batches(documents: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Documents gathered until they have BATCH_WORDS words."""
    gathered, size = [], 0
    for document in documents:
        gathered.append(document)
        size += len(document)
        if size >= BATCH_WORDS:
            yield gathered
            gathered, size = [], 0
    if gathered:
        yield gathered


def first_parameters(docs: DataFrame, counts: WordCounts, states: int) -> Parameters:
    """Parameters for the first pass, found on some documents of bounded number and size."""
    share = min(1.0, START_WORDS / max(1, counts.total))
    some = docs.where(F.coalesce(F.length("text"), F.lit(0)) <= START_CHARS)
    texts = some.where(F.rand(1) < share).limit(START_WORDS).select("text").toArrow()
    documents = [classes for classes, _ in classes_of(texts["text"].to_pylist(), counts)]
    random = np.random.default_rng(1)
    emissions = np.zeros((counts.classes, states))
    for document in documents:  # each document leans towards some states, so that they differ
        np.add.at(emissions, document, random.dirichlet(np.full(states, 0.1)))
    model = parameters_from(np.ones(states), np.ones((states, states)) + 20 * states * np.eye(states), emissions, counts)
    for _ in range(START_STEPS if documents else 0):
        expected = Expected(counts.classes, states)
        expected.add(documents, model)
        model = expected.next_parameters(model, counts)
    return model


def baum_welch_step(docs: DataFrame, shared: Broadcast) -> Expected:
    """What the model expects of all documents; each task sums up its own first."""
    counts, model = shared.value
    states = len(model.start)
    names = [f"s{i}" for i in range(states)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, model = shared.value
        expected = Expected(counts.classes, states)
        texts = (text for part in slices(batches) for text in part.column(0).to_pylist())
        for documents in _batches(classes for classes, _ in classes_of(texts, counts)):
            expected.add(documents, model)
        # Rows of emissions by class, then those of moves by state and that of the start.
        seen = np.flatnonzero(expected.emissions.any(1))
        rows = np.concatenate([expected.emissions[seen], expected.moves, expected.start[None]])
        keys = np.concatenate([seen, -1 - np.arange(states + 1)]).astype(np.int32)
        for at in range(0, len(rows), 10_000):
            part = rows[at : at + 10_000].astype(np.float32)
            columns = [pa.array(np.ascontiguousarray(column)) for column in part.T]
            yield pa.RecordBatch.from_arrays([pa.array(keys[at : at + 10_000]), *columns], ["key", *names])

    sums = (
        docs.select("text")
        .mapInArrow(expect, "key int, " + ", ".join(f"{name} float" for name in names))
        .groupBy("key")
        .agg(*[F.sum(name).alias(name) for name in names])
        .toArrow()  # one row per class and state
    )
    keys = sums["key"].to_numpy()
    rows = np.stack([sums[name].to_numpy() for name in names], 1)
    total = Expected(counts.classes, states)
    total.emissions[keys[keys >= 0]] = rows[keys >= 0]
    others = dict(zip(keys[keys < 0].tolist(), rows[keys < 0]))
    if others:
        total.moves = np.stack([others[-1 - i] for i in range(states)])
        total.start = others[-1 - states]
    return total


def learn_language_model(docs: DataFrame, states: int = STATES, passes: int = PASSES) -> LanguageModel:
    """A model trained on the whole texts of all documents.

    Null and empty texts count as texts that end at once. Repeated rows count repeatedly.
    Without documents every word has the same small chance.
    """
    counts, rare = gather_counts(docs)
    model = first_parameters(docs, counts, states)
    for _ in range(passes):
        shared = docs.sparkSession.sparkContext.broadcast((counts, model))
        model = baum_welch_step(docs, shared).next_parameters(model, counts)
        shared.destroy()
    return LanguageModel(counts, model, rare)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probability of each whole text.

    Returns doc_id, n_tokens (words and the end), n_known (those met in training),
    train_tokens (all of training), base_score (each token by its plain count, plus one) and
    score (by the hidden Markov model). A null or empty text is only an end. Repeated rows
    give repeated results.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.counts, model.parameters))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, parameters = shared.value
        own = np.log10(counts.class_counts + 1.0)
        own[1 : 1 + ENDINGS] = 0
        # A word that never came up in training shares one more place in its class.
        within = np.log10(np.maximum(1, counts.class_counts + counts.kinds + 1.0))
        within[END], within[1 + ENDINGS :] = 0, 0
        parameters = Parameters(*(p.astype(float) for p in vars(parameters).values()))
        ids, found, size = [], [], 0

        def flush() -> pa.RecordBatch:
            classes = [c for c, _ in found]
            walked = log_likelihoods(classes, parameters)
            known = [len(c) - len(rare) - (counts.class_counts[END] == 0) for c, rare in found]
            return pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays(ids), pa.array([len(c) for c in classes], pa.int64()), pa.array(known, pa.int64()),
                    pa.array([own[c].sum() for c in classes], pa.float64()),
                    pa.array([w - within[c].sum() for w, c in zip(walked, classes)], pa.float64()),
                    pa.array([rare.view(np.int64) for _, rare in found], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_tokens", "n_known", "plain", "walked", "rare"],
            )

        for part in slices(batches):
            ids.append(part.column(0))
            found += classes_of(part.column(1).to_pylist(), counts)
            size += sum(len(c) for c, _ in found[-part.num_rows :])
            if size >= BATCH_WORDS:
                yield flush()
                ids, found, size = [], [], 0
        if found:
            yield flush()

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, plain double, walked double, rare array<long>"
    )
    # Written once, so the row numbers stay the same in both branches below.
    scored = scored.checkpoint().withColumn("row", F.monotonically_increasing_id())
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(model.rare, "word")
        .groupBy("row")
        .agg(F.count("*").alias("met"), F.sum(F.log10(F.col("n") + 1)).alias("logs"))
    )
    counts = model.counts
    met, logs = F.coalesce("met", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    each = float(np.log10(max(1, counts.total + counts.distinct + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + met).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"),
        (F.col("plain") + logs - F.col("n_tokens") * each).alias("base_score"),
        (F.col("walked") + logs).alias("score"),
    )
