"""Log probabilities of texts under a hidden Markov language model.

A few latent states emit word classes, and each class emits its words in
proportion to their counts. The most frequent words are classes of their own, the
others share classes by their endings, so the parameters have a fixed size while
the word counts grow with the corpus. Baum-Welch trains the states from a seeded
random start: every task counts the expected transitions and emissions of its
texts, and the sums over all training texts give the next parameters, until the
likelihood settles. The scaled forward recursion then gives the exact probability
of each whole text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.store import stored
from fxloom.llm.words import WordHasher, text_batches, text_buffer

OWN, SHARED = 2048, 2048
#: Class of the end of a text.
END = OWN + SHARED
#: Tokens between two scalings of the recursions; double precision has room for many more.
RESCALE = 16


class ClassReader:
    """Words of texts with their classes; ``frequent`` are the sorted words with classes of their own."""

    def __init__(self, frequent: np.ndarray | None = None) -> None:
        self.hasher, self.frequent = WordHasher(), np.zeros(0, np.uint64) if frequent is None else frequent

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word fingerprints, their classes, and the first word of each text (total last)."""
        data, offsets = text_buffer(column)
        starts, ends, first = self.hasher.spans(data, offsets)
        words = self.hasher.hashes(data, starts, ends)
        last = data[ends - 1].astype(np.int64) | 32
        before = np.where(ends - starts > 1, data[np.maximum(ends - 2, 0)].astype(np.int64) | 32, 0)
        classes = OWN + (last * 163 + before * 7) % SHARED
        if len(self.frequent) and len(words):
            at = np.minimum(np.searchsorted(self.frequent, words), len(self.frequent) - 1)
            classes = np.where(self.frequent[at] == words, at, classes)
        return words, classes, first


def with_ends(classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the end class after each text."""
    return np.insert(classes, first[1:], END), first + np.arange(len(first))


@dataclass
class Model:
    """Probabilities of first states, of state changes, and of classes (rows) in states (columns)."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def forward(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log probability of each text, by the scaled forward recursion."""
        relative, top = self._relative()
        begin, text, at, ends = _plan(first)
        classes = classes[at]
        ahead, divided = self._advance(relative.take(classes, axis=0), begin)
        found = np.bincount(text, np.log(divided) + np.log(top)[classes], len(first) - 1)
        found[text[ends]] += np.log(ahead[ends].sum(axis=1))
        return found

    def _relative(self) -> tuple[np.ndarray, np.ndarray]:
        """Emissions divided by the highest of their class, so that long products shrink slowly, and that highest."""
        top = self.emits.max(axis=1)
        return self.emits / top[:, None], top

    def _advance(self, came: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward values of the emissions ``came`` (rows by ``_plan``), and what each row was divided by."""
        ahead, divided, edges = np.empty_like(came), np.ones(len(came)), begin.tolist()
        last = np.multiply(came[: edges[1]], self.start, out=ahead[: edges[1]])
        for step in range(1, len(edges) - 1):
            rows = slice(edges[step], edges[step + 1])
            now = ahead[rows]
            np.dot(last[: len(now)], self.moves, out=now)
            now *= came[rows]
            if step % RESCALE == 0:
                divided[rows] = now.sum(axis=1)
                now /= divided[rows, None]
            last = now
        return ahead, divided

    def expected(self, classes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, float]:
        """Expected first states, state changes and emissions of the texts, as one array of states' columns.

        Also returns the log probability of all the texts.
        """
        relative, top = self._relative()
        begin, _, at, ends = _plan(first)
        classes, edges = classes[at], begin.tolist()
        came = relative.take(classes, axis=0)
        ahead, divided = self._advance(came, begin)
        likelihood = np.log(divided).sum() + np.log(top)[classes].sum() + np.log(ahead[ends].sum(axis=1)).sum()

        # Backward values; ``came`` becomes their product with the emissions.
        behind, back = np.ones_like(ahead), np.ascontiguousarray(self.moves.T)
        for step in range(len(edges) - 2, 0, -1):
            rows = slice(edges[step], edges[step + 1])
            now = came[rows]
            now *= behind[rows]
            before = behind[edges[step - 1]: edges[step - 1] + len(now)]
            np.dot(now, back, out=before)
            if step % RESCALE == 0:
                before /= before.sum(axis=1)[:, None]
        behind *= ahead
        total = behind @ np.ones(len(self.start))
        behind /= total[:, None]
        emitted = np.stack([np.bincount(classes, s, END + 1) for s in behind.T], axis=1)
        firsts = behind[: len(first) - 1].sum(axis=0)
        del behind

        # A row continues the one that stands as many rows earlier as the step before has.
        live, changes = np.diff(begin), np.zeros_like(self.moves)
        earlier = np.arange(edges[1], len(came)) - np.repeat(live[:-1], live[1:])
        for i in range(0, len(earlier), 1 << 16):
            rows = slice(edges[1] + i, min(len(came), edges[1] + i + (1 << 16)))
            now = came[rows] / (total[rows] * divided[rows])[:, None]
            changes += ahead[earlier[i: i + (1 << 16)]].T @ now
        return np.vstack([firsts, changes * self.moves, emitted]), float(likelihood)

    def prior(self, classes: np.ndarray) -> float:
        """Log density of the smoothing in ``from_counts``; with it, the likelihood rises in every round."""
        return float(np.log(self.start).sum() + np.log(self.moves).sum() + 50.0 * (classes @ np.log(self.emits)).sum())

    @staticmethod
    def random(classes: np.ndarray, states: int) -> Model:
        """Parameters to start from: lasting states whose emissions vary around the overall class shares."""
        emits = classes[:, None] * np.random.default_rng(2).uniform(0.5, 1.5, (END + 1, states))
        return Model(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states),
                     emits / emits.sum(axis=0))

    @staticmethod
    def from_counts(counts: np.ndarray, classes: np.ndarray) -> Model:
        """Next parameters from summed expectations; ``classes`` are overall class shares that smooth them."""
        states = counts.shape[1]
        start, moves, emits = counts[0] + 1.0, counts[1: 1 + states] + 1.0, counts[1 + states:] + 50.0 * classes[:, None]
        return Model(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _plan(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Order in which texts (none empty) advance together: all first positions, all second ones, and so on.

    Longer texts come first in each step, so a step's rows continue the first rows of
    the step before. Returns where each step begins (total last), the text and the
    position of each row, and the last row of every text.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    live = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    begin = np.r_[0, np.cumsum(live)]
    step = np.repeat(np.arange(len(live)), live)
    text = order[np.arange(begin[-1]) - begin[step]]
    return begin, text, first[text] + step, begin[lengths[order] - 1] + np.arange(len(order))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (fingerprint), ``ending`` (its shared class) and ``count`` over all texts, summed per task first."""
    columns = ["word", "ending", "count"]

    def merged(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        words, endings, counts = (np.concatenate(p) for p in zip(*parts))
        unique, at, place = np.unique(words, return_index=True, return_inverse=True)
        return unique, endings[at], np.bincount(place, counts, len(unique)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, parts = ClassReader(), []
        for batch in text_batches(batches):
            words, endings, _ = reader.read(batch.column("text"))
            parts.append(merged([(words, endings, np.ones(len(words), np.int64))]))
            if sum(len(p[0]) for p in parts) > 3_000_000:
                parts = [merged(parts)]
                if len(parts[0][0]) > 1_500_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in parts.pop()], columns)
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(c.view(np.int64)) for c in merged(parts)], columns)

    return (texts.select("text").mapInArrow(count, "word long, ending long, count long")
            .groupBy("word", "ending").agg(F.sum("count").alias("count")))


def _coded(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The classes of each text with its end, as 16-bit numbers in ``classes``.

    Each partition is sorted by length: texts of one length advance together, so
    a batch of short texts doesn't wait for a long one.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClassReader(frequent)
        for batch in text_batches(batches):
            _, classes, first = reader.read(batch.column("text"))
            classes, first = with_ends(classes, first)
            buffers = [None, pa.py_buffer((2 * first).astype(np.int32)), pa.py_buffer(classes.astype(np.int16))]
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(batch), buffers)], ["classes"])

    return texts.select("text").mapInArrow(encode, "classes binary").sortWithinPartitions(F.length("classes"))


def _summed(coded: DataFrame, model: Model) -> tuple[np.ndarray, float]:
    """Expectations under ``model`` and the log probability, summed over all texts."""
    states = len(model.start)
    counts = np.zeros((1 + states + END + 1, states))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counts.size + 1)
        for batch in text_batches(batches, "classes", max_bytes=1 << 21):
            column = batch.column("classes").cast(pa.large_binary())
            first = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1] // 2
            classes = np.frombuffer(column.buffers()[2], np.int16, first[-1])[first[0]:]
            found, likelihood = model.expected(classes, first - first[0])
            total += np.r_[found.ravel(), likelihood]
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "value"])

    likelihood = 0.0
    for at, value in coded.mapInArrow(expect, "at long, value double").groupBy("at").agg(F.sum("value")).collect():
        if at < counts.size:
            counts.flat[at] = value
        else:
            likelihood = value
    return counts, likelihood


def _trained(coded: DataFrame, classes: np.ndarray, n_tokens: int, states: int, settled: float) -> Model:
    """Baum-Welch over all texts until a round gains less than ``settled`` per token."""
    model, reached = Model.random(classes, states), -math.inf
    while n_tokens:
        counts, likelihood = _summed(coded, model)
        now = (likelihood + model.prior(classes)) / n_tokens
        model = Model.from_counts(counts, classes)
        if now - reached < settled:
            break
        reached = now
    return model


def text_probabilities(docs: DataFrame, trains: Column, states: int = 8, settled: float = 1e-5,
                       common: int = 1 << 17, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model trained on the rows where ``trains`` is true.

    Returns one row per input row: ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (each
    token by its own add-one frequency) and ``score``, that of the hidden Markov
    model. Null and empty texts consist of their end. Without training rows every
    token is unknown. Counts and every Baum-Welch round cover all training texts;
    training ends when a round raises the log likelihood by less than ``settled`` per
    token. ``common`` is how many word counts go to every task; rarer words are
    looked up by a join.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
                        F.coalesce(trains, F.lit(False)).alias("trains"))
    training = texts.where("trains")
    counts = stored(word_counts(training), "word-counts")
    n_texts = training.count()
    top = np.array(counts.orderBy(F.desc("count"), "word").limit(common).select("word", "ending", "count").collect(),
                   np.int64).reshape(-1, 3)
    own = top[:OWN][np.argsort(top[:OWN, 0].view(np.uint64))]
    frequent = own[:, 0].copy().view(np.uint64)
    top = top[np.argsort(top[:, 0].view(np.uint64))]
    known, known_count = top[:, 0].copy().view(np.uint64), top[:, 2]

    # Tokens and words of each class. A word's share of its class leaves room for one unknown word.
    tokens, words = np.zeros(END + 1), np.zeros(END + 1)
    for ending, n, different in counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect():
        tokens[ending], words[ending] = n, different
    train_tokens, vocabulary = int(tokens.sum()) + n_texts, int(words.sum()) + (n_texts > 0)
    np.subtract.at(tokens, own[:, 1], own[:, 2])
    np.subtract.at(words, own[:, 1], 1)
    tokens[: len(own)], words[: len(own)], tokens[END] = own[:, 2], 1, n_texts
    room = np.log10(tokens + words + 1)
    shares = (tokens + 0.01) / (tokens + 0.01).sum()

    model = _trained(stored(_coded(training, frequent), "text-classes"), shares, train_tokens, states, settled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ClassReader(frequent)
        for batch in text_batches(batches, max_bytes=1 << 22):
            found, classes, first = reader.read(batch.column("text"))
            likelihood = model.forward(*with_ends(classes, first))
            at = np.minimum(np.searchsorted(known, found), max(0, len(known) - 1))
            common_word = known[at] == found if len(known) else np.zeros(len(found), bool)
            seen = np.where(common_word, known_count[at], 0) if len(known) else np.zeros(len(found))

            def per_text(values: np.ndarray) -> np.ndarray:
                total = np.r_[0.0, np.cumsum(values)]
                return total[first[1:]] - total[first[:-1]]

            rare = np.r_[0, np.cumsum(~common_word)][first].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first) + 1), pa.array(per_text(common_word).astype(np.int64)),
                 pa.array(per_text(np.log10(seen + 1))), pa.array(likelihood / np.log(10) - per_text(room[classes])),
                 pa.ListArray.from_arrays(pa.array(rare), pa.array(found[~common_word].view(np.int64)))],
                ["doc_id", "n_tokens", "n_common", "counted", "likelihood", "rare"])

    kind = dict(texts.dtypes)["doc_id"]
    rows = stored(texts.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_common long, counted double, likelihood double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "text-scores")
    looked_up = (rows.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
                 .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("count") + 1)).alias("rarely")))
    counted = F.col("counted") + F.coalesce("rarely", F.lit(0.0))
    unit = math.log10(train_tokens + vocabulary + 1)
    return rows.drop("rare").join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (counted + math.log10(n_texts + 1) - F.col("n_tokens") * unit).alias("base_score"),
        (counted + F.col("likelihood")).alias("score"))
