"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. How it looks, how its neighbours look and what its
neighbours are decide together; the forward and backward passes give each line's
probability of being good, and their mean weighted by line length becomes the
document's score.

Labels mark whole documents. Training therefore starts with every line under its
document's label and then moves lines of rejected documents that look like lines
of accepted ones to the good side, before the chain is fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fxloom.llm.learning import labelled_sample, logistic, sigmoid, with_scores
from fxloom.llm.words import WordHasher, text_batches, text_buffer

#: Bytes of text scored at a time. A line can be one byte long and needs about 400 bytes of memory.
BATCH = 1 << 20


class LineReader:
    """Numeric features of all lines of a column of texts."""

    KINDS = ("upper", "lower", "digit", "stop", "symbol", "other")

    def __init__(self) -> None:
        self.hasher = WordHasher()
        groups = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "stop": b".,;:?\"'()-",
                  "symbol": [b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,;:?\"'()-"],
                  "other": range(128, 256)}
        self.masks = np.zeros((len(self.KINDS), 256), np.uint8)
        for i, kind in enumerate(self.KINDS):
            self.masks[i, list(groups[kind])] = 1

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each line's own features, its bytes (at least 1) and the first line of each text (total last).

        A text has one line more than line breaks; an empty text has one empty line.
        """
        data, offsets = text_buffer(column)
        breaks = np.flatnonzero(data == 10) + 1
        # Line starts: text starts and what follows a line break; of one text all before the next text's.
        starts = np.concatenate([offsets[:-1], breaks])
        owner = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks - 1, "right") - 1])
        order = np.lexsort((starts, owner))
        starts, owner = starts[order], owner[order]
        first = np.searchsorted(owner, np.arange(len(offsets)))
        ends = np.r_[starts[1:], len(data)]
        size = ends - starts

        counts = np.empty((len(self.KINDS), len(starts)))
        filled = np.flatnonzero(size > 0)
        for i, mask in enumerate(self.masks):
            counts[i] = 0
            if len(filled):
                counts[i, filled] = np.add.reduceat(mask[data], starts[filled], dtype=np.int64)
        begins, stops, _ = self.hasher.spans(data, offsets)
        words = self.hasher.hashes(data, begins, stops)
        line_of = np.searchsorted(starts, begins, "right") - 1
        n_words = np.bincount(line_of, minlength=len(starts))
        same = (words[1:] == words[:-1]) & (line_of[1:] == line_of[:-1])
        repeats = np.bincount(line_of[1:][same], minlength=len(starts))

        upper, lower, digit, stop, symbol, other = counts
        visible = np.maximum(1, counts.sum(axis=0))
        return np.stack([
            np.log1p(n_words), visible / np.maximum(1, n_words) / 10, upper / np.maximum(1, upper + lower),
            digit / visible, stop / visible, np.sqrt(symbol / visible), symbol / np.maximum(1, n_words),
            repeats / np.maximum(1, n_words), np.sqrt(repeats / np.maximum(1, n_words)), n_words == 0,
        ], axis=1).clip(-5, 20), np.maximum(1, size), first


def with_neighbours(own: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Features of each line, of the line before and of the line after it in the same text (else 0)."""
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.hstack([own, before, after])


def running_products(m: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Row sums of the product of each line's matrix with those of all lines before it in its chain.

    ``m`` (2 x 2 x lines, overwritten) has the matrices and ``place`` each line's
    position in its chain. Every pass doubles the lines a product covers, so a chain
    of a million lines takes 20 passes. Products are scaled to a sum of 1.
    """
    step, at = 1, np.flatnonzero(place >= 1)
    while len(at):
        late, early = m[:, :, at], m[:, :, at - step]
        joined = late[:, :1] * early[:1] + late[:, 1:] * early[1:]
        m[:, :, at] = joined / joined.sum(axis=(0, 1))
        step *= 2
        at = at[place[at] >= step]
    return m.sum(axis=1)


def chain_marginals(bias: np.ndarray, pull: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the summed pair probabilities (2 x 2) of neighbours.

    ``bias`` is each line's log odds by its features, ``pull`` the 2 x 2 scores of
    neighbouring labels (bad, good); ``first`` delimits the chains.
    """
    lengths = np.diff(first)
    place = np.arange(len(bias)) - np.repeat(first[:-1], lengths)
    left = np.repeat(lengths, lengths) - 1 - place
    own = np.exp(np.stack([np.minimum(0, -bias), np.minimum(0, bias)]))
    moves = np.exp(pull)
    # The first line of a chain forgets what came before it, the last one what comes after.
    onward = np.where(place > 0, own[:, None] * moves.T[:, :, None], own[:, None])
    ahead = running_products(onward, place)
    backward = np.where(left > 0, moves[:, :, None] * np.roll(own, -1, axis=1), 1.0)
    behind = running_products(backward[:, :, ::-1], left[::-1])[:, ::-1]
    both = ahead * behind
    inner = np.flatnonzero(place)
    pairs = ahead[:, None, inner - 1] * moves[:, :, None] * (own * behind)[:, inner]
    return both[1] / both.sum(axis=0), (pairs / pairs.sum(axis=(0, 1))).sum(axis=2)


@dataclass
class LineModel:
    """Weights of the line features, scores of neighbouring labels and the score's calibration."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    pull: np.ndarray
    calibration: np.ndarray

    def evidence(self, own: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of being good by the features of each line and its neighbours."""
        weights = self.weights[1:] / self.scale
        mine, before, after = (own @ w for w in np.split(weights, 3))
        before[first[1:] - 1], after[first[:-1]] = 0, 0
        mine += self.weights[0] - self.centre @ weights
        mine[1:] += before[:-1]
        mine[:-1] += after[1:]
        return np.clip(mine, -30, 30)

    def share_good(self, own: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Mean probability of being good over each text's lines, weighted by their length."""
        good, _ = chain_marginals(self.evidence(own, first), self.pull, first)
        return np.add.reduceat(good * sizes, first[:-1]) / np.add.reduceat(sizes, first[:-1])

    def scores(self, own: np.ndarray, sizes: np.ndarray, first: np.ndarray) -> np.ndarray:
        return sigmoid(self.calibration[0] + self.calibration[1] * self.share_good(own, sizes, first))


def fitted(own: np.ndarray, sizes: np.ndarray, first: np.ndarray, label: np.ndarray,
           rounds: int = 4, steps: int = 60) -> LineModel:
    """Fit the chain to texts with known labels (1 good, 0 bad)."""
    n_lines = np.diff(first)
    of_text = np.repeat(label, n_lines).astype(float)
    features = with_neighbours(own, first)
    width = features.shape[1]
    model = LineModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)), np.zeros(2))
    if len(set(label.tolist())) < 2:
        # Nothing to tell apart: every text scores as the labels seen, or a half without any.
        model.calibration[0] = 4.0 * (2 * label.mean() - 1) if len(label) else 0.0
        return model
    model.centre, model.scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = (features - model.centre) / model.scale
    # Both labels weigh the same, and so do all texts of one label.
    even = np.repeat(1 / n_lines, n_lines) / np.where(of_text == 1, max(1, label.sum()), max(1, (1 - label).sum()))
    line, weight = of_text.copy(), even * sizes ** 0.5
    for _ in range(rounds):
        model.weights = logistic(x, line, weight)
        line = np.where(of_text == 1, 1.0, (model.evidence(own, first) > 0).astype(float))
    inner = np.setdiff1d(np.arange(len(line)), first[:-1], assume_unique=True)
    seen = np.zeros((2, 2))
    np.add.at(seen, (line[inner - 1].astype(int), line[inner].astype(int)), 1)
    for _ in range(steps):
        good, pairs = chain_marginals(model.evidence(own, first), model.pull, first)
        model.pull += 1.5 * (seen - pairs) / max(1, len(inner)) - 1e-3 * model.pull
        slope = np.c_[np.ones(len(x)), x].T @ (line - good) / len(x)
        model.weights += 0.5 * slope - 1e-4 * model.weights
    share = model.share_good(own, sizes, first)
    model.calibration = logistic(share[:, None], label.astype(float), np.ones(len(label)), ridge=1e-5)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "quality",
                most: int = 3000) -> LineModel:
    """Learn from at most ``most`` accepted and ``most`` rejected documents among the ``usable`` labels."""
    sample = labelled_sample(docs, labels, label, usable, {0: most, 1: most})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LineReader()
        for batch in text_batches(batches, max_bytes=BATCH):
            own, sizes, first = reader.read(batch.column("text"))
            cut = list(zip(first[:-1], first[1:]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([own[a:b].astype("<f4").tobytes() for a, b in cut]),
                 pa.array([sizes[a:b].astype("<i8").tobytes() for a, b in cut]), batch.column("label")],
                ["features", "sizes", "label"])

    rows = sorted(map(tuple, sample.mapInArrow(read, "features binary, sizes binary, label int").collect()))
    sizes = [np.frombuffer(r[1], "<i8") for r in rows]
    first = np.r_[0, np.cumsum([len(s) for s in sizes], dtype=np.int64)]
    width = LineReader().read(pa.array([""]))[0].shape[1]
    own = np.frombuffer(b"".join(r[0] for r in rows), "<f4").astype(float).reshape(-1, width)
    return fitted(own, np.concatenate([np.zeros(0, np.int64), *sizes]), first, np.array([r[2] for r in rows]))


def scored_quality(docs: DataFrame, model: LineModel, text: str = "text", name: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with a quality from 0 to 1 in ``name``, which replaces a column of that name.

    A null or empty text is one empty line. An empty table gives no rows.
    """
    def scorer():
        reader = LineReader()
        return lambda texts: model.scores(*reader.read(texts))

    return with_scores(docs, scorer, text, name, max_bytes=BATCH)
