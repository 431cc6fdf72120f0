"""Toxicity of texts from a string-kernel support vector machine.

The kernel counts the subsequences of four characters that two words share, the
start of a word being a character too. Characters in between are allowed and
lower the weight, so an insult with inserted or left-out characters still
resembles the insult. The machine sees a word by its kernel values with a fixed
set of landmark words (Nyström features), which makes it linear; folded back, its
decision is one weight per subsequence, and whole texts are scored by table
look-ups on their bytes. The most toxic word marks a sentence, and the most toxic
sentence the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.learning import labelled_sample, logistic, sigmoid, with_scores

SENTENCE = r"(?<=[.!?\n])"
DECAY, SPAN, BITS = 0.6, 6, 5
#: Lengths of word beginnings that are compared between toxic and clean texts.
STEMS = (4, 5, 6)
#: Places of a subsequence's characters after its first.
SHAPES = [(a, b, c) for c in range(3, SPAN + 1) for b in range(2, c) for a in range(1, b)]


def symbols() -> np.ndarray:
    """Code of each byte: 0 for white space, 1-26 letters of either case, 27-31 everything else by group."""
    codes = np.full(256, 27, np.int32)
    codes[[9, 10, 11, 12, 13, 32]] = 0
    codes[65:91] = codes[97:123] = np.arange(1, 27)
    codes[128:] = 28 + np.arange(128) % 4
    return codes


def norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's vector of weighted subsequences, by its number of bytes."""
    return np.sqrt(0.5 + sum(DECAY ** (2 * (c - 3)) * np.maximum(0, lengths + 1 - c) for _, _, c in SHAPES))


def subsequence_sums(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each byte, the summed ``table`` weights of the subsequences that start there and stay in one word."""
    n = len(data)
    code = np.r_[symbols()[data], np.zeros(SPAN, np.int32)]
    shifted = [code[k: n + k] for k in range(SPAN + 1)]
    run = (shifted[1] > 0) & (shifted[2] > 0)
    total = np.zeros(n, np.float32)
    for c in range(3, SPAN + 1):
        run &= shifted[c] > 0
        live = np.flatnonzero(run)
        found = np.zeros(len(live), np.float32)
        local = [s[live] for s in shifted[: c + 1]]
        for b in range(2, c):
            for a in range(1, b):
                found += table[((local[0] << BITS | local[a]) << BITS | local[b]) << BITS | local[c]]
        total[live] += found * np.float32(DECAY ** (c - 3))
    return total


def vector(word: bytes, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Subsequence codes and weights of one word, scaled to about unit length."""
    s = np.r_[0, codes[np.frombuffer(word, np.uint8)]]
    n = len(s)
    index = [((s[: n - c] << BITS | s[a: n - c + a]) << BITS | s[b: n - c + b]) << BITS | s[c:]
             for a, b, c in SHAPES if c < n]
    value = [np.full(n - c, DECAY ** (c - 3), np.float32) for _, _, c in SHAPES if c < n]
    if not index:
        return np.zeros(0, np.int64), np.zeros(0, np.float32)
    return np.concatenate(index), np.concatenate(value) / np.float32(norms(np.array(len(word))))


def kernel(words: list, landmarks: list) -> np.ndarray:
    """Kernel values of word vectors (rows) with landmark vectors (columns)."""
    used, place = np.unique(np.concatenate([i for i, _ in landmarks]), return_inverse=True)
    dense = np.zeros((len(used) + 1, len(landmarks)), np.float32)
    owner = np.repeat(np.arange(len(landmarks)), [len(i) for i, _ in landmarks])
    np.add.at(dense, (place, owner), np.concatenate([v for _, v in landmarks]))
    row_of = np.full(1 << 4 * BITS, len(used), np.int32)
    row_of[used] = np.arange(len(used))
    return np.stack([value @ dense[row_of[index]] for index, value in words])


def fitted_weights(words: list[bytes], toxic: np.ndarray, weight: np.ndarray, landmarks: int = 256,
                   seed: int = 5) -> tuple[np.ndarray, float]:
    """Squared-hinge support vector machine on Nyström features, as subsequence weights and a bias."""
    rng, codes = np.random.default_rng(seed), symbols()
    data = [vector(w, codes) for w in words]

    def pick(of: np.ndarray) -> np.ndarray:
        p = weight * of
        return rng.choice(len(words), min(landmarks // 2, int((p > 0).sum())), replace=False, p=p / p.sum())

    chosen = [data[i] for i in np.r_[pick(toxic), pick(~toxic)]]
    values, axes = np.linalg.eigh(kernel(chosen, chosen).astype(float))
    root = axes[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
    x = np.c_[kernel(data, chosen) @ root, np.ones(len(words))]
    y = np.where(toxic, 1.0, -1.0)
    c = weight / np.where(toxic, weight[toxic].sum(), weight[~toxic].sum())
    w = np.zeros(x.shape[1])
    for _ in range(30):
        slack = np.maximum(0, 1 - y * (x @ w))
        on = slack > 0
        step = np.linalg.solve(1e-5 * np.eye(len(w)) + (x[on] * c[on, None]).T @ x[on],
                               1e-5 * w - x.T @ (c * y * slack))
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    table = np.zeros(1 << 4 * BITS, np.float32)
    for (index, value), a in zip(chosen, root @ w[:-1]):
        np.add.at(table, index, np.float32(a) * value)
    return table, float(w[-1])


@dataclass
class ToxicityModel:
    """One weight per subsequence, the machine's bias and the calibration of a text's highest value."""

    table: np.ndarray
    bias: float
    calibration: np.ndarray

    def word_values(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Decision values of words; each needs a white-space byte before it."""
        if not len(starts):
            return np.zeros(0)
        sums = np.add.reduceat(subsequence_sums(data, self.table), starts - 1)
        return sums / norms(lengths) + self.bias

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """Highest decision value of any word in each text; -1 without words."""
        encoded = [(t or "").encode() for t in texts]
        data = np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)
        offsets = np.r_[1, 1 + np.cumsum([len(t) + 1 for t in encoded])]
        space = symbols()[data] == 0
        starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
        ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
        values = self.word_values(data, starts, ends - starts)
        first = np.searchsorted(starts, offsets)
        out = np.full(len(texts), -1.0)
        some = first[1:] > first[:-1]
        if some.any():
            out[some] = np.maximum.reduceat(values, first[:-1][some])
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(self.calibration[0] + self.calibration[1] * self.worst(texts))


def labelled_words(sample: DataFrame) -> DataFrame:
    """Words of labelled texts with the number of places they stand in, ``toxic`` and ``clean``.

    A place is a different word before, within a sentence, so a text that was
    copied many times counts about once.
    """
    sentences = sample.select("label", F.explode(F.split(F.lower("text"), SENTENCE)).alias("sentence"))
    words = sentences.select("label", F.filter(F.split("sentence", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("w"))
    pairs = words.select("label", F.explode(F.arrays_zip(
        F.col("w").alias("word"), F.concat(F.array(F.lit("")), F.col("w")).alias("before"))).alias("p"))
    return (pairs.select("label", "p.word", "p.before").where("word is not null").distinct()
            .groupBy("word").agg(F.count_if(F.col("label") == 1).alias("toxic"),
                                 F.count_if(F.col("label") == 0).alias("clean")))


def telling(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Which rows stand in toxic texts far more often than chance would put any of them there."""
    share = toxic.sum() / max(1.0, toxic.sum() + clean.sum())
    part = toxic / np.maximum(1, toxic + clean)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = (np.where(toxic > 0, toxic * np.log(part / share), 0)
                    + np.where(clean > 0, clean * np.log((1 - part) / (1 - share)), 0))
    # At most half a row among all of them gets this far by chance; the odds keep common words out.
    return (surprise > np.log(2 * max(1, len(toxic)))) & (part * (1 - share) > 10 * share * (1 - part))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, label: str = "toxic", most_toxic: int = 1500,
                 most_clean: int = 6000, rounds: int = 2, most_ordinary: int = 6000, most_hard: int = 2000,
                 longest: int = 199) -> ToxicityModel:
    """Learn from at most ``most_toxic`` and ``most_clean`` documents among the ``usable`` labels.

    Words that stand in toxic sentences far more often than chance would put any
    word there are the positive examples. Words of clean sentences are the
    negative ones: at most ``most_ordinary`` at random, and each round adds the
    ``most_hard`` that the last one rated most toxic. Words of more than ``longest``
    characters teach nothing, but are scored like all others.
    """
    sample = labelled_sample(docs, labels, label, usable, {1: most_toxic, 0: most_clean})
    words = labelled_words(sample).where(F.length("word") <= longest).toPandas().sort_values("word")
    toxic, clean = words["toxic"].to_numpy(float), words["clean"].to_numpy(float)
    insult = telling(toxic, clean)
    # Endings vary: what words with one beginning have in common can tell more than each of them.
    for length in STEMS:
        stems = words["word"].str[:length].where(words["word"].str.len() >= length, words["word"])
        together = words[["toxic", "clean"]].groupby(stems).sum()
        insult |= stems.isin(together.index[telling(*together.to_numpy(float).T)]).to_numpy() & (clean == 0)
    spelled = [w.encode() for w in words["word"]]
    model = ToxicityModel(np.zeros(1 << 4 * BITS, np.float32), 0.0, np.array([-2.0, 0.0]))
    ordinary = np.flatnonzero((clean > 0) & ~insult)
    if not insult.any() or not len(ordinary):
        return model
    data = np.frombuffer(b" " + b" ".join(spelled) + b" ", np.uint8)
    lengths = np.array([len(w) for w in spelled])
    starts = np.r_[1, 1 + np.cumsum(lengths + 1)[:-1]]
    used = np.r_[np.flatnonzero(insult), np.random.default_rng(3).permutation(ordinary)[:most_ordinary]]
    for _ in range(rounds + 1):
        weight = np.where(insult[used], toxic[used], 1.0)
        model.table, model.bias = fitted_weights([spelled[i] for i in used], insult[used], weight)
        values = model.word_values(data, starts, lengths)[ordinary]
        hard = ordinary[np.argsort(-values)[:most_hard]]
        used = np.union1d(used, hard)

    def worst(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(model.worst(batch.column("text").to_pylist())),
                                              batch.column("label")], ["worst", "label"])

    seen = np.array(sample.mapInArrow(worst, "worst double, label int").collect(), float)
    model.calibration = logistic(seen[:, :1], seen[:, 1], np.ones(len(seen)), ridge=1e-5)
    return model


def scored_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """All rows and columns of ``docs`` with a toxicity from 0 to 1 in ``name``, which replaces a column of that name.

    Null and empty texts score lowest. An empty table gives no rows.
    """
    return with_scores(docs, lambda: lambda texts: model.scores(texts.to_pylist()), text, name)
