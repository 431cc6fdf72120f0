"""Draw documents that resemble a target collection, by importance resampling.

Words and pairs of neighbouring words are hashed into buckets. A bucket that is
more frequent in the target than in the documents has a positive gain, and a
document's weight is the mean gain of its features, looked up in one array.
Adding seeded Gumbel noise to the weights turns "the k highest scores" into a
random draw without replacement in which heavier documents are likelier.

The k highest are found without sorting everything: a few random keys are pivots,
one pass counts the keys before and at each pivot exactly, and the search goes on
between the two pivots that enclose the k-th key. Only the winners are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.numbering import numbered
from fxloom.llm.store import stored
from fxloom.llm.words import WordHasher, text_batches, text_buffer

#: Bytes up to which words are hashed side by side; what is longer continues one by one.
SIDE_BY_SIDE = 32
#: Pivots of one selection pass.
PIVOTS = 32


class FeatureReader:
    """Hash buckets of the words and word pairs of texts; built once per task.

    A word is a run of digits, letters and any characters beyond ASCII; A-Z count
    as a-z. A bucket is the CRC-32 of the feature's UTF-8 bytes modulo ``buckets``.
    """

    def __init__(self, buckets: int) -> None:
        self.buckets = buckets
        table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
        self.table = table
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.words = WordHasher()
        self.words.space = np.ones(256, bool)
        self.words.space[48:58] = self.words.space[97:123] = self.words.space[128:] = False

    def _next(self, state: np.ndarray, byte: np.ndarray | int) -> np.ndarray:
        return self.table[(state ^ byte) & 255] ^ (state >> 8)

    def _crc(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, state: np.ndarray) -> np.ndarray:
        """Inverted CRC-32 after each word, continuing from the ``state`` before it."""
        # Longest words first, so that those with a k-th byte are always the first ones.
        order = np.argsort((SIDE_BY_SIDE + 1 - np.minimum(lengths, SIDE_BY_SIDE + 1)).astype(np.uint8), kind="stable")
        at, size, state = starts[order], lengths[order], state[order]
        with_byte = len(size) - np.cumsum(np.bincount(np.minimum(size, SIDE_BY_SIDE + 1), minlength=SIDE_BY_SIDE + 2))
        for k in range(SIDE_BY_SIDE):
            n = with_byte[k]
            state[:n] = self._next(state[:n], data[at[:n] + k])
        for i in range(with_byte[SIDE_BY_SIDE]):
            state[i] = ~np.uint32(zlib.crc32(data[at[i] + SIDE_BY_SIDE: at[i] + size[i]], int(~state[i])))
        out = np.empty_like(state)
        out[order] = state
        return out

    def features(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket of every feature, the row it belongs to, and the number of words of each row."""
        raw, offsets = text_buffer(column)
        data = self.lower[raw]
        starts, ends, first = self.words.spans(data, offsets)
        n_words = np.diff(first)
        rows = np.repeat(np.arange(len(column)), n_words)
        single = self._crc(data, starts, ends - starts, np.full(len(starts), 0xFFFFFFFF, np.uint32))
        second = np.flatnonzero(rows[1:] == rows[:-1]) + 1
        pairs = self._crc(data, starts[second], (ends - starts)[second], self._next(single[second - 1], 32))
        return ~np.r_[single, pairs] % np.uint32(self.buckets), np.r_[rows, rows[second]], n_words


def bucket_counts(texts: DataFrame, buckets: int, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, total = FeatureReader(buckets), np.zeros(buckets, np.int64)
        for batch in text_batches(batches):
            total += np.bincount(reader.features(batch.column("text"))[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    # One row per bucket comes back, however many texts there are.
    for bucket, n in (texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        counts[bucket] = n
    return counts


def bucket_gains(found: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in ``wanted`` to that in ``found``, one added to every count."""
    found, wanted = found.astype(np.float64), wanted.astype(np.float64)
    ratio = (wanted + 1) * (found.sum() + len(found)) / ((found + 1) * (wanted.sum() + len(found)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (floored mean gain, 0 without features) of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        reader = FeatureReader(len(gain))
        for batch in text_batches(batches):
            buckets, rows, words = reader.features(batch.column("text"))
            n = np.bincount(rows, minlength=len(words))
            # Sums of whole numbers this small are exact in doubles.
            total = np.bincount(rows, gain[buckets], minlength=len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(source.dtypes)["doc_id"]
    return source.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """1000 times a Gumbel-distributed number, rounded down, that depends on the id and seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(even)))


def _row(values: tuple, keys: DataFrame) -> Column:
    """A row of ``keys`` as a constant."""
    return F.struct(*(F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(values, keys.dtypes)))


def kth_key(keys: DataFrame, k: int, seed: int = 7) -> tuple:
    """The ``k``-th smallest row of ``keys`` (from 1), compared column by column; no column may be null.

    ``keys`` should be a stored table: every pass reads what is left of it, takes up
    to ``PIVOTS`` random rows and counts exactly how many rows lie before and at
    each. It ends when a pivot holds the ``k``-th place. Each pass drops its pivots
    and all that lies beyond them, so it always ends.
    """
    here, left = F.struct(*keys.columns), keys
    while True:
        pivots = sorted({tuple(p) for p in left.orderBy(F.rand(seed)).limit(PIVOTS).collect()})
        counts = left.agg(*(F.count_if(test) for p in pivots for test in (here < _row(p, keys), here <= _row(p, keys)))).first()
        passed, rest = 0, left
        for pivot, before, upto in zip(pivots, counts[::2], counts[1::2]):
            if before >= k:
                rest = rest.where(here < _row(pivot, keys))
                break
            if upto >= k:
                return pivot
            passed, rest = upto, left.where(here > _row(pivot, keys))
        left, k, seed = rest, k - passed, seed + 1


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, buckets: int = 10_000,
              seed: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, favouring those like ``target``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_features`` (words
    and pairs of neighbours), ``weight``, ``score`` and ``rank``, which counts the
    drawn documents from 1 by falling score (equal scores: smaller id first, a null
    id last) and is null for the others. Null and empty texts have no features and
    weight 0. Of fully equal rows at the border as many are drawn as fit. An empty
    table gives no rows, an empty ``target`` equal chances by rarity; other columns are not read.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, text), bucket_counts(target, buckets, text))
    scored = weighted(docs, gains, doc_id, text).withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed))
    # Keys in rising order: the highest score comes first.
    rows = stored(scored.select("*", (-F.col("score")).alias("behind"), F.col("doc_id").isNull().alias("nameless")),
                  "resampling-scores")
    eligible = F.col("n_words") >= least_words
    drawn = percent * rows.where(eligible).count() // 100
    out = ["doc_id", "n_words", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not drawn:
        return rows.select(*out, unranked)
    kind = dict(rows.dtypes)["doc_id"]
    blank = F.lit("" if kind == "string" else 0).cast(kind)
    keyed = rows.withColumn("key", F.struct("behind", "nameless", F.coalesce("doc_id", blank).alias("id")))
    keys = keyed.where(eligible).select("key.*")
    wins = eligible & (F.col("key") <= _row(kth_key(keys, drawn, seed), keys))
    winners = numbered(keyed.where(wins), ["key", "n_features", "weight"], "rank")
    ranked = winners.select(*out, F.when(F.col("rank") < drawn, F.col("rank") + 1).alias("rank"))
    return ranked.unionByName(keyed.where(~wins).select(*out, unranked))
