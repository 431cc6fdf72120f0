"""Pack tokenized documents into as few fixed-length sequences as possible.

Best fit in rounds: the longest documents start sequences, then all waiting
documents look for the smallest gap that holds them, longest first. Where several
want the same gaps, rank decides; gaps shrink, and the next round begins.
Documents of one length are interchangeable, and so are sequences with one gap,
so a round moves counts between at most ``capacity`` lengths and gap sizes,
however many documents there are. Every document then finds its place in
parallel from its rank among the documents of its length.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.llm.store import stored
from fxloom.llm.words import text_batches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary whose ids follow its merges.

    ``definition`` is the vocabulary's JSON text for the ``tokenizers`` library.
    ``tiktoken`` gives the same ids several times faster; it refuses very long
    runs of white space, which go to ``tokenizers``.
    """

    def __init__(self, definition: str) -> None:
        import tiktoken

        self.definition, self.slow = definition, None
        content = json.loads(definition)
        # Visible Latin-1 characters stand for their own byte, the characters from 256 on for the other bytes.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(shown))}
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items()
                 if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            if self.slow is None:
                from tokenizers import Tokenizer

                self.slow = Tokenizer.from_str(self.definition)
            return self.slow.encode(text, add_special_tokens=False).ids


def tokenized_pieces(docs: DataFrame, definition: str, capacity: int, end_id: int = 0, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """Token ids of each text plus ``end_id``, cut where a document exceeds ``capacity``.

    Only the first piece of a cut document is shorter. ``part`` and ``rank``
    number the pieces of each length within the task that made them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    columns = ("doc_id", "piece", "start", "length", "ids_crc32", "part", "rank")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen, part = ByteTokenizer(shared.value), Counter(), TaskContext.get().partitionId()
        for batch in text_batches(batches):
            rows, at = [], []
            for i, value in enumerate(batch.column("text").to_pylist()):
                ids = np.array([*tokenizer.encode(value or ""), end_id], "<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((piece, start, end - start, zlib.crc32(ids[start:end]), part, seen[end - start]))
                    seen[end - start] += 1
                    at.append(i)
            if rows:
                values = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(at)), pa.array(values[0].astype(np.int32)),
                     *map(pa.array, values[1:])], list(columns))

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(source.dtypes)["doc_id"]
    return source.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                                  "part long, rank long")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Place ``counts[length]`` documents of each length into sequences of ``capacity``.

    Returns runs ``(length, rank, sequence, offset)``: from ``rank`` on, documents of
    this length go to ``sequence`` and the ones after it, one each, at ``offset``.
    """
    waiting = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    ranks: Counter = Counter()
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of (first sequence, how many)
    runs, opened = [], 0
    while waiting:
        shrunk: list[tuple[int, int, int]] = []
        sizes = sorted(gaps)
        for length in list(waiting):
            while waiting[length] and (at := bisect_left(sizes, length)) < len(sizes):
                gap = sizes[at]
                first, free = gaps[gap].pop()
                used = min(free, waiting[length])
                runs.append((length, ranks[length], first, capacity - gap))
                ranks[length] += used
                waiting[length] -= used
                shrunk.append((gap - length, first, used))
                if free > used:
                    gaps[gap].append((first + used, free - used))
                if not gaps[gap]:
                    del gaps[gap]
                    sizes.pop(at)
            if not waiting[length]:
                del waiting[length]
        for gap, first, n in shrunk:
            if gap:
                gaps[gap].append((first, n))
        if waiting and not shrunk:
            # No gap holds a waiting document. Those over half the capacity need a sequence each; for the others,
            # start half of what they fill at the least, so that what is left finds gaps of many sizes.
            alone = sum(n for length, n in waiting.items() if 2 * length > capacity)
            new = alone or -(-sum(length * n for length, n in waiting.items()) // (2 * capacity))
            gaps[capacity].append((opened, new))
            opened += new
    return runs


def packed(docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, doc_id: str = "doc_id",
           text: str = "text") -> DataFrame:
    """Pack all documents into sequences of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the
    document before it), ``length``, ``ids_crc32`` (of its ids as little-endian
    32-bit numbers), ``sequence_id`` and ``offset`` in the sequence. Documents that
    fit are never cut. A null or empty text is one token, ``end_id``. An empty
    table gives no rows; other input columns are not read.
    """
    pieces = stored(tokenized_pieces(docs, definition, capacity, end_id, doc_id, text), "pieces")
    by_part = pieces.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = np.array(sorted(best_fit(counts, capacity)), np.int64).reshape(-1, 4)
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = pieces.join(by_part.select("length", "part", before.alias("before")), ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("rank")).alias("rank"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (runs[:, 0] << 44) + runs[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, sequence, offset = runs[np.searchsorted(keys, (length << 44) + rank, "right") - 1].T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + rank - first), pa.array(offset)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    kind = dict(ranked.dtypes)["doc_id"]
    return ranked.mapInArrow(locate, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, "
                                     "sequence_id long, offset long")
