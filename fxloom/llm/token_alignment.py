"""Align the tokens that two tokenizers make of the same texts.

Both token sequences spell the same bytes. Where a token of each ends at the same
byte, a cut divides the text into groups, and every token of one side is linked
with every token of the other in its group.

The cuts come from merging the two lists of token ends. All documents of a batch
are merged side by side: one state vector holds a pointer into either list for
each document, every step moves the pointers whose token ends first, and finished
documents leave the vector. Long documents are divided into stretches of bytes that
merge on their own, so a batch takes few steps whatever its texts are like.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxloom.llm.packing import ByteTokenizer
from fxloom.llm.store import stored
from fxloom.llm.words import text_batches

#: Bytes of text that are merged in one stretch.
STRETCH = 1024
#: A pair of token ids as one number: the first id above this bit, the second below.
PAIR_BITS = 32
#: Pairs that are looked up in memory: those that make up at least one in so many links between different ids.
FREQUENT = 1 << 17


@dataclass
class Tokens:
    """Token ids of a batch, document after document, with the byte where each token ends in the batch."""

    ids: np.ndarray
    ends: np.ndarray


class PairReader:
    """Both tokenizers; built once per task.

    ``definition`` is the JSON text of a byte-level BPE vocabulary, ``model`` the
    bytes of a sentencepiece model that puts a space before each text.
    """

    def __init__(self, definition: str, model: bytes) -> None:
        import sentencepiece

        self.first = ByteTokenizer(definition)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.second.get_piece_size())
        self.spelled = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, self.second.id_to_piece(i)) for i in pieces)]
        self.second_size = np.array([len(b) for b in self.spelled], np.int64)
        fast = self.first.fast
        self.first_size = np.zeros(fast.n_vocab, np.int64)
        for token in fast.token_byte_values():
            self.first_size[fast.encode_single_token(token)] = len(token)
        shown = np.array([str(i) for i in range(max(fast.n_vocab, len(self.spelled)))], "S")
        #: Decimal digits of every id, followed by zero bytes.
        self.digits = shown.view(np.uint8).reshape(len(shown), -1)

    def _first_ids(self, text: str) -> np.ndarray:
        try:
            return self.first.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:
            from tokenizers import Tokenizer

            slow = Tokenizer.from_str(self.first.definition)
            slow.encode_special_tokens = True
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.int64)

    def read(self, texts: list[str | None]) -> tuple[Tokens, Tokens, np.ndarray]:
        """Tokens of all texts by either tokenizer, and the byte where each text ends.

        A text that the second one does not spell exactly (it may change characters) has no tokens.
        """
        sides: tuple[list, list] = ([], [])
        ends = np.zeros(len(texts), np.int64)
        for i, (text, ids) in enumerate(zip(texts, self.second.encode([t or "" for t in texts], num_threads=1))):
            whole = f" {text}".encode() if text else b""
            if whole and b"".join(map(self.spelled.__getitem__, ids)) == whole:
                sides[0].append(self._first_ids(f" {text}"))
                sides[1].append(np.array(ids, np.int64))
                ends[i] = len(whole)
        first, second = (np.concatenate([np.zeros(0, np.int64), *side]) for side in sides)
        return (Tokens(first, np.cumsum(self.first_size[first])), Tokens(second, np.cumsum(self.second_size[second])),
                np.cumsum(ends))


def common_ends(first: np.ndarray, second: np.ndarray, text_ends: np.ndarray,
                stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge two rising lists of token ends, all documents at once.

    Returns the pairs of overlapping tokens as two index arrays, and for each pair
    whether both tokens end at the same byte. Pairs come in the order of the steps.
    """
    starts = np.r_[0, text_ends[:-1]]
    parts = -(-(text_ends - starts) // stretch)
    lane_start = np.repeat(starts, parts) + stretch * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    lane_end = np.minimum(lane_start + stretch, np.repeat(text_ends, parts))
    # A lane handles the token ends after its start, up to its end.
    i, j = np.searchsorted(first, lane_start, "right"), np.searchsorted(second, lane_start, "right")
    links: list[tuple[np.ndarray, ...]] = []
    while len(i):
        a, b = first[i], second[j]
        inside = np.minimum(a, b) <= lane_end
        if not inside.all():
            i, j, a, b, lane_end = i[inside], j[inside], a[inside], b[inside], lane_end[inside]
        links.append((i, j, a == b))
        i, j = i + (a <= b), j + (b <= a)
        left = (i < len(first)) & (j < len(second))
        if not left.all():
            i, j, lane_end = i[left], j[left], lane_end[left]
    if not links:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(column) for column in zip(*links))


def _ids_of_groups(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different ids of each group in order of the groups: group, id, and how often it occurs there."""
    found, n = np.unique((group << PAIR_BITS) + ids, return_counts=True)
    return found >> PAIR_BITS, found & ((1 << PAIR_BITS) - 1), n


def linked_ids(first: Tokens, second: Tokens, i: np.ndarray, j: np.ndarray, cut: np.ndarray,
               groups: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked id pairs: the group, the pair as one number, and how many links it stands for.

    In a group with a single token on one side, the overlaps ``i, j`` are all its
    links. In the others, each different id of one side meets each of the other.
    """
    sizes = [np.bincount(g, minlength=int(cut.sum())) for g in groups]
    wide = (sizes[0] > 1) & (sizes[1] > 1)
    plain = ~wide[groups[0][i]]
    out = [(groups[0][i[plain]], (first.ids[i[plain]] << PAIR_BITS) + second.ids[j[plain]], np.ones(plain.sum(), np.int64))]
    if wide.any():
        (ga, a, na), (gb, b, nb) = (_ids_of_groups(side.ids[wide[g]], g[wide[g]])
                                    for side, g in zip((first, second), groups))
        begin, end = np.searchsorted(gb, ga, "left"), np.searchsorted(gb, ga, "right")
        n = end - begin
        at = np.repeat(begin, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        out.append((np.repeat(ga, n), np.repeat(a << PAIR_BITS, n) + b[at], np.repeat(na, n) * nb[at]))
    return tuple(np.concatenate(column) for column in zip(*out))


def _spelled_groups(digits: np.ndarray, first: Tokens, second: Tokens,
                    groups: tuple[np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2;``, and the length of the text up to the end of each group."""
    sizes = [np.bincount(g) for g in groups]
    before = [np.cumsum(n) - n for n in sizes]
    shown = np.zeros((len(first.ids) + len(second.ids), digits.shape[1] + 1), np.uint8)
    # Tokens of the first side follow all earlier groups; those of the second also follow their group's first side.
    shown[np.arange(len(first.ids)) + before[1][groups[0]], :-1] = digits[first.ids]
    shown[np.arange(len(second.ids)) + (before[0] + sizes[0])[groups[1]], :-1] = digits[second.ids]
    shown[:, -1] = ord(",")
    begin = before[0] + before[1]
    shown[begin + sizes[0] - 1, -1] = ord("|")
    last = begin + sizes[0] + sizes[1] - 1
    shown[last, -1] = ord(";")
    used = shown != 0
    return shown[used].tobytes(), np.cumsum(used.sum(axis=1))[last]


def aligned_batch(reader: PairReader, texts: list[str | None]) -> list[np.ndarray | list]:
    """Per text: tokens of either side, groups, links, digest of the groups, its linked id pairs and their links."""
    first, second, text_ends = reader.read(texts)
    i, j, cut = common_ends(first.ends, second.ends, text_ends)
    cuts = np.sort(first.ends[i[cut]])
    groups = tuple(np.searchsorted(cuts, side.ends, "left") for side in (first, second))
    rows = len(texts)
    text_of_group = np.searchsorted(text_ends, cuts, "left")
    n_first, n_second = (np.bincount(text_of_group[g], minlength=rows) for g in groups)
    group, pair, n = linked_ids(first, second, i, j, cut, groups)
    # One entry per text and different pair.
    order = np.lexsort((pair, text_of_group[group]))
    text, pair, n = text_of_group[group][order], pair[order], n[order]
    new = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])]) if len(text) else text
    text, pair, n = text[new], pair[new], np.add.reduceat(n, new) if len(new) else n
    digests = [""] * rows
    if len(cuts):
        shown, stops = _spelled_groups(reader.digits, first, second, groups)
        last = np.flatnonzero(np.r_[text_of_group[1:] != text_of_group[:-1], True])
        begin = 0
        for row, stop in zip(text_of_group[last].tolist(), stops[last].tolist()):
            digests[row] = hashlib.sha256(memoryview(shown)[begin: stop - 1]).hexdigest()
            begin = stop
    # Per text, the links of all its pairs; sums are taken in whole numbers.
    upto = np.r_[0, np.cumsum(n)]
    edges = np.searchsorted(text, np.arange(rows + 1), "left")
    return [n_first, n_second, np.bincount(text_of_group, minlength=rows), np.diff(upto[edges]), digests, edges, pair, n]


def alignments(docs: DataFrame, definition: str, model: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256``, its ``pairs`` of linked ids and their ``links``.

    A pair holds the first tokenizer's id in its upper and the second's in its lower 32 bits.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PairReader(*shared.value)
        for batch in text_batches(batches, max_bytes=1 << 21):
            *columns, digests, edges, pair, n = aligned_batch(reader, batch.column("text").to_pylist())
            lists = [pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(v)) for v in (pair, n)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns), pa.array(digests, pa.string()), *lists],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = dict(source.dtypes)["doc_id"]
    return source.mapInArrow(align, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, "
                                    "groups_sha256 string, pairs array<long>, links array<long>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per linked ``pair`` of ids: ``n``, the texts that hold it, and whether it is ``best``, the most frequent of its first id."""
    counts = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "id-pairs")
    first = F.shiftright("pair", PAIR_BITS)
    highest = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))
    return stored(counts.join(highest, first == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("best")),
                  "id-pair-counts")


def aligned_tokens(docs: DataFrame, definition: str, model: bytes, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Align the tokens of every text and compare its links with those of all texts.

    Returns one row per input row: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links``, ``n_best`` (links whose id pair is the most frequent of its first id,
    ties included), ``count_sum`` (for every link, the texts that hold its pair) and
    ``groups_sha256``. Null and empty texts, and texts that a tokenizer changes, have
    zeros and an empty digest. Repeated rows count each. An empty table gives no rows; other
    columns are not read.
    """
    aligned = stored(alignments(docs, definition, model, doc_id, text)
                     .withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = pair_counts(aligned)
    # Pairs that make up one FREQUENT-th of all entries or more: at most FREQUENT pairs, however large the input is.
    entries = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where(F.col("n") * FREQUENT >= entries)
    known = np.array(sorted((r["pair"], r["n"], r["best"]) for r in frequent.collect()) or [(-1, 0, 0)], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(known.T.copy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, texts, best = shared.value
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("pairs")).to_numpy()
            edges = np.r_[0, np.cumsum(sizes)]
            pair, links = (batch.column(c).flatten().to_numpy() for c in ("pairs", "links"))
            at = np.searchsorted(pairs[:-1], pair)
            hit = pairs[at] == pair

            def per_row(values: np.ndarray) -> np.ndarray:
                return np.diff(np.r_[0, np.cumsum(values)][edges])

            sums = [per_row(np.where(hit, links * values[at], 0)) for values in (best, texts)]
            kept = pa.array(np.r_[0, np.cumsum(~hit)][edges].astype(np.int32))
            rest = [pa.ListArray.from_arrays(kept, pa.array(v[~hit])) for v in (pair, links)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), *rest],
                                             ["row", "n_best", "count_sum", "pairs", "links"])

    looked_up = stored(aligned.select("row", "pairs", "links").mapInArrow(
        look_up, "row long, n_best long, count_sum long, pairs array<long>, links array<long>"), "frequent-pairs")
    # The other pairs are spread evenly, as none of them is frequent.
    rare = (looked_up.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("entry"))
            .select("row", F.col("entry.pairs").alias("pair"), F.col("entry.links").alias("links"))
            .join(counts.where(F.col("n") * FREQUENT < entries), "pair")
            .select("row", (F.col("links") * F.col("best").cast("long")).alias("n_best"),
                    (F.col("links") * F.col("n")).alias("count_sum")))
    sums = (looked_up.select("row", "n_best", "count_sum").unionByName(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return aligned.join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                            "groups_sha256")
