"""Near-duplicate texts: exact Jaccard join of word n-gram sets.

Sets are sorted by one global order of the n-grams, rare ones first. Two sets as
similar as asked share an n-gram in their first quarter or so, so only those are
joined: sets that share one and whose sizes fall into the same or the next size band
form a tile. Where the shared n-gram stands tells how much can still be in common
after it. Then a hashed bitmap per set bounds the overlap from above by counting
bits, and what passes is intersected exactly.

Passages that many documents share come last in the order and rarely open a tile.
In a family of edited copies the least edited one has the fewest rare n-grams, so it
is the first of its tiles. Every set is compared with those first ones to begin with:
that groups a family at about one comparison per copy. Only pairs of different groups
remain to be compared, at the first n-gram they share rather than at each. Equal sets
take part once.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom.llm.components import components
from fxloom.llm.store import stored
from fxloom.llm.words import WordHasher, mixed, text_batches

#: Least bits of a set's bitmap (larger sets have more), and address bits of the count table of n-grams, and of the filter of texts worth reading again.
BITMAP, COUNTED, FILTERED = 1024, 22, 24
#: Address bits of one part of the count table.
COUNTED_PART = 12
#: Earlier n-grams kept beside each one, to tell at which of their common n-grams two sets met first.
EARLIER = 4


class ShingleReader:
    """Sorted sets of word n-grams of texts, as 64-bit numbers."""

    def __init__(self, n: int, frequent: np.ndarray | None = None) -> None:
        self.n, self.hasher = n, WordHasher()
        self.frequent = np.zeros(1 << COUNTED, np.uint8) if frequent is None else frequent

    def sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        """One sorted array per text: rare n-grams first. Texts under ``n`` words have one n-gram with all of them."""
        words, first = self.hasher.column(column)
        with np.errstate(over="ignore"):
            total = np.zeros(max(0, len(words) - self.n + 1), np.uint64)
            for k in range(self.n):
                total = total * np.uint64(0x9E3779B97F4A7C15) + words[k: k + len(total)]
            total = mixed(total)
            for a, b in zip(first[:-1], first[1:]):
                if b - a >= self.n:
                    found = total[a: b - self.n + 1]
                elif b > a:
                    value = np.uint64(b - a)
                    for word in words[a:b]:
                        value = value * np.uint64(0xD6E8FEB86659FD93) + word
                    found = mixed(np.array([value], np.uint64))
                else:
                    found = words[:0]
                # The top byte ranks by frequency; the rest is the hash.
                rank = self.frequent[found >> np.uint64(64 - COUNTED)].astype(np.uint64)
                yield np.unique((rank << np.uint64(56)) | (found >> np.uint64(8)))


def set_key(found: np.ndarray) -> bytes:
    """128-bit fingerprint of a set; equal sets have equal keys."""
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest()


def _frequent(texts: DataFrame, n: int) -> np.ndarray:
    """Rank from 1 of hash ranges that hold frequent n-grams, 0 elsewhere. It steers the order only, not the result."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, seen = ShingleReader(n), np.zeros(1 << COUNTED, np.int32)
        for batch in text_batches(batches):
            found = np.concatenate([np.zeros(0, np.uint64), *reader.sets(batch.column("text"))])
            slots, times = np.unique(found >> np.uint64(56 - COUNTED), return_counts=True)
            seen[slots.astype(np.int64)] += times.astype(np.int32)
        parts = seen.reshape(-1, 1 << COUNTED_PART)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([p.tobytes() for p in parts])],
                                         ["part", "seen"])

    def rank(parts: pa.Table) -> pa.Table:
        seen = sum(np.frombuffer(p, np.int32).astype(np.int64) for p in parts.column("seen").to_pylist())
        # Rare n-grams fill all slots about evenly; a frequent one stands out from that by more than chance allows.
        usual = np.median(seen)
        extra = seen - usual
        ranks = np.where(extra > 12 + 4 * np.sqrt(usual), np.minimum(255, 8 * np.log2(np.maximum(extra, 1))), 0)
        return pa.table({"part": parts.column("part").slice(0, 1), "ranks": [ranks.astype(np.uint8).tobytes()]})

    # Few tasks count, each over many files, because every one returns a whole table.
    tasks = texts.select("text").coalesce(2 * texts.sparkSession.sparkContext.defaultParallelism)
    rows = (tasks.mapInArrow(count, "part long, seen binary").groupBy("part")
            .applyInArrow(rank, "part long, ranks binary").collect())
    ranks = np.zeros((1 << (COUNTED - COUNTED_PART), 1 << COUNTED_PART), np.uint8)
    for part, values in rows:
        ranks[part] = np.frombuffer(values, np.uint8)
    return ranks.ravel()


def _prefixes(texts: DataFrame, n: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Per text: ``key`` and ``size`` of its set, its bitmap, and the n-grams that similar sets must share one of."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ShingleReader(n, shared.value)
        for batch in text_batches(batches):
            keys, sizes, maps, heads = [], [], [], []
            for found in reader.sets(batch.column("text")):
                keys.append(set_key(found))
                sizes.append(len(found))
                bits = max(BITMAP, 1 << (len(found) - 1).bit_length()) if len(found) else BITMAP
                odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
                maps.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
                # A similar set holds at least percent % of this one, so all but that many may come before the first
                # n-gram that both have.
                heads.append(found[: len(found) + (-percent * len(found) // 100) + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(maps, pa.list_(pa.int64())), pa.array(heads, pa.list_(pa.int64()))],
                ["doc_id", "key", "size", "bitmap", "head"])

    kind = dict(texts.dtypes)["doc_id"]
    return (texts.mapInArrow(read, f"doc_id {kind}, key binary, size long, bitmap array<long>, head array<long>")
            .withColumn("row", F.monotonically_increasing_id()))


def _sets(texts: DataFrame, n: int, frequent: np.ndarray, wanted: DataFrame) -> DataFrame:
    """``key`` and ``members`` of the sets of the ``wanted`` documents, and by chance of some others.

    A bit table of fixed size tells which texts to read again; if it fills up, more are read than needed.
    """
    slot = F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - FILTERED)
    spark = texts.sparkSession
    words = (wanted.select(slot.alias("slot")).groupBy(F.shiftright("slot", 5).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 31 as int))")).alias("bits")).collect())
    table = np.zeros(1 << (FILTERED - 5), np.uint32)
    for word, bits in words:
        table[word] = bits
    shared = spark.sparkContext.broadcast((table, frequent))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, frequent = shared.value
        reader = ShingleReader(n, frequent)
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            hit = (table[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1
            for part in text_batches([batch.filter(pa.array(hit == 1))]):
                found = list(reader.sets(part.column("text")))
                yield pa.RecordBatch.from_arrays([pa.array([set_key(f) for f in found], pa.binary()),
                                                  pa.array([f.tobytes() for f in found], pa.binary())],
                                                 ["key", "members"])

    return texts.select(slot.alias("slot"), "text").mapInArrow(read, "key binary, members binary")


def _similar(overlap: Column, percent: int) -> Column:
    """Whether sets ``a`` and ``b`` with this many common members reach the similarity."""
    return 100 * overlap >= percent * (F.col("size_a") + F.col("size_b") - overlap)


def _side(table: DataFrame, name: str) -> DataFrame:
    return table.select([F.col(c).alias(name if c == "node" else f"{c}_{name}") for c in table.columns])


def _within_reach(size: Column, pos: Column, other_size: Column, other_pos: Column, percent: int) -> Column:
    """Whether sets can be similar whose first common n-gram stands at these places of their order."""
    left = F.least(size - pos, other_size - other_pos)
    return (100 + percent) * left >= percent * (size + other_size)


def _folded(bitmap: str, other: str) -> Column:
    """``bitmap``, with its parts of the length of ``other`` laid over each other if it is longer."""
    length = F.size(other)

    def part(k: Column) -> Column:
        return F.slice(bitmap, k * length + 1, length)

    later = F.sequence(F.lit(1), (F.size(bitmap) / length).cast("int") - 1)
    return F.when(F.size(bitmap) > length, F.aggregate(later, part(F.lit(0)), lambda total, k: F.zip_with(
        total, part(k), lambda x, y: x.bitwiseXOR(y)))).otherwise(F.col(bitmap))


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` that may be similar by their sizes and bitmaps, with the bits they ``differ`` in."""
    marks = nodes.select("node", "size", "bitmap")
    # Members that only one set has flip its bits, so differing bits are at most the members not in common.
    flipped = F.zip_with(_folded("bitmap_a", "bitmap_b"), _folded("bitmap_b", "bitmap_a"),
                         lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    bits = F.aggregate(flipped, F.lit(0), lambda total, n: total + n)
    return (pairs.join(_side(marks, "a"), "a").join(_side(marks, "b"), "b")
            .where(_similar(F.least("size_a", "size_b"), percent)).withColumn("differ", bits)
            .where(_similar(F.floor((F.col("size_a") + F.col("size_b") - F.col("differ")) / 2), percent))
            .select("a", "b", "size_a", "size_b", "differ"))


def _links(likely: DataFrame, nodes: DataFrame, texts: DataFrame, n: int, percent: int,
           frequent: np.ndarray) -> DataFrame:
    """Those of the likely pairs that are similar. Only their texts are read again."""
    likely = stored(likely.drop("differ"), "likely-pairs")
    wanted = nodes.join(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi")
    wanted = wanted.select("node", "key", "doc_id")
    sets = stored(_sets(texts, n, frequent, wanted).join(wanted, "key").select("node", "members"), "shingle-sets")

    def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = zip(*([np.frombuffer(m, np.uint64) for m in batch.column(c).to_pylist()]
                            for c in ("members_a", "members_b")))
            common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in members]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(common, pa.int64())],
                                             ["a", "b", "size_a", "size_b", "common"])

    compared = likely.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").select(
        "a", "b", "size_a", "size_b", "members_a", "members_b")
    return (compared.mapInArrow(intersect, "a long, b long, size_a long, size_b long, common long")
            .where(_similar(F.col("common"), percent)).select("a", "b").distinct())


def _with_earlier(shingles: DataFrame) -> DataFrame:
    """``shingles`` with the few n-grams ``earlier`` that come right before each in its set."""
    before = Window.partitionBy("node").orderBy("pos").rowsBetween(-EARLIER, -1)
    return shingles.withColumn("earlier", F.collect_list("gram").over(before))


def _meetings(shingles: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of sets of different groups that share an n-gram and can be similar by its places; few repeat.

    Copies of one text share most n-grams. They meet at the first: where both have a common one shortly before, they
    have met already, because what is in reach at a later place is so at an earlier one.
    """
    # Each set meets those of its own band, and as the smaller one those of the next.
    other = shingles.select("gram", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"),
                            *(F.col(c).alias(f"other_{c}") for c in ("band", "pos", "node", "size", "group", "earlier")))
    return (shingles.join(other, ["gram", "band"])
            .where((F.col("group") < F.col("other_group")) | (
                (F.col("group") > F.col("other_group")) & (F.col("other_band") < F.col("band"))))
            .where(_within_reach(*(F.col(c) for c in ("size", "pos", "other_size", "other_pos")), percent))
            .where(~F.arrays_overlap("earlier", "other_earlier"))
            .select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of ``percent`` % or more of their word ``n``-grams.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id that links lead to, its own included. A text
    with fewer than ``n`` words has one n-gram with all of them; null texts and
    texts without words have none and are linked with nothing. Ids should be
    unique. An empty table gives no rows; other columns are not read.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    frequent = _frequent(texts, n)
    table = stored(_prefixes(texts, n, percent, frequent), "shingle-heads")

    # Of equal sets the first row stands for all.
    first = table.where("size > 0").groupBy("key").agg(F.min("row").alias("node"))
    sets = table.join(first.select(F.col("node").alias("row")), "row", "left_semi").withColumnRenamed("row", "node")

    # Sizes of similar sets are less than one band apart, so they fall into the same band or the next.
    band = F.floor(F.log("size") / (1.0001 * math.log(100 / percent))).cast("int")
    grams = sets.select("node", "size", band.alias("band"), F.posexplode("head").alias("pos", "gram"))
    line, tile = (Window.partitionBy(*by).orderBy(*order, "pos", "node")
                  for by, order in ((["gram"], ["band"]), (["gram", "band"], [])))
    shared = stored(grams.withColumn("before", F.lag("node").over(line)).withColumn("after", F.lead("node").over(line))
                    .withColumn("top", F.first(F.struct("node", "size", "pos")).over(tile))
                    .where("before is not null or after is not null").drop("before", "after"), "shared-shingles")
    nodes = stored(sets.join(shared.select("node").distinct(), "node", "left_semi")
                   .select("node", "key", "size", "bitmap", "doc_id"), "nodes")

    # First each set with the most similar one by bitmap of those on top of its tiles.
    beside = shared.where("node != top.node").where(
        _within_reach(F.col("size"), F.col("pos"), F.col("top.size"), F.col("top.pos"), percent))
    beside = beside.select(F.col("node").alias("a"), F.col("top.node").alias("b")).distinct()
    nearest = F.min(F.struct("differ", "b", "size_a", "size_b")).alias("best")
    near = _likely(beside, nodes, percent).groupBy("a").agg(nearest).select("a", "best.*")
    links = stored(_links(near, nodes, texts, n, percent, frequent), "shingle-links")
    groups = components(links).withColumnRenamed("node", "member")

    # A pair within one group cannot change the groups, so only n-grams that join several groups are left.
    grouped = (shared.drop("top").join(groups, F.col("node") == F.col("member"), "left")
               .select("gram", "band", "pos", "node", "size", F.coalesce("component", "node").alias("group")))
    mixed_grams = grouped.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rest = stored(_with_earlier(grouped.join(mixed_grams.select("gram"), "gram", "left_semi")), "open-shingles")
    pairs = _meetings(rest, percent).distinct()
    others = _links(_likely(pairs, nodes, percent), nodes, texts, n, percent, frequent)
    groups = components(links.unionByName(others)).withColumnRenamed("node", "member")

    members = (table.where("size > 0").select("doc_id", "size", "key").join(first, "key")
               .join(groups, F.col("node") == F.col("member"), "left")
               .select("doc_id", "size", F.coalesce("component", "node").alias("group")))
    smallest = members.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    alone = table.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"),
                                           F.col("doc_id").alias("component_id"))
    return members.join(smallest, "group").select("doc_id", F.col("size").alias("n_shingles"),
                                                  "component_id").unionByName(alone)
