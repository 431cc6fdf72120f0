"""Mix sources to target weights, in words, by Sainte-Laguë apportionment.

The mix is handed out in blocks of equal length. Each block goes to the source
with the highest quotient ``target / (2 * blocks so far + 1)``, and each source's
blocks to its shards in the same way, which gives whole numbers of blocks that
add up. Inside a shard the documents stand in a seeded order, cut into blocks end
to end, and the shard's quota is taken from the front, starting over if it is
longer than the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxloom.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words wanted from each source; ``sources`` has one row per source with its ``source_size``.

    Sources in code point order (null last) take the ``weights`` in turn and share
    ``share`` times all words. None gets more than ``most`` times its own size;
    what is cut off goes to the others by weight.
    """
    ordered = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    turn = F.array(*map(F.lit, weights))
    ordered = ordered.withColumn("weight", F.get(turn, (F.col("number") - 1) % len(weights)))
    ordered = ordered.withColumn("cap", most * F.col("source_size"))
    # Sources reach their caps in the order of cap / weight. If those before a row were at their caps and no
    # other was, the rest would share the remaining words at this level; the true level is the highest of them.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    wanted = min(share, most) * F.sum("source_size").over(everything)
    level = ((wanted - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    return (ordered.withColumn("level", level)
            .withColumn("target", F.least("cap", F.max("level").over(everything) * F.col("weight")))
            .select("source", "number", "source_size", "target"))


def apportioned(parties: DataFrame, votes: str, seats: Column, within: list[str], party: str) -> DataFrame:
    """Add ``quota``: ``seats`` of each group ``within``, given one by one to the highest ``votes / (2 k + 1)``.

    A party's quota differs from its exact share by at most half a seat plus its
    part of everyone's rounding, so only seats in that range are ranked.
    """
    group = Window.partitionBy(*within)
    shares = (parties.withColumn("_seats", seats)
              .withColumn("_part", F.coalesce(F.col(votes) / F.nullif(F.sum(votes).over(group), F.lit(0)), F.lit(0.0)))
              .withColumn("_margin", F.col("_part") * F.count("*").over(group) / 2 + 1)
              .withColumn("_sure", F.greatest(F.lit(0), F.floor(F.col("_part") * F.col("_seats") - F.col("_margin"))))
              .withColumn("_last", F.ceil(F.col("_part") * F.col("_seats") + F.col("_margin")))
              .withColumn("_open", F.col("_seats") - F.sum("_sure").over(group)))
    ranked = shares.withColumn("_seat", F.explode(F.sequence("_sure", "_last"))).withColumn(
        "_rank", F.row_number().over(group.orderBy((F.col(votes) / (2 * F.col("_seat") + 1)).desc(), "_seat", party)))
    won = F.sum(F.when((F.col("_rank") <= F.col("_open")) & (F.col(votes) > 0), 1).otherwise(0))
    return ranked.groupBy(*parties.columns, "_sure").agg(won.alias("_won")).select(
        *parties.columns, (F.col("_sure") + F.col("_won")).alias("quota"))


def mixed_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                  weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                  block_words: int = 16, shard_words: int = 2_000_000, seed: int = 17) -> DataFrame:
    """How many words the mix takes from each document.

    Returns one row per input row: ``doc_id``, ``source``, ``text_key``
    (fingerprint of the text), ``size`` in words, ``source_size``, ``target`` of
    the source and ``taken``, counting repeats; at most ``most`` times the size.
    Null and empty texts have size 0 and give nothing; rows without a source form
    one source. The same rows and seed give the same mix. An empty table gives no rows.
    """
    key = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), key.alias("text_key"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-rows")

    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    targets = stored(apportioned(targets, "target", blocks, [], "number"), "mix-targets")

    # A large source is spread over many shards, so none of them outgrows a task.
    # Texts without words take no place in one: however many there are, none of them is sorted.
    order = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    n_shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    dealt = rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    placed = (dealt.where("size > 0").withColumn("order", order)
              .withColumn("shard", F.pmod(F.xxhash64("order"), n_shards)))
    shards = placed.groupBy("number", "shard", F.col("quota").alias("blocks")).agg(F.sum("size").alias("shard_size"))
    quotas = apportioned(shards, "shard_size", F.col("blocks"), ["number"], "shard").select(
        "number", "shard", "shard_size", F.least(F.col("quota") * block_words, F.floor(most * F.col("shard_size")))
        .alias("words"))

    line = Window.partitionBy("number", "shard").orderBy("order", "doc_id", "size")
    start = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rounds = F.coalesce(F.floor(F.col("words") / F.nullif(F.col("shard_size"), F.lit(0))), F.lit(0))
    left = F.col("words") - rounds * F.col("shard_size")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left - F.col("start")))
    result = ["doc_id", "source", "text_key", "size", "source_size", "target"]
    return (placed.drop("quota").withColumn("start", start).join(quotas, ["number", "shard"])
            .select(*result, taken.cast("long").alias("taken"))
            .unionByName(dealt.where("size = 0").select(*result, F.lit(0).cast("long").alias("taken"))))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, n), "")
