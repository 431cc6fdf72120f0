"""Exact duplicate texts by deterministic block naming.

Every text is cut into fixed-size blocks. The distinct blocks are sorted and
numbered; then adjacent pairs of numbers are sorted and numbered in turn, level
by level, until one number is left per document. Two documents end with the same
number exactly when their texts are equal, so grouping works on integers and no
group of copies ever gathers its texts.

Blocks travel to their numbers by a 64-bit fingerprint. Each run checks that no
two different blocks share one, and takes another seed if they do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.store import stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(text: Column) -> Column:
    """UTF-8 bytes of a text with A-Z in lower case; a null text is empty."""
    return F.encode(F.coalesce(F.translate(text, UPPER, UPPER.lower()), F.lit("")), "UTF-8")


def _with_blocks(docs: DataFrame, text: str, block_bytes: int, *kept: Column) -> DataFrame:
    """Add ``blocks``, the consecutive blocks of each text; an empty text has one empty block."""
    # The one-element generator keeps the folded text from being worked out again for every block.
    whole = docs.select(*kept, F.explode(F.array(folded(F.col(text)))).alias("whole"))
    last = F.floor((F.greatest(F.length("whole"), F.lit(1)) - 1) / block_bytes).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last),
                         lambda i: F.substring(F.col("whole"), i * block_bytes + 1, F.lit(block_bytes)))
    return whole.withColumn("blocks", blocks)


def _fingerprint(block: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), block)


def _named_blocks(docs: DataFrame, text: str, block_bytes: int, seed: int) -> DataFrame | None:
    """Numbers of all distinct blocks in sorted order, or None if two blocks share a fingerprint."""
    blocks = (_with_blocks(docs, text, block_bytes).select(F.explode("blocks").alias("block"))
              .select(_fingerprint(F.col("block"), seed).alias("mark"), "block").distinct())
    names = stored(blocks.groupBy("mark").agg(F.count("*").alias("contents")).orderBy("mark")
                   .select("mark", "contents", F.monotonically_increasing_id().alias("name")), "block-names")
    return None if names.where("contents > 1").head(1) else names.drop("contents")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     block_bytes: int = 16384) -> DataFrame:
    """Group documents whose texts are equal apart from the case of A-Z.

    Returns one row per input row: ``doc_id``, ``keep_id`` (largest id of the
    group), ``group_size``, ``kept`` (true for one row of each group) and
    ``text_sha256`` of the folded text. A null text counts as empty; a null id is
    smaller than any other; of rows that repeat an id and text one is kept. An
    empty table gives no rows. Other input columns are not read.
    """
    seed = 0
    while (names := _named_blocks(docs, text, block_bytes, seed)) is None:
        seed += 1
    rows = stored(_with_blocks(docs, text, block_bytes, F.monotonically_increasing_id().alias("row"),
                               F.col(doc_id).alias("doc_id"))
                  .select("row", "doc_id", F.unhex(F.sha2("whole", 256)).alias("sha"),
                          F.transform("blocks", lambda b: _fingerprint(b, seed)).alias("marks")), "block-rows")

    level = (rows.select("row", F.size("marks").alias("n"), F.posexplode("marks").alias("at", "mark"))
             .join(names, "mark").select("row", "n", "at", "name"))
    longest = rows.agg(F.max(F.size("marks"))).first()[0] or 1
    depth, identities = 0, level.where("n = 1").select("row", F.lit(0).alias("depth"), "name")
    while longest > 1:
        pairs = (level.where("n > 1").groupBy("row", "n", F.shiftright("at", 1).alias("at"))
                 .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right")))
        pairs = stored(pairs, "block-pairs")
        names = stored(pairs.select("left", "right").distinct().orderBy("left", "right")
                       .select("left", "right", F.monotonically_increasing_id().alias("name")), "pair-names")
        level = pairs.join(names, ["left", "right"]).select(
            "row", F.shiftright(F.col("n") + 1, 1).alias("n"), "at", "name")
        depth, longest = depth + 1, (longest + 1) // 2
        identities = identities.unionByName(level.where("n = 1").select("row", F.lit(depth).alias("depth"), "name"))

    members = stored(rows.drop("marks").join(identities, "row"), "identities")
    groups = members.groupBy("depth", "name").agg(F.max(F.struct("doc_id", "row")).alias("keeper"),
                                                  F.count("*").alias("group_size"))
    return members.join(groups, ["depth", "name"]).select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))
