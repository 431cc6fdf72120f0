"""From stored documents to packed training sequences.

Five stages, each a function of (session, documents, folder of the tables) that
works on all documents its predecessor kept: drop low-quality texts, keep one of
each group of equal texts, keep one of each group of near-duplicates, mix the
sources to their target weights, and pack the result into sequences.

All stages but the last return whole rows with the columns they were given,
whatever these are called. Null and empty texts are ordinary documents until the
mix, which takes nothing from them. Ids should be unique; rows that repeat an id and
a text count as one from the second stage on. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm import block_names, jobs, line_quality, mixing, shingle_join
from fxloom.llm.store import stored


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores before it as long as ``docs`` has such a column."""
    while name in docs.columns:
        name = f"_{name}"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line model accepts."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = line_quality.fit_quality(docs, labels, jobs.fold("doc_id", 5) != 0)
    score = _unused(docs, "_quality")
    return line_quality.scored_quality(docs, model, name=score).where(F.col(score) >= jobs.ACCEPTED).drop(score)


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the largest id of each group of equal texts."""
    kept = block_names.exact_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_digest"))
    digest = _unused(docs, "_digest")
    keyed = docs.withColumn(digest, F.sha2(block_names.folded(F.col("text")), 256))
    same = keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed[digest] == kept["kept_digest"])
    # Rows that repeat an id and a text fall together here.
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", digest]).drop(digest)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    groups = shingle_join.near_duplicates(docs)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, each as often as the mix takes it.

    The mix is worked out in words; a document of which it takes a part stays if that is half or more.
    """
    copies = F.round(F.avg(F.col("taken") / F.col("size"))).cast("int")
    taken = (mixing.mixed_sources(docs).where("taken > 0")
             .groupBy(F.col("doc_id").alias("taken_id"), F.col("text_key").alias("taken_key")).agg(copies.alias("copies")))
    key = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    found = docs.join(taken, docs["doc_id"].eqNullSafe(taken["taken_id"]) & (key == taken["taken_key"]))
    columns = [docs[c] for c in docs.columns]
    copy = _unused(docs, "_copy")
    return found.select(*columns, F.explode(F.array_repeat(F.lit(0), taken["copies"])).alias(copy)).drop(copy)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of 2048 tokens."""
    return jobs.packed_table(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("exact_duplicates", keep_one_of_equals),
    ("near_duplicates", keep_one_of_similar),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each but the last is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
