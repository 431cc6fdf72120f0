"""Jobs over stored tables: each reads whole tables under a root folder and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.llm import (
    block_names, hidden_markov, line_quality, mixing, packing, resampling, sharding, shingle_join, token_alignment,
    toxicity, url_rules, vector_join,
)
from fxloom.llm.store import stored

#: Sites that are judged by rule; other pages are allowed.
SITE_RULES = [
    url_rules.Rule("org/", "allow"),
    url_rules.Rule("example.org/es/", "block"),
    url_rules.Rule("example.org/en/1", "block"),
    url_rules.Rule("com/fr/", "allow"),
    url_rules.Rule("com/de/", "block"),
]
#: Scores from here on count as label 1.
ACCEPTED = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def _scores(scored: DataFrame, held_out: Column) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their groups of equal texts; the row with the largest id stays."""
    return block_names.exact_duplicates(_table(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources at weights 5, 2, 1 takes from each document."""
    return mixing.mixed_sources(_table(spark, root, "documents"))


def packed_table(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """A table of documents packed into sequences of 2048 tokens.

    ``tokenizer`` is the JSON file of a byte-level BPE vocabulary; by default
    ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return packing.packed(docs, f.read())


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed_table(_table(spark, root, "documents"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's URL judged by the site rules."""
    return url_rules.judged_urls(_table(spark, root, "pages"), SITE_RULES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds in five."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = line_quality.fit_quality(docs, _table(spark, root, "labels"), fold("doc_id", 5) != 0)
    return _scores(line_quality.scored_quality(docs, model), fold("doc_id", 5) == 0)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of three folds in four."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, _table(spark, root, "labels"), fold("doc_id", 4) != 2)
    return _scores(toxicity.scored_toxicity(docs, model), fold("doc_id", 4) == 2)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by near-duplicate text: at least 75 % of their five-word sequences in common."""
    return shingle_join.near_duplicates(_table(spark, root, "documents"))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of one label linked by a cosine of 0.98 or more."""
    return vector_join.near_vectors(_table(spark, root, "embeddings"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a language model trained on six folds in seven."""
    docs = _table(spark, root, "documents")
    held_out = fold("doc_id", 7) == 2
    scored = hidden_markov.text_probabilities(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts; a quarter of those of 20 words or more is drawn by it."""
    drawn = resampling.resampled(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a seeded shuffle over eight shards of equal row counts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # The shuffle needs no texts, so only their length and checksum travel.
    rows = stored(_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")),
        "document-sizes")
    return sharding.sharded(rows, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def aligned_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's tokens by a byte-level and a sentencepiece vocabulary, aligned with each other.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``,
    by default the one that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as definition, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as model:
        return token_alignment.aligned_tokens(_table(spark, root, "documents"), definition.read(), model.read())
