"""What the text classifiers share: labelled samples, logistic regression, scoring whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fxloom.llm.store import stored
from fxloom.llm.words import text_batches


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def logistic(features: np.ndarray, target: np.ndarray, weight: np.ndarray, ridge: float = 1e-3,
             steps: int = 25) -> np.ndarray:
    """Weighted logistic regression by Newton steps; the intercept comes first."""
    x = np.c_[np.ones(len(features)), features]
    w = np.zeros(x.shape[1])
    weight = weight / weight.sum()
    for _ in range(steps):
        p = sigmoid(x @ w)
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.clip(np.linalg.solve(curve, x.T @ (weight * (p - target)) + ridge * w), -5, 5)
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, sizes: dict[int, int],
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Up to ``sizes[value]`` documents of each label value, as a stored table of ``text`` and ``label``.

    Only labels with ``usable`` true are seen. The choice is by a hash of the id,
    so it does not depend on row order. Of several labels of one id the highest
    counts; ids without a label or document are left out.
    """
    known = (labels.where(usable & F.col(label).isNotNull() & F.col(doc_id).isNotNull())
             .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("int").alias("label")))
    chosen = None
    for value, most in sizes.items():
        part = known.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(most)
        chosen = part if chosen is None else chosen.unionByName(part)
    # The chosen ids are bounded by sizes, so they can go to every executor.
    texts = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return stored(texts.join(F.broadcast(chosen), "_id").select("text", "label"), "labelled-sample")


def with_scores(docs: DataFrame, scorer: Callable[[], Callable[[pa.Array], np.ndarray]], text: str = "text",
                name: str = "score", max_bytes: int = 1 << 23) -> DataFrame:
    """All rows and columns of ``docs`` plus a ``name`` column.

    ``scorer`` is called once per task and returns the function from a column of
    texts to numbers, which sees about ``max_bytes`` of text at a time.
    """
    schema = StructType([f for f in docs.schema.fields if f.name != name] + [StructField(name, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = scorer()
        for batch in text_batches(batches, text, max_bytes):
            columns = [batch.column(f.name) for f in schema.fields[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores(batch.column(text)))], schema.fieldNames())

    return docs.mapInArrow(score, schema)
