"""Landed snapshot documents as files: one JSON document per file, or one per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_snapshot_files(spark: SparkSession, path: str, one_per_file: bool = True) -> DataFrame:
    """``source, value`` rows of landed documents, ready for ``decode_payloads(df, "value")``.

    Files are read as text so that broken documents survive as rows and can be
    quarantined with a reason, which a schema-bound JSON reader would hide.
    """
    df = spark.read.text(path, wholetext=one_per_file)
    return df.select(F.input_file_name().alias("source"), "value")
