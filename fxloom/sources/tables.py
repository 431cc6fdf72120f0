"""Table access.

Tables are addressed by name under a root folder (``<root>/<name>.parquet``) or
through JDBC. Readers select only the declared columns so Parquet reads prune
everything else, and filters written downstream reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fxloom import schemas


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, keeping ``columns`` (default: the declared ones)."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    cols = columns if columns is not None else schemas.COLUMNS.get(name)
    return df.select(*cols) if cols else df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a table over JDBC; large tables should pass a numeric partition column and bounds."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions or 8))
    return reader.load()


@dataclass
class RateTables:
    """The rate tables of one deployment, read lazily from a root folder."""

    spark: SparkSession
    root: str

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.COLUMNS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
