"""Number the rows of a large table in a global order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxloom.llm.store import stored

#: Spark's row ids hold the partition above this bit and the row's place in it below.
PART_BITS = 33


def numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` plus ``name``: 0, 1, 2... by the columns ``order``.

    Rows are dealt out by ranges of ``order`` and sorted inside them, and each range
    starts where the ones before it end. ``order`` should tell all different rows
    apart, so that the numbers don't depend on how the rows were read; rows that are
    equal in it are numbered in any order and stay in one range. An empty table gives no rows.
    """
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_place", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_place", PART_BITS)
    # One row per range: their running sum is small whatever the table's size.
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    starts = sizes.select("_part", before.alias("_before"))
    within = F.col("_place").bitwiseAND(F.lit((1 << PART_BITS) - 1))
    return placed.join(F.broadcast(starts), part == F.col("_part")).select(
        *rows.columns, (F.col("_before") + within).alias(name))
