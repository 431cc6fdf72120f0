"""Shuffle a table into shards by a permutation that can be computed.

Rows are numbered by their key. A Feistel network over the row numbers gives each
one its position in the shuffled order: the number is split into two digits, which
take turns in being shifted by a hash of the other, and that can be undone, so no
two rows meet. The digits span slightly more numbers than there are rows; a row
that lands outside walks on until it is inside again. Position ``p`` of ``s``
shards is slot ``p // s`` of shard ``p % s``. Anyone who knows the seed and the
number of rows can therefore tell where a row is without looking it up.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.llm.numbering import numbered
from fxloom.llm.store import stored

#: Turns of the network, and applications before the first look for rows that are still outside.
TURNS, WALKS = 8, 4


def _quotient(number: Column, divisor: int) -> Column:
    return ((number - number % divisor) / divisor).cast("long")


def permuted(number: Column, n_rows: int, seed: int) -> Column:
    """One application of the permutation of 0, 1, 2... up to at least ``n_rows``."""
    high = isqrt(max(n_rows, 1) - 1) + 1
    low = -(-n_rows // high) if n_rows else 1

    def turn(digits: Column, k: Column) -> Column:
        mixed = F.xxhash64(F.lit(seed), k, F.when(k % 2 == 0, digits["low"]).otherwise(digits["high"]))
        return F.struct(
            F.when(k % 2 == 0, F.pmod(digits["high"] + F.pmod(mixed, F.lit(high)), F.lit(high)))
            .otherwise(digits["high"]).cast("long").alias("high"),
            F.when(k % 2 == 1, F.pmod(digits["low"] + F.pmod(mixed, F.lit(low)), F.lit(low)))
            .otherwise(digits["low"]).cast("long").alias("low"))

    start = F.struct(_quotient(number, low).alias("high"), (number % low).cast("long").alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(TURNS - 1)), start, turn, lambda d: d["high"] * low + d["low"])


def shuffled(rows: DataFrame, order: list[str], seed: int = 11, name: str = "position") -> DataFrame:
    """``rows`` plus ``name``: their places 0, 1, 2... in a seeded shuffle.

    ``order`` must tell different rows apart; then the same rows and seed give the same
    places, however the table is split into files.
    """
    table = numbered(rows, order, name)
    n_rows = table.count()

    def walk(place: Column, _: Column) -> Column:
        return F.when(place < n_rows, place).otherwise(permuted(place, n_rows, seed))

    steps = F.sequence(F.lit(1), F.lit(WALKS))
    table = table.withColumn(name, F.aggregate(steps, permuted(F.col(name), n_rows, seed), walk))
    table = stored(table, "shuffled")
    # Few numbers lie outside, so walks this long are rare; they go on until none is left.
    while table.where(F.col(name) >= n_rows).limit(1).count():
        table = stored(table.withColumn(name, F.aggregate(steps, F.col(name), walk)), "shuffled")
    return table


def sharded(rows: DataFrame, order: list[str], shards: int = 8, seed: int = 11) -> DataFrame:
    """``rows`` plus their ``shard`` and ``slot``: a seeded shuffle, dealt out in turn.

    Shards differ by one row at most, and the slots of each run from 0 without gaps.
    Nulls in any column are allowed. Rows that are equal in ``order`` swap places
    freely. An empty table gives no rows. Columns named ``shard`` or ``slot`` are replaced.
    """
    kept = rows.drop("shard", "slot")
    placed = shuffled(kept, order, seed, "_position")
    return placed.select(*kept.columns, (F.col("_position") % shards).cast("int").alias("shard"),
                         _quotient(F.col("_position"), shards).alias("slot"))


def write_shards(rows: DataFrame, path: str, order: list[str], shards: int = 8, seed: int = 11) -> None:
    """Write whole rows to ``path``, one folder per shard; its files, by name, hold the slots in order."""
    (sharded(rows, order, shards, seed).repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
