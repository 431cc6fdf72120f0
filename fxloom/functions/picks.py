"""Picking the latest rate of a group with a hash aggregate.

"Latest row, ties by larger rate, NULL rate lowest" is the order of
``struct(time, rate)``, but aggregating a struct makes Spark sort each input
partition (SortAggregate). Packing the pair into one ``decimal(38,0)`` keeps
the same order and lets the pick run as a HashAggregate with map-side combine:

    key = epoch_micros(time) * 10^14 + code(rate)
    code(rate) = 0 for NULL, else rate * 10^8 + 10^13 + 1   (0 < code < 10^14)

Rates are ``decimal(13,8)``, so ``rate * 10^8`` is an integer below 10^13 in
magnitude and every code fits in its 14-digit slot.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_SLOT = 10**14
_OFFSET = 10**13 + 1
_KEY = "decimal(38,0)"


def time_rate_key(ts: Column, rate: Column) -> Column:
    """Orderable key of (time, rate); ``max`` of it is the latest row, larger rate on ties."""
    code = F.when(rate.isNull(), F.lit(0).cast(_KEY)).otherwise(
        (rate * F.lit(10**8)).cast(_KEY) + F.lit(_OFFSET).cast(_KEY))
    return F.unix_micros(ts).cast(_KEY) * F.lit(_SLOT).cast(_KEY) + code


def key_rate(key: Column) -> Column:
    """The rate packed in ``key`` (NULL when the picked row had none)."""
    code = F.pmod(key, F.lit(_SLOT).cast(_KEY)).cast("long")
    unscaled = (code - F.lit(_OFFSET)).cast("decimal(21,0)")
    return F.when(code > 0, (unscaled * F.lit(Decimal("0.00000001"))).cast("decimal(13,8)"))


def key_time(key: Column) -> Column:
    """The time packed in ``key``."""
    whole = key - F.pmod(key, F.lit(_SLOT).cast(_KEY))
    return F.timestamp_micros((whole / F.lit(_SLOT).cast(_KEY)).cast("long"))
