"""Batch operators over the raw rate topic: parsing, normalizing and quarantine.

The same functions back the streaming jobs; nothing here needs more than one
pass over the records, and the only join is with the per-code scale lookup,
which holds one row per tradable code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxloom.functions.clock import utc_date
from fxloom.functions.snapshot import (iso_time, parsed_once, quote_reason, rate_from_quote,
                                       snapshot_columns, stored_rate)
from fxloom.operators.currencies import tradable_codes, tradable_scales


def decode_payloads(df: DataFrame, value: str = "value") -> DataFrame:
    """``df`` plus the decoded snapshot of its ``value`` column: snapshot_time, base, rates,
    accepted and reason (why a refused payload is refused)."""
    once = df.select("*", parsed_once(F.col(value)).alias("_doc"))
    cols = snapshot_columns(F.col("_doc"), F.col(value))
    return once.select(*df.columns, *[c.alias(name) for name, c in cols.items()])


def decoded(messages: DataFrame) -> DataFrame:
    """Topic records with their decoded snapshot: time, base, rates, accepted, reason."""
    return decode_payloads(messages.select("partition", "offset", "timestamp", "value"))


def parse_snapshots(messages: DataFrame) -> DataFrame:
    """``partition, offset, accepted, snapshot_time, base, n_quotes`` for every record."""
    return decoded(messages).select(
        "partition", "offset", "accepted", "snapshot_time", "base",
        F.when(F.col("accepted"), F.size("rates")).cast("int").alias("n_quotes"))


def accepted_entries(messages: DataFrame, is_decoded: bool = False) -> DataFrame:
    """One row per rates entry of an accepted record: partition, offset, timestamp, snapshot_time, code, quote."""
    records = messages if is_decoded else decoded(messages)
    return (records.where("accepted")
            .select("partition", "offset", "timestamp", "snapshot_time", F.explode("rates").alias("code", "quote")))


def priced_entries(messages: DataFrame, dim: DataFrame, is_decoded: bool = False) -> DataFrame:
    """Tradable entries of accepted records with their rate and, if refused, the reason."""
    scales = tradable_scales(dim)
    entries = accepted_entries(messages, is_decoded).join(scales, F.col("code") == F.col("currency"), "inner")
    rate = rate_from_quote(F.col("quote"), F.col("scale"))
    return entries.select("partition", "offset", "timestamp", "snapshot_time", "currency", "quote",
                          rate.alias("rate_double"), quote_reason(F.col("quote"), rate).alias("reason"))


def normalize_quotes(messages: DataFrame, dim: DataFrame, is_decoded: bool = False) -> DataFrame:
    """``partition, offset, datetime, currency, rate``: accepted tradable quotes as stored rates.

    ``is_decoded`` marks input that already went through ``decoded``.
    """
    return (priced_entries(messages, dim, is_decoded).where(F.col("reason").isNull())
            .select("partition", "offset", F.col("snapshot_time").alias("datetime"), "currency",
                    stored_rate(F.col("rate_double")).alias("rate")))


def ticks_from_messages(messages: DataFrame, dim: DataFrame) -> DataFrame:
    """``datetime, currency, rate``: the ticks ingestion stores."""
    return normalize_quotes(messages, dim).select("datetime", "currency", "rate")


def ingest_rejects(messages: DataFrame, dim: DataFrame) -> DataFrame:
    """``partition, offset, currency, reason``: refused records (currency NULL) and refused quotes."""
    return reject_rows(messages, dim).select("partition", "offset", "currency", "reason")


def reject_rows(messages: DataFrame, dim: DataFrame, is_decoded: bool = False) -> DataFrame:
    """``partition, offset, timestamp, currency, reason`` of every refused record and quote.

    One pass: every record yields one row, or one row per entry when it is
    accepted, and each row carries either its record's reason or its quote's.
    """
    rows = (messages if is_decoded else decoded(messages)).select(
        "partition", "offset", "timestamp", "reason",
        F.explode_outer(F.when(F.col("accepted"), F.col("rates"))).alias("code", "quote"))
    scales = tradable_scales(dim).withColumn("_tradable", F.lit(True))
    priced = rows.join(scales, F.col("code") == F.col("currency"), "left")
    quote_why = F.when(F.col("_tradable"), quote_reason(F.col("quote"), rate_from_quote(F.col("quote"), F.col("scale"))))
    return (priced.select("partition", "offset", "timestamp",
                          F.when(F.col("reason").isNull(), F.col("currency")).alias("currency"),
                          F.coalesce(F.col("reason"), quote_why).alias("reason"))
            .where(F.col("reason").isNotNull()))


def quote_outcomes(messages: DataFrame, dim: DataFrame) -> DataFrame:
    """What became of every record, in one pass: ``partition, offset, datetime, currency, rate, reason``.

    One row per tradable quote of an accepted record, with its ``reason`` if it is refused,
    and one per refused record, without a currency.
    """
    rows = decoded(messages).select(
        "partition", "offset", "snapshot_time", "reason",
        F.explode_outer(F.when(F.col("accepted"), F.col("rates"))).alias("code", "quote"))
    rate = rate_from_quote(F.col("quote"), F.col("scale"))
    found = rows.join(tradable_scales(dim), F.col("code") == F.col("currency"), "left")
    return (found.where(F.col("reason").isNotNull() | F.col("currency").isNotNull())
            .select("partition", "offset", F.col("snapshot_time").alias("datetime"), "currency",
                    stored_rate(rate).alias("rate"), F.coalesce("reason", quote_reason(F.col("quote"), rate)).alias("reason")))


def untracked_currency_codes(messages: DataFrame, dim: DataFrame) -> DataFrame:
    """Codes in accepted records that match no tradable currency, with counts and first/last time.

    A code occurs at most once per record (the parsed map keeps the last of
    repeated keys), so entries and records per code are the same count.
    """
    entries = accepted_entries(messages).join(tradable_codes(dim), F.col("code") == F.col("currency"), "left_anti")
    return (entries.groupBy("code")
            .agg(F.count(F.lit(1)).alias("n_entries"), F.count(F.lit(1)).alias("n_records"),
                 F.min("snapshot_time").alias("first_seen"), F.max("snapshot_time").alias("last_seen")))


def snapshot_completeness(messages: DataFrame, dim: DataFrame) -> DataFrame:
    """Per accepted record: tradable codes quoted, other entries, tradable codes missing."""
    codes = tradable_codes(dim)
    n_codes = codes.agg(F.count(F.lit(1))).scalar()
    entries = (decoded(messages).where("accepted")
               .select("partition", "offset", "snapshot_time", F.explode_outer(F.map_keys("rates")).alias("code")))
    matched = entries.join(codes.withColumn("_tradable", F.lit(True)), F.col("code") == F.col("currency"), "left")
    counts = (matched.groupBy("partition", "offset", "snapshot_time")
              .agg(F.count(F.when(F.col("_tradable"), F.lit(1))).alias("n_tradable"),
                   F.count(F.when(F.col("code").isNotNull() & F.col("_tradable").isNull(), F.lit(1))).alias("n_other")))
    return counts.select("partition", "offset", "snapshot_time", F.col("n_tradable").cast("int").alias("n_tradable"),
                         F.col("n_other").cast("int").alias("n_other"),
                         (n_codes - F.col("n_tradable")).cast("int").alias("n_missing"))


def late_messages(messages: DataFrame, max_delay_seconds: float = 60.0) -> DataFrame:
    """Accepted records published more than ``max_delay_seconds`` after their snapshot time."""
    delay = (F.unix_micros("timestamp") - F.unix_micros("snapshot_time")) / F.lit(1_000_000.0)
    return (decoded(messages).where("accepted")
            .select("partition", "offset", "snapshot_time", F.col("timestamp").alias("published"),
                    delay.alias("delay_seconds"))
            .where(F.col("delay_seconds") > F.lit(float(max_delay_seconds))))


def snapshot_key(snapshot_time: Column) -> Column:
    """Record key: the snapshot time as UTC text ``YYYY-MM-DDTHH:MM:SSZ``, in bytes.

    Built from epoch arithmetic so the text is UTC under any session zone.
    """
    seconds = F.pmod(F.unix_seconds(snapshot_time), F.lit(86_400))
    text = F.format_string("%sT%02d:%02d:%02dZ", F.date_format(utc_date(snapshot_time), "yyyy-MM-dd"),
                           (seconds / 3600).cast("int"), (F.pmod(seconds, F.lit(3600)) / 60).cast("int"),
                           F.pmod(seconds, F.lit(60)))
    return F.when(snapshot_time.isNotNull(), F.encode(text, "UTF-8"))


def snapshot_records(messages: DataFrame) -> DataFrame:
    """``key, value`` records to publish: every non-NULL payload unchanged, keyed by its snapshot time.

    The key needs only a JSON object with a valid date; rates are not checked.
    """
    once = messages.where(F.col("value").isNotNull()).select(
        "partition", "offset", "value", parsed_once(F.col("value")).alias("_doc"))
    when = iso_time(F.col("_doc").getField("response").getField("date"))
    return once.select("partition", "offset", snapshot_key(when).alias("key"), "value")
