"""The dense hourly rate mart and the jobs that read its parts.

The mart covers one calendar month before ``as_of``. Filling and the daily
fallback look at whole UTC days, so the tick and daily scans are cut at whole
days around the month (pushed into the Parquet scans) and the exact month
bounds are applied to the finished hours.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxloom.functions.clock import as_utc, floor_day, floor_hour, minus_one_month, ts_lit
from fxloom.operators import currencies, series
from fxloom.sources.tables import RateTables

DEFAULT_AS_OF = "2024-02-29T23:30:00Z"
VIEW = "hourly_rates_mart"


def month_window(as_of: datetime | str) -> tuple[datetime, datetime]:
    """Inclusive bounds of the mart: one calendar month before ``as_of``, and ``as_of``."""
    end = as_utc(as_of)
    return minus_one_month(end), end


def hourly_rates(ticks: DataFrame, daily: DataFrame, forecasts: DataFrame, dim: DataFrame,
                 as_of: datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """``date_hour, currency, currency_id, rate, rate_predicted, rate_future`` for the month before ``as_of``."""
    lower, upper = month_window(as_of)
    first_day, after_last_day = floor_day(lower), floor_day(upper) + timedelta(days=1)
    in_days = lambda c: (F.col(c) >= ts_lit(first_day)) & (F.col(c) < ts_lit(after_last_day))
    ticks_w = ticks.where(in_days("datetime"))
    daily_w = daily.where(in_days("date"))
    closes = series.hourly_close(ticks_w)
    filled = series.fill_hours(closes)
    fallback = series.daily_fallback_hours(daily_w, series.close_days(closes))
    hours = (filled.unionByName(fallback)
             .where(F.col("date_hour").between(ts_lit(lower), ts_lit(upper))))
    # A winner counts for a mart hour through its target or its issue hour;
    # keeping forecasts issued or targeted at or after the window's first hour
    # keeps every such winner and every later forecast competing with it.
    start = ts_lit(floor_hour(lower))
    winners = series.latest_forecast(forecasts.where((F.col("datetime") >= start) | (F.col("datetime_hour") >= start)))
    attached = series.attach_forecasts(hours, winners)
    return (attached.join(currencies.currency_ids(dim), "currency", "left")
            .select("date_hour", "currency", "currency_id", F.col("rate").cast("decimal(13,8)").alias("rate"),
                    "rate_predicted", "rate_future"))


def hourly_rates_mart(spark: SparkSession, root: str, as_of: datetime | str = DEFAULT_AS_OF,
                      view: str = VIEW) -> DataFrame:
    """The hourly mart at ``as_of``, exposed as a temporary view."""
    t = RateTables(spark, root)
    df = hourly_rates(t.rate_ticks, t.daily_rates, t.rate_forecasts, t.currency_dim, as_of)
    df.createOrReplaceTempView(view)
    return df


def fill_hours(spark: SparkSession, root: str) -> DataFrame:
    return series.fill_hours(series.hourly_close(RateTables(spark, root).rate_ticks))


def days_without_ticks(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return series.days_without_ticks(t.daily_rates, t.rate_ticks)


def daily_fallback_hours(spark: SparkSession, root: str) -> DataFrame:
    t = RateTables(spark, root)
    return series.daily_fallback_hours(t.daily_rates, series.tick_days(t.rate_ticks))


def hourly_close(spark: SparkSession, root: str) -> DataFrame:
    return series.hourly_close(RateTables(spark, root).rate_ticks)


def latest_forecast(spark: SparkSession, root: str) -> DataFrame:
    return series.latest_forecast(RateTables(spark, root).rate_forecasts)


def tradable_currencies(spark: SparkSession, root: str) -> DataFrame:
    return currencies.tradable_currencies(RateTables(spark, root).currency_dim)


def currency_labels(spark: SparkSession, root: str) -> DataFrame:
    return currencies.currency_labels(RateTables(spark, root).currency_dim)


def currency_count(spark: SparkSession, root: str) -> DataFrame:
    return currencies.currency_count(RateTables(spark, root).currency_dim)


def currency_dimension_check(spark: SparkSession, root: str, fail_on_repeats: bool = False) -> DataFrame:
    """Problems of the dimension; with ``fail_on_repeats`` a repeated code aborts the load."""
    dim = RateTables(spark, root).currency_dim
    if fail_on_repeats:
        currencies.require_unique_codes(dim)
    return currencies.dimension_problems(dim)


def load_currency_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The currency dimension for loading into the marts; fails when a code repeats.

    Joins by code would multiply rows (and labels would be ambiguous), so a
    strict load stops with the repeated codes named; the operators themselves
    stay safe either way by using the smallest-id row per code.
    """
    dim = RateTables(spark, root).currency_dim
    currencies.require_unique_codes(dim)
    return dim
