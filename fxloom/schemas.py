"""Declared schemas of the stored tables and of the rate snapshot document."""

from __future__ import annotations

from pyspark.sql import types as T

#: Currency codes are stored as text of at most three characters.
CODE = {"max_length": 3}

# Stored tables (every column nullable, no keys). ``datetime_hour`` of the tick
# table is never written or read, so it is not part of the tick schema.
TICKS = T.StructType([
    T.StructField("datetime", T.TimestampType()),
    T.StructField("currency", T.StringType(), True, CODE),
    T.StructField("rate", T.DecimalType(13, 8)),
])
DAILY = T.StructType([
    T.StructField("date", T.TimestampType()),
    T.StructField("currency", T.StringType(), True, CODE),
    T.StructField("rate", T.DecimalType(13, 8)),
])
FORECASTS = T.StructType([
    T.StructField("datetime", T.TimestampType()),
    T.StructField("currency", T.StringType(), True, CODE),
    T.StructField("rate", T.DecimalType(13, 8)),
    T.StructField("datetime_hour", T.TimestampType()),
])
DIMENSION = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("currency", T.StringType()),
    T.StructField("is_basic", T.BooleanType()),
    T.StructField("scale", T.IntegerType()),
])
MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])
HISTORY = T.StructType([
    T.StructField("request_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])
LIMITS = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("max_value", T.DecimalType(22, 8)),
])

COLUMNS = {
    "rate_ticks": TICKS.fieldNames(),
    "daily_rates": DAILY.fieldNames(),
    "rate_forecasts": FORECASTS.fieldNames(),
    "currency_dim": DIMENSION.fieldNames(),
    "rate_messages": MESSAGES.fieldNames(),
    "history_responses": HISTORY.fieldNames(),
    "exposure_limits": LIMITS.fieldNames(),
}

# The snapshot document of the live topic and of the history service. The date
# is declared as text so that it can be validated as ISO-8601 before it is
# turned into a timestamp; quotes are 32-bit floats, as the feed is read.
SNAPSHOT = T.StructType([
    T.StructField("meta", T.StructType([
        T.StructField("code", T.IntegerType()),
        T.StructField("disclaimer", T.StringType()),
    ])),
    T.StructField("response", T.StructType([
        T.StructField("date", T.StringType()),
        # Any JSON value, so that text can be told from a number or an object.
        T.StructField("base", T.VariantType()),
        T.StructField("rates", T.MapType(T.StringType(), T.FloatType())),
    ])),
])

# Second view of the same document, used only to explain why a record failed:
# ``rates`` kept as raw JSON text tells an object with a bad quote apart from a
# missing or non-object ``rates``.
SNAPSHOT_RAW_RATES = T.StructType([
    T.StructField("response", T.StructType([
        T.StructField("rates", T.StringType()),
    ])),
])

DECIMAL_RATE = T.DecimalType(13, 8)
DECIMAL_AMOUNT = T.DecimalType(22, 8)
DECIMAL_TOTAL = T.DecimalType(32, 8)
