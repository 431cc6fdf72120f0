"""Decoding rate snapshots and turning quotes into rates.

A snapshot is accepted when it is a JSON object whose ``response.date`` is an
ISO-8601 date-time with a zone (or a bare date, meaning UTC midnight) and whose
``response.rates`` is an object of numbers or nulls. Each record is parsed once
with the declared schema; the second, cheaper parse that tells a non-object
``rates`` from a bad quote runs only for records whose rates failed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxloom import schemas

# Accepted spellings of response.date: a bare calendar date, or a date-time
# with seconds optional, up to six fraction digits and a zone of Z or +hh:mm.
DATE_ONLY = r"^\d{4}-\d{2}-\d{2}\z"
DATE_TIME_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})\z"

# Reasons a record is refused, in the order they are checked.
RECORD_REASONS = ("null_value", "not_json", "no_rates", "bad_date", "bad_quote")
# Reasons a single tradable quote is refused.
QUOTE_REASONS = ("zero_quote", "rate_overflow")

RATE_LIMIT = 100_000


def iso_time(text: Column) -> Column:
    """Timestamp of an ISO-8601 date or zoned date-time; NULL for anything else."""
    candidate = (F.when(text.rlike(DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
                 .when(text.rlike(DATE_TIME_WITH_ZONE), text))
    return candidate.try_cast("timestamp")


STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def only_document(text: Column, schema: T.DataType) -> Column:
    """The one JSON object that the whole text consists of; NULL if it holds anything else.

    Read as an array's first element. The parser stops where the array ends, so a second
    element closes it: it carries the text's own checksum and is found only if the text
    before it is one whole object.
    """
    check = F.xxhash64(text).cast("string")
    end = F.concat(F.lit(',{"end":"'), check, F.lit('"}]'))
    read = F.from_json(F.concat(F.lit("["), text, end), T.ArrayType(schema), STRICT_JSON)
    # The lambda names the parsed array several times but parses once.
    single = F.transform(F.array(read), lambda found: F.when(
        (F.size(found) == 2) & (F.get(found, F.lit(1)).getItem("end") == check), F.get(found, F.lit(0))))
    return F.when(F.is_valid_utf8(text), F.get(single, F.lit(0)))


def decode(value: Column) -> Column:
    """The snapshot document of a binary or string payload, as a struct (NULL if not JSON)."""
    closed = T.StructType([*schemas.SNAPSHOT.fields, T.StructField("end", T.StringType())])
    return only_document(value.cast("string"), closed)


def is_json_object(text: Column) -> Column:
    """Whether the payload text is one JSON object and nothing else."""
    return only_document(text, T.MapType(T.StringType(), T.StringType())).isNotNull()


def rates_is_object(text: Column) -> Column:
    """Whether ``response.rates`` of the payload text is a JSON object."""
    raw = F.from_json(text, schemas.SNAPSHOT_RAW_RATES).getField("response").getField("rates")
    return F.coalesce(F.ltrim(raw).startswith("{"), F.lit(False))


def parsed_once(value: Column) -> Column:
    """The decoded document behind a generator, so it is computed once per record.

    Filters written on fields of a plain projection are pushed below it and
    would run ``from_json`` again for every reference; a one-element explode
    is a boundary they cannot cross.
    """
    return F.explode(F.array(decode(value)))


def last_value_per_key(rates: Column) -> Column:
    """The map with each repeated key kept once, with its last value.

    The JSON reader keeps every entry of a repeated key. Only maps whose key
    count shrinks under ``array_distinct`` pay for the filter, which drops an
    entry when the same key occurs again later in the object.
    """
    keys = F.map_keys(rates)
    entries = F.map_entries(rates)
    later = lambda e, i: F.exists(F.slice(entries, i + 2, F.size(entries)), lambda o: o.getField("key") == e.getField("key"))
    kept = F.filter(entries, lambda e, i: ~later(e, i))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), F.map_from_entries(kept)).otherwise(rates)


def text_only(value: Column) -> Column:
    """The text of a JSON value; NULL if the value is not text."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def snapshot_columns(doc: Column, value: Column) -> dict[str, Column]:
    """Named columns describing one payload from its decoded ``doc``: time, base, rates,
    accepted and the reason a refused record is refused."""
    text = value.cast("string")
    response = doc.getField("response")
    rates = last_value_per_key(response.getField("rates"))
    when = iso_time(response.getField("date"))
    # A quoted "NaN" parses as a float; no JSON number is NaN, so it is a bad quote.
    quotes_ok = rates.isNotNull() & ~F.exists(F.map_values(rates), lambda q: F.isnan(q))
    accepted = value.isNotNull() & response.isNotNull() & when.isNotNull() & quotes_ok
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(~is_json_object(text), F.lit("not_json"))
              .when(response.isNull() | (rates.isNull() & ~rates_is_object(text)), F.lit("no_rates"))
              .when(when.isNull(), F.lit("bad_date"))
              .when(~quotes_ok, F.lit("bad_quote")))
    return {
        "snapshot_time": F.when(accepted, when),
        "base": F.when(accepted, text_only(response.getField("base"))),
        "rates": F.when(accepted, rates),
        "accepted": accepted,
        "reason": F.when(~accepted, reason),
    }


def rate_from_quote(quote: Column, scale: Column) -> Column:
    """``scale / quote`` in double, rounded half-up to 8 places; NULL for a NULL or zero quote."""
    raw = F.when(quote != 0, scale.cast("double") / quote.cast("double"))
    return F.round(raw, 8)


def quote_reason(quote: Column, rate: Column) -> Column:
    """Why a tradable quote is refused: zero_quote, rate_overflow, or NULL when it is kept."""
    return (F.when(quote == 0, F.lit("zero_quote"))
            .when(F.abs(rate) >= F.lit(float(RATE_LIMIT)), F.lit("rate_overflow")))


def stored_rate(rate: Column) -> Column:
    """The rate as stored: decimal(13,8); NULL if it does not fit."""
    return rate.try_cast(schemas.DECIMAL_RATE)
