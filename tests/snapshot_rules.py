"""Plain-Python statement of the snapshot rules, used as a brute-force check."""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

import numpy as np

DATE_ONLY = re.compile(r"\d{4}-\d{2}-\d{2}")
DATE_TIME = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})")


def _no_constants(name):
    raise ValueError(name)


def parse_time(text):
    if not isinstance(text, str):
        return None
    try:
        if DATE_ONLY.fullmatch(text):
            return datetime.fromisoformat(text + "T00:00:00+00:00").astimezone(timezone.utc).replace(tzinfo=None)
        if DATE_TIME.fullmatch(text):
            return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None
    return None


class _Pairs(dict):
    """A JSON object that also remembers every (key, value) pair, repeats included."""

    def __init__(self, pairs):
        super().__init__(pairs)
        self.pairs = pairs


def classify(value):
    """(reason, (time, base, rates)) of one payload; reason is None when accepted."""
    if value is None:
        return "null_value", None
    try:
        doc = json.loads(bytes(value).decode("utf-8"), parse_constant=_no_constants, object_pairs_hook=_Pairs)
    except (ValueError, UnicodeDecodeError):
        return "not_json", None
    if not isinstance(doc, dict):
        return "not_json", None
    resp = doc.get("response")
    if not isinstance(resp, dict) or not isinstance(resp.get("rates"), dict):
        return "no_rates", None
    when = parse_time(resp.get("date"))
    if when is None:
        return "bad_date", None
    rates = resp["rates"]
    # Every entry counts, also an earlier value of a repeated code.
    if any(q is not None and (isinstance(q, bool) or not isinstance(q, (int, float))) for _, q in rates.pairs):
        return "bad_quote", None
    base = resp.get("base") if isinstance(resp.get("base"), str) else None
    return None, (when, base, rates)


def rate(quote, scale):
    """(rate, reason) of one tradable quote."""
    if quote is None:
        return None, None
    q = float(np.float32(quote))
    if q == 0:
        return None, "zero_quote"
    if scale is None:
        return None, None
    r = Decimal(repr(scale / q)).quantize(Decimal("1e-8"), rounding=ROUND_HALF_UP)
    if r >= 100000:
        return None, "rate_overflow"
    return r, None
