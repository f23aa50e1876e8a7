"""Column helpers for the bank's free-text enums and wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The wall-clock epoch, parsed from text so no time zone takes part.
_EPOCH = "1970-01-01 00:00:00"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trimmed, lower-cased text: how enum-like columns are compared."""
    return F.lower(F.trim(_col(c)))


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock (NTZ) timestamp.

    Computed as a difference of two wall-clock values, so the session time
    zone plays no part.
    """
    return F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock (NTZ) timestamp."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))


def int_div(c: str | Column, n: int) -> Column:
    """Floor of ``c / n`` for integers, computed exactly in integer arithmetic."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def txn_date(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(ts))


# Older alert type names and the names the alert writer uses for them.
ALERT_TYPE_ALIASES = {"amount": "suspicious_amount", "geo": "geo_anomaly"}


def alert_type_name(c: str | Column) -> Column:
    """Alert type trimmed and lower-cased, older names mapped to current ones."""
    n = norm(c)
    out = n
    for old, new in ALERT_TYPE_ALIASES.items():
        out = F.when(n == old, F.lit(new)).otherwise(out)
    return out


def is_json(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else; null for null.

    Inside an array, before another element, trailing text breaks the array and a
    value that closes it early changes its length. Inside an object, a list that
    closes early breaks the object; no text closes both.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", options)
    member = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"g":0}')), "v string, g int", options)
    return F.when(text.isNotNull(), F.coalesce((F.size(parsed) == 2) & (member["g"] == 0), F.lit(False)))
