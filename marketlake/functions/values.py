"""Typed observation values read from raw JSON and HTML price data.

Rules for JSON price rows:

* time: text is ISO 8601 (a zone-less time is UTC); a number is epoch
  seconds, or milliseconds when the source says so, or - for sources with an
  automatic unit - when the number is above 10^12;
* price: a number, or text reduced to its digits, ``.`` and ``-`` (so
  ``$1,234.50`` reads 1234.5); anything else cannot be read;
* volume: optional; a number truncated toward zero, or text without
  thousands commas read as a number and truncated; blank text cannot be read;
* currency: the row's own text (stripped, upper-cased), else a default.

Times outside years 1-9999 cannot be read.

A raw JSON value is handled as a pair: ``j``, its JSON text (``to_json`` of
the VARIANT, whose first character gives the type), and ``s``, its string
value.  Reading both once per value keeps the per-element work small.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import strip

# The form of nearly all times, which a cast reads as it is.
_USUAL_TIME = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)?$"
# Year, month, day, hour, minute, second, fraction and zone of an ISO 8601 date or time; year, week and day of a week date.
_ISO_PARTS = (
    r"^(\d{4})-?(\d\d)-?(\d\d)(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?)?"
    r"(Z|[+-]\d\d(?::?\d\d)?)?$"
)
_ISO_WEEK = r"^(\d{4})-?W(\d\d)(?:-?([1-7]))?(?![-\d])"
_PRICE_TEXT = r"^-?(\d+(\.\d*)?|\.\d+)$"
_NUMBER_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
_SPECIAL_FLOAT = r"(?i)^[+-]?(nan|inf|infinity)$"
_JSON_INTEGER = r"^-?\d+$"
_JSON_NUMBER = r"^-?\d"

MIN_MICROS = -62135596800 * 1_000_000
MAX_MICROS = 253402300799 * 1_000_000 + 999_999


def raw(v: Column) -> Column:
    """``struct(j, s)`` of a VARIANT value: its JSON text and its string value."""
    return F.struct(F.to_json(v).alias("j"), F.try_variant_get(v, "$", "string").alias("s"))


def is_text(j: Column) -> Column:
    return j.startswith('"')


def is_number(j: Column) -> Column:
    return j.rlike(_JSON_NUMBER)


def _bool_number(j: Column) -> Column:
    return F.when(j == "true", F.lit(1.0)).when(j == "false", F.lit(0.0))


def _number(j: Column) -> Column:
    return F.coalesce(F.when(is_number(j), j.try_cast("double")), _bool_number(j))


def _in_range(micros: Column) -> Column:
    return F.when((micros >= F.lit(MIN_MICROS)) & (micros <= F.lit(MAX_MICROS)), micros)


def _full_time(s: Column) -> Column:
    """Any ISO 8601 date or time written out in full, so that a cast reads it.

    Week dates become calendar dates first. Then parts are set apart, and hours,
    minutes and seconds that were left out become 00.
    """
    year, week, day = (F.regexp_extract(s, _ISO_WEEK, k) for k in (1, 2, 3))
    first_monday = F.date_sub(F.next_day(F.concat(year, F.lit("-01-04")).try_cast("date"), "MON"), 7)
    days = 7 * (week.try_cast("int") - 1) + F.coalesce(day.try_cast("int") - 1, F.lit(0))
    s = F.when(s.rlike(_ISO_WEEK), F.concat(F.date_add(first_monday, days).cast("string"), F.regexp_replace(s, _ISO_WEEK, ""))).otherwise(s)
    parts = F.regexp_replace(s, _ISO_PARTS, "$1-$2-$3 $4:$5:$6.$7#$8")
    return F.regexp_replace(F.regexp_replace(parts, r"(?<=[ :])(?=[:.])", "00"), r"\.?#", "")


def iso_timestamp(text: Column) -> Column:
    """ISO 8601 text to a timestamp (zone-less means UTC); null if unreadable.

    Dates and times may be written with or without ``-`` and ``:``, and times may
    leave out seconds or minutes. Days may be given by week (``2026-W13-3``).
    """
    s = strip(text)
    usual = F.when(s.rlike(_USUAL_TIME), s.try_cast("timestamp"))
    return usual.when(s.rlike(_ISO_PARTS) | s.rlike(_ISO_WEEK), _full_time(s).try_cast("timestamp"))


def timestamp_of_unit(j: Column, s: Column, unit: Column) -> Column:
    """Timestamp from a raw JSON time value: text is ISO 8601, numbers are epochs in ``unit``."""
    number = _number(j)
    in_milliseconds = (unit == "milliseconds") | ((unit == "auto") & (number > 1e12))
    micros = F.round(number * F.when(in_milliseconds, 1000.0).otherwise(1e6))
    return F.when(is_text(j), iso_timestamp(s)).otherwise(F.timestamp_micros(_in_range(micros.try_cast("bigint"))))


def price_value(j: Column, s: Column) -> Column:
    """Price from a raw JSON value: a number, or text keeping only digits, ``.`` and ``-``."""
    text = F.regexp_replace(s, r"[^0-9.\-]", "")
    return F.when(is_text(j), F.when(text.rlike(_PRICE_TEXT), text.try_cast("double"))).otherwise(_number(j))


def volume_value(j: Column, s: Column) -> Column:
    """``struct(present, value)`` of a raw JSON volume, truncated toward zero.

    ``present`` is false for a missing or null value; ``value`` is null when
    a present value cannot be read.
    """
    text = F.regexp_replace(strip(s), ",", "")
    from_text = F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double")).try_cast("bigint")
    from_number = F.when(j.rlike(_JSON_INTEGER), j.try_cast("bigint")).otherwise(_number(j).try_cast("bigint"))
    value = F.when(is_text(j), from_text).otherwise(from_number)
    present = j.isNotNull() & (j != "null")
    return F.struct(present.alias("present"), value.alias("value"))


def currency_value(j: Column, s: Column, default: Column) -> Column:
    """The row's currency text stripped and upper-cased, else ``default``."""
    return F.when(is_text(j), F.upper(strip(s))).otherwise(default)


def inline_number(j: Column, s: Column) -> Column:
    """A number, or number text without thousands commas (no other cleanup)."""
    text = F.regexp_replace(strip(s), ",", "")
    ok = text.rlike(_NUMBER_TEXT) | text.rlike(_SPECIAL_FLOAT)
    return F.when(is_text(j), F.when(ok, text.try_cast("double"))).otherwise(_number(j))


def inline_timestamp(j: Column, s: Column) -> Column:
    """Time text like ``Mar 25 2026 01: +0``: the part before `` +`` read as month, day, year, hour (UTC)."""
    head = strip(F.regexp_replace(s, r"(?s) \+.*$", ""))
    return F.when(is_text(j), F.try_to_timestamp(head, F.lit("MMM d yyyy H:")))
