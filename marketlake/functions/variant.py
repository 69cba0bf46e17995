"""Reading loosely typed JSON values held in VARIANT columns.

Captured payloads mix types freely (an id may be a number in one listing and
text in the next), so values are read by their runtime JSON type, the way
the capture tools produced them:

* loose text: text is stripped and blank becomes null, integers become
  their digits, booleans become ``True``/``False``, anything else is null;
* truthiness: false, null, zero, empty text and empty containers are false;
* loose numbers: numbers pass, text loses thousands commas and must read as
  a number, anything else is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import blank_to_null, strip

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
_SPECIAL_FLOAT = r"(?i)^[+-]?(nan|inf|infinity)$"


def vtype(v: Column) -> Column:
    """Runtime JSON type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>``...)."""
    return F.schema_of_variant(v)


def field(v: Column, key: str) -> Column:
    """Variant value under one object key (SQL null when absent)."""
    escaped = key.replace("'", "\\'")
    return F.try_variant_get(v, f"$['{escaped}']", "variant")


def is_integer_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$")


def is_number_type(t: Column) -> Column:
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL(")


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def loose_text(v: Column) -> Column:
    """Text value of a JSON scalar under the loose-text rule (see module doc)."""
    t = vtype(v)
    return (
        F.when(t == "STRING", blank_to_null(as_string(v)))
        .when(is_integer_type(t), as_string(v))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), "True").otherwise("False"))
    )


def first_text(v: Column, keys: tuple[str, ...]) -> Column:
    """First present loose-text value among ``keys`` of an object."""
    return F.coalesce(*[loose_text(field(v, k)) for k in keys])


def named_text(v: Column) -> Column:
    """A value given either as text or as an object with a ``name`` key."""
    return F.coalesce(loose_text(v), F.when(is_object(v), loose_text(field(v, "name"))))


def truthy(v: Column) -> Column:
    """Truthiness of a JSON value (missing is false; the text ``"false"`` is true)."""
    t = vtype(v)
    return F.coalesce(
        F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
        .when(is_number_type(t), F.try_variant_get(v, "$", "double") != 0)
        .when(t == "STRING", F.length(as_string(v)) > 0)
        .when(t.startswith("ARRAY"), F.size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .when(t.startswith("OBJECT"), t != "OBJECT<>"),
        F.lit(False),
    )


def number_from_text(s: Column) -> Column:
    """Read number text (thousands commas removed); unreadable text is null."""
    cleaned = F.regexp_replace(strip(s), ",", "")
    ok = cleaned.rlike(_NUMBER_TEXT) | cleaned.rlike(_SPECIAL_FLOAT)
    return F.when(ok, cleaned.try_cast("double"))


def loose_number(v: Column) -> Column:
    """Float value of a JSON number, or of number text; otherwise null."""
    t = vtype(v)
    return (
        F.when(is_number_type(t), F.try_variant_get(v, "$", "double"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), 1.0).otherwise(0.0))
        .when(t == "STRING", number_from_text(as_string(v)))
    )
