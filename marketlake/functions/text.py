"""Text cleanup expressions.

``trim`` in Spark only removes ASCII spaces; captured names also carry tabs,
newlines and Unicode spaces, so the helpers here strip every Unicode white
space character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    """Strip the text; empty results become null."""
    s = strip(col)
    return F.when(F.length(s) > 0, s)


def is_missing(col: Column) -> Column:
    """Null, or text that is empty after stripping, counts as missing."""
    return col.isNull() | (F.length(strip(col.cast("string"))) == 0)


def slug(col: Column) -> Column:
    """Identifier slug of one name part.

    Lower-case; runs of white space, ``_`` and ``-`` become one ``_``; any
    other character that is not a Unicode letter or digit is deleted;
    repeated ``_`` collapse and the ends are stripped.  An empty result is
    returned as an empty string so callers can report it.
    """
    s = F.lower(strip(col))
    s = F.regexp_replace(s, r"(?U)[\s_\-]+", "_")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_]", "")
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def category_slug(col: Column) -> Column:
    """Folder-safe category: non-ASCII-alphanumerics become ``_``, ends stripped.

    Runs are not collapsed; null or empty results become ``unknown``.
    """
    s = F.lower(strip(col))
    s = F.regexp_replace(s, r"[^A-Za-z0-9]", "_")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.when(s.isNull() | (F.length(s) == 0), F.lit("unknown")).otherwise(s)


def run_id_slug(col: Column) -> Column:
    """Storage form of a run id: stripped, lower-cased, spaces turned into ``-``.

    A blank run id cannot name a folder and raises an error when evaluated.
    """
    s = F.regexp_replace(F.lower(strip(col)), " ", "-")
    return F.when(
        s.isNull() | (F.length(s) == 0),
        F.raise_error(F.lit("run_id must not be blank")).cast("string"),
    ).otherwise(s)


def source_slug(col: Column) -> Column:
    """Marketplace name as stored in folders: stripped and lower-cased."""
    return F.lower(strip(col))
