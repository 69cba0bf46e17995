"""Captured listing pages: unwrapping envelopes and finding the listing arrays.

A captured page is JSON text.  Most are envelopes whose ``payload`` key holds
the marketplace's document; some are the bare document.  The listings are an
array found at the root, under one of a few well-known keys, or deeper in the
document.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from marketlake.functions.text import source_slug
from marketlake.functions.variant import field, is_object

# Keys checked, in order, for the listing array of a document.
LISTING_KEYS: tuple[str, ...] = ("data", "items", "results", "listings")

# The search for nested arrays runs in Python workers; ship its code with the
# task so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_dumps(dumps: DataFrame) -> DataFrame:
    """Unwrap each captured page.

    Adds ``doc`` (VARIANT of the document: the envelope's ``payload`` value
    when the page is an object with that key, else the whole page),
    ``doc_text`` (the same document as text in its original key order),
    ``document`` (canonical JSON text, null for invalid JSON or a null
    payload) and ``valid`` (whether the page parsed).  The source name is
    stripped and lower-cased.
    """
    out = dumps.withColumn("_parsed", F.try_parse_json(F.col("payload")))
    parsed = F.col("_parsed")
    payload_value = field(parsed, "payload")
    wrapped = is_object(parsed) & payload_value.isNotNull()
    out = out.withColumn("valid", parsed.isNotNull())
    out = out.withColumn("doc", F.when(wrapped, payload_value).otherwise(parsed))
    out = out.withColumn(
        "doc_text",
        F.when(wrapped, F.get_json_object(F.col("payload"), "$.payload")).when(parsed.isNotNull(), F.col("payload")),
    )
    out = out.withColumn(
        "document",
        F.when(F.col("doc").isNotNull() & ~F.is_variant_null(F.col("doc")), F.to_json(F.col("doc"))),
    )
    out = out.withColumn("source", source_slug(F.col("source")))
    return out.drop("_parsed")


@pandas_udf(StringType())
def nested_array(texts: pd.Series) -> pd.Series:
    """The first non-empty array among an object's values, depth-first in document order, as JSON text."""

    def search(text: str | None) -> str | None:
        left = [json.loads(text)] if text else []
        while left:
            value = left.pop()
            if isinstance(value, list) and value:
                return json.dumps(value, ensure_ascii=False)
            if isinstance(value, dict):
                left.extend(reversed(value.values()))
        return None

    return texts.map(search)


def listing_array(doc: Column, doc_text: Column) -> Column:
    """The listing array of a document as ``array<variant>`` (null when there is none).

    The root array; else the first of the well-known keys whose value is an
    array (even an empty one); else the first non-empty array found searching
    the object's values depth-first in document order.
    """
    named = F.coalesce(*[F.try_variant_get(doc, f"$.{k}", "array<variant>") for k in LISTING_KEYS])
    root = F.try_variant_get(doc, "$", "array<variant>")
    # Only the rare page without a root or well-known array is searched.
    unusual = F.when(root.isNull() & named.isNull() & is_object(doc), doc_text)
    searched = F.try_variant_get(F.try_parse_json(nested_array(unusual)), "$", "array<variant>")
    return F.coalesce(root, named, searched)


def explode_listings(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per listing object of each unwrapped page (output of :func:`read_dumps`).

    ``position`` is the 0-based index in the listing array; elements that
    are not objects are skipped but keep their place in the count.
    ``listing`` is the element as VARIANT.
    """
    arr = listing_array(F.col("doc"), F.col("doc_text"))
    exploded = pages.select("dump_id", *keep, F.posexplode(arr).alias("position", "listing"))
    return exploded.where(is_object(F.col("listing")))


def data_listings(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Listings of the ``data`` array only, the layout of discovery pages."""
    arr = F.try_variant_get(F.col("doc"), "$.data", "array<variant>")
    exploded = pages.select("dump_id", *keep, F.posexplode(arr).alias("position", "listing"))
    return exploded.where(is_object(F.col("listing")))
