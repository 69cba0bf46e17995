"""Listing-level jobs: names, item types, families, collections, ids and records.

Input is a listing table with ``dump_id``, ``position`` and ``listing`` (the
listing object as VARIANT), as produced by
:func:`marketlake.sources.dumps.explode_listings`.  Derived values are added
in successive projections, so each intermediate text is computed once per
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.names import (
    collection_from_description,
    weapon_family,
    with_classification,
    with_item_id,
    with_parsed_name,
)
from marketlake.functions.variant import field, first_text, is_object, loose_number, loose_text, truthy
from marketlake.schemas import RECORD_COLUMNS

NAME_KEYS: tuple[str, ...] = ("market_hash_name", "name", "item_name")
COLLECTION_KEYS: tuple[str, ...] = ("collection", "collection_name", "set_name", "set")


def with_item(listings: DataFrame) -> DataFrame:
    """Add ``_item`` (the listing's ``item`` object) and ``market_name``.

    The market name is the first non-blank of market_hash_name, name and
    item_name on the item, then on the listing.
    """
    item = field(F.col("listing"), "item")
    out = listings.withColumn("_item", F.when(is_object(item), item))
    return out.withColumn(
        "market_name", F.coalesce(first_text(F.col("_item"), NAME_KEYS), first_text(F.col("listing"), NAME_KEYS))
    )


def split_item_names(listings: DataFrame) -> DataFrame:
    """Weapon, skin, wear and StatTrak/Souvenir flags parsed from each listing's name."""
    df = with_parsed_name(with_item(listings), "market_name")
    return df.select("dump_id", "position", "market_name", "weapon", "skin", "wear", "is_stattrak", "is_souvenir")


def _classified(listings: DataFrame) -> DataFrame:
    df = with_item(listings)
    item = F.col("_item")
    df = df.withColumn("_given_item_name", loose_text(field(item, "item_name")))
    df = df.withColumn("_given_type_name", loose_text(field(item, "type_name")))
    return with_classification(df, F.col("market_name"), F.col("_given_item_name"), F.col("_given_type_name"))


def classify_items(listings: DataFrame) -> DataFrame:
    """Item type (one of nine) and subtype of each listing."""
    return _classified(listings).select("dump_id", "position", "object_type", "object_subtype")


def assign_weapon_families(listings: DataFrame) -> DataFrame:
    """Weapon family of each weapon listing, from its parsed weapon name."""
    df = with_parsed_name(_classified(listings).where(F.col("object_type") == "weapon"), "market_name")
    return df.select("dump_id", "position", "weapon", weapon_family(F.col("weapon")).alias("weapon_family"))


def collection_of(item: Column) -> Column:
    """Collection from the item's explicit fields, else from its description text."""
    explicit = first_text(item, COLLECTION_KEYS)
    return F.coalesce(explicit, collection_from_description(loose_text(field(item, "description"))))


def resolve_collections(listings: DataFrame) -> DataFrame:
    """Collection of each listing, from explicit fields or description text."""
    df = with_item(listings)
    return df.select("dump_id", "position", collection_of(F.col("_item")).alias("collection"))


def records(listings: DataFrame) -> DataFrame:
    """Item record fields of each listing (see :func:`normalize_listings`), plus ``id_error``."""
    df = with_item(listings)
    item = F.col("_item")
    listing = F.col("listing")
    df = df.select(
        "*",
        F.col("market_name").alias("market_hash_name"),
        F.coalesce(first_text(item, ("item_name", "name")), F.col("market_name")).alias("item_name"),
        first_text(item, ("type_name", "type")).alias("type_name"),
        loose_text(field(item, "wear_name")).alias("_wear_name"),
        first_text(item, ("rarity_name", "rarity")).alias("rarity"),
        collection_of(item).alias("collection"),
        first_text(listing, ("id", "listing_id")).alias("listing_id"),
        first_text(item, ("asset_id", "item_id", "id")).alias("asset_id"),
        loose_number(field(listing, "price")).alias("sample_price"),
        loose_text(field(item, "type")).alias("raw_type"),
        loose_text(field(item, "item_name")).alias("_given_item_name"),
        loose_text(field(item, "type_name")).alias("_given_type_name"),
        truthy(field(item, "is_stattrak")).alias("_item_stattrak"),
        truthy(field(item, "is_souvenir")).alias("_item_souvenir"),
    )
    df = with_parsed_name(df, "market_name", prefix="_p_")
    # Types come from the same inputs as classify_items: the market name and
    # the item's own item_name and type_name, not the filled-in columns.
    df = with_classification(df, F.col("market_name"), F.col("_given_item_name"), F.col("_given_type_name"))
    is_weapon = F.col("object_type") == "weapon"
    df = df.select(
        "*",
        F.when(is_weapon, F.col("type_name")).alias("weapon_type"),
        F.when(is_weapon, F.col("_p_weapon")).alias("weapon_name"),
        F.when(is_weapon, F.col("_p_skin")).alias("skin_name"),
        F.coalesce(F.col("_wear_name"), F.col("_p_wear")).alias("wear"),
        (F.col("_item_stattrak") | F.col("_p_is_stattrak")).alias("is_stattrak"),
        (F.col("_item_souvenir") | F.col("_p_is_souvenir")).alias("is_souvenir"),
    )
    df = df.withColumn("weapon_family", F.when(is_weapon, weapon_family(F.col("weapon_name"))))
    df = with_item_id(
        df,
        F.col("object_type"),
        F.col("item_name"),
        F.col("weapon_name"),
        F.col("skin_name"),
        F.col("wear"),
        F.col("is_stattrak"),
        F.col("is_souvenir"),
    )
    return df.withColumn("source", F.lit("csfloat")).withColumn("sample_currency", F.lit("USD"))


def assign_item_ids(listings: DataFrame) -> DataFrame:
    """Cross-source canonical id of each listing, with ``empty_slug`` errors."""
    return records(listings).select("dump_id", "position", "canonical_item_id", F.col("id_error").alias("error"))


def normalize_listings(listings: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """21-column item record of each discovered listing (nameless listings kept).

    Text values follow the loose-text rule; the wear is the item's own
    ``wear_name`` when given, else the one parsed from the name; flags are
    the item's flag (truthy) or the parsed prefix.  Weapon columns are only
    filled for weapons.  ``sample_price`` is the listing price as given.
    """
    return records(listings).select("dump_id", "position", *keep, *RECORD_COLUMNS)
