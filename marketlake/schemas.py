"""Column lists and fixed vocabularies shared by the jobs."""

from __future__ import annotations

# The five marketplaces whose responses the jobs understand, in their
# canonical order (an empty selection means all of them, in this order).
SOURCES: tuple[str, ...] = ("steam", "steamdt", "buff163", "csmoney", "csfloat")

# Price bases accepted by the history contract.
PRICE_BASES: tuple[str, ...] = ("listing", "sale")

# A price series: one marketplace's prices for one item in one currency.
SERIES_KEY: tuple[str, ...] = ("source", "canonical_item_id", "currency", "price_basis")

# An observation: one point of a series.
OBSERVATION_KEY: tuple[str, ...] = ("timestamp_utc",) + SERIES_KEY

# Columns of a stored history row, in output order.
HISTORY_COLUMNS: tuple[str, ...] = (
    "run_id",
    "seq",
    "timestamp_utc",
    "source",
    "canonical_item_id",
    "price",
    "currency",
    "price_basis",
    "volume",
    "availability",
    "object_type",
    "object_subtype",
    "type_name",
)

# Item record produced by discovery, in output order.
RECORD_COLUMNS: tuple[str, ...] = (
    "canonical_item_id",
    "source",
    "object_type",
    "object_subtype",
    "type_name",
    "market_hash_name",
    "item_name",
    "weapon_type",
    "weapon_family",
    "weapon_name",
    "skin_name",
    "wear",
    "rarity",
    "collection",
    "is_stattrak",
    "is_souvenir",
    "listing_id",
    "asset_id",
    "sample_price",
    "sample_currency",
    "raw_type",
)

# Canonical catalog row, in output order.
CATALOG_COLUMNS: tuple[str, ...] = (
    "canonical_item_id",
    "weapon",
    "skin_name",
    "wear",
    "is_stattrak",
    "is_souvenir",
    "rarity",
    "collection",
    "source_keys",
    "metadata",
)

# Price point parsed from a response, in output order.
POINT_COLUMNS: tuple[str, ...] = (
    "response_id",
    "run_id",
    "source",
    "item_id",
    "position",
    "timestamp_utc",
    "price",
    "volume",
    "currency",
)

# Price-lookup target, in output order.
TARGET_COLUMNS: tuple[str, ...] = (
    "file_id",
    "row_number",
    "item_id",
    "market_hash_name",
    "canonical_item_id",
    "currency",
    "object_type",
    "object_subtype",
    "type_name",
    "weapon_type",
    "weapon_family",
)

# Raw history with the catalog context of the priced items, in output order.
CONTEXT_HISTORY_COLUMNS: tuple[str, ...] = (
    "run_id",
    "timestamp_utc",
    "source",
    "canonical_item_id",
    "price",
    "currency",
    "price_basis",
    "volume",
    "availability",
    "object_type",
    "object_subtype",
    "type_name",
    "response_id",
    "position",
)
