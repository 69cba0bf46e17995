"""Catalog jobs: merging item records, backfilling, and the canonical catalog.

"First" always means input order, carried as an explicit sortable ``order``
column (a struct); it is created where the input is read and is never
derived from row positions after a shuffle, so results do not depend on
partitioning.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.names import with_item_id, with_parsed_name
from marketlake.functions.text import is_missing, strip
from marketlake.functions.variant import field, first_text, is_object
from marketlake.schemas import CATALOG_COLUMNS, RECORD_COLUMNS, SOURCES
from marketlake.sources.dumps import explode_listings, listing_array

# How many of each source's newest dumps are searched for listings, step by step, before all are.
SEARCHED_DUMPS: tuple[int, ...] = (1, 8, 64, 512)


def _present(c: Column, dtype: str) -> Column:
    if dtype == "string":
        return ~is_missing(c)
    return c.isNotNull()


def merge_records(records: DataFrame, order: str = "order", columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """One row per canonical id; each column takes its first present value in ``order``.

    Missing means null or blank text; ``false``, ``0`` and ``0.0`` are
    present, so a first ``false`` flag is never replaced by a later ``true``.
    Rows with a null or blank id are dropped.  The aggregation is partial
    (combined map-side) and independent of partitioning; merging a merged
    table changes nothing.
    """
    id_col = "canonical_item_id"
    types = dict(records.dtypes)
    aggs = [F.max(is_missing(F.col(id_col)).cast("int")).alias("_no_id")]
    for c in columns:
        if c == id_col:
            continue
        present = _present(F.col(c), types[c])
        aggs.append(F.min_by(F.col(c), F.when(present, F.col(order))).alias(c))
    # Rows without an id are grouped too and dropped after aggregation: a
    # filter on the derived id before it would be pushed down and inlined
    # into every upstream projection.
    merged = records.groupBy(id_col).agg(*aggs)
    return merged.where(F.col("_no_id") == 0).select(*columns)


def listing_order() -> Column:
    """Input order of listing records: capture time, dump, position."""
    return F.struct(
        F.lit(0).alias("part"),
        F.col("captured_at_utc").alias("at"),
        F.col("dump_id").cast("bigint").alias("id"),
        F.col("position").cast("int").alias("pos"),
    )


def merged_order() -> Column:
    """Input order of already merged listing records, before all reference records."""
    return F.struct(
        F.lit(0).alias("part"),
        F.lit(None).cast("timestamp").alias("at"),
        F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("int").alias("pos"),
    )


def external_order() -> Column:
    """Input order of reference records, after all listing records."""
    return F.struct(
        F.lit(1).alias("part"),
        F.lit(None).cast("timestamp").alias("at"),
        F.col("payload_id").cast("bigint").alias("id"),
        F.col("position").cast("int").alias("pos"),
    )


def backfill_catalog(listing_records: DataFrame, external_records: DataFrame, low_types: DataFrame) -> DataFrame:
    """Listing records plus reference records of low-volume types, merged once more.

    Listing values come first in the order, so an external value only fills
    a gap or adds a new id.  ``low_types`` holds the ``object_type`` values to
    backfill; it is applied as a semi-join.
    """
    ext = external_records.join(low_types.select("object_type"), "object_type", "left_semi")
    both = listing_records.select(*RECORD_COLUMNS, "order").unionByName(ext.select(*RECORD_COLUMNS, "order"))
    return merge_records(both)


def latest_dumps(pages: DataFrame) -> DataFrame:
    """Newest usable dump per source: greatest capture time, then greatest id.

    Usable means status 200 and valid JSON.
    """
    usable = pages.where((F.col("status_code") == 200) & F.col("valid"))
    ordering = F.struct(F.col("captured_at_utc"), F.col("dump_id"))
    return usable.groupBy("source").agg(
        F.max_by(F.struct("dump_id", "captured_at_utc"), ordering).alias("_d")
    ).select("source", F.col("_d.dump_id").alias("dump_id"), F.col("_d.captured_at_utc").alias("captured_at_utc"))


def usable_catalog_files(files: DataFrame) -> DataFrame:
    """Catalog files that can be read: JSON or CSV, and not a summary report."""
    return files.where(F.col("file_format").isin("json", "csv") & ~F.col("file_name").endswith("_summary.json"))


def latest_catalog_file(files: DataFrame) -> DataFrame:
    """The newest usable catalog file: greatest write time, then greatest name."""
    ordering = F.struct(F.col("written_at_utc"), F.col("file_name"))
    return usable_catalog_files(files).agg(F.max_by(F.struct("file_id", "written_at_utc"), ordering).alias("_f")).where(
        F.col("_f").isNotNull()
    ).select(F.col("_f.file_id").alias("file_id"), F.col("_f.written_at_utc").alias("written_at_utc"))


def latest_snapshot(pages: DataFrame, files: DataFrame) -> DataFrame:
    """The inputs of the next stage: newest dump per source and the newest catalog file."""
    dumps = latest_dumps(pages).select(
        F.lit("dump").alias("kind"), "source", F.col("dump_id").alias("id"), F.col("captured_at_utc").alias("at")
    )
    catalog = latest_catalog_file(files).select(
        F.lit("catalog").alias("kind"),
        F.lit(None).cast("string").alias("source"),
        F.col("file_id").alias("id"),
        F.col("written_at_utc").alias("at"),
    )
    return dumps.unionByName(catalog)


# Name keys of a listing for the canonical catalog, listing first, then item.
CATALOG_NAME_KEYS: tuple[str, ...] = ("market_hash_name", "item_name", "name", "marketName")
# Listing key fields stored as the marketplace's key for an item.
CATALOG_KEY_FIELDS: tuple[str, ...] = ("id", "listing_id", "asset_id", "item_id")


def build_catalog(listings: DataFrame) -> DataFrame:
    """Canonical catalog: one row per id from the first listing, keyed by the last listing id.

    ``listings`` holds ``source``, ``dump_id``, ``position`` and ``listing``
    (VARIANT).  Order is source, dump, position.  Nameless listings are
    dropped.  Attributes come from the first listing of an id; the
    marketplace key is the last listing's id that has one.
    """
    listing = F.col("listing")
    item = F.when(is_object(field(listing, "item")), field(listing, "item"))
    name = F.coalesce(first_text(listing, CATALOG_NAME_KEYS), first_text(item, CATALOG_NAME_KEYS))
    key = F.coalesce(first_text(listing, CATALOG_KEY_FIELDS), first_text(item, CATALOG_KEY_FIELDS))
    df = listings.select(
        F.struct(F.col("source"), F.col("dump_id"), F.col("position")).alias("order"),
        name.alias("name"),
        key.alias("key"),
    )
    df = with_parsed_name(df, "name", prefix="_p_")
    df = with_item_id(
        df,
        F.lit("weapon"),
        F.lit(None).cast("string"),
        F.col("_p_weapon"),
        F.col("_p_skin"),
        F.col("_p_wear"),
        F.col("_p_is_stattrak"),
        F.col("_p_is_souvenir"),
    )
    # A name without a weapon or skin, such as a bare wear, gives no id here.
    named = F.col("name").isNotNull() & (F.length("_p_weapon") > 0) & (F.length("_p_skin") > 0)
    df = df.withColumn("canonical_item_id", F.when(named, F.col("canonical_item_id")))
    first = F.struct(
        F.col("_p_weapon").alias("weapon"),
        F.col("_p_skin").alias("skin_name"),
        F.col("_p_wear").alias("wear"),
        F.col("_p_is_stattrak").alias("is_stattrak"),
        F.col("_p_is_souvenir").alias("is_souvenir"),
        F.col("name").alias("name"),
    )
    merged = df.groupBy("canonical_item_id").agg(
        F.max(F.col("canonical_item_id").isNull().cast("int")).alias("_no_id"),
        F.min_by(first, F.col("order")).alias("_first"),
        F.max_by(F.col("key"), F.when(F.col("key").isNotNull(), F.col("order"))).alias("_key"),
    )
    # Nameless listings and empty slugs share the null id and are dropped
    # after aggregation (see merge_records for why not before).
    return merged.where(F.col("_no_id") == 0).select(
        "canonical_item_id",
        F.col("_first.weapon").alias("weapon"),
        F.col("_first.skin_name").alias("skin_name"),
        F.col("_first.wear").alias("wear"),
        F.col("_first.is_stattrak").alias("is_stattrak"),
        F.col("_first.is_souvenir").alias("is_souvenir"),
        F.lit(None).cast("string").alias("rarity"),
        F.lit(None).cast("string").alias("collection"),
        F.when(F.col("_key").isNotNull(), F.create_map(F.lit("csfloat"), F.col("_key")))
        .otherwise(F.create_map().cast("map<string,string>"))
        .alias("source_keys"),
        F.create_map(F.lit("raw_market_name"), F.col("_first.name")).alias("metadata"),
    )


# Rule names of the catalog item contract, in report order.
CATALOG_RULES: tuple[str, ...] = ("id_format", "weapon_required", "skin_required", "source_keys_known")


def validate_catalog(catalog: DataFrame) -> DataFrame:
    """Add ``valid`` and ``reasons`` (failed catalog rules, in rule order)."""
    ident = strip(F.col("canonical_item_id"))
    id_ok = F.coalesce((F.length(ident) >= 3) & ~ident.rlike(r"(?U)\s"), F.lit(False))
    weapon_ok = F.coalesce(F.length(strip(F.col("weapon"))) > 0, F.lit(False))
    skin_ok = F.coalesce(F.length(strip(F.col("skin_name"))) > 0, F.lit(False))
    keys_ok = F.coalesce(
        F.forall(F.map_keys(F.col("source_keys")), lambda k: k.isin(*SOURCES)), F.lit(True)
    )
    reasons = F.array_compact(
        F.array(
            F.when(~id_ok, F.lit("id_format")),
            F.when(~weapon_ok, F.lit("weapon_required")),
            F.when(~skin_ok, F.lit("skin_required")),
            F.when(~keys_ok, F.lit("source_keys_known")),
        )
    )
    return catalog.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def newest_listing_dumps(pages: DataFrame) -> list[int]:
    """For each source, the newest successfully captured dump that gives any listing.

    The search goes from the newest dumps to older ones, eight times as many in each
    step, and ends when every source has its dump. So most pages are never
    parsed. Only sources without a listing in their last few hundred dumps are
    searched whole.
    """
    ok = pages.where(F.col("status_code") == 200)
    newest = Window.partitionBy("source").orderBy(F.desc("captured_at_utc"), F.desc("dump_id"))
    aged = ok.select("source", "dump_id", F.row_number().over(newest).alias("age"))
    gives_listing = F.exists(listing_array(F.col("doc"), F.col("doc_text")), is_object)
    found: dict[str, int] = {}

    def search(part: DataFrame) -> None:
        best = part.where(gives_listing).groupBy("source").agg(F.max(F.struct("captured_at_utc", "dump_id"))["dump_id"].alias("dump_id"))
        found.update({r["source"]: r["dump_id"] for r in best.collect()})  # a row for each source

    for most in SEARCHED_DUMPS:
        left = aged.where((F.col("age") <= most) & ~F.col("source").isin(list(found))).select("dump_id")
        ids = [r["dump_id"] for r in left.collect()]
        if not ids:
            return sorted(found.values())
        search(ok.where(F.col("dump_id").isin(ids)))
    search(ok.where(~F.col("source").isin(list(found))))
    return sorted(found.values())


def catalog_from_pages(pages: DataFrame) -> DataFrame:
    """Canonical catalog from each source's newest dump with listings."""
    picked = pages.where(F.col("dump_id").isin(newest_listing_dumps(pages)))
    return build_catalog(explode_listings(picked, keep=("source",))).select(*CATALOG_COLUMNS)
