"""All catalog files taken together: the master catalog, file differences and missing prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import blank_to_null, strip
from marketlake.schemas import SOURCES
from marketlake.sources.catalog_files import FLAG_FIELDS, MAP_FIELDS, TEXT_FIELDS, read_catalog

ATTRIBUTES: tuple[str, ...] = (
    "market_hash_name",
    "item_name",
    "object_type",
    "object_subtype",
    "type_name",
    "weapon_type",
    "weapon_family",
    "weapon",
    "skin_name",
    "wear",
    "rarity",
    "collection",
    "is_stattrak",
    "is_souvenir",
    "listing_id",
)


def _known_entries(entries: Column) -> Column:
    return F.map_filter(F.transform_values(entries, lambda _, v: blank_to_null(v)), lambda _, v: v.isNotNull())


def item_rows(files: DataFrame) -> DataFrame:
    """Rows with an item id of all catalog files, text trimmed and blanks null, with the file's name and time."""
    catalogs = files.where(F.col("file_format").isin("json", "csv") & ~F.col("file_name").endswith("_summary.json"))
    rows = read_catalog(catalogs).where("error is null")
    clean = rows.select(
        "file_id",
        "row_number",
        *[blank_to_null(F.col(c)).alias(c) for c in TEXT_FIELDS],
        *FLAG_FIELDS,
        *[_known_entries(F.col(c)).alias(c) for c in MAP_FIELDS],
    ).where("canonical_item_id is not null")
    return clean.join(catalogs.select("file_id", "file_name", "written_at_utc"), "file_id")


def master_catalog(rows: DataFrame) -> DataFrame:
    """One row per item: every attribute, and every marketplace key, has its newest known value.

    Rows are first reduced per item and marketplace key, with the attributes
    in a group of their own, so files are read once and an item listed in all
    of them is merged from partial results.
    """
    age = F.struct("written_at_utc", "file_name", "file_id", -F.col("row_number"))
    keys = F.concat(F.array(F.lit(None).cast("string")), F.map_keys("source_keys"))
    parts = rows.withColumn(
        "market_hash_name", F.coalesce(F.col("metadata")["raw_market_name"], "market_hash_name")
    ).withColumn("_key", F.explode(keys))
    of_item = F.col("_key").isNull()

    def newest(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), age))

    merged = parts.groupBy("canonical_item_id", "_key").agg(
        *[newest(F.when(of_item, F.col(c))).alias(c) for c in ATTRIBUTES],
        newest(F.col("source_keys")[F.col("_key")]).alias("_value"),
        F.min("written_at_utc").alias("first_seen"),
        F.max("written_at_utc").alias("last_seen"),
        F.count_distinct("file_id").alias("files"),
    )
    entry = F.when(~of_item, F.struct("_key", "_value"))
    return merged.groupBy("canonical_item_id").agg(
        *[F.max(c).alias(c) for c in ATTRIBUTES],
        F.map_from_entries(F.array_sort(F.collect_list(entry))).alias("source_keys"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("files").alias("files"),
    )


def file_items(rows: DataFrame) -> DataFrame:
    """The items of each file (the first row of an id counts) with their known fields as a map of text."""
    plain = [c for c in (*TEXT_FIELDS, *FLAG_FIELDS) if c != "canonical_item_id"]
    named = F.create_map(*[x for c in plain for x in (F.lit(c), F.col(c).cast("string"))])

    def prefixed(name: str) -> Column:
        return F.transform_keys(F.col(name), lambda k, _: F.concat(F.lit(f"{name}."), k))

    fields = F.map_concat(F.map_filter(named, lambda _, v: v.isNotNull()), *[prefixed(c) for c in MAP_FIELDS])
    return rows.groupBy("file_id", "canonical_item_id").agg(
        F.min_by(fields, "row_number").alias("fields"),
        F.bool_or(F.col("object_type").isNotNull()).alias("typed"),
        F.first("file_name").alias("file_name"),
        F.first("written_at_utc").alias("written_at_utc"),
    )


def successive_files(items: DataFrame) -> DataFrame:
    """Each file with the one before it of its kind: discovery files know item types, canonical ones don't.

    The window runs over one narrow row per file.
    """
    files = items.groupBy("file_id", "file_name", "written_at_utc").agg(F.bool_or("typed").alias("typed"))
    order = Window.partitionBy("typed").orderBy("written_at_utc", "file_name", "file_id")
    return files.select("file_id", F.lag("file_id").over(order).alias("previous_file_id"))


def catalog_diff(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Items added, removed or changed in each file of ``pairs`` against its previous file."""
    nothing = F.lit(None).cast("map<string,string>")
    columns = ["file_id", "previous_file_id", "canonical_item_id"]
    new = items.join(pairs, "file_id").select(*columns, nothing.alias("_old"), F.col("fields").alias("_new"))
    old = (
        items.withColumnRenamed("file_id", "previous_file_id")
        .join(pairs, "previous_file_id")
        .select(*columns, F.col("fields").alias("_old"), nothing.alias("_new"))
    )
    both = new.unionByName(old).groupBy(*columns).agg(
        F.first("_old", ignorenulls=True).alias("_old"), F.first("_new", ignorenulls=True).alias("_new")
    )
    empty = F.create_map().cast("map<string,string>")

    def differing(side: str, other: str) -> Column:
        there = F.coalesce(other, empty)
        return F.map_filter(F.coalesce(side, empty), lambda k, v: ~v.eqNullSafe(there[k]))

    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return both.select(
        *columns,
        change.alias("change"),
        differing("_old", "_new").alias("before"),
        differing("_new", "_old").alias("after"),
    ).where((F.col("change") != "changed") | (F.size("before") > 0) | (F.size("after") > 0))


def extraction_backlog(
    master: DataFrame, observations: DataFrame, max_age_days: int = 7, as_of: dt.datetime | None = None
) -> DataFrame:
    """Items without a price of the last ``max_age_days`` days, per marketplace.

    ``observations`` are valid history rows.  Age counts from ``as_of`` (later
    rows are ignored), by default from the newest observation of all.
    """
    known = observations if as_of is None else observations.where(F.col("timestamp_utc") <= F.lit(as_of))
    seen = known.groupBy(strip(F.col("canonical_item_id")).alias("canonical_item_id"), "source").agg(
        F.max("timestamp_utc").alias("last_seen")
    )
    now = seen.agg(F.max("last_seen")).scalar() if as_of is None else F.lit(as_of)
    wanted = master.select(
        "canonical_item_id",
        F.explode(F.array(*[F.lit(s) for s in SOURCES])).alias("source"),
        F.coalesce(F.col("source_keys")["csfloat"], "listing_id", "canonical_item_id").alias("item_id"),
        F.coalesce(
            "market_hash_name", "item_name", F.concat("weapon", F.lit(" | "), "skin_name"), "canonical_item_id"
        ).alias("market_hash_name"),
    )
    overdue = F.col("last_seen") < now - F.make_dt_interval(F.lit(max_age_days))
    return (
        wanted.join(seen, ["canonical_item_id", "source"], "left")
        .where(F.col("last_seen").isNull() | overdue)
        .select("canonical_item_id", "source", "item_id", "market_hash_name", "last_seen")
    )
