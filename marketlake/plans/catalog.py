"""Catalog and discovery jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import catalog as C
from marketlake.operators import external as E
from marketlake.operators import listings as L
from marketlake.operators import reports as R
from marketlake.schemas import RECORD_COLUMNS
from marketlake.sources import dumps as D
from marketlake.session import work_folder
from marketlake.tables import read_table


def pages(spark: SparkSession, root: str) -> DataFrame:
    """Unwrapped listing pages."""
    return D.read_dumps(read_table(spark, root, "listing_dumps"))


def read_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Captured pages with their unwrapped document as canonical JSON text."""
    return pages(spark, root).select(
        "dump_id", "captured_at_utc", "source", "endpoint", "status_code", "run_id", "page", "document", "valid"
    )


def listings(spark: SparkSession, root: str) -> DataFrame:
    """Listing objects of successfully captured pages, found in any accepted layout."""
    ok = pages(spark, root).where(F.col("status_code") == 200)
    return D.explode_listings(ok)


def explode_listings(spark: SparkSession, root: str) -> DataFrame:
    """One row per listing object, as JSON text."""
    return listings(spark, root).select("dump_id", "position", F.to_json("listing").alias("listing"))


def split_item_names(spark: SparkSession, root: str) -> DataFrame:
    return L.split_item_names(listings(spark, root))


def classify_items(spark: SparkSession, root: str) -> DataFrame:
    return L.classify_items(listings(spark, root))


def assign_weapon_families(spark: SparkSession, root: str) -> DataFrame:
    return L.assign_weapon_families(listings(spark, root))


def resolve_collections(spark: SparkSession, root: str) -> DataFrame:
    return L.resolve_collections(listings(spark, root))


def assign_item_ids(spark: SparkSession, root: str) -> DataFrame:
    return L.assign_item_ids(listings(spark, root))


def listing_records(spark: SparkSession, root: str) -> DataFrame:
    """Discovery records of the ``data`` listings of every captured page, with input order."""
    ok = pages(spark, root).where(F.col("status_code") == 200)
    found = D.data_listings(ok, keep=("captured_at_utc",))
    records = L.normalize_listings(found, keep=("captured_at_utc",))
    return records.withColumn("order", C.listing_order())


def normalize_listings(spark: SparkSession, root: str) -> DataFrame:
    return listing_records(spark, root).select("dump_id", "position", *RECORD_COLUMNS)


def normalize_external_weapons(spark: SparkSession, root: str) -> DataFrame:
    return E.normalize_external_weapons(read_table(spark, root, "reference_payloads"))


def normalize_external_items(spark: SparkSession, root: str) -> DataFrame:
    return E.normalize_external_items(read_table(spark, root, "reference_payloads"))


def merge_records(spark: SparkSession, root: str) -> DataFrame:
    """Listing records merged to one row per canonical id, ordered by id."""
    return C.merge_records(listing_records(spark, root)).orderBy("canonical_item_id")


def low_volume_categories(spark: SparkSession, root: str, minimums: dict[str, int] | None = None) -> DataFrame:
    merged = C.merge_records(listing_records(spark, root))
    return R.low_volume_categories(merged, R.default_minimums(spark, minimums)).orderBy("object_type")


def external_records(spark: SparkSession, root: str) -> DataFrame:
    payloads = read_table(spark, root, "reference_payloads")
    weapons = E.normalize_external_weapons(payloads)
    items = E.normalize_external_items(payloads)
    return weapons.unionByName(items).withColumn("order", C.external_order())


def backfill_catalog(spark: SparkSession, root: str, minimums: dict[str, int] | None = None) -> DataFrame:
    """Merged listing records backfilled with reference records of low-volume types.

    Listings are parsed and merged once, into a work folder; the low-volume
    test and the second merge both read that narrow table.
    """
    path = work_folder(spark, "merged-listings")
    C.merge_records(listing_records(spark, root)).write.parquet(path)
    merged = spark.read.parquet(path)
    low = R.low_volume_categories(merged, R.default_minimums(spark, minimums))
    return C.backfill_catalog(merged.withColumn("order", C.merged_order()), external_records(spark, root), low)


def summarize_catalog(spark: SparkSession, root: str) -> DataFrame:
    return R.summarize_catalog(backfill_catalog(spark, root))


def build_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    return R.build_taxonomy(backfill_catalog(spark, root))


def missing_fields_report(spark: SparkSession, root: str) -> DataFrame:
    return R.missing_fields_report(backfill_catalog(spark, root))


def has_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    return R.has_missing_fields(R.missing_fields_report(backfill_catalog(spark, root)))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return C.latest_snapshot(pages(spark, root), read_table(spark, root, "catalog_files"))


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Canonical catalog from the newest dump of each source that holds listings."""
    return C.catalog_from_pages(pages(spark, root))


def validate_catalog(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Judge every catalog row; invalid ones are stored with their reasons under ``rejects`` (default: a new work folder)."""
    judged = C.validate_catalog(build_catalog(spark, root)).select("canonical_item_id", "valid", "reasons")
    judged.where("not valid").write.parquet(rejects or work_folder(spark, "catalog-rejects"))
    return judged
