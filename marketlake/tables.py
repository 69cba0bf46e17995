"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import use_utc

TABLES: tuple[str, ...] = (
    "listing_dumps",
    "reference_payloads",
    "catalog_files",
    "extraction_runs",
    "run_targets",
    "price_responses",
    "price_observations",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
