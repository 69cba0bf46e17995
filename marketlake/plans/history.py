"""Price-history jobs over a folder of input tables.

Each function takes a session and the folder holding the tables, and returns
the job's result as a DataFrame with a fixed column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import history as H
from marketlake.schemas import HISTORY_COLUMNS, SERIES_KEY
from marketlake.session import work_folder
from marketlake.tables import read_table


def observations(spark: SparkSession, root: str) -> DataFrame:
    """Stored raw history rows."""
    return read_table(spark, root, "price_observations")


def _history(df: DataFrame) -> DataFrame:
    return df.select(*HISTORY_COLUMNS)


def _store_rejects(spark: SparkSession, rejects: DataFrame, path: str | None) -> None:
    """Keep the rows that fail the history contract, with the names of the failed rules."""
    rejects.select(*HISTORY_COLUMNS, "failed_rules").write.parquet(path or work_folder(spark, "history-rejects"))


def validate_history(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Raw history rows that meet the history contract (repeats kept); the others are stored under ``rejects``."""
    checked = H.validate_history(observations(spark, root))
    _store_rejects(spark, checked.rejects, rejects)
    return _history(checked.valid)


def history_violations(spark: SparkSession, root: str) -> DataFrame:
    """Every (row, failed rule) pair of raw history, with the offending value."""
    return H.history_violations(observations(spark, root))


def validate_history_strict(spark: SparkSession, root: str) -> DataFrame:
    """Rows meeting the strict row contract, prices as decimals."""
    return H.validate_history_strict(observations(spark, root))


def find_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row whose observation key is repeated."""
    return _history(H.find_duplicates(observations(spark, root)))


def drop_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The first raw row (smallest seq) of each observation key."""
    return _history(H.drop_duplicates(observations(spark, root)))


def flag_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with their series' IQR fences and an outlier flag."""
    out = H.flag_outliers(observations(spark, root))
    return out.select(*HISTORY_COLUMNS, "is_outlier", "lower_fence", "upper_fence")


def clip_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with prices moved into their series' IQR fences."""
    return _history(H.clip_outliers(observations(spark, root)))


def curate_history(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """The curated layer: valid, first per observation, clipped per series; invalid rows are stored under ``rejects``."""
    result = H.curate_history(observations(spark, root))
    _store_rejects(spark, result.rejects, rejects)
    return _history(result.curated)


def approx_series_fences(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and fences per series."""
    return H.approx_series_fences(observations(spark, root))


def series_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-series counts of what curation rejected, removed and clipped."""
    return H.series_quality_report(observations(spark, root))


def assign_shards(spark: SparkSession, root: str, rows_per_shard: int = 2000) -> DataFrame:
    """Curated rows numbered into output shards within source and category."""
    curated = H.curate_history(observations(spark, root)).curated
    return H.assign_shards(_history(curated), rows_per_shard)


def cross_run_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Observations stored by more than one run."""
    return H.cross_run_duplicates(observations(spark, root))


def series_fences(spark: SparkSession, root: str) -> DataFrame:
    """Exact fences per series over the deduplicated valid rows."""
    return H.curate_history(observations(spark, root)).fences.select(*SERIES_KEY, "q1", "q3", "lower_fence", "upper_fence")


def add_partition_columns(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows with storage partition values (run date, source, run id, category)."""
    from marketlake.operators.partitions import STORED_HISTORY_COLUMNS, add_partition_columns as with_partitions

    obs = observations(spark, root)
    runs = read_table(spark, root, "extraction_runs")
    curated = H.curate_history(obs).curated
    return with_partitions(curated.select(*STORED_HISTORY_COLUMNS, "ingested_at_utc"), runs).drop("ingested_at_utc")
