"""History shards: at most n rows per shard, one JSON file per shard, rows in order."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile
from marketlake.plans import outputs

OBS = (
    "run_id STRING, seq BIGINT, timestamp_utc TIMESTAMP, source STRING, canonical_item_id STRING, price DOUBLE, "
    "currency STRING, price_basis STRING, volume DOUBLE, availability DOUBLE, object_type STRING, "
    "object_subtype STRING, type_name STRING, ingested_at_utc TIMESTAMP"
)
T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def test_a_run_fills_its_files(spark, tmp_path):
    """Runs whose rows alternate in time share the numbering, but each has no more files than its rows need."""
    rows = [(f"run{i % 4}", i, T0 + dt.timedelta(hours=i), "steam", "item", 1.0, "USD", "listing", None, None, "Key", None, None, T0) for i in range(24)]
    spark.createDataFrame(rows, OBS).write.parquet(f"{tmp_path}/price_observations.parquet")
    runs = spark.createDataFrame([(f"run{i}", T0) for i in range(4)], "run_id STRING, started_at_utc TIMESTAMP")
    runs.write.parquet(f"{tmp_path}/extraction_runs.parquet")
    found = outputs.write_history_shards(spark, str(tmp_path), rows_per_shard=4)
    assert sorted((r["seq"], r["shard"]) for r in found.collect()) == [(i, i // 4 + 1) for i in range(24)]
    files = found.inputFiles()
    assert len(files) == 8 and all(sum(1 for _ in open(f.removeprefix("file://"))) <= 4 for f in files)
