"""Per-series curation counts and observations stored by several runs."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlake.operators import history as H

SCHEMA = (
    "run_id STRING, seq BIGINT, timestamp_utc TIMESTAMP, source STRING, canonical_item_id STRING, price DOUBLE, "
    "currency STRING, price_basis STRING, volume DOUBLE, availability DOUBLE, object_type STRING, "
    "object_subtype STRING, type_name STRING"
)


def row(run, seq, hour, price, item="ak-47", currency="USD"):
    t = dt.datetime(2026, 1, 1, hour, tzinfo=dt.timezone.utc)
    return (run, seq, t, "steam", item, price, currency, "listing", None, None, None, None, None)


def test_series_quality_report(spark):
    rows = [
        row("r", 1, 1, 10.0),
        row("r", 2, 1, 10.0),
        row("r", 3, 2, 10.1),
        row("r", 4, 3, 10.2),
        row("r", 5, 4, 10.3),
        row("r", 6, 5, 500.0),
        row("r", 7, 6, -1.0),
        row("r", 8, 1, 3.0, item="bad", currency="usd"),
    ]
    out = {(r.canonical_item_id, r.currency): r for r in H.series_quality_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    r = out[("ak-47", "USD")]
    assert (r.raw_rows, r.rejected_rows, r.duplicate_rows, r.kept_rows, r.clipped_rows) == (7, 1, 1, 5, 1)
    assert r.upper_fence == pytest.approx(10.6)
    r = out[("bad", "usd")]
    assert (r.raw_rows, r.rejected_rows, r.duplicate_rows, r.kept_rows, r.clipped_rows, r.lower_fence) == (1, 1, 0, 0, 0, None)


def test_cross_run_duplicates(spark):
    rows = [row("r1", 1, 1, 10.0), row("r2", 1, 1, 10.0), row("r3", 1, 1, 11.0), row("r1", 2, 2, 10.0), row("r1", 3, 2, 12.0)]
    out = H.cross_run_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.run_count, r.runs, r.min_price, r.max_price, r.same_price) == (3, ["r1", "r2", "r3"], 10.0, 11.0, False)
