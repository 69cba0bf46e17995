"""Values at the edge of what the jobs accept: deep pages, long cells, extreme prices, order in files."""

from __future__ import annotations

import datetime as dt
import glob
import json

from marketlake.operators import history as H
from marketlake.schemas import HISTORY_COLUMNS
from marketlake.sources import dumps as D

T0 = dt.datetime(2026, 2, 1)


def test_listing_arrays_at_any_depth(spark):
    deep = {"note": "[1,2]", "a": [], "b": [{"id": 1}, {"id": 2}]}
    for level in range(10):
        deep = {f"level{level}": deep}
    rows = [(1, T0, "s", json.dumps(deep)), (2, T0, "s", json.dumps({"x": "[1]"})), (3, T0, "s", json.dumps({"data": [{"id": 9}]}))]
    pages = D.read_dumps(spark.createDataFrame(rows, "dump_id long, captured_at_utc timestamp, source string, payload string"))
    assert sorted((r["dump_id"], r["position"]) for r in D.explode_listings(pages).collect()) == [(1, 0), (1, 1), (3, 0)]


def test_extreme_prices_do_not_end_a_job(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/price_observations.parquet")
    row = H.validate_history(table).valid.limit(1).collect()[0].asDict()
    rows = [row | {"price": p, "seq": 10**9 + i, "canonical_item_id": f"extreme{i}"} for i, p in enumerate([float("inf"), 1e21, 5.0])]
    extreme = spark.createDataFrame([[r[c] for c in table.columns] for r in rows], table.schema)
    assert [r["canonical_item_id"] for r in H.validate_history_strict(extreme).collect()] == ["extreme2"]
    curated = {r["canonical_item_id"]: r["price"] for r in H.curate_history(extreme).curated.select(*HISTORY_COLUMNS).collect()}
    assert curated["extreme1"] == 1e21 and curated["extreme2"] == 5.0
