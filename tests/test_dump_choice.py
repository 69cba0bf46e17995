"""The canonical catalog's choice of dumps, and archives of very large pages."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from marketlake.operators import catalog
from marketlake.operators.catalog import catalog_from_pages, newest_listing_dumps
from marketlake.plans import catalog as plans
from marketlake.sources.dumps import read_dumps

DUMPS = "dump_id long, captured_at_utc timestamp, source string, endpoint string, status_code int, run_id string, page int, payload string"
START = datetime(2026, 1, 1)


def listing(name):
    return {"id": name, "item": {"market_hash_name": f"AK-47 | {name} (Field-Tested)"}}


def dump(dump_id, source, listings, status=200, payload=None, hours=None):
    at = START + timedelta(hours=dump_id if hours is None else hours)
    return (dump_id, at, source, None, status, "r", 1, payload or json.dumps({"payload": {"data": listings}}))


@pytest.fixture
def dumps(spark):
    rows = [
        dump(1, "csfloat", [listing("old")]), dump(2, "CSFloat ", [listing("Redline"), 5, listing("Asiimov")]), dump(3, "csfloat", []),
        dump(4, "csfloat", [listing("denied")], status=403), dump(5, "csfloat", [1, "x"]), dump(6, "csfloat", None, payload='{"payload": null}'),
        dump(7, "csfloat", None, payload='{"broken'), dump(8, "steam", [listing("first")], hours=8), dump(9, "steam", [listing("same time")], hours=8),
        *(dump(i, "empty", []) for i in range(20, 40)),
    ]
    return read_dumps(spark.createDataFrame(rows, DUMPS))


@pytest.mark.parametrize("steps", [(1, 8, 64, 512), (1, 2), ()])
def test_newer_dumps_without_listings_are_passed_over(dumps, monkeypatch, steps):
    monkeypatch.setattr(catalog, "SEARCHED_DUMPS", steps)
    assert newest_listing_dumps(dumps) == [2, 9]
    names = {r["metadata"]["raw_market_name"] for r in catalog_from_pages(dumps).collect()}
    assert names == {f"AK-47 | {n} (Field-Tested)" for n in ("Redline", "Asiimov", "same time")}


def test_no_dump_with_listings(dumps):
    assert catalog_from_pages(dumps.where("source = 'empty'")).count() == catalog_from_pages(dumps.where("dump_id < 0")).count() == 0


def test_captured_tables_give_a_catalog(spark, data_dir):
    assert plans.build_catalog(spark, f"{data_dir}/sf0.01").count() > 0
