"""Unwrapping captured pages, finding listing arrays, and picking the newest inputs."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from marketlake.operators import catalog as C
from marketlake.sources import dumps as D

DUMPS = (
    "dump_id BIGINT, captured_at_utc TIMESTAMP, source STRING, endpoint STRING, status_code INT, "
    "run_id STRING, page INT, payload STRING"
)


def at(h):
    return dt.datetime(2026, 1, 1, h, tzinfo=dt.timezone.utc)


def dumps(spark, payloads):
    rows = [(i, at(i), "csfloat" if i % 2 else " CSFloat ", "/x", 200, "run", i, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, DUMPS)


PAYLOADS = [
    json.dumps({"payload": {"data": [{"id": 1}, 5, {"id": 2}]}}),
    json.dumps({"items": [{"id": 3}]}),
    json.dumps({"results": {"listings": [{"id": 4}]}}),
    json.dumps([{"id": 5}]),
    json.dumps({"payload": None}),
    '{"data": [',
    json.dumps({"meta": {"page": 1}, "wrapper": {"inner": [{"id": 6}]}}),
    json.dumps({"data": [], "items": [{"id": 7}]}),
]


def test_read_and_explode(spark):
    pages = D.read_dumps(dumps(spark, PAYLOADS))
    by_id = {r.dump_id: r for r in pages.collect()}
    assert by_id[0].source == "csfloat" and by_id[1].source == "csfloat"
    assert json.loads(by_id[0].document) == {"data": [{"id": 1}, 5, {"id": 2}]}
    assert by_id[4].document is None and by_id[4].valid is True
    assert by_id[5].document is None and by_id[5].valid is False
    found = sorted(
        (r.dump_id, r.position, json.loads(r.l)["id"])
        for r in D.explode_listings(pages).select("dump_id", "position", F.to_json("listing").alias("l")).collect()
    )
    assert found == [(0, 0, 1), (0, 2, 2), (1, 0, 3), (2, 0, 4), (3, 0, 5), (6, 0, 6)]


def test_latest_inputs(spark):
    pages = D.read_dumps(dumps(spark, PAYLOADS))
    files = spark.createDataFrame(
        [(1, "a.json", "json", at(1)), (2, "b_summary.json", "json", at(5)), (3, "c.csv", "csv", at(1)), (4, "d.md", "txt", at(9))],
        "file_id BIGINT, file_name STRING, file_format STRING, written_at_utc TIMESTAMP",
    )
    rows = {(r.kind, r.source): r.id for r in C.latest_snapshot(pages, files).collect()}
    # The newest valid status-200 page wins even when it holds no listings.
    assert rows == {("dump", "csfloat"): 7, ("catalog", None): 3}
