"""Response parsing, job outcomes, history, metrics, gate, verdicts and sources on hand-made rows.

Every response body below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from marketlake.operators import outcomes as O
from marketlake.operators import targets as T
from marketlake.sources import responses as S

RESP = (
    "response_id BIGINT, run_id STRING, source STRING, item_id STRING, attempt INT, url STRING, "
    "status_code INT, body BINARY, captured_at TIMESTAMP"
)
T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def resp(rid, source, item, attempt, status, body, run="run-a", minutes=0):
    data = body if isinstance(body, bytes) else json.dumps(body).encode()
    return (rid, run, source, item, attempt, "http://example.invalid", status, bytearray(data), T0 + dt.timedelta(minutes=minutes))


def responses(spark, rows):
    return spark.createDataFrame(rows, RESP)


HTML = b'<html><script>var line1=[["Mar 25 2026 01: +0", "1,234.5", "2.5"],["Mar 26 2026 13: +0", 3, "4"], [1]];</script></html>'


def test_layouts_and_inline(spark):
    rows = [
        resp(1, "steam", "a", 1, 200, {"prices": [{"timestamp": 1_700_000_000_000, "price": "$1,234.50", "volume": "1,200"}]}),
        resp(2, "buff163", "a", 1, 200, {"data": {"items": [{"timestamp": 1_700_000_000_000, "price": 5}]}}),
        resp(3, "steam", "b", 1, 200, HTML),
        # One bad element rejects the first csfloat layout, so the next one is tried.
        resp(4, "csfloat", "c", 1, 200, {"data": [{"timestamp": 1_700_000_000, "price": 2, "currency": " eur "}]}),
        resp(5, "csmoney", "d", 1, 200, {"history": [{"timestamp": 1_700_000_000_000, "price": 1}, {"timestamp": 1, "price": None}]}),
        resp(6, "steamdt", "e", 1, 500, {"history": [{"timestamp": 1, "price": 1}]}),
        resp(7, "steam", "f", 1, 200, b"\xff\xfe not utf8"),
    ]
    pts = {(r.response_id, r.position): r for r in S.ingest_responses(responses(spark, rows)).collect()}
    p = pts[(1, 0)]
    assert p.price == 1234.5 and p.volume == 1200 and p.currency == "USD"
    assert p.timestamp_utc == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert pts[(2, 0)].currency == "CNY"
    assert pts[(3, 0)].price == 1234.5 and pts[(3, 0)].volume == 2 and pts[(3, 0)].timestamp_utc == dt.datetime(2026, 3, 25, 1)
    assert pts[(3, 1)].volume == 4
    assert pts[(4, 0)].currency == "EUR"
    assert not any(k[0] in (5, 6, 7) for k in pts)


def test_outcomes_history_and_gate(spark):
    ok = {"prices": [{"timestamp": 1_700_000_000, "price": 2.0}, {"timestamp": 1_700_003_600, "price": 0}]}
    rows = [
        resp(10, "steam", "a", 1, 503, b"busy", minutes=0),
        resp(11, "steam", "a", 2, 200, ok, minutes=5),
        resp(12, "steam", "a", 3, 200, ok, minutes=9),
        resp(20, "buff163", "a", 1, 200, {"nothing": []}, minutes=1),
        resp(21, "buff163", "a", 2, 429, b"slow", minutes=2),
        resp(30, "csmoney", "a", 1, 200, {"history": [{"timestamp": 1_700_000_000_000, "price": -5}]}, minutes=3),
    ]
    judged = O.judged_responses(S.parse_responses(responses(spark, rows)).drop("json_points", "inline_points"))
    chosen = O.choose_responses(judged)
    out = {r.source: r for r in O.classify_outcomes(chosen).collect()}
    assert (out["steam"].success, out["steam"].attempts, out["steam"].response_id, out["steam"].point_count) == (True, 2, 11, 1)
    assert out["steam"].started_at == T0.replace(tzinfo=None) and out["steam"].finished_at == (T0 + dt.timedelta(minutes=5)).replace(tzinfo=None)
    assert (out["buff163"].success, out["buff163"].reason, out["buff163"].response_id) == (False, "connector-http-error", 21)
    assert (out["csmoney"].success, out["csmoney"].point_count) == (True, 0)
    history = O.build_history(judged)
    assert [(r.source, r.price, r.price_basis) for r in history.collect()] == [("steam", 2.0, "listing")]
    runs = spark.createDataFrame(
        [("run-a", "b1", 1, T0, T0 + dt.timedelta(seconds=90), None, None, 3)],
        "run_id STRING, batch_id STRING, iteration INT, started_at_utc TIMESTAMP, finished_at_utc TIMESTAMP, "
        "min_success_rate DOUBLE, min_raw_rows BIGINT, max_iterations INT",
    )
    metrics = O.run_metrics(O.classify_outcomes(chosen), runs)
    total = [r for r in metrics.collect() if r.source is None][0]
    assert (total.successes, total.failures, total.total_jobs, total.duration_seconds) == (2, 1, 3, 90.0)
    gate = O.quality_gate(metrics, runs).collect()[0]
    assert gate.reasons == [
        "success_rate_below_threshold (0.6667 < 0.8500)",
        "raw_rows_below_threshold (1 < 100)",
        "failures_present (1)",
    ]
    assert gate.passed is False
    failed = O.quarantine_failures(chosen, responses(spark, rows)).collect()
    assert [(r.source, bytes(r.body)) for r in failed] == [("buff163", b"slow")]


def test_final_verdict(spark):
    runs = spark.createDataFrame(
        [("r1", "b", 1, None), ("r2", "b", 2, None), ("r3", "b", 3, None), ("r4", "b", 4, None), ("s1", "c", 1, 2), ("s2", "c", 2, 2)],
        "run_id STRING, batch_id STRING, iteration INT, max_iterations INT",
    )
    gate = spark.createDataFrame(
        [("r2", True, [], 1.0, 200), ("r4", True, [], 1.0, 200), ("r3", False, ["failures_present (1)"], 0.9, 150), ("s1", False, ["x"], 0.5, 1)],
        "run_id STRING, passed BOOLEAN, reasons ARRAY<STRING>, success_rate DOUBLE, raw_row_count BIGINT",
    )
    out = {r.batch_id: r for r in O.final_run_verdict(runs, gate).collect()}
    assert (out["b"].iteration, out["b"].run_id, out["b"].passed, out["b"].iterations_run) == (2, "r2", True, 3)
    assert (out["c"].iteration, out["c"].passed, out["c"].reasons) == (2, False, ["no_jobs"])


def test_normalize_sources(spark):
    runs = spark.createDataFrame(
        [("a", [" Steam", "steam", "csfloat "]), ("b", []), ("c", ["steam", " ", "nope"]), ("d", ["steam", "Nope "])],
        "run_id STRING, selected_sources ARRAY<STRING>",
    )
    out = {r.run_id: r for r in O.normalize_sources(runs).collect()}
    assert out["a"].sources == ["steam", "csfloat"] and out["a"].error is None
    assert out["b"].sources == ["steam", "steamdt", "buff163", "csmoney", "csfloat"]
    assert (out["c"].sources, out["c"].error) == (None, "blank source")
    assert out["d"].error == "unknown source: Nope "


def test_first_complete_layout_is_used(spark):
    rows = [
        resp(1, "steam", "a", 1, 200, {"prices": [{"timestamp": 1_700_000_000, "price": 1}, {"timestamp": "bad", "price": 1}],
                                      "history": [{"timestamp": "2026-01-02T03:00:00", "price": "2.5", "volume": " 7 "}]}),
        resp(2, "csfloat", "b", 1, 200, {"data": [{"created_at": "2026-01-01T00:00:00Z", "price": 3}]}),
        resp(3, "csfloat", "c", 1, 200, {"data": [{"timestamp": 1_700_000_000, "price": 3, "volume": ""}]}),
        resp(4, "steam", "d", 1, 200, HTML),
        resp(5, "steamdt", "e", 1, 200, {"data": {"history": []}, "history": [5, {"timestamp": 1, "price": 1}]}),
        resp(6, "unknown", "f", 1, 200, {"prices": [{"timestamp": 1, "price": 1}]}),
    ]
    found = {r.response_id: r.points for r in S.parse_responses(responses(spark, rows)).collect()}
    assert [(p.price, p.volume) for p in found[1]] == [(2.5, 7)]
    assert [p.price for p in found[2]] == [3] and [p.volume for p in found[4]] == [2, 4]
    assert found[3] is None and found[5] is None and found[6] is None
    inline = S.extract_inline_points(responses(spark, rows))
    assert sorted((p.response_id, p.position, p.volume) for p in inline.collect()) == [(4, 0, 2), (4, 1, 4)]


def test_counted_responses_match_parsed_points(spark, data_dir):
    captured = spark.read.parquet(f"{data_dir}/sf0.001/price_responses.parquet")
    columns = ["response_id", "success", "reason", "point_count", "first_point_at", "last_point_at"]
    parsed = O.judged_responses(S.parse_responses(captured)).select(columns)
    counted = S.summarize_responses(captured, O.usable_price)
    counted = O.with_verdict(counted, counted["parsed_count"]).select(columns)
    assert sorted(map(str, counted.collect())) == sorted(map(str, parsed.collect()))
