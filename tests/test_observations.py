"""Per-element typing of raw price rows, with the first unreadable field named.

Response bodies are made up for the test.
"""

from __future__ import annotations

from marketlake.sources import responses as S
from test_runs import resp, responses


def test_element_errors(spark):
    body = {
        "history": [
            {"timestamp": 1_700_000_000, "price": "$1,234.50", "volume": "3"},
            {"timestamp": "yesterday", "price": 1},
            {"timestamp": 1_700_000_000, "price": None},
            {"timestamp": 1_700_000_000, "price": 2, "volume": " "},
            7,
        ]
    }
    rows = [resp(1, "steamdt", "a", 1, 200, body), resp(2, "steamdt", "b", 1, 503, body)]
    out = {(r.path, r.position): r for r in S.normalize_observations(responses(spark, rows)).collect()}
    assert {k[0] for k in out} == {"history"}
    assert (out[("history", 0)].price, out[("history", 0)].volume, out[("history", 0)].error) == (1234.5, 3, None)
    assert (out[("history", 1)].error, out[("history", 1)].timestamp_utc, out[("history", 1)].price) == ("timestamp", None, 1.0)
    assert (out[("history", 2)].error, out[("history", 2)].price) == ("price", None)
    assert (out[("history", 3)].error, out[("history", 3)].volume, out[("history", 3)].price) == ("volume", None, 2.0)
    assert out[("history", 4)].error == "not_an_object"
    assert all(r.response_id == 1 for r in out.values())


def test_elements_are_typed_by_compiled_expressions(spark):
    # The responses are made up for the test.
    bodies = [
        ("csfloat", '{"data": [{"created_at": "2026-01-02T03:00:00Z", "price": 2}, {"timestamp": 60, "price": "x", "volume": 1}, 5, null]}'),
        ("steam", '{"prices": [{"timestamp": 60, "price": 1, "volume": ""}], "history": [{"price": 1}]}'),
    ]
    rows = spark.createDataFrame([(i, s, 200, b.encode()) for i, (s, b) in enumerate(bodies)], "response_id long, source string, status_code int, body binary")
    found = S.normalize_observations(rows)
    assert sorted((r.response_id, r.path, r.position, r.price, r.currency, r.error) for r in found.collect()) == [
        (0, "data", 0, 2.0, "USD", None), (0, "data", 1, None, "USD", "price"), (0, "data", 2, None, None, "not_an_object"),
        (0, "data", 3, None, None, "not_an_object"), (1, "history", 0, 1.0, "USD", "timestamp"), (1, "prices", 0, 1.0, "USD", "volume"),
    ]
    assert "lambdafunction" not in found._jdf.queryExecution().optimizedPlan().toString()
