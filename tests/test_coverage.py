"""Failure summary and marketplace coverage derived from decided jobs.

Response bodies are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from marketlake.operators import outcomes as O
from marketlake.sources import responses as S
from test_runs import resp, responses


def chosen(spark, rows):
    parsed = S.parse_responses(responses(spark, rows)).drop("json_points", "inline_points")
    return O.choose_responses(O.judged_responses(parsed))


def test_failure_summary_and_coverage(spark):
    ok = {"prices": [{"timestamp": 1_700_000_000, "price": 2.0}, {"timestamp": 1_700_086_400, "price": 3.0}]}
    rows = [
        resp(1, "steam", "a", 1, 200, ok),
        resp(2, "steam", "b", 1, 404, b"missing"),
        resp(3, "steam", "c", 1, 500, b"oops"),
        resp(4, "steam", "c", 2, 404, b"missing"),
        resp(5, "steam", "d", 1, 200, {"unexpected": True}),
        resp(6, "csmoney", "a", 1, 200, {"history": [{"timestamp": 1_700_000_000_000, "price": 0}]}),
    ]
    c = chosen(spark, rows)
    summary = sorted((r.source, r.reason, r.status_code, r.failed_jobs, round(r.share, 4)) for r in O.failure_reason_summary(c).collect())
    assert summary == [
        ("steam", "connector-http-error", 404, 2, 0.5),
        ("steam", "unknown-response-shape", 200, 1, 0.25),
    ]
    cov = {(r.item_id, r.source): r for r in O.source_coverage(c).collect()}
    a = cov[("a", "steam")]
    assert (a.jobs, a.successful_jobs, a.points) == (1, 1, 2)
    assert a.first_seen == dt.datetime(2023, 11, 14, 22, 13, 20) and a.last_seen == dt.datetime(2023, 11, 15, 22, 13, 20)
    m = cov[("a", "csmoney")]
    assert (m.jobs, m.successful_jobs, m.points, m.first_seen) == (1, 1, 0, None)
    assert (cov[("c", "steam")].jobs, cov[("c", "steam")].successful_jobs) == (1, 0)
