"""Daily windows, trends, spreads and the index against plain Python over small rows."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from marketlake.operators import prices as P

T0 = dt.datetime(2026, 2, 1)
ROWS = (
    "source string, canonical_item_id string, currency string, price_basis string, timestamp_utc timestamp, "
    "price double, volume double"
)


def curated(spark, rows):
    return spark.createDataFrame([(s, i, "USD", "sale", T0 + dt.timedelta(hours=h), p, v) for s, i, h, p, v in rows], ROWS)


def test_daily_windows(spark):
    rows = [("steam", "a", 5, 3.0, None), ("steam", "a", 1, 1.0, 2.0), ("steam", "a", 24 * 6, 4.0, None),
            ("steam", "a", 24 * 7, 8.0, 1.0), ("steam", "a", 24 * 7 + 1, float("inf"), 1.0)]
    days = P.price_windows(curated(spark, rows)).orderBy("day").collect()
    assert [(d["observations"], d["open"], d["close"], d["low"], d["high"], d["average"], d["volume"]) for d in days] == [
        (2, 1.0, 3.0, 1.0, 3.0, 2.0, 2.0), (1, 4.0, 4.0, 4.0, 4.0, 4.0, None), (1, 8.0, 8.0, 8.0, 8.0, 8.0, 1.0)]
    assert [d["average_7d"] for d in days] == [2.0, 3.0, 6.0]
    assert [d["average_30d"] for d in days] == pytest.approx([2.0, 3.0, 14 / 3])
    assert [d["ratio_7d"] for d in days] == [None, None, pytest.approx(8 / 3)]


def test_trends(spark):
    rows = [("steam", "grows", 24 * d, 2.0 * 1.1**d, None) for d in (0, 1, 4, 9)]
    rows += [("steam", "grows", -24 * 40, 500.0, None), ("steam", "once", 0, 7.0, None), ("steam", "free", 0, 0.0, None)]
    rows += [("steam", "still", 24 * d, 0.1 + 0.2 if d else 0.3, None) for d in range(3)]
    found = {r["canonical_item_id"]: r for r in P.price_trends(P.price_windows(curated(spark, rows))).collect()}
    assert set(found) == {"grows", "once", "still"}
    grows = found["grows"]
    assert (grows["days"], grows["r_squared"]) == (4, 1.0)
    assert (grows["daily_factor"], grows["fitted_price"]) == pytest.approx((1.1, 2.0 * 1.1**9))
    assert (found["once"]["daily_factor"], found["once"]["fitted_price"], found["once"]["r_squared"]) == (None, 7.0, None)
    assert (found["still"]["daily_factor"], found["still"]["r_squared"]) == (1.0, None)


def test_spreads_match_a_plain_search(spark):
    rng = random.Random(5)
    prices = {(rng.choice(["steam", "csfloat", "buff163"]), rng.choice("ab"), rng.randrange(200)): float(rng.randrange(0, 6)) for _ in range(150)}
    expected = {}
    for item, hour in {(i, h) for (_, i, h), p in prices.items() if p > 0}:
        current = {}
        for (s, i, h), p in sorted(prices.items(), key=lambda x: x[0][2]):
            if i == item and hour - 24 <= h <= hour and p > 0:
                current[s] = p
        if len(current) > 1:
            low, high = min(current.values()), max(current.values())
            expected[item, T0 + dt.timedelta(hours=hour)] = (
                len(current), min(s for s in current if current[s] == low), low,
                min(s for s in current if current[s] == high), high, high / low)
    out = P.market_spreads(curated(spark, [(s, i, h, p, None) for (s, i, h), p in prices.items()])).collect()
    found = {(r["canonical_item_id"], r["timestamp_utc"]): tuple(r)[4:] for r in out}
    assert expected and found == expected and len(out) == len(found)


def test_index_follows_matched_series_only(spark):
    rows = [("steam", "a", 0, 1.0, None), ("steam", "a", 24, 2.0, None), ("steam", "b", 24, 900.0, None),
            ("steam", "a", 48, 2.0, None), ("steam", "b", 48, 225.0, None), ("steam", "a", 96, 50.0, None)]
    types = spark.createDataFrame([("a", "weapon"), ("b", "weapon")], "canonical_item_id string, object_type string")
    out = P.category_price_index(P.price_windows(curated(spark, rows)), types).orderBy("day").collect()
    assert [r["matched_series"] for r in out] == [0, 1, 2, 0]
    assert [r["index_value"] for r in out] == pytest.approx([100, 200, 100, 100])
    assert out[3]["day_factor"] is None and math.isclose(out[2]["day_factor"], 0.5)
