"""Exact quartiles from price counts against Spark's own percentile."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlake.operators import history as H


def test_quartiles_equal_percentile(spark):
    rng = random.Random(3)
    prices = [0.0, -0.0, 5e-324, 0.1 + 0.2, 0.3, -7.5, 1e300, float("inf"), None]
    rows = [(f"s{n}", None if n % 2 else "USD", rng.choice(prices)) for n in range(40) for _ in range(n)]
    rows += [("long", "USD", round(rng.lognormvariate(3, 2), 2)) for _ in range(3000)]
    rows += [("near", "USD", 20 + rng.random() / 1000) for _ in range(1001)] + [("none", "USD", None)]
    frame = spark.createDataFrame(rows, "item string, currency string, price double").repartition(7)
    expected = frame.groupBy("item", "currency").agg(F.percentile("price", [0.25, 0.75]).alias("q"))
    expected = {(r["item"], r["currency"]): tuple(r["q"] or (None, None)) for r in expected.collect()}
    found = H.series_quartiles(frame, ["item", "currency"], F.col("price")).collect()
    assert len(found) == len(expected)
    assert {(r["item"], r["currency"]): (r["q1"], r["q3"]) for r in found} == expected


def test_one_series_over_all_rows(spark):
    frame = spark.createDataFrame([(float(p),) for p in (1, 2, 3, 4, 100)], "price double")
    (fences,) = H.series_fences(frame, []).collect()
    assert tuple(fences) == (2.0, 4.0, -1.0, 7.0)
    assert [r["is_outlier"] for r in H.flag_outliers(frame, []).orderBy("price").collect()] == [False] * 4 + [True]
