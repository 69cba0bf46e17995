"""Catalog choice per run (as-of join) and job construction on hand-made tables."""

from __future__ import annotations

import datetime as dt
import json
from marketlake.operators import targets as T


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=dt.timezone.utc)


def catalog(ids):
    return json.dumps([{"canonical_item_id": i, "weapon": "W", "skin_name": i.upper(), "source_keys": {}, "metadata": {}} for i in ids])


FILES = "file_id BIGINT, file_name STRING, file_format STRING, written_at_utc TIMESTAMP, content STRING"
RUNS = "run_id STRING, started_at_utc TIMESTAMP, item_limit INT, selected_sources ARRAY<STRING>"


def test_catalog_as_of(spark):
    files = spark.createDataFrame(
        [
            (1, "a.json", "json", at(1, 10), catalog(["x1"])),
            (2, "b.json", "json", at(3, 10), catalog(["y1"])),
            (3, "c.json", "json", at(3, 10), catalog(["z1"])),
            (4, "d_summary.json", "json", at(3, 11), "{}"),
            (5, "e.json", "json", at(5, 12), catalog(["w1"])),
        ],
        FILES,
    )
    runs = spark.createDataFrame(
        [
            ("before-all", at(1, 9), 5, []),
            ("same-time", at(3, 10), 5, []),
            ("later-day", at(4, 8), 5, []),
            ("same-day-earlier", at(5, 11), 5, []),
            ("after", at(9), 5, []),
        ],
        RUNS,
    )
    got = {r.run_id: r.file_id for r in T.catalog_as_of(runs, files).collect()}
    assert got == {"before-all": None, "same-time": 3, "later-day": 3, "same-day-earlier": 3, "after": 5}
