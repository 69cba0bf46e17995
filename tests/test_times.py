"""ISO 8601 times in all their forms."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from marketlake.functions.values import iso_timestamp

FORMS = [
    "2026-03-25T01:02:03Z", "2026-03-25 01:02:03.5+01:00", "2026-03-25T01:02:03", "2026-03-25", "20260325", "20260325T010000Z", "2026-03-25T01Z", "2026-03-25T01",
    "2026-03-25T01:00Z", "2026-03-25T01:00", "20260325T0102", "20260325T010203.25-0330", "2026-03-25T01:02:03,5", "2026-03-25T01:02:03+02", "2026-W13-3", "2026W133T0405Z",
    "2026-W01-1", "2020-W53-7", "2026-W13", " 2026-03-25T01:02:03Z ", "2026-03-25T01:02:03.123456Z",
]
OTHERS = ["", "yesterday", "2026", "1774400400", "2026-13-01", "2026-03-32T00:00Z", "2026-03-25T25:00", "2026-03-25T01:", "2026-03-25T01:02:03Zx", "2026-W13-8", "25.03.2026"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_times_match_the_standard_library(spark, ansi):
    def known(text):
        time = datetime.fromisoformat(text.strip().replace(",", "."))
        return (time if time.tzinfo else time.replace(tzinfo=timezone.utc)).timestamp()

    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        table = spark.createDataFrame([(t,) for t in FORMS + OTHERS], "text string")
        got = {r["text"]: r["at"] for r in table.select("text", (F.unix_micros(iso_timestamp(F.col("text"))) / 1e6).alias("at")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == {t: known(t) for t in FORMS} | dict.fromkeys(OTHERS)
