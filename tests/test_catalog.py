"""Canonical catalog and merged records: order-dependent rules on hand-made listings."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from marketlake.operators import catalog as C


def listings(spark, rows):
    df = spark.createDataFrame(
        [(s, d, p, json.dumps(x)) for s, d, p, x in rows], "source STRING, dump_id BIGINT, position INT, text STRING"
    )
    return df.select("source", "dump_id", "position", F.parse_json("text").alias("listing"))


def test_first_attributes_last_key(spark):
    rows = [
        ("csfloat", 2, 0, {"market_hash_name": "AK-47 | Redline (Field-Tested)", "id": 30}),
        ("csfloat", 1, 1, {"item": {"market_hash_name": "AK-47 |  Redline  (Field-Tested)"}, "listing_id": "x"}),
        ("csfloat", 1, 0, {"marketName": "ak-47 | redline (field-tested)"}),
        ("csfloat", 3, 0, {"item": {"market_hash_name": "AK-47 | Redline (Field-Tested)"}}),
        ("csfloat", 3, 1, {"id": 99}),
        ("csfloat", 3, 2, {"market_hash_name": "(Foil)"}),
    ]
    out = {r.canonical_item_id: r for r in C.build_catalog(listings(spark, rows)).collect()}
    assert set(out) == {"ak_47__redline__field_tested"}
    r = out["ak_47__redline__field_tested"]
    assert (r.weapon, r.skin_name, r.wear) == ("ak-47", "redline", "field-tested")
    assert r.metadata == {"raw_market_name": "ak-47 | redline (field-tested)"}
    assert r.source_keys == {"csfloat": "30"}
    checked = {x.canonical_item_id: x.reasons for x in C.validate_catalog(C.build_catalog(listings(spark, rows))).collect()}
    assert checked["ak_47__redline__field_tested"] == []


def test_validate_reasons(spark):
    df = spark.createDataFrame(
        [("ab", "W", "S", {"csfloat": "1"}), ("a b c", " ", None, {"ebay": "2"}), ("abc", "W", "S", {})],
        "canonical_item_id STRING, weapon STRING, skin_name STRING, source_keys MAP<STRING,STRING>",
    )
    out = {r.canonical_item_id: (r.valid, r.reasons) for r in C.validate_catalog(df).collect()}
    assert out["ab"] == (False, ["id_format"])
    assert out["a b c"] == (False, ["id_format", "weapon_required", "skin_required", "source_keys_known"])
    assert out["abc"] == (True, [])


def test_merge_first_present_value(spark):
    ddl = "canonical_item_id STRING, rarity STRING, is_stattrak BOOLEAN, sample_price DOUBLE, order INT"
    df = spark.createDataFrame(
        [("x", None, False, None, 3), ("x", "  ", True, 0.0, 2), ("x", "Rare", None, 5.0, 4), (" ", "Z", True, 1.0, 1)], ddl
    ).withColumn("order", F.struct("order"))
    merged = C.merge_records(df, columns=("canonical_item_id", "rarity", "is_stattrak", "sample_price")).collect()
    assert [(r.canonical_item_id, r.rarity, r.is_stattrak, r.sample_price) for r in merged] == [("x", "Rare", True, 0.0)]
