"""The master catalog, file differences and the backlog over small catalog files."""

from __future__ import annotations

import datetime as dt
import json

from marketlake.operators import master_catalog as M

T0 = dt.datetime(2026, 2, 1)


def catalog_files(spark):
    old = [
        {"canonical_item_id": " a ", "weapon": "AK-47", "rarity": "Covert", "is_stattrak": True, "source_keys": {"csfloat": "1", "steam": "s"}},
        {"canonical_item_id": "a", "weapon": "late row", "wear": "Worn"},
        {"canonical_item_id": "gone", "item_name": "Gone"},
        {"canonical_item_id": " "},
    ]
    new = [{"canonical_item_id": "a", "weapon": "M4", "rarity": " ", "is_stattrak": False, "source_keys": {"csfloat": "2", "steam": ""},
            "metadata": {"raw_market_name": "M4 | X"}}]
    rows = [
        (2, "b.json", T0 + dt.timedelta(days=1), "json", json.dumps(new)),
        (1, "a.json", T0, "json", json.dumps(old)),
        (3, "c.csv", T0, "csv", "canonical_item_id,object_type\nb,sticker\n"),
        (4, "d_summary.json", T0, "json", json.dumps(old)),
        (5, "e.md", T0, "txt", "text"),
    ]
    return spark.createDataFrame(rows, "file_id long, file_name string, written_at_utc timestamp, file_format string, content string")


def test_newest_known_values(spark):
    master = {r["canonical_item_id"]: r for r in M.master_catalog(M.item_rows(catalog_files(spark))).collect()}
    assert set(master) == {"a", "b", "gone"}
    a = master["a"]
    assert (a["weapon"], a["rarity"], a["wear"], a["is_stattrak"], a["market_hash_name"]) == ("M4", "Covert", "Worn", False, "M4 | X")
    assert a["source_keys"] == {"csfloat": "2", "steam": "s"} and master["gone"]["source_keys"] == {}
    assert (a["first_seen"], a["last_seen"], a["files"]) == (T0, T0 + dt.timedelta(days=1), 2)


def test_differences_between_successive_files(spark):
    items = M.file_items(M.item_rows(catalog_files(spark)))
    out = {(r["file_id"], r["canonical_item_id"]): r for r in M.catalog_diff(items, M.successive_files(items)).collect()}
    assert {k: (r["previous_file_id"], r["change"]) for k, r in out.items()} == {
        (1, "a"): (None, "added"), (1, "gone"): (None, "added"), (3, "b"): (None, "added"),
        (2, "a"): (1, "changed"), (2, "gone"): (1, "removed")}
    assert out[2, "a"]["before"] == {
        "weapon": "AK-47", "rarity": "Covert", "is_stattrak": "true", "source_keys.csfloat": "1", "source_keys.steam": "s"}
    assert out[2, "a"]["after"] == {
        "weapon": "M4", "is_stattrak": "false", "source_keys.csfloat": "2", "metadata.raw_market_name": "M4 | X"}
    assert out[2, "gone"]["before"] == {"item_name": "Gone"} and out[2, "gone"]["after"] == {}


def test_backlog(spark):
    master = M.master_catalog(M.item_rows(catalog_files(spark)))
    day = dt.timedelta(days=1)
    seen = [("a", "steam", T0), (" a", "csfloat", T0 + day), ("other", "steam", T0 + 8 * day)]
    schema = "canonical_item_id string, source string, timestamp_utc timestamp"
    out = {(r["canonical_item_id"], r["source"]): r for r in M.extraction_backlog(master, spark.createDataFrame(seen, schema)).collect()}
    assert len(out) == 14 and ("a", "csfloat") not in out
    assert out["a", "steam"]["last_seen"] == T0 and out["a", "steam"]["item_id"] == "2"
    assert out["gone", "steam"]["market_hash_name"] == "Gone" and out["gone", "steam"]["item_id"] == "gone"
    assert M.extraction_backlog(master, spark.createDataFrame([], schema)).count() == 15
    assert M.extraction_backlog(master, spark.createDataFrame(seen, schema), as_of=T0 + day).count() == 13
