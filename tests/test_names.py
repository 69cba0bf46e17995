"""Item-name parsing, classification, families, collections and ids on hand-made listings."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from marketlake.operators import listings as L


def listing_table(spark, listings):
    rows = [(1, i, json.dumps(x)) for i, x in enumerate(listings)]
    df = spark.createDataFrame(rows, "dump_id BIGINT, position INT, text STRING")
    return df.select("dump_id", "position", F.parse_json("text").alias("listing"))


def by_pos(df):
    return {r["position"]: r for r in df.collect()}


def test_split_item_names(spark):
    df = listing_table(
        spark,
        [
            {"item": {"market_hash_name": "StatTrak™ AK-47 | Redline (Field-Tested)"}},
            {"item": {"market_hash_name": "★ StatTrak™ Bayonet | Doppler (Factory New)"}},
            {"market_hash_name": "  souvenir  AWP | Dragon Lore (Minimal Wear) "},
            {"item": {"market_hash_name": "Sticker | Crown (Foil)"}},
            {"item": {"name": "Operation Case"}},
            {"id": 5},
            {"item": {"market_hash_name": "Mjölnir | 龍王 (Battle-Scarred)"}},
        ],
    )
    got = by_pos(L.split_item_names(df))
    r = got[0]
    assert (r.weapon, r.skin, r.wear, r.is_stattrak, r.is_souvenir) == ("AK-47", "Redline", "Field-Tested", True, False)
    r = got[1]
    assert (r.weapon, r.skin, r.wear, r.is_stattrak) == ("★ StatTrak™ Bayonet", "Doppler", "Factory New", False)
    r = got[2]
    assert (r.weapon, r.skin, r.wear, r.is_souvenir) == ("AWP", "Dragon Lore", "Minimal Wear", True)
    assert got[3].wear == "Foil" and got[3].weapon == "Sticker"
    assert (got[4].weapon, got[4].skin, got[4].wear) == ("Operation Case", "Operation Case", None)
    r = got[5]
    assert (r.market_name, r.weapon, r.skin, r.wear, r.is_stattrak, r.is_souvenir) == (None, None, None, None, False, False)
    assert got[6].skin == "龍王"


def test_item_ids_and_types(spark):
    df = listing_table(
        spark,
        [
            {"item": {"market_hash_name": "StatTrak™ AK-47 | Redline (Field-Tested)", "type_name": "Rifle"}},
            {"item": {"market_hash_name": "Mjölnir | 龍王 (Battle-Scarred)"}},
            {"item": {"market_hash_name": "Sticker | Crown (Foil)"}},
            {"item": {"market_hash_name": "Operation Breakout Weapon Case", "type_name": "Container"}},
            {"item": {"market_hash_name": "M4A1-S | Charmed (Field-Tested)"}},
            {"item": {"market_hash_name": "Operation Key"}},
            {"item": {"market_hash_name": "Something Plain"}},
            {"item": {"market_hash_name": "!!! | ??? (Field-Tested)"}},
        ],
    )
    ids = by_pos(L.assign_item_ids(df))
    assert ids[0].canonical_item_id == "ak_47__redline__field_tested__stattrak"
    assert ids[1].canonical_item_id == "mjölnir__龍王__battle_scarred"
    assert ids[2].canonical_item_id == "sticker__sticker_crown_foil"
    assert ids[7].canonical_item_id is None and ids[7].error == "empty_slug"
    kinds = by_pos(L.classify_items(df))
    assert [kinds[i].object_type for i in range(7)] == [
        "weapon",
        "weapon",
        "sticker",
        "container",
        "charm",
        "tool",
        "other",
    ]
    assert kinds[0].object_subtype == "Rifle"
    assert kinds[5].object_subtype == "key"


def test_container_by_word(spark):
    df = listing_table(spark, [{"item": {"market_hash_name": "Operation Breakout Case"}}, {"item": {"market_hash_name": "Showcase"}}])
    kinds = by_pos(L.classify_items(df))
    assert kinds[0].object_type == "container"
    assert kinds[1].object_type == "other"


def test_weapon_families(spark):
    names = [
        "AK-47 | A (Field-Tested)",
        "★ Karambit | B (Field-Tested)",
        "Sport Gloves | C (Field-Tested)",
        "Desert Eagle | D (Field-Tested)",
        "SSG 08 | E (Field-Tested)",
        "Negev | F (Field-Tested)",
        "Zeus x27 | G (Field-Tested)",
    ]
    df = listing_table(spark, [{"item": {"market_hash_name": n}} for n in names])
    fams = by_pos(L.assign_weapon_families(df))
    assert [fams[i].weapon_family for i in range(len(names))] == [
        "rifle",
        "knife",
        "gloves",
        "pistol",
        "sniper_rifle",
        "machinegun",
        "other_weapon",
    ]


def test_collections(spark):
    df = listing_table(
        spark,
        [
            {"item": {"collection": " The Dust Collection "}},
            {"item": {"description": "Part of <b>The Norse Collection</b> of items."}},
            {"item": {"set_name": "", "description": "no set here"}},
            {"item": {"collection_name": "Alpha", "set": "Beta"}},
        ],
    )
    got = by_pos(L.resolve_collections(df))
    assert got[0].collection == "The Dust Collection"
    assert got[1].collection == "The Norse Collection"
    assert got[2].collection is None
    assert got[3].collection == "Alpha"


def test_normalize_listing_values(spark):
    df = listing_table(
        spark,
        [
            {
                "id": 123,
                "price": "1,234",
                "item": {"market_hash_name": "AWP | Asiimov (Field-Tested)", "is_stattrak": "false", "asset_id": 9},
            },
            {"id": "x1", "price": None, "item": {"item_name": "  ", "market_hash_name": "\tGraffiti | Smile "}},
        ],
    )
    got = by_pos(L.normalize_listings(df))
    r = got[0]
    assert (r.listing_id, r.asset_id, r.sample_price, r.sample_currency, r.is_stattrak) == ("123", "9", 1234.0, "USD", True)
    assert (r.weapon_name, r.skin_name, r.wear, r.object_type, r.source) == ("AWP", "Asiimov", "Field-Tested", "weapon", "csfloat")
    r = got[1]
    assert (r.market_hash_name, r.item_name, r.object_type, r.sample_price) == ("Graffiti | Smile", "Graffiti | Smile", "graffiti", None)


def test_empty_name_parts_count_as_missing(spark):
    names = ["| Redline (Field-Tested)", "AK-47 | (Field-Tested)", "AK-47 | Redline (Field-Tested)", "!!! | Redline"]
    rows = L.assign_item_ids(listing_table(spark, [{"item": {"market_hash_name": n, "item_name": "Spare Name", "type_name": "Rifle"}} for n in names]))
    assert {i: (r.canonical_item_id, r.error) for i, r in by_pos(rows).items()} == {
        0: ("spare_name__redline__field_tested", None), 1: ("ak_47__spare_name__field_tested", None), 2: ("ak_47__redline__field_tested", None), 3: (None, "empty_slug"),
    }
