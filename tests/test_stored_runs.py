"""Extracted history with catalog context, and stores in which runs are stored again."""

from __future__ import annotations

import glob
import gzip

from marketlake.operators import outcomes as O
from marketlake.plans import outputs


def test_first_target_gives_the_context(spark):
    history = spark.createDataFrame(
        [("r", "x", 1, 0), ("r", "x", 1, 1), ("r", "y", 2, 0), ("q", "x", 3, 0)],
        "run_id string, canonical_item_id string, response_id long, position int",
    )
    targets = spark.createDataFrame(
        [(9, "r", 2, "x", {"canonical_item_id": "late", "type_name": "Rifle"}), (8, "r", 1, "x", {"canonical_item_id": " ak ", "object_type": " "}),
         (7, "r", 3, "y", None)],
        "target_id long, run_id string, position int, item_id string, context map<string,string>",
    )
    rows = O.with_context(history, targets).collect()
    assert sorted((r["response_id"], r["position"], r["canonical_item_id"], r["object_type"], r["type_name"]) for r in rows) == [
        (1, 0, "ak", None, None), (1, 1, "ak", None, None), (2, 0, "y", None, None), (3, 0, "x", None, None)]


def test_extracted_history_is_stored_once(spark, data_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    first = outputs.archive_extracted_history(spark, tables, str(tmp_path)).count()
    again = outputs.archive_extracted_history(spark, tables, str(tmp_path))
    assert again.count() == first > 0
    assert again.groupBy("layer", "response_id", "position").count().where("count > 1").isEmpty()
    assert again.where("layer = 'raw' and object_type is not null").count() > 0
    shards = glob.glob(f"{tmp_path}/curated_shards/version=*/**/*.json.gz", recursive=True)
    assert shards and all(sum(1 for _ in gzip.open(s)) <= 2000 for s in shards)
