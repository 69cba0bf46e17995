"""History validation, deduplication and outlier fences on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import time

import pytest
from pyspark.sql import functions as F

from marketlake.operators import history as H
from marketlake.session import freed_shuffles

SCHEMA = (
    "run_id STRING, seq BIGINT, timestamp_utc TIMESTAMP, source STRING, canonical_item_id STRING, price DOUBLE, "
    "currency STRING, price_basis STRING, volume DOUBLE, availability DOUBLE, object_type STRING, "
    "object_subtype STRING, type_name STRING"
)


def t(hour):
    return dt.datetime(2026, 1, 1, hour, tzinfo=dt.timezone.utc)


def row(seq, hour, price, item="ak-47", source="steam", currency="USD", basis="listing", volume=None):
    return ("run-1", seq, t(hour), source, item, price, currency, basis, volume, None, "weapon", "Rifle", "Rifle")


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_curate_example(spark):
    rows = [row(1, 1, 10.0), row(2, 1, 10.0), row(3, 2, 10.1), row(4, 3, 10.2), row(5, 4, 10.3), row(6, 5, 500.0)]
    out = H.curate_history(frame(spark, rows)).curated.orderBy("seq").collect()
    assert [r.seq for r in out] == [1, 3, 4, 5, 6]
    assert out[-1].price == pytest.approx(10.6)
    assert [r.price for r in out[:4]] == [10.0, 10.1, 10.2, 10.3]


def test_keep_first_by_seq_not_price(spark):
    rows = [row(7, 1, 99.0), row(3, 1, 10.0), row(3, 1, 10.0), row(9, 1, 1.0)]
    out = H.drop_duplicates(frame(spark, rows)).collect()
    assert len(out) == 1 and out[0].seq == 3 and out[0].price == 10.0
    again = H.drop_duplicates(H.drop_duplicates(frame(spark, rows))).collect()
    assert [r.seq for r in again] == [3]


def test_find_duplicates_null_keys(spark):
    rows = [row(1, 1, 1.0, currency=None), row(2, 1, 2.0, currency=None), row(3, 2, 3.0), row(4, 1, 3.0, currency="usd")]
    out = sorted(r.seq for r in H.find_duplicates(frame(spark, rows)).collect())
    assert out == [1, 2]


def test_validation_rules_and_violations(spark):
    rows = [
        row(1, 1, 10.0),
        row(2, 1, float("nan"), source="Steam"),
        row(3, 2, -1.0, currency="usd", basis="midpoint", volume=-1.0),
        ("run-1", 4, None, "steam", "  ", 1.0, "USD", "sale", None, None, None, None, None),
    ]
    df = frame(spark, rows)
    checked = H.validate_history(df)
    assert [r.seq for r in checked.valid.collect()] == [1]
    rejects = {r.seq: r.failed_rules for r in checked.rejects.collect()}
    assert rejects[2] == ["source_allowed", "price_valid"]
    assert rejects[3] == ["price_valid", "currency_code", "price_basis_allowed", "volume_non_negative"]
    assert rejects[4] == ["timestamp_not_null", "item_id_not_blank"]
    v = {(r.seq, r.rule): r.value for r in H.history_violations(df).collect()}
    assert v[(2, "price_valid")] == "NaN"
    assert v[(4, "timestamp_not_null")] is None
    with pytest.raises(Exception, match="history contract violated: rule"):
        H.validate_history(df, strict=True).valid.collect()


def test_missing_columns_reported_together(spark):
    df = frame(spark, [row(1, 1, 1.0)]).drop("currency", "timestamp_utc")
    with pytest.raises(H.HistoryContractError, match="timestamp_utc, currency"):
        H.validate_history(df)


def test_clip_keeps_rows_and_nulls(spark):
    rows = [row(1, 1, 5.0), row(2, 2, 500.0), row(3, 3, 500.0), row(4, 4, 500.0), row(5, 5, None)]
    out = {r.seq: r.price for r in H.clip_outliers(frame(spark, rows)).collect()}
    assert len(out) == 5
    assert out[5] is None
    assert out[1] == pytest.approx(376.25 - 1.5 * (500 - 376.25))
    flags = {r.seq: r.is_outlier for r in H.flag_outliers(frame(spark, rows)).collect()}
    assert flags == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_zero_spread_and_global_group(spark):
    rows = [row(1, 1, 7.0), row(2, 2, 7.0), row(3, 3, 7.0), row(4, 4, 9.0, item="b")]
    out = {r.seq: r.price for r in H.clip_outliers(frame(spark, rows)).collect()}
    assert out[1] == 7.0 and out[4] == 9.0
    glob = {r.seq: r.price for r in H.clip_outliers(frame(spark, rows), keys=[]).collect()}
    # q1 = 7 and q3 = 7.5 over all four prices, so 9 moves to 7.5 + 1.5 * 0.5.
    assert glob[4] == 8.25
    with pytest.raises(ValueError):
        H.clip_outliers(frame(spark, rows), whisker_width=-1)
    with pytest.raises(ValueError):
        H.clip_outliers(frame(spark, rows), keys=["source", " "])


def test_strict_contract(spark):
    rows = [row(1, 1, 1.5, currency=" usd ", volume=3.0), row(2, 1, 1.5, volume=2.5), row(3, 1, 0.0), row(4, 1, 1.0, item="ab")]
    out = H.validate_history_strict(frame(spark, rows)).collect()
    assert [r.seq for r in out] == [1]
    assert out[0].currency == "USD" and out[0].volume == 3 and float(out[0].price) == 1.5


def test_approx_fences_are_prices(spark):
    rows = [row(i, i % 24, float(i)) for i in range(1, 201)]
    out = H.approx_series_fences(frame(spark, rows)).collect()[0]
    assert out.n == 200
    assert abs(out.q1 - 50.75) <= 2 and abs(out.q3 - 150.25) <= 2
    assert out.q1 == math.floor(out.q1)


def test_shards_bounded(spark):
    rows = [row(i, i % 24, 1.0, item=f"i{i % 7}") for i in range(1, 60)]
    df = H.drop_duplicates(frame(spark, rows))
    out = H.assign_shards(df, rows_per_shard=4).collect()
    positions = sorted(r.position for r in out)
    assert positions == list(range(1, len(out) + 1))
    ordered = sorted(out, key=lambda r: (r.timestamp_utc, r.canonical_item_id, r.seq))
    assert [r.position for r in ordered] == positions
    assert all(r.shard == (r.position - 1) // 4 + 1 for r in out)


def test_short_series_are_curated_in_one_shuffle(spark):
    rows = [row(n, n % 20, float(10 + n % 7 + 300 * (n % 19 == 0)), item=f"item-{n % 2}") for n in range(200)]
    placed, keys = frame(spark, rows).repartition("run_id", "source"), ("run_id", *H.SERIES_KEY)
    short = H.curate_history(placed, keys, ("run_id", *H.OBSERVATION_KEY), short_series=True).curated
    plan = short._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    long = H.curate_history(placed, keys, ("run_id", *H.OBSERVATION_KEY)).curated
    assert sorted(short.collect()) == sorted(long.collect()) and short.where("price > 300").count() == 0


def test_shuffle_files_are_freed_after_each_job(spark, tmp_path):
    def files():
        return {f.getPath() for f in spark.sparkContext._jvm.scala.jdk.javaapi.CollectionConverters.asJava(disk.getAllFiles())}

    disk = spark._jsparkSession.sparkContext().env().blockManager().diskBlockManager()
    before = files()
    with freed_shuffles(spark):
        spark.range(1000).repartition("id").write.parquet(str(tmp_path / "rows"))
    for _ in range(50):
        if not (left := files() - before):
            break
        time.sleep(0.2)
    assert not left and spark.read.parquet(str(tmp_path / "rows")).count() == 1000
