"""History jobs against their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pytest

from marketlake.operators import history_sql as Q
from marketlake.plans import history as plans

CASES = {
    "validate_history": Q.VALID_HISTORY_SQL,
    "find_duplicates": Q.REPEATED_OBSERVATIONS_SQL,
    "drop_duplicates": Q.FIRST_OBSERVATIONS_SQL,
    "clip_outliers": Q.CLIPPED_PRICES_SQL,
    "curate_history": Q.CURATED_HISTORY_SQL,
}


def _key(seq, run_id, price):
    p = None if price is None or price != price else round(price, 6)
    return (seq, run_id, p)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, sf, name):
    folder = f"{data_dir}/{sf}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW price_observations AS SELECT * FROM read_parquet('{folder}/price_observations.parquet')")
    expected = sorted(_key(*r) for r in con.execute(f"SELECT seq, run_id, price FROM ({CASES[name]})").fetchall())
    got = sorted(_key(r.seq, r.run_id, r.price) for r in getattr(plans, name)(spark, folder).select("seq", "run_id", "price").collect())
    assert got == expected
