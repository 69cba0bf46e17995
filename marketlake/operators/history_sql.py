"""Reference SQL (DuckDB dialect) for the history quality jobs.

Each statement states, over a table or view ``price_observations``, what
the matching job in :mod:`marketlake.operators.history` returns.  The tests
run both and compare the rows (prices to six decimals: fences on cent
prices fall on rounding ties at fewer places).
"""

# Rows that meet the history contract.
VALID_HISTORY_SQL = """
SELECT * FROM price_observations
WHERE timestamp_utc IS NOT NULL
  AND source IN ('steam', 'steamdt', 'buff163', 'csmoney', 'csfloat')
  AND canonical_item_id IS NOT NULL AND regexp_matches(canonical_item_id, '[^\\s]')
  AND price IS NOT NULL AND NOT isnan(price) AND price >= 0
  AND currency IS NOT NULL AND regexp_full_match(currency, '[A-Z]{3}')
  AND price_basis IN ('listing', 'sale')
  AND (volume IS NULL OR isnan(volume) OR volume >= 0)
  AND (availability IS NULL OR isnan(availability) OR availability >= 0)
"""

# Every row whose observation key occurs more than once (null equals null).
REPEATED_OBSERVATIONS_SQL = """
SELECT * FROM price_observations
QUALIFY count(*) OVER (PARTITION BY timestamp_utc, source, canonical_item_id, currency, price_basis) > 1
"""

# The first row (smallest seq) of each observation key.
FIRST_OBSERVATIONS_SQL = """
SELECT * FROM price_observations
QUALIFY row_number() OVER (
  PARTITION BY timestamp_utc, source, canonical_item_id, currency, price_basis ORDER BY seq) = 1
"""

# Every row with its price clipped to its series' interquartile fences (NaN counts as null).
CLIPPED_PRICES_SQL = """
WITH rows AS (
  SELECT * REPLACE (CASE WHEN isnan(price) THEN NULL ELSE price END AS price) FROM price_observations
), fences AS (
  SELECT source, canonical_item_id, currency, price_basis,
         quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM rows GROUP BY ALL
)
SELECT r.* REPLACE (
  CASE WHEN r.price IS NULL THEN NULL
       ELSE least(greatest(r.price, f.q1 - 1.5 * (f.q3 - f.q1)), f.q3 + 1.5 * (f.q3 - f.q1)) END AS price)
FROM rows r JOIN fences f
  ON r.source IS NOT DISTINCT FROM f.source AND r.canonical_item_id IS NOT DISTINCT FROM f.canonical_item_id
 AND r.currency IS NOT DISTINCT FROM f.currency AND r.price_basis IS NOT DISTINCT FROM f.price_basis
"""

# The curated layer: valid rows, first per observation key, prices clipped per series.
CURATED_HISTORY_SQL = """
WITH valid AS (""" + VALID_HISTORY_SQL + """
), kept AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (
    PARTITION BY timestamp_utc, source, canonical_item_id, currency, price_basis ORDER BY seq) = 1
), fences AS (
  SELECT source, canonical_item_id, currency, price_basis,
         quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
  FROM kept GROUP BY ALL
)
SELECT k.* REPLACE (least(greatest(k.price, f.q1 - 1.5 * (f.q3 - f.q1)), f.q3 + 1.5 * (f.q3 - f.q1)) AS price)
FROM kept k JOIN fences f
  ON k.source = f.source AND k.canonical_item_id = f.canonical_item_id
 AND k.currency = f.currency AND k.price_basis = f.price_basis
"""

# Columns of a history row in the order the jobs return them.
HISTORY_SELECT = (
    "run_id, seq, timestamp_utc, source, canonical_item_id, price, currency, price_basis, "
    "volume, availability, object_type, object_subtype, type_name"
)


def history_rows(sql: str) -> str:
    """``sql`` with its history columns in job output order."""
    return f"SELECT {HISTORY_SELECT} FROM ({sql})"
