"""Price-history quality jobs: validation, deduplication, outlier fences, curation.

A *series* is one marketplace's prices for one item in one currency and price
basis; an *observation* is one timestamped point of a series.  Null key values
form their own group and text is compared exactly.

Scale notes.  Deduplication keeps the first row of each observation key with a
ranked window; Spark plans it with a map-side group limit, so a key repeated
millions of times is cut down before the shuffle.  Exact quartiles come from
running counts of equal prices, so the rows of one very large series spread over
tasks by price.  Fences come back to the rows through an
equi-join on the series key; adaptive execution broadcasts the fence table
when its measured size is small and splits skewed partitions otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import category_slug, strip
from marketlake.schemas import OBSERVATION_KEY, PRICE_BASES, SERIES_KEY, SOURCES

# Rule names of the history contract, in the order they are checked.
HISTORY_RULES: tuple[str, ...] = (
    "timestamp_not_null",
    "source_allowed",
    "item_id_not_blank",
    "price_valid",
    "currency_code",
    "price_basis_allowed",
    "volume_non_negative",
    "availability_non_negative",
)

REQUIRED_HISTORY_COLUMNS: tuple[str, ...] = (
    "timestamp_utc",
    "source",
    "canonical_item_id",
    "price",
    "currency",
    "price_basis",
)


class HistoryContractError(ValueError):
    """Raised when a history table lacks required columns."""


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_HISTORY_COLUMNS) -> None:
    """Fail with every missing required column named, in contract order."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise HistoryContractError("missing required columns: " + ", ".join(missing))


def column_list(df: DataFrame, columns: Iterable[str] | str | None, what: str) -> list[str]:
    """Normalize a column-list argument: repeats collapse, blank or absent names fail."""
    if columns is None:
        return []
    if isinstance(columns, str):
        columns = [columns]
    out: list[str] = []
    for c in columns:
        if c is None or not str(c).strip():
            raise ValueError(f"{what}: column names must not be blank")
        if c not in df.columns:
            raise ValueError(f"{what}: unknown column {c!r}")
        if c not in out:
            out.append(c)
    return out


def _nan_to_null(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def _double_text(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))


def _optional(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("double")


def history_rules(df: DataFrame) -> list[tuple[str, Column, Column]]:
    """(rule name, passes, offending value as text) for each rule of the contract."""
    require_columns(df)
    ts = F.col("timestamp_utc")
    source = F.col("source")
    item = F.col("canonical_item_id")
    price = F.col("price").cast("double")
    currency = F.col("currency")
    basis = F.col("price_basis")
    volume = _optional(df, "volume").cast("double")
    availability = _optional(df, "availability").cast("double")
    return [
        ("timestamp_not_null", ts.isNotNull(), ts.cast("string")),
        ("source_allowed", F.coalesce(source.isin(*SOURCES), F.lit(False)), source),
        ("item_id_not_blank", F.coalesce(F.length(strip(item)) > 0, F.lit(False)), item),
        (
            "price_valid",
            F.coalesce(~F.isnan(price) & (price >= 0), F.lit(False)),
            _double_text(price),
        ),
        ("currency_code", F.coalesce(currency.rlike(r"\A[A-Z]{3}\z"), F.lit(False)), currency),
        ("price_basis_allowed", F.coalesce(basis.isin(*PRICE_BASES), F.lit(False)), basis),
        ("volume_non_negative", volume.isNull() | F.isnan(volume) | (volume >= 0), _double_text(volume)),
        (
            "availability_non_negative",
            availability.isNull() | F.isnan(availability) | (availability >= 0),
            _double_text(availability),
        ),
    ]


def failed_rules(df: DataFrame) -> Column:
    """Array of the names of the rules a row fails, in rule order (empty when valid)."""
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok, _ in history_rules(df)]))


def _raise_on_first_failure(df: DataFrame, context: str) -> Column:
    """A condition that is true for valid rows and raises at the first failing rule."""
    rules = history_rules(df)
    expr: Column = F.lit(True)
    for name, ok, _ in reversed(rules):
        expr = F.when(~ok, F.raise_error(F.lit(f"{context}: rule {name} failed")).cast("boolean")).otherwise(expr)
    return expr


@dataclass(frozen=True)
class Validated:
    """Rows that meet the contract, and the rest with the rules they failed."""

    valid: DataFrame
    rejects: DataFrame


def validate_history(df: DataFrame, strict: bool = False) -> Validated:
    """Check rows against the history contract.

    The default splits rows: ``valid`` holds rows meeting every rule (repeats
    kept), ``rejects`` the other rows plus ``failed_rules``.  In strict mode
    evaluating ``valid`` stops with an error naming the first failing rule.
    """
    checked = df.withColumn("failed_rules", failed_rules(df))
    rejects = checked.where(F.size("failed_rules") > 0)
    if strict:
        valid = df.where(_raise_on_first_failure(df, "history contract violated"))
    else:
        valid = checked.where(F.size("failed_rules") == 0).drop("failed_rules")
    return Validated(valid=valid, rejects=rejects)


def history_violations(df: DataFrame, id_columns: Sequence[str] = ("seq", "run_id")) -> DataFrame:
    """One row per (row, failed rule): the row's ids, the rule and the offending value as text."""
    rules = history_rules(df)
    entries = F.array(
        *[
            F.when(~ok, F.struct(F.lit(name).alias("rule"), value.alias("value")))
            for name, ok, value in rules
        ]
    )
    return (
        df.select(*id_columns, F.explode(F.array_compact(entries)).alias("v"))
        .select(*id_columns, "v.rule", "v.value")
    )


def validate_history_strict(df: DataFrame) -> DataFrame:
    """Rows meeting the strict row contract, with decimal prices and whole-number counts.

    Strict rules: a timestamp; a known marketplace; an item id of at least 3
    characters; a price above 0 that a decimal with 18 places holds; a currency of exactly three characters once
    stripped (then upper-cased); a non-empty price basis; volume and
    availability null or whole numbers of at least 0.
    """
    require_columns(df)
    price = F.col("price").cast("double")
    currency = strip(F.col("currency"))
    volume = _optional(df, "volume").cast("double")
    availability = _optional(df, "availability").cast("double")

    def whole(c: Column) -> Column:
        finite = ~F.isnan(c) & (F.abs(c) < float("inf"))
        return c.isNull() | (finite & (c >= 0) & (c < 2.0**63) & (c == F.rint(c)))

    ok = (
        F.col("timestamp_utc").isNotNull()
        & F.coalesce(F.col("source").isin(*SOURCES), F.lit(False))
        & F.coalesce(F.length("canonical_item_id") >= 3, F.lit(False))
        & F.coalesce(~F.isnan(price) & (price > 0) & (price < float("inf")), F.lit(False))
        & price.try_cast("decimal(38,18)").isNotNull()
        & F.coalesce(F.length(currency) == 3, F.lit(False))
        & F.coalesce(F.length("price_basis") > 0, F.lit(False))
        & whole(volume)
        & whole(availability)
    )
    return df.where(ok).select(
        "seq",
        "run_id",
        "timestamp_utc",
        "source",
        "canonical_item_id",
        price.try_cast("decimal(38,18)").alias("price"),
        F.upper(currency).alias("currency"),
        "price_basis",
        volume.try_cast("bigint").alias("volume"),
        availability.try_cast("bigint").alias("availability"),
    )


def find_duplicates(df: DataFrame, key: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Every row whose key occurs in two or more rows (price is not part of the key).

    The repeated keys are found with a partially aggregated count, then the
    rows are picked with a null-safe semi-join, so a hot key never has to fit
    in one window buffer.
    """
    key = column_list(df, key, "find_duplicates")
    repeated = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(key)])
    )
    cond = [df[k].eqNullSafe(repeated[f"_k{i}"]) for i, k in enumerate(key)]
    return df.join(repeated, cond, "left_semi")


def drop_duplicates(df: DataFrame, key: Sequence[str] = OBSERVATION_KEY, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Keep the first row of each key by ``order`` (ties are identical copies)."""
    key = column_list(df, key, "drop_duplicates")
    order = column_list(df, order, "drop_duplicates")
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _check_whisker(whisker_width: float) -> None:
    if whisker_width is None or whisker_width < 0:
        raise ValueError("whisker_width must be a non-negative number")


def series_quartiles(df: DataFrame, keys: Sequence[str], price: Column) -> DataFrame:
    """Exact first and third quartile (``q1``, ``q3``) of each series, equal to ``percentile``.

    Equal prices are counted first, which spreads a long series over tasks by
    price. Its quartiles are then read off the running counts, with one row for
    each different price; those rows can spill, so no task must hold them all.
    A series without prices has null quartiles.
    """
    names = [f"_k{i}" for i in range(len(keys))]
    prices = df.select(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)], price.alias("_p"))
    series = Window.partitionBy(*names)
    counts = (
        prices.groupBy(*names, "_p")
        .agg(F.count("_p").alias("_n"))
        .withColumn("_reached", F.sum("_n").over(series.orderBy("_p")))
        .withColumn("_last", F.sum("_n").over(series) - 1)
    )

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_reached") > rank, F.col("_p")))

    def quartile(share: float) -> Column:
        """Between the prices at the two ranks (from 0) around the quartile's place."""
        place = F.col("_last") * share
        part = F.max(place - F.floor(place))
        low, high = at(F.floor(place)), at(F.ceil(place))
        return F.when(low == high, low).otherwise((1 - part) * low + part * high)

    found = counts.groupBy(*names).agg(quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    return found.select(*[F.col(n).alias(k) for n, k in zip(names, keys, strict=True)], "q1", "q3")


def series_fences(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    whisker_width: float = 1.5,
    price_column: str = "price",
) -> DataFrame:
    """Exact quartiles and IQR fences of each series' non-null, non-NaN prices.

    Infinite quartiles give no fence: it is null, and no price is moved or flagged by it.
    """
    keys = column_list(df, keys, "series_fences")
    q = series_quartiles(df, keys, _nan_to_null(F.col(price_column).cast("double")))
    return q.select(*keys, "q1", "q3", *_fences(F.col("q1"), F.col("q3"), whisker_width))


def _fences(q1: Column, q3: Column, whisker_width: float) -> tuple[Column, Column]:
    _check_whisker(whisker_width)
    w = F.lit(float(whisker_width))
    return _nan_to_null(q1 - w * (q3 - q1)).alias("lower_fence"), _nan_to_null(q3 + w * (q3 - q1)).alias("upper_fence")


def with_fences(df: DataFrame, keys: Sequence[str], whisker_width: float = 1.5) -> DataFrame:
    """Add the same fences as :func:`series_fences` to each row, without a join.

    The different prices of a series are held in one task, so this is for short
    series, such as those of a single run. Rows that are already placed by some
    of the keys don't shuffle.
    """
    price = _nan_to_null(F.col("price").cast("double"))
    quartiles = F.percentile(price, F.array(F.lit(0.25), F.lit(0.75))).over(Window.partitionBy(*keys))
    rows = df.withColumn("_q", quartiles)
    return rows.select(*df.columns, *_fences(F.col("_q")[0], F.col("_q")[1], whisker_width))


def attach_fences(df: DataFrame, fences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``lower_fence``/``upper_fence`` of each row's series (null-safe key match)."""
    f = fences.select(
        *[F.col(k).alias(f"_f{i}") for i, k in enumerate(keys)],
        F.col("lower_fence"),
        F.col("upper_fence"),
    )
    if not keys:
        # One global group: the fence table has exactly one row.
        return df.join(F.broadcast(f.withColumn("_g", F.lit(0))), F.lit(0) == F.col("_g"), "left").drop("_g")
    cond = [df[k].eqNullSafe(f[f"_f{i}"]) for i, k in enumerate(keys)]
    out = df.join(f, cond, "left")
    return out.drop(*[f"_f{i}" for i in range(len(keys))])


def flag_outliers(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    whisker_width: float = 1.5,
    price_column: str = "price",
) -> DataFrame:
    """Add ``is_outlier`` (strictly outside the series' fences) and the fences."""
    keys = column_list(df, keys, "flag_outliers")
    fences = series_fences(df, keys, whisker_width, price_column)
    out = attach_fences(df, fences, keys)
    p = _nan_to_null(F.col(price_column).cast("double"))
    flag = F.coalesce((p < F.col("lower_fence")) | (p > F.col("upper_fence")), F.lit(False))
    return out.withColumn("is_outlier", flag).select(*df.columns, "is_outlier", "lower_fence", "upper_fence")


def clip_to_fences(price: Column, lower: Column, upper: Column) -> Column:
    """Move a price into [lower, upper]; a null (or NaN) price stays null."""
    p = _nan_to_null(price)
    return F.when(p.isNotNull(), F.least(F.greatest(p, lower), upper))


def clip_outliers(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    whisker_width: float = 1.5,
    price_column: str = "price",
) -> DataFrame:
    """Replace each price by the nearest fence of its series when outside; no row is removed."""
    keys = column_list(df, keys, "clip_outliers")
    fences = series_fences(df, keys, whisker_width, price_column)
    out = attach_fences(df, fences, keys)
    clipped = clip_to_fences(F.col(price_column).cast("double"), F.col("lower_fence"), F.col("upper_fence"))
    return out.withColumn(price_column, clipped).select(*df.columns)


@dataclass(frozen=True)
class Curated:
    """Curated rows, the rows rejected by the contract, and the fences used."""

    curated: DataFrame
    rejects: DataFrame
    fences: DataFrame


def curate_history(
    df: DataFrame,
    series_key: Sequence[str] = SERIES_KEY,
    observation_key: Sequence[str] = OBSERVATION_KEY,
    whisker_width: float = 1.5,
    order: Sequence[str] = ("seq",),
    short_series: bool = False,
) -> Curated:
    """Curated layer: valid rows, first row per observation, prices clipped per series.

    Quartiles are computed on the deduplicated rows only.  The result is
    checked against the contract again; a violation stops the job.  With
    ``short_series`` each series is read in one task (see :func:`with_fences`).
    """
    checked = validate_history(df)
    kept = drop_duplicates(checked.valid, observation_key, order)
    fences = series_fences(kept, series_key, whisker_width)
    joined = with_fences(kept, series_key, whisker_width) if short_series else attach_fences(kept, fences, list(series_key))
    clipped = joined.withColumn(
        "price", clip_to_fences(F.col("price").cast("double"), F.col("lower_fence"), F.col("upper_fence"))
    ).select(*df.columns)
    curated = clipped.where(_raise_on_first_failure(clipped, "curated history violates the contract"))
    return Curated(curated=curated, rejects=checked.rejects, fences=fences)


def approx_series_fences(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    whisker_width: float = 1.5,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quartiles and fences per series from mergeable quantile sketches.

    Each estimate is an actual price of the series whose rank is within
    ``n / accuracy`` of the exact rank; sketches merge across partitions, so
    a series of any size is summarized in bounded memory.
    """
    _check_whisker(whisker_width)
    keys = column_list(df, keys, "approx_series_fences")
    p = F.col("price").cast("double")
    rows = df.where(p.isNotNull() & ~F.isnan(p))
    q = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(p, [0.25, 0.75], accuracy).alias("_q"),
    )
    q1 = F.col("_q")[0]
    q3 = F.col("_q")[1]
    w = F.lit(float(whisker_width))
    return q.select(
        *keys,
        "n",
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - w * (q3 - q1)).alias("lower_fence"),
        (q3 + w * (q3 - q1)).alias("upper_fence"),
    )


def series_quality_report(df: DataFrame, series_key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series: raw, rejected, duplicate, kept and clipped row counts, and the fences."""
    keys = list(series_key)
    fails = failed_rules(df)
    raw = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.size(fails) > 0).alias("rejected_rows"),
    )
    checked = validate_history(df)
    kept = drop_duplicates(checked.valid)
    fences = series_fences(kept, keys)
    joined = attach_fences(kept, fences, keys)
    price = F.col("price").cast("double")
    clipped = clip_to_fences(price, F.col("lower_fence"), F.col("upper_fence"))
    changed = ~clipped.eqNullSafe(_nan_to_null(price))
    kept_stats = joined.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count_if(changed).alias("clipped_rows"),
        F.first("lower_fence").alias("lower_fence"),
        F.first("upper_fence").alias("upper_fence"),
    )
    k = kept_stats.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)], "kept_rows", "clipped_rows", "lower_fence", "upper_fence")
    cond = [raw[c].eqNullSafe(k[f"_k{i}"]) for i, c in enumerate(keys)]
    out = raw.join(k, cond, "left")
    kept_rows = F.coalesce(F.col("kept_rows"), F.lit(0)).cast("bigint")
    valid_rows = F.col("raw_rows") - F.col("rejected_rows")
    return out.select(
        *keys,
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
        (valid_rows - kept_rows).cast("bigint").alias("duplicate_rows"),
        kept_rows.alias("kept_rows"),
        F.coalesce(F.col("clipped_rows"), F.lit(0)).cast("bigint").alias("clipped_rows"),
        "lower_fence",
        "upper_fence",
    )


def assign_shards(
    df: DataFrame, rows_per_shard: int = 2000, within: Sequence[str] = (), order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Number rows into shards of at most ``rows_per_shard`` within (source, category).

    Columns in ``within`` split the groups further.  Rows are ordered by time, item and ``order``.  A (source, category) group can
    hold a large share of all rows, so it is never ranked in one window:
    rows are ranked within each (source, category, timestamp) bucket, whose
    size is bounded by the number of items, and each bucket's offset is the
    running total of the bucket sizes before it.
    """
    if rows_per_shard is None or rows_per_shard < 1:
        raise ValueError("rows_per_shard must be at least 1")
    group = [*within, "source", "category"]
    bucket = [*group, "timestamp_utc"]
    rows = df.withColumn("category", category_slug(F.col("object_type")))
    sizes = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy(*group).orderBy(F.col("timestamp_utc").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(bucket)],
        F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"),
    )
    local = Window.partitionBy(*bucket).orderBy(*[F.col(c).asc_nulls_first() for c in ("canonical_item_id", *order)])
    ranked = rows.withColumn("_local", F.row_number().over(local))
    cond = [ranked[c].eqNullSafe(offsets[f"_g{i}"]) for i, c in enumerate(bucket)]
    joined = ranked.join(offsets, cond, "inner")
    position = (F.col("_offset") + F.col("_local")).cast("bigint")
    return joined.select(
        *df.columns,
        "category",
        position.alias("position"),
        (F.floor((position - 1) / F.lit(rows_per_shard)) + 1).cast("int").alias("shard"),
    )


def cross_run_duplicates(df: DataFrame) -> DataFrame:
    """Observations stored by two or more runs, each run curated on its own.

    Each run deduplicates only within itself, so the same observation can be
    stored once per run.  Returns the runs holding each such key and whether
    they agree on the price.
    """
    per_run = curate_history(
        df,
        series_key=("run_id",) + SERIES_KEY,
        observation_key=("run_id",) + OBSERVATION_KEY,
    ).curated
    key = list(OBSERVATION_KEY)
    grouped = per_run.groupBy(*key).agg(
        F.count_distinct("run_id").alias("run_count"),
        F.sort_array(F.collect_set("run_id")).alias("runs"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    return grouped.where(F.col("run_count") >= 2).select(
        *key,
        F.col("run_count").cast("bigint").alias("run_count"),
        "runs",
        "min_price",
        "max_price",
        (F.col("min_price") == F.col("max_price")).alias("same_price"),
    )
