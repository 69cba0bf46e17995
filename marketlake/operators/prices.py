"""Market analysis over curated price history: daily prices, trends, spreads and an index.

Curated history holds at most one price per series and moment, so the first
and last price of a day are well defined.  Rows are reduced to one per series
and day before any window runs; a window partition is then bounded by the
number of days a series has lived, however often its item was priced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import blank_to_null
from marketlake.schemas import SERIES_KEY, SOURCES

# Averages of one price repeated differ by rounding only; a real move is far larger.
FLAT_TOLERANCE = 1e-12

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def _series_days() -> Window:
    return Window.partitionBy(*SERIES_KEY).orderBy(F.unix_date("day"))


def price_windows(curated: DataFrame) -> DataFrame:
    """Daily prices of each series with trailing 7- and 30-day averages and price ratios.

    Windows span calendar days and count only days that have prices.  A ratio
    compares a day's close with the latest close at least 7 (30) days older;
    it is null without one, or when that close is 0.  Infinite prices are left out.
    """
    price = F.col("price")
    daily = (
        curated.where(price < float("inf"))
        .groupBy(*SERIES_KEY, F.to_date("timestamp_utc").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("observations"),
            F.min_by(price, "timestamp_utc").alias("open"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
            F.max_by(price, "timestamp_utc").alias("close"),
            F.avg(price).alias("average"),
            F.sum("volume").alias("volume"),
        )
    )

    def trailing(days: int) -> Column:
        return F.avg("average").over(_series_days().rangeBetween(1 - days, 0))

    def ratio(days: int) -> Column:
        earlier = F.last("close").over(_series_days().rangeBetween(Window.unboundedPreceding, -days))
        return F.when(earlier != 0, F.col("close") / earlier)

    return daily.select(
        "*",
        trailing(7).alias("average_7d"),
        trailing(30).alias("average_30d"),
        ratio(7).alias("ratio_7d"),
        ratio(30).alias("ratio_30d"),
    )


def price_trends(windows: DataFrame, days: int = 30) -> DataFrame:
    """Each series' growth per day over the last ``days`` calendar days it has prices for.

    A least-squares line through the logarithm of the daily averages gives the
    daily factor, the price it fits on the last day and the share of variance
    it explains.  A series with one day has no factor; one whose price never
    moved has the factor 1 and no explained variance.
    """
    last_day = F.max("day").over(Window.partitionBy(*SERIES_KEY))
    recent = (
        windows.where("average > 0")
        .withColumn("last_day", last_day)
        .withColumn("_age", F.date_diff("day", "last_day"))
        .where(F.col("_age") > -days)
    )
    level = F.ln("average")
    lines = recent.groupBy(*SERIES_KEY, "last_day").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope(level, F.col("_age").cast("double")).alias("_slope"),
        F.regr_intercept(level, F.col("_age").cast("double")).alias("_level"),
        F.regr_r2(level, F.col("_age").cast("double")).alias("_r2"),
        F.min("average").alias("_low"),
        F.max("average").alias("_high"),
    )
    single = F.col("days") == 1
    flat = F.col("_high") - F.col("_low") <= F.col("_high") * FLAT_TOLERANCE
    return lines.select(
        *SERIES_KEY,
        "last_day",
        "days",
        F.when(~single, F.when(flat, F.lit(1.0)).otherwise(F.exp("_slope"))).alias("daily_factor"),
        F.when(single | flat, F.col("_high")).otherwise(F.exp("_level")).alias("fitted_price"),
        F.when(~single & ~flat, F.round("_r2", 6)).alias("r_squared"),
    )


def market_spreads(curated: DataFrame) -> DataFrame:
    """Cheapest and dearest marketplace of every item at each moment one of them has a price.

    A marketplace's price holds for 24 hours.  Moments are looked at day by
    day, with the day before at hand, so that a much-traded item is spread
    over as many tasks as it has days.
    """
    item = ["canonical_item_id", "currency", "price_basis"]
    markets = sorted(SOURCES)
    moments = (
        curated.where("price > 0 and price < double('infinity')")
        .groupBy(*item, "timestamp_utc")
        .agg(*[F.max(F.when(F.col("source") == m, F.col("price"))).alias(m) for m in markets])
    )
    own_day = F.to_date("timestamp_utc")
    spread_out = moments.withColumn("_day", F.explode(F.array(own_day, F.date_add(own_day, 1))))
    held = Window.partitionBy(*item, "_day").orderBy(F.unix_micros("timestamp_utc")).rangeBetween(-DAY_MICROS, 0)
    current = spread_out.select(
        *item, "timestamp_utc", "_day", *[F.last(m, ignorenulls=True).over(held).alias(m) for m in markets]
    ).where(F.col("_day") == own_day)

    def holder(price: Column) -> Column:
        return F.coalesce(*[F.when(F.col(m) == price, F.lit(m)) for m in markets])

    low, high = F.least(*markets), F.greatest(*markets)
    priced = sum((F.col(m).isNotNull().cast("bigint") for m in markets), F.lit(0).cast("bigint"))
    return current.select(
        *item,
        "timestamp_utc",
        priced.alias("sources"),
        holder(low).alias("low_source"),
        low.alias("low_price"),
        holder(high).alias("high_source"),
        high.alias("high_price"),
        (high / low).alias("spread"),
    ).where("sources >= 2")


def item_types(observations: DataFrame) -> DataFrame:
    """Item type of each item: the first one recorded that isn't blank."""
    kind = blank_to_null(F.col("object_type"))
    return observations.where(kind.isNotNull()).groupBy("canonical_item_id").agg(F.min_by(kind, "seq").alias("object_type"))


def category_price_index(windows: DataFrame, types: DataFrame) -> DataFrame:
    """Chained daily price index per item type and currency, 100 on the first day.

    A day's factor is the geometric mean of the price moves of those series
    that have a price on that day and the day before, so items entering or
    leaving the sample don't move the index.
    """
    before = _series_days()
    moves = windows.where("average > 0").select(
        "canonical_item_id",
        "currency",
        "day",
        F.when(
            F.date_diff("day", F.lag("day").over(before)) == 1, F.ln("average") - F.ln(F.lag("average").over(before))
        ).alias("_move"),
    )
    daily = (
        moves.join(types, "canonical_item_id", "left")
        .groupBy(F.coalesce("object_type", F.lit("unknown")).alias("object_type"), "currency", "day")
        .agg(F.count("_move").alias("matched_series"), F.avg("_move").alias("_move"))
    )
    so_far = Window.partitionBy("object_type", "currency").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "object_type",
        "currency",
        "day",
        "matched_series",
        F.exp("_move").alias("day_factor"),
        (100 * F.exp(F.coalesce(F.sum("_move").over(so_far), F.lit(0.0)))).alias("index_value"),
    )
