"""Job outcomes, raw history, run metrics and run verdicts.

A *job* is one (run, source, item) lookup.  Its captured responses are its
attempts; the response that decides the job is the first successful one in
attempt order, else the last failed one.  Everything here starts from the
parsed responses of :func:`marketlake.sources.responses.parse_responses`,
which are narrow (the body is dropped), so no body ever crosses a shuffle.

Scale notes.  The deciding response and the job's times are found by partial
aggregates over a few numbers a response, never its points, so a job retried
many thousands of times is combined before it is shuffled.  History takes the
points of each job's first success in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import blank_to_null
from marketlake.schemas import SOURCES

JOB_KEY: tuple[str, ...] = ("run_id", "source", "item_id")

# Failure reasons of a job.
HTTP_ERROR = "connector-http-error"
UNKNOWN_SHAPE = "unknown-response-shape"
NO_RESPONSE = "no-response"

# Quality-gate thresholds used when a run does not state its own.
DEFAULT_MIN_SUCCESS_RATE = 0.85
DEFAULT_MIN_RAW_ROWS = 100
DEFAULT_MAX_ITERATIONS = 3

HISTORY_BASIS = "listing"


def usable_price(price: Column) -> Column:
    """A price that is finite (not NaN, not infinite) and above 0."""
    return F.coalesce(~F.isnan(price) & (price > 0) & (price < F.lit(float("inf"))), F.lit(False))


def clean_point_array(points: Column) -> Column:
    """Points of an array with usable prices.

    Parsed points already carry their currency stripped and upper-cased, so
    only the price test remains.
    """
    return F.filter(points, lambda p: usable_price(p["price"]))


def clean_points(points: DataFrame) -> DataFrame:
    """Exploded points with usable prices only, currency stripped and upper-cased."""
    cur = F.upper(F.regexp_replace(F.col("currency"), r"(?U)^\s+|\s+$", ""))
    return points.where(usable_price(F.col("price"))).withColumn("currency", cur)


def with_verdict(responses: DataFrame, parsed_count: Column) -> DataFrame:
    """Add ``success`` and ``reason`` to responses that gave ``parsed_count`` points before price cleaning.

    A response succeeds when its status is below 400 and it yields at least
    one point; one whose prices are all dropped is still a success.
    """
    ok = (F.col("status_code") < 400) & (F.coalesce(parsed_count, F.lit(0)) > 0)
    reason = F.when(F.col("status_code") >= 400, F.lit(HTTP_ERROR)).otherwise(F.lit(UNKNOWN_SHAPE))
    return responses.withColumn("success", ok).withColumn("reason", F.when(~F.col("success"), reason))


def judged_responses(parsed: DataFrame) -> DataFrame:
    """Replace the points of parsed responses by ``clean_points``; add ``success``, ``reason``, ``point_count`` and the points' time span."""
    cleaned = F.coalesce(clean_point_array(F.col("points")), F.array().cast(parsed.schema["points"].dataType))
    return (
        with_verdict(parsed, F.size("points"))
        .withColumn("clean_points", cleaned)
        .withColumn("point_count", F.size("clean_points").cast("bigint"))
        .withColumn("first_point_at", F.array_min(F.col("clean_points.timestamp_utc")))
        .withColumn("last_point_at", F.array_max(F.col("clean_points.timestamp_utc")))
        .drop("points")
    )


def choose_responses(judged: DataFrame) -> DataFrame:
    """One row per job: its deciding response without the points, with the job's start and finish times.

    Responses are ordered by attempt, then response id.  The deciding
    response is the first success, else the last failure.  ``started_at``
    and ``finished_at`` are the least and greatest capture times of the
    job's responses up to and including the deciding one.

    Both steps are aggregates that combine a job's responses before the
    shuffle, however often it was retried.  ``judged`` is read twice, so it
    should be a stored table.
    """
    rows = judged.drop("clean_points")
    response = F.struct(*[c for c in rows.columns if c not in JOB_KEY])
    order = F.struct("attempt", "response_id")
    jobs = rows.groupBy(*JOB_KEY).agg(
        F.coalesce(F.min_by(response, F.when(F.col("success"), order)), F.max_by(response, order)).alias("_chosen")
    )
    jobs = jobs.select(*JOB_KEY, "_chosen.*")
    last = jobs.select(*JOB_KEY, F.struct("attempt", "response_id").alias("_last"))
    times = rows.select(*JOB_KEY, order.alias("_order"), "captured_at").join(last, list(JOB_KEY)).where(F.col("_order") <= F.col("_last"))
    times = times.groupBy(*JOB_KEY).agg(F.min("captured_at").alias("started_at"), F.max("captured_at").alias("finished_at"))
    return jobs.join(times, list(JOB_KEY))


def classify_outcomes(chosen: DataFrame) -> DataFrame:
    """Per job: success, attempts used, reason, deciding response, times and cleaned point count."""
    return chosen.select(
        *JOB_KEY,
        "success",
        F.col("attempt").cast("int").alias("attempts"),
        "reason",
        "response_id",
        "started_at",
        "finished_at",
        "point_count",
    )


def build_history(judged: DataFrame, price_basis: str = HISTORY_BASIS) -> DataFrame:
    """Raw price history: the cleaned points of every job's first successful response.

    The item id stands in for the canonical id, as no catalog context is
    joined; availability is unknown.  Repeated observations are kept.
    """
    first = F.min_by(F.struct("response_id", "clean_points"), F.struct("attempt", "response_id"))
    jobs = judged.where("success").groupBy(*JOB_KEY).agg(first.alias("_first"))
    rows = jobs.select(*JOB_KEY, "_first.response_id", F.explode("_first.clean_points").alias("p"))
    return rows.select(
        "run_id",
        F.col("p.timestamp_utc").alias("timestamp_utc"),
        "source",
        F.col("item_id").alias("canonical_item_id"),
        F.col("p.price").alias("price"),
        F.col("p.currency").alias("currency"),
        F.lit(price_basis).alias("price_basis"),
        F.col("p.volume").cast("double").alias("volume"),
        F.lit(None).cast("double").alias("availability"),
        "response_id",
        F.col("p.position").cast("int").alias("position"),
    )


def with_context(history: DataFrame, targets: DataFrame) -> DataFrame:
    """Give raw history rows the catalog context of the target that their run was asked to price.

    The first target of an item in a run counts (by position, then target id).
    Its canonical id replaces the job's item id, which stays as ``item_id``;
    rows without a target, or with a blank id there, keep the item id.
    """
    first = targets.groupBy("run_id", "item_id").agg(
        F.min_by(F.struct("context"), F.struct("position", "target_id"))["context"].alias("_context")
    )

    def known(name: str) -> Column:
        return blank_to_null(F.col("_context")[name])

    rows = history.withColumnRenamed("canonical_item_id", "item_id").join(first, ["run_id", "item_id"], "left")
    return rows.select(
        "*",
        F.coalesce(known("canonical_item_id"), "item_id").alias("canonical_item_id"),
        *[known(c).alias(c) for c in ("object_type", "object_subtype", "type_name")],
    ).drop("_context")


def quarantine_failures(chosen: DataFrame, responses: DataFrame) -> DataFrame:
    """The deciding response of every failed job, body byte for byte.

    Only the failed jobs' rows meet the raw responses: adaptive execution
    broadcasts them when their measured size allows, so the bodies of all
    other responses are never shuffled.
    """
    failed = chosen.where(~F.col("success")).select(
        "response_id", *JOB_KEY, "attempt", "reason", "status_code", "url"
    )
    bodies = responses.select("response_id", "body")
    return bodies.join(failed, "response_id", "inner").select(
        *JOB_KEY,
        F.col("attempt").cast("int").alias("attempt"),
        "reason",
        F.col("status_code").cast("int").alias("status_code"),
        "url",
        "body",
    )


def run_metrics(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Per (run, source) and per run (source null): job counts, success rate, run duration, raw history rows.

    The run rows come from a rollup, so per-source and per-run counts are
    one aggregation.  A successful job gives one history row per cleaned point.  Duration is the run's recorded finish minus start.
    """
    counts = (
        outcomes.rollup("run_id", "source")
        .agg(
            F.count_if(F.col("success")).alias("successes"),
            F.count_if(~F.col("success")).alias("failures"),
            F.sum(F.when(F.col("success"), F.col("point_count"))).alias("raw_rows"),
            F.grouping_id().alias("_level"),
        )
        .where(F.col("_level") < 3)
    )
    durations = runs.select(
        F.col("run_id").alias("_run_id"),
        (F.unix_micros("finished_at_utc") - F.unix_micros("started_at_utc")).alias("_micros"),
    )
    joined = counts.join(durations, counts["run_id"] == durations["_run_id"], "left")
    total = F.col("successes") + F.col("failures")
    return joined.select(
        "run_id",
        "source",
        F.col("successes").cast("bigint").alias("successes"),
        F.col("failures").cast("bigint").alias("failures"),
        total.cast("bigint").alias("total_jobs"),
        F.when(total > 0, F.col("successes") / total).otherwise(F.lit(0.0)).alias("success_rate"),
        (F.col("_micros") / F.lit(1e6)).alias("duration_seconds"),
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
    )


def _four_places(x: Column) -> Column:
    return F.format_string("%.4f", F.bround(x, 4))


def quality_gate(metrics: DataFrame, runs: DataFrame) -> DataFrame:
    """Pass or fail per run with ordered reasons.

    Reasons: the success rate below the run's minimum, fewer raw history
    rows than its minimum, then any failed job.  A run passes only with no
    reasons, so one failed job fails it whatever the rate.
    """
    totals = metrics.where(F.col("source").isNull()).select(
        "run_id", "success_rate", "total_jobs", F.col("successes").alias("success_count"), F.col("failures").alias("failure_count"), "raw_rows"
    )
    limits = runs.select(
        F.col("run_id").alias("_r"),
        F.col("min_success_rate").cast("double").alias("_min_rate"),
        F.col("min_raw_rows").cast("bigint").alias("_min_rows"),
    )
    j = totals.join(limits, F.col("run_id") == F.col("_r"), "left")
    min_rate = F.coalesce(F.col("_min_rate"), F.lit(DEFAULT_MIN_SUCCESS_RATE))
    min_rows = F.coalesce(F.col("_min_rows"), F.lit(DEFAULT_MIN_RAW_ROWS).cast("bigint"))
    raw_rows = F.col("raw_rows")
    reasons = F.array_compact(
        F.array(
            F.when(
                F.col("success_rate") < min_rate,
                F.format_string(
                    "success_rate_below_threshold (%s < %s)", _four_places(F.col("success_rate")), _four_places(min_rate)
                ),
            ),
            F.when(
                raw_rows < min_rows,
                F.format_string("raw_rows_below_threshold (%d < %d)", raw_rows, min_rows),
            ),
            F.when(F.col("failure_count") > 0, F.format_string("failures_present (%d)", F.col("failure_count"))),
        )
    )
    return j.select(
        "run_id",
        "success_rate",
        raw_rows.alias("raw_row_count"),
        F.col("total_jobs").cast("bigint").alias("total_jobs"),
        F.col("success_count").cast("bigint").alias("success_count"),
        F.col("failure_count").cast("bigint").alias("failure_count"),
        (F.size(reasons) == 0).alias("passed"),
        reasons.alias("reasons"),
    )


def final_run_verdict(runs: DataFrame, gate: DataFrame) -> DataFrame:
    """Per extraction request (batch): the iteration whose verdict stands.

    Only iterations 1 to the request's cap count (3 when unset).  The
    standing iteration is the first passing one, else the last counted one;
    iterations are never combined.  A run without jobs has not passed.
    """
    g = gate.select(
        F.col("run_id").alias("_g_run"),
        F.col("passed").alias("_passed"),
        F.col("reasons").alias("_reasons"),
        F.col("success_rate").alias("_rate"),
        F.col("raw_row_count").alias("_rows"),
    )
    per_run = runs.join(g, runs["run_id"] == g["_g_run"], "left").select(
        "batch_id",
        F.col("iteration").cast("int").alias("iteration"),
        "run_id",
        F.coalesce(F.col("max_iterations"), F.lit(DEFAULT_MAX_ITERATIONS)).alias("_cap"),
        F.coalesce(F.col("_passed"), F.lit(False)).alias("passed"),
        F.coalesce(F.col("_reasons"), F.array(F.lit("no_jobs"))).alias("reasons"),
        F.coalesce(F.col("_rate"), F.lit(0.0)).alias("success_rate"),
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("raw_row_count"),
    )
    cap = Window.partitionBy("batch_id")
    counted = per_run.withColumn("_batch_cap", F.min_by("_cap", "iteration").over(cap)).where(
        (F.col("iteration") >= 1) & (F.col("iteration") <= F.col("_batch_cap"))
    )
    pick = F.struct("iteration", "run_id", "passed", "reasons", "success_rate", "raw_row_count")
    agg = counted.groupBy("batch_id").agg(
        F.min_by(pick, F.when(F.col("passed"), F.col("iteration"))).alias("_first_pass"),
        F.max_by(pick, F.col("iteration")).alias("_last"),
        F.count_distinct("iteration").alias("iterations_run"),
    )
    chosen = F.when(F.col("_first_pass").isNotNull(), F.col("_first_pass")).otherwise(F.col("_last"))
    return agg.select(
        "batch_id",
        chosen["iteration"].alias("iteration"),
        chosen["run_id"].alias("run_id"),
        chosen["passed"].alias("passed"),
        chosen["reasons"].alias("reasons"),
        chosen["success_rate"].alias("success_rate"),
        chosen["raw_row_count"].alias("raw_row_count"),
        F.col("iterations_run").cast("int").alias("iterations_run"),
    )


def failure_reason_summary(chosen: DataFrame) -> DataFrame:
    """Failed jobs per (run, source, reason, final status), with their share of the run's jobs there."""
    per = chosen.groupBy("run_id", "source").agg(F.count(F.lit(1)).alias("_jobs"))
    failed = chosen.where(~F.col("success")).groupBy("run_id", "source", "reason", "status_code").agg(
        F.count(F.lit(1)).alias("failed_jobs")
    )
    j = failed.join(per, ["run_id", "source"], "inner")
    return j.select(
        "run_id",
        "source",
        "reason",
        F.col("status_code").cast("int").alias("status_code"),
        F.col("failed_jobs").cast("bigint").alias("failed_jobs"),
        (F.col("failed_jobs") / F.col("_jobs")).alias("share"),
    )


def source_coverage(chosen: DataFrame) -> DataFrame:
    """Per (item, source): jobs, successful jobs, history points and their time span.

    Points are the cleaned points of successful jobs' deciding responses,
    so the counts come from the chosen rows directly, with no join back to
    the history table.
    """
    ok = F.col("success")
    per_job = chosen.select(
        "item_id",
        "source",
        ok.alias("success"),
        F.when(ok, F.col("point_count")).otherwise(F.lit(0)).alias("_points"),
        F.when(ok, F.col("first_point_at")).alias("_first"),
        F.when(ok, F.col("last_point_at")).alias("_last"),
    )
    agg = per_job.groupBy("item_id", "source").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if("success").alias("successful_jobs"),
        F.sum("_points").alias("points"),
        F.min("_first").alias("first_seen"),
        F.max("_last").alias("last_seen"),
    )
    return agg.select(
        "item_id",
        "source",
        F.col("jobs").cast("bigint").alias("jobs"),
        F.col("successful_jobs").cast("bigint").alias("successful_jobs"),
        F.coalesce(F.col("points"), F.lit(0)).cast("bigint").alias("points"),
        "first_seen",
        "last_seen",
    )


def normalize_sources(runs: DataFrame, known: tuple[str, ...] = SOURCES) -> DataFrame:
    """Each run's requested marketplaces as a clean ordered list, or an error.

    Names are stripped and lower-cased.  A blank or unknown name rejects the
    run, naming the first such original value.  Repeats keep their first
    occurrence; an empty request means every known marketplace.
    """
    names = F.col("selected_sources")
    cleaned = F.transform(names, lambda s: F.lower(F.regexp_replace(s, r"(?U)^\s+|\s+$", "")))
    pairs = F.arrays_zip(names.alias("orig"), cleaned.alias("clean"))
    bad = F.filter(
        pairs,
        lambda p: p["clean"].isNull() | (F.length(p["clean"]) == 0) | ~p["clean"].isin(*known),
    )
    first_bad = F.try_element_at(bad, F.lit(1))
    error = F.when(
        first_bad.isNotNull(),
        F.when(
            first_bad["clean"].isNull() | (F.length(first_bad["clean"]) == 0), F.lit("blank source")
        ).otherwise(F.concat(F.lit("unknown source: "), first_bad["orig"])),
    )
    everything = F.array(*[F.lit(s) for s in known])
    sources = F.when(F.coalesce(F.size(names), F.lit(0)) == 0, everything).otherwise(F.array_distinct(cleaned))
    return runs.select("run_id", F.when(error.isNull(), sources).alias("sources"), error.alias("error"))
