"""Price-lookup targets and extraction jobs.

A target is one catalog item to price: the id and name the marketplaces are
asked for, and the item's category context.  A job pairs a run's
marketplaces with the run's targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.text import blank_to_null
from marketlake.operators.catalog import usable_catalog_files
from marketlake.schemas import TARGET_COLUMNS

# Default number of targets of one extraction run.
DEFAULT_TARGET_LIMIT = 50

# Lookup parameter names that differ from the common ones, per marketplace.
ID_PARAMS: dict[str, str] = {"buff163": "goods_id"}
NAME_PARAMS: dict[str, str] = {"csmoney": "name"}
DEFAULT_ID_PARAM = "item_id"
DEFAULT_NAME_PARAM = "market_hash_name"

JOB_COLUMNS: tuple[str, ...] = (
    "run_id",
    "job_seq",
    "source",
    "item_id",
    "canonical_item_id",
    "id_param",
    "name_param",
    "lookup_name",
    "success",
    "reason",
)


def _v(c: str) -> Column:
    return blank_to_null(F.col(c))


def build_targets(rows: DataFrame) -> DataFrame:
    """Targets of catalog rows (output of ``read_catalog``), repeats kept.

    Values are stripped and blank is null; rows without an id are dropped.
    The lookup id is the ``csfloat`` source key, else the listing id, else
    the canonical id.  The name is the raw market name kept in the metadata,
    else the market name, the item name, ``weapon | skin`` or the id.  The
    currency is left unknown so each marketplace's default applies.
    """
    kept = rows.where(F.col("error").isNull()).withColumn("_id", _v("canonical_item_id")).where(F.col("_id").isNotNull())
    weapon_skin = F.when(
        _v("weapon").isNotNull() & _v("skin_name").isNotNull(), F.concat(_v("weapon"), F.lit(" | "), _v("skin_name"))
    )
    return kept.select(
        "file_id",
        "row_number",
        F.coalesce(blank_to_null(F.col("source_keys")["csfloat"]), _v("listing_id"), F.col("_id")).alias("item_id"),
        F.coalesce(
            blank_to_null(F.col("metadata")["raw_market_name"]),
            _v("market_hash_name"),
            _v("item_name"),
            weapon_skin,
            F.col("_id"),
        ).alias("market_hash_name"),
        F.col("_id").alias("canonical_item_id"),
        F.lit(None).cast("string").alias("currency"),
        _v("object_type").alias("object_type"),
        _v("object_subtype").alias("object_subtype"),
        _v("type_name").alias("type_name"),
        _v("weapon_type").alias("weapon_type"),
        _v("weapon_family").alias("weapon_family"),
    ).select(*TARGET_COLUMNS)


def ranked_targets(targets: DataFrame) -> DataFrame:
    """Add ``target_rank``, the 1-based place of each target in its file's order."""
    w = Window.partitionBy("file_id").orderBy("row_number")
    return targets.withColumn("target_rank", F.row_number().over(w))


def check_limit(n: int) -> None:
    if n is None or int(n) < 1:
        raise ValueError("the target limit must be at least 1")


def limit_targets(targets: DataFrame, chosen_file: DataFrame, n: int = DEFAULT_TARGET_LIMIT) -> DataFrame:
    """The first ``n`` targets, by row number, of the one catalog file in ``chosen_file``.

    A limit below 1 is an error; so is a file with no valid target, raised
    when the result is evaluated.  Targets are ranked within their file, so
    no global sort is needed.
    """
    check_limit(n)
    chosen = chosen_file.select("file_id")
    ranked = ranked_targets(targets.join(chosen, "file_id", "left_semi")).where(F.col("target_rank") <= int(n))
    counts = targets.groupBy("file_id").agg(F.count(F.lit(1)).alias("_n"))
    checked = chosen.join(counts, "file_id", "left").select(
        "file_id",
        F.when(
            F.coalesce(F.col("_n"), F.lit(0)) == 0,
            F.raise_error(F.format_string("catalog file %s has no valid target", F.col("file_id"))),
        ).alias("_err"),
    )
    out = ranked.join(checked, "file_id", "right").where(F.col("_err").isNull())
    return out.select(*TARGET_COLUMNS)


def newest_catalog_id(files: DataFrame) -> DataFrame:
    """One row (``file_id``) naming the newest usable catalog file."""
    ordering = F.struct(F.col("written_at_utc"), F.col("file_name"))
    return usable_catalog_files(files).agg(F.max_by("file_id", ordering).alias("file_id")).where(
        F.col("file_id").isNotNull()
    )


def catalog_as_of(runs: DataFrame, files: DataFrame) -> DataFrame:
    """For each run, the newest usable catalog file written at or before its start.

    An as-of join that never compares every run with every file: runs and
    files form one time-ordered stream per UTC day, in which the newest file
    seen so far is carried forward; the newest file of all earlier days
    comes from a per-day table (one row per calendar day, so its size is
    bounded by the calendar, not by the data) with a running maximum.  At
    equal times a file precedes a run, and among files the greater name is
    newer.
    """
    usable = usable_catalog_files(files).select(
        F.col("written_at_utc").alias("_t"),
        F.lit(0).alias("_kind"),
        F.col("file_name").alias("_name"),
        F.col("file_id"),
        F.lit(None).cast("string").alias("run_id"),
    )
    starts = runs.select(
        F.col("started_at_utc").alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("string").alias("_name"),
        F.lit(None).cast("bigint").alias("file_id"),
        "run_id",
    )
    events = usable.unionByName(starts).withColumn("_day", F.to_date("_t"))
    file_key = F.when(F.col("_kind") == 0, F.struct(F.col("_t"), F.col("_name"), F.col("file_id")))
    in_day = (
        Window.partitionBy("_day")
        .orderBy("_t", "_kind", "_name")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_day = events.withColumn("_same_day", F.max(file_key).over(in_day)).where(F.col("_kind") == 1)

    per_day = (
        usable.withColumn("_day", F.to_date("_t"))
        .groupBy("_day")
        .agg(F.max(F.struct(F.col("_t"), F.col("_name"), F.col("file_id"))).alias("_day_last"))
    )
    days = per_day.select("_day").unionByName(starts.select(F.to_date("_t").alias("_day"))).distinct()
    prior = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.join(per_day, "_day", "left").select(
        F.col("_day").alias("_d"), F.max("_day_last").over(prior).alias("_before")
    )
    joined = same_day.join(F.broadcast(earlier), same_day["_day"] == earlier["_d"], "left")
    best = F.greatest(F.col("_same_day"), F.col("_before"))
    return joined.select("run_id", best["file_id"].alias("file_id"), best["_t"].alias("written_at_utc"))


def build_jobs(runs: DataFrame, sources: DataFrame, catalogs: DataFrame, targets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every accepted run's marketplaces times its first targets, matched to outcomes.

    ``sources`` is the output of ``normalize_sources``; ``catalogs`` names
    each run's catalog file (:func:`catalog_as_of`); ``targets`` are the
    targets of all catalog files; ``outcomes`` the classified jobs.  A run
    takes the first ``item_limit`` targets of its file; runs with a limit
    below 1 or no catalog give no jobs.  ``job_seq`` numbers jobs from 1 in
    marketplace, then target order.  Each job is matched to its outcome by
    (run, marketplace, item id); a job nobody answered failed with
    ``no-response``.

    Jobs are made by exploding each run's ranks 1..n and joining targets on
    (file, rank), an equi-join with one target per key, so a catalog shared
    by many runs is never paired with anything but the ranks it needs.
    """
    accepted = sources.where(F.col("error").isNull()).select("run_id", "sources")
    limits = runs.select("run_id", F.col("item_limit").cast("int").alias("_limit"))
    counts = targets.groupBy("file_id").agg(F.count(F.lit(1)).alias("_valid"))
    plan = (
        accepted.join(limits, "run_id")
        .join(catalogs.select("run_id", "file_id"), "run_id")
        .where((F.col("_limit") >= 1) & F.col("file_id").isNotNull())
        .join(counts, "file_id")
        .withColumn("_n", F.least(F.col("_limit"), F.col("_valid")).cast("int"))
    )
    per_source = plan.select(
        "run_id", "file_id", "_n", F.posexplode("sources").alias("_source_pos", "source")
    )
    per_job = per_source.select(
        "run_id", "file_id", "_n", "_source_pos", "source", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("target_rank")
    )
    ranked = ranked_targets(targets).select(
        "file_id", "target_rank", "item_id", "canonical_item_id", F.col("market_hash_name").alias("lookup_name")
    )
    # A catalog file may hold an item twice: its first target makes the job. A run has few jobs, at most its limit for each source.
    repeats = Window.partitionBy("run_id", "source", "item_id").orderBy("target_rank")
    in_run = Window.partitionBy("run_id").orderBy("_source_pos", "target_rank")
    jobs = per_job.join(ranked, ["file_id", "target_rank"]).withColumn("_repeat", F.row_number().over(repeats)).where("_repeat = 1")
    jobs = jobs.withColumn("job_seq", F.row_number().over(in_run))
    id_param = F.lit(DEFAULT_ID_PARAM)
    for source, name in ID_PARAMS.items():
        id_param = F.when(F.col("source") == source, F.lit(name)).otherwise(id_param)
    name_param = F.lit(DEFAULT_NAME_PARAM)
    for source, name in NAME_PARAMS.items():
        name_param = F.when(F.col("source") == source, F.lit(name)).otherwise(name_param)
    o = outcomes.select(
        F.col("run_id").alias("_o_run"),
        F.col("source").alias("_o_source"),
        F.col("item_id").alias("_o_item"),
        F.col("success").alias("_success"),
        F.col("reason").alias("_reason"),
    )
    cond = (
        (jobs["run_id"] == o["_o_run"]) & (jobs["source"] == o["_o_source"]) & (jobs["item_id"] == o["_o_item"])
    )
    matched = jobs.join(o, cond, "left")
    answered = F.col("_o_run").isNotNull()
    return matched.select(
        "run_id",
        "job_seq",
        "source",
        "item_id",
        "canonical_item_id",
        id_param.alias("id_param"),
        name_param.alias("name_param"),
        "lookup_name",
        F.when(answered, F.col("_success")).otherwise(F.lit(False)).alias("success"),
        F.when(answered, F.col("_reason")).otherwise(F.lit("no-response")).alias("reason"),
    )
