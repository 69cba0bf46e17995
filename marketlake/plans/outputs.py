"""Jobs that store their results, and the end-to-end commands.

Each job writes into a fresh folder below the session's shared checkpoint
folder (``spark.checkpoint.dir``; see :func:`marketlake.session.work_folder`)
and returns what it wrote, read back from storage, so a caller sees exactly
what a later stage will read.  Call the ``write_*`` functions of
:mod:`marketlake.sinks.writers` directly to store into a folder of your own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.text import category_slug
from marketlake.operators import catalog as C
from marketlake.operators import history as H
from marketlake.operators import outcomes as O
from marketlake.operators import reports as R
from marketlake.operators.partitions import STORED_HISTORY_COLUMNS, add_partition_columns
from marketlake.plans import catalog as catalog_plans
from marketlake.plans.extraction import chosen_responses, responses, stored_responses
from marketlake.schemas import CATALOG_COLUMNS, CONTEXT_HISTORY_COLUMNS, OBSERVATION_KEY, RECORD_COLUMNS, SERIES_KEY
from marketlake.session import freed_shuffles, work_folder
from marketlake.sinks import versions as V
from marketlake.sinks import writers as W
from marketlake.tables import read_table

HISTORY_OUTPUT_COLUMNS: tuple[str, ...] = STORED_HISTORY_COLUMNS

# Runs are curated each by itself.
RUN_SERIES: tuple[str, ...] = ("run_id", *SERIES_KEY)
RUN_OBSERVATION: tuple[str, ...] = ("run_id", *OBSERVATION_KEY)


# Catalog side --------------------------------------------------------------


def write_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Archive every captured listing page and read the archive back."""
    path = work_folder(spark, "dumps")
    W.write_dumps(read_table(spark, root, "listing_dumps"), path)
    return W.read_dumps_archive(spark, path)


def write_catalog(spark: SparkSession, root: str, fmt: str = "both") -> DataFrame:
    """Write the canonical catalog in the requested formats and read each copy back."""
    path = work_folder(spark, "catalog")
    catalog = catalog_plans.build_catalog(spark, root)
    out = None
    for f in W.write_catalog(catalog, path, fmt):
        back = W.read_catalog_output(spark, path, f).select(*CATALOG_COLUMNS).withColumn("file_format", F.lit(f))
        out = back if out is None else out.unionByName(back)
    return out


def build_catalog_from_dump(spark: SparkSession, root: str, fmt: str = "both") -> DataFrame:
    """The catalog command: newest dump per source, catalog, checks, reject table, files.

    Invalid rows are written to a reject table with their reasons; the
    catalog itself is written in the requested formats.  Returns the built
    catalog as read back from its JSON (or CSV) copy.
    """
    path = work_folder(spark, "catalog-command")
    catalog = catalog_plans.build_catalog(spark, root)
    checked = C.validate_catalog(catalog)
    W.write_report(checked.where(~F.col("valid")).select("canonical_item_id", "reasons"), f"{path}/rejects")
    written = W.write_catalog(catalog, f"{path}/catalog", fmt)
    return W.read_catalog_output(spark, f"{path}/catalog", written[0]).select(*CATALOG_COLUMNS)


def write_discovery(spark: SparkSession, root: str, by_type: bool = False) -> DataFrame:
    """Write merged records, the summary and (when needed) the missing-fields report.

    The records are written first and the reports are computed from the
    written copy, so the merge runs once and later stages never recompute
    it.  Whether the report is needed is one boolean read on the driver.
    """
    path = work_folder(spark, "discovery")
    records = catalog_plans.backfill_catalog(spark, root)
    W.write_records(records, f"{path}/records", by_type=by_type)
    stored = W.read_json(spark, f"{path}/records/json", records.schema).select(*RECORD_COLUMNS)
    W.write_report(R.summarize_catalog(stored), f"{path}/summary")
    report = R.missing_fields_report(stored)
    needed = bool(R.has_missing_fields(report).first()["has_missing"])
    if needed:
        W.write_report(report, f"{path}/missing_fields")
    return stored.select(
        "canonical_item_id", "object_type", "market_hash_name", "item_name", F.lit(needed).alias("missing_report_written")
    )


def catalog_by_type_export(spark: SparkSession, root: str) -> DataFrame:
    """Write merged records into one folder per item type and read them back with their folder."""
    path = work_folder(spark, "by-type")
    records = catalog_plans.backfill_catalog(spark, root)
    W.write_records(records, path, by_type=True)
    schema = records.schema.add("folder_type", "string")
    back = W.read_json(spark, f"{path}/json", schema)
    return back.select("canonical_item_id", "object_type", "folder_type", "item_name")


def discover_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The discovery command end to end; returns the merged, backfilled records.

    Writes the records (JSON and CSV), then, from the written copy, the
    per-type summary, the weapon taxonomy and, when something is missing,
    the missing-fields report.
    """
    path = work_folder(spark, "discover")
    records = catalog_plans.backfill_catalog(spark, root)
    W.write_records(records, f"{path}/records")
    stored = W.read_json(spark, f"{path}/records/json", records.schema).select(*RECORD_COLUMNS)
    W.write_report(R.summarize_catalog(stored), f"{path}/summary")
    W.write_report(R.build_taxonomy(stored), f"{path}/taxonomy")
    report = R.missing_fields_report(stored)
    if bool(R.has_missing_fields(report).first()["has_missing"]):
        W.write_report(report, f"{path}/missing_fields")
    return stored


# History side --------------------------------------------------------------


def _layers(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    obs = read_table(spark, root, "price_observations")
    runs = read_table(spark, root, "extraction_runs")
    raw = H.validate_history(obs).valid.select(*STORED_HISTORY_COLUMNS, "ingested_at_utc")
    curated = H.curate_history(obs).curated.select(*STORED_HISTORY_COLUMNS, "ingested_at_utc")
    return add_partition_columns(raw, runs).drop("ingested_at_utc"), add_partition_columns(curated, runs).drop(
        "ingested_at_utc"
    )


def _read_layer(spark: SparkSession, path: str, like: DataFrame, layer: str) -> DataFrame:
    back = W.restore_history(V.current_rows(spark, path, layer, W.stored_history_schema(like)))
    return back.select(*HISTORY_OUTPUT_COLUMNS, F.lit(layer).alias("layer"), "year", "month", "day", "part_source", "part_run_id")


def write_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the raw and curated layers, partitioned by run date, source and run; read both back.

    In a ``store`` that already holds history, the runs in the input are
    replaced whole, also where they have fewer rows now; other runs stay.
    """
    path = store or work_folder(spark, "history")
    version = V.new_version()
    layers = dict(zip(("raw", "curated"), _layers(spark, root)))
    for layer, rows in layers.items():
        W.write_history_layer(rows, f"{path}/{layer}/version={version}", new=True)
    V.record_version(read_table(spark, root, "price_observations"), path, version)
    raw, curated = (_read_layer(spark, path, rows, layer) for layer, rows in layers.items())
    return raw.unionByName(curated)


def write_history_shards(spark: SparkSession, root: str, rows_per_shard: int = 2000) -> DataFrame:
    """Write curated history as JSON shards of at most ``rows_per_shard`` rows; read them back.

    ``shard`` numbers the rows of a source and category over all runs. As such a
    shard has a few rows of each of many runs, every run's rows are stored in
    shards of their own, with the number beside them.
    """
    path = work_folder(spark, "shards")
    _, curated = _layers(spark, root)
    numbered = H.assign_shards(curated.drop("category"), rows_per_shard).drop("position").withColumnRenamed("shard", "overall_shard")
    W.write_run_shards(numbered, path, rows_per_shard=rows_per_shard)
    back = W.restore_history(W.read_history_shards(spark, path, W.stored_history_schema(numbered)))
    return back.select(*HISTORY_OUTPUT_COLUMNS, "category", F.col("overall_shard").alias("shard"))


def rerun_extraction_run(spark: SparkSession, root: str, run_id: str | None = None, attempts: int = 2) -> DataFrame:
    """Recompute runs and replace all that is stored of them in the curated layer.

    Each run is curated on its own rows (deduplication and fences never mix
    runs) and stored ``attempts`` times, as a restarted job would; the newest
    version stands, also for runs that no longer get rows.  With ``run_id``
    only that run is recomputed.  Returns the stored rows of the recomputed
    run(s) read back.
    """
    path = work_folder(spark, "rerun")
    obs = read_table(spark, root, "price_observations")
    if run_id is not None:
        obs = obs.where(F.col("run_id") == F.lit(run_id))
    curated = H.curate_history(obs, series_key=RUN_SERIES, observation_key=RUN_OBSERVATION).curated
    rows = add_partition_columns(
        curated.select(*STORED_HISTORY_COLUMNS, "ingested_at_utc"), read_table(spark, root, "extraction_runs")
    ).drop("ingested_at_utc")
    for _ in range(max(1, attempts)):
        version = V.new_version()
        W.write_history_layer(rows, f"{path}/curated/version={version}", new=True)
        V.record_version(obs, path, version)
    back = W.restore_history(V.current_rows(spark, path, "curated", W.stored_history_schema(rows)))
    return back.select(
        "run_id", "timestamp_utc", "source", "canonical_item_id", "price", "currency", "price_basis", "volume", "availability", "seq"
    )


# Extracted history ---------------------------------------------------------


def _store_layer(spark: SparkSession, rows: DataFrame, store: str, layer: str, version: str, placed: bool = False) -> DataFrame:
    """Store one layer as Parquet and as compressed JSON shards of each run; return it as stored."""
    path = f"{store}/{layer}/version={version}"
    W.write_history_layer(rows, path, new=True, placed=placed)
    stored = W.restore_history(W.read_history_layer(spark, path, W.stored_history_schema(rows)))
    shards = stored.withColumnRenamed("position", "point").withColumn("category", category_slug(F.col("object_type")))
    W.write_run_shards(shards, f"{store}/{layer}_shards/version={version}", ("item_id", "point"), compression="gzip")
    return stored


def store_extracted_history(spark: SparkSession, root: str, judged: DataFrame, store: str) -> DataFrame:
    """Store the history of all captured runs, raw and curated, with catalog context; return what the store holds.

    ``judged`` are the parsed responses.  Rows that fail the history
    contract go to a reject table with the names of the failed rules.  The
    curated layer is made of each run's stored raw rows: the first of each
    observation by item and position, clipped to the run's own fences.
    Storing runs again replaces them whole and leaves other runs as they are.
    """
    runs = read_table(spark, root, "extraction_runs")
    captured = responses(spark, root).groupBy("run_id").agg(F.min("captured_at").alias("ingested_at_utc"))
    history = O.with_context(O.build_history(judged), read_table(spark, root, "run_targets"))
    checked = H.validate_history(history.join(captured, "run_id"))
    version = V.new_version()
    with freed_shuffles(spark):
        checked.rejects.write.parquet(f"{store}/rejects/version={version}")
        raw = _store_layer(spark, add_partition_columns(checked.valid, runs).drop("ingested_at_utc"), store, "raw", version)
        # Duplicates and series lie within a run and source, so rows shuffle once for all steps.
        curated = H.curate_history(raw.repartition("run_id", "source"), RUN_SERIES, RUN_OBSERVATION, order=("item_id", "position"), short_series=True).curated
        _store_layer(spark, curated, store, "curated", version, placed=True)
        V.record_version(captured, store, version)
    return read_extracted_history(spark, store, W.stored_history_schema(raw))


def read_extracted_history(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The current rows of both layers, with their folder values as columns."""
    layers = [
        W.restore_history(V.current_rows(spark, store, layer, schema)).withColumn("layer", F.lit(layer))
        for layer in ("raw", "curated")
    ]
    return layers[0].unionByName(layers[1]).select(
        "layer",
        *CONTEXT_HISTORY_COLUMNS,
        "year",
        "month",
        "day",
        "part_source",
        "part_run_id",
        category_slug(F.col("object_type")).alias("category"),
    )


def archive_extracted_history(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Turn captured responses into stored history with catalog context; return both layers read back."""
    return store_extracted_history(spark, root, stored_responses(spark, root), store or work_folder(spark, "extracted-history"))


# Extraction runs -----------------------------------------------------------


def _run_tables(spark: SparkSession, root: str, judged: DataFrame | None = None) -> dict[str, DataFrame]:
    """Outcomes, metrics and verdicts of all runs, from ``judged`` responses or else from their counted points."""
    runs = read_table(spark, root, "extraction_runs")
    chosen = chosen_responses(spark, root) if judged is None else O.choose_responses(judged)
    outcomes = O.classify_outcomes(chosen)
    metrics = O.run_metrics(outcomes, runs)
    gate = O.quality_gate(metrics, runs)
    verdict = O.final_run_verdict(runs, gate)
    return {
        "runs": runs,
        "chosen": chosen,
        "outcomes": outcomes,
        "metrics": metrics,
        "gate": gate,
        "verdict": verdict,
    }


def run_reports(runs: DataFrame, metrics: DataFrame, gate: DataFrame, verdict: DataFrame) -> DataFrame:
    """One report row per request and iteration: criteria, verdict, per-source counts, final verdict."""
    per_source = (
        metrics.where(F.col("source").isNotNull())
        .groupBy("run_id")
        .agg(
            F.map_from_entries(
                F.sort_array(
                    F.collect_list(
                        F.struct(
                            F.col("source"),
                            F.struct(F.col("successes").alias("successes"), F.col("failures").alias("failures")),
                        )
                    )
                )
            ).alias("per_source")
        )
    )
    g = gate.select(F.col("run_id").alias("_g"), F.col("passed").alias("_passed"), F.col("reasons").alias("_reasons"))
    v = verdict.select(
        F.col("batch_id").alias("_b"), F.col("iteration").alias("final_iteration"), F.col("passed").alias("final_passed")
    )
    j = runs.join(g, runs["run_id"] == g["_g"], "left").join(per_source, "run_id", "left").join(
        v, F.col("batch_id") == F.col("_b"), "left"
    )
    empty = F.create_map().cast("map<string,struct<successes:bigint,failures:bigint>>")
    return j.select(
        "batch_id",
        F.col("iteration").cast("int").alias("iteration"),
        "run_id",
        F.coalesce(F.col("min_success_rate").cast("double"), F.lit(O.DEFAULT_MIN_SUCCESS_RATE)).alias("min_success_rate"),
        F.coalesce(F.col("min_raw_rows").cast("bigint"), F.lit(O.DEFAULT_MIN_RAW_ROWS).cast("bigint")).alias("min_raw_rows"),
        F.coalesce(F.col("_passed"), F.lit(False)).alias("passed"),
        F.coalesce(F.col("_reasons"), F.array(F.lit("no_jobs"))).alias("reasons"),
        F.coalesce(F.col("per_source"), empty).alias("per_source"),
        "final_iteration",
        "final_passed",
    )


REPORT_DDL = (
    "iteration INT, run_id STRING, min_success_rate DOUBLE, min_raw_rows BIGINT, passed BOOLEAN, "
    "reasons ARRAY<STRING>, per_source MAP<STRING,STRUCT<successes:BIGINT,failures:BIGINT>>, "
    "final_iteration INT, final_passed BOOLEAN, batch_id STRING"
)


def write_run_reports(spark: SparkSession, root: str) -> DataFrame:
    """Persist run metrics and one quality report per request; read the reports back."""
    path = work_folder(spark, "reports")
    t = _run_tables(spark, root)
    W.write_metrics(t["metrics"], f"{path}/metrics")
    reports = run_reports(t["runs"], t["metrics"], t["gate"], t["verdict"])
    W.write_run_reports(reports, f"{path}/quality")
    back = W.read_json(spark, f"{path}/quality", REPORT_DDL)
    return back.select(
        "batch_id", "iteration", "run_id", "min_success_rate", "min_raw_rows", "passed", "reasons", "per_source",
        "final_iteration", "final_passed",
    )


def store_failures(spark: SparkSession, root: str) -> DataFrame:
    """Write the failure table partitioned by source and run, and read it back."""
    path = work_folder(spark, "failures")
    W.write_failures(O.quarantine_failures(chosen_responses(spark, root), responses(spark, root)), path)
    return W.read_failures(spark, path).select("run_id", "source", "item_id", "attempt", "reason", "status_code", "url", "body")


def extract_price_history(spark: SparkSession, root: str) -> DataFrame:
    """The extraction command end to end over every captured run.

    Parses responses, decides jobs, builds raw history, curates it per run,
    writes the raw and curated layers, the failure table, run metrics and
    quality reports, and returns one summary row per run: job counts, raw
    and curated row counts and the gate verdict.
    """
    path = work_folder(spark, "extract")
    with freed_shuffles(spark):
        judged = stored_responses(spark, root)
        t = _run_tables(spark, root, judged)
        history = store_extracted_history(spark, root, judged, f"{path}/history")
        W.write_failures(O.quarantine_failures(t["chosen"], responses(spark, root)), f"{path}/failures")
        W.write_metrics(t["metrics"], f"{path}/metrics")
        W.write_run_reports(run_reports(t["runs"], t["metrics"], t["gate"], t["verdict"]), f"{path}/quality")
    curated = history.where("layer = 'curated'").groupBy("run_id").agg(F.count(F.lit(1)).alias("curated_rows"))
    return t["gate"].join(curated, "run_id", "left").select(
        "run_id",
        "total_jobs",
        "success_count",
        "failure_count",
        "raw_row_count",
        F.coalesce(F.col("curated_rows"), F.lit(0)).cast("bigint").alias("curated_row_count"),
        "success_rate",
        "passed",
        "reasons",
    )


def extract_until_pass(spark: SparkSession, root: str) -> DataFrame:
    """The standing verdict of every extraction request over its captured iterations.

    Iterations beyond the request's cap are ignored; the first passing
    iteration stands, else the last.  Reports are written per request.
    """
    path = work_folder(spark, "until-pass")
    t = _run_tables(spark, root)
    W.write_run_reports(run_reports(t["runs"], t["metrics"], t["gate"], t["verdict"]), path)
    return t["verdict"]


# Streaming -----------------------------------------------------------------


def stream_price_responses(spark: SparkSession, root: str, restarts: int = 1) -> DataFrame:
    """Stream the captured responses into raw history, restarting from the checkpoint.

    The stream is run to the end of its input, then started again from its
    checkpoint ``restarts`` times (a restart finds nothing new and changes
    nothing); the maintained history is returned.
    """
    from marketlake.streaming.ingest import read_stream_history, stream_price_responses as start

    path = work_folder(spark, "stream-responses")
    for _ in range(1 + max(0, restarts)):
        start(spark, root, f"{path}/out", f"{path}/checkpoint", file_glob="price_responses.parquet").awaitTermination()
    return read_stream_history(spark, f"{path}/out").select(
        "run_id", "timestamp_utc", "source", "canonical_item_id", "price", "currency", "price_basis", "volume",
        "availability", "response_id", "position",
    )


def stream_curate_history(spark: SparkSession, root: str, restarts: int = 1) -> DataFrame:
    """Stream raw history into the curated layer, restarting from the checkpoint; return it."""
    from marketlake.streaming.ingest import read_stream_curated, stream_curate_history as start

    path = work_folder(spark, "stream-curate")
    for _ in range(1 + max(0, restarts)):
        start(spark, root, f"{path}/out", f"{path}/checkpoint", file_glob="price_observations.parquet").awaitTermination()
    return read_stream_curated(spark, f"{path}/out")
