"""Price-extraction jobs over a folder of input tables.

Captured price responses are parsed into observation points, jobs are
judged, and the points of successful jobs become the raw history of each
run.  Each function takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import outcomes as O
from marketlake.schemas import CONTEXT_HISTORY_COLUMNS
from marketlake.session import work_folder
from marketlake.sources import responses as S
from marketlake.tables import read_table


def responses(spark: SparkSession, root: str) -> DataFrame:
    """Captured price responses."""
    return read_table(spark, root, "price_responses")


def extract_json_points(spark: SparkSession, root: str) -> DataFrame:
    """Points of responses matching one of their source's JSON layouts."""
    return S.extract_json_points(responses(spark, root))


def extract_inline_points(spark: SparkSession, root: str) -> DataFrame:
    """Points of the series embedded in steam HTML pages."""
    return S.extract_inline_points(responses(spark, root))


def ingest_responses(spark: SparkSession, root: str) -> DataFrame:
    """Points of every response, JSON layouts first, steam's embedded series as fallback."""
    return S.ingest_responses(responses(spark, root))


def normalize_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every element at every declared path, typed, with a per-element error."""
    return S.normalize_observations(responses(spark, root))


def parsed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Responses with their points parsed and judged; bodies and headers dropped."""
    r = responses(spark, root).select(
        "response_id", "run_id", "source", "item_id", "attempt", "url", "status_code", "body", "captured_at"
    )
    parsed = S.parse_responses(r).drop("json_points", "inline_points")
    return O.judged_responses(parsed)


def chosen_responses(spark: SparkSession, root: str) -> DataFrame:
    """The deciding response of every job; a few numbers for each response are stored on the way."""
    counted = S.summarize_responses(responses(spark, root), O.usable_price)
    path = work_folder(spark, "judged-responses")
    O.with_verdict(counted, F.col("parsed_count")).drop("parsed_count").write.parquet(path)
    return O.choose_responses(spark.read.parquet(path))


def stored_responses(spark: SparkSession, root: str) -> DataFrame:
    """The parsed and judged responses, written once for jobs that read them several times.

    Outcomes, history, metrics, failures and reports all derive from this
    table (bodies dropped), each reading only the columns it needs; a job
    that writes several of them would otherwise parse the responses each
    time.  The table is written under the shared ``spark.checkpoint.dir``, so
    it survives the loss of executors and cuts the lineage.
    """
    path = work_folder(spark, "parsed-responses")
    parsed_responses(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def clean_points(spark: SparkSession, root: str) -> DataFrame:
    """Parsed points with usable prices and normalized currency."""
    return O.clean_points(ingest_responses(spark, root))


def classify_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Success or failure of every job, with attempts, reason and times."""
    return O.classify_outcomes(chosen_responses(spark, root))


def quarantine_failures(spark: SparkSession, root: str) -> DataFrame:
    """Deciding response of every failed job, with its body."""
    return O.quarantine_failures(chosen_responses(spark, root), responses(spark, root))


def build_history(spark: SparkSession, root: str) -> DataFrame:
    """Raw price history of every run from its successful jobs."""
    return O.build_history(parsed_responses(spark, root))


def history_with_context(spark: SparkSession, root: str) -> DataFrame:
    """Raw price history with each item's canonical id and types, so that it joins to the catalog."""
    targets = read_table(spark, root, "run_targets")
    return O.with_context(build_history(spark, root), targets).select(*CONTEXT_HISTORY_COLUMNS)


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Job counts per run and source, with run totals, duration and success rate."""
    outcomes = O.classify_outcomes(chosen_responses(spark, root))
    return O.run_metrics(outcomes, read_table(spark, root, "extraction_runs")).drop("raw_rows")


def _gate(spark: SparkSession, root: str) -> DataFrame:
    runs = read_table(spark, root, "extraction_runs")
    return O.quality_gate(O.run_metrics(O.classify_outcomes(chosen_responses(spark, root)), runs), runs)


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail per run, with ordered reasons."""
    return _gate(spark, root)


def final_run_verdict(spark: SparkSession, root: str) -> DataFrame:
    """The standing iteration of every extraction request."""
    return O.final_run_verdict(read_table(spark, root, "extraction_runs"), _gate(spark, root))


def failure_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed jobs per run, source, reason and final status code."""
    return O.failure_reason_summary(chosen_responses(spark, root))


def source_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per item and marketplace: jobs, successes and delivered points."""
    return O.source_coverage(chosen_responses(spark, root))


def normalize_sources(spark: SparkSession, root: str) -> DataFrame:
    """Each run's requested marketplaces, cleaned, or the reason it is rejected."""
    return O.normalize_sources(read_table(spark, root, "extraction_runs"))
