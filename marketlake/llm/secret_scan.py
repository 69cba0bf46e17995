"""Secret scans over a ledger of text blobs: each text is scanned once for each rule version.

Every version of a text is addressed by its SHA-256. The ledger remembers which
rule versions have seen which blob and what they found. A scan reads the ledger,
scans only what is missing, appends that, and joins findings back to all rows
that hold the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketlake.llm.common import read_corpus, stored
from marketlake.session import work_folder


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the least length of one of its groups. A changed rule gets a new version."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int
    base: bool = True

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]+", 0, 32),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1, base=False),
)

LEDGER = "blob BINARY, rules ARRAY<STRING>, spans ARRAY<STRUCT<start: INT, rank: INT, kind: STRING, end: INT, rule: STRING>>"


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's spans in code points, end exclusive: lengths of the gaps between matches give the places.

    A pattern that asks for too short a match first would find other places, so
    short matches are dropped afterwards.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    groups = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    gaps = F.split(text, rule.pattern, -1)
    pieces = F.arrays_zip(gaps.alias("gap"), matches.alias("match"), groups.alias("group"))
    empty = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int, rule: string>>")

    def step(acc: Column, piece: Column) -> Column:
        start = acc["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"), F.lit(rule.key).alias("rule"))
        long_enough = F.coalesce(F.length(piece["group"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"]).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda acc: acc["spans"])
    likely = text.rlike(rule.pattern if rule.kind != "hex" else f"[0-9a-f]{{{rule.least}}}")
    return F.when(likely, found).otherwise(empty)


def _read_ledger(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in all texts; scan only blobs and rule versions that the ledger lacks.

    Returns ``doc_id`` and ``found`` (structs of start, rank, kind and end, in
    order) for each input row. Null texts count as empty. Rows with equal texts
    share one scan, also when ids are null or repeated. A scan that broke off
    leaves a ledger that the next run completes.
    """
    spark = docs.sparkSession
    keys = [r.key for r in rules]
    text = F.coalesce(F.col(text_col), F.lit(""))
    versions = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"))
    paths = stored(versions.select("doc_id", "blob"), "secret-scan")
    seen = _read_ledger(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    due = F.array_except(F.array(*map(F.lit, keys)), F.coalesce("seen", F.array().cast("array<string>")))
    unseen = paths.groupBy("blob").agg(F.min("doc_id").alias("first_id")).join(seen, "blob", "left").select("blob", "first_id", due.alias("due"))
    unseen = stored(unseen.where(F.size("due") > 0), "secret-scan")
    fresh = versions.join(
        unseen.withColumnRenamed("blob", "new_blob").hint("shuffle_hash"),
        (F.col("blob") == F.col("new_blob")) & F.col("doc_id").eqNullSafe(F.col("first_id")),
    )
    found = F.concat(*(
        F.when(F.array_contains("due", r.key), _spans(F.col("text"), r, i)).otherwise(F.array().cast("array<struct<start: int, rank: int, kind: string, end: int, rule: string>>"))
        for i, r in enumerate(rules)
    ))
    fresh.select("blob", F.col("due").alias("rules"), found.alias("spans")).write.mode("append").parquet(ledger)

    def current(span: Column) -> Column:
        """Whether a rule of this scan found the span. Older ledgers name the rule only in the row, by kind and version."""
        of_row = F.get(F.filter("rules", lambda key: key.startswith(F.concat(span["kind"], F.lit("@")))), F.lit(0))
        return F.array_contains(F.array(*map(F.lit, keys)), F.coalesce(span["rule"], of_row))

    def place(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("start", "rank", "kind", "end")))

    findings = (
        _read_ledger(spark, ledger).where((F.size("spans") > 0) & F.arrays_overlap("rules", F.array(*map(F.lit, keys))))
        .withColumn("spans", F.transform(F.filter("spans", current), place))
        .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("found"))
    )
    findings = stored(findings, "secret-scan")
    return paths.join(findings, "blob", "left").select("doc_id", F.coalesce("found", F.array().cast(findings.schema["found"].dataType)).alias("found"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all ``documents``, from a new ledger: counts for each kind, and the spans as text."""
    found = scan_secrets(read_corpus(spark, folder, "documents"), work_folder(spark, "secret-ledger"))
    base = [r.kind for r in RULES if r.base]

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    digest = F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(base))), 256)
    return found.select("doc_id", *map(count, base), digest.alias("base_sha256"), joined(F.col("found")).alias("spans"))
