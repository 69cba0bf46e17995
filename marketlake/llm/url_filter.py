"""Allow or block pages by URL rules, and carry blocks over to aliases of blocked pages.

The longest rule that fits a URL decides. A URL without a rule of its own is judged
by its aliases: URLs connected with it by redirects or canonical links. All steps
are joins and aggregates, so neither rules, links nor groups of aliases need to fit
in one place.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import read_corpus, stored
from marketlake.llm.components import components

ALLOW, BLOCK = "allow", "block"
#: Host with all subdomains, start of the path, verdict.
RULES = (("com", "/", ALLOW), ("example.com", "/en/", BLOCK), ("www.example.com", "/en/", ALLOW), ("net", "/es/", BLOCK), ("net", "/fr/", BLOCK))
#: Where a page names its main address, and where it sends its readers at once.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?\s*([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?\s*([^"'\s>]+)"""


def _part(url: Column, group: int) -> Column:
    """Host (1), path (2) or query (3) of a URL; empty if it is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)", group), F.lit(""))


def host_of(url: Column) -> Column:
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def address(url: Column) -> Column:
    """What two URLs of one page have in common: all but scheme and fragment. Null without a host."""
    return F.when(host_of(url) != "", F.concat(F.lit("//"), host_of(url), F.when(_part(url, 2) == "", "/").otherwise(_part(url, 2)), _part(url, 3)))


def absolute(link: Column, url: Column) -> Column:
    """A link found on the page ``url``, with scheme and host."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    root = F.concat(F.lit("http://"), host_of(url))
    return (
        F.when(link == "", None)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(root, link))
        .when(link.rlike(r"^[?#]"), F.concat(root, _part(url, 2), link))
        .otherwise(F.concat(root, F.regexp_replace(_part(url, 2), "[^/]*$", ""), link))
    )


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``from_url`` and ``to_url``: canonical links and immediate redirects of pages."""
    url, found = F.col(url_col), [F.regexp_extract(html_col, pattern, 1) for pattern in (CANONICAL, REDIRECT)]
    links = F.filter(F.array(*(absolute(link, url) for link in found)), lambda x: x.isNotNull())
    return pages.where(url.isNotNull() & F.col(html_col).isNotNull()).select(url.alias("from_url"), F.explode(links).alias("to_url"))


def matched_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of each distinct place that a rule fits.

    A rule fits its host and all subdomains if the path starts with the rule's.
    The longest one wins; of equally long ones, one that allows.
    """
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    places = places.select("host", "path").where("host <> ''").distinct().withColumn("rule_host", F.explode(ends))
    fitting = places.join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), F.col("rule_verdict") == ALLOW, rule.alias("rule"), F.col("rule_verdict").alias("verdict")))
    return fitting.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_urls(
    pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame = RULES, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Allow or block every row of ``pages`` by its URL.

    ``rules`` holds (host, start of the path, verdict), as a sequence or as a
    table of any size. ``links`` has ``from_url`` and ``to_url``: redirects and
    canonical links, also of URLs that aren't pages here. A URL's own rule
    decides. Without one, it is blocked if any of its aliases is blocked by rule,
    unless one is explicitly allowed. URLs that nothing speaks of are allowed.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each input
    row. Null URLs and those without ``://`` have an empty host and path and are
    allowed. Null and repeated ids pass through. Other columns are ignored.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), "host string, path string, verdict string")
    rules = rules.toDF("rule_host", "rule_path", "rule_verdict")
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("page_id"), host_of(url).alias("host"), _part(url, 2).alias("path"), address(url).alias("node"))

    edges = links.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b")).where("a <> b")
    aliases = components(edges)
    as_url = F.concat(F.lit("http:"), "node")
    aliases = stored(aliases.select("node", "component", host_of(as_url).alias("host"), _part(as_url, 2).alias("path")), "url-filter")

    ruled = stored(matched_rules(rows.select("host", "path").union(aliases.select("host", "path")), rules), "url-filter")
    groups = aliases.join(ruled, ["host", "path"]).groupBy("component").agg(F.max(F.col("verdict") == ALLOW).alias("allowed"))
    blocked = aliases.join(groups.where("not allowed"), "component").select("node", F.lit(True).alias("alias_blocked"))
    return rows.join(ruled, ["host", "path"], "left").join(blocked, "node", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("alias_blocked"), BLOCK), F.lit(ALLOW)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all ``pages``, with the canonical links and redirects that they contain."""
    pages = read_corpus(spark, folder, "pages")
    return judge_urls(pages, stored(page_links(pages), "url-filter"))
