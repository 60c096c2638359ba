"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A URL is expanded into every combination of host suffix and path prefix that has the shape of some rule: as many host
labels, as many path characters. Expressions and rules meet in an equi-join on the first 32 bits of their SHA-256;
the full digest then confirms a hit and the longest rule wins. The work per URL depends on the number of rule shapes,
not on the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #, as written."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(shapes: list[tuple[int, int]]) -> Column:
    """The URL's expressions of the given shapes: (host labels, path characters)."""
    labels, chars = F.size(F.split("host", "\\.")), F.length("path")
    return F.filter(F.array(*[
        F.when((labels >= n) & (chars >= m), F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, m)))
        for n, m in shapes]), lambda x: x.isNotNull())


def match_rules(pages: DataFrame, rules: DataFrame, page_id: str = "page_id", url: str = "url",
                otherwise: str = "allow") -> DataFrame:
    """Judge each page's URL by the longest rule that fits it.

    rules: host, path, verdict. A rule fits its host and all subdomains where the path starts with the rule's path.
    Longest means host and path together, then the longer host; of equal rules with different verdicts, block wins.
    Returns page_id, host, path, rule (host and path of the deciding rule, else NULL) and verdict (`otherwise` where
    no rule fits, also for a NULL or malformed URL). Rows repeated in full give one row.
    """
    known = rules.where("host is not null and verdict is not null").select(
        "host", F.coalesce("path", F.lit("")).alias("path"), "verdict")
    shapes = sorted((r[0], r[1]) for r in known.select(F.size(F.split("host", "\\.")), F.length("path")).distinct().collect())
    own = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url")).select(
        "page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not shapes:
        return own.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    hashed = known.select(F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"), "verdict").withColumn(
        "rule_digest", F.sha2("rule", 256)).withColumn("prefix", F.substring("rule_digest", 1, PREFIX_DIGITS))
    asked = own.select("*", F.explode_outer(_expressions(shapes)).alias("expression")).withColumn(
        "digest", F.sha2("expression", 256)).withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)).drop("expression")
    hit = F.when(F.col("digest") == F.col("rule_digest"),
                 F.struct(F.length("rule").alias("n"), "host_length", "verdict", "rule"))
    best = asked.join(hashed, "prefix", "left").groupBy("page_id", "host", "path").agg(F.max(hit).alias("best"))
    return best.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
