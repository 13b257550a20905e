"""Allow and block rules for URLs, matched through hashed expressions.

A rule names a host and a path; it fits the host, its subdomains and every path
that starts with the rule's.  Each visited address is expanded into the host
suffixes and path prefixes that are as long as some rule's.  Expressions meet the rules in an equi-join on a
short prefix of their digests, and the full digest confirms the match.  The
longest rule decides.  Each address is looked up once, however many pages it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmeter.operators.skew import cut, join_groups
from corpusmeter.sources.tables import read_table

SHORT = 8  # hexadecimal digits of the joined prefix
RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.locate("://", F.col(url)) > 0, F.expr(f"substring(`{url}`, locate('://', `{url}`) + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; a null in any of them
    voids the rule.  Of rules of equal length the one with the longer host
    wins, then the later one in code point order.  Without a rule, ``rule`` is
    null and the verdict is ``default``.  Columns of these names are replaced."""
    host, path = host_and_path(url)
    pages = pages.withColumns({"host": host, "path": path})
    rules = cut(rules.dropna(subset=["host", "path", "verdict"]).select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("host_length"), F.length("path").alias("cut"), F.size(F.split("host", r"\.")).alias("labels"))
        .withColumn("digest", F.sha2("rule", 256)).withColumn("short", F.substring("digest", 1, SHORT)))
    lengths, labels = (F.array(*[F.lit(r[0]) for r in rules.select(c).distinct().orderBy(c).collect()]).cast("array<int>") for c in ("cut", "labels"))
    visited = cut(pages.groupBy("host", "path").agg(F.count(F.lit(1)).alias("_n")).withColumn("_address", F.sha2(F.to_json(F.struct("host", "path")), 256)))
    held = F.length("host") - F.length(F.replace("host", F.lit("."), F.lit(""))) + 1
    suffixes = F.transform(F.filter(labels, lambda n: n <= F.col("held")), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    fitting = F.filter(lengths, lambda n: n <= F.length("path"))
    expressions = (visited.withColumn("held", held).select("_address", "path", F.explode(suffixes).alias("suffix"), fitting.alias("fitting"))
                   .select("_address", "path", "suffix", F.explode("fitting").alias("to"))
                   .select("_address", F.sha2(F.concat("suffix", F.expr("substring(path, 1, to)")), 256).alias("full"))
                   .withColumn("short", F.substring("full", 1, SHORT)))
    best = F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("best")
    matched = expressions.join(rules, "short").where("full = digest").groupBy("_address").agg(best)
    judged = cut(visited.join(matched, "_address", "left").select("_address", "_n", F.col("best.rule").alias("_rule"), F.col("best.verdict").alias("_verdict")))
    keyed = pages.withColumn("_address", F.sha2(F.to_json(F.struct("host", "path")), 256))
    return (join_groups(keyed, judged, "_address", "_n").withColumns({"rule": F.col("_rule"), "verdict": F.coalesce("_verdict", F.lit(default))})
            .drop("_address", "_n", "_rule", "_verdict"))


def run_judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
