"""Allow and block lists for page URLs.

A rule names a host and a path start, such as ``example.com/de/``.  Every URL
is expanded into the host suffixes and path directories that a rule could
name, and the expansions meet the rules in an equi-join on a short hash, the
way safe-browsing lists are looked up.  Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + F.lit(3), F.length(url))).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"\A([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, r"\A((?s:.*)/)?", 1)


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _short_hash(digest: Column) -> Column:
    return F.substring(digest, 1, 8)


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` holds ``host``, ``path`` and ``verdict`` (``allow`` or
    ``block``).  A rule fits its host and all subdomains if the URL's path
    starts with the rule's path; the longest fitting rule decides, and of
    equal rules with different verdicts ``block`` does.  A URL that no rule
    fits, also a null or malformed one, gets ``default`` and a null rule.
    Rows are neither dropped nor merged; columns of ``pages`` named like the
    four results are replaced.
    """
    results = ("host", "path", "rule", "verdict")
    listed = rules.select(
        F.col("host").alias("r_host"), F.col("path").alias("r_path"), F.col("verdict").alias("r_verdict"),
        F.concat("host", "path").alias("r_rule"),
        F.sha2(F.concat("host", _directory(F.col("path"))), 256).alias("r_digest"),
    ).where("r_digest is not null").withColumn("short", _short_hash(F.col("r_digest")))
    # Longer suffixes and deeper directories than any rule's can match none.
    deepest = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"),
                        F.max(_slashes(F.col("path"))).alias("slashes")).first()
    labels, slashes = deepest["labels"] or 0, deepest["slashes"] or 0

    parts = F.split("u_host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
                           lambda n: F.array_join(F.slice(parts, -n, n), "."))
    folders = F.transform(
        F.sequence(F.lit(0), F.least(_slashes(F.col("u_path")), F.lit(slashes))),
        lambda n: F.when(n == 0, F.lit("")).otherwise(
            F.concat(F.call_function("substring_index", F.col("u_path"), F.lit("/"), n), F.lit("/"))))
    urls = (pages.select(F.col(url_col).alias("u_url")).where("u_url is not null").distinct()
            .withColumn("u_host", url_host(F.col("u_url")))
            .withColumn("u_path", url_path(F.col("u_url"))).where("u_host <> ''"))
    expanded = (urls.withColumn("u_suffix", F.explode(suffixes))
                .withColumn("u_folder", F.explode(folders))
                .withColumn("u_digest", F.sha2(F.concat("u_suffix", "u_folder"), 256))
                .withColumn("short", _short_hash(F.col("u_digest"))))
    order = F.struct(F.length("r_rule"), F.col("r_verdict"), F.col("r_rule"))
    judged = (expanded.join(listed, "short")
              .where((F.col("u_digest") == F.col("r_digest")) & F.col("u_path").startswith(F.col("r_path")))
              .groupBy("u_url").agg(F.max(order).alias("best"))
              .select("u_url", F.col("best.r_rule").alias("u_rule"), F.col("best.r_verdict").alias("u_verdict")))
    kept = [c for c in pages.columns if c not in results or c == url_col]
    url = pages[url_col]
    return (pages.join(judged, url == judged["u_url"], "left")
            .select(*[pages[c] for c in kept], url_host(url).alias("host"), url_path(url).alias("path"),
                    judged["u_rule"].alias("rule"),
                    F.coalesce(judged["u_verdict"], F.lit(default)).alias("verdict")))
