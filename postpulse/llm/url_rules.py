"""Allow and block rules for URLs, found through a blocked Bloom filter.

A rule names a host, with its subdomains, and the beginning of a path.  The
filter holds all rules in a few bits each, so most URLs are settled where they
are read; an exact join with the rules follows for those that may match.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.blocked_bloom import bloom_filter, filter_blocks, passes

DEFAULT_VERDICT = "allow"

AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, AFTER_SCHEME, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def candidates(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """Every rule that could fit a URL, as text, given the sizes that rules have."""
    parts = F.split(host, r"\.")
    hosts = F.transform(
        F.filter(F.array(*map(F.lit, labels)), lambda n: n <= F.size(parts)),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    paths = F.transform(
        F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path)),
        lambda n: F.substring(path, F.lit(1), n),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """The verdict of the longest rule that fits each URL.

    ``pages`` has ``page_id`` and ``url``, ``rules`` has ``host``, ``path`` (empty or
    from ``/`` on) and ``verdict``.  A rule fits its host and all subdomains if the
    URL's path starts with the rule's.  Returns ``page_id, host, path, rule,
    verdict`` for every row of ``pages``, repeated ones too; URLs that no rule
    fits, null ones among them, have a null ``rule`` and the default verdict.
    Rules with a null are ignored; of equal rules the last verdict in
    alphabetical order counts, so ``block`` beats ``allow``.  Other columns are
    left out.
    """
    listed = (
        rules.dropna(subset=["host", "path", "verdict"])
        .groupBy(F.concat("host", "path").alias("key"))
        .agg(F.max("verdict").alias("listed_verdict"), F.max(F.size(F.split("host", r"\."))).alias("labels"),
             F.max(F.length("path")).alias("path_length"))
    )
    sizes = listed.agg(F.count("*"), F.collect_set("labels"), F.collect_set("path_length")).first()
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not sizes[0]:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    blocks = filter_blocks(sizes[0])
    held = bloom_filter(listed.select("key"), blocks).scalar()
    possible = F.filter(
        candidates(F.col("host"), F.col("path"), sorted(sizes[1]), sorted(sizes[2])),
        lambda key: passes(key, F.col("filter"), blocks),
    )
    hits = (
        parsed.select("host", "path").withColumn("filter", held)
        .select("host", "path", F.explode(possible).alias("key")).distinct()
        .join(listed, "key")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("key").alias("length"), "key", "listed_verdict")).alias("best"))
    )
    return parsed.join(hits, ["host", "path"], "left").select(
        "page_id", "host", "path",
        F.col("best.key").alias("rule"),
        F.coalesce("best.listed_verdict", F.lit(default)).alias("verdict"),
    )
