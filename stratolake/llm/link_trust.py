"""URL filtering by rules and by trust that spreads over links between hosts.

Rules name a host and the start of a path; the longest rule that fits a URL
decides it. URLs without a rule are judged by their host: trust starts at
hosts whose pages rules allow and follows links forward, distrust starts at
hosts whose pages rules block and follows links backward, to those who link
there. Both are personalised PageRanks over the host graph. A host is blocked
when its distrust exceeds both its trust and a threshold of its own: the
distrust it would start with if blocked pages were spread evenly over all
pages. So a few blocked pages do not condemn a large host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratolake.llm.frames import small_side

DAMPING = 0.85
#: After so many steps under 2 % of the mass is still on its way.
STEPS = 24
STEPS_PER_JOB = 6
LINK = "(?i)\\bhref\\s*=\\s*[\"']?(?:https?:)?//([^/?#\"'\\s<>]+)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: (verdict, host, path): a rule holds for its host, all subdomains, and paths that start with its path.
Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """A struct with the ``rule`` that fits and is longest and its ``verdict``; null if none fits."""
    fits = lambda h, p: ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, h, p in sorted(rules, key=lambda r: len(r[1] + r[2])):
        found = F.when(fits(h, p), F.struct(F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target, links): links in pages from one host to another."""
    targets = F.regexp_extract_all(F.col(html), F.lit(LINK), F.lit(1))
    return (
        pages.select(host_of(F.col(url)).alias("source"), F.explode(F.array_distinct(targets)).alias("target"))
        .withColumn("target", F.translate("target", CAPITALS, CAPITALS.lower()))
        .where("source <> target and source <> '' and target <> ''")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, trust, distrust) after both walks, from (host, trust, distrust) seeds that each sum to 1."""
    total = lambda end, name: links.groupBy(end).agg(F.sum("links").alias(name))
    shares = links.join(total("source", "out_links"), "source").join(total("target", "in_links"), "target")
    flows = shares.select(
        F.explode(
            F.array(
                F.struct(F.col("source").alias("host"), F.col("target").alias("to"), (F.col("links") / F.col("out_links")).alias("trusts"), F.lit(0.0).alias("distrusts")),
                F.struct(F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("trusts"), (F.col("links") / F.col("in_links")).alias("distrusts")),
            )
        ).alias("flow")
    ).select("flow.*")
    flows = small_side(flows)
    restart = seeds.select("host", *((F.col(c) * (1 - DAMPING)).alias(c) for c in ("trust", "distrust")))
    ranks = seeds
    for step in range(STEPS):
        moved = ranks.join(flows, "host").select(
            F.col("to").alias("host"),
            (DAMPING * F.col("trust") * F.col("trusts")).alias("trust"),
            (DAMPING * F.col("distrust") * F.col("distrusts")).alias("distrust"),
        )
        ranks = restart.unionByName(moved).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if (step + 1) % STEPS_PER_JOB == 0:
            ranks = ranks.checkpoint()
    return ranks


def judge_urls(pages: DataFrame, rules: Sequence[Rule], key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """(key, host, path, rule, verdict) for every page.

    Null URLs and those without ``://`` have an empty host, which no link
    reaches; without evidence the verdict is ``allow``. A null page gives no
    links. Repeated rows are judged alike. An empty frame gives an empty one.
    """
    judged = pages.select(key, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).select(
        key, "host", "path", "found.rule", "found.verdict"
    )
    hosts = (
        judged.where("host <> ''")
        .groupBy("host")
        .agg(F.count("*").alias("pages"), *(F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block")))
        .checkpoint()
    )
    sums = hosts.agg(F.sum("pages"), F.sum("allow"), F.sum("block")).first()
    share = lambda name, total: (F.col(name) / float(total or 1)).alias({"allow": "trust", "block": "distrust"}.get(name, name))
    seeds = hosts.select("host", share("allow", sums[1]), share("block", sums[2]))
    own = hosts.select("host", ((1 - DAMPING) * F.col("pages") / float(sums[0] or 1)).alias("threshold"))
    ranks = spread(seeds, host_links(pages, url, html))
    blocked = small_side(
        own.join(ranks, "host").where("distrust > trust and distrust > threshold").select("host", F.lit(True).alias("blocked"))
    )
    return judged.join(blocked, "host", "left").select(
        key, "host", "path", "rule", F.coalesce("verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict")
    )
