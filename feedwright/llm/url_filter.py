"""Allowing and blocking web pages by rules and by the links between hosts.

Pages that a rule names follow it.  For the others, trust and distrust spread
over the host graph as two personalised PageRanks.  Trust starts at hosts
whose pages the rules allow and follows links; distrust starts at hosts whose
pages they block and follows links backwards, since who links to a bad host is
suspect.  A host is blocked when distrust makes up too much of what it got.

Everything here is DataFrame expressions, so pages never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import materialise

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """`allow` or `block` for a host, its subdomains, and paths that start with `path`."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#`, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        named = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, named).otherwise(found)
    return found


def host_links(pages: DataFrame, host: Column, html_col: str = "html") -> DataFrame:
    """Links between different hosts: source, target and the number of pages with them."""
    link = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
    targets = F.array_distinct(F.regexp_extract_all(F.col(html_col), F.lit(link), 1))
    return (
        pages.select(host.alias("source"), F.explode(targets).alias("target"))
        .withColumn("target", F.translate("target", UPPER, LOWER))
        .filter("source <> '' and source <> target")
        .groupBy("source", "target").agg(F.count("*").alias("pages"))
    )


def _moves(links: DataFrame) -> DataFrame:
    """How trust and distrust move: shares of a host's links, forwards and backwards."""
    out = links.groupBy("source").agg(F.sum("pages").alias("out"))
    into = links.groupBy("target").agg(F.sum("pages").alias("into"))
    shares = links.join(out, "source").join(into, "target")
    none = F.lit(0.0)
    forwards = shares.select(
        F.col("source").alias("from"), F.col("target").alias("host"),
        (F.col("pages") / F.col("out")).alias("trusting"), none.alias("distrusting"),
    )
    backwards = shares.select(
        F.col("target").alias("from"), F.col("source").alias("host"),
        none.alias("trusting"), (F.col("pages") / F.col("into")).alias("distrusting"),
    )
    return forwards.union(backwards)


def spread_trust(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Trust and distrust of every host that is a seed or has links.

    `links` has source, target and pages; `seeds` has unique hosts with good
    and bad, the weights from which trust and distrust restart.  Ends when no
    host is newly reached and neither value of any host grows by more than
    tolerance of itself, so hosts without a link to a host never change its result.
    """
    moves = materialise(_moves(links))
    linked = moves.select("host").distinct().join(seeds, "host", "left_anti")
    start = seeds.select("host", "good", "bad").union(linked.select("host", F.lit(0.0), F.lit(0.0)))
    rest = 1 - damping
    ranks = materialise(start.withColumns({"trust": rest * F.col("good"), "distrust": rest * F.col("bad")}))
    moving = True
    while moving:
        got = (
            moves.join(ranks.select(F.col("host").alias("from"), "trust", "distrust"), "from")
            .groupBy("host")
            .agg(F.sum(F.col("trusting") * F.col("trust")).alias("in_trust"),
                 F.sum(F.col("distrusting") * F.col("distrust")).alias("in_distrust"))
        )
        trust = rest * F.col("good") + damping * F.coalesce("in_trust", F.lit(0.0))
        distrust = rest * F.col("bad") + damping * F.coalesce("in_distrust", F.lit(0.0))
        ranks = materialise(
            ranks.join(got, "host", "left").select(
                "host", "good", "bad", trust.alias("trust"), distrust.alias("distrust"),
                ((F.abs(trust - F.col("trust")) > tolerance * trust)
                 | (F.abs(distrust - F.col("distrust")) > tolerance * distrust)).alias("moving"),
            )
        )
        moving = not ranks.filter("moving").isEmpty()
    return ranks.select("host", "trust", "distrust")


def judge_pages(
    pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Add host, path, rule and verdict to every page, without its source.

    The longest rule that fits decides; `rules` is a short curated list.  Other
    pages are blocked when distrust is more than `threshold` of what their host
    has of trust and distrust together.  A host that no link or rule says
    anything about is allowed, as are pages with a null url or one without
    `://`, whose host and path are empty.
    """
    host = host_of(F.col(url_col))
    keep = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, "host", "path", "rule", "verdict")]
    judged = pages.withColumns({"_host": host, "_path": path_of(F.col(url_col))}).select(
        *keep, F.col("_host").alias("host"), F.col("_path").alias("path"),
        matching_rule(rules, F.col("_host"), F.col("_path")).alias("_found"),
    )
    ruled = F.col("_found.verdict")
    seeds = (
        judged.filter("host <> ''").groupBy("host")
        .agg(F.avg(F.when(ruled == "allow", 1.0).otherwise(0.0)).alias("good"),
             F.avg(F.when(ruled == "block", 1.0).otherwise(0.0)).alias("bad"))
    )
    ranks = spread_trust(host_links(pages, host, html_col), seeds)
    blocked = ranks.filter(F.col("distrust") > threshold * (F.col("trust") + F.col("distrust"))).select(
        "host", F.lit("block").alias("_spread")
    )
    return judged.join(blocked, "host", "left").select(
        *keep, "host", "path", F.col("_found.rule").alias("rule"),
        F.coalesce(ruled, "_spread", F.lit("allow")).alias("verdict"),
    )
