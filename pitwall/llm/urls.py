"""URL filter: explicit host and path rules, and trust spread over the link graph.

Hosts whose pages the rules allow pass trust on to the hosts they link to; hosts whose pages
the rules block pass distrust back to the hosts that link to them. Both are personalised
PageRank over host edges, seen from the host that is judged: a random walk from it along the
links, ending at every step with the same chance, ends on blocked pages as often as the host
is distrusted; one against the links ends on allowed pages as often as it is trusted. So
neither shrinks when more hosts link to the same one, and both fade from step to step. A host
with more distrust than trust, and enough of it, is blocked where no rule decides.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
#: Chance that a walk goes on at a step.
PASSED = 0.85
#: Scores are settled when what is still to come can't change any by more than this.
TOLERANCE = 1e-4
#: Distrust from which a host is blocked: that of a host with half of its pages blocked by rules.
#: Hosts whose links all lead to blocked ones reach it up to four steps away.
MIN_DISTRUST = 0.5 * (1 - PASSED)
#: Places that a host's score is sent to, so that the pages of a large host meet it in many tasks.
PLACES = 16

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Decides for a host and its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """After the first `://` up to `/`, `?` or `#`, A-Z lower-cased; empty without `://` or for NULL."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """After the host up to `?` or `#`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_verdict(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest fitting rule, or NULL."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(str(r))):
        choice = F.when(rule.fits(host, path), F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target, links) between different hosts; relative links stay on their host."""
    targets = F.regexp_extract_all(F.col(html), F.lit(r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), 1)
    links = pages.select(url_host(F.col(url)).alias("source"), F.explode(targets).alias("target")).select(
        "source", F.translate("target", UPPER, LOWER).alias("target"))
    return links.where((F.col("source") != F.col("target")) & (F.col("source") != "")).groupBy(
        "source", "target").agg(F.count(F.lit(1)).alias("links"))


def spread(seeds: DataFrame, links: DataFrame, passed: float = PASSED, tolerance: float = TOLERANCE) -> DataFrame:
    """(host, trust, distrust) from seeds (host, trust, distrust) with shares between 0 and 1.

    A host keeps 1 - `passed` of its own shares and takes `passed` of the mean of its neighbours,
    weighted by links: trust from the hosts that link to it, distrust from those it links to.
    """
    links = stored(links, "host_links")
    wave = stored(seeds.select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias(
        "kind", "own")).where("own > 0").select("host", "kind", (F.col("own") * (1 - passed)).alias("score")), "host_scores")
    score = wave
    if not links.isEmpty():
        ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("giver"), F.col("target").alias("host"), "links")
        ways = ways.union(links.select(F.lit("distrust"), "target", "source", "links"))
        every = ways.groupBy("kind", "host").agg(F.sum("links").alias("every"))
        ways = stored(ways.join(every, ["kind", "host"]).select(
            "kind", "giver", "host", (passed * F.col("links") / F.col("every")).alias("part")), "host_ways")
        # Each wave is what reaches the hosts after one step more; all later ones together are bounded by it.
        while (wave.agg(F.max("score")).first()[0] or 0) * passed / (1 - passed) > tolerance:
            wave = stored(ways.join(wave.withColumnRenamed("host", "giver"), ["kind", "giver"]).groupBy("host", "kind").agg(
                F.sum(F.col("score") * F.col("part")).alias("score")), "host_scores")
            score = score.union(wave)
    return score.groupBy("host").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == c, F.col("score"))), F.lit(0.0)).alias(c) for c in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: list[Rule], key: str = "page_id", url: str = "url",
               html: str = "html") -> DataFrame:
    """(key, host, path, rule, verdict, trust, distrust) for every page.

    The longest fitting rule decides; without one, the host's trust and distrust do. Hosts
    that no seed reaches are allowed, and so are pages without a host.
    """
    parts = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    ruled = parts.withColumn("choice", rule_verdict(F.col("host"), F.col("path"), rules))

    def share(verdict: str) -> Column:
        return F.avg(F.when(F.col("choice.verdict") == verdict, 1.0).otherwise(0.0))

    seeds = ruled.where(F.col("host") != "").groupBy("host").agg(
        share(ALLOW).alias("trust"), share(BLOCK).alias("distrust"))
    scores = spread(seeds, host_links(pages, url, html))
    blocked = (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= MIN_DISTRUST)
    placed = scores.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))))
    dealt = ruled.withColumn("place", F.pmod(F.xxhash64("key", "path"), F.lit(PLACES)).cast("int"))
    return dealt.join(placed, ["host", "place"], "left").select(
        F.col("key").alias(key), "host", "path", F.col("choice.rule").alias("rule"),
        F.coalesce("choice.verdict", F.when(blocked, BLOCK).otherwise(ALLOW)).alias("verdict"), "trust", "distrust")
