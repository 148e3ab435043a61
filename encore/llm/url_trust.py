"""URL filtering by rules and, where none applies, by trust that spreads over the host graph.

Hosts whose pages the rules allow are trusted seeds, hosts whose pages they block distrusted ones, each by its
share of such pages. Personalised PageRank carries trust along links, and distrust against them: a host
that links to bad hosts is suspect, one that good hosts link to is not.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.staging import stage

DAMPING = 0.85
ROUNDS = 12
ROUNDS_A_TABLE = 4
BLOCK_AT = 0.5


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or end, A-Z as a-z; empty without `://`."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host, up to `?`, `#` or end."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule whose host is this one or a parent of it and whose path begins this one, as `rule, verdict`; else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links `source, target` between hosts, from `host, html`.

    These are the absolute links of the pages, and one each way between a host and its parent domain, which
    share an owner; parents of a single name, such as `org`, do not count.
    """
    absolute = F.regexp_extract_all("html", F.lit(r"""(?i)(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    linked = pages.select(F.col("host").alias("source"), F.explode(absolute).alias("target")).distinct()
    linked = linked.select("source", F.lower("target").alias("target"))
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    family = pages.select("host").distinct().select("host", parent.alias("parent")).filter("parent <> ''")
    both = family.select(F.explode(F.array(F.struct("host", "parent"), F.struct(F.col("parent").alias("host"), F.col("host").alias("parent")))).alias("x"))
    return linked.union(both.select("x.host", "x.parent")).filter("source <> '' AND target <> '' AND source <> target").distinct()


def spread_seeds(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Carry `good` seeds along links and `bad` ones against them.

    Returns `host, trust, distrust`: of all that PageRank brings to a host over links, the share that comes from
    seeds, or the host's own seed if that is larger. Both lie between 0 and 1. What a host starts with itself does
    not dilute the share, so a host that links only to bad ones is as suspect as they are.
    """
    ways = links.select(F.lit("good").alias("way"), F.col("source").alias("from"), F.col("target").alias("to"))
    ways = ways.union(links.select(F.lit("bad"), "target", "source"))
    degree = ways.groupBy("way", "from").agg(F.count("*").alias("degree"))
    ways = stage(ways.join(degree, ["way", "from"]), "host-links")
    hosts = seeds.select("host", F.explode(F.create_map(F.lit("good"), F.col("good"), F.lit("bad"), F.col("bad"))).alias("way", "seed"))
    others = ways.select(F.col("to").alias("host"), "way").union(ways.select("from", "way")).distinct().join(hosts, ["host", "way"], "left_anti")
    start = hosts.select("host", "way", "seed").union(others.select("host", "way", F.lit(0.0)))
    state = stage(start.withColumns({"mass": F.col("seed"), "all": F.lit(1.0)}), "host-trust")
    for i in range(1, rounds + 1):
        sent = state.withColumnRenamed("host", "from").join(ways, ["way", "from"])
        got = sent.groupBy(F.col("to").alias("host"), "way").agg(F.sum(F.col("mass") / F.col("degree")).alias("in_mass"), F.sum(F.col("all") / F.col("degree")).alias("in_all"))
        mass, total = (F.lit(1 - DAMPING) * own + DAMPING * F.coalesce(x, F.lit(0.0)) for own, x in ((F.col("seed"), F.col("in_mass")), (F.lit(1.0), F.col("in_all"))))
        brought = F.coalesce(F.col("in_mass") / F.col("in_all"), F.lit(0.0))
        state = state.select("host", "way", "seed").join(got, ["host", "way"], "left").select("host", "way", "seed", mass.alias("mass"), total.alias("all"), brought.alias("brought"))
        if i % ROUNDS_A_TABLE == 0 or i == rounds:
            state = stage(state, "host-trust")
    share = F.greatest("seed", "brought")
    return state.groupBy("host").agg(F.max(F.when(F.col("way") == "good", share)).alias("trust"), F.max(F.when(F.col("way") == "bad", share)).alias("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id: str = "page_id", url: str = "url", html: str = "html", block_at: float = BLOCK_AT) -> DataFrame:
    """Allow or block every page by its url.

    Returns a row per input row: `page_id, host, path, rule, verdict, trust, distrust`. The longest fitting rule
    decides. Without one (`rule` is null) a page is blocked if its host's distrust is at least `block_at` and above
    its trust, else allowed; so are urls that are null or have no host. Repeated rows are judged each; other columns are
    ignored.
    """
    page = pages.select(F.col(id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    page = page.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    ruled = page.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    share = [F.avg(F.when(F.col("found.verdict") == v, 1.0).otherwise(0.0)).alias(k) for v, k in (("allow", "good"), ("block", "bad"))]
    seeds = ruled.filter("host <> ''").groupBy("host").agg(*share)
    hosts = spread_seeds(seeds, host_links(page))
    out = ruled.drop("html").join(hosts, "host", "left")
    bad = (F.col("distrust") >= block_at) & (F.col("distrust") > F.col("trust"))
    verdict = F.coalesce("found.verdict", F.when(bad, "block").otherwise("allow"))
    return out.select("page_id", "host", "path", "found.rule", verdict.alias("verdict"), "trust", "distrust")
