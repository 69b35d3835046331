"""URL filters: explicit rules first, then trust and distrust spread over links between hosts.

Trust flows from hosts with allowed pages along their links. Distrust flows from hosts with blocked pages
against the links, to the hosts that point at them. Both are personalised PageRank, counted in pages instead
of shares of all pages, so that a host's scores depend on its own pages and neighbours, not on the crawl's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paytrail.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column, value: int) -> Column:
    """Part ``value`` of the longest rule that fits: a rule covers its host, all subdomains, and its path's prefix."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0])):
        rule_host, slash, rule_path = rule[0].partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def host_scores(seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """host, trust and distrust from seeds (host, trust, distrust) and links (source, target, n).

    Scores spread until no host's score changes by more than ``tolerance`` of itself. Each step shrinks the change by
    ``damping``, so it always ends.
    """
    flows = links.select("source", "target", "n", F.lit("trust").alias("kind")).unionByName(
        links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n", F.lit("distrust").alias("kind")))
    out = flows.groupBy("kind", "source").agg(F.sum("n").alias("total"))
    flows = stored(flows.join(out, ["kind", "source"]).select("kind", "source", "target", (F.col("n") / F.col("total")).alias("share")), "host-links")
    start = seeds.select(F.explode(F.array(*(F.struct(F.lit(k).alias("kind"), "host", F.col(k).alias("value")) for k in ("trust", "distrust")))).alias("s")).select("s.*").where("value > 0")
    start = stored(start.select("kind", "host", "value"), "host-seeds")
    rank = start
    while True:
        moved = (rank.withColumnRenamed("host", "source").join(flows, ["kind", "source"])
                 .select("kind", F.col("target").alias("host"), (damping * F.col("value") * F.col("share")).alias("value")))
        new = stored(moved.unionByName(start.withColumn("value", (1 - damping) * F.col("value")))
                     .groupBy("kind", "host").agg(F.sum("value").alias("value")).where("value > 0"), "host-ranks")
        change = (new.withColumn("old", F.lit(0.0)).unionByName(rank.select("kind", "host", F.lit(0.0).alias("value"), F.col("value").alias("old")))
                  .groupBy("kind", "host").agg(F.sum("value").alias("value"), F.sum("old").alias("old"))
                  .agg(F.max(F.abs(F.col("value") - F.col("old")) / F.greatest("value", "old"))).first()[0] or 0.0)
        rank = new
        if change < tolerance or not flows.head(1):
            break
    side = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("value")).otherwise(0.0)).alias(kind)
    return rank.groupBy("host").agg(side("trust"), side("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url",
                html_col: str = "html") -> DataFrame:
    """page_id, host, path, rule and verdict ("allow" or "block") for every page.

    ``rules`` are (prefix such as "example.org/shop/", verdict). Where no rule fits, a page is blocked if its
    host has more distrust than trust. Hosts without ruled pages that no link ties to a seed are allowed. A
    missing url has an empty host and path.
    """
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")).select(
        "*", matching_rule(rules, F.col("host"), F.col("path"), 0).alias("rule"),
        matching_rule(rules, F.col("host"), F.col("path"), 1).alias("ruled"))
    seeds = urls.where("host <> ''").groupBy("host").agg(F.count_if(F.col("ruled") == "allow").cast("double").alias("trust"),
                                                         F.count_if(F.col("ruled") == "block").cast("double").alias("distrust"))
    links = (pages.select(host.alias("source"), F.explode(F.regexp_extract_all(F.col(html_col), F.lit(LINK), F.lit(1))).alias("target"))
             .select("source", F.translate("target", UPPER, LOWER).alias("target"))
             .where("source <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("n")))
    more = F.col("distrust") > F.col("trust") * (1 + 1e-9)  # equal scores may differ in their last digits
    blocked = host_scores(seeds, links).where(more).select("host", F.lit("block").alias("spread"))
    return urls.join(stored(blocked, "blocked-hosts"), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "spread", F.lit("allow")).alias("verdict"))
