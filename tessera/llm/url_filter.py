"""Judging URLs by listed rules, and the rest by a tree of path templates.

Pages that a rule decides serve as labelled examples. Per host, path segments that vary
become wildcards, sibling branches whose labels look alike are merged, and a template is
rejected when most of its paths are labelled and the smoothed share of blocked ones is high.
All counts are of different paths, so a host's verdicts do not depend on how often its pages
repeat. Only DataFrame expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.sources.sinks import settle


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    rest = F.when(url.contains("://"), F.regexp_replace(url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null if none does.

    A rule is a verdict and a ``host/path`` prefix; it covers the host's subdomains.
    """
    rule = verdict = None
    for said, prefix in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, slash, start = prefix.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule = F.when(fits, F.lit(prefix)) if rule is None else rule.when(fits, F.lit(prefix))
        verdict = F.when(fits, F.lit(said)) if verdict is None else verdict.when(fits, F.lit(said))
    if rule is None:
        return F.lit(None).cast("string"), F.lit(None).cast("string")
    return rule, verdict


def path_templates(paths: DataFrame, min_share: float, variety: float) -> DataFrame:
    """``template`` of each numbered path: its segments, with ``*`` for those that vary.

    A segment on less than ``min_share`` of its host's paths at that depth is rare. Where
    rare segments are mostly different from each other (at least ``variety`` different ones
    per path that has one), they are wildcards; a few rare words that come again are not.
    """
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    placed = paths.select("number", "host", F.posexplode(parts).alias("level", "segment"))
    segments = settle(placed.groupBy("host", "level", "segment").agg(F.count("*").alias("paths")), "url_segments")
    depths = segments.groupBy("host", "level").agg(F.sum("paths").alias("all_paths"))
    rare = F.col("paths") < F.col("all_paths") * min_share
    # Stored in between, so that a large host is not joined and summed up in one task. At most
    # 1 / min_share segments of a position are not rare.
    positions = settle(segments.join(depths, ["host", "level"]), "url_depths").groupBy("host", "level").agg(
        F.collect_list(F.when(~rare, F.col("segment"))).alias("usual"),
        (F.count_if(rare) >= F.sum(F.when(rare, F.col("paths"))) * variety).alias("varied"))
    positions = settle(positions.filter("varied"), "url_positions")
    wild = F.col("varied").isNotNull() & ~F.array_contains("usual", F.col("segment"))
    named = placed.join(positions, ["host", "level"], "left").select(
        "number", F.struct("level", F.when(wild, "*").otherwise(F.col("segment")).alias("segment")).alias("part"))
    return named.groupBy("number").agg(F.sort_array(F.collect_list("part"))["segment"].alias("template"))


def template_purity(paths: DataFrame, smoothing: float) -> DataFrame:
    """Per (host, template): ``labelled``, the share of its paths with a label, and ``purity``.

    Purity is the blocked share of labelled paths, drawn towards one half by ``smoothing``
    paths. Templates with the same parent and nearly the same purity pool their counts.
    Without a labelled path it is null.
    """
    def purity(blocked: Column, labels: Column) -> Column:
        return (blocked + F.lit(smoothing / 2)) / (labels + F.lit(smoothing))

    parent = F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0)))
    branches = settle(paths.groupBy("host", "template").agg(
        F.count("*").alias("paths"), F.count("said").alias("labels"), F.count_if(F.col("said") == "block").alias("blocked"))
        .withColumns({"parent": parent, "band": F.when(F.col("labels") > 0, F.round(
            purity(F.col("blocked"), F.col("labels")) * 4))}), "url_branches")
    pooled = branches.filter("labels > 0").groupBy("host", "parent", "band").agg(
        purity(F.sum("blocked"), F.sum("labels")).alias("purity"))
    return branches.join(pooled, ["host", "parent", "band"], "left").select(
        "host", "template", (F.col("labels") / F.col("paths")).alias("labelled"), "purity")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url", key: str = "page_id",
               reject_from: float = 0.8, min_labelled: float = 0.5, min_share: float = 0.02, variety: float = 0.5,
               smoothing: float = 2.0) -> DataFrame:
    """Per page: key, host, path, rule, verdict (``allow`` or ``block``), template and its purity.

    A rule's verdict stands. Without a rule the page is blocked if more than ``min_labelled``
    of its template's paths have a label and the template's purity reaches ``reject_from``;
    so nothing is rejected without labelled paths like it. Paths count whole, whatever their
    length. A missing URL, or one without ``://``, has an empty host and path and is judged
    with the others of that kind. Repeated rows are judged alike and change no verdict; an
    empty table gives none; other columns are ignored.
    """
    host, path = host_and_path(url)
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    parsed = (pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
              .withColumns({"rule": rule, "said": verdict}))
    paths = settle(parsed.select("host", "path", "said").distinct()
                   .withColumn("number", F.monotonically_increasing_id()), "url_paths")
    named = settle(paths.join(path_templates(paths, min_share, variety), "number", "left").withColumn(
        "template", F.coalesce("template", F.array().cast("array<string>"))), "url_templates")
    tree = named.select("host", "path", "template").join(template_purity(named, smoothing), ["host", "template"])
    rejected = (F.col("labelled") > min_labelled) & (F.col("purity") >= reject_from)
    return parsed.join(settle(tree, "url_tree"), ["host", "path"], "left").select(
        F.col("key").alias(key), "host", "path", "rule",
        F.coalesce("said", F.when(rejected, "block").otherwise("allow")).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity")
