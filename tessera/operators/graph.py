"""Graphs stored as edge tables: person links and table lineage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.sinks import settle

STRENGTH_ORDER = ["BAJO", "MEDIO", "ALTA"]


def both_directions(edges: DataFrame, a: str, b: str, keep: Sequence[str]) -> DataFrame:
    """Each undirected link as two directed rows (person, other); self links dropped."""
    fwd = edges.select(F.col(a).alias("person"), F.col(b).alias("other"), *keep)
    back = edges.select(F.col(b).alias("person"), F.col(a).alias("other"), *keep)
    return fwd.unionByName(back).filter(F.col("person") != F.col("other"))


def link_profile(links: DataFrame, types: Sequence[str], a: str = "persona_1", b: str = "persona_2",
                 strength_order: Sequence[str] = STRENGTH_ORDER) -> DataFrame:
    """Per person: distinct neighbours, distinct neighbours per link type, strongest link, latest evidence.

    Links are first reduced to distinct (person, other, type) rows, so the counts per
    type are plain conditional counts; only ``neighbours`` needs a distinct count.
    """
    rank = {s: i for i, s in enumerate(strength_order)}
    rank_expr = F.create_map(*[F.lit(x) for kv in rank.items() for x in kv])
    directed = both_directions(links, a, b, ["relation_type", "strength", "last_seen"])
    typed = directed.groupBy("person", "other", "relation_type").agg(
        F.max(F.try_element_at(rank_expr, F.col("strength"))).alias("s"), F.max("last_seen").alias("ls"))
    aggs = [F.count_distinct("other").alias("neighbours")]
    aggs += [F.count_if(F.col("relation_type") == t).alias(t.lower()) for t in types]
    aggs += [F.max("s").alias("__s"), F.max("ls").alias("last_seen")]
    out = typed.groupBy("person").agg(*aggs)
    label = F.element_at(F.array(*[F.lit(s) for s in strength_order]), (F.col("__s") + 1).cast("int"))
    return out.withColumn("max_strength", label).drop("__s")


def reach(edges: DataFrame, start: str, direction: str = "downstream", max_depth: int | None = None,
          src: str = "source_asset", dst: str = "target_asset") -> DataFrame:
    """Assets reachable from ``start`` with the fewest edges, following edges forward or backward.

    Breadth-first: each round joins the frontier to the edges and keeps only assets
    not seen before, so cycles end the search instead of looping. The driver loops
    over depth levels only; the rounds' lineage is cut with a checkpoint so a deep
    graph does not grow one huge plan.
    """
    a, b = (src, dst) if direction == "downstream" else (dst, src)
    e = edges.select(F.col(a).alias("__from"), F.col(b).alias("__to")).filter(
        F.col("__from") != F.col("__to")).distinct()
    spark = edges.sparkSession
    seen = spark.createDataFrame([(start, 0)], "asset string, depth int")
    frontier = seen
    depth = 0
    while max_depth is None or depth < max_depth:
        depth += 1
        nxt = (frontier.join(e, frontier["asset"] == e["__from"]).select(F.col("__to").alias("asset")).distinct()
               .join(seen, "asset", "left_anti").withColumn("depth", F.lit(depth)))
        nxt = nxt.checkpoint(eager=True)
        if nxt.isEmpty():
            break
        seen = seen.unionByName(nxt)
        frontier = nxt
    return seen.filter(F.col("depth") > 0)


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Smallest id reachable from each id that has a link: ``id``, ``component``.

    Each round every id takes the smallest label among its neighbours and then the label
    of that label, so the distance covered doubles; rounds end when no label changes. All
    labels stay in tables. No links give an empty result.
    """
    both = settle(links.select(F.col(a).alias("id"), F.col(b).alias("other")).union(
        links.select(F.col(b), F.col(a))), "component_links")
    labels = settle(both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("component")), "components")
    while True:
        near = (both.join(labels.select(F.col("id").alias("other"), "component"), "other")
                .groupBy("id").agg(F.min("component").alias("near")))
        hooked = settle(labels.join(near, "id").select("id", F.least("component", "near").alias("component"),
                                                       F.col("component").alias("old")), "components")
        jumped = settle(hooked.join(hooked.select(F.col("id").alias("component"), F.col("component").alias("next")),
                                    "component")
                        .select("id", F.least("component", "next").alias("component"), "old"), "components")
        if jumped.filter("component < old").isEmpty():
            return jumped.select("id", "component")
        labels = jumped.select("id", "component")
