"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the whole corpus by its weight, but at most
``max_epochs`` times its own size. What a capped source cannot take goes to the others
by weight, until nobody is above the cap. A source's target is then met by whole
repetitions of all its documents and one more repetition of a seeded part of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.sinks import settle


WORD = r"[^\x20\x09-\x0D]+"
_DIGIT = 4096


def word_count(text: str | Column) -> Column:
    """Words between ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fill_level(sources: DataFrame, total: float, max_epochs: float) -> float:
    """The level at which ``least(weight * level, max_epochs * size)`` sums to ``total``.

    ``sources`` has one row per source with ``size`` and ``weight``. Each round clamps the
    sources that the level puts above their cap and shares the rest among the others; only
    two sums come back per round. If all sources are clamped, the last level stands.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        capped, weight = sources.agg(F.sum(F.when(full, cap).otherwise(0.0)),
                                     F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if not weight:
            return level
        higher = max(level, (total - capped) / weight)
        if higher <= level * (1 + 1e-12):
            return level
        level = higher


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: float) -> DataFrame:
    """One row per source of ``sizes`` (``source``, ``size``): source, source_size, target.

    Sources take the weights in turn by the code points of their names, the missing name
    last.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    sources = settle(sources.withColumn("weight", weight), "mix_sources")
    total = float(sources.agg(F.sum("size")).first()[0] or 0)
    level = fill_level(sources, total, max_epochs) if total else 0.0
    target = F.least(F.col("weight") * F.lit(level), F.col("size") * F.lit(float(max_epochs)))
    return sources.select("source", F.col("size").alias("source_size"), target.alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: float = 3.0,
                seed: int = 17, text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """How often the mix takes each document: key, size, source_size, target, repeats.

    The extra repetition goes to the documents with the smallest seeded hash of their key,
    up to the point where the source's words come nearest to its target. That point is
    found from sums per leading digit of the hash, and then per second digit inside the
    digit where the target falls, so no source, however large, is sorted or gathered.

    A missing or blank text has size 0 and is taken as often as its source's level says.
    A missing source is a source of its own. Rows that repeat a key share its fate. An
    empty table gives an empty result. Other columns are ignored.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(_DIGIT * _DIGIT))
    sized = settle(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(text).alias("size"),
                               F.floor(draw / _DIGIT).cast("int").alias("high"),
                               (draw % _DIGIT).cast("int").alias("low")), "mix_sizes")
    targets = source_targets(sized.select("source", "size"), weights, max_epochs)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # A level that is a whole number up to rounding needs no extra part.
    whole = F.floor(ratio + 1e-9)
    wanted = F.greatest(F.lit(0.0), F.col("target") - whole * F.col("source_size"))
    targets = settle(targets.withColumn("whole", whole.cast("int")).withColumn("wanted", wanted), "mix_targets")

    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    by_high = sized.groupBy("source", "high").agg(F.sum("size").alias("size"))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("high"))
    edge = (by_high.withColumn("upto", running).alias("s").join(targets.alias("t"), same)
            .filter((F.col("upto") > F.col("wanted")) & (F.col("upto") - F.col("size") <= F.col("wanted")))
            .groupBy("s.source").agg(F.min(F.struct("high", (F.col("upto") - F.col("size")).alias("before"),
                                                    "wanted")).alias("edge")))
    edge = settle(edge.select("source", "edge.*"), "mix_edges")

    inside = (sized.alias("s").join(edge.alias("t"), same & (F.col("s.high") == F.col("t.high")))
              .groupBy("s.source", "s.high", "low", "before", "wanted").agg(F.sum("size").alias("size")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("low"))
    # A digit is in when its middle lies below the target: the nearer of its two ends wins.
    last = (inside.withColumn("upto", upto).filter(F.col("upto") - F.col("size") / 2 <= F.col("wanted"))
            .groupBy("source").agg(F.max("low").alias("low")))
    limits = (targets.alias("t").join(edge.select("source", "high").alias("s"), same, "left")
              .select("t.*", "high").alias("t").join(last.alias("s"), same, "left")
              .select("t.source", "source_size", "target", "whole", "high",
                      F.coalesce("low", F.lit(-1)).alias("low")))
    limits = settle(limits, "mix_limits")
    extra = (F.col("s.high") < F.col("t.high")) | ((F.col("s.high") == F.col("t.high"))
                                                   & (F.col("s.low") <= F.col("t.low")))
    return (sized.alias("s").join(limits.alias("t"), same)
            .select(F.col("key").alias(key), "size", "source_size", "target",
                    (F.col("whole") + F.coalesce(extra, F.lit(False)).cast("int")).alias("repeats")))
