"""Implicit-feedback recommendation per customer segment with Spark ML's ALS."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.clean import attach_totals
from tessera.session import workspace


def dense_index(df: DataFrame, col: str, index_col: str) -> DataFrame:
    """Distinct values of ``col`` numbered 0..n-1 (ALS needs integer ids).

    Rows are numbered inside each partition first; the counts of the partitions before
    are then added, so no single task or the driver ever holds the whole key set.
    """
    workspace(df.sparkSession)
    values = df.select(col).filter(F.col(col).isNotNull()).distinct()
    # Row order after a shuffle can change if a partition is recomputed, which would
    # renumber values; a reliable checkpoint fixes the numbering for every later use.
    # Spark's own ids hold the partition in the upper bits and the row in the lower 33.
    numbered = values.withColumn("__id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftrightunsigned("__id", 33)
    counts = numbered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (numbered.withColumn("__part", part).join(counts.select("__part", before.alias("__before")), "__part")
            .select(col, (F.col("__before") + F.col("__id") % (1 << 33)).cast("int").alias(index_col)))


def train_segment_models(feedback: DataFrame, segments: Sequence[str], model_root: str,
                         rank: int = 10, max_iter: int = 15, reg: float = 1.0, alpha: float = 1.0,
                         seed: int = 7) -> dict[str, str]:
    """Fit one implicit ALS model per segment on that segment's feedback and save it.

    ``feedback`` holds ``segment``, ``user``, ``item`` (integer ids) and ``rating``
    (a count). Next to each model the segment's item popularity (share of its
    feedback) is saved; scoring blends the two. Strong regularisation and a low
    confidence weight suit few, coarse items and sparse users per segment.
    Returns the saved folder per segment.
    """
    paths = {}
    for seg in segments:
        data = feedback.filter(F.col("segment") == seg)
        als = ALS(rank=rank, maxIter=max_iter, regParam=reg, alpha=alpha, implicitPrefs=True,
                  userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop",
                  nonnegative=True, seed=seed, checkpointInterval=10)
        model = als.fit(data)
        path = f"{model_root}/{_safe(seg)}"
        model.write().overwrite().save(f"{path}/als")
        pop = data.groupBy("item").agg(F.sum("rating").alias("n"))
        top = pop.agg(F.max("n").alias("top"))
        (attach_totals(pop, top).select("item", (F.col("n") / F.col("top")).alias("popularity"))
         .write.mode("overwrite").parquet(f"{path}/popularity"))
        paths[seg] = path
    return paths


def score_segments(spark: SparkSession, users: DataFrame, paths: dict[str, str], k: int,
                   weight: float = 0.5) -> DataFrame:
    """Top ``k`` items per user from the saved model and popularity of the user's segment.

    Every item of the segment is scored for every user, inside the user's row: the
    score is ``weight * preference + (1 - weight) * popularity``, so sparse users fall
    back on what their segment buys. Equal scores go to the smaller item.
    """
    parts = []
    for seg, path in paths.items():
        model = ALSModel.load(f"{path}/als")
        pop = spark.read.parquet(f"{path}/popularity")
        subset = users.filter(F.col("segment") == seg).select("user")
        items = (model.itemFactors.withColumnRenamed("id", "item").join(pop, "item", "full")
                 .agg(F.collect_list(F.struct("item", "features", "popularity")).alias("items")))
        known = subset.join(model.userFactors.select(F.col("id").alias("user"), "features"), "user", "left")

        def scored(item: Column) -> Column:
            products = F.zip_with("features", item["features"], lambda x, y: x.cast("double") * y)
            liking = F.coalesce(F.aggregate(products, F.lit(0.0), lambda a, x: a + x), F.lit(0.0))
            score = weight * liking + (1 - weight) * F.coalesce(item["popularity"], F.lit(0.0))
            return F.struct((-score).alias("loss"), item["item"].alias("item"))

        best = F.slice(F.sort_array(F.transform("items", scored)), 1, k)
        ranked = attach_totals(known, items).select("user", F.posexplode(best).alias("place", "best"))
        parts.append(ranked.select("user", (F.col("place") + 1).alias("rank"), "best.item",
                                   (-F.col("best.loss")).alias("score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _safe(name: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in name)
