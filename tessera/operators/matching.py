"""Text matching against catalogs: synonyms, substring search and fuzzy labels.

Short lists are passed as parameters and broadcast (``canonicalize``, ``contains_join``,
``match_labels``). Catalogs of any size come as tables and are found through an index, in
equality joins (``nearest_names``, ``names_within``). The texts are first reduced to their
distinct keys, and the matches are joined back to rows by key, which keeps every
comparison per distinct text, not per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.sinks import settle


def catalog_frame(spark: SparkSession, names: Sequence[str], col: str = "name") -> DataFrame:
    return spark.createDataFrame([(n,) for n in names], f"{col} string")


def canonicalize(df: DataFrame, key: str, synonyms: Mapping[str, str], original: str,
                 out: str = "canonical", flag: str = "replaced") -> DataFrame:
    """Replace by the canonical name when ``key`` has a synonym, else keep ``original``."""
    spark = df.sparkSession
    syn = spark.createDataFrame(list(synonyms.items()), f"__syn_key string, __syn_target string")
    j = df.join(F.broadcast(syn), F.col(key) == F.col("__syn_key"), "left")
    return j.withColumns({out: F.coalesce(F.col("__syn_target"), F.col(original)),
                          flag: F.col("__syn_key").isNotNull()}).drop("__syn_key", "__syn_target")


def contains_join(df: DataFrame, text: str, names: Sequence[str], name_col: str = "name") -> DataFrame:
    """Rows whose ``text`` contains a catalog name (case-insensitive), one row per (row, name).

    A broadcast nested-loop join on a short catalog, run over the distinct texts only.
    """
    spark = df.sparkSession
    cat = catalog_frame(spark, names, name_col).withColumn("__needle", F.upper(F.col(name_col)))
    texts = df.select(text).distinct()
    hits = texts.join(F.broadcast(cat), F.upper(F.col(text)).contains(F.col("__needle")), "inner").drop("__needle")
    return df.join(hits, text, "inner")


def match_labels(keys: DataFrame, key: str, catalog: Sequence[str], max_distance: int = 2) -> DataFrame:
    """Label distinct keys: exact catalog match, else the nearest name within ``max_distance``.

    Ties in distance go to the smaller name. ``method`` records exact, approximate or
    none. Edit distance is only computed for keys without an exact match, against a
    broadcast catalog.
    """
    spark = keys.sparkSession
    cat = catalog_frame(spark, catalog, "__label")
    distinct = keys.select(key).distinct()
    exact = distinct.join(F.broadcast(cat), F.col(key) == F.col("__label"), "left")
    matched = exact.filter(F.col("__label").isNotNull()).select(
        key, F.col("__label").alias("label"), F.lit("exact").alias("method"), F.lit(0).alias("distance"))
    rest = exact.filter(F.col("__label").isNull()).select(key)
    # Edit distance is at least the length difference: only names that could be
    # within reach are compared, so the join fans out by a few names per key at most.
    near = F.abs(F.length(F.col(key)) - F.length(F.col("__label"))) <= max_distance
    cand = rest.join(F.broadcast(cat), near, "inner").withColumn(
        "__d", F.levenshtein(F.col(key), F.col("__label")))
    best = cand.groupBy(key).agg(F.min(F.struct("__d", "__label")).alias("b"))
    scored = rest.join(best, key, "left")
    ok = F.coalesce(F.col("b.__d") <= max_distance, F.lit(False))
    approx = scored.select(
        key,
        F.when(ok, F.col("b.__label")).alias("label"),
        F.when(ok, F.lit("approximate")).otherwise(F.lit("none")).alias("method"),
        F.when(ok, F.col("b.__d")).cast("int").alias("distance"))
    return matched.withColumn("distance", F.col("distance").cast("int")).unionByName(approx)


# Names whose shortened forms one task makes, a few hundred for each name of a label's length.
_NAMES_A_TASK = 10_000


def _shortened(names: DataFrame, col: str, letters: int) -> DataFrame:
    """Each name with every choice of up to ``letters`` characters deleted, name and form as hashes: ``col``, form."""
    rows = names.select(F.xxhash64(col).alias(col), F.col(col).alias("rest"), F.lit(1).alias("next"))
    for _ in range(letters):
        # Deletions go from left to right, and 0 ends them, so that each choice comes up once.
        size = F.char_length("rest")
        spots = F.when(F.col("next") <= size, F.sequence("next", size)).otherwise(F.array().cast("array<int>"))
        rows = rows.withColumn("spot", F.explode(F.array_append(spots, F.lit(0)))).select(
            col, F.expr("if(spot = 0, rest, concat(left(rest, spot - 1), substr(rest, spot + 1)))").alias("rest"),
            F.expr("if(spot = 0, char_length(rest) + 1, spot)").alias("next"))
    return rows.select(col, F.xxhash64("rest").alias("form"))


def _sharing_forms(texts: DataFrame, text: str, names: DataFrame, name: str, letters: int) -> DataFrame:
    """Pairs of a text and a name, as hashes, that are equal after up to ``letters`` deletions in each."""
    # The planner takes the forms to be as small as the names; the hint keeps it from broadcasting them.
    forms = _shortened(texts, text, letters).hint("shuffle_hash")
    return _shortened(names, name, letters).join(forms, "form").select(text, name).distinct()


def nearest_names(texts: DataFrame, text: str, names: DataFrame, name: str, max_distance: int = 2) -> DataFrame:
    """The catalog names nearest to each text, ties included: ``text``, ``name``, distance.

    Two texts within an edit distance of d become equal when up to d characters are deleted
    from each, so they meet in an equality join; the distance is then computed for those few
    pairs alone. Texts with a name at a small distance are not compared at larger ones, and
    those without a name within ``max_distance`` are left out. The index grows with the square
    of a name's length, so it suits labels rather than long texts.
    """
    names = names.select(name).filter(F.col(name).isNotNull()).distinct()
    count, longest = names.agg(F.count("*"), F.max(F.char_length(name))).first()
    names = settle(names.repartition(1 + count // _NAMES_A_TASK, name), "searched_names")
    texts = texts.select(text).filter(F.char_length(text) <= (longest or 0) + max_distance).distinct()
    texts = settle(texts.repartition(1 + texts.count() // _NAMES_A_TASK, text), "unnamed_texts")
    found = settle(texts.join(names, F.col(text) == F.col(name)).select(text, name, F.lit(0).alias("distance")), "near_names")
    for distance in range(1, max_distance + 1):
        left = texts.join(found.select(text).distinct(), text, "left_anti")
        pairs = _sharing_forms(left, text, names, name, distance).withColumnsRenamed({text: "text_hash", name: "name_hash"})
        pairs = pairs.join(texts, F.col("text_hash") == F.xxhash64(text)).join(names, F.col("name_hash") == F.xxhash64(name))
        near = pairs.filter(F.levenshtein(text, name, distance) >= 0).select(text, name, F.lit(distance).alias("distance"))
        found = found.union(settle(near, "near_names"))
    return found


def _pieces(texts: DataFrame, col: str, sizes: Sequence[int]) -> DataFrame:
    """Every run of characters of the given sizes in each text: ``col``, piece."""
    size = F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")).alias("size")
    rows = texts.select(col, size).filter(F.char_length(col) >= F.col("size"))
    starts = F.explode(F.sequence(F.lit(1), F.char_length(col) - F.col("size") + 1))
    return rows.select(col, "size", starts.alias("start")).select(
        col, F.expr(f"substr(`{col}`, start, size)").alias("piece")).distinct()


def names_within(texts: DataFrame, text: str, names: DataFrame, name: str, piece: int = 6) -> DataFrame:
    """All pairs of a text and a catalog name that it contains, also inside a word: ``text``, ``name``.

    A name is looked up by its piece of ``piece`` characters (all of a shorter name) that
    occurs in the fewest texts; only texts with that piece are searched for the name.
    """
    texts = settle(texts.select(text).filter(F.col(text).isNotNull()).distinct(), "searched_texts")
    names = names.select(name).filter(F.col(name) != "").distinct()
    sizes = [r[0] for r in names.select(F.least(F.char_length(name), F.lit(piece))).distinct().collect()]
    whole = F.char_length(name) < piece
    own = settle(_pieces(names, name, sizes).filter(F.char_length("piece") == F.when(
        whole, F.char_length(name)).otherwise(piece)), "name_pieces")
    found = _pieces(texts, text, sizes).join(own.select("piece").distinct(), "piece", "left_semi")
    found = settle(found, "text_pieces")
    # A piece that no text has rules its name out.
    texts_with = own.join(found.groupBy("piece").agg(F.count("*").alias("texts")), "piece", "left").fillna(0, ["texts"])
    rarest = texts_with.groupBy(name).agg(F.min(F.struct("texts", "piece")).alias("best")).filter("best.texts > 0")
    return found.join(rarest.select(name, F.col("best.piece").alias("piece")), "piece").filter(
        F.col(text).contains(F.col(name))).select(text, name)
