"""How the wording of a language's sources differs, term by term.

A term's row is its nonzero counts, source by source. Most rows begin alike, so the rows of a
language form a frequent-pattern tree: a node is a source's count after the counts before it,
and knows how many terms pass through it. Every pair of sources starts from the difference
that two zero counts make for all terms; nodes then correct it, once for each node and
ancestor, however many terms share them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.sinks import settle

SCALE = 1_000_000_000
PRIOR = 5
# ASCII letters in lower case and everything beyond ASCII; the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (A-Z lower-cased) and characters beyond ASCII, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def count_terms(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                min_docs: int = 30) -> DataFrame:
    """Occurrences of each language's terms by source: lang, source, term, n.

    Only terms in at least ``min_docs`` rows of their language are kept. Missing texts,
    languages and sources are empty ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[tuple[str, str], tuple[Counter[bytes], Counter[bytes]]] = defaultdict(
                lambda: (Counter(), Counter()))
            for group_lang, group_source, value in zip(*batch.columns):
                found, present = groups[group_lang.as_py(), group_source.as_py()]
                terms = terms_of(value.as_py())
                found.update(terms)
                present.update(set(terms))
            for (group_lang, group_source), (found, present) in groups.items():
                yield pa.RecordBatch.from_arrays([
                    pa.array([group_lang] * len(found), pa.string()), pa.array([group_source] * len(found), pa.string()),
                    pa.array([t.decode() for t in found], pa.string()), pa.array(list(found.values()), pa.int64()),
                    pa.array([present[t] for t in found], pa.int64())], ["lang", "source", "term", "n", "docs"])

    def plain(column: str, name: str) -> Column:
        return F.coalesce(F.col(column), F.lit("")).alias(name)

    counts = settle(docs.select(plain(lang, "lang"), plain(source, "source"), text).mapInArrow(
        count, "lang string, source string, term string, n long, docs long").groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")), "terms")
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs)
    return counts.drop("docs").join(kept.select("lang", "term"), ["lang", "term"], "left_semi").select(
        "lang", "source", "term", "n")


def _share(n: str, total: str, terms: str) -> Column:
    """A smoothed share of all occurrences in whole billionths, plus one; exact at any size."""
    return F.expr(f"1 + (cast({n} + {PRIOR} as decimal(28, 0)) * {SCALE}) div "
                  f"cast(greatest({total} + {PRIOR} * {terms}, 1) as decimal(28, 0))")


class PairSums:
    """Corrections to the differences between sources, from one language's rows in order.

    Only the tree's current path is held: a node is finished when a row leaves it, and is then
    set against its ancestors, for all the terms that passed through it at once.
    """

    def __init__(self, sources: int) -> None:
        self.sums = np.zeros((sources, sources), np.int64)
        self.path: list[tuple[int, int, int]] = []
        self.terms: list[int] = []

    def add(self, path: list[tuple[int, int, int]], terms: int) -> None:
        """A row of (source, share, share of a zero count), which ``terms`` terms have."""
        same = 0
        for old, new in zip(self.path, path):
            if old != new:
                break
            same += 1
        self.leave(same)
        self.path += path[same:]
        self.terms += [0] * (len(path) - same)
        self.terms = [n + terms for n in self.terms]

    def leave(self, depth: int = 0) -> None:
        """Finishes the nodes below ``depth``."""
        if depth == len(self.path):
            return
        source, share, zero = np.array(self.path, np.int64).T
        left = slice(depth, None)
        # Both counts are nonzero here: their difference replaces those that assumed one zero.
        change = (np.abs(share[left, None] - share) - np.abs(share[left, None] - zero)
                  - np.abs(zero[left, None] - share) + np.abs(zero[left, None] - zero))
        change *= np.array(self.terms[left], np.int64)[:, None]
        self.sums[np.ix_(source[left], source)] += np.tril(change, depth - 1)
        del self.path[left], self.terms[left]


def pair_corrections(rows: DataFrame) -> DataFrame:
    """Sums over the terms that two sources both have: lang, a, b, change.

    ``rows`` has lang, sources (how many the language has), path and terms. Equal beginnings
    are brought together by range, and a large language is spread over many tasks.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, tree = None, PairSums(0)

        def result() -> pa.RecordBatch:
            tree.leave()
            a, b = tree.sums.nonzero()
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()),
                                              pa.array(b, pa.int32()), pa.array(tree.sums[a, b])],
                                             ["lang", "a", "b", "change"])

        for batch in batches:
            flat = batch.column("path").flatten().flatten()
            nodes = list(zip(*[column.to_pylist() for column in flat]))
            start = 0
            for row_lang, sources, size, terms in zip(*[batch.column(c).to_pylist() for c in
                                                        ("lang", "sources", "size", "terms")]):
                if row_lang != lang:
                    yield result()
                    lang, tree = row_lang, PairSums(sources)
                tree.add(nodes[start:start + size], terms)
                start += size
        yield result()

    ordered = rows.withColumn("size", F.size("path")).repartitionByRange("lang", "path").sortWithinPartitions(
        "lang", "path")
    return ordered.mapInArrow(walk, "lang string, a int, b int, change long").groupBy("lang", "a", "b").agg(
        F.sum("change").alias("change"))


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Which sources of a language word their texts differently, and by which terms.

    Returns lang, source, part, item, value, rank. In part ``pair`` the item is each other source
    of the language, and the value the sum of the differences between both shares over all kept
    terms. In part ``term`` it is each of the ``top_terms`` terms that the source uses most beyond
    the language as a whole. Ranks run from the largest value; equal ones go by item. A source
    without kept terms still has its pairs; an empty table gives no rows. See ``count_terms`` for
    missing values.
    """
    counts = settle(count_terms(docs, text, lang, source, min_docs), "kept_terms")
    groups = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(source, F.lit("")).alias("source"))
    size = counts.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    # Sources with few words come first: their counts are small and alike, so more rows begin alike.
    order = Window.partitionBy("lang").orderBy("total", "source")
    groups = settle(
        groups.distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"],
                               "left").join(size, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
        .withColumn("place", F.row_number().over(order) - 1)
        .withColumn("sources", F.count("*").over(Window.partitionBy("lang")).cast("int"))
        .withColumn("zero", _share("0", "total", "terms")), "sources")
    shares = settle(counts.join(groups, ["lang", "source"]).withColumn("share", _share("n", "total", "terms")), "shares")

    rows = shares.groupBy("lang", "sources", "term").agg(F.sort_array(F.collect_list(
        F.struct("place", "share", "zero"))).alias("path")).groupBy("lang", "sources", "path").agg(
        F.count("*").alias("terms"))
    both = pair_corrections(rows)
    both = both.union(both.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "change"))
    other = groups.select("lang", F.col("place").alias("b"), F.col("zero").alias("other_zero"))
    one = shares.groupBy("lang", F.col("place").alias("a"), "share", "zero").agg(F.count("*").alias("n")).join(
        other, "lang").filter("a != b").groupBy("lang", "a", "b").agg(F.sum(F.col("n") * (
            F.abs(F.col("share") - F.col("other_zero")) - F.abs(F.col("zero") - F.col("other_zero")))).alias("change"))
    one = settle(one, "single_shares")
    one = one.union(one.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "change"))
    changes = both.union(one).groupBy("lang", "a", "b").agg(F.sum("change").alias("change"))
    pairs = groups.withColumnRenamed("place", "a").join(
        other.join(groups.select("lang", F.col("place").alias("b"), F.col("source").alias("item")), ["lang", "b"]),
        "lang").filter("a != b").join(changes, ["lang", "a", "b"], "left")
    value = F.col("terms") * F.abs(F.col("zero") - F.col("other_zero")) + F.coalesce("change", F.lit(0))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    terms = shares.join(whole, ["lang", "term"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (F.col("share") - _share("lang_n", "lang_total", "terms")).alias("value")).filter("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).filter(F.col("rank") <= top_terms))
