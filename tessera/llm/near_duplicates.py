"""Near-duplicate documents by b-bit MinHash.

A text is the set of its word shingles. Each set gets ``LANES`` minima, one per
hash function; a band of minima is a bucket key, and of all minima only the low bits are
kept, packed in bit planes. Sets that share a bucket are candidates, and the number of
equal lanes of their packed signatures, corrected for chance, estimates their similarity.
Promising pairs are then confirmed on the full sets.

Only connections matter, so a bucket is never expanded into all its pairs. Its members
are first compared with the member that has the fewest shingles of its own; only members
that are then still in different components are compared with each other, by the rare shingles
they share or by counts and signatures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components
from tessera.llm.words import mix, shingles, spaced_words
from tessera.sources.sinks import settle

LANES = 192
# So many of the minima are dealt out to bands.
_BANDED = 190
BITS = 4
_BATCH_SHINGLES = 1 << 20
# A shingle in at most so many sets may be expanded into the pairs that share it.
_RARE = 16

_RANDOM = np.random.default_rng(20240607)
_MULTIPLIERS = _RANDOM.integers(0, 1 << 63, LANES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def band_rows(percent: int) -> int:
    """Minima per band: at most six, and so few that a pair at the threshold is found.

    With similarity s, all bands miss with probability ``(1 - s**rows)**bands``: 4e-7 for
    six rows at 0.85, 3e-7 for five at 0.8.
    """
    return next((rows for rows in range(6, 1, -1) if (1 - (percent / 100) ** rows) ** (_BANDED // rows) < 1e-6), 1)


def signatures(sets: list[np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys (one column per band) and packed low bits (one row of words) of non-empty sets."""
    bands = _BANDED // rows
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    values = np.concatenate(sets)
    minima = np.stack([np.minimum.reduceat(values * m, starts) for m in _MULTIPLIERS], axis=1)
    keys = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band, np.uint64)
        for row in range(rows):
            key = mix(key * _FACTOR + minima[:, band * rows + row])
        keys[:, band] = key
    planes = [np.packbits((minima >> np.uint64(bit)) & np.uint64(1) != 0, axis=1) for bit in range(BITS)]
    return keys, np.ascontiguousarray(np.concatenate(planes, axis=1)).view(np.uint64)


def _long_lists(rows: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(rows).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), flat)


def _sign_batches(size: int, rows: int):
    """Turns (id, text) into (id, n_shingles, set_key, buckets, signature)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_shingles", "set_key", "buckets", "signature"]
        for batch in batches:
            ids, texts, first = batch.column(0), batch.column(1), 0
            while first < len(batch):
                sets, held, last = [], 0, first
                while last < len(batch) and held < _BATCH_SHINGLES:
                    sets.append(shingles(spaced_words(texts[last].as_py()), size))
                    held += len(sets[-1])
                    last += 1
                full = [i for i, s in enumerate(sets) if len(s)]
                where = np.full(len(sets), -1)
                where[full] = np.arange(len(full))
                take = pa.array(where, mask=where < 0)
                columns = [pa.nulls(len(sets), pa.list_(pa.int64()))] * 2
                if full:
                    columns = [_long_lists(x).take(take) for x in signatures([sets[i] for i in full], rows)]
                keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(keys, pa.binary()), *columns], names)
                first = last
    return sign


def _shingle_batches(size: int):
    """Turns (id, text) into (id, shingles)."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                sets = [shingles(spaced_words(t.as_py()), size).view(np.int64) for t in part.column(1)]
                ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "shingles"])
    return split


def _estimate(a: Column, b: Column) -> Column:
    """Estimated similarity: the share of equal lanes, less those that agree by chance."""
    words = LANES // 64
    differing = F.lit(0)
    for word in range(words):
        mask = F.lit(0).cast("long")
        for plane in range(BITS):
            mask = mask.bitwiseOR(F.get(a, F.lit(plane * words + word)).bitwiseXOR(
                F.get(b, F.lit(plane * words + word))))
        differing = differing + F.bit_count(mask)
    chance = 2.0 ** -BITS
    return (1 - differing / float(LANES) - chance) / (1 - chance)


def _may_link(a: str, b: str, percent: int) -> Column:
    """False only for pairs below the threshold: by counts for certain, by signatures all but surely.

    What a set shares with another is at most its shingles that occur elsewhere at all. The
    estimate has a standard error below 0.032, and five of them are allowed for.
    """
    shared = F.least(f"{a}.common", f"{b}.common")
    bound = shared * 100 >= (F.col(f"{a}.size") + F.col(f"{b}.size") - shared) * percent
    return bound & (_estimate(F.col(f"{a}.signature"), F.col(f"{b}.signature")) >= percent / 100 - 0.15)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .filter(both * 100 >= (F.size("set_a") + F.size("set_b") - both) * percent)
            .drop("set_a", "set_b"))


def _across_components(apart: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket's members in different components that may still be linked.

    Two similar sets have a shingle in common among the rarest of each, as many as they can
    miss. If that shingle is in few sets, the pair is found by it. If not, the two share
    only frequent shingles, and their numbers of those rule out almost every pair.
    """
    facts = settle(apart.groupBy("id").agg(*[F.first(c).alias(c) for c in ("size", "common", "component")]),
                   "near_apart_facts")
    rare = settle(sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"))
                  .filter(F.col("n").between(2, _RARE)), "near_rare")
    seldom = settle(sets.join(facts, "id").select("id", "size", "common", "component", F.explode("shingles").alias(
        "shingle")).join(rare, "shingle"), "near_seldom")
    # Shingles that no other set has come first and use up their part of the rarest.
    rarest = F.col("common") - F.ceil(F.col("size") * percent / 100) + 1
    order = F.row_number().over(Window.partitionBy("id").orderBy("n", "shingle"))
    leading = settle(seldom.withColumn("order", order).filter(F.col("order") <= rarest), "near_leading")

    apart_ids = [F.col("l.id").alias("a"), F.col("r.id").alias("b"), F.col("l.component").alias("from"),
                 F.col("r.component").alias("to")]
    differ = F.col("l.component") < F.col("r.component")
    alike = F.least("l.size", "r.size") * 100 >= F.greatest("l.size", "r.size") * percent
    by_rare = leading.alias("l").join(leading.alias("r"), "shingle").filter(differ & alike).select(apart_ids)
    frequent = settle(apart.join(seldom.groupBy("id").agg(F.count("*").alias("seldom")), "id", "left").withColumn(
        "common", F.col("common") - F.coalesce("seldom", F.lit(0))), "near_frequent")
    by_frequent = frequent.alias("l").join(frequent.alias("r"), "bucket").filter(
        differ & _may_link("l", "r", percent)).select(apart_ids)
    return by_rare.union(by_frequent).distinct()


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", percent: int = 85,
                    shingle_words: int = 5) -> DataFrame:
    """Groups documents linked by similar texts: key, n_shingles, component_id, kept.

    Two documents are linked when their shingle sets have ``percent`` of their union in
    common. ``component_id`` is the smallest key reachable over links, and ``kept`` marks
    the document that has it. A text with fewer words than a shingle is one shingle; a
    missing text or one without words has none and is linked with nothing. Rows that
    repeat a key are linked and share its fate; rows without a key stay alone, with no
    component, and are kept. Other columns are ignored; an empty table gives an empty
    result.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = settle(texts.mapInArrow(_sign_batches(shingle_words, band_rows(percent)), "id long, n_shingles long, "
                                     "set_key binary, buckets array<long>, signature array<long>"), "near_signed")
    # Equal sets need no comparison: one of them stands for all.
    distinct = settle(signed.filter("set_key is not null and id is not null").groupBy("set_key").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("buckets").alias("buckets"),
        F.first("signature").alias("signature")), "near_distinct")
    bucketed = distinct.select(F.explode("buckets").alias("bucket"), "id")
    shared = settle(bucketed.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket"),
                    "near_buckets")
    members = settle(bucketed.join(shared, "bucket"), "near_members")
    candidates = settle(members.select("id").distinct(), "near_candidates")

    sets = settle(texts.join(candidates, "id").mapInArrow(_shingle_batches(shingle_words),
                                                          "id long, shingles array<long>"), "near_sets")
    own = (sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.count("*").alias("n"), F.min("id").alias("id")).filter("n = 1")
           .groupBy("id").agg(F.count("*").alias("own")))
    facts = distinct.join(candidates, "id").join(own, "id", "left").select(
        "id", "size", "signature", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common"))
    members = settle(members.join(settle(facts, "near_facts"), "id"), "near_members")

    hub = F.min_by(F.struct("id", "size", "signature", "common"),
                   F.struct((F.col("size") - F.col("common")) / F.col("size"), "id"))
    hubs = settle(members.groupBy("bucket").agg(hub.alias("hub")).select("bucket", "hub.*"), "near_hubs")
    spokes = (members.alias("m").join(hubs.alias("h"), "bucket")
              .filter((F.col("m.id") != F.col("h.id")) & _may_link("m", "h", percent))
              .select(F.col("m.id").alias("a"), F.col("h.id").alias("b")).distinct())
    first = connected_components(_confirmed(settle(spokes, "near_spokes"), sets, percent))

    # What is still apart: members of one bucket in different components.
    apart = settle(members.filter(F.col("common") * 100 >= F.col("size") * percent)
                   .join(first, "id", "left").withColumn("component", F.coalesce("component", "id")), "near_apart")
    split = settle(apart.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                   .filter("low < high").select("bucket"), "near_split")
    apart = settle(apart.join(split, "bucket"), "near_apart")
    across = _across_components(apart, sets, percent)
    joined = connected_components(_confirmed(settle(across, "near_across"), sets, percent), "from", "to")

    merged = first.join(joined.select(F.col("id").alias("component"), F.col("component").alias("wider")),
                        "component", "left").select("id", F.coalesce("wider", "component").alias("component"))
    lone = joined.join(first, "id", "left_anti")
    groups = settle(merged.unionByName(lone), "near_groups")
    standing = settle(distinct.select("set_key", F.col("id").alias("first_id")).join(
        groups.select(F.col("id").alias("first_id"), "component"), "first_id", "left")
        .select("set_key", F.coalesce("component", "first_id").alias("component")), "near_standing")
    found = signed.select("id", "n_shingles", "set_key").join(standing, "set_key", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
