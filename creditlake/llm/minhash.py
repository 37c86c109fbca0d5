"""Near duplicates by MinHash: documents that share at least 85 % of their five-word shingles, one kept of each group.

1. One hash a shingle fills all bins of a signature at once (one-permutation hashing): a bin keeps the
   least hash that falls into it.  An empty bin takes the value of a full one, tried in an order that
   depends on the bin alone, so equal sets stay equal and similar ones as similar as they are.
2. Documents with equal sets are one class.  The bins are cut into bands; classes that agree in a whole
   band meet in a bucket.  Linked sets miss each other in every band about once in 10**10 times.
3. Every member of a bucket is paired with one centre, the member that shares most buckets with others,
   which in a group of edited copies is the original.  So pairs grow with the members, not their square.
4. Where a bucket still holds several groups, members outside its largest group are compared with those
   of other groups, once however many buckets they share; a group's own members never are.

Before its texts are read, a pair must agree in size, in a bitmap of its shingles, whose differing bits
bound the differing shingles from below, and in two bits a bin, with room for chance; full sets decide.

Odd input: texts without words have an empty set and link with nothing; with fewer than five words the
whole sequence is the one shingle.  Rows are judged by their text, so repeated rows and NULL ids stay rows
of their own; a group whose ids are all NULL has a NULL component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.components import components
from creditlake.llm.hashing import U, WordHasher, blocks, distinct_sequences, mix
from creditlake.llm.overlap import SHINGLE, linked_pairs, row_key
from creditlake.llm.texts import documents, stored

PERCENT = 85
BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
#: Bins that may differ in two bits: linked sets expect 15 of 128 and exceed this about once in 10**7 times.
MOST_DIFFERING = 36
#: Bits of the bitmap of shingles: enough for sets of some hundred; those of larger sets overlap more and bound less.
MAP_BITS = 1024
MAP = [f"map_{k}" for k in range(MAP_BITS // 64)]
SKETCH = ["low_0", "low_1", "high_0", "high_1", *MAP]

Batches = Iterator[pa.RecordBatch]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The filled bins of sorted, non-empty sets of hashes, a row each."""
    edges = np.arange(BINS, dtype=U) << U(64 - BINS.bit_length() + 1)
    starts = np.array([np.searchsorted(s, edges) for s in sets]).reshape(-1, BINS)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    full = starts < np.column_stack((starts[:, 1:], sizes))
    offsets = np.cumsum(sizes) - sizes
    out = np.zeros(full.shape, dtype=U)
    out[full] = np.concatenate(sets)[(starts + offsets[:, None])[full]]
    order = np.random.default_rng(0).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
    row, bin_ = np.nonzero(~full)
    for step in range(BINS):
        source = order[bin_, step]
        found = full[row, source]
        out[row[found], bin_[found]] = out[row[found], source[found]]
        row, bin_ = row[~found], bin_[~found]
        if not len(row):
            break
    return out


def band_hashes(bins: np.ndarray) -> np.ndarray:
    total = np.tile(np.arange(1, BANDS + 1, dtype=U), (len(bins), 1))
    for k in range(ROWS):
        total = mix(total + bins[:, k::ROWS])
    return total


def two_bits(bins: np.ndarray) -> np.ndarray:
    """The lowest two bits of every bin, as whole words: first all lowest ones, then the others."""
    b = mix(bins)
    bits = np.stack(((b & U(1)).astype(bool), (b >> U(1) & U(1)).astype(bool)), axis=1)
    return np.packbits(bits, axis=2, bitorder="little").reshape(len(bins), -1).view(np.int64)


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One bit per shingle, as whole words, a row for each set."""
    bits = np.zeros((len(sets), MAP_BITS), dtype=bool)
    bits[np.repeat(np.arange(len(sets)), [len(s) for s in sets]), (np.concatenate(sets) >> U(20)) & U(MAP_BITS - 1)] = True
    return np.packbits(bits, axis=1, bitorder="little").view(np.int64)


def _signed(batches: Batches) -> Batches:
    hasher, seen = WordHasher(), set()
    for block in blocks(batches, "text"):
        sets = list(distinct_sequences(*hasher.words(block.column("text")), SHINGLE))
        prints = [int(np.bitwise_xor.reduce(mix(s + U(len(s)))).view(np.int64)) if len(s) else None for s in sets]
        # Only the first of equal sets in a task carries a signature.
        new = [i for i, p in enumerate(prints) if p is not None and not (p in seen or seen.add(p))]
        bands, bits = np.empty((0, BANDS), U), np.empty((0, len(SKETCH)), np.int64)
        if new:
            first = [sets[i] for i in new]
            bins = signatures(first)
            bands, bits = band_hashes(bins), np.hstack((two_bits(bins), bitmaps(first)))
        at = np.full(len(sets), -1)
        at[new] = np.arange(len(new))
        at = pa.array(at, mask=at < 0)
        lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64))
        columns = {"doc_id": block.column("doc_id"), "row_key": block.column("row_key"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "class": pa.array(prints, pa.int64())}
        columns |= {"bands": lists.take(at)} | {name: pa.array(bits[:, k]).take(at) for k, name in enumerate(SKETCH)}
        yield pa.record_batch(columns)


def _may_link(x: str, y: str) -> Column:
    """Whether classes named by the suffixes ``x`` and ``y`` agree enough in size and signature."""
    a, b = F.col(f"n_shingles{x}"), F.col(f"n_shingles{y}")

    def apart(column: str) -> Column:
        return F.col(f"{column}{x}").bitwiseXOR(F.col(f"{column}{y}"))

    bins = sum((F.bit_count(apart(f"low_{k}").bitwiseOR(apart(f"high_{k}"))) for k in (0, 1)), F.lit(0))
    shingles = sum((F.bit_count(apart(c)) for c in MAP), F.lit(0))
    # Sets that share a part p of their union differ in (1 - p) / (1 + p) of their summed sizes.
    return (100 * F.least(a, b) >= PERCENT * F.greatest(a, b)) & (bins <= MOST_DIFFERING) & ((100 + PERCENT) * shingles <= (100 - PERCENT) * (a + b))


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    """``a, key_a, b, key_b`` with each pair once; from ``class`` and ``other`` with their keys."""
    one, two = F.struct(F.col("class").alias("c"), F.col("row_key").alias("k")), F.struct(F.col("other").alias("c"), F.col("row_key_other").alias("k"))
    ends = pairs.select(F.least(one, two).alias("x"), F.greatest(one, two).alias("y"))
    return ends.select(F.col("x.c").alias("a"), F.col("x.k").alias("key_a"), F.col("y.c").alias("b"), F.col("y.k").alias("key_b")).distinct()


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per row of ``docs``."""
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"], row_key(docs["doc_id"], docs["text"]).alias("row_key"))
    kinds = "doc_id long, row_key long, n_shingles long, class long, bands array<long>, " + ", ".join(f"{c} long" for c in SKETCH)
    signed = stored(texts.mapInArrow(_signed, kinds), "minhash-signatures")
    known = signed.filter("class is not null").groupBy("class")
    classes = known.agg(F.min("doc_id").alias("least_id"), F.min("row_key").alias("row_key"), *[F.max(c).alias(c) for c in ("n_shingles", *SKETCH)])
    classes = stored(classes, "minhash-classes")
    others = classes.drop("least_id").select(F.col("class").alias("other"), *[F.col(c).alias(f"{c}_other") for c in ("row_key", "n_shingles", *SKETCH)])

    placed = signed.filter("bands is not null").select("class", F.explode("bands").alias("bucket"))
    buckets = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    members = stored(placed.join(buckets.filter("low < high").select("bucket", "n"), "bucket").distinct(), "minhash-buckets")
    company = members.groupBy("class").agg(F.sum("n").alias("company"))
    centres = members.join(company, "class").groupBy("bucket").agg(F.max(F.struct("company", "class"))["class"].alias("other"))
    stars = members.join(centres, "bucket").filter("class <> other").select("class", "other").distinct()
    stars = stars.join(classes.drop("least_id"), "class").join(others, "other").filter(_may_link("", "_other"))
    stars = stored(_ordered_pairs(stars), "minhash-stars")
    links = linked_pairs(stars, texts, PERCENT)

    shared = members.groupBy("class").agg(F.collect_list("bucket").alias("buckets"))
    grouped = members.select("bucket", "class").join(components(links).toDF("class", "root"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    groups = grouped.groupBy("bucket", "root").agg(F.count("*").alias("n")).groupBy("bucket")
    mixed = groups.agg(F.count("*").alias("groups"), F.max(F.struct("n", "root"))["root"].alias("largest")).filter("groups > 1")
    # Linked sets differ in size by 15 % at most: the larger one lies in the same band of sizes or in the next.
    size = F.floor(F.log("n_shingles") / -math.log(PERCENT / 100)).cast("int")
    open_ = stored(grouped.join(mixed.select("bucket", "largest"), "bucket").join(classes.drop("least_id"), "class").join(shared, "class").withColumn("size", size), "minhash-open")
    outside = open_.filter("root <> largest").withColumn("size", F.explode(F.array(F.col("size") - 1, F.col("size"), F.col("size") + 1)))
    every = open_.select("bucket", "size", *[F.col(c).alias(f"{c}_other") for c in ("class", "root", "buckets", "row_key", "n_shingles", *SKETCH)]).withColumnRenamed("class_other", "other")
    once = (F.col("root_other") == F.col("largest")) | (F.col("class") < F.col("other"))
    first = F.array_min(F.array_intersect("buckets", "buckets_other")) == F.col("bucket")
    rest = outside.join(every, ["bucket", "size"]).filter((F.col("root") != F.col("root_other")) & once & _may_link("", "_other") & first)
    rest = _ordered_pairs(rest).join(stars.select("a", "b"), ["a", "b"], "left_anti")
    links = links.union(linked_pairs(rest, texts, PERCENT))

    named = classes.join(components(links).toDF("class", "root"), "class", "left").select("class", "least_id", F.coalesce("root", "class").alias("root"))
    labels = named.join(named.groupBy("root").agg(F.min("least_id").alias("component_id")), "root").select("class", "component_id")
    alone = F.when(F.col("class").isNull(), F.col("doc_id"))
    found = signed.select("doc_id", "n_shingles", "class").join(labels, "class", "left")
    found = found.select("doc_id", "n_shingles", F.coalesce("component_id", alone).alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one to keep."""
    return duplicate_groups(documents(spark, tables_dir))
