"""N-gram Jaccard join: groups of documents that share most of their five-word shingles.

Two documents are linked when their sets of distinct five-word shingles overlap by 80 % of their
union.  No link is lost and no group of copies is ever expanded into pairs:

1. Documents with equal sets are one class, known by a fingerprint of the set.
2. Two linked sets share one of the first shingles of each in any common order (a fifth of the set
   suffices).  The order puts the corpus's commonest shingles last, so a passage that many documents
   quote brings none of them together.
   They share the more of them the more are taken: with another twentieth of each set, at least a
   twentieth of the smaller one.  A document with fewer repeated shingles there links with nothing,
   so what unrelated texts share by chance is not moved.  Shingles found in the same classes count together.
3. Every class is compared with one class per shared shingle.  That joins groups of near copies.
4. Shingles that still hold classes of different components bring these together.  Where they are few,
   pairs are counted and must share as many shingles as linked ones do; crowded shingles are compared
   in tiles of shingle and size band.

A pair is compared by hashed bitmaps first: differing bits bound the differing shingles from below,
so most pairs fall without their sets; the rest are counted exactly on sorted arrays.

Odd input: texts without words have an empty set and link with nothing; with fewer than five words
the whole sequence is the one shingle.  Each row is judged by its text, so repeated rows and NULL ids
stay rows of their own; a group whose ids are all NULL has a NULL component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm import overlap
from creditlake.llm.components import components
from creditlake.llm.hashing import U, WordHasher, blocks, distinct_sequences, mix
from creditlake.llm.overlap import SHINGLE, row_key
from creditlake.llm.texts import documents, sent_if_small, stored

#: Shingles put last in the order, commonest last; the list only affects speed.
COMMON = 1 << 15
#: Texts counted together, and the least count among them, when common shingles are looked for.
COUNTED, LEAST_COUNT = 4000, 5
#: Words of the fixed bitmaps that are compared within a tile.
SKETCH_WORDS = 12
#: Members with more open shingles than this may meet another member several times.
MOST_HELD = 256
#: Members of a shingle whose pairs are all counted.
FEW = 32
PERCENT = 80

Batches = Iterator[pa.RecordBatch]


def _common_in(batches: Batches) -> Batches:
    hasher, held, texts = WordHasher(), [], 0

    def counted() -> pa.RecordBatch:
        shingle, n = np.unique(np.concatenate(held) if held else np.empty(0, U), return_counts=True)
        often = n >= LEAST_COUNT
        return pa.record_batch({"shingle": shingle[often].view(np.int64), "n": n[often]})

    for block in blocks(batches, "text"):
        held.extend(distinct_sequences(*hasher.words(block.column("text")), SHINGLE))
        texts += block.num_rows
        if texts >= COUNTED:
            yield counted()
            held, texts = [], 0
    yield counted()


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The corpus's commonest shingles, rarest first."""
    counts = docs.select("text").mapInArrow(_common_in, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toPandas()["shingle"]
    return found.to_numpy(dtype=np.int64).view(U)[::-1].copy()


def bitmap(shingles: np.ndarray) -> bytes:
    """One bit per shingle, by its low bits; four to eight bits a shingle, so few fall together."""
    width = 1 << max(6, int(4 * len(shingles) - 1).bit_length())
    bits = np.zeros(width, dtype=bool)
    bits[(shingles & U(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bitmap of fixed size, as whole words, by bits that ``bitmap`` does not use first."""
    bits = np.zeros(64 * SKETCH_WORDS, dtype=bool)
    bits[(shingles >> U(32)) % U(64 * SKETCH_WORDS)] = True
    return np.packbits(bits, bitorder="little").view(np.int64)


def differing_bits(a: bytes, b: bytes) -> int:
    """At most the number of shingles that only one of the two sets has; the wider bitmap is folded to the other's width."""
    x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
    if len(x) < len(y):
        x, y = y, x
    if len(x) > len(y):
        x = np.bitwise_or.reduce(x.reshape(-1, len(y)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def fingerprint(shingles: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mix(shingles + U(len(shingles)))).view(np.int64))


def least_size(n):
    """Size of the smallest set that a set of ``n`` shingles can link with, and the least that they share."""
    return (4 * n + 4) // 5


def first_shared(n):
    """The least number of shared shingles among the first ones of two linked sets, the smaller one of ``n`` shingles."""
    return 1 + n // 20


def _signatures_with(common) -> Callable[[Batches], Batches]:
    """common: a broadcast array, rarest first."""

    def signatures(batches: Batches) -> Batches:
        hasher, seen = WordHasher(), set()
        by_value = np.argsort(common.value)
        values = common.value[by_value]

        def first_tokens(s: np.ndarray) -> np.ndarray:
            n = len(s) - least_size(len(s)) + first_shared(len(s))
            if not len(values):
                return s[:n]
            k = np.minimum(np.searchsorted(values, s), len(values) - 1)
            often = values[k] == s
            rare = s[~often]
            return rare[:n] if len(rare) >= n else np.concatenate((rare, common.value[np.sort(by_value[k[often]])[: n - len(rare)]]))

        for block in blocks(batches, "text"):
            sizes, prints, tokens, bits, sketches = [], [], [], [], []
            for s in distinct_sequences(*hasher.words(block.column("text")), SHINGLE):
                known = fingerprint(s) if len(s) else None
                new = known is not None and known not in seen
                seen.add(known)
                sizes.append(len(s))
                prints.append(known)
                tokens.append(first_tokens(s).view(np.int64) if new else None)
                bits.append(bitmap(s) if new else None)
                sketches.append(sketch(s) if new else None)
            yield pa.record_batch(
                {
                    "doc_id": block.column("doc_id"), "row_key": block.column("row_key"), "n_shingles": pa.array(sizes, pa.int64()),
                    "class": pa.array(prints, pa.int64()), "tokens": pa.array(tokens, pa.list_(pa.int64())), "bits": pa.array(bits, pa.binary()),
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                }
            )

    return signatures


def _places_with(repeated, chosen) -> Callable[[Batches], Batches]:
    """repeated, chosen: broadcast bit arrays of shingles and of the rows that stand for their classes."""

    def places(batches: Batches) -> Batches:
        for batch in overlap.rows_with(chosen, "row_key")(batches):
            lists = batch.column("tokens")
            sizes = np.asarray(pa.compute.list_value_length(lists))
            row, tokens = np.repeat(np.arange(len(lists)), sizes), lists.flatten().to_numpy()
            place = np.arange(len(tokens)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            keep = overlap.has_key(repeated.value, tokens)
            enough = np.bincount(row[keep], minlength=len(lists)) >= first_shared(least_size(batch.column("n_shingles").to_numpy()))
            keep &= enough[row]
            one = batch.select(["class", "n_shingles"]).take(pa.array(row[keep]))
            yield pa.record_batch({"class": one.column(0), "n_shingles": one.column(1), "place": place[keep].astype(np.int32), "token": tokens[keep]})

    return places


def _near_enough(batches: Batches) -> Batches:
    for b in batches:
        bound = b.column("n").to_numpy()
        keep = [9 * differing_bits(x.as_buffer(), y.as_buffer()) <= n for x, y, n in zip(b.column("bits_a"), b.column("bits_b"), bound)]
        yield b.select(["a", "key_a", "b", "key_b"]).filter(pa.array(keep, pa.bool_()))


def _side(classes: DataFrame, name: str, *columns: str) -> DataFrame:
    return classes.select(F.col("class").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])


def linked_pairs(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the distinct ``pairs`` (``a``, ``b``) whose sets overlap enough; a stored table."""
    pairs = stored(pairs, "pairs")
    named = pairs.sparkSession.sparkContext.broadcast(overlap.key_bits(pairs.select(F.explode(F.array("a", "b")).alias("class")), "class"))
    classes = classes.select("class", "n_shingles", "bits", "row_key")
    classes = classes.mapInArrow(overlap.rows_with(named, "class"), classes.schema)
    both = pairs.join(_side(classes, "a", "n_shingles", "bits", "row_key"), "a").join(_side(classes, "b", "n_shingles", "bits", "row_key"), "b")
    ends = both.select("a", F.col("row_key_a").alias("key_a"), "b", F.col("row_key_b").alias("key_b"), "bits_a", "bits_b", (F.col("n_shingles_a") + F.col("n_shingles_b")).alias("n"))
    return overlap.linked_pairs(ends.mapInArrow(_near_enough, "a long, key_a long, b long, key_b long"), texts, PERCENT)


def _meeting_often(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of different components that meet in shingles with few members, as often as linked ones do."""
    crowded = stored(members.filter("crowded").groupBy("class").agg(F.sum("weight").alias("elsewhere")), "crowded-classes")
    few = members.filter("not crowded").join(sent_if_small(crowded), "class", "left").withColumn("elsewhere", F.coalesce("elsewhere", F.lit(0)))
    one, two = (few.select("token", "weight", *[F.col(c).alias(f"{c}_{x}") for c in ("class", "root", "n_shingles", "elsewhere")]) for x in "ab")
    smaller, larger = F.least("n_shingles_a", "n_shingles_b"), F.greatest("n_shingles_a", "n_shingles_b")
    pairs = one.join(two.drop("weight"), "token").filter((F.col("class_a") < F.col("class_b")) & (F.col("root_a") != F.col("root_b")) & (100 * smaller >= PERCENT * larger))
    # Crowded shingles that both have may be the same ones.
    pairs = pairs.groupBy(F.col("class_a").alias("a"), F.col("class_b").alias("b"), smaller.alias("n"), F.least("elsewhere_a", "elsewhere_b").alias("elsewhere")).agg(F.sum("weight").alias("met"))
    return pairs.filter(F.col("met") + F.col("elsewhere") >= 1 + F.floor(F.col("n") / 20)).select("a", "b")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``row_key``, ``n_shingles``, ``root`` (its group; NULL without words) and ``component_id``."""
    spark = docs.sparkSession
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"], row_key(docs["doc_id"], docs["text"]).alias("row_key"))
    common = spark.sparkContext.broadcast(common_shingles(texts))
    signatures = stored(
        texts.mapInArrow(
            _signatures_with(common), "doc_id long, row_key long, n_shingles long, class long, tokens array<long>, bits binary, sketch array<long>"
        ),
        "signatures",
    )
    classes = stored(
        signatures.filter("class is not null").groupBy("class").agg(
            F.min("doc_id").alias("least_id"), F.min(F.when(F.col("tokens").isNotNull(), F.col("row_key"))).alias("row_key"), F.max("n_shingles").alias("n_shingles"),
            F.first("bits", ignorenulls=True).alias("bits"), F.first("sketch", ignorenulls=True).alias("sketch"),
        ),
        "classes",
    )
    # Most shingles occur in one class only.  Their number alone is moved; where they stand, only for the others.
    chosen = spark.sparkContext.broadcast(overlap.key_bits(classes, "row_key"))
    tokens = signatures.filter("tokens is not null").select("row_key", "class", "n_shingles", "tokens")
    once = tokens.select("row_key", "tokens").mapInArrow(overlap.rows_with(chosen, "row_key"), "row_key long, tokens array<long>")
    twice = stored(once.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n")).filter("n > 1").select("token"), "repeated-shingles")
    repeated = spark.sparkContext.broadcast(overlap.key_bits(twice, "token"))
    rows = stored(tokens.mapInArrow(_places_with(repeated, chosen), "class long, n_shingles long, place int, token long"), "repeated-places")
    # The member that has the shingle earliest has the fewest shingles of its own: the original rather than an edited copy.
    earliest = F.min(F.struct("place", "class", F.col("n_shingles").alias("size")))
    shared = rows.groupBy("token").agg(
        earliest.alias("pivot"), F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"), F.sum("place").alias("places"),
        F.sum(F.col("class").bitwiseAND((1 << 40) - 1)).alias("members"),
    ).filter("low < high")
    # Of shingles with the same members, the earliest one stands for all.
    alike = shared.groupBy("n", "low", "high", "members").agg(F.min_by(F.struct("token", "pivot"), F.struct("places", "token")).alias("first"), F.count("*").alias("weight"))
    alike = alike.select("first.token", F.col("first.pivot.class").alias("pivot"), F.col("first.pivot.size").alias("size"), "weight")
    members = stored(rows.join(alike, "token").distinct(), "shared-shingles")
    like_sized = (100 * F.least("n_shingles", "size") >= PERCENT * F.greatest("n_shingles", "size")) & (F.col("class") != F.col("pivot"))
    stars = members.filter(like_sized).select(F.least("pivot", "class").alias("a"), F.greatest("pivot", "class").alias("b")).distinct()
    stars = stored(stars, "stars")
    links = linked_pairs(stars, classes, texts)

    tiled = members.join(sent_if_small(components(links).withColumnRenamed("node", "class")), "class", "left").withColumn("root", F.coalesce("root", "class"))
    tiled = stored(tiled.select("token", "weight", "class", "root", "n_shingles", "place"), "placed-shingles")
    mixed = tiled.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")).filter("low < high")
    mixed = stored(mixed.select("token", (F.col("n") > FEW).alias("crowded")), "mixed-shingles")
    tiled = stored(tiled.join(sent_if_small(mixed), "token"), "open-shingles")
    counted = _meeting_often(tiled)
    # The first shingle that two linked sets share lies in the first fifth of both.
    tiled = tiled.filter("crowded and 5 * place <= n_shingles")
    held = tiled.groupBy("class").agg(F.collect_list(F.struct("place", "token")).alias("held"))
    tiled = tiled.join(held, "class").join(classes.select("class", "sketch"), "class")
    # The order is the same in all sets, so of two members' shared shingles one is the first in both: there they meet.
    before = F.transform(F.filter("held", lambda t: t["place"] < F.col("place")), lambda t: t["token"])
    earlier = F.when(F.size("held") <= MOST_HELD, before).otherwise(F.array().cast("array<long>"))
    # Linked sets differ in size by a quarter at most: the larger lies in the same band or in the next one.
    band = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(1.25))).cast("int")
    tiled = tiled.select("token", band.alias("band"), "class", "root", "n_shingles", "place", earlier.alias("earlier"), *[F.col("sketch")[k].alias(f"s{k}") for k in range(SKETCH_WORDS)])
    smaller = tiled.withColumn("band", F.explode(F.array("band", F.col("band") + 1))).select(
        "token", "band", *[F.col(c).alias(f"{c}_a") for c in tiled.columns[2:]]
    )
    ordered = F.struct("n_shingles_a", "class_a") < F.struct("n_shingles", "class")
    # What lies before the first shared shingle belongs to one set only, and so does what sets differing bits.
    most = F.col("n_shingles") + F.col("n_shingles_a")
    differing = reduce(lambda a, b: a + b, [F.bit_count(F.col(f"s{k}").bitwiseXOR(F.col(f"s{k}_a"))) for k in range(SKETCH_WORDS)])
    possible = (9 * (F.col("place") + F.col("place_a")) <= most) & (9 * differing <= most)
    new = ~F.arrays_overlap("earlier", "earlier_a")
    pairs = smaller.join(tiled, ["token", "band"]).filter(ordered & (F.col("root_a") != F.col("root")) & possible & new)
    pairs = pairs.select(F.least("class_a", "class").alias("a"), F.greatest("class_a", "class").alias("b")).union(counted).distinct()
    links = links.union(linked_pairs(pairs.join(stars, ["a", "b"], "left_anti"), classes, texts))

    roots = components(links).withColumnRenamed("node", "class")
    named = classes.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    least = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    labels = named.join(least, "root").select("class", "root", "component_id")
    result = signatures.select("doc_id", "row_key", "n_shingles", "class").join(labels, "class", "left")
    alone = F.when(F.col("class").isNull(), F.col("doc_id"))
    return result.select("doc_id", "row_key", "n_shingles", "root", F.coalesce("component_id", alone).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group, that of the smallest id; texts without words all stay, repeated rows once."""
    groups = stored(duplicate_groups(docs).select("doc_id", "row_key", "root"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")).alias("kept")
    others = groups.join(groups.filter("root is not null").groupBy("root").agg(first), "root").filter("row_key <> kept.row_key or not doc_id <=> kept.doc_id")
    others = others.select("doc_id", "row_key").distinct()
    repeated = groups.groupBy("doc_id", "row_key").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id", "row_key")
    keyed = docs.select(F.struct("*").alias("row"), docs["doc_id"].alias("id"), row_key(docs["doc_id"], docs["text"]).alias("key"))

    def among(rows: DataFrame) -> list[Column]:
        return [keyed["key"] == rows["row_key"], keyed["id"].eqNullSafe(rows["doc_id"])]

    # Few rows go or are repeated, so only small lists are looked up and whole texts need not be sorted.
    leaving = stored(others.union(repeated).distinct(), "leaving-rows")
    again = stored(repeated.join(others, ["row_key"], "left_anti"), "repeated-rows")
    leaving, again = sent_if_small(leaving), sent_if_small(again)
    once = keyed.join(again, among(again), "left_semi").dropDuplicates(["id", "key"])
    return keyed.join(leaving, among(leaving), "left_anti").union(once).select("row.*")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and the smallest id it is linked with, directly or not."""
    return duplicate_groups(documents(spark, tables_dir)).select("doc_id", "n_shingles", "component_id")
