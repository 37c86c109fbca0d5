"""Benchmark decontamination: finds documents that quote benchmark items.

A document is cut into windows as long as an item, placed where it shares five words in a row with
some item.  Each window has a SimHash of its shingles, in which a shingle votes with its weight: one over
the number of different item texts that hold it, so an introduction that many items share tells little.
Fingerprints within ``RADIUS`` bits of an item's agree in at least one of ``RADIUS + 1`` blocks, so looking
up every block finds all of them.  Candidates are then judged exactly: the weight of the distinct shingles
that window and item share must reach 80 % of the weight of all their shingles; one that the item lacks
counts no more than the item's average.  Of windows that just reach this, about one in three hundred has
a fingerprint outside the radius; closer ones are found practically always.

Items are a list and are read as one; documents are never joined with each other, and only windows
near shared words leave their rows.

Odd input: NULL and empty texts quote nothing; documents are judged by their text, so repeated rows
and NULL ids are judged alike; an item under five words is quoted only by a text of just these words;
repeated items are each reported.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.bitsets import bloom
from creditlake.llm.texts import documents, sent_if_small, stored, words

SHINGLE = 5
LEAST_PERCENT = 80
BITS, RADIUS = 63, 17


def _shingles(w: Column) -> Column:
    hashes = F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))
    whole = F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
    return F.when(F.size(w) >= SHINGLE, hashes).otherwise(whole)


def with_shingles(texts: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and the hashes of all five-word runs, in order, of the lower-cased ``text``; of all its words if they are fewer."""
    split = texts.select(*keep, words(F.lower("text")).alias("w"))
    return split.select(*keep, _shingles(F.col("w")).alias("s"))


def with_simhash(sets: DataFrame, shingles: str, weights: DataFrame, other_weight: str) -> DataFrame:
    """``sets`` with ``print``: for each bit, whether shingles of more than half the weight have it set.

    weights: ``h, weight``; shingles that it lacks weigh ``other_weight``, a column of ``sets``.
    """
    each = sets.select("*", F.explode(shingles).alias("h")).join(weights, "h", "left")
    weight = F.coalesce("weight", other_weight)
    bits = range(BITS)
    votes = each.groupBy(*sets.columns).agg(*[F.sum(F.when(F.getbit("h", F.lit(k)) == 1, weight).otherwise(-weight)).alias(f"vote_{k}") for k in bits])
    set_bits = [F.when(F.col(f"vote_{k}") > 0, F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k in bits]
    return votes.select(*sets.columns, reduce(lambda a, b: a.bitwiseOR(b), set_bits).alias("print"))


def _blocks(fingerprint: Column) -> Column:
    cuts = [k * BITS // (RADIUS + 1) for k in range(RADIUS + 2)]
    parts = [F.shiftright(fingerprint, a).bitwiseAND((1 << b - a) - 1) for a, b in zip(cuts, cuts[1:])]
    return F.array(*[F.struct(F.lit(k).alias("k"), p.alias("value")) for k, p in enumerate(parts)])


def quoted_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(text_key, item_id, similarity)``: texts of ``docs``, by ``xxhash64(text)``, and the items they quote."""
    listed = stored(with_shingles(items, "item_id", "text").filter(F.size("s") > 0).select("item_id", "s", F.size("s").alias("n")), "items")
    placed = listed.select("item_id", "s", "n", F.posexplode("s").alias("place", "h"))
    known = stored(placed.groupBy("h").agg((1 / F.countDistinct(F.xxhash64("s"))).alias("weight")), "shingle-weights")
    found = bloom(known, "h", bits_per_key=128)

    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    s, hit = F.col("s"), F.col("hit")
    hits = with_shingles(texts, "text_key").select("*", F.filter(F.transform(s, lambda h, i: F.when(found.has(h), i)), lambda i: i.isNotNull()).alias("hit"))
    # A filter on the hits would move below the word split and repeat it for every word; one on exploded rows stays here.
    near = hits.select("text_key", "s", F.explode_outer(hit).alias("i")).filter("i is not null").select(
        "text_key", "s", "i", F.get(s, F.col("i")).alias("h"), F.get(s, F.col("i") - 1).alias("previous")
    )
    usual = placed.select(F.xxhash64("s").alias("passage"), "h").distinct().join(known, "h").groupBy("passage").agg(F.round(F.avg("weight"), 6).alias("usual"))
    usual = stored(usual, "usual-weights")
    places = placed.select("h", "place", "n", F.get(s, F.col("place") - 1).alias("before"), F.xxhash64("s").alias("passage"))
    places = stored(places.join(usual, "passage").drop("passage").distinct(), "item-places")
    # Where text and item also agree one shingle earlier, that one places the same window.
    first = F.coalesce(F.col("previous") != F.col("before"), F.lit(True))
    window = F.slice("s", F.greatest(F.col("i") - F.col("place"), F.lit(0)) + 1, F.col("n"))
    # A list of usual size is sent to the texts, so that no text is shuffled for each of its hits.
    placing = near.join(sent_if_small(places), (near["h"] == places["h"]) & first)
    windows = placing.select("text_key", "n", "usual", F.array_distinct(window).alias("window")).distinct()
    windows = stored(with_simhash(stored(windows, "windows"), "window", known, "usual").drop("usual"), "window-prints")

    prints = listed.join(usual, F.xxhash64("s") == F.col("passage")).select("item_id", "n", F.array_distinct("s").alias("item"), "usual")
    prints = prints.select("item_id", "n", "item", "usual")
    prints = stored(with_simhash(prints, "item", known, "usual").withColumnRenamed("print", "item_print"), "item-prints")
    by_block = windows.select("text_key", "n", "window", "print", F.explode(_blocks(F.col("print"))).alias("block"))
    close = by_block.join(prints.withColumn("block", F.explode(_blocks(F.col("item_print")))), ["n", "block"])
    close = close.filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("text_key", "item_id", "window", "item", "usual").distinct()

    in_item = F.array_contains("item", F.col("h"))
    weight = F.when(in_item, F.col("weight")).otherwise(F.least(F.coalesce("weight", F.lit(1.0)), "usual"))
    shared = in_item & F.array_contains("window", F.col("h"))
    each = close.select("*", F.explode(F.array_union("window", "item")).alias("h")).join(known, "h", "left")
    judged = each.groupBy("text_key", "item_id", F.xxhash64("window").alias("w")).agg(
        (F.sum(F.when(shared, weight).otherwise(0.0)) / F.sum(weight)).alias("similarity")
    )
    return judged.filter(F.round(100 * F.col("similarity"), 6) >= LEAST_PERCENT).groupBy("text_key", "item_id").agg(F.max("similarity").alias("similarity"))


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/benchmark.parquet")


def drop_quoting(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows that quote an item."""
    quoting = sent_if_small(stored(quoted_items(docs, items).select(F.col("text_key").alias("quoting")).distinct(), "quoting-texts"))
    return docs.join(quoting, F.xxhash64(docs["text"]) == quoting["quoting"], "left_anti")


def quoting_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that quotes a benchmark item, with the item and how much of it is there."""
    docs = documents(spark, tables_dir)
    found = quoted_items(docs, benchmark(spark, tables_dir))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"))
    return keyed.join(found, "text_key").select("doc_id", "item_id", "similarity")
