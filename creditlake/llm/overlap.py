"""Exact comparison of document pairs by their whole texts, read again for the pairs' documents alone."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlake.llm.hashing import U, WordHasher, blocks, distinct_sequences
from creditlake.llm.texts import sorted_join, stored

SHINGLE = 5
#: Bits of the filters that tell which rows are worth moving; too few for a large corpus let more through, never fewer.
FILTER_BITS = 1 << 25

Batches = Iterator[pa.RecordBatch]


def row_key(doc_id: Column, text: Column) -> Column:
    """Tells one row of a group of copies from the others."""
    return F.xxhash64(doc_id, text)


def key_bits(keys: DataFrame, column: str) -> np.ndarray:
    """A bit for every key in ``column``, gathered as a thousand bitmaps: of fixed size whatever the number of keys."""
    k = F.col(column).bitwiseAND(FILTER_BITS - 1)
    page, place = F.shiftright("k", 15).alias("page"), F.col("k").bitwiseAND((1 << 15) - 1)
    out = np.zeros((FILTER_BITS >> 15, 1 << 12), dtype=np.uint8)
    for number, bits in keys.select(k.alias("k")).groupBy(page).agg(F.bitmap_construct_agg(place)).collect():
        out[number] = np.frombuffer(bits, dtype=np.uint8)
    return out.ravel().view(U)


def has_key(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False only for keys that ``bits`` was not made from."""
    k = keys.view(U) & U(FILTER_BITS - 1)
    return ((bits[(k >> U(6)).astype(np.int64)] >> (k & U(63))) & U(1)).astype(bool)


def rows_with(bits, column: str) -> Callable[[Batches], Batches]:
    """Leaves the rows whose ``column`` is among the keys of ``bits``, a broadcast array, and few others."""

    def wanted(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.filter(pa.array(has_key(bits.value, batch.column(column).to_numpy())))

    return wanted


def _linked(percent: int) -> Callable[[Batches], Batches]:
    def linked(batches: Batches) -> Batches:
        hasher = WordHasher()
        for batch in batches:
            for b in blocks(iter([batch]), "text_a"):
                both = [distinct_sequences(*hasher.words(b.column(c)), SHINGLE) for c in ("text_a", "text_b")]
                keep = []
                for x, y in zip(*both):
                    shared = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield b.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return linked


def linked_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``a, b`` of those ``pairs`` (``a, key_a, b, key_b``) whose sets of shingles overlap by ``percent`` of their union; a stored table.

    texts: ``row_key, text`` of all rows.  The texts of a pair move to it and to each other; all others stay.
    """
    pairs = stored(pairs, "pairs")
    keys = pairs.select(F.explode(F.array("key_a", "key_b")).alias("row_key"))
    bits = pairs.sparkSession.sparkContext.broadcast(key_bits(keys, "row_key"))
    found = texts.select("row_key", "text").mapInArrow(rows_with(bits, "row_key"), "row_key long, text string")
    # Joined by sorting, so that texts are filtered and compared by different tasks, which then hold one Python process each.
    one = pairs.join(sorted_join(found.toDF("key_b", "text_b")), "key_b")
    both = one.join(sorted_join(found.toDF("key_a", "text_a")), "key_a").select("a", "b", "text_a", "text_b")
    return stored(both.mapInArrow(_linked(percent), "a long, b long"), "links")
