"""Bloom filters as Spark SQL expressions: built by an aggregate, tested without any join.

A filter is an array of 64-bit words inside the query plan.  Its size follows the number of listed
keys, which must be a list (rules, benchmark items), never the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most bits of a filter (32 MB); with more keys than these suit, more others pass.
MOST_BITS = 1 << 28


@dataclass(frozen=True)
class Bloom:
    words: Column
    bits: int
    hashes: int

    def places(self, h: Column) -> list[Column]:
        """The bits of a 64-bit hash."""
        return [F.xxhash64(h, F.lit(k)).bitwiseAND(self.bits - 1) for k in range(self.hashes)]

    def has(self, h: Column) -> Column:
        found = [F.getbit(F.get(self.words, F.shiftright(p, 6).cast("int")), p.bitwiseAND(63).cast("int")) == 1 for p in self.places(h)]
        return reduce(lambda a, b: a & b, found)


def bloom(keys: DataFrame, column: str, bits_per_key: float = 16, hashes: int = 3) -> Bloom:
    """A filter over the 64-bit hashes in ``column`` of ``keys``."""
    bits = min(MOST_BITS, 1 << max(6, (int(bits_per_key * keys.count()) - 1).bit_length()))
    empty = Bloom(F.array(), bits, hashes)
    place = keys.select(F.explode(F.array(*empty.places(F.col(column)))).alias("p"))
    bit = F.expr("shiftleft(1L, cast(p & 63 as int))")
    rows = place.groupBy(F.shiftright("p", 6).alias("w")).agg(F.bit_or(bit).alias("b")).collect()
    words = [0] * (bits >> 6)
    for w, b in rows:
        words[w] = b
    # One text that the optimizer folds into an array, instead of an expression for every word.
    return Bloom(F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>"), bits, hashes)
