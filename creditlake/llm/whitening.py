"""Embedding whitening: vectors turned and scaled so that their components are uncorrelated with variance one.

Entries are first rounded down to 1/64 and stored as whole numbers, so equal vectors are equal exactly and
sums over any number of rows are exact.  Equal vectors are then grouped: a vector that fills a third of the
table is fitted, turned and scaled once, and its rows only look the result up.  The covariance is a product
of centred matrices, added up over the tasks; each distinct vector weighs as often as it occurs, or once.

Odd input: vectors that are NULL, empty or hold NULL or non-finite entries are left out, and so are those of
another length than most vectors (the longest such length, if several are as common); repeated rows and NULL
ids stay rows of their own.  Directions in which the vectors do not vary cannot be scaled and have no
component, so vectors that are all alike give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.texts import stored

COMPONENTS = 16
#: Steps per unit, and what is added so that usual entries are positive.
STEPS, SHIFT = 64, 1_000_000
#: Variance below this share of the largest one is rounding, not variance.
LEAST_SHARE = 1e-12

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Fit:
    """``total``: the summed weights; ``sums``: weighted sums per dimension; ``components``: one column each, by falling variance."""

    total: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    trace: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x * self.total - self.sums) / self.total


def whole_numbers(vectors: DataFrame, column: str) -> DataFrame:
    """``vectors`` with ``x``, the rounded vector, in place of ``column``; without rows that cannot be used."""
    entry = F.col(column)
    usable = (F.size(entry) > 0) & F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c) < float("inf")))
    x = F.transform(entry, lambda c: F.floor(STEPS * c.cast("double")) + SHIFT)
    return vectors.filter(F.coalesce(usable, F.lit(False))).withColumn("x", x).drop(column)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    x = batch.column("x")
    return x.flatten().to_numpy().reshape(len(x), -1)


def _added(parts: DataFrame) -> np.ndarray:
    """The sum of the tasks' square matrices, given as rows ``i, j, value``."""
    rows = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((int(rows["i"].max()) + 1,) * 2 if len(rows) else (0, 0))
    out[rows["i"], rows["j"]] = rows["value"]
    return out


def _squares(rows: Iterator[tuple[np.ndarray, np.ndarray]]) -> Batches:
    """``i, j, value`` of the weighted products of all pairs of columns. rows: matrices and their weights."""
    total = None
    for x, weight in rows:
        part = (x * weight[:, None]).T @ x
        total = part if total is None else total + part
    if total is not None:
        i, j = np.indices(total.shape)
        yield pa.record_batch({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})


def fit(distinct: DataFrame, weight: str, most: int = COMPONENTS) -> Fit | None:
    """The fit over ``distinct`` (``x`` and a column of whole weights); None if it is empty.

    Only sums as long or as large as one vector's square reach the driver.
    """
    dimension = distinct.select(weight, F.posexplode("x").alias("i", "c")).groupBy("i")
    sums = dimension.agg(F.sum(F.col("c") * F.col(weight)).alias("s"), F.sum(weight).alias("n")).orderBy("i").collect()
    if not sums:
        return None
    centre = Fit(int(sums[0].n), np.array([r.s for r in sums], dtype=np.int64), np.empty(0), np.empty(0), 0.0)

    def products(batches: Batches) -> Batches:
        return _squares((centre.centred(_matrix(b)), b.column("w").to_numpy()) for b in batches if b.num_rows)

    found = distinct.select("x", F.col(weight).cast("double").alias("w")).mapInArrow(products, "i long, j long, value double")
    variances, components = np.linalg.eigh(_added(found) / centre.total)
    trace = float(variances.sum())
    used = np.argsort(-variances)[:most]
    used = used[variances[used] > LEAST_SHARE * max(trace, 0.0)]
    return Fit(centre.total, centre.sums, components[:, used], variances[used], trace)


def whiten(vectors: DataFrame, column: str, by_count: bool = False, most: int = COMPONENTS) -> DataFrame:
    """Per usable row of ``vectors`` and component: the row's other columns, ``component, n, deviation, whitened, explained, identity_error``.

    ``by_count``: whether a vector weighs as often as it occurs.  ``deviation`` is the exact sum over
    dimensions of ``(n * x - sum) ** 2``; a fit that is too large for it to be a bigint fails instead of
    wrapping around.  ``identity_error``: the largest entry by which the covariance of the whitened
    vectors differs from the identity.
    """
    spark = vectors.sparkSession
    rows = whole_numbers(vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c != column]).alias("row"), F.col(column).alias("v")), "v")
    counted = stored(rows.groupBy("x").agg(F.count("*").alias("count")).withColumn("once", F.lit(1).cast("long")), "distinct-vectors")
    length = counted.groupBy(F.size("x").alias("length")).agg(F.sum("count").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    distinct = counted.filter(F.size("x") == (length["length"] if length else 0))
    weight = "count" if by_count else "once"
    model = fit(distinct, weight, most)
    kinds = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        empty = spark.createDataFrame([], kinds)
        return rows.select("row.*").limit(0).join(empty, F.lit(False))
    shared = spark.sparkContext.broadcast(model)

    def turned(batches: Batches) -> Batches:
        m = shared.value
        for b in batches:
            if not b.num_rows:
                continue
            x = _matrix(b)
            apart = x * m.total - m.sums
            if float(np.abs(apart).max()) ** 2 * apart.shape[1] >= 2**63:
                raise OverflowError("the deviation of a vector from the mean of this many vectors exceeds a bigint")
            z = m.centred(x) @ m.components / np.sqrt(m.variances)
            whitened = pa.ListArray.from_arrays(np.arange(0, z.size + 1, z.shape[1], dtype=np.int32), z.ravel())
            yield pa.record_batch({"x": b.column("x"), "w": b.column("w"), "deviation": (apart * apart).sum(axis=1), "whitened": whitened})

    def products(batches: Batches) -> Batches:
        return _squares((b.column("whitened").flatten().to_numpy().reshape(b.num_rows, -1), b.column("w").to_numpy()) for b in batches if b.num_rows)

    once = distinct.select("x", F.col(weight).cast("double").alias("w")).mapInArrow(turned, "x array<long>, w double, deviation long, whitened array<double>")
    once = stored(once, "whitened-vectors")
    covariance = _added(once.select("w", "whitened").mapInArrow(products, "i long, j long, value double")) / model.total
    error = float(np.abs(covariance - np.eye(len(covariance))).max())
    explained = F.array(*[F.lit(float(e / model.trace)) for e in model.variances])
    found = rows.join(once.drop("w"), "x").select("row", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return found.select(
        "row.*", (F.col("k") + 1).cast("int").alias("component"), F.lit(model.total).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("k")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first components of every embedding, fitted on each distinct vector once."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return whiten(vectors, "embedding")
