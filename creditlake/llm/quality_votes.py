"""Quality classifier: labelled neighbours vote in a latent-semantic space.

A text is described by hashed words, by the shapes of its words (letter case, marks, digits) and by
how often words repeat at once.  The leading directions of these vectors over a bounded sample of
labelled documents span the latent space.  The sample's vectors go to every task, which multiplies
them with its documents block by block: exact cosines, no index.  The ``NEIGHBOURS`` nearest vote for
their labels, weighted by similarity.

The sample (``SAMPLE`` labelled documents, those whose ids hash lowest) bounds what is fitted and
sent; every document is scored, over its whole text.

Odd input: texts without words have no neighbours and get the sample's share of good labels, as does
every text when nothing is labelled (then 0.5); repeated rows are scored alike; several labels of one
document are averaged; NULL labels are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.hashing import U, WordHasher, blocks, mix
from creditlake.llm.texts import documents

SAMPLE, NEIGHBOURS, DIRECTIONS = 4096, 25, 48
WORDS, SHAPES = 512, 512
#: Powers of the cosine that weigh a vote.
SHARPNESS = 8
GOOD = 0.3
FOLDS = 5

Batches = Iterator[pa.RecordBatch]


def _byte_kinds() -> np.ndarray:
    """Letters by case, digits and the bytes of other letters as one kind each; marks as themselves."""
    kinds = np.arange(256, dtype=np.int64)
    for first, last, kind in ((48, 58, 1), (65, 91, 2), (97, 123, 3), (128, 256, 3)):
        kinds[first:last] = kind
    return kinds


def features(hasher: WordHasher, kinds: np.ndarray, texts: pa.Array) -> np.ndarray:
    """A row for each text: square roots of the shares of its hashed words, shapes and repeats."""
    data, starts, ends, first = hasher.spans(texts)
    words = hasher.hashes(data, starts, ends)
    rows, width = len(first) - 1, WORDS + SHAPES
    if not len(words):
        return np.zeros((rows, width), dtype=np.float32)
    size = np.diff(first)
    row = np.repeat(np.arange(rows), size)
    at = [starts, np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1]
    shape = np.zeros(len(words), dtype=U)
    for place in at:
        shape = shape * U(257) + kinds[data[place]].astype(U)
    repeated = np.zeros(len(words), dtype=U)
    repeated[1:] = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    shape = (mix(shape * U(2) + repeated) % U(SHAPES)).astype(np.int64) + WORDS
    word = (words % U(WORDS)).astype(np.int64)
    counts = np.bincount(np.concatenate((row * width + word, row * width + shape)), minlength=rows * width).reshape(rows, width)
    return np.sqrt(counts / np.maximum(size, 1)[:, None]).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def fold(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS


def sample_vectors(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the sample, none of them held out."""
    known = labels.filter("doc_id is not null and quality is not null").filter(fold(F.col("doc_id")) != 0)
    chosen = known.groupBy("doc_id").agg(F.avg("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "quality")

    def describe(batches: Batches) -> Batches:
        hasher, kinds = WordHasher(fold=False), _byte_kinds()
        for block in blocks(batches, "text"):
            rows = [x.tobytes() for x in features(hasher, kinds, block.column("text"))]
            yield pa.record_batch({"quality": block.column("quality"), "features": pa.array(rows, pa.binary())})

    found = texts.mapInArrow(describe, "quality double, features binary").toPandas()
    x = np.frombuffer(b"".join(found["features"]), dtype=np.float32).reshape(len(found), WORDS + SHAPES)
    return x, found["quality"].to_numpy()


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row of ``docs``."""
    x, y = sample_vectors(docs, labels)
    centre = x.mean(axis=0) if len(x) else np.zeros(WORDS + SHAPES, np.float32)
    directions = np.linalg.eigh((x - centre).T @ (x - centre))[1][:, -DIRECTIONS:].astype(np.float32)
    fitted = docs.sparkSession.sparkContext.broadcast((centre, directions, _unit((x - centre) @ directions), y.astype(np.float32)))

    def vote(batches: Batches) -> Batches:
        centre, directions, neighbours, labels = fitted.value
        hasher, kinds = WordHasher(fold=False), _byte_kinds()
        prior, k = float(labels.mean()) if len(labels) else 0.5, min(NEIGHBOURS, len(labels))
        for block in blocks(batches, "text"):
            f = features(hasher, kinds, block.column("text"))
            score = np.full(len(f), prior)
            for a in range(0, len(f) if k else 0, 256):
                cosines = _unit((f[a : a + 256] - centre) @ directions) @ neighbours.T
                near = np.argpartition(cosines, -k, axis=1)[:, -k:]
                weights = np.maximum(np.take_along_axis(cosines, near, 1), 1e-3).astype(np.float64) ** SHARPNESS
                score[a : a + 256] = (weights * labels[near]).sum(axis=1) / weights.sum(axis=1)
            score = np.where(f.any(axis=1), np.clip(score, 0, 1), prior)
            yield pa.record_batch({"doc_id": block.column("doc_id"), "held_out": block.column("held_out"), "score": score, "predicted": (score >= GOOD).astype(np.int32)})

    rows = docs.select(docs["doc_id"].cast("long"), docs["text"], (fold(docs["doc_id"]) == 0).alias("held_out"))
    return rows.mapInArrow(vote, "doc_id long, held_out boolean, score double, predicted int")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))
