"""Hashed maximum-entropy language model with a class-factored softmax.

``P(word | context) = P(class | context) * P(cell | class, context) * P(word | cell)``.  Common words
form classes of equal mass by frequency and each class splits into cells in the same way, so a common
word has a cell to itself and the context alone decides on it; words that share a cell follow their
counts.  Both softmaxes add up hashed features of the context: the word before, the two words before,
and the second and third word before alone (skips); the inner one hashes them together with the class.
All other words, and words never seen, form one more class, in which counts less a discount decide and
the discounts pay for the unseen.

Counts cover every training text.  Weights are trained by gradient steps: in each, every task adds up
the gradient of its share of the texts and Spark sums them as a tree; each text serves in one step.
Only common words (``COMMON`` of them) are sent to the tasks; the counts of all others are joined.
The number of feature buckets follows the number of distinct words up to ``MOST_BUCKETS``, which bounds
what is sent; contexts that share a bucket share their weights.

The plain score beside it is an add-one unigram model over the same counts.

Odd input: a NULL text counts as empty and holds the end token alone; rows are scored one by one,
whatever their ids; without training texts every word is unseen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.hashing import U, WordHasher, blocks, mix
from creditlake.llm.texts import documents, stored

#: ``CLASSES`` is also the number of cells in a class.
COMMON, CLASSES, STEPS = 1 << 17, 16, 3
LEAST_BUCKETS, MOST_BUCKETS = 1 << 10, 1 << 14
#: Length of a step, and the number of tokens from which on a context moves more than half of it.
RATE, SLOWING = 4, 10
#: Tokens whose weights are held at once, and words counted before they are passed on.
TOKENS, COUNTED = 1 << 15, 1 << 22
END, START = U(1), U(2)
FOLDS, HELD_OUT = 7, 2

Batches = Iterator[pa.RecordBatch]


class Vocabulary(NamedTuple):
    """Common words in order of their hashes, with their cells; the cells of class 0 are for all others."""

    words: np.ndarray
    cells: np.ndarray
    counts: np.ndarray
    masses: np.ndarray


class Model(NamedTuple):
    """Weights of both softmaxes, a row for each bucket, and what they add to: the outer ones come first."""

    weights: np.ndarray
    bias: np.ndarray
    cell_bias: np.ndarray


def fold(doc_id: Column) -> Column:
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS


def tokens(hasher: WordHasher, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after every text, and each token's text."""
    words, first = hasher.words(texts)
    return np.insert(words, first[1:], END), np.repeat(np.arange(len(texts)), np.diff(first) + 1)


def _count(batches: Batches) -> Batches:
    hasher, held, size = WordHasher(), [], 0

    def counted() -> pa.RecordBatch:
        word, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch({"word": word.view(np.int64), "n": n})

    for block in blocks(batches, "text"):
        held.append(tokens(hasher, block.column("text"))[0])
        size += len(held[-1])
        if size > COUNTED:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def vocabulary(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON).toPandas()
    n = top["n"].to_numpy(dtype=np.int64)
    # The cell of a word follows from the mass of all that are commoner.
    share, cells = (np.cumsum(n) - n) / max(1, n.sum()), (CLASSES - 1) * CLASSES
    cell = CLASSES + np.minimum((share * cells).astype(np.int64), cells - 1)
    words = top["word"].to_numpy(dtype=np.int64).view(U)
    order = np.argsort(words)
    return Vocabulary(words[order], cell[order], n[order], np.bincount(cell, weights=n, minlength=CLASSES * CLASSES))


def _places(v: Vocabulary, found: np.ndarray) -> np.ndarray:
    """Places of tokens among the common words, or -1."""
    if not len(v.words):
        return np.full(len(found), -1)
    k = np.minimum(np.searchsorted(v.words, found), len(v.words) - 1)
    return np.where(v.words[k] == found, k, -1)


def _cells(v: Vocabulary, places: np.ndarray) -> np.ndarray:
    """Cells of tokens by their places; 0, the first of class 0, where they have none."""
    return np.where(places >= 0, v.cells[places], 0) if len(v.cells) else np.zeros(len(places), np.int64)


def contexts(found: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashed features of what stands before each token, a column for each."""
    before = []
    for k in (1, 2, 3):
        b = np.full(len(found), START, dtype=U)
        same = text[k:] == text[:-k]
        b[k:][same] = found[:-k][same]
        before.append(b)
    one, two, three = before
    salted = [one * U(3), one * U(5) + two * U(7), two * U(11), three * U(13)]
    return np.stack([mix(s + U(i)) for i, s in enumerate(salted)], axis=1)


def shares(weights: np.ndarray, bias: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Softmax over the columns of ``weights``, summed over each token's ``rows``."""
    x = bias + weights[rows[:, 0]]
    for k in range(1, rows.shape[1]):
        x += weights[rows[:, k]]
    np.exp(np.clip(x, -50, 50, out=x), out=x)
    x /= (x @ np.ones(x.shape[1], x.dtype))[:, None]
    return x


def choices(model: Model, features: np.ndarray, cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """What each softmax says of a stretch of tokens: their places, their rows of weights, the shares and the right column."""
    half = U(len(model.weights) // 2)
    for a in range(0, len(cells), TOKENS):
        f, cell = features[a : a + TOKENS], cells[a : a + TOKENS]
        rows = (f % half).astype(np.int64)
        yield np.arange(a, a + len(f)), rows, shares(model.weights, model.bias, rows), cell // CLASSES
        listed = np.flatnonzero(cell)
        of, column = np.divmod(cell[listed], CLASSES)
        rows = (half + mix(f[listed] + of.astype(U)[:, None]) % half).astype(np.int64)
        yield a + listed, rows, shares(model.weights, model.cell_bias[of], rows), column


def _gradient_with(sent) -> Callable[[Batches], Batches]:
    """sent: broadcast vocabulary and model."""

    def gradient(batches: Batches) -> Batches:
        v, model = Vocabulary(*sent.value[0]), Model(*sent.value[1])
        hasher, total = WordHasher(), np.zeros((len(model.weights), CLASSES + 1), dtype=np.float32)
        for block in blocks(batches, "text"):
            found, text = tokens(hasher, block.column("text"))
            for _, rows, share, column in choices(model, contexts(found, text), _cells(v, _places(v, found))):
                missing = -share
                missing[np.arange(len(share)), column] += 1
                for row in rows.T:
                    cell = row[:, None] * CLASSES + np.arange(CLASSES)
                    total[:, :-1] += np.bincount(cell.ravel(), weights=missing.ravel(), minlength=model.weights.size).reshape(model.weights.shape)
                total[:, -1] += np.bincount(rows.ravel(), minlength=len(total))
        yield pa.record_batch({"gradient": pa.array([total.tobytes()], pa.binary())})

    return gradient


def untrained(v: Vocabulary, rest: int, distinct: int) -> Model:
    """Classes and cells by their mass alone; ``rest`` is the mass of class 0, ``distinct`` the number of words."""
    inner = v.masses.reshape(CLASSES, CLASSES)
    mass = inner.sum(axis=1)
    mass[0] = rest
    buckets = min(MOST_BUCKETS, max(LEAST_BUCKETS, 1 << int(distinct).bit_length()))
    # A cell without words never gets a share worth mentioning.
    cell_bias = np.log(np.maximum(inner, 1e-9) / np.maximum(inner.sum(axis=1), 1)[:, None])
    return Model(np.zeros((2 * buckets, CLASSES), np.float32), np.log((mass + 1) / (mass + 1).sum()).astype(np.float32), cell_bias.astype(np.float32))


def train(texts: DataFrame, v: Vocabulary, model: Model) -> Model:
    context = texts.sparkSession.sparkContext
    for step in range(STEPS):
        sent = context.broadcast((tuple(v), tuple(model)))
        share = texts.filter(F.pmod(F.xxhash64("text"), F.lit(STEPS)) == step).select("text")
        parts = share.mapInArrow(_gradient_with(sent), "gradient binary").rdd.map(lambda r: np.frombuffer(r[0], np.float32))
        total = parts.treeReduce(lambda a, b: a + b, depth=3).reshape(len(model.weights), CLASSES + 1)
        # Four features share each step; the count keeps rare contexts near the average.
        model = model._replace(weights=model.weights + total[:, :-1] / (total[:, -1:] + SLOWING) * RATE)
    return model


def _score_with(sent) -> Callable[[Batches], Batches]:
    """sent: broadcast vocabulary and model."""

    def score(batches: Batches) -> Batches:
        v, model = Vocabulary(*sent.value[0]), Model(*sent.value[1])
        hasher = WordHasher()
        inside = np.log10(np.maximum(v.counts, 1) / np.maximum(v.masses[v.cells], 1))
        plain = np.log10(v.counts + 1.0)
        for block in blocks(batches, "text"):
            found, text = tokens(hasher, block.column("text"))
            k, rows = _places(v, found), block.num_rows
            listed = k >= 0
            chosen = np.zeros(len(found))
            for at, _, share, column in choices(model, contexts(found, text), _cells(v, k)):
                chosen[at] += np.log10(share[np.arange(len(share)), column] + 1e-12)
            chosen[listed] += inside[k[listed]]
            size, seen = np.bincount(text, minlength=rows), np.bincount(text[listed], minlength=rows)
            rare = found[~listed].view(np.int64)
            ends = np.concatenate(([0], np.cumsum(size - seen))).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": block.column("doc_id"), "held_out": block.column("held_out"),
                    "n_tokens": pa.array(size, pa.int64()), "n_common": pa.array(seen, pa.int64()),
                    "plain": np.bincount(text[listed], weights=plain[k[listed]], minlength=rows),
                    "chosen": np.bincount(text, weights=chosen, minlength=rows),
                    "rare": pa.ListArray.from_arrays(ends, rare),
                }
            )

    return score


def score_texts(docs: DataFrame) -> DataFrame:
    """Both scores of every row of ``docs``, trained on those that are not held out."""
    held_out = fold(docs["doc_id"]) == HELD_OUT
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"), held_out.alias("held_out"))
    training = rows.filter(~held_out).select("text")
    counts = stored(training.mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    ).first()
    v = vocabulary(counts)
    rest, others = int(total - v.counts.sum()), int(distinct - len(v.words))
    model = untrained(v, rest, distinct)
    if total:
        model = train(training, v, model)
    sent = docs.sparkSession.sparkContext.broadcast((tuple(v), tuple(model)))
    schema = "doc_id long, held_out boolean, n_tokens long, n_common long, plain double, chosen double, rare array<long>"
    scored = stored(rows.mapInArrow(_score_with(sent), schema).withColumn("row", F.monotonically_increasing_id()), "scored-texts")

    # In the last class a seen word has its count less the discount, and the unseen have all discounts and one more.
    discount = once / (once + 2 * twice) if once else 0.5
    n = F.coalesce("n", F.lit(0))
    inside = F.log10(F.when(n > 0, n - discount).otherwise(discount * others + 1) / (rest + 1))
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count("n").alias("n_rare"), F.sum(F.log10(n + 1)).alias("plain_rare"), F.sum(inside).alias("chosen_rare")
    )
    zero = F.lit(0)
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", zero)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("plain") + F.coalesce("plain_rare", zero) - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("chosen") + F.coalesce("chosen_rare", zero)).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to the language model and to the plain one."""
    return score_texts(documents(spark, tables_dir))
