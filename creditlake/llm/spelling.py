"""Spelling variants: words of a corpus that differ by one letter from a much commoner word.

Two words are near if one letter inserted, deleted or replaced turns one into the other.  No word is
compared with all others: letters are first reduced to a few symbols, which turns near words into equal
or near reduced words.  Every reduced word is given with its one-edit neighbourhood, each pair once: by a
deletion from the longer word, by a replacement from the one with the lower symbol.  A join with the
reduced words that exist leaves few pairs, whose original spellings decide.

A reduced word is known by a polynomial hash of its symbols, from which the hash of each neighbour follows
in one step, so a run of a million letters takes no more than a few numbers a letter.  The number of
symbols follows the vocabulary, so that reduced words stand for few words at any size.

Odd input: a NULL text has no words; rows are judged by their text, so repeated rows count each time;
words without a commoner near word are their own root.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlake.llm.hashing import U, blocks
from creditlake.llm.texts import sorted_join, stored
from creditlake.llm.tokenizing import stretches

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS, LEAST_COUNT = 5, 3
#: A form is at least this many times as common as its variant.
TIMES = 2
#: Words counted before a task hands its counts on, and numbers made at once for neighbourhoods.
HELD, AT_ONCE = 1 << 19, 1 << 21
BASE = 0x9E3779B97F4A7C15

Batches = Iterator[pa.RecordBatch]


def lower(text: str) -> str:
    """``text`` with only A-Z in lower case."""
    return text.encode().lower().decode()


def _counts(batches: Batches) -> Batches:
    held: Counter[str] = Counter()
    for block in blocks(batches, "text"):
        for text in block.column("text").drop_null().to_pylist():
            for part in stretches(lower(text)):
                held.update(LETTERS.findall(part))
        if len(held) > HELD:
            yield pa.record_batch({"word": list(held), "n": pa.array(held.values(), pa.int64())})
            held = Counter()
    yield pa.record_batch({"word": pa.array(held, pa.string()), "n": pa.array(held.values(), pa.int64())})


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of letters occurs in the whole texts of ``docs``."""
    return docs.select("text").mapInArrow(_counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def symbols_for(n_words: int) -> int:
    """So many symbols that words of six or seven letters seldom share a reduced word."""
    return max(4, round(n_words ** (1 / 7)))


def _reduced(words: list[str], symbols: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of words of equal length and their symbols, a row each."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        for part in np.array_split(at, -(-len(at) * int(length) * symbols // AT_ONCE)):
            letters = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le"), dtype="<u4").reshape(len(part), length)
            yield part, (letters % symbols + 1).astype(U)


def _codes(symbols: int):
    def codes(batches: Batches) -> Batches:
        for batch in batches:
            words, out = batch.column("word").to_pylist(), np.zeros(batch.num_rows, dtype=U)
            for at, s in _reduced(words, symbols):
                out[at] = (s * np.cumprod(np.full(s.shape[1], BASE, dtype=U))).sum(axis=1)
            yield pa.record_batch({"word": batch.column("word"), "n": batch.column("n"), "code": out.view(np.int64)})

    return codes


def _neighbours(symbols: int):
    def neighbours(batches: Batches) -> Batches:
        inverse = U(pow(BASE, -1, 1 << 64))
        for batch in batches:
            for _, s in _reduced(batch.column("word").to_pylist(), symbols):
                power = np.cumprod(np.full(s.shape[1], BASE, dtype=U))
                before = np.cumsum(s * power, axis=1)
                code = before[:, -1:]
                # Deleting any symbol of a run of equal ones leaves the same word: only the last one goes.
                last = np.ones(s.shape, dtype=bool)
                last[:, :-1] = s[:, 1:] != s[:, :-1]
                found = [(np.arange(len(s)), code[:, 0]), (np.nonzero(last)[0], ((before - s * power) + (code - before) * inverse)[last])]
                for c in range(2, symbols + 1):
                    fits = s < U(c)
                    found.append((np.nonzero(fits)[0], (code + (U(c) - s) * power)[fits]))
                row, near = (np.concatenate(x) for x in zip(*found))
                yield pa.record_batch({"code": code[row, 0].view(np.int64), "near": near.view(np.int64)})

    return neighbours


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every word of ``vocabulary`` (``word, n``; distinct words) and each word near to it."""
    symbols = symbols_for(vocabulary.count())
    coded = stored(vocabulary.select("word", "n").mapInArrow(_codes(symbols), "word string, n long, code long"), "reduced-words")
    one_each = coded.groupBy("code").agg(F.min("word").alias("word")).select("word")
    reduced = one_each.mapInArrow(_neighbours(symbols), "code long, near long")
    others = coded.select(F.col("code").alias("near"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = reduced.join(sorted_join(others), "near").join(sorted_join(coded), "code")
    once = (F.col("code") != F.col("near")) | (F.col("word") < F.col("other"))
    pairs = stored(pairs.filter(once & (F.levenshtein("word", "other", 1) == 1)).select("word", "n", "other", "other_n"), "near-words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms`` (``word, form``): the last word reached by going from form to form.

    Each round doubles the steps taken.  Forms must not lead in circles.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        doubled = steps.join(sorted_join(further), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        doubled = stored(doubled, "forms")
        steps = doubled.select("word", "root")
        if doubled.filter("moved").isEmpty():
            return steps


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every long and common enough word of ``words`` (``word, n``).

    ``form``: the commonest near word (of equally common ones the first in code-point order), if it is
    ``TIMES`` as common; ``root``: where following forms ends.
    """
    vocabulary = stored(words.filter((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word")))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= TIMES * F.col("n")
    found = vocabulary.join(sorted_join(near), "word", "left").select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, -F.col("best.less")).alias("form_n")
    )
    found = stored(found, "word-forms")
    last = roots(found.filter("form is not null"))
    return found.join(sorted_join(last), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
