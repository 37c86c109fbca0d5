"""The language model's scores and gradients against plain sums over single words."""

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from creditlake.llm import language_model as lm
from creditlake.llm.hashing import WordHasher

TEXTS = ["a b c a b d", "", "a", None, "c  unseen\tb", "b a " * 40]
WORDS = {"a": 50, "b": 30, "c": 9, "d": 8, "e": 3}


@pytest.fixture
def given(monkeypatch):
    """A vocabulary of five words and a model with random weights."""
    monkeypatch.setattr(lm, "CLASSES", 4)
    monkeypatch.setattr(lm, "TOKENS", 7)
    hashes = WordHasher().words(pa.array([" ".join(WORDS)]))[0]
    order = np.argsort(hashes)
    counts, cells = np.array(list(WORDS.values())), np.array([4, 9, 9, 14, 15])
    v = lm.Vocabulary(hashes[order], cells[order], counts[order], np.bincount(cells, weights=counts, minlength=16))
    model = lm.untrained(v, 6, 20)
    random = np.random.default_rng(5)
    return v, model._replace(weights=random.normal(size=model.weights.shape).astype(np.float32))


def softmax(x):
    e = [math.exp(v) for v in x]
    return [v / sum(e) for v in e]


def chance(v, model, features, word):
    """P(word | context) by its definition; ``word``: a place in ``v``, or None for all other words."""
    half = len(model.weights) // 2
    outer = softmax(model.bias + sum(model.weights[int(f) % half].astype(float) for f in features))
    if word is None:
        return outer[0]
    of, column = divmod(int(v.cells[word]), 4)
    rows = [half + int(lm.mix(np.array([f + np.uint64(of)], dtype=np.uint64))[0]) % half for f in features]
    inner = softmax(model.cell_bias[of] + sum(model.weights[r].astype(float) for r in rows))
    return outer[of] * inner[column] * v.counts[word] / v.masses[v.cells[word]]


def batch():
    return pa.record_batch({"doc_id": pa.array(range(len(TEXTS)), pa.int64()), "held_out": [False] * len(TEXTS), "text": pa.array(TEXTS, pa.string())})


def log_likelihood(v, model):
    found, text = lm.tokens(WordHasher(), batch().column("text"))
    places = lm._places(v, found)
    each = [math.log(chance(v, model, f, None if k < 0 else k)) for f, k in zip(lm.contexts(found, text), places)]
    return np.bincount(text, weights=each, minlength=len(TEXTS))


def test_scores_equal_the_definition(given):
    (scored,) = lm._score_with(SimpleNamespace(value=given))(iter([batch()]))
    assert np.asarray(scored.column("chosen")) == pytest.approx(log_likelihood(*given) / math.log(10), rel=1e-4)


def test_chances_of_all_words_sum_to_one(given):
    v, model = given
    features = lm.contexts(*lm.tokens(WordHasher(), pa.array(["a b c d"])))
    for f in features:
        assert sum(chance(v, model, f, k) for k in [None, *range(len(v.words))]) == pytest.approx(1, abs=1e-6)


def test_gradient_equals_the_slope_of_the_likelihood(given):
    v, model = given
    (sent,) = lm._gradient_with(SimpleNamespace(value=given))(iter([batch()]))
    total = np.frombuffer(sent.column("gradient")[0].as_py(), np.float32).reshape(len(model.weights), 5)
    used = np.flatnonzero(total[:, -1])
    for row in np.concatenate([used[:3], used[-3:]]):
        for column in range(4):
            ends = []
            for step in (0.01, -0.01):
                weights = model.weights.astype(float)
                weights[row, column] += step
                ends.append(log_likelihood(v, model._replace(weights=weights)).sum())
            assert total[row, column] == pytest.approx((ends[0] - ends[1]) / 0.02, rel=1e-2, abs=2e-3)
