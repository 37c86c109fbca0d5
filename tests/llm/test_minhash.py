"""MinHash groups against all pairs of exact sets; the texts are made up for the tests."""

import itertools
import random

import numpy as np

from creditlake.llm import minhash


def prose(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def edited(rng, words, share):
    return [f"edit{rng.random()}" if rng.random() < share else w for w in words]


def made_up():
    rng = random.Random(11)
    texts = [None, "", " \n", "one", "ONE", "two words", "a b c d e", "a b c d e f", "A b c d e"]
    for size in (6, 12, 30, 150, 900):
        base = prose(rng, size)
        texts += [" ".join(edited(rng, base, share)) for share in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.05) for _ in range(4)]
    frame = prose(rng, 200)
    texts += [" ".join(frame + prose(rng, 45)) for _ in range(25)]  # much in common, yet no near duplicates
    chain = prose(rng, 100)
    return texts + [" ".join(chain[k : k + 80]) for k in range(0, 20, 4)]


def grouped(rows, percent):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for i, k in itertools.combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[k]) >= percent * len(sets[i] | sets[k]) and group[i] != group[k]:
            group = [group[i] if g == group[k] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return sorted(((d, len(s), least[g], d == least[g]) for (d, _), s, g in zip(rows, sets, group)), key=repr)


def test_groups_equal_those_of_all_pairs(spark):
    rows = list(enumerate(made_up())) + [(None, "only here and there and now"), (None, None), (3, "one"), (40, "other text under the same id")]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, class string, n_shingles long").repartition(5)
    assert sorted(map(tuple, minhash.duplicate_groups(docs).collect()), key=repr) == grouped(rows, minhash.PERCENT)
    assert minhash.duplicate_groups(docs.limit(0)).count() == 0


def test_bins_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(3)
    for size in (10, 100, 2000):
        agree, overlap = [], []
        for _ in range(60):
            x = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
            y = np.concatenate((x[size // 10 :], rng.integers(0, 1 << 63, size // 10, dtype=np.uint64)))
            a, b = minhash.signatures([np.sort(x), np.sort(y)])
            agree.append((a == b).mean())
            overlap.append(len(np.intersect1d(x, y)) / len(np.union1d(x, y)))
        assert abs(np.mean(agree) - np.mean(overlap)) < 0.04
