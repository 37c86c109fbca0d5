"""Spelling groups against a comparison of all pairs; the words are made up for the tests."""

import random

from creditlake.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain(counts):
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    others = {w: [x for x in words if abs(len(x) - len(w)) < 2 and near(w, x)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(((-words[x], x) for x in others[w]), default=(0, None))
        form[w] = best[1] if -best[0] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted(((w, form[w], root(w), n, len(others[w]), words.get(form[w])) for w, n in words.items()), key=repr)


def made_up():
    rng, counts = random.Random(8), {}
    for _ in range(60):
        word = "".join(rng.choice("abéÿz") for _ in range(rng.randrange(4, 9)))
        for _ in range(12):
            i = rng.randrange(len(word))
            word = rng.choice((word[:i] + word[i + 1 :], word[:i] + rng.choice("abcÀz") + word[i:], word[:i] + rng.choice("abcÀz") + word[i + 1 :])) or "a"
            counts[word] = rng.choice((1, 3, 3, 6, 7, 12, 40, 90))
    long = "abcdefghij" * 900
    return counts | {long: 9, long + "k": 3, long[:50] + long[51:]: 4}


def test_groups_equal_those_of_all_pairs(spark):
    counts = made_up()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert sorted(map(tuple, spelling.group_variants(words).collect()), key=repr) == plain(counts)
    assert spelling.group_variants(words.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Été été ÉTÉ x1y", None, "", "x-Y y\n" + "lorem " * 400_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    assert dict(map(tuple, spelling.word_counts(docs).collect())) == {"Été": 1, "été": 1, "ÉtÉ": 1, "x": 2, "y": 3, "lorem": 400_000}
    assert spelling.word_counts(docs.limit(0)).count() == 0


def test_no_table_of_words_passes_through_the_driver(spark):
    words = spark.createDataFrame([("letter", 9), ("leter", 3), ("number", 5)], "word string, n long")
    groups = spelling.group_variants(words)
    assert {r["word"]: r["root"] for r in groups.collect()} == {"letter": "letter", "leter": "letter", "number": "number"}
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()
