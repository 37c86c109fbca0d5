"""The whole corpus pipeline on a few made-up documents, one for each reason to go."""

import random

import corpus_pipeline

WORDS = [a + b for a in ("ba", "ko", "lumi", "tarn", "vexi", "moru", "dan") for b in ("pell", "quon", "rith", "oss", "sel", "of")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_every_stage_takes_effect(spark, tmp_path):
    item = prose(900, 30)
    texts = {i: prose(i, 80) for i in range(40)}
    texts |= {100: texts[3], 101: texts[4] + " end", 102: "too short", 103: None, 104: "", 105: f"{prose(50, 40)} {item} {prose(51, 40)}", 106: f'{prose(52, 40)} token = "abc123def456" {prose(53, 40)}'}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [*range(40), 106]
    assert all(found[i].decoded == texts[i] for i in range(40))
    assert "[secret]" in found[106].decoded and "abc123def456" not in found[106].decoded
