"""The corpus pipeline over a small made-up corpus, checked stage by stage in its result."""

from __future__ import annotations

import random

import corpus_pipeline


def prose(rng, size):
    return " ".join(rng.choice(["river", "stone", "garden", "letter", "window", "market", "harbour", "lantern"]) + str(rng.randrange(500)) for _ in range(size))


def test_the_mix_holds_each_clean_document_and_no_other(spark, tmp_path):
    rng = random.Random(9)
    passage = prose(rng, 40)
    clean = {i: prose(rng, 80) for i in range(1, 41)}
    texts = clean | {50: clean[3], 51: clean[4] + " more", 52: "too short", 53: f"{prose(rng, 60)}\n{passage}\n{prose(rng, 60)}"}
    footer = "\nAll rights reserved by the example press"
    rows = [(i, f"{t}{footer}" if i <= 20 else t, "en", "web" if i % 2 else None, len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.columns == docs.columns
    found = {}
    for r in mix.collect():
        found.setdefault(r.doc_id, []).append(r)
    assert set(found) <= set(clean)
    assert all(r.text == clean[i] and r.n_chars == len(r.text) for i, copies in found.items() for r in copies)
    assert len(found) >= 20 and max(map(len, found.values())) <= 3
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(found)
