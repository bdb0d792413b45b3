"""The corpus pipeline on a few made-up documents."""

from __future__ import annotations

import random

from corpus_pipeline import STAGES, run


def test_stages_take_effect(spark, tmp_path):
    pick = random.Random(6)
    some = lambda n: " ".join(pick.choice(["the", "of", "river", "stone", "and"]) + pick.choice(["", str(pick.randrange(500))]) for _ in range(n))
    good, shared, leaked = some(200), some(60), some(40)
    texts = [good, good + " more", "junk *** " * 80, some(100) + "\n" + shared, shared + "\n" + some(100), some(100) + leaked + some(20), None, ""]
    spark.createDataFrame([(i, text, "en", "s", len(text or "")) for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 3, 4}
    whole = {r.doc_id: r.doc_tokens for r in packed}
    assert whole[4] < whole[3]

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
