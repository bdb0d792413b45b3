"""Toxicity scores on held-out rows."""

from __future__ import annotations

import random

from tablecraft.llm.toxicity import run_toxicity_scores, score_toxicity


def test_held_out_texts(spark):
    """Texts and labels are made up for the test; toxic ones hold a few invented insults."""
    pick = random.Random(8)
    rows = []
    for i in range(1500):
        toxic = int(i % 5 == 0)
        words = [pick.choice("abcdefghij") + str(pick.randrange(300)) for _ in range(60)]
        for _ in range(3 * toxic):
            words.insert(pick.randrange(60), "grumbl" + pick.choice(["er", "ing", "o", "y"]))
        rows.append((i, " ".join(words), toxic))
    rows += [(2000, None, None), (2001, "", 0), (2001, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(table.drop("toxic"), table.where("doc_id % 3 != 1").drop("text")).collect()}
    assert len(got) == 1502 and all(0 <= x <= 1 for x in got.values())
    held = [(got[i], toxic) for i, _, toxic in rows[:1500] if i % 3 == 1]
    assert sum((score >= 0.7) == bool(toxic) for score, toxic in held) >= 0.97 * len(held)


def test_without_usable_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_toxicity(docs, none).collect()] == [0.0, 0.0]
    assert score_toxicity(docs.limit(0), none).collect() == []


def test_whole_table(spark, sf001):
    got = run_toxicity_scores(spark, sf001.replace("sf0.01", "sf0.1"))
    joined = got.join(spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/labels.parquet"), "doc_id").where("held_out").collect()
    right = sum(r.predicted == r.toxic for r in joined)
    found = sum(r.predicted and r.toxic for r in joined)
    assert right >= 0.97 * len(joined) and found >= 0.8 * sum(r.toxic for r in joined)
