"""Quality measures against plain Python, and the rules' verdicts."""

from __future__ import annotations

import random
import re

from tablecraft.llm.quality_rules import Rule, judge_quality

SCHEMA = "doc_id long, text string, kept string, n_words int"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = {}
    for at in range(len(words) - 2):
        seen.setdefault(tuple(words[at : at + 3]), []).append(at)
    repeated = {at + k for places in seen.values() if len(places) > 1 for at in places for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_python(spark):
    """Texts are made up for the test: small vocabularies give many repeats."""
    pick = random.Random(5)
    texts = [None, "", " \n\x0b", "a", "a b", "a b c", "a a a a", "x\x85y \U0001f600 #&", "the " * 5000, "\n\na b c\na b c\n a b c\na b c d"]
    for _ in range(150):
        texts.append("".join(pick.choice(["a", "bb", "é", "#x", "the", "c*"]) + pick.choice([" ", "  ", "\n", "\t"]) for _ in range(pick.randrange(120))))
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts)] * 2
    got = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    for r in got:
        expected = plain(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, r.text
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
        assert not (r.kept and r.base_failed)


def test_long_text_has_no_false_repeats(spark):
    """The text is made up for the test: fingerprints of its last two runs are equal in their low 43 bits."""
    text = "x " * 1_100_000 + "a29289 b c a6203776 b c"
    got = judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("n_words", "n_repeat_words").first()
    assert tuple(got) == (1_100_006, 1_100_000)


def test_other_languages_need_no_stop_word(spark):
    """The text is made up for the test."""
    text = " ".join(f"ord{i}" for i in range(60))
    langs = [None, "", "en", "EN-gb", "sv", "ru_RU", "eng"]
    docs = spark.createDataFrame([(lang, text) for lang in langs], "lang string, text string")
    assert [r.kept for r in judge_quality(docs).collect()] == [False] * 4 + [True] * 3


def test_rules_decide(spark):
    clean = " ".join(f"word{i} of" for i in range(60))
    docs = spark.createDataFrame([(1, clean), (2, clean.replace("of", "***"))], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in judge_quality(docs).collect()} == {1: True, 2: False}
    strict = (Rule("word_chars", "n_words", 10.0, None),)
    assert not any(r.kept for r in judge_quality(docs, strict).collect())
    assert judge_quality(docs.limit(0)).collect() == []
