import random
from collections import Counter

from tablecraft.llm import spelling


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter tells two words apart."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words, letters=5, count=3):
    n = {word: k for word, k in Counter(filter(None, words)).items() if len(word) >= letters and k >= count}
    near = {word: sorted((b for b in n if one_edit(word, b)), key=lambda b: (-n[b], b)) for word in n}
    form = {word: near[word][0] if near[word] and n[near[word][0]] >= 2 * n[word] else None for word in n}

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((word, form[word] or "", root(word), n[word], len(near[word]), n.get(form[word]) or 0) for word in n)


def grouped(spark, words, **more):
    rows = spelling.group_spellings(spark.createDataFrame([(word,) for word in words], "word string"), **more).collect()
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in rows)


def test_equals_comparing_all_words(spark):
    # few letters, so that words are dense, prefixes of each other and full of repeated letters
    rng = random.Random(3)
    pool = ["".join(rng.choices("abé", k=rng.randrange(4, 9))) for _ in range(250)]
    words = [word for word in pool for _ in range(rng.choice([1, 3, 4, 8, 20, 50]))]
    found = grouped(spark, words)
    assert found == plain(words)
    assert any(row[1] and row[2] != row[1] for row in found)


def test_short_words(spark):
    words = [word for word in ("a", "b", "ab", "ba", "aa", "aaa", "abc") for _ in range(2)]
    assert grouped(spark, words, least_letters=1, least_count=2) == plain(words, 1, 2)


def test_odd_words(spark):
    assert grouped(spark, []) == []
    assert grouped(spark, [None, "", "single", "single", "single"]) == [("single", "", "single", 3, 0, 0)]
    long = "ab" * 5_000
    words = [long] * 6 + [long + "c"] * 3 + [long[:4_000] + long[4_001:]] * 3 + ["x" + long[1:]] * 3
    assert grouped(spark, words) == plain(words)


def test_runs_of_letters(spark):
    rows = [(1, "Éclair naïve-thing ABCDE1fghij × don't_stop"), (2, None), (3, ""), (None, "WORDS"), (4, "日本語日本語 abcdÿ÷é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r.doc_id, r.word) for r in spelling.word_runs(docs).collect())
    assert found == Counter([(1, "Éclair"), (1, "naïve"), (1, "thing"), (1, "abcde"), (1, "fghij"), (None, "words"), (4, "abcdÿ÷é")])
