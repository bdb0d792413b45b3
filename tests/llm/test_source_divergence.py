import random
import re
from collections import Counter, defaultdict

from tablecraft.llm import source_divergence as s

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def plain(rows, top=200):
    """The same audit over all terms and pairs, one by one."""
    texts, seen, groups = defaultdict(Counter), defaultdict(set), set()
    for doc, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        texts[lang, source].update(terms)
        for term in terms:
            seen[lang, term].add(doc)
    out = []
    for lang, source in groups:
        kept = sorted(t for (own, t), docs in seen.items() if own == lang and len(docs) >= 3)

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p = shares(texts[lang, source])
        gap = lambda q, t: (p[t] - q[t]) ** 2 // q[t]
        others = {b: shares(texts[a, b]) for a, b in groups if a == lang and b != source}
        found = sorted(((-sum(gap(q, t) for t in kept), b.encode(), b) for b, q in others.items()))
        out += [(lang, source, "pair", b, -value, k) for k, (value, _, b) in enumerate(found, 1)]
        q = shares(sum((c for (a, _), c in texts.items() if a == lang), Counter()))
        found = sorted((-gap(q, t), t.encode(), t) for t in kept if texts[lang, source][t] and p[t] > q[t])
        out += [(lang, source, "term", t, -value, k) for k, (value, _, t) in enumerate(found[:top], 1)]
    return sorted(out)


def audited(spark, rows, **more):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return sorted(map(tuple, s.audit_sources(docs, **more).select(*COLUMNS).collect()))


def test_equals_plain_counts(spark):
    # made-up texts with marks around, inside and between words, so that one term comes from many chunks
    rng = random.Random(5)
    words = ["One", "two", "THREE", "vier", "Été", "été", "x", "日本", "a-b", "don't", "under_score", "7up", "two,", "(two)", "--", "b"]
    rows = [(k, " \t\n".join(rng.choices(words, k=rng.randrange(12))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "é", None])) for k in range(60)]
    assert audited(spark, rows) == plain(rows)
    assert audited(spark, rows, top=2) == plain(rows, 2)


def test_documents_of_a_term_are_told_apart_over_chunks(spark):
    # "word" stands in two documents by four chunks, "other" in three documents by three chunks
    rows = [(1, "word, word. other,", "en", "a"), (2, "word! (word) other.", "en", "b"), (3, "other!", "en", "b")]
    assert audited(spark, rows) == plain(rows)
    assert {row[3] for row in audited(spark, rows) if row[2] == "term"} <= {"other"}


def test_odd_rows(spark):
    assert audited(spark, []) == []
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \n", "en", "b"), (4, "12 34", "en", "b")]
    assert audited(spark, rows) == plain(rows) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    long = [(k, "word " * 200_000 + "x" * 100_000, "en", "ab"[k % 2]) for k in range(4)]
    assert audited(spark, long) == plain(long)


def test_repeated_rows_and_other_columns(spark):
    rows = [(k % 4, "same words here", "en", "abc"[k % 3]) for k in range(12)]
    assert audited(spark, rows) == plain(rows)
    docs = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], "doc_id long, text string, lang string, source string, n int, chunk string, `a.b` int")
    assert sorted(map(tuple, s.audit_sources(docs).collect())) == plain(rows)


def test_shares_of_very_large_counts(spark):
    counts = [0, 9_223_372_034, 9_223_372_035, 9_223_372_036, 3 * 10**12]
    rows = spark.createDataFrame([(n, 10**13, 7) for n in counts], "n long, total long, terms long")
    assert [r[0] for r in rows.select(s._share(s.F.col("n"), "total", "terms")).collect()] == [1 + 10**9 * (n + 1) // (10**13 + 7) for n in counts]
