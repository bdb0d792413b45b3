"""Quality rules: a table of thresholds compiled into one Spark projection.

Each rule bounds the ratio of two measures of a text.  The measures come from built-in Spark
functions over the text's words and lines, so no Python runs and nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.sources.tables import read_table


class Rule(NamedTuple):
    """``low <= measure / per <= high``; a bound of None is open, and a rule holds where ``per`` is 0 or the measure is null."""

    measure: str
    per: str
    low: float | None
    high: float | None


#: Mean word length, symbols per word, share of stop words, share of repeated lines, words per line.
RULES = (
    Rule("word_chars", "n_words", 2.0, 15.0),
    Rule("n_symbols", "n_words", None, 0.1),
    Rule("n_stop_words", "n_words", 0.01, None),
    Rule("n_dup_lines", "n_lines", None, 0.5),
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BLANKS = "[\\x09-\\x0D\\x20]+"
SYMBOLS = "[#*$%&|<>]"

#: Frequent function words by language.
STOP_WORDS = {
    "en": "the be to of and that have with in is it for on as at by this or are from",
    "de": "der die das und ist nicht mit von den ein eine zu auf im für",
    "fr": "le la les des et est une un du dans que pour qui de sur",
    "es": "el los las y en es por con para una del se no su",
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_stop_words", "n_repeat_words")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that the text has twice or more.

    The runs' fingerprints are sorted together with the runs' places, so equal runs
    become neighbours; the places of such neighbours, in order, give the words they cover.
    """
    runs = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, at: F.xxhash64(word, F.get(words, at + 1), F.get(words, at + 2)),
    )
    keys = F.sort_array(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.cast("long").alias("at"))))
    same = lambda a, b: F.coalesce(a["run"] == b["run"], F.lit(False))
    with_keys = lambda sorted_: F.filter(
        sorted_, lambda key, at: same(key, F.get(sorted_, at + 1)) | same(key, F.get(sorted_, at - 1))
    )
    place = lambda found: F.sort_array(F.transform(found, lambda key: key["at"]))
    cover = lambda places: F.aggregate(
        F.transform(places, lambda at, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get(places, k + 1) - at, F.lit(3).cast("long")))),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return _let(keys, lambda k: _let(with_keys(k), lambda found: _let(place(found), cover)))


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _has_stop_words(docs: DataFrame) -> Column:
    """False for rows whose ``lang``, such as ``sv`` or ``pt-BR``, is a language without a list of stop words."""
    if "lang" not in docs.columns:
        return F.lit(True)
    language = F.regexp_extract(F.lower(F.col("lang").cast("string")), "^[a-z]*", 0)
    return F.coalesce(language.isin("", *STOP_WORDS), F.lit(True))


def measure(docs: DataFrame) -> DataFrame:
    """Add the columns named in ``MEASURES``, in place of columns with these names; a null text counts as empty.

    Stop words of all lists are counted; ``n_stop_words`` is null where ``lang`` names a language without one.
    """
    docs = docs.drop(*MEASURES)
    stop_words = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x09-\\x0D\\x20]"))
    measured = lambda words, lines: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.size(lines).cast("long").alias("n_lines"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.when(_has_stop_words(docs), F.size(F.filter(words, lambda word: F.lower(word).isin(stop_words)))).cast("long").alias("n_stop_words"),
        _repeated_words(words).alias("n_repeat_words"),
    )
    words = F.array_remove(F.split(text, BLANKS), "")
    found = _let(words, lambda w: _let(lines, lambda ls: measured(w, ls)))
    kept = [F.col(f"`{name}`") for name in docs.columns]
    return docs.select(*kept, F.inline(F.array(found)))


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One boolean expression that is true where every rule holds."""
    checks = []
    for rule in rules:
        value, per = F.col(rule.measure), F.col(rule.per)
        if rule.low is not None:
            checks.append(value.isNull() | (per == 0) | (value >= rule.low * per))
        if rule.high is not None:
            checks.append(value.isNull() | (per == 0) | (value <= rule.high * per))
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to each row.

    ``base_failed`` marks texts of under 50 words and texts where runs of three words that occur
    twice or more hold over half of the words.  ``kept`` needs a text to pass that and every rule.
    Null and empty texts have no words and fail; repeated rows are judged alike; columns that bear
    the names of results are replaced.
    """
    measured = measure(docs.drop("base_failed", "kept"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & compile_rules(rules))


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge_quality(read_table(spark, root, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", *MEASURES, "base_failed", "kept")
