"""Toxicity scores from gradient-boosted trees over dense text features, with isotonic calibration.

A bounded sample of labelled rows is split three ways: one part teaches a lexicon of words and
word beginnings that toxic texts use, one the trees, one the calibration.  Every text is then
scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.words import LETTERS, NON_ALPHANUMERIC, Words, covered, slices, span_hashes
from tablecraft.session import ensure_checkpoint_dir
from tablecraft.sources.tables import read_table

SAMPLE_ROWS = 20_000
LEXICON_TERMS = 5_000
MIN_TEXTS = 3
MIN_ODDS = 2.0
THRESHOLD = 0.7

#: Common insults.
INSULTS = "idiot idiots stupid moron morons loser losers trash scum pathetic worthless disgusting clown dumb jerk fool".split()

#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your youre u du dich dir dein ihr euch tu te toi ton vous votre tú ti usted vosotros".split()
NEAR_WORDS = 5
STEM_BYTES = 5

FEATURES = ("insults", "terms", "stems", "strongest", "distinct", "near_you", "capitals", "punctuation", "obfuscated", "length")
FEATURE_DDL = "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(Words.of(pa.array(words, pa.string()), NON_ALPHANUMERIC, lower=True).hashes)


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words and of their first letters."""
    return words.hashes, span_hashes(LETTERS[words.data], words.starts, np.minimum(words.starts + STEM_BYTES, words.ends)) ^ np.uint64(1)


def _text_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each text, with its label."""
    for batch in batches:
        for rows in slices(batch):
            words = Words.of(rows["text"], NON_ALPHANUMERIC, lower=True)
            found = np.concatenate(_terms(words))
            texts = np.tile(words.texts_of_words(), 2)
            order = np.lexsort((found, texts))
            found, texts = found[order], texts[order]
            new = np.ones(len(found), bool)
            new[1:] = (found[1:] != found[:-1]) | (texts[1:] != texts[:-1])
            label = rows["toxic"].take(pa.array(texts[new]))
            yield pa.RecordBatch.from_arrays([pa.array(found[new].view(np.int64)), label], ["term", "toxic"])


def _features(batches: Iterator[pa.RecordBatch], terms: np.ndarray, odds: np.ndarray) -> Iterator[pa.RecordBatch]:
    insults, second = _hashes(INSULTS), _hashes(SECOND_PERSON)
    marks, digits = np.zeros(256, bool), np.zeros(256, bool)
    marks[list(b"!?")] = True
    digits[0x30:0x3A] = True
    symbols = np.zeros(256, bool)
    symbols[list(b"*@$#_")] = True

    def weights(found: np.ndarray) -> np.ndarray:
        if not len(terms):
            return np.zeros(len(found))
        at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        return np.where(terms[at] == found, odds[at], 0.0)

    for batch in batches:
        for rows in slices(batch):
            words = Words.of(rows["text"], NON_ALPHANUMERIC, lower=True)
            raw = Words.of(rows["text"])
            first, of = words.first, words.texts_of_words()
            total = lambda values, first=first: np.diff(np.append(0.0, np.cumsum(values))[first])
            n = np.maximum(words.counts(), 1)
            size = np.maximum(np.diff(raw.offsets), 1)
            whole, stems = (weights(x) for x in _terms(words))
            known = np.isin(words.hashes, insults)
            hits = np.flatnonzero(known | (whole > 0) | (stems > 0))
            you = np.flatnonzero(np.isin(words.hashes, second))
            near = covered(len(of), np.maximum(you - NEAR_WORDS, first[of[you]]), np.minimum(you + NEAR_WORDS + 1, first[of[you] + 1]))
            strongest = np.zeros(len(n))
            np.maximum.at(strongest, of[hits], np.maximum(whole, stems)[hits])
            pairs = np.unique(of[hits].astype(np.uint64) << np.uint64(40) | words.hashes[hits] >> np.uint64(24))
            distinct = np.bincount((pairs >> np.uint64(40)).astype(np.int64), minlength=len(n))
            inside = lambda flags: np.append(0, np.cumsum(flags[raw.data]))
            n_digits, n_symbols = inside(digits), inside(symbols)
            mid, end = raw.starts + 1, np.maximum(raw.ends - 1, raw.starts + 1)
            letters = (raw.ends - raw.starts) - (n_digits[raw.ends] - n_digits[raw.starts]) - (n_symbols[raw.ends] - n_symbols[raw.starts])
            masked = (letters >= 2) & ((n_digits[end] - n_digits[mid]) + (n_symbols[end] - n_symbols[mid]) > 0)
            upper = np.diff(np.append(0, np.cumsum((raw.data >= 0x41) & (raw.data <= 0x5A)))[raw.offsets])
            loud = np.diff(inside(marks)[raw.offsets])
            hit = np.zeros(len(of))
            hit[hits] = 1.0
            columns = [
                total(known) / n, total(whole) / n, total(stems) / n, strongest, distinct, total(hit * near) / n, upper / size, loud / size,
                np.diff(np.append(0, np.cumsum(masked))[raw.first]) / n, np.log1p(words.counts()),
            ]
            yield pa.RecordBatch.from_arrays([rows["doc_id"], *(pa.array(x.astype(np.float64)) for x in columns)], ["doc_id", *FEATURES])


def _learn_lexicon(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The terms that most favour toxic texts, at most ``LEXICON_TERMS``, in order, and their log odds."""
    n = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    terms = texts.select("text", "toxic").mapInArrow(_text_terms, "term long, toxic int").groupBy("term")
    counted = terms.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).where(F.col("bad") >= MIN_TEXTS)
    odds = F.log((F.col("bad") + 0.5) / (n.get(1, 0) + 1)) - F.log((F.col("good") + 0.5) / (n.get(0, 0) + 1))
    best = counted.select("term", "bad", odds.alias("odds")).where(F.col("odds") >= MIN_ODDS).orderBy(F.desc(F.col("odds") * F.log("bad")), "term").limit(LEXICON_TERMS).collect()
    found = np.array([r.term for r in best], np.int64).view(np.uint64)
    order = np.argsort(found)
    return found[order], np.array([r.odds for r in best], np.float64)[order]


def score_toxicity(docs: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each row of ``docs``, learnt from ``labelled`` (``doc_id``, ``toxic``).

    At most ``sample_rows`` labelled rows, chosen by a hash of their id, are used to fit; rows without
    a label are left out.  Only texts enter a score.  Null and empty texts are scored like any other.
    If the sample has no toxic or no clean text, every score is the share of toxic rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labelled.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    chosen = known.withColumn("turn", F.xxhash64("doc_id")).orderBy("turn", "doc_id").limit(sample_rows)
    sample = texts.join(F.broadcast(chosen), "doc_id").withColumn("fold", F.pmod("turn", F.lit(10))).checkpoint()
    terms, odds = _learn_lexicon(sample.where("fold < 4"))
    features = lambda rows: rows.select("doc_id", "text").mapInArrow(lambda batches: _features(batches, terms, odds), FEATURE_DDL)
    share = {r.fold: r for r in sample.groupBy((F.when(F.col("fold") < 4, 0).when(F.col("fold") < 8, 1).otherwise(2)).alias("fold")).agg(F.avg("toxic").alias("toxic")).collect()}
    parts = [share[k].toxic if k in share else 0.0 for k in (1, 2)]
    if not all(0 < x < 1 for x in parts):
        overall = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return texts.select("doc_id", F.lit(float(overall)).alias("score"))

    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    measured = features(sample).join(sample.select("doc_id", "toxic", "fold"), "doc_id").checkpoint()
    ready = vectors.transform(measured).withColumn("label", F.col("toxic").cast("double"))
    trees = GBTClassifier(maxIter=20, maxDepth=4, seed=1, stepSize=0.2).fit(ready.where("fold between 4 and 7"))
    chance = vector_to_array("probability")[1]
    raw = lambda rows: trees.transform(rows).withColumn("chance", chance)
    steps = IsotonicRegression(featuresCol="chance", labelCol="label").fit(raw(ready.where("fold >= 8")).drop("prediction"))
    scored = steps.transform(raw(vectors.transform(features(texts))).drop("prediction"))
    return scored.select("doc_id", (0.99 * F.col("prediction") + 0.01 * F.col("chance")).alias("score"))


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document; rows whose id has a CRC-32 remainder of 1 by 3 are held out from learning."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    scores = score_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
