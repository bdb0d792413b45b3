"""Group the spellings of words that differ by one letter, and find the form that each goes back to.

The vocabulary is a trie held as a table of edges.  A frontier of (word, position, node, edits) moves
down it by joins, one level of branches at a time; an edit is spent where the word's own path and
another branch part, and states that reach the end of a branch name a neighbour.

One edit leaves either the first or the second half of a word alone.  So each word is entered twice,
as it stands and back to front, and is followed only from the node at its middle, where few words
share a node.  Edges hold all letters up to the next branch, which keeps the number of levels small
even for very long words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.session import new_run_dir

MIN_LETTERS = 5
MIN_COUNT = 3
#: How many times as frequent a neighbour has to be to count as the form of a word.
MORE = 2

#: ASCII letters and the upper half of Latin-1.
LETTER = r"[A-Za-zÀ-ÿ]"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Closes every word in the trie; no letter.
END = "$"


def word_runs(docs: DataFrame, least: int = MIN_LETTERS) -> DataFrame:
    """``doc_id, word``: every run of at least ``least`` letters in the texts, with A-Z as a-z."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(f"{LETTER}{{{least},}}"), 0)).alias("run"))
    plain = F.octet_length("run") == F.length("run")
    return runs.select("doc_id", F.when(plain, F.lower("run")).otherwise(F.translate("run", CAPITALS, SMALL)).alias("word"))


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _part(text: str, start: Column | int, length: Column) -> Column:
    """``length`` letters of ``text`` after the first ``start``."""
    return F.substring(F.col(text), F.lit(start) + 1 if isinstance(start, int) else start + 1, length)


def _node(length: Column) -> Column:
    return F.xxhash64("back", F.left("text", length))


def _paths(words: DataFrame) -> DataFrame:
    """Each word both ways, at every node from its middle on where it meets other words: ``back, text, position, node``."""
    ways = words.select("word", F.explode(F.array(F.lit(0), F.lit(1))).alias("back"))
    text = F.concat(F.when(F.col("back") == 0, F.col("word")).otherwise(F.reverse("word")), F.lit(END))
    middle = F.floor((F.length("word") + F.col("back")) / 2).cast("int")
    steps = ways.select("back", text.alias("text"), F.explode(F.sequence(middle, F.length("word"))).alias("position"))
    steps = steps.withColumn("node", _node(F.col("position")))
    letter = _part("text", F.col("position"), F.lit(1))
    forks = steps.groupBy("node").agg(F.min(letter).alias("low"), F.max(letter).alias("high")).where("low < high")
    return steps.join(forks.select("node"), "node", "left_semi").select("back", "text", "position", "node")


def _edges(paths: DataFrame) -> DataFrame:
    """The trie: from ``node`` by ``letters`` to ``child``, or to the end of the word ``leaf``."""
    after = F.lead("position").over(Window.partitionBy("back", "text").orderBy("position"))
    ends = paths.withColumn("after", after)
    letters = _part("text", F.col("position"), F.coalesce(F.col("after"), F.length("text")) - F.col("position"))
    leaf = F.when(F.col("after").isNull(), F.col("text"))
    child = F.when(F.col("after").isNotNull(), _node(F.col("after")))
    named = ends.select("node", letters.alias("letters"), child.alias("child"), leaf.alias("leaf"))
    return named.groupBy("node", "letters").agg(F.max("child").alias("child"), F.max("leaf").alias("leaf")).withColumn("letter", F.left("letters", F.lit(1)))


def _moved(back: str, text: str, position: Column) -> list[Column]:
    return [F.col(back), F.col(text), position.cast("int").alias("position"), F.col("child").alias("node"), F.lit(1).alias("edits"), F.col("leaf")]


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """``word, near``: both ways round, each two of ``words`` that one inserted, deleted or replaced letter tells apart.

    ``words`` holds distinct words in a column ``word``.  The states of each level are written to ``folder``.
    """
    paths = _stored(_paths(words), f"{folder}/paths")
    edges = _stored(_edges(paths), f"{folder}/edges")
    at, size = F.col("position"), F.length("letters")
    own, following = _part("text", at, F.lit(1)), _part("text", at + 1, F.lit(1))
    start = paths.withColumn("own", own).where(F.col("own") != END).withColumn("letter", following)

    # a replaced letter is found from the word with the smaller one, a deleted letter from the longer word
    same_rest = _part("text", at + 1, size - 1) == F.substring("letters", F.lit(2), size - 1)
    replaced = start.drop("letter").join(edges, "node").where((F.col("letter") > F.col("own")) & same_rest)
    deleted = start.join(edges, ["node", "letter"]).where((F.col("letter") != F.col("own")) & (_part("text", at + 1, size) == F.col("letters")))
    frontier = replaced.select(*_moved("back", "text", at + size)).union(deleted.select(*_moved("back", "text", at + 1 + size)))
    levels = []
    while True:
        levels.append(_stored(frontier, f"{folder}/level-{len(levels)}"))
        open_ = levels[-1].where("leaf is null").drop("leaf")
        if open_.isEmpty():
            break
        ahead = open_.withColumn("letter", own).join(edges, ["node", "letter"]).where(_part("text", at, size) == F.col("letters"))
        frontier = ahead.select(*_moved("back", "text", at + size))

    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    word = lambda name: F.when(F.col("back") == 0, F.rtrim(F.col(name), F.lit(END))).otherwise(F.reverse(F.rtrim(F.col(name), F.lit(END)))).alias(name)
    pairs = found.where("leaf is not null").select(word("text"), word("leaf")).distinct().where(F.levenshtein("text", "leaf", 1) == 1)
    return pairs.select(F.explode(F.array(F.struct(F.col("text").alias("word"), F.col("leaf").alias("near")), F.struct(F.col("leaf").alias("word"), F.col("text").alias("near")))).alias("pair")).select("pair.*")


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """Follow each word's form to the last one.  Every round doubles the steps taken, and counts at least
    double with each step, so there are few rounds."""
    roots, rounds = _stored(forms.select("word", F.col("form").alias("root")), f"{folder}/roots-0"), 0
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        rounds += 1
        roots = _stored(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")), f"{folder}/roots-{rounds}")


def group_spellings(occurrences: DataFrame, least_letters: int = MIN_LETTERS, least_count: int = MIN_COUNT) -> DataFrame:
    """Each word of ``occurrences`` (column ``word``, a row for each use) with its neighbours and the form it goes back to.

    The result has ``word``, ``form``, ``root``, ``n`` (uses), ``n_near`` (neighbours) and ``form_n``.  Words have at
    least ``least_letters`` letters and ``least_count`` uses.  ``form`` is the most frequent neighbour, the
    first in code-point order among equals, if it is ``MORE`` times as frequent as the word, else null.
    ``root`` is where forms lead in the end: the word itself if it has none.

    Null words are left out, an empty table gives an empty result, and other columns are not read.
    """
    folder = new_run_dir(occurrences.sparkSession, "spelling")
    counts = occurrences.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)
    words = _stored(counts, f"{folder}/words")
    near = near_words(words, folder).join(words.withColumnsRenamed({"word": "near", "n": "near_n"}), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    ranked = words.join(best, "word", "left")
    chosen = -F.col("best.less") >= MORE * F.col("n")
    formed = _stored(ranked.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(chosen, F.col("best.near")).alias("form"), F.when(chosen, -F.col("best.less")).alias("form_n")), f"{folder}/forms")
    roots = _roots(formed.where("form is not null"), folder)
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
