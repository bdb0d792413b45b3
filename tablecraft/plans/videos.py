"""Short videos and their creators: engagement by tag, keyword extracts, posting gaps,
follower tiles and creator summaries.

Inputs: ``videos(video_date, video_id, user_id, video_caption, vv, likes, shares, comments,
category)`` where ``vv`` is views, ``user_id`` the author and ``category`` tags joined by
'_'; repeated lines are exact copies.  ``creators(creator_id, follower, followed)`` has one
row per creator.

Scale notes: a few authors own a large share of the videos.  Per-author work is done on
aggregates (per author, or per author and day) and joined back, so no author's raw rows
meet in one window partition; joins that still see a hot author rely on adaptive skew-join
splitting.  Global orderings (follower tiles, the engagement ranking) use the range-shuffle
operator in :mod:`tablecraft.operators.ranking` instead of a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.dates import parse_day, slash_to_dash
from tablecraft.functions.numbers import percent_label
from tablecraft.operators.ranking import global_positions, tile_of, top_k_per_group
from tablecraft.operators.reshape import expand_counts, weighted_entries
from tablecraft.sources import catalog
from tablecraft.sources.tables import read_table
from tablecraft.sources.text import read_delimited, write_delimited
from tablecraft.session import new_name, new_run_dir

VIDEO_SCHEMA = (
    "video_date string, video_id string, user_id string, video_caption string, vv bigint, likes bigint, "
    "shares bigint, comments bigint, category string"
)
CREATOR_SCHEMA = "creator_id string, follower bigint, followed bigint"
VIDEO_COLUMNS = ["video_date", "video_id", "user_id", "video_caption", "vv", "likes", "shares", "comments", "category"]

# DuckDB form of parse_day over video_date
_DAY_SQL = (
    "CASE WHEN regexp_full_match(trim(replace(video_date, '/', '-')), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN try_cast(trim(replace(video_date, '/', '-')) AS DATE) END"
)
_DATED_SQL = f"SELECT *, {_DAY_SQL} AS day FROM videos"


def _label_sql(x: str) -> str:
    """DuckDB form of percent_label."""
    fixed = f"CAST(CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({fixed}, '0+$', ''), '\\.$', '.0') || '%'"


def tags(category) -> F.Column:
    """The '_' pieces of a category string, empty pieces kept; NULL for a NULL category."""
    return F.split(category, "_", -1)


# ---------------------------------------------------------------- loading

VIDEO_TABLES_LOAD_SQL = f"""
SELECT video_date, video_id, user_id, video_caption, vv, likes, shares, comments, category, day AS video_day,
       coalesce(user_id IN (SELECT creator_id FROM creators), false) AS has_creator
FROM ({_DATED_SQL})
"""


def with_video_day(videos: DataFrame) -> DataFrame:
    return videos.withColumn("video_day", parse_day("video_date"))


def load_video_tables(spark: SparkSession, videos: DataFrame, creators: DataFrame, database: str) -> DataFrame:
    """Replace the video and creator tables of ``database`` and return the loaded videos.

    The result adds ``video_day`` (the parsed date, NULL when unreadable) and
    ``has_creator``; rows with an unreadable date or an unknown author are also stored in
    ``<database>.video_issues``.
    """
    catalog.save_tables({f"{database}.video": videos.select(*VIDEO_COLUMNS),
                         f"{database}.creator": creators.select("creator_id", "follower", "followed")})
    stored = spark.table(f"{database}.video")
    ids = spark.table(f"{database}.creator").select(F.col("creator_id").alias("_cid")).distinct()
    loaded = (
        with_video_day(stored)
        .join(ids, F.col("user_id") == F.col("_cid"), "left")
        .withColumn("has_creator", F.col("_cid").isNotNull())
        .drop("_cid")
    )
    issues = loaded.filter(F.col("video_day").isNull() | ~F.col("has_creator"))
    catalog.save_table(issues, f"{database}.video_issues")
    return loaded


def run_video_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the video and creator tables of a new video database; return the loaded videos."""
    database, _ = catalog.scratch_database(spark, "video")
    return load_video_tables(spark, read_table(spark, root, "videos", VIDEO_SCHEMA),
                             read_table(spark, root, "creators", CREATOR_SCHEMA), database)


# ---------------------------------------------------------------- engagement by tag

TAG_ENGAGEMENT_SQL = f"""
WITH r AS (
  SELECT unnest(string_split(category, '_')) AS tag,
         CASE WHEN vv IS NULL OR vv = 0 THEN NULL
              ELSE CAST(coalesce(likes, 0) + coalesce(comments, 0) + coalesce(shares, 0) AS DOUBLE) / vv END AS rate
  FROM ({_DATED_SQL})
  WHERE day >= DATE '2021-10-01' AND day < DATE '2022-01-01' AND category IS NOT NULL),
m AS (SELECT tag AS category, avg(rate) AS mean_rate FROM r GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY mean_rate DESC NULLS LAST, category) AS INTEGER) AS pos, category,
       {_label_sql('mean_rate * 100')} AS engagement_rate, mean_rate
FROM m
"""


def tag_engagement(videos: DataFrame, start: str = "2021-10-01", end: str = "2022-01-01") -> DataFrame:
    """Per tag, the mean engagement rate of videos posted in ``[start, end)``.

    A video's rate is (likes + comments + shares) / views, NULL counters counting 0 and
    zero or NULL views giving no rate.  Each tag occurrence counts the video once more.
    ``engagement_rate`` is the mean as a percentage label; ``pos`` ranks tags by mean
    (highest first, then tag).
    """
    day = parse_day("video_date")
    engaged = F.coalesce("likes", F.lit(0)) + F.coalesce("comments", F.lit(0)) + F.coalesce("shares", F.lit(0))
    rate = F.try_divide(engaged.cast("double"), F.when(F.col("vv") != 0, F.col("vv")))
    rows = videos.filter((day >= F.lit(start).cast("date")) & (day < F.lit(end).cast("date"))).select(
        F.explode(tags(F.col("category"))).alias("category"), rate.alias("rate")
    )
    means = rows.groupBy("category").agg(F.avg("rate").alias("mean_rate"))
    ranked = global_positions(means, [F.desc_nulls_last("mean_rate"), F.asc("category")], out="pos")
    return ranked.select(
        F.col("pos").cast("int"), "category", percent_label(F.col("mean_rate") * 100).alias("engagement_rate"),
        "mean_rate",
    )


def run_tag_engagement(spark: SparkSession, root: str) -> DataFrame:
    return tag_engagement(read_table(spark, root, "videos"))


# ---------------------------------------------------------------- keyword videos

KEYWORD_VIDEO_EXTRACT_SQL = """
SELECT v.video_id, v.user_id, v.vv, v.video_caption, c.follower, replace(v.video_date, '/', '-') AS video_date
FROM videos v JOIN creators c ON v.user_id = c.creator_id
WHERE contains(lower(v.video_caption), 'food')
"""


def keyword_videos(videos: DataFrame, creators: DataFrame, word: str = "food") -> DataFrame:
    """Videos whose lower-cased caption contains ``word``, with their author's followers.

    Tags are not read.  Videos whose author has no creator row are dropped.  The date stays
    text with '/' replaced by '-'.
    """
    hits = videos.filter(F.lower("video_caption").contains(word))
    joined = hits.join(creators.select("creator_id", "follower"), F.col("user_id") == F.col("creator_id"))
    return joined.select("video_id", "user_id", "vv", "video_caption", "follower",
                         slash_to_dash("video_date").alias("video_date"))


def keyword_video_extract(spark: SparkSession, videos: DataFrame, creators: DataFrame, table: str,
                          word: str = "food") -> DataFrame:
    """Replace ``table`` with :func:`keyword_videos` and return the stored rows."""
    catalog.save_table(keyword_videos(videos, creators, word), table)
    return spark.table(table)


def run_keyword_video_extract(spark: SparkSession, root: str) -> DataFrame:
    database, _ = catalog.scratch_database(spark, "keyword")
    return keyword_video_extract(spark, read_table(spark, root, "videos"), read_table(spark, root, "creators"),
                                 f"{database}.keyword_video")


DELIMITED_EXPORT_SQL = f"""
SELECT * FROM ({KEYWORD_VIDEO_EXTRACT_SQL}) k
WHERE NOT coalesce(
  contains(video_id, ',') OR contains(user_id, ',') OR contains(video_caption, ',') OR contains(video_date, ',')
  OR regexp_matches(video_id, '[\\n\\r]') OR regexp_matches(user_id, '[\\n\\r]')
  OR regexp_matches(video_caption, '[\\n\\r]') OR regexp_matches(video_date, '[\\n\\r]')
  OR video_id = '\\N' OR user_id = '\\N' OR video_caption = '\\N' OR video_date = '\\N', false)
"""


def delimited_export(spark: SparkSession, rows: DataFrame, folder: str, sep: str = ",") -> DataFrame:
    """Write ``rows`` as headerless delimited text and read the folder back with their schema.

    Rows that plain delimited text cannot hold are written to ``<folder>/rejected`` (as
    Parquet) instead.  ``folder`` must be new: nothing already there is replaced.
    """
    rejected = write_delimited(rows, f"{folder}/lines", sep)
    rejected.write.parquet(f"{folder}/rejected")
    return read_delimited(spark, f"{folder}/lines", rows.schema, sep)


def run_delimited_export(spark: SparkSession, root: str) -> DataFrame:
    rows = keyword_videos(read_table(spark, root, "videos"), read_table(spark, root, "creators"))
    return delimited_export(spark, rows, new_run_dir(spark, "delimited_export"))


# ---------------------------------------------------------------- posting gaps

RAPID_POSTS_SQL = f"""
SELECT user_id, video_id, video_date, prev_video_date FROM (
  SELECT user_id, video_id, day AS video_date,
         lag(day) OVER (PARTITION BY user_id ORDER BY day, video_id) AS prev_video_date
  FROM ({_DATED_SQL}) WHERE day IS NOT NULL)
WHERE prev_video_date IS NOT NULL AND video_date - prev_video_date <= 14
"""


def rapid_posts(videos: DataFrame, max_gap: int = 14) -> DataFrame:
    """Each video posted at most ``max_gap`` days after its author's previous video.

    Within an author, videos are ordered by date, then video id.  Only the first video of
    an (author, day) follows another day; every other video of that day, and every further
    copy of a repeated line, follows a video of the same day.  So the work is done on
    counts per (author, day, video) and per (author, day), and expanded back to rows.
    """
    dated = videos.select("user_id", "video_id", parse_day("video_date").alias("video_date")).filter(
        F.col("video_date").isNotNull()
    )
    per_video = dated.groupBy("user_id", "video_date", "video_id").agg(F.count(F.lit(1)).alias("n"))
    per_day = per_video.groupBy("user_id", "video_date").agg(F.min("video_id").alias("_first_vid"))
    per_day = per_day.withColumn(
        "_prev_day", F.lag("video_date").over(Window.partitionBy("user_id").orderBy("video_date"))
    )
    a, b = per_video.alias("a"), per_day.alias("b")
    joined = a.join(b, F.col("a.user_id").eqNullSafe(F.col("b.user_id")) & (F.col("a.video_date") == F.col("b.video_date")))
    first = (F.col("a.video_id") == F.col("_first_vid")).cast("int")
    entries = weighted_entries(
        ({"prev_video_date": F.col("_prev_day")}, first),
        ({"prev_video_date": F.col("a.video_date")}, F.col("n") - first),
    )
    rows = joined.select(F.col("a.user_id").alias("user_id"), F.col("a.video_id").alias("video_id"),
                         F.col("a.video_date").alias("video_date"), F.explode(entries).alias("_e"))
    rows = rows.select("user_id", "video_id", "video_date", "_e.prev_video_date", "_e._n").filter(
        F.datediff("video_date", "prev_video_date") <= max_gap
    )
    return expand_counts(rows, "_n")


def run_rapid_posts(spark: SparkSession, root: str) -> DataFrame:
    return rapid_posts(read_table(spark, root, "videos"))


# ---------------------------------------------------------------- follower tiles

CREATOR_FOLLOWER_TILES_SQL = """
SELECT creator_id, follower, CAST(ntile(5) OVER (ORDER BY follower DESC NULLS LAST, creator_id) AS INTEGER) AS tile
FROM creators
"""

def _follower_order() -> list:
    return [F.desc_nulls_last("follower"), F.asc("creator_id")]


def creator_follower_tiles(creators: DataFrame, tiles: int = 5) -> DataFrame:
    """All creators split into ``tiles`` near-equal tiles by followers, highest first.

    Equivalent to ``NTILE(tiles) OVER (ORDER BY follower DESC NULLS LAST, creator_id)``
    but computed with a range shuffle rather than in one task.
    """
    ranked = global_positions(creators, _follower_order(), out="_pos", total_out="_n")
    return ranked.select("creator_id", "follower", tile_of(F.col("_pos"), F.col("_n"), tiles).alias("tile"))


def run_creator_follower_tiles(spark: SparkSession, root: str) -> DataFrame:
    return creator_follower_tiles(read_table(spark, root, "creators"))


TOP_CREATOR_QUALITY_SQL = f"""
WITH t AS (SELECT creator_id, ntile(5) OVER (ORDER BY follower DESC NULLS LAST, creator_id) AS tile FROM creators),
a AS (SELECT user_id, CAST(round(CAST(avg(likes) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_likes FROM videos GROUP BY user_id)
SELECT v.video_id, v.user_id, v.day AS video_date, a.avg_likes
FROM ({_DATED_SQL}) v JOIN t ON v.user_id = t.creator_id AND t.tile = 1 JOIN a ON a.user_id = v.user_id
"""


def top_creator_quality(videos: DataFrame, creators: DataFrame, tiles: int = 5) -> DataFrame:
    """Videos of creators in the top follower tile, each with its author's mean likes.

    The top tile is the first ceil(N / tiles) creators in follower order.  Mean likes are
    taken over all of the author's video rows and rounded to 2 places.  The small per-author
    tables are joined first, so the videos are joined once.
    """
    ranked = global_positions(creators.select("creator_id", "follower"), _follower_order(), out="_pos",
                              total_out="_n")
    top = ranked.filter(F.col("_pos") <= F.ceil(F.col("_n") / tiles)).select("creator_id")
    likes = videos.groupBy("user_id").agg(F.round(F.avg("likes"), 2).alias("avg_likes"))
    top_likes = likes.join(top, F.col("user_id") == F.col("creator_id")).select(
        F.col("user_id").alias("_author"), "avg_likes")
    joined = videos.join(top_likes, F.col("user_id") == F.col("_author"))
    return joined.select("video_id", "user_id", parse_day("video_date").alias("video_date"), "avg_likes")


def run_top_creator_quality(spark: SparkSession, root: str) -> DataFrame:
    return top_creator_quality(read_table(spark, root, "videos"), read_table(spark, root, "creators"))


# ---------------------------------------------------------------- tags

VIDEO_TAG_EXPLODE_SQL = """
SELECT video_id, user_id, CAST(pos - 1 AS INTEGER) AS pos, tag FROM (
  SELECT video_id, user_id, unnest(string_split(category, '_')) AS tag,
         unnest(generate_series(1, len(string_split(category, '_')))) AS pos
  FROM videos WHERE category IS NOT NULL)
"""


def video_tag_explode(videos: DataFrame) -> DataFrame:
    """One row per tag occurrence with its 0-based position; an empty category is one '' tag."""
    return videos.select("video_id", "user_id", F.posexplode(tags(F.col("category"))).alias("pos", "tag"))


def run_video_tag_explode(spark: SparkSession, root: str) -> DataFrame:
    return video_tag_explode(read_table(spark, root, "videos"))


QUARTER_TAG_COUNTS_UNION_SQL = f"""
SELECT unnest(string_split(category, '_')) AS tag, '2021Q4' AS quarter FROM ({_DATED_SQL})
  WHERE day BETWEEN DATE '2021-10-01' AND DATE '2021-12-31' AND category IS NOT NULL
UNION
SELECT unnest(string_split(category, '_')) AS tag, '2022Q1' AS quarter FROM ({_DATED_SQL})
  WHERE day BETWEEN DATE '2022-01-01' AND DATE '2022-03-31' AND category IS NOT NULL
"""


def tag_quarters(videos: DataFrame, start: str, end: str, label: str) -> DataFrame:
    """Distinct tags of videos dated in ``[start, end]`` (inclusive), labelled ``label``."""
    day = parse_day("video_date")
    return videos.filter(day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))).select(
        F.explode(tags(F.col("category"))).alias("tag"), F.lit(label).alias("quarter")
    )


def quarter_tag_counts_union(videos: DataFrame) -> DataFrame:
    """Distinct (tag, quarter) pairs of 2021 Q4 and 2022 Q1 combined without duplicates."""
    q4 = tag_quarters(videos, "2021-10-01", "2021-12-31", "2021Q4")
    q1 = tag_quarters(videos, "2022-01-01", "2022-03-31", "2022Q1")
    return q4.union(q1).distinct()


def run_quarter_tag_counts_union(spark: SparkSession, root: str) -> DataFrame:
    return quarter_tag_counts_union(read_table(spark, root, "videos"))


VIDEO_KEYWORD_TAG_MISMATCH_SQL = """
SELECT video_id, user_id, has_tag, in_caption FROM (
  SELECT DISTINCT video_id, user_id, coalesce(list_contains(string_split(category, '_'), 'food'), false) AS has_tag,
         coalesce(contains(lower(video_caption), 'food'), false) AS in_caption
  FROM videos)
WHERE has_tag <> in_caption
"""


def video_keyword_tag_mismatch(videos: DataFrame, word: str = "food") -> DataFrame:
    """Videos tagged ``word`` whose caption never mentions it, and the reverse."""
    distinct = videos.dropDuplicates(["video_id"])
    flagged = distinct.select(
        "video_id", "user_id",
        F.coalesce(F.array_contains(tags(F.col("category")), word), F.lit(False)).alias("has_tag"),
        F.coalesce(F.lower("video_caption").contains(word), F.lit(False)).alias("in_caption"),
    )
    return flagged.filter(F.col("has_tag") != F.col("in_caption"))


def run_video_keyword_tag_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return video_keyword_tag_mismatch(read_table(spark, root, "videos"))


CAPTION_TEXT_FEATURES_SQL = """
SELECT DISTINCT video_id, CAST(length(video_caption) AS INTEGER) AS caption_chars,
       CAST(len(list_filter(string_split(video_caption, ' '), lambda x: x <> '')) AS INTEGER) AS words,
       list_filter(string_split(video_caption, ' '), lambda x: x <> '')[1] AS first_word
FROM videos
"""


def caption_text_features(videos: DataFrame) -> DataFrame:
    """Per distinct video: caption length in characters, word count and first word.

    Words are the non-empty pieces of the caption split at ' '.  A NULL caption gives NULL
    in all three columns.
    """
    words = F.filter(F.split("video_caption", " ", -1), lambda w: w != "")
    known = F.col("video_caption").isNotNull()
    return videos.dropDuplicates(["video_id"]).select(
        "video_id",
        F.length("video_caption").alias("caption_chars"),
        F.when(known, F.size(words)).alias("words"),
        F.get(words, 0).alias("first_word"),
    )


def run_caption_text_features(spark: SparkSession, root: str) -> DataFrame:
    return caption_text_features(read_table(spark, root, "videos"))


TAG_MONTHLY_TREND_SQL = f"""
WITH v AS (SELECT DISTINCT video_id, date_trunc('month', day)::DATE AS month, category, vv FROM ({_DATED_SQL})
           WHERE day IS NOT NULL),
t AS (SELECT month, tag, count(*) AS videos, CAST(sum(vv) AS BIGINT) AS views
      FROM (SELECT month, vv, unnest(list_distinct(string_split(category, '_'))) AS tag FROM v) GROUP BY month, tag)
SELECT strftime(t.month, '%Y-%m') AS month, t.tag, t.videos, t.views, coalesce(p.videos, 0) AS prev_videos,
       CAST(rank() OVER (PARTITION BY t.month ORDER BY t.videos DESC) AS INTEGER) AS month_rank
FROM t LEFT JOIN t p ON p.tag = t.tag AND p.month = t.month - INTERVAL 1 MONTH
"""

#: Views of the monthly trend; each reads the ones before it.
TREND_VIEWS = {
    "video_tags": "SELECT month, vv, explode(array_distinct(split(category, '_'))) AS tag FROM {database}.dated_videos",
    "tag_months": "SELECT month, tag, count(*) AS videos, sum(vv) AS views FROM {database}.video_tags GROUP BY month, tag",
    # tags of one month with equally many videos share a rank, so only the different numbers are put in order
    "month_ranks": """
        SELECT month, videos, coalesce(sum(count(*)) OVER (PARTITION BY month ORDER BY videos DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS month_rank
        FROM {database}.tag_months GROUP BY month, videos""",
    "tag_trend": """
        SELECT date_format(t.month, 'yyyy-MM') AS month, t.tag, t.videos, t.views,
               coalesce(p.videos, 0) AS prev_videos, CAST(r.month_rank AS INT) AS month_rank
        FROM {database}.tag_months t JOIN {database}.month_ranks r ON r.month = t.month AND r.videos = t.videos
        LEFT JOIN {database}.tag_months p ON p.tag = t.tag AND p.month = add_months(t.month, -1)""",
}


def tag_monthly_trend(spark: SparkSession, videos: DataFrame, database: str) -> DataFrame:
    """Videos, views and rank of each tag per month, beside the month before, stored as ``<database>.monthly_trend``.

    The steps are catalog views that read one another and are gone afterwards.  Copies of a
    video are removed without moving its caption.
    """
    month = F.trunc(parse_day("video_date"), "month")
    dated = videos.select("video_id", month.alias("month"), "category", "vv").filter("month IS NOT NULL").distinct()
    catalog.save_table(dated, f"{database}.dated_videos")
    return catalog.result_through_views(spark, database, TREND_VIEWS, "monthly_trend")


def run_tag_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    database, _ = catalog.scratch_database(spark, "trend")
    return tag_monthly_trend(spark, read_table(spark, root, "videos"), database)


TAG_CAPTION_WORDS_SQL = """
WITH v AS (SELECT DISTINCT video_id, category, video_caption FROM videos),
g AS (SELECT video_id, unnest(list_distinct(string_split(category, '_'))) AS tag FROM v),
w AS (SELECT video_id, unnest(list_distinct(list_filter(string_split(lower(video_caption), ' '), lambda x: x <> ''))) AS word FROM v),
b AS (SELECT tag, word, count(*) AS b FROM g JOIN w USING (video_id) GROUP BY tag, word),
s AS (SELECT tag, word, b, CAST(b AS HUGEINT) * (SELECT count(*) FROM v) - CAST(t AS HUGEINT) * w AS exact
      FROM b JOIN (SELECT tag, count(*) AS t FROM g GROUP BY tag) USING (tag)
             JOIN (SELECT word, count(*) AS w FROM w GROUP BY word) USING (word))
SELECT tag, CAST(rank AS INTEGER) AS rank, word, b AS videos, CAST(exact AS DOUBLE) / (SELECT count(*) FROM v) AS surplus
FROM (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY exact DESC, word) AS rank FROM s) WHERE rank <= 10
"""


def tag_caption_words(videos: DataFrame, k: int = 10) -> DataFrame:
    """Per tag, the ``k`` caption words that its videos have more often than if all tags used them alike.

    With n videos, t of them with the tag, w with the word and b with both, ``surplus`` is b - t * w / n.  Words
    are put in order by the whole number b * n - t * w, so the order is exact however close two are.
    Each video's distinct tags and words are stored once, and all four counts come from there.
    """
    spark = videos.sparkSession
    words = F.array_distinct(F.filter(F.split(F.lower("video_caption"), " ", -1), lambda x: x != ""))
    folder = new_run_dir(spark, "caption_words")
    distinct = videos.select("video_id", "category", "video_caption").dropDuplicates(["video_id"])
    distinct.select(F.array_distinct(tags("category")).alias("tags"), words.alias("words")).write.parquet(folder)
    read = spark.read.parquet(folder)
    n = read.count()
    tagged = read.select(F.explode("tags").alias("tag"), "words")
    both = tagged.select("tag", F.explode("words").alias("word")).groupBy("tag", "word").agg(F.count(F.lit(1)).alias("videos"))
    with_tag = tagged.groupBy("tag").agg(F.count(F.lit(1)).alias("_t"))
    with_word = read.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("_w"))
    whole = lambda x: x.cast("decimal(19,0)")
    exact = whole(F.col("videos")) * whole(F.lit(n)) - whole(F.col("_t")) * whole(F.col("_w"))
    scored = both.join(with_word, "word").join(with_tag, "tag").select("tag", "word", "videos", exact.alias("_exact"))
    top = top_k_per_group(scored, ["tag"], [F.desc("_exact"), F.asc("word")], k)
    return top.select("tag", "rank", "word", "videos", (F.col("_exact").cast("double") / n).alias("surplus"))


def run_tag_caption_words(spark: SparkSession, root: str) -> DataFrame:
    return tag_caption_words(read_table(spark, root, "videos"))


# ---------------------------------------------------------------- creators

CREATOR_VIDEO_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM videos)
SELECT c.creator_id, c.follower, c.followed, count(*) AS videos, CAST(sum(d.vv) AS BIGINT) AS total_vv,
       avg(d.likes) AS mean_likes
FROM d JOIN creators c ON d.user_id = c.creator_id
GROUP BY c.creator_id, c.follower, c.followed
"""


def creator_video_summary(videos: DataFrame, creators: DataFrame) -> DataFrame:
    """Per creator with videos: distinct videos, total views, mean likes and follower counts.

    Copies are removed by video id, the videos are aggregated per author, and only the
    per-author result is joined to the creators.
    """
    distinct = videos.dropDuplicates(["video_id"])
    per_author = distinct.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("vv").alias("total_vv"), F.avg("likes").alias("mean_likes")
    )
    joined = creators.join(per_author, F.col("creator_id") == F.col("user_id"))
    return joined.select("creator_id", "follower", "followed", "videos", "total_vv", "mean_likes")


def run_creator_video_summary(spark: SparkSession, root: str) -> DataFrame:
    return creator_video_summary(read_table(spark, root, "videos"), read_table(spark, root, "creators"))


CREATOR_TAG_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT video_id, user_id, category FROM videos),
t AS (SELECT DISTINCT video_id, user_id, tag
      FROM (SELECT video_id, user_id, unnest(string_split(category, '_')) AS tag FROM d WHERE category IS NOT NULL)
      WHERE tag <> ''),
n AS (SELECT user_id, count(*) AS n_videos FROM d GROUP BY user_id),
c AS (SELECT user_id, tag, count(*) AS tag_videos FROM t GROUP BY user_id, tag),
r AS (SELECT c.*, n.n_videos, row_number() OVER (PARTITION BY c.user_id ORDER BY c.tag_videos DESC, c.tag) AS rank
      FROM c JOIN n ON c.user_id = n.user_id)
SELECT user_id, CAST(rank AS INTEGER) AS rank, tag, tag_videos, CAST(tag_videos AS DOUBLE) / n_videos AS share
FROM r WHERE rank <= 3
"""


def creator_tag_profile(videos: DataFrame, k: int = 3) -> DataFrame:
    """Per author, the ``k`` tags on most of its videos and their share of its videos.

    Copies are removed by video id; a video counts once per distinct non-empty tag.  Tags
    are counted per (author, tag) with a map-side combine, the per-author video count is a
    second small aggregate, and the top ``k`` per author is a grouped top-k with a partial
    limit before the shuffle.  Ties go to the alphabetically first tag.
    """
    distinct = videos.dropDuplicates(["video_id"]).select("video_id", "user_id", "category")
    per_author = distinct.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"))
    tagged = distinct.select("video_id", "user_id", F.explode(F.array_distinct(tags(F.col("category")))).alias("tag"))
    counts = tagged.filter(F.col("tag") != "").groupBy("user_id", "tag").agg(F.count(F.lit(1)).alias("tag_videos"))
    top = top_k_per_group(counts, ["user_id"], [F.desc("tag_videos"), F.asc("tag")], k)
    joined = top.join(per_author, "user_id")
    return joined.select("user_id", "rank", "tag", "tag_videos",
                         (F.col("tag_videos") / F.col("_n")).alias("share"))


def run_creator_tag_profile(spark: SparkSession, root: str) -> DataFrame:
    return creator_tag_profile(read_table(spark, root, "videos"))


# ---------------------------------------------------------------- publishing

PUBLISH_DATABASE_SQL = """
SELECT 'videos' AS table_name, count(*) AS row_count, true AS location_ok FROM videos
UNION ALL SELECT 'creators', count(*), true FROM creators
"""


def _plain_path(path: str) -> str:
    for scheme in ("file://", "file:"):
        if path.startswith(scheme):
            path = path[len(scheme):]
    while "//" in path:
        path = path.replace("//", "/")
    return path.rstrip("/")


def publish_database(spark: SparkSession, tables: dict[str, DataFrame], name: str, location: str,
                     properties: dict[str, str]) -> DataFrame:
    """Create database ``name`` at ``location`` with ``properties`` and publish ``tables``.

    Each table is written (replaced) by qualified name.  The report has one row per table:
    its row count and whether its files lie under ``location``.
    """
    catalog.create_database(spark, name, location, properties)
    stored = catalog.database_properties(spark, name)
    missing = [k for k in properties if stored.filter(F.col("key") == k).limit(1).count() == 0]
    if missing:
        raise RuntimeError(f"database properties not recorded: {missing}")
    catalog.save_tables({f"{name}.{table}": df for table, df in tables.items()})
    parts = []
    for table in tables:
        qualified = f"{name}.{table}"
        inside = _plain_path(catalog.table_location(spark, qualified)).startswith(_plain_path(location) + "/")
        parts.append(
            spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count", F.lit(inside).alias("location_ok"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_publish_database(spark: SparkSession, root: str) -> DataFrame:
    location = new_run_dir(spark, "published")
    tables = {"videos": read_table(spark, root, "videos"), "creators": read_table(spark, root, "creators")}
    return publish_database(spark, tables, new_name("video_db"), location,
                            {"team": "analytics", "purpose": "short video analysis"})


# ---------------------------------------------------------------- the video job

VIDEO_ANALYSIS_JOB_SQL = f"""
SELECT 'video' AS table_name, count(*) AS row_count FROM videos
UNION ALL SELECT 'creator', count(*) FROM creators
UNION ALL SELECT 'tag_engagement', count(*) FROM ({TAG_ENGAGEMENT_SQL})
UNION ALL SELECT 'keyword_video', count(*) FROM ({KEYWORD_VIDEO_EXTRACT_SQL})
UNION ALL SELECT 'rapid_posts', count(*) FROM ({RAPID_POSTS_SQL})
UNION ALL SELECT 'top_creator_quality', count(*) FROM ({TOP_CREATOR_QUALITY_SQL})
"""


def video_analysis_job(spark: SparkSession, videos: DataFrame, creators: DataFrame, database: str) -> DataFrame:
    """Load both inputs into ``database`` and store the four video analyses as tables.

    The analyses read the stored tables through named temporary views, which are dropped at
    the end; every table is replaced, so a rerun gives the same tables.
    """
    catalog.save_tables({f"{database}.video": videos, f"{database}.creator": creators})
    views = {"video_src": spark.table(f"{database}.video"), "creator_src": spark.table(f"{database}.creator")}
    for view, df in views.items():
        df.createOrReplaceTempView(f"{database}_{view}")
    try:
        v = spark.table(f"{database}_video_src")
        c = spark.table(f"{database}_creator_src")
        results = {
            "tag_engagement": tag_engagement(v),
            "keyword_video": keyword_videos(v, c),
            "rapid_posts": rapid_posts(v),
            "top_creator_quality": top_creator_quality(v, c),
        }
        catalog.save_tables({f"{database}.{name}": df for name, df in results.items()})
    finally:
        for view in views:
            spark.catalog.dropTempView(f"{database}_{view}")
    return catalog.table_sizes(spark, database, ["video", "creator", *results])


def run_video_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    database, _ = catalog.scratch_database(spark, "video_job")
    return video_analysis_job(spark, read_table(spark, root, "videos", VIDEO_SCHEMA),
                              read_table(spark, root, "creators", CREATOR_SCHEMA), database)
