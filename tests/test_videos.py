import pytest
from pyspark.sql import functions as F

from tablecraft.plans import videos as v
from tests.oracle import assert_same

CASES = [
    (v.run_video_tables_load, v.VIDEO_TABLES_LOAD_SQL),
    (v.run_tag_engagement, v.TAG_ENGAGEMENT_SQL),
    (v.run_keyword_video_extract, v.KEYWORD_VIDEO_EXTRACT_SQL),
    (v.run_delimited_export, v.DELIMITED_EXPORT_SQL),
    (v.run_rapid_posts, v.RAPID_POSTS_SQL),
    (v.run_creator_follower_tiles, v.CREATOR_FOLLOWER_TILES_SQL),
    (v.run_top_creator_quality, v.TOP_CREATOR_QUALITY_SQL),
    (v.run_video_tag_explode, v.VIDEO_TAG_EXPLODE_SQL),
    (v.run_quarter_tag_counts_union, v.QUARTER_TAG_COUNTS_UNION_SQL),
    (v.run_video_keyword_tag_mismatch, v.VIDEO_KEYWORD_TAG_MISMATCH_SQL),
    (v.run_caption_text_features, v.CAPTION_TEXT_FEATURES_SQL),
    (v.run_creator_video_summary, v.CREATOR_VIDEO_SUMMARY_SQL),
    (v.run_creator_tag_profile, v.CREATOR_TAG_PROFILE_SQL),
    (v.run_publish_database, v.PUBLISH_DATABASE_SQL),
    (v.run_video_analysis_job, v.VIDEO_ANALYSIS_JOB_SQL),
    (v.run_tag_monthly_trend, v.TAG_MONTHLY_TREND_SQL),
    (v.run_tag_caption_words, v.TAG_CAPTION_WORDS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert assert_same(run(spark, root), root, sql) > 0


@pytest.mark.parametrize("n", [0, 1, 4, 5, 11, 13])
def test_tiles_match_ntile(spark, n):
    # made-up creators with tied and NULL follower counts
    rows = [(f"c{i:03d}", None if i % 4 == 0 else (i * 7) % 5) for i in range(n)]
    df = spark.createDataFrame(rows, "creator_id string, follower bigint")
    got = {r.creator_id: r.tile for r in v.creator_follower_tiles(df).collect()}
    df.createOrReplaceTempView("tile_input")
    want = {r.creator_id: r.t for r in spark.sql(
        "SELECT creator_id, ntile(5) OVER (ORDER BY follower DESC NULLS LAST, creator_id) t FROM tile_input").collect()}
    assert got == want


def test_rapid_posts_copies_and_ties(spark):
    # made-up videos: a repeated line, two videos on one day, a 15-day gap and a bad date
    rows = [
        ("2022/01/01", "v2", "a", "", 1, 1, 1, 1, "x"), ("2022/01/01", "v1", "a", "", 1, 1, 1, 1, "x"),
        ("2022/01/10", "v3", "a", "", 1, 1, 1, 1, "x"), ("2022/01/10", "v3", "a", "", 1, 1, 1, 1, "x"),
        ("2022/01/25", "v4", "a", "", 1, 1, 1, 1, "x"), ("2022/02/30", "v5", "a", "", 1, 1, 1, 1, "x"),
    ]
    df = spark.createDataFrame(rows, v.VIDEO_SCHEMA)
    got = sorted((r.video_id, str(r.prev_video_date)) for r in v.rapid_posts(df).collect())
    assert got == [("v2", "2022-01-01"), ("v3", "2022-01-01"), ("v3", "2022-01-10")]


def made_up_videos(spark, rows):
    """Videos from (id, date, tags, views, caption); everything else is missing."""
    return spark.createDataFrame([(day, key, "c", caption, views, None, None, None, tags) for key, day, tags, views, caption in rows],
                                 v.VIDEO_SCHEMA)


def test_tag_trend_over_the_turn_of_a_year(spark):
    from tablecraft.sources import catalog

    database, _ = catalog.scratch_database(spark, "trend")
    rows = [("1", "2021/12/31", "x_y", 5, ""), ("1", "2021/12/31", "x_y", 5, ""), ("2", "2021-12-1", "x_x", None, ""),
            ("3", " 2022/1/1 ", "x_", 7, ""), ("4", "2022/01/31", "z", None, ""), ("5", "2022/02/30", "x", 1, ""),
            ("6", None, "x", 1, ""), ("7", "2022/01/05", None, 1, ""), ("8", "2022/03/05", "x", 1, ""), ("9", "2022/01/09", "x", 1, "")]
    found = sorted(map(tuple, v.tag_monthly_trend(spark, made_up_videos(spark, rows), database).collect()))
    assert found == [("2021-12", "x", 2, 5, 0, 1), ("2021-12", "y", 1, 5, 0, 2), ("2022-01", "", 1, 7, 0, 2),
                     ("2022-01", "x", 2, 8, 2, 1), ("2022-01", "z", 1, None, 0, 2), ("2022-03", "x", 1, 1, 0, 1)]
    assert {t.name for t in spark.catalog.listTables(database) if not t.isTemporary} == {"dated_videos", "monthly_trend"}


def test_caption_words_in_exact_order(spark):
    # made-up captions: "near" and "far" are in equally many videos of tag "t", but "far" is common elsewhere too
    rows = [("1", None, "t", 1, "Near far"), ("2", None, "t_u", 1, "near  FAR far"), ("2", None, "t_u", 1, "near  FAR far"),
            ("3", None, "u", 1, "far"), ("4", None, None, 1, "near far other"), ("5", None, "_", 1, None), ("6", None, "t", 1, "")]
    found = [tuple(r) for r in v.tag_caption_words(made_up_videos(spark, rows)).orderBy("tag", "rank").collect()]
    assert [r[:4] for r in found] == [("t", 1, "near", 2), ("t", 2, "far", 2), ("u", 1, "far", 2), ("u", 2, "near", 1)]
    assert [round(r[4], 9) for r in found] == [0.5, 0.0, round(2 - 2 * 4 / 6, 9), 0.0]
    assert [r.word for r in v.tag_caption_words(made_up_videos(spark, rows), k=1).orderBy("tag").collect()] == ["near", "far"]
