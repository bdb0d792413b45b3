"""Edge cases built by hand: ratios with missing values, empty overwrites, no matches."""

from pyspark.sql import functions as F

from tablecraft.plans import usage as u
from tablecraft.plans import videos as v
from tablecraft.sources import catalog


def test_tag_engagement_ratios(spark):
    # made-up videos: zero and NULL views, NULL counters, a repeated tag, an empty piece
    rows = [
        ("2021/10/05", "1", "a", "", 10, 1, None, 1, "x_x"),
        ("2021/10/06", "2", "a", "", 0, 5, 5, 5, "x"),
        ("2021/10/07", "3", "a", "", None, 5, 5, 5, "y_"),
        ("2021/11/01", "4", "a", "", 4, None, None, None, "y"),
        ("2022/01/01", "5", "a", "", 1, 9, 9, 9, "x"),
    ]
    df = spark.createDataFrame(rows, v.VIDEO_SCHEMA)
    got = {r.category: (r.pos, r.engagement_rate, r.mean_rate) for r in v.tag_engagement(df).collect()}
    assert got == {"x": (1, "20.0%", 0.2), "y": (2, "0.0%", 0.0), "": (3, None, None)}


def test_gender_ratio_without_female_users(spark):
    # made-up usage rows with only male and unknown genders
    rows = [("1", "20260101", "m", 20, 1.0), ("2", "20260101", "M", 20, 1.0), ("2", "20260102", None, 20, 1.0)]
    df = spark.createDataFrame(rows, u.RAW_USAGE_SCHEMA)
    r = u.gender_ratio(df).first()
    assert (r.total_users, r.male_count, r.female_count, r.gender_ratio) == (2, 1, 0, None)


def test_empty_overwrite_empties_only_that_day(spark):
    database, _ = catalog.scratch_database(spark, "empty_overwrite")
    table = f"{database}.game_user"
    # made-up usage rows over two days
    rows = [("1", "20260101", "m", 20, 1.0), ("1", "20260102", "m", 20, 2.0), ("2", "20260102", "f", 30, 3.0)]
    u.load_usage_partitions(spark, spark.createDataFrame(rows, u.RAW_USAGE_SCHEMA), table)
    none = spark.table(table).filter(F.lit(False))
    after = u.overwrite_partition(spark, table, none, "20260102")
    assert [(r.user_id, r.p_date) for r in after.collect()] == [("1", "20260101")]
    u.overwrite_partition(spark, table, none, "20260103")
    assert [r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()] == ["p_date=20260101", "p_date=20260102"]
    reloaded = u.load_usage_partitions(spark, spark.createDataFrame(rows[1:], u.RAW_USAGE_SCHEMA), table)
    assert sorted((r.user_id, r.p_date) for r in reloaded.collect()) == [("1", "20260101"), ("1", "20260102"),
                                                                         ("2", "20260102")]


def test_keyword_word_inside_longer_words_and_lookalikes(spark):
    # made-up captions: the word inside another word, in capitals, in full-width letters
    videos = spark.createDataFrame([
        ("2022/1/1", "1", "c1", "Seafood tonight", 1, 1, 1, 1, "x"),
        ("2022/1/1", "2", "c1", "ＦＯＯＤ", 1, 1, 1, 1, "food"),
        ("2022/1/1", "3", "c9", "FOOD", 1, 1, 1, 1, "x"),
        ("2022/1/1", "4", "c1", None, 1, 1, 1, 1, "food"),
    ], v.VIDEO_SCHEMA)
    creators = spark.createDataFrame([("c1", 5, 1)], v.CREATOR_SCHEMA)
    got = [(r.video_id, r.video_date, r.follower) for r in v.keyword_videos(videos, creators).collect()]
    assert got == [("1", "2022-1-1", 5)]


def test_mixed_fallback_writes_numbers_as_plain_decimals(spark):
    from tablecraft.functions.values import mixed_fallback

    # made-up pay rows: commission, salary, a note
    rows = [(None, 42, "n/a"), (1.5, 42, "x"), (None, None, "none")]
    df = spark.createDataFrame(rows, "comm double, sal int, note string")
    got = [r[0] for r in df.select(mixed_fallback(["comm", "sal"], ["note"])).collect()]
    assert got == ["42.0", "1.5", "none"]
    numbers = [100000027.0, 1.5e-7, -1e22, 836.69, 0.0, 5e-324]
    written = [r[0] for r in spark.createDataFrame([(x,) for x in numbers], "x double").select(mixed_fallback(["x"], [])).collect()]
    assert written[:5] == ["100000027.0", "0.00000015", "-10000000000000000000000.0", "836.69", "0.0"]
    assert float(written[5]) == 5e-324 and "E" not in written[5]
    assert spark.range(1).select(mixed_fallback([F.lit(9007199254740993)], [])).first()[0] == "9007199254740993.0"


def test_shared_dir_requires_setting_on_a_cluster():
    import pytest

    from tablecraft.session import shared_dir

    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "yarn"

    class Session:
        conf = Conf()
        sparkContext = Context()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(Session())


def test_shared_dir_reads_the_setting(spark):
    from tablecraft.session import new_run_dir, shared_dir

    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert shared_dir(spark) == configured
    assert new_run_dir(spark, "x").startswith(configured + "/")
