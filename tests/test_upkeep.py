from collections import Counter

import pytest

from tablecraft.plans import upkeep, usage
from tablecraft.sources import catalog
from tests.oracle import assert_same

USAGE = "user_id string, gender string, age int, duration double, p_date string"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_erasure_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(upkeep.run_player_data_erasure(spark, root), root, upkeep.PLAYER_DATA_ERASURE_SQL) > 0


def usage_table(spark, label, loads):
    """A usage table of made-up rows, one append for each load."""
    database, _ = catalog.scratch_database(spark, label)
    usage.create_usage_table(spark, f"{database}.game_user")
    for rows in loads:
        spark.createDataFrame(rows, USAGE).coalesce(1).write.insertInto(f"{database}.game_user")
    return database


def files_by_day(spark, table):
    found = spark.table(table).select("p_date", "_metadata.file_path").distinct().collect()
    return {day: sorted(r.file_path for r in found if r.p_date == day) for day in {r.p_date for r in found}}


def test_erasing_touches_only_days_with_such_players(spark):
    # "7" is a minor on one day only and known by padded ids; the second day holds nobody else
    rows = [("007", "m", 14, 1.0, "20260101"), ("8", "m", 15, 1.0, "20260101"), (" 7", "m", 15, 1.0, "20260102"),
            ("70", "m", None, 1.0, "20260103"), ("8", "m", 15, 1.0, "20260103")]
    database = usage_table(spark, "erase", [rows])
    catalog.save_table(spark.createDataFrame([("7", "x"), ("07 ", "y"), ("8", "x")], "user_id string, city string"), f"{database}.user_city")
    catalog.save_table(spark.createDataFrame([(1, "8", "a:1")], "record_id bigint, user_id string, settings string"), f"{database}.player_settings")
    before = files_by_day(spark, f"{database}.game_user")
    assert [tuple(r) for r in upkeep.erase_players(spark, database).collect()] == [("7", 2, 2, 0)]
    left = lambda name: sorted(r.user_id for r in spark.table(f"{database}.{name}").collect())
    assert (left("game_user"), left("user_city"), left("player_settings")) == (["70", "8", "8"], ["8"], ["8"])
    after = files_by_day(spark, f"{database}.game_user")
    assert after["20260103"] == before["20260103"] and after["20260101"] != before["20260101"]
    assert upkeep.erase_players(spark, database).collect() == []
    assert files_by_day(spark, f"{database}.game_user") == after


def test_merging_files_changes_no_row(spark):
    # repeated rows, missing values and a day of a single file
    loads = [[("a", None, 3, 1.5, "20260101"), ("a", None, 3, 1.5, "20260101"), ("b", "m", None, None, "20260102")],
             [("a", None, 3, 1.5, "20260101"), ("c", "f", 9, -1.0, "20260102")], [("d", "f", 9, 0.1, "20260101"), ("e", "f", 1, 2.0, "20260103")]]
    table = usage_table(spark, "merge", loads) + ".game_user"
    rows, before = Counter(map(tuple, spark.table(table).collect())), files_by_day(spark, table)
    report = [("20260101", 4, 1), ("20260102", 2, 1), ("20260103", 1, 1)]
    assert sorted(map(tuple, upkeep.compact_partitions(spark, table, "p_date").collect())) == report
    after = files_by_day(spark, table)
    assert after["20260103"] == before["20260103"] and len(before["20260101"]) == 3
    assert sorted(map(tuple, upkeep.compact_partitions(spark, table, "p_date").collect())) == report
    assert files_by_day(spark, table) == after and Counter(map(tuple, spark.table(table).collect())) == rows

    # later loads still reach a merged day
    spark.createDataFrame([("z", "f", 1, 1.0, "20260101")], USAGE).write.insertInto(table)
    usage.overwrite_partition(spark, table, spark.createDataFrame([("y", "f", 1, 1.0)], "user_id string, gender string, age int, duration double"), "20260102")
    assert Counter(r.p_date for r in spark.table(table).collect()) == {"20260101": 5, "20260102": 1, "20260103": 1}


def test_large_days_get_no_more_files_than_they_need(spark):
    rows = [(f"{k * 7919:010d}", "m", k % 50, k / 7, "20260101") for k in range(4000)]
    table = usage_table(spark, "large", [rows[k::4] for k in range(4)]) + ".game_user"
    size = upkeep.partition_files(spark, table, "p_date").first().bytes
    assert upkeep.compact_partitions(spark, table, "p_date", size // 2 + 1).first().files <= 2
    assert spark.table(table).count() == 4000
