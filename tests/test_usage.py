import pytest
from pyspark.sql import functions as F

from tablecraft.plans import usage as u
from tests.oracle import assert_same, rows_of_sql

CASES = [
    (u.run_usage_partition_load, u.USAGE_PARTITION_LOAD_SQL),
    (u.run_overwrite_partition, u.OVERWRITE_PARTITION_SQL),
    (u.run_drop_partition, u.DROP_PARTITION_SQL),
    (u.run_partition_union_distinct, u.PARTITION_UNION_DISTINCT_SQL),
    (u.run_avg_usage_per_user, u.AVG_USAGE_PER_USER_SQL),
    (u.run_heavy_use_minors, u.HEAVY_USE_MINORS_SQL),
    (u.run_gender_ratio, u.GENDER_RATIO_SQL),
    (u.run_age_split, u.AGE_SPLIT_SQL),
    (u.run_age_bands, u.AGE_BANDS_SQL),
    (u.run_city_audience, u.CITY_AUDIENCE_SQL),
    (u.run_city_daily_usage, u.CITY_DAILY_USAGE_SQL),
    (u.run_declining_usage, u.DECLINING_USAGE_SQL),
    (u.run_continuous_decline_users, u.CONTINUOUS_DECLINE_USERS_SQL),
    (u.run_usage_records_by_age, u.USAGE_RECORDS_BY_AGE_SQL),
    (u.run_game_usage_job, u.GAME_USAGE_JOB_SQL),
    (u.run_player_summary_refresh, u.PLAYER_SUMMARY_REFRESH_SQL),
    (u.run_player_return_days, u.PLAYER_RETURN_DAYS_SQL),
    (u.run_usage_streaks, u.USAGE_STREAKS_SQL),
    (u.run_player_settings_report, u.PLAYER_SETTINGS_REPORT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert_same(run(spark, root), root, sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_dau_within_error(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.p_date: r.dau_approx for r in u.run_approx_daily_active_users(spark, root).collect()}
    _, exact = rows_of_sql(root, f"SELECT p_date, count(DISTINCT user_id) FROM ({u.USAGE_SQL}) GROUP BY p_date")
    exact = dict(exact)
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(0.05 * n, 2 if n < 40 else 0)


def test_declines_edges(spark):
    # made-up records: two falls over four records, a flat step, a same-day pair, a NULL
    rows = [
        ("a", "20260101", "m", 20, 5.0), ("a", "20260102", "m", 20, 4.0), ("a", "20260103", "m", 20, 6.0),
        ("a", "20260104", "m", 20, 2.0),
        ("b", "20260101", "f", 30, 3.0), ("b", "20260102", "f", 30, 3.0),
        ("c", "20260101", "f", 16, 9.0), ("c", "20260102", "f", 16, 8.0), ("c", "20260103", "f", 16, 1.0),
        ("d", "20260101", "m", 40, 9.0), ("d", "20260102", "m", 40, 1.0), ("d", "20260102", "m", 40, 0.5),
        ("e", "20260101", "m", 40, 9.0), ("e", "20260102", "m", 40, None),
    ]
    df = spark.createDataFrame(rows, "user_id string, p_date string, gender string, age int, duration double")
    assert sorted(r.user_id for r in u.declining_usage(df).collect()) == ["a", "c"]
    assert sorted((r.user_id, r.steps) for r in u.continuous_decline_users(df).collect()) == [("c", 2)]


def test_partition_pruning(spark, sf001):
    from tablecraft.sources import catalog
    database, _ = catalog.scratch_database(spark, "prune")
    table = f"{database}.game_user"
    u.load_usage_partitions(spark, u.read_table(spark, sf001, "game_usage_raw"), table)
    plan = u.partition_union_distinct(spark, table, "20260102", "20260209")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(p_date" in plan


def test_usage_load_writes_few_files(spark, sf001):
    from tablecraft.sources import catalog

    database, _ = catalog.scratch_database(spark, "files")
    raw = u.read_table(spark, sf001, "game_usage_raw").repartition(16)
    stored = u.load_usage_partitions(spark, raw, f"{database}.game_user")
    days = stored.select("p_date").distinct().count()
    assert len(stored.inputFiles()) <= 1.2 * days


USAGE = "user_id string, p_date string, gender string, age int, duration double"


def plain_summary(rows):
    """Each player's summary, counted afresh from all rows."""
    players = {}
    for user, day, _, _, hours in rows:
        days = players.setdefault(user, {})
        days[day] = days.get(day, 0) + max(hours or 0, 0)
    date = lambda d: f"{d[:4]}-{d[4:6]}-{d[6:]}"
    return sorted((user, date(min(d)), date(max(d)), len(d), round(sum(d.values()), 6)) for user, d in players.items())


def summary_rows(df):
    return sorted((r.user_id, str(r.first_day), str(r.last_day), r.days, round(r.hours, 6)) for r in df.collect())


def test_player_summary_follows_reloaded_days(spark):
    from tablecraft.sources import catalog

    # made-up play times: a repeated line, a negative and a missing duration, players of one day only
    rows = [("a", "20260131", "m", 20, 1.5), ("a", "20260131", "m", 20, 1.5), ("a", "20260201", "m", 20, 0.1),
            ("b", "20260201", "f", 30, -1.0), ("c", "20260201", "f", 30, 2.0), ("d", "20260302", "m", 9, None),
            ("a", "20260302", "m", 20, 0.2)]
    database, _ = catalog.scratch_database(spark, "players")
    frame = lambda x: spark.createDataFrame(x, USAGE)
    loaded = u.load_player_usage(spark, frame(rows + [("e", "2026-02-01", "m", 9, 1.0)]), database)
    assert summary_rows(loaded) == plain_summary(rows)

    # the day changes some players, drops others and brings a new one; other days and months stay
    new_day = [("b", "20260201", "f", 30, 4.0), ("n", "20260201", "f", 30, 1.0)]
    kept = [r for r in rows if r[1] != "20260201"]
    for _ in range(2):
        assert summary_rows(u.reload_player_day(spark, frame(new_day), database, "20260201")) == plain_summary(kept + new_day)
    assert summary_rows(u.reload_player_day(spark, frame([]), database, "20260201")) == plain_summary(kept)

    # a later load of one month leaves the others alone
    march = [("z", "20260302", "m", 9, 3.0)]
    assert summary_rows(u.load_player_usage(spark, frame(march), database)) == plain_summary([r for r in kept if r[1] < "202603"] + march)


def test_players_return_on_exact_days(spark):
    # made-up play days; "b" comes back a day late, "c" only with a play time of zero, "d" has a padded id of its own
    days = {"a": ["20260101", "20260102", "20260108", "20260131"], "b": ["20260101", "20260103"], "c": ["20260228"],
            "d ": ["20260228", "20260301", "20260301"], "d": ["20260301"]}
    rows = [(user, day, "m", 20, 1.0) for user, found in days.items() for day in found] + [("c", "20260301", "m", 20, 0.0)]
    got = sorted((str(r.first_day), *r[1:]) for r in u.player_return_days(spark.createDataFrame(rows, USAGE)).collect())
    assert got == [("2026-01-01", 2, 1, 1, 1), ("2026-02-28", 2, 1, 0, 0), ("2026-03-01", 1, 0, 0, 0)]


def test_return_days_move_each_player_once(spark, sf001):
    plan = u.player_return_days(u.usage_rows(u.read_table(spark, sf001, "game_usage_raw")))._jdf.queryExecution().executedPlan()
    shuffles = [line for line in plan.toString().splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert len(shuffles) == 1 and "Join" not in plan.toString()


def test_longest_run_of_play_days(spark):
    # made-up play days: runs over a month's end, two equally long runs, a day without play time inside a run
    days = {"a": ["20260130", "20260131", "20260201", "20260301"], "b": ["20260101", "20260102", "20260105", "20260106", "20260106"],
            "c": ["20260101", "20260103"], "d": []}
    rows = [(user, day, "m", 20, 1.0) for user, found in days.items() for day in found]
    rows += [("c", "20260102", "m", 20, 0.0), ("d", "20260102", "m", 20, None), ("d", "20260103", "m", 20, -1.0)]
    found = {r.user_id: (r.longest_streak, r.streak_end and str(r.streak_end)) for r in u.usage_streaks(spark.createDataFrame(rows, USAGE)).collect()}
    assert found == {"a": (3, "2026-02-01"), "b": (2, "2026-01-06"), "c": (1, "2026-01-03"), "d": (0, None)}


def test_settings_of_the_latest_record(spark):
    # made-up settings text: repeated and upper-cased names, a second ':', pieces without value, an empty latest record
    records = [(1, "p", "old:1"), (2, " p ", "A:1, a:2,b:08:30,flag,,c: x ,:v"), (3, "q", "a:2"), (4, "r", "a:2"), (5, "r", None)]
    settings = spark.createDataFrame(records, "record_id bigint, user_id string, settings string")
    usage = spark.createDataFrame([("p", "20260101", "m", 9, 1.5), ("p ", "20260101", "m", 9, 1.5), ("p", "20260102", "m", 9, -1.0)], USAGE)
    found = {tuple(r) for r in u.player_settings_report(settings, usage).collect()}
    assert found == {("a", "2", 2, 3.0, 1.5), ("b", "08:30", 1, 3.0, 3.0), ("flag", None, 1, 3.0, 3.0), ("c", " x", 1, 3.0, 3.0), ("", "v", 1, 3.0, 3.0)}
