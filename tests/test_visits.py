import pytest
from pyspark.sql import functions as F

from tablecraft.plans import visits as v
from tests.oracle import assert_same

CASES = [
    (v.run_visit_log_load, v.VISIT_LOG_LOAD_SQL),
    (v.run_load_append_twice, v.LOAD_APPEND_TWICE_SQL),
    (v.run_daily_cumulative_visits, v.DAILY_CUMULATIVE_VISITS_SQL),
    (v.run_repeat_visitors, v.REPEAT_VISITORS_SQL),
    (v.run_top_visitors_with_ties, v.TOP_VISITORS_WITH_TIES_SQL),
    (v.run_top_visitors_exact, v.TOP_VISITORS_EXACT_SQL),
    (v.run_unique_visitors, v.UNIQUE_VISITORS_SQL),
    (v.run_first_visit_flags, v.FIRST_VISIT_FLAGS_SQL),
    (v.run_shop_visitor_sets, v.SHOP_VISITOR_SETS_SQL),
    (v.run_shop_quarterly_visit_pivot, v.SHOP_QUARTERLY_VISIT_PIVOT_SQL),
    (v.run_visit_return_gaps, v.VISIT_RETURN_GAPS_SQL),
    (v.run_visit_sessions, v.VISIT_SESSIONS_SQL),
    (v.run_visit_analysis_job, v.VISIT_ANALYSIS_JOB_SQL),
    (v.run_shop_shared_visitors, v.SHOP_SHARED_VISITORS_SQL),
    (v.run_shop_monthly_retention, v.SHOP_MONTHLY_RETENTION_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert assert_same(run(spark, root), root, sql) > 0


def test_running_total_law(spark, sf001):
    daily = v.run_daily_cumulative_visits(spark, sf001)
    last = daily.groupBy("userid").agg(F.max("accum_visit_cnt").alias("a"), F.sum("day_visit_cnt").alias("s"))
    assert last.filter("a != s").count() == 0


def test_repeat_visitors_edges(spark):
    # made-up visits: a same-day repeat, a gap at the limit, one day over, another shop between
    rows = [
        ("same", "b", "2022/01/01"), ("same", "b", "2022/01/01"),
        ("limit", "b", "2022/01/01"), ("limit", "a", "2022/01/05"), ("limit", "b", "2022/01/11"),
        ("over", "b", "2022/01/01"), ("over", "b", "2022/01/12"),
        ("bad", "b", "2022/02/30"), ("bad", "b", "2022/03/01"),
        (None, "b", "2022/01/01"), (None, "b", "2022/01/01"),
    ]
    df = spark.createDataFrame(rows, v.VISIT_SCHEMA)
    got = sorted(r.userid for r in v.repeat_visitors(df).collect())
    assert got == ["limit", "same"]


def test_first_visit_flags_counts(spark):
    # made-up visits with identical rows on the earliest day
    rows = [("u", "a", "2022/1/2"), ("u", "a", "2022/1/2"), ("u", "a", "2022/1/1"), ("u", "a", "2022/1/1"),
            ("u", "b", "2022/1/3"), ("w", "a", "junk")]
    df = spark.createDataFrame(rows, v.VISIT_SCHEMA)
    got = sorted((r.shop, str(r.visit_day), r.first_visit) for r in v.first_visit_flags(df).collect())
    assert got == [("a", "2022-01-01", 0), ("a", "2022-01-01", 1), ("a", "2022-01-02", 0), ("a", "2022-01-02", 0),
                   ("b", "2022-01-03", 1)]


def test_expand_counts_chunks(spark):
    from tablecraft.operators.reshape import expand_counts
    df = spark.createDataFrame([("a", 7), ("b", 0), ("c", 1), ("d", None)], "k string, n bigint")
    got = sorted(r.k for r in expand_counts(df, "n", chunk=3).collect())
    assert got == ["a"] * 7 + ["c"]


def test_expand_counts_spreads_hot_rows(spark):
    from pyspark.sql import functions as F

    from tablecraft.operators.reshape import expand_counts
    df = spark.createDataFrame([("hot", 200_000)] + [(str(k), 1) for k in range(1000)], "k string, n bigint").coalesce(1)
    sizes = [r["count"] for r in expand_counts(df, "n").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 201_000 and max(sizes) <= 2 * sum(sizes) / 8


def test_visit_sessions_edges(spark):
    # made-up visits: a gap of exactly 7 days stays in the session, 8 days starts a new one
    rows = [("u", "a", "2022/01/01"), ("u", "b", "2022/01/01"), ("u", "a", "2022/01/08"),
            ("u", "a", "2022/01/16"), ("w", "a", "bad"), (None, "a", "2022/01/01")]
    df = spark.createDataFrame(rows, v.VISIT_SCHEMA)
    got = sorted((r.userid, r.session_no, str(r.session_start), str(r.session_end), r.visits, r.days)
                 for r in v.visit_sessions(df).collect())
    assert got == [("u", 1, "2022-01-01", "2022-01-08", 3, 2), ("u", 2, "2022-01-16", "2022-01-16", 1, 1)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_unique_visitors_within_error(spark, request, which):
    from tests.oracle import rows_of_sql

    root = request.getfixturevalue(which)
    got = {r.shop: r.uv_approx for r in v.run_approx_unique_visitors(spark, root).collect()}
    _, exact = rows_of_sql(root, v.UNIQUE_VISITORS_SQL)
    exact = dict(exact)
    assert set(got) == set(exact)
    for shop, n in exact.items():
        assert abs(got[shop] - n) <= max(0.05 * n, 2 if n < 40 else 0)


@pytest.mark.parametrize("piece", [1, 3, 1000])
def test_shared_visitors_in_pieces(spark, piece):
    import random
    from itertools import combinations

    # made-up visits: one user of every shop, repeated rows, missing users and shops, names that differ by a space
    rng = random.Random(1)
    shops = ["a", "a ", "A", "é", "b", "c", "d", "e"]
    rows = [(f"u{rng.randrange(9)}", rng.choice(shops), "2022/01/01") for _ in range(40)]
    rows += [("all", shop, "x") for shop in shops] + [(None, "a", "x"), ("u1", None, "x")]
    visitors = {s: {user for user, shop, _ in rows if shop == s and user} for s in shops}
    expected = {(a, b): (len(visitors[a] & visitors[b]), len(visitors[a] & visitors[b]) / len(visitors[a] | visitors[b]))
                for a, b in combinations(sorted(shops, key=str.encode), 2)}
    found = v.shop_shared_visitors(spark.createDataFrame(rows, v.VISIT_SCHEMA), piece).collect()
    assert len(found) == len(expected) and {(r.shop_a, r.shop_b): (r.shared_visitors, r.similarity) for r in found} == expected


def test_visitors_retained_in_the_next_month(spark):
    # made-up visits: a return over the year's end, one after a skipped month, one to another shop, one in a missing shop
    rows = [("u", "a", "2022/12/31"), ("u", "a", "2023/01/01"), ("u", "a", "2023-1-31"), ("v", "a", "2022/12/1"), ("v", "a", "2023/02/01"),
            ("v", "b", "2023/01/01"), ("w", None, "2022/01/05"), ("w", None, "2022/02/05"), (None, "a", "2022/12/01"), ("x", "a", "junk")]
    found = {tuple(r) for r in v.shop_monthly_retention(spark.createDataFrame(rows, v.VISIT_SCHEMA)).collect()}
    assert found == {("a", "2022-12", 2, 1, 0.5), ("a", "2023-01", 1, 0, 0.0), ("a", "2023-02", 1, 0, 0.0), ("b", "2023-01", 1, 0, 0.0),
                     (None, "2022-01", 1, 1, 1.0), (None, "2022-02", 1, 0, 0.0)}
