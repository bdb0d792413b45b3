import pytest
from pyspark.sql import functions as F

from tablecraft.plans import bank as b
from tablecraft.plans import staff as s
from tests.oracle import assert_same

CASES = [
    (b.run_customers_under_age, b.CUSTOMERS_UNDER_AGE_SQL),
    (b.run_age_histogram, b.AGE_HISTOGRAM_SQL),
    (b.run_category_levels, b.CATEGORY_LEVELS_SQL),
    (b.run_category_counts, b.CATEGORY_COUNTS_SQL),
    (b.run_avg_duration_by_age, b.AVG_DURATION_BY_AGE_SQL),
    (s.run_employee_pay_fallback, s.EMPLOYEE_PAY_FALLBACK_SQL),
    (s.run_employee_date_parts, s.EMPLOYEE_DATE_PARTS_SQL),
    (s.run_employee_name_strings, s.EMPLOYEE_NAME_STRINGS_SQL),
    (s.run_department_headcount, s.DEPARTMENT_HEADCOUNT_SQL),
    (s.run_score_bands, s.SCORE_BANDS_SQL),
    (s.run_score_labels, s.SCORE_LABELS_SQL),
    (s.run_group_roster, s.GROUP_ROSTER_SQL),
    (s.run_movie_genre_explode, s.MOVIE_GENRE_EXPLODE_SQL),
    (s.run_movie_genre_sets, s.MOVIE_GENRE_SETS_SQL),
    (s.run_manager_chain_depth, s.MANAGER_CHAIN_DEPTH_SQL),
    (s.run_staff_directory, s.STAFF_DIRECTORY_SQL),
    (b.run_bank_subscription_rates, b.BANK_SUBSCRIPTION_RATES_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert assert_same(run(spark, root), root, sql) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_profile_job_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    customers = b.read_table(spark, root, "bank_customers")
    assert_same(b.bank_profile_job(customers), root, b.BANK_PROFILE_JOB_SQL)


def test_customer_csv_inference(spark, tmp_path):
    # made-up customers with a NULL age and a NULL marital status
    rows = [(31, "admin.", "married", "secondary", 120), (None, "services", None, "primary", 45)]
    df = spark.createDataFrame(rows, "age int, job string, marital string, education string, duration int")
    path = str(tmp_path / "customers")
    df.coalesce(1).write.csv(path, header=True, sep=";")
    loaded = b.load_profile(b.read_customer_file(spark, path))
    assert loaded.row_count == 2
    assert dict(loaded.profile.dtypes) == {"age": "int", "job": "string", "marital": "string",
                                           "education": "string", "duration": "int"}
    assert sorted(loaded.profile.collect(), key=str) == sorted(df.collect(), key=str)


def test_subscription_model_beats_majority(spark, sf001):
    scored = b.run_bank_subscription_model(spark, sf001)
    held = scored.filter(~F.col("in_training"))
    stats = held.agg(F.avg((F.col("predicted") == F.col("y")).cast("double")).alias("acc"),
                     F.avg((F.col("y") == "no").cast("double")).alias("majority")).first()
    assert scored.count() == b.read_table(spark, sf001, "bank_customers").count()
    assert stats.acc >= stats.majority


def test_scoring_keeps_unknown_answers(spark, sf001):
    customers = b.read_table(spark, sf001, "bank_customers")
    model = b.train_subscription_model(customers)
    # made-up answers: none, and one that the model has not seen
    for answer in (None, "later"):
        scored = b.score_customers(model, customers.withColumn("y", F.lit(answer).cast("string")))
        assert [r.y for r in scored.select("y").distinct().collect()] == [answer]


def test_text_to_map(spark):
    rows = [(1, "a:1, b : 2"), (2, "x:1,x:2,:9,novalue"), (3, None), (4, "url:http://h:80")]
    df = spark.createDataFrame(rows, "id int, kv_text string")
    got = sorted(tuple(r) for r in s.key_value_text_to_map(df, key_col="id").collect())
    assert got == [(1, "a", "1"), (1, "b", "2"), (2, "novalue", None), (2, "x", "2"), (4, "url", "http://h:80")]


def test_manager_chain_long(spark):
    # made-up chain of 40 employees plus one whose manager is unknown
    rows = [(i, None if i == 0 else i - 1) for i in range(40)] + [(100, 999)]
    df = spark.createDataFrame(rows, "empno bigint, mgr bigint")
    got = {r.empno: (r.depth, r.top) for r in s.manager_chain_depth(df).collect()}
    assert got[39] == (39, 0) and got[0] == (0, 0) and got[100] == (0, 100)


def test_team_sizes_of_a_long_chain_and_a_wide_team(spark):
    # made-up staff: a chain of 21 levels with a side branch, one manager of 50, one who names nobody
    mgr = {k: k - 1 for k in range(2, 22)} | {1: None, 100: 7, 200: 999, 300: None} | {k: 300 for k in range(301, 351)}
    rows = [(k, f"n{k}", "x", up, None, 1.0, None, 10, "m") for k, up in mgr.items()]
    found = {r.empno: r for r in s.staff_directory(spark.createDataFrame(rows, s.EMPLOYEE_SCHEMA)).collect()}

    def below(k):
        return sum(1 + below(x) for x, up in mgr.items() if up == k)

    assert {k: (r.direct_reports, r.team_size) for k, r in found.items()} == {k: (sum(up == k for up in mgr.values()), below(k)) for k in mgr}
    assert found[8].manager == "n7" and found[200].manager is None and found[200].first_known == "999.0" and found[1].first_known == "n1"


def test_a_cycle_of_managers_is_reported(spark):
    rows = [(1, "a", "x", 2, None, 1.0, None, 10, "m"), (2, "b", "x", 1, None, 1.0, None, 10, "m")]
    with pytest.raises(RuntimeError, match="cycle"):
        s.team_sizes(spark.createDataFrame(rows, s.EMPLOYEE_SCHEMA), max_rounds=4)


def test_film_file_replaces_all_rows(spark, tmp_path):
    from tablecraft.sources import catalog

    database, _ = catalog.scratch_database(spark, "films")
    schema = "movie string, category array<string>"
    kept = [("A", ["x", "x", " y"]), ("A", ["x", "x", " y"]), ("B", []), ("C", None), ("é, \\", ["\\n"]), ("", [])]
    bad = [("tab\t", None), ("line\n", []), ("cr\r", []), ("\\N", []), ("D", [""]), ("E", [None]), ("F", ["a,b"]), ("G", ["\\N"]), ("H", ["a", "b\tc"])]
    catalog.save_table(spark.createDataFrame([("old", ["old"])], schema), f"{database}.films")
    films = spark.createDataFrame(kept + bad, schema)
    for k in range(2):
        stored = s.film_table_replace(spark, films, str(tmp_path / f"films-{k}"), f"{database}.films")
        assert sorted(map(tuple, stored.collect()), key=str) == sorted(kept, key=str)
        assert sorted(r.movie for r in spark.table(f"{database}.films_rejects").collect()) == sorted(m for m, _ in bad)


def test_subscription_rates_keep_unknown_values_apart(spark):
    rows = [("a", "unknown", "yes"), ("a", None, "no"), ("a", None, None), ("b", "unknown", "yes")]
    found = b.bank_subscription_rates(spark.createDataFrame(rows, "job string, loan string, y string"), ["job", "loan"])
    assert {tuple(r) for r in found.collect()} == {
        ("job", "a", 3, 1, 1 / 3), ("job", "b", 1, 1, 1.0), ("loan", "unknown", 2, 2, 1.0), ("loan", None, 2, 0, 0.0)}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1
