"""Game usage: day-partitioned loading, player profiles, legal review and ad audiences.

Input ``game_usage_raw(user_id, p_date, gender, age, duration)``: one user's online hours on
one day.  Only rows whose ``p_date`` is eight digits forming a real date are loadable; the
others are reported, never loaded.  ``user_city(user_id, city)`` locates users; its ids may
carry padding spaces.

Sequences per user ("declining usage") are computed on one row per (user, day): within a
day the records are ordered by duration ascending, so a day cannot contain a fall, and only
the boundary between a day's last record and the next day's first record matters.  That
keeps each user's window bounded by the number of days, however many records a user has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.dates import is_compact_day, parse_compact_day
from tablecraft.operators.ranking import global_positions
from tablecraft.session import ensure_checkpoint_dir, new_name
from tablecraft.sources import catalog
from tablecraft.sources.tables import read_table, table_path

RAW_USAGE_SCHEMA = "user_id string, p_date string, gender string, age int, duration double"
USAGE_COLUMNS = ["user_id", "gender", "age", "duration", "p_date"]

# DuckDB: rows whose p_date is eight digits forming a real date
USAGE_SQL = (
    "SELECT * FROM game_usage_raw WHERE regexp_full_match(p_date, '[0-9]{8}') AND "
    "try_cast(substr(p_date, 1, 4) || '-' || substr(p_date, 5, 2) || '-' || substr(p_date, 7, 2) AS DATE) IS NOT NULL"
)


def usage_rows(raw: DataFrame) -> DataFrame:
    """Loadable usage rows (``p_date`` is a valid ``yyyyMMdd`` day)."""
    return raw.filter(is_compact_day("p_date"))


def rejected_usage_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(~is_compact_day("p_date"))


# ---------------------------------------------------------------- partitioned table

def create_usage_table(spark: SparkSession, table: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {catalog.quote(table)} "
        "(user_id STRING, gender STRING, age INT, duration DOUBLE, p_date STRING) USING parquet PARTITIONED BY (p_date)"
    )


def load_usage_partitions(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Copy loadable rows into ``table`` partitioned by ``p_date``, replacing only those days.

    Partitions of days that are not in ``raw`` keep their rows; a rerun leaves the same
    table.  Unloadable rows go to ``<table>_rejects`` (replaced on each run).  Returns the
    stored table.
    """
    create_usage_table(spark, table)

    def load_days() -> None:
        # a day's rows meet before the write, so files do not multiply by tasks; large days still split
        usage_rows(raw).select(*USAGE_COLUMNS).hint("rebalance", "p_date").write.insertInto(table, overwrite=True)

    def report_rejects() -> None:
        catalog.save_table(rejected_usage_rows(raw), f"{table}_rejects")

    with catalog.dynamic_partition_overwrite(spark):
        catalog.run_parallel(load_days, report_rejects)
    return spark.table(table)


USAGE_PARTITION_LOAD_SQL = f"""
SELECT row_number() OVER (ORDER BY age DESC NULLS LAST, user_id NULLS FIRST, p_date NULLS FIRST,
                          duration NULLS FIRST, gender NULLS FIRST) AS pos,
       user_id, gender, age, duration, p_date
FROM ({USAGE_SQL})
"""


def _age_order() -> list:
    return [F.desc_nulls_last("age"), F.asc("user_id"), F.asc("p_date"), F.asc("duration"), F.asc("gender")]


def usage_partition_load(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Load the usage partitions and list the table by age, oldest first, with a position."""
    stored = load_usage_partitions(spark, raw, table)
    ranked = global_positions(stored, _age_order(), out="pos")
    return ranked.select("pos", *USAGE_COLUMNS)


def run_usage_partition_load(spark: SparkSession, root: str) -> DataFrame:
    database, _ = catalog.scratch_database(spark, "game")
    return usage_partition_load(spark, read_table(spark, root, "game_usage_raw", RAW_USAGE_SCHEMA),
                                f"{database}.game_user")


def _built_usage_table(spark: SparkSession, root: str) -> str:
    database, _ = catalog.scratch_database(spark, "game")
    table = f"{database}.game_user"
    load_usage_partitions(spark, read_table(spark, root, "game_usage_raw"), table)
    return table


OVERWRITE_PARTITION_SQL = f"""
SELECT user_id, gender, age, duration, p_date FROM ({USAGE_SQL}) WHERE p_date <> '20260115'
UNION ALL
SELECT user_id, gender, age, duration, p_date FROM ({USAGE_SQL})
WHERE p_date = '20260115' AND duration IS NOT NULL AND duration >= 0
"""


def overwrite_partition(spark: SparkSession, table: str, rows: DataFrame, day: str) -> DataFrame:
    """Replace partition ``p_date = day`` of ``table`` with ``rows``; other days are untouched.

    A static partition spec is used, so only that directory is rewritten; with no rows the
    partition ends up empty, and a day that the table lacks is not added.  The rows are checkpointed first, so they may be derived from
    the partition they replace.
    """
    ensure_checkpoint_dir(spark)
    staged = rows.select("user_id", "gender", "age", "duration").checkpoint(eager=True)
    partition = f"PARTITION (p_date = {catalog.sql_text(day)})"
    if staged.isEmpty() and spark.sql(f"SHOW PARTITIONS {catalog.quote(table)} {partition}").isEmpty():
        return spark.table(table).select(*USAGE_COLUMNS)
    view = new_name("_partition_rows")
    staged.createOrReplaceTempView(view)
    try:
        spark.sql(
            f"INSERT OVERWRITE TABLE {catalog.quote(table)} {partition} "
            f"SELECT user_id, gender, age, duration FROM {view}"
        )
    finally:
        spark.catalog.dropTempView(view)
    return spark.table(table).select(*USAGE_COLUMNS)


def run_overwrite_partition(spark: SparkSession, root: str, day: str = "20260115") -> DataFrame:
    table = _built_usage_table(spark, root)
    current = spark.table(table)
    cleaned = current.filter((F.col("p_date") == day) & F.col("duration").isNotNull() & (F.col("duration") >= 0))
    return overwrite_partition(spark, table, cleaned, day)


DROP_PARTITION_SQL = f"SELECT p_date, count(*) AS rows FROM ({USAGE_SQL}) WHERE p_date <> '20260101' GROUP BY p_date"


def drop_partition(spark: SparkSession, table: str, day: str) -> DataFrame:
    """Remove one day's partition and report the remaining partitions with their row counts."""
    spark.sql(f"ALTER TABLE {catalog.quote(table)} DROP IF EXISTS PARTITION (p_date = {catalog.sql_text(day)})")
    return catalog.partition_rows(spark, table, "p_date")


def run_drop_partition(spark: SparkSession, root: str) -> DataFrame:
    return drop_partition(spark, _built_usage_table(spark, root), "20260101")


PARTITION_UNION_DISTINCT_SQL = f"""
SELECT user_id, gender, age, duration, p_date FROM ({USAGE_SQL}) WHERE p_date = '20260102'
UNION
SELECT user_id, gender, age, duration, p_date FROM ({USAGE_SQL}) WHERE p_date = '20260209'
"""


def partition_union_distinct(spark: SparkSession, table: str, day_a: str, day_b: str) -> DataFrame:
    """Rows of two partitions combined with duplicates removed (SQL ``UNION``).

    Each side filters on the partition key, so only the two directories are scanned.
    """
    t = spark.table(table).select(*USAGE_COLUMNS)
    return t.filter(F.col("p_date") == day_a).union(t.filter(F.col("p_date") == day_b)).distinct()


def run_partition_union_distinct(spark: SparkSession, root: str) -> DataFrame:
    return partition_union_distinct(spark, _built_usage_table(spark, root), "20260102", "20260209")


def attach_partition_folders(spark: SparkSession, table: str, location: str, explicit_days: list[str]) -> DataFrame:
    """Make day folders written outside the catalog queryable.

    Declares ``table`` over ``location``, adds ``explicit_days`` by name and discovers the
    remaining ``p_date=...`` folders; folders not named as partitions are skipped.  Returns
    one row per registered partition with its row count (0 for an empty folder).
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {catalog.quote(table)} "
        "(user_id STRING, gender STRING, age INT, duration DOUBLE, p_date STRING) USING parquet "
        f"PARTITIONED BY (p_date) LOCATION {catalog.sql_text(location)}"
    )
    if explicit_days:
        specs = " ".join(f"PARTITION (p_date = {catalog.sql_text(d)})" for d in explicit_days)
        spark.sql(f"ALTER TABLE {catalog.quote(table)} ADD IF NOT EXISTS {specs}")
    spark.sql(f"MSCK REPAIR TABLE {catalog.quote(table)} ADD PARTITIONS")
    return catalog.partition_rows(spark, table, "p_date")


# ---------------------------------------------------------------- a summary kept up to date

PLAYER_SUMMARY_REFRESH_SQL = f"""
SELECT user_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days,
       coalesce(sum(duration) FILTER (WHERE duration > 0), 0) AS hours
FROM (SELECT *, CAST(substr(p_date, 1, 4) || '-' || substr(p_date, 5, 2) || '-' || substr(p_date, 7, 2) AS DATE) AS day
      FROM ({USAGE_SQL}) WHERE p_date <> '20260115' OR duration >= 0)
GROUP BY user_id
"""

PLAYER_TOTALS = "user_id STRING, first_day DATE, last_day DATE, days BIGINT, hours DOUBLE"


def create_player_tables(spark: SparkSession, database: str) -> None:
    """The usage table by day, each player's totals by month, and the summary, all in ``database``."""
    create_usage_table(spark, f"{database}.game_user")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog.quote(database)}.player_months ({PLAYER_TOTALS}, month STRING) "
              "USING parquet PARTITIONED BY (month)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog.quote(database)}.player_summary ({PLAYER_TOTALS}) USING parquet")


def update_player_summary(spark: SparkSession, database: str, months: list[str]) -> DataFrame:
    """Bring the summary up to date after days of ``months`` ('yyyyMM') were loaded or replaced.

    Only the usage of these months is read again; it replaces the months' totals, so what a
    replaced day had added is gone.  The summary is then rolled up from one row per player and
    month.  Nothing is subtracted: a run that broke off is mended by running it again.
    """
    usage = spark.table(f"{database}.game_user")
    for month in months:
        played = F.sum(F.when(F.col("duration") > 0, F.col("duration"))).alias("hours")
        days = usage.filter(F.col("p_date").between(f"{month}01", f"{month}31")).groupBy("user_id", "p_date").agg(played)
        day = parse_compact_day("p_date")
        totals = days.groupBy("user_id").agg(
            F.min(day).alias("first_day"), F.max(day).alias("last_day"), F.count(F.lit(1)).alias("days"),
            F.coalesce(F.sum("hours"), F.lit(0.0)).alias("hours"))
        catalog.insert_partition(spark, totals, f"{database}.player_months", {"month": month}, overwrite=True)
    summary = spark.table(f"{database}.player_months").groupBy("user_id").agg(
        F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), F.sum("days").alias("days"),
        F.sum("hours").alias("hours"))
    summary.write.insertInto(f"{database}.player_summary", overwrite=True)
    return spark.table(f"{database}.player_summary")


def load_player_usage(spark: SparkSession, raw: DataFrame, database: str) -> DataFrame:
    """Load usage month by month, each replacing only its own days, and update the summary after each load.

    The list of months is short whatever the number of rows, as it is bounded by the calendar.
    """
    create_player_tables(spark, database)
    rows = usage_rows(raw)
    months = [r[0] for r in rows.select(F.substring("p_date", 1, 6)).distinct().collect()]
    for month in sorted(months):
        load = rows.filter(F.col("p_date").startswith(month))
        catalog.replace_partitions(spark, load, f"{database}.game_user", "p_date", [])
        update_player_summary(spark, database, [month])
    return spark.table(f"{database}.player_summary")


def reload_player_day(spark: SparkSession, rows: DataFrame, database: str, day: str) -> DataFrame:
    """Replace one day's usage by ``rows`` and correct the summary; a player left without rows disappears."""
    overwrite_partition(spark, f"{database}.game_user", rows, day)
    return update_player_summary(spark, database, [day[:6]])


def run_player_summary_refresh(spark: SparkSession, root: str, day: str = "20260115") -> DataFrame:
    """Each player's first and last day, days and hours, after monthly loads and one corrected day."""
    database, _ = catalog.scratch_database(spark, "players")
    load_player_usage(spark, read_table(spark, root, "game_usage_raw", RAW_USAGE_SCHEMA), database)
    corrected = spark.table(f"{database}.game_user").filter((F.col("p_date") == day) & (F.col("duration") >= 0))
    return reload_player_day(spark, corrected, database, day)


# ---------------------------------------------------------------- profiles

AVG_USAGE_PER_USER_SQL = f"SELECT user_id, avg(duration) AS avg_duration FROM ({USAGE_SQL}) GROUP BY user_id"


def avg_usage_per_user(usage: DataFrame) -> DataFrame:
    """Mean daily hours per user over non-NULL durations (repeated lines counting)."""
    return usage.groupBy("user_id").agg(F.avg("duration").alias("avg_duration"))


def run_avg_usage_per_user(spark: SparkSession, root: str) -> DataFrame:
    return avg_usage_per_user(usage_rows(read_table(spark, root, "game_usage_raw")))


HEAVY_USE_MINORS_SQL = f"""
SELECT DISTINCT user_id, gender, age FROM ({USAGE_SQL})
WHERE age < 15 AND user_id IN (SELECT user_id FROM ({USAGE_SQL}) WHERE duration > 2)
"""


def heavy_use_minors(usage: DataFrame, age: int = 15, hours: float = 2) -> DataFrame:
    """Users with a row under ``age`` and any row over ``hours``, not necessarily the same row.

    Rows are first reduced to distinct (user, gender, age) with a per-group flag; the
    per-user "any heavy day" is then a window over those few rows per user.
    """
    profiles = usage.groupBy("user_id", "gender", "age").agg(F.max(F.col("duration") > hours).alias("_heavy"))
    any_heavy = F.max("_heavy").over(Window.partitionBy("user_id"))
    return profiles.withColumn("_any", any_heavy).filter(F.col("_any") & (F.col("age") < age)).select(
        "user_id", "gender", "age")


def store_heavy_use_minors(spark: SparkSession, usage: DataFrame, table: str) -> DataFrame:
    """Write :func:`heavy_use_minors` as ``table`` (replaced on rerun) and return it."""
    catalog.save_table(heavy_use_minors(usage), table)
    return spark.table(table)


def run_heavy_use_minors(spark: SparkSession, root: str) -> DataFrame:
    database, _ = catalog.scratch_database(spark, "legal")
    usage = usage_rows(read_table(spark, root, "game_usage_raw"))
    return store_heavy_use_minors(spark, usage, f"{database}.legal_dept_users")


GENDER_RATIO_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, gender FROM ({USAGE_SQL}))
SELECT count(DISTINCT user_id) AS total_users, count(*) FILTER (WHERE gender = 'm') AS male_count,
       count(*) FILTER (WHERE gender = 'f') AS female_count,
       CAST(count(*) FILTER (WHERE gender = 'm') AS DOUBLE) / nullif(count(*) FILTER (WHERE gender = 'f'), 0)
         AS gender_ratio
FROM p
"""


def gender_ratio(usage: DataFrame) -> DataFrame:
    """Users, male and female counts over distinct (user, gender) pairs, and males per female."""
    pairs = usage.select("user_id", "gender").distinct()
    counts = pairs.agg(
        F.count_distinct("user_id").alias("total_users"),
        F.count_if(F.col("gender") == "m").alias("male_count"),
        F.count_if(F.col("gender") == "f").alias("female_count"),
    )
    return counts.withColumn("gender_ratio", F.try_divide(F.col("male_count").cast("double"), F.col("female_count")))


def run_gender_ratio(spark: SparkSession, root: str) -> DataFrame:
    return gender_ratio(usage_rows(read_table(spark, root, "game_usage_raw")))


AGE_SPLIT_SQL = f"""
WITH p AS (SELECT DISTINCT user_id, age FROM ({USAGE_SQL}))
SELECT count(DISTINCT user_id) AS total_users, count(*) FILTER (WHERE age < 15) AS under_15_count,
       count(*) FILTER (WHERE age >= 15) AS above_15_count
FROM p
"""


def age_split(usage: DataFrame, cut: int = 15) -> DataFrame:
    """Users, and distinct (user, age) pairs below and at-or-above ``cut``."""
    pairs = usage.select("user_id", "age").distinct()
    return pairs.agg(
        F.count_distinct("user_id").alias("total_users"),
        F.count_if(F.col("age") < cut).alias(f"under_{cut}_count"),
        F.count_if(F.col("age") >= cut).alias(f"above_{cut}_count"),
    )


def run_age_split(spark: SparkSession, root: str) -> DataFrame:
    return age_split(usage_rows(read_table(spark, root, "game_usage_raw")))


AGE_BANDS_SQL = f"""
SELECT b.band, count(DISTINCT u.user_id) AS users
FROM (VALUES ('<15'), ('15-20'), ('20-25'), ('>=25')) b(band)
LEFT JOIN (SELECT user_id, CASE WHEN age < 15 THEN '<15' WHEN age < 20 THEN '15-20' WHEN age < 25 THEN '20-25'
                                WHEN age >= 25 THEN '>=25' END AS band FROM ({USAGE_SQL})) u ON u.band = b.band
GROUP BY b.band
"""


def age_bands(usage: DataFrame, edges: tuple[int, int, int] = (15, 20, 25)) -> DataFrame:
    """Distinct users in four half-open age bands; every band is reported, 0 when empty.

    Distinct (band, user) pairs are counted in one aggregate row and unpivoted with
    ``stack``, so no band list has to be joined in.
    """
    a, b, c = edges
    labels = [f"<{a}", f"{a}-{b}", f"{b}-{c}", f">={c}"]
    age = F.col("age")
    band = (F.when(age < a, labels[0]).when(age < b, labels[1]).when(age < c, labels[2])
            .when(age >= c, labels[3]))
    pairs = usage.select(band.alias("band"), "user_id").filter(F.col("band").isNotNull()).distinct()
    counts = pairs.agg(*[F.count_if(F.col("band") == lbl).alias(f"_c{i}") for i, lbl in enumerate(labels)])
    stacked = ", ".join(f"'{lbl}', _c{i}" for i, lbl in enumerate(labels))
    return counts.selectExpr(f"stack(4, {stacked}) AS (band, users)")


def run_age_bands(spark: SparkSession, root: str) -> DataFrame:
    return age_bands(usage_rows(read_table(spark, root, "game_usage_raw")))


CITY_AUDIENCE_SQL = f"""
SELECT DISTINCT u.user_id, u.gender, u.age, c.city
FROM ({USAGE_SQL}) u JOIN user_city c ON trim(u.user_id) = trim(c.user_id)
WHERE trim(c.city) IN ('beijing', 'shanghai', 'guangzhou') AND u.age > 15
"""


def city_audience(usage: DataFrame, cities: DataFrame, allowed: tuple[str, ...] = ("beijing", "shanghai", "guangzhou"),
                  age: int = 15) -> DataFrame:
    """Users over ``age`` located in one of the ``allowed`` cities.

    Ids and city names are compared with surrounding spaces removed; the output keeps them as
    stored.  Both sides are reduced (distinct profiles, listed cities) before the join.
    """
    profiles = usage.filter(F.col("age") > age).select("user_id", "gender", "age").distinct()
    located = cities.filter(F.trim("city").isin(list(allowed))).select(
        F.trim("user_id").alias("_uid"), "city").distinct()
    joined = profiles.join(located, F.trim("user_id") == F.col("_uid"))
    return joined.select("user_id", "gender", "age", "city").distinct()


def run_city_audience(spark: SparkSession, root: str) -> DataFrame:
    return city_audience(usage_rows(read_table(spark, root, "game_usage_raw")), read_table(spark, root, "user_city"))


CITY_DAILY_USAGE_SQL = f"""
WITH c AS (SELECT DISTINCT trim(user_id) AS uid, trim(city) AS city FROM user_city
           WHERE trim(city) IN ('beijing', 'shanghai', 'guangzhou')),
d AS (SELECT trim(user_id) AS uid, p_date, sum(duration) AS hours FROM ({USAGE_SQL}) GROUP BY 1, 2)
SELECT c.city, d.p_date, count(*) AS users, sum(d.hours) AS hours
FROM d JOIN c ON d.uid = c.uid GROUP BY c.city, d.p_date
"""


def city_daily_usage(usage: DataFrame, cities: DataFrame,
                     allowed: tuple[str, ...] = ("beijing", "shanghai", "guangzhou")) -> DataFrame:
    """Players and hours played per listed city and day.

    Users and cities are matched on ids with surrounding spaces removed, and a city name
    is the trimmed name.  Usage is summed per (user, day) before the join and each user's
    cities are de-duplicated, so a repeated city row never counts hours twice; a user
    located in two listed cities counts in both.  ``hours`` is NULL when every duration
    of the city's day is NULL.
    """
    per_day = usage.groupBy(F.trim("user_id").alias("_uid"), "p_date").agg(F.sum("duration").alias("_hours"))
    located = cities.select(F.trim("user_id").alias("_uid"), F.trim("city").alias("city")).filter(
        F.col("city").isin(list(allowed))).distinct()
    joined = per_day.join(located, "_uid")
    return joined.groupBy("city", "p_date").agg(F.count(F.lit(1)).alias("users"), F.sum("_hours").alias("hours"))


def run_city_daily_usage(spark: SparkSession, root: str) -> DataFrame:
    return city_daily_usage(usage_rows(read_table(spark, root, "game_usage_raw")), read_table(spark, root, "user_city"))


# ---------------------------------------------------------------- declining usage

_FALLS_SQL = f"""
WITH s AS (SELECT user_id, duration,
                  lag(duration) OVER (PARTITION BY user_id ORDER BY p_date, duration ASC NULLS FIRST) AS prev
           FROM ({USAGE_SQL}))
SELECT user_id, count(*) AS n, count(*) FILTER (WHERE duration < prev) AS falls,
       count(*) FILTER (WHERE duration IS NULL) AS nulls
FROM s GROUP BY user_id
"""

DECLINING_USAGE_SQL = f"""
SELECT DISTINCT u.user_id, u.gender, u.age FROM ({USAGE_SQL}) u JOIN ({_FALLS_SQL}) f USING (user_id)
WHERE f.falls = 2 AND u.age > 15
"""

CONTINUOUS_DECLINE_USERS_SQL = f"""
SELECT DISTINCT u.user_id, u.gender, u.age, f.falls AS steps FROM ({USAGE_SQL}) u JOIN ({_FALLS_SQL}) f USING (user_id)
WHERE f.n >= 2 AND f.nulls = 0 AND f.falls = f.n - 1 AND u.age > 15
"""


def usage_steps(usage: DataFrame) -> DataFrame:
    """Per user: records ``n``, falls between consecutive records, NULL durations, and
    whether any day has more than one record.

    Records are ordered by day, then duration ascending with NULL first.  A day's first
    record is NULL if the day has a NULL duration, else the day's minimum; its last record
    is the day's maximum (NULL when all are NULL).  A fall can only happen from one day's
    last record to the next day's first record.
    """
    days = usage.groupBy("user_id", "p_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("duration").isNull()).alias("_nulls"),
        F.min("duration").alias("_min"),
        F.max("duration").alias("_max"),
    )
    first = F.when(F.col("_nulls") > 0, F.lit(None)).otherwise(F.col("_min"))
    prev_last = F.lag("_max").over(Window.partitionBy("user_id").orderBy("p_date"))
    steps = days.withColumn("_first", first).withColumn("_prev_last", prev_last)
    return steps.groupBy("user_id").agg(
        F.sum("_n").alias("n"),
        F.count_if(F.col("_first") < F.col("_prev_last")).alias("falls"),
        F.sum("_nulls").alias("nulls"),
        F.max("_n").alias("max_per_day"),
    )


def declining_usage(usage: DataFrame, drops: int = 2, age: int = 15) -> DataFrame:
    """Users over ``age`` whose daily hours fell exactly ``drops`` times between records."""
    falls = usage_steps(usage).filter(F.col("falls") == drops).select("user_id")
    profiles = usage.filter(F.col("age") > age).select("user_id", "gender", "age").distinct()
    return profiles.join(falls, "user_id", "left_semi")


def run_declining_usage(spark: SparkSession, root: str) -> DataFrame:
    return declining_usage(usage_rows(read_table(spark, root, "game_usage_raw")))


def continuous_decline_users(usage: DataFrame, age: int = 15) -> DataFrame:
    """Users over ``age`` with at least two records, no NULL duration, and a fall at every step.

    Two records on one day are ordered ascending, so such a user never qualifies.
    """
    steps = usage_steps(usage)
    ok = steps.filter((F.col("n") >= 2) & (F.col("nulls") == 0) & (F.col("falls") == F.col("n") - 1))
    profiles = usage.filter(F.col("age") > age).select("user_id", "gender", "age").distinct()
    return profiles.join(ok.select("user_id", F.col("falls").alias("steps")), "user_id")


def run_continuous_decline_users(spark: SparkSession, root: str) -> DataFrame:
    return continuous_decline_users(usage_rows(read_table(spark, root, "game_usage_raw")))


# ---------------------------------------------------------------- returning players

_PLAY_DAYS_SQL = f"""
SELECT DISTINCT user_id,
       CAST(substr(p_date, 1, 4) || '-' || substr(p_date, 5, 2) || '-' || substr(p_date, 7, 2) AS DATE) AS day
FROM ({USAGE_SQL}) WHERE duration > 0
"""

PLAYER_RETURN_DAYS_SQL = f"""
WITH d AS ({_PLAY_DAYS_SQL}), f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id)
SELECT first_day, count(*) AS new_players, count(a.day) AS back_1, count(b.day) AS back_7, count(c.day) AS back_30
FROM f LEFT JOIN d a ON a.user_id = f.user_id AND a.day = first_day + 1
       LEFT JOIN d b ON b.user_id = f.user_id AND b.day = first_day + 7
       LEFT JOIN d c ON c.user_id = f.user_id AND c.day = first_day + 30
GROUP BY first_day
"""


def player_return_days(usage: DataFrame, after: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per first day of play, the new players and how many of them played again exactly ``after`` days later.

    A player's distinct play days are one set, at most as large as the calendar, which is merged
    before the only shuffle by player; the later days are looked up in it.
    """
    day = F.datediff(parse_compact_day("p_date"), F.lit("1970-01-01").cast("date"))
    played = usage.filter(F.col("duration") > 0).select("user_id", day.alias("_day"))
    players = played.groupBy("user_id").agg(F.min("_day").alias("_first"), F.collect_set("_day").alias("_days"))
    back = [F.array_contains("_days", F.col("_first") + n).alias(f"_back_{n}") for n in after]
    flags = players.select(F.date_add(F.lit("1970-01-01").cast("date"), F.col("_first")).alias("first_day"), *back)
    return flags.groupBy("first_day").agg(
        F.count(F.lit(1)).alias("new_players"), *[F.count_if(f"_back_{n}").alias(f"back_{n}") for n in after])


def run_player_return_days(spark: SparkSession, root: str) -> DataFrame:
    return player_return_days(usage_rows(read_table(spark, root, "game_usage_raw")))


USAGE_STREAKS_SQL = f"""
WITH d AS ({_PLAY_DAYS_SQL}),
r AS (SELECT user_id, count(*) AS n, max(day) AS streak_end
      FROM (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS run FROM d)
      GROUP BY user_id, run)
SELECT u.user_id, CAST(coalesce(max(r.n), 0) AS INTEGER) AS longest_streak,
       arg_max(r.streak_end, r.n * 1000000 + date_diff('day', DATE '1970-01-01', r.streak_end)) AS streak_end
FROM (SELECT DISTINCT user_id FROM ({USAGE_SQL})) u LEFT JOIN r USING (user_id) GROUP BY u.user_id
"""


def usage_streaks(usage: DataFrame) -> DataFrame:
    """Per player, the longest run of consecutive days with play time and its last day, the latest run among equals.

    As for returning players, each player's distinct play days are one small set after a single
    shuffle; the runs are found by going through it in order.
    """
    day = F.datediff(parse_compact_day("p_date"), F.lit("1970-01-01").cast("date"))
    days = usage.groupBy("user_id").agg(F.sort_array(F.collect_set(F.when(F.col("duration") > 0, day))).alias("_days"))
    none = F.lit(None).cast("int")
    start = F.struct(none.alias("last"), F.lit(0).alias("run"), F.lit(0).alias("longest"), none.alias("end"))

    def follow(runs: F.Column, x: F.Column) -> F.Column:
        run = F.when(x == runs["last"] + 1, runs["run"] + 1).otherwise(1)
        longer = run >= runs["longest"]
        return F.struct(x.alias("last"), run.alias("run"), F.when(longer, run).otherwise(runs["longest"]).alias("longest"),
                        F.when(longer, x).otherwise(runs["end"]).alias("end"))

    runs = days.select("user_id", F.aggregate("_days", start, follow).alias("_r"))
    return runs.select("user_id", F.col("_r.longest").alias("longest_streak"),
                       F.date_add(F.lit("1970-01-01").cast("date"), F.col("_r.end")).alias("streak_end"))


def run_usage_streaks(spark: SparkSession, root: str) -> DataFrame:
    return usage_streaks(usage_rows(read_table(spark, root, "game_usage_raw")))


# ---------------------------------------------------------------- chosen settings

PLAYER_SETTINGS_REPORT_SQL = f"""
WITH s AS (SELECT trim(user_id) AS player, arg_max(coalesce(settings, ''), record_id) AS t FROM player_settings GROUP BY 1),
p AS (SELECT player, unnest(l) AS piece, unnest(generate_series(1, len(l))) AS pos
      FROM (SELECT player, list_filter(list_transform(string_split(t, ','), lambda x: trim(x)), lambda x: x <> '') AS l FROM s)),
k AS (SELECT player, lower(string_split(piece, ':')[1]) AS setting, pos,
             CASE WHEN contains(piece, ':') THEN substr(piece, instr(piece, ':') + 1) END AS value FROM p),
l AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY player, setting ORDER BY pos DESC) = 1),
h AS (SELECT trim(user_id) AS player, sum(duration) AS hours FROM ({USAGE_SQL}) WHERE duration > 0 GROUP BY 1)
SELECT setting, value, count(*) AS players, coalesce(sum(hours), 0) AS hours, coalesce(sum(hours), 0) / count(*) AS hours_per_player
FROM l LEFT JOIN h USING (player) GROUP BY setting, value
"""


def last_settings(text: F.Column) -> F.Column:
    """The ``setting, value`` pairs of 'k:v,k:v' text, where a setting given twice has its last value.

    Names are in lower case and values as they stand; the value is NULL in a piece without ':'.
    """
    pieces = F.filter(F.transform(F.split(text, ",", -1), lambda x: F.trim(x)), lambda x: x != "")
    pairs = F.transform(pieces, lambda x: F.struct(
        F.lower(F.substring_index(x, ":", 1)).alias("setting"),
        F.when(x.contains(":"), F.regexp_replace(x, "(?s)^[^:]*:", "")).alias("value")))
    names = F.transform(pairs, lambda x: x["setting"])
    return F.filter(pairs, lambda x, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), x["setting"]))


def player_settings_report(settings: DataFrame, usage: DataFrame) -> DataFrame:
    """Per setting and value, the players who have it and the hours that they played.

    A player's latest record counts, also when it is empty.  Hours are summed per player before the join.
    """
    latest = settings.groupBy(F.trim("user_id").alias("_player")).agg(F.max_by("settings", "record_id").alias("_text"))
    chosen = latest.select("_player", F.inline(last_settings(F.col("_text"))))
    hours = usage.filter(F.col("duration") > 0).groupBy(F.trim("user_id").alias("_player")).agg(F.sum("duration").alias("_hours"))
    report = chosen.join(hours, "_player", "left").groupBy("setting", "value").agg(
        F.count(F.lit(1)).alias("players"), F.coalesce(F.sum("_hours"), F.lit(0.0)).alias("hours"))
    return report.withColumn("hours_per_player", F.col("hours") / F.col("players"))


def run_player_settings_report(spark: SparkSession, root: str) -> DataFrame:
    return player_settings_report(read_table(spark, root, "player_settings"),
                                  usage_rows(read_table(spark, root, "game_usage_raw")))


# ---------------------------------------------------------------- quick looks and sketches

USAGE_RECORDS_BY_AGE_SQL = f"""
SELECT CAST(pos AS INTEGER) AS pos, user_id, p_date, gender, age, duration FROM (
  SELECT row_number() OVER (ORDER BY age DESC NULLS LAST, user_id NULLS FIRST, p_date NULLS FIRST,
                            duration NULLS FIRST, gender NULLS FIRST) AS pos, *
  FROM ({USAGE_SQL}))
WHERE pos <= 20
"""


def usage_records_by_age(usage: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` records by age (oldest first), then id, day, duration and gender.

    ``orderBy().limit()`` plans a distributed top-k; only ``k`` rows reach the final
    numbering.
    """
    top = usage.orderBy(*_age_order()).limit(k)
    pos = F.row_number().over(Window.orderBy(*_age_order()))
    return top.withColumn("pos", pos).select("pos", "user_id", "p_date", "gender", "age", "duration")


def run_usage_records_by_age(spark: SparkSession, root: str) -> DataFrame:
    return usage_records_by_age(usage_rows(read_table(spark, root, "game_usage_raw")))


def approx_daily_active_users(usage: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct players per day estimated with HyperLogLog++ (relative error ``rsd``)."""
    return usage.groupBy("p_date").agg(F.approx_count_distinct("user_id", rsd).alias("dau_approx"))


def run_approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_users(usage_rows(read_table(spark, root, "game_usage_raw")))


# ---------------------------------------------------------------- the game usage job

GAME_USAGE_JOB_SQL = f"""
SELECT 'game_user' AS table_name, count(*) AS row_count FROM ({USAGE_SQL})
UNION ALL SELECT 'high_duration_users', count(DISTINCT user_id) FROM ({USAGE_SQL}) WHERE duration > 2
UNION ALL SELECT 'legal_dept_users', count(*) FROM ({HEAVY_USE_MINORS_SQL})
UNION ALL SELECT 'avg_usage_per_user', count(*) FROM ({AVG_USAGE_PER_USER_SQL})
UNION ALL SELECT 'gender_ratio', 1
UNION ALL SELECT 'age_split', 1
UNION ALL SELECT 'age_bands', 4
UNION ALL SELECT 'city_audience', count(*) FROM ({CITY_AUDIENCE_SQL})
UNION ALL SELECT 'declining_usage', count(*) FROM ({DECLINING_USAGE_SQL})
"""


def attach_external(spark: SparkSession, table: str, schema: str, path: str) -> DataFrame:
    """Declare ``table`` over existing Parquet files at ``path``; dropping it keeps the files."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {catalog.quote(table)} ({schema}) USING parquet "
              f"LOCATION {catalog.sql_text(path)}")
    return spark.table(table)


def game_usage_job(spark: SparkSession, raw_path: str, city_path: str, database: str) -> DataFrame:
    """Attach the raw files, load day partitions, store the requested tables, report sizes.

    ``raw_path`` and ``city_path`` are existing Parquet files or folders, attached as
    external tables of ``database``.  Every stored table is replaced on a rerun.
    """
    raw = attach_external(spark, f"{database}.game_raw", RAW_USAGE_SCHEMA.replace(" string", " STRING"), raw_path)
    cities = attach_external(spark, f"{database}.user_city", "user_id STRING, city STRING", city_path)
    usage = load_usage_partitions(spark, raw, f"{database}.game_user")
    results = {
        "high_duration_users": usage.filter(F.col("duration") > 2).select("user_id").distinct(),
        "legal_dept_users": heavy_use_minors(usage),
        "avg_usage_per_user": avg_usage_per_user(usage),
        "gender_ratio": gender_ratio(usage),
        "age_split": age_split(usage),
        "age_bands": age_bands(usage),
        "city_audience": city_audience(usage, cities),
        "declining_usage": declining_usage(usage),
    }
    catalog.save_tables({f"{database}.{name}": df for name, df in results.items()})
    return catalog.table_sizes(spark, database, ["game_user", *results])


def run_game_usage_job(spark: SparkSession, root: str) -> DataFrame:
    database, _ = catalog.scratch_database(spark, "game_job")
    return game_usage_job(spark, table_path(root, "game_usage_raw"), table_path(root, "user_city"), database)
