"""Shop visit log: running totals, repeat visitors, top visitors, unique visitors.

Input ``visit_log(userid, shop, visitdate)``: one row per visit, identical rows are separate
visits.  ``visitdate`` is text, mostly ``yyyy/MM/dd``; a visit's day is that text read as a
calendar date (see :func:`tablecraft.functions.dates.parse_day`).

Scale notes: a single user may own a large share of all visits, so no job puts a user's raw
rows into one window partition.  Rows are first counted per (user, shop, day) with a
map-side combine; windows then run over those counts, whose size per user is bounded by the
number of distinct days and shops.  Jobs that must return one row per visit expand the
counts again at the end (:func:`tablecraft.operators.reshape.expand_counts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecraft.functions.dates import parse_day
from tablecraft.operators.ranking import top_k_per_group
from tablecraft.operators.reshape import expand_counts, weighted_entries
from tablecraft.sources import catalog
from tablecraft.sources.tables import read_table
from tablecraft.sources.text import write_delimited

VISIT_SCHEMA = "userid string, shop string, visitdate string"

# DuckDB form of parse_day over visitdate, shared by the SQL statements below
_DAY_SQL = (
    "CASE WHEN regexp_full_match(trim(replace(visitdate, '/', '-')), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN try_cast(trim(replace(visitdate, '/', '-')) AS DATE) END"
)
_VALID_SQL = f"SELECT userid, shop, {_DAY_SQL} AS visit_day FROM visit_log"
_VALID_VISITS_SQL = f"SELECT * FROM ({_VALID_SQL}) WHERE userid IS NOT NULL AND visit_day IS NOT NULL"


def typed_visits(visits: DataFrame) -> DataFrame:
    """Every visit row with its parsed day and a ``valid`` flag (user and day both known)."""
    return visits.select("userid", "shop", "visitdate", parse_day("visitdate").alias("visit_day")).withColumn(
        "valid", F.col("userid").isNotNull() & F.col("visit_day").isNotNull()
    )


def valid_visits(visits: DataFrame) -> DataFrame:
    """Visits with a known user and a readable day: ``userid, shop, visit_day``.

    Raw visits are typed first; an already typed table (with ``visit_day`` and ``valid``)
    is used as it is, so a stored visit table is not parsed again.
    """
    typed = visits if {"visit_day", "valid"} <= set(visits.columns) else typed_visits(visits)
    return typed.filter("valid").select("userid", "shop", "visit_day")


# ---------------------------------------------------------------- loading

VISIT_LOG_LOAD_SQL = f"""
SELECT userid, shop, visitdate, visit_day, (userid IS NOT NULL AND visit_day IS NOT NULL) AS valid
FROM (SELECT userid, shop, visitdate, {_DAY_SQL} AS visit_day FROM visit_log)
"""


def load_visit_table(spark: SparkSession, visits: DataFrame, database: str) -> DataFrame:
    """Write the typed visit table and a quarantine of invalid rows, replacing both.

    Returns the typed table as stored.  Invalid rows keep their raw fields in
    ``<database>.visits_quarantine``.
    """
    typed = typed_visits(visits)
    catalog.save_tables({
        f"{database}.visits": typed,
        f"{database}.visits_quarantine": typed.filter(~F.col("valid")).select("userid", "shop", "visitdate"),
    })
    return spark.table(f"{database}.visits")


def run_visit_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the raw visits into a typed visit table with a quarantine; return the table."""
    database, _ = catalog.scratch_database(spark, "visits")
    return load_visit_table(spark, read_table(spark, root, "visit_log", VISIT_SCHEMA), database)


LOAD_APPEND_TWICE_SQL = "SELECT userid, shop, visitdate FROM visit_log UNION ALL SELECT userid, shop, visitdate FROM visit_log"


def load_text_append(spark: SparkSession, path: str, table: str, sep: str = ",") -> None:
    """``LOAD DATA ... INTO``: append the rows of a delimited text folder to ``table``.

    Columns are matched by position, as a load into a text table does.
    """
    catalog.load_text(spark, path, table, sep, overwrite=False, escape=True)


def load_append_twice(spark: SparkSession, visits: DataFrame, work_dir: str, database: str) -> DataFrame:
    """Store the visits as text, then load that file into an empty table twice."""
    path = f"{work_dir}/visit_text"
    write_delimited(visits.select("userid", "shop", "visitdate"), path, ",", escape=True)
    table = f"{database}.visit_lines"
    spark.sql(f"CREATE TABLE {catalog.quote(table)} (userid STRING, shop STRING, visitdate STRING) USING parquet")
    load_text_append(spark, path, table)
    load_text_append(spark, path, table)
    return spark.table(table)


def run_load_append_twice(spark: SparkSession, root: str) -> DataFrame:
    database, location = catalog.scratch_database(spark, "visit_text")
    return load_append_twice(spark, read_table(spark, root, "visit_log"), location, database)


# ---------------------------------------------------------------- running totals

DAILY_CUMULATIVE_VISITS_SQL = f"""
SELECT userid, visit_day, day_visit_cnt,
       CAST(sum(day_visit_cnt) OVER (PARTITION BY userid ORDER BY visit_day) AS BIGINT) AS accum_visit_cnt
FROM (SELECT userid, visit_day, count(*) AS day_visit_cnt FROM ({_VALID_VISITS_SQL}) GROUP BY userid, visit_day)
"""


def daily_cumulative_visits(visits: DataFrame) -> DataFrame:
    """Visits per user and day, and each user's running total over days.

    Two shuffles: the count (after a map-side combine, so a hot user is cheap) and the
    running-sum window, which only sees one row per user and day.
    """
    daily = valid_visits(visits).groupBy("userid", "visit_day").agg(F.count(F.lit(1)).alias("day_visit_cnt"))
    upto = Window.partitionBy("userid").orderBy("visit_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("accum_visit_cnt", F.sum("day_visit_cnt").over(upto))


def run_daily_cumulative_visits(spark: SparkSession, root: str) -> DataFrame:
    return daily_cumulative_visits(read_table(spark, root, "visit_log"))


# ---------------------------------------------------------------- repeat visitors

REPEAT_VISITORS_SQL = f"""
SELECT DISTINCT userid FROM (
  SELECT userid, visit_day, lag(visit_day) OVER (PARTITION BY userid ORDER BY visit_day) AS prev_day
  FROM ({_VALID_VISITS_SQL}) WHERE shop = 'b')
WHERE prev_day IS NOT NULL AND visit_day - prev_day <= 10
"""


def repeat_visitors(visits: DataFrame, shop: str = "b", max_gap: int = 10) -> DataFrame:
    """Users with two consecutive visits to ``shop`` at most ``max_gap`` days apart.

    Two visits on one day are a gap of 0.  The visits are reduced to distinct days per user
    first: a day seen twice already qualifies, otherwise only neighbouring distinct days can.
    """
    days = (
        valid_visits(visits).filter(F.col("shop") == shop)
        .groupBy("userid", "visit_day").agg(F.count(F.lit(1)).alias("n"))
    )
    prev = F.lag("visit_day").over(Window.partitionBy("userid").orderBy("visit_day"))
    close = ((F.col("n") > 1) & F.lit(max_gap >= 0)) | (F.datediff("visit_day", "prev_day") <= max_gap)
    return days.withColumn("prev_day", prev).filter(close).select("userid").distinct()


def run_repeat_visitors(spark: SparkSession, root: str) -> DataFrame:
    return repeat_visitors(read_table(spark, root, "visit_log"))


# ---------------------------------------------------------------- top visitors

def visit_counts(visits: DataFrame) -> DataFrame:
    """Visits per (shop, userid), rows with no user left out; dates are not read."""
    return visits.filter(F.col("userid").isNotNull()).groupBy("shop", "userid").agg(
        F.count(F.lit(1)).alias("visit_cnt")
    )


TOP_VISITORS_WITH_TIES_SQL = """
SELECT shop, userid, visit_cnt FROM (
  SELECT shop, userid, visit_cnt, dense_rank() OVER (PARTITION BY shop ORDER BY visit_cnt DESC) AS r
  FROM (SELECT shop, userid, count(*) AS visit_cnt FROM visit_log WHERE userid IS NOT NULL GROUP BY shop, userid))
WHERE r <= 2
"""


def top_visitors_with_ties(visits: DataFrame, k: int = 2) -> DataFrame:
    """Per shop, every user whose visit count is among the shop's ``k`` highest distinct counts."""
    ranked = top_k_per_group(visit_counts(visits), ["shop"], [F.desc("visit_cnt")], k, out="_r", ties=True)
    return ranked.select("shop", "userid", "visit_cnt")


def run_top_visitors_with_ties(spark: SparkSession, root: str) -> DataFrame:
    return top_visitors_with_ties(read_table(spark, root, "visit_log"))


TOP_VISITORS_EXACT_SQL = """
SELECT shop, CAST(rn AS INTEGER) AS rn, userid, visit_cnt FROM (
  SELECT shop, userid, visit_cnt, row_number() OVER (PARTITION BY shop ORDER BY visit_cnt DESC, userid) AS rn
  FROM (SELECT shop, userid, count(*) AS visit_cnt FROM visit_log WHERE userid IS NOT NULL GROUP BY shop, userid))
WHERE rn <= 2
"""


def top_visitors_exact(visits: DataFrame, k: int = 2) -> DataFrame:
    """Per shop, at most ``k`` users with the most visits; the lower user id wins a tie."""
    ranked = top_k_per_group(visit_counts(visits), ["shop"], [F.desc("visit_cnt"), F.asc("userid")], k, out="rn")
    return ranked.select("shop", "rn", "userid", "visit_cnt")


def run_top_visitors_exact(spark: SparkSession, root: str) -> DataFrame:
    return top_visitors_exact(read_table(spark, root, "visit_log"))


# ---------------------------------------------------------------- unique visitors

UNIQUE_VISITORS_SQL = "SELECT shop, count(DISTINCT userid) AS uv FROM visit_log GROUP BY shop"


def unique_visitors(visits: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL users per shop (NULL shop is one group)."""
    return visits.groupBy("shop").agg(F.count_distinct("userid").alias("uv"))


def run_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    return unique_visitors(read_table(spark, root, "visit_log"))


def approx_unique_visitors(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct users per shop estimated with HyperLogLog++ (relative standard error ``rsd``).

    The sketch is merged map-side, so memory per shop is fixed whatever the shop's size.
    """
    return visits.groupBy("shop").agg(F.approx_count_distinct("userid", rsd).alias("uv_approx"))


def run_approx_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    return approx_unique_visitors(read_table(spark, root, "visit_log"))


# ---------------------------------------------------------------- first visits

FIRST_VISIT_FLAGS_SQL = f"""
SELECT userid, shop, visit_day,
       CAST(CASE WHEN row_number() OVER (PARTITION BY shop, userid ORDER BY visit_day) = 1 THEN 1 ELSE 0 END AS INTEGER)
         AS first_visit
FROM ({_VALID_VISITS_SQL})
"""


def first_visit_flags(visits: DataFrame) -> DataFrame:
    """Every valid visit, with ``first_visit`` 1 on one earliest visit per (shop, user).

    Visits are counted per (user, shop, day); the earliest day of each pair yields one
    flagged row and ``count - 1`` unflagged ones, and other days ``count`` unflagged rows.
    """
    days = valid_visits(visits).groupBy("userid", "shop", "visit_day").agg(F.count(F.lit(1)).alias("n"))
    first = F.col("visit_day") == F.min("visit_day").over(Window.partitionBy("shop", "userid"))
    days = days.withColumn("_flagged", F.when(first, 1).otherwise(0))
    flagged = F.col("_flagged")
    entries = weighted_entries(
        ({"first_visit": F.lit(1)}, flagged),
        ({"first_visit": F.lit(0)}, F.col("n") - flagged),
    )
    exploded = days.select("userid", "shop", "visit_day", F.explode(entries).alias("_e"))
    rows = exploded.select("userid", "shop", "visit_day", "_e.first_visit", "_e._n")
    return expand_counts(rows, "_n").select("userid", "shop", "visit_day", F.col("first_visit").cast("int"))


def run_first_visit_flags(spark: SparkSession, root: str) -> DataFrame:
    return first_visit_flags(read_table(spark, root, "visit_log"))


# ---------------------------------------------------------------- visitor sets

SHOP_VISITOR_SETS_SQL = """
SELECT shop,
       coalesce(list_sort(list_distinct(list(userid) FILTER (WHERE userid IS NOT NULL))), []) AS visitors,
       coalesce(array_to_string(list_sort(list_distinct(list(userid) FILTER (WHERE userid IS NOT NULL))), ','), '')
         AS visitor_list
FROM visit_log WHERE shop IS NOT NULL GROUP BY shop
"""


def shop_visitor_sets(visits: DataFrame) -> DataFrame:
    """Per shop, its distinct visitors as a sorted array and as one comma-joined string.

    The result row of a shop necessarily holds all of its visitors; the set is built with a
    partial (map-side) aggregation so repeated visits never leave their task.
    """
    grouped = visits.filter(F.col("shop").isNotNull()).groupBy("shop").agg(
        F.sort_array(F.collect_set("userid")).alias("visitors")
    )
    return grouped.withColumn("visitor_list", F.array_join("visitors", ","))


def run_shop_visitor_sets(spark: SparkSession, root: str) -> DataFrame:
    return shop_visitor_sets(read_table(spark, root, "visit_log"))


# ---------------------------------------------------------------- quarterly pivot

_QUARTERS = [(y, q) for y in (2022, 2023) for q in (1, 2, 3, 4)]

SHOP_QUARTERLY_VISIT_PIVOT_SQL = (
    "SELECT shop, "
    + ", ".join(
        f"count(*) FILTER (WHERE year(visit_day) = {y} AND quarter(visit_day) = {q}) AS q{y}_{q}" for y, q in _QUARTERS
    )
    + f", count(*) AS total FROM ({_VALID_SQL}) GROUP BY shop"
)


def shop_quarterly_visit_pivot(visits: DataFrame) -> DataFrame:
    """Visits per shop with one count column per calendar quarter of 2022 and 2023.

    A manual pivot (conditional counts in one aggregate), so the column set is fixed and the
    scan is read once; ``total`` also counts visits whose day cannot be read.
    """
    day = parse_day("visitdate")
    rows = visits.select("shop", F.year(day).alias("y"), F.quarter(day).alias("q"))
    counts = [F.count_if((F.col("y") == y) & (F.col("q") == q)).alias(f"q{y}_{q}") for y, q in _QUARTERS]
    return rows.groupBy("shop").agg(*counts, F.count(F.lit(1)).alias("total"))


def run_shop_quarterly_visit_pivot(spark: SparkSession, root: str) -> DataFrame:
    return shop_quarterly_visit_pivot(read_table(spark, root, "visit_log"))


# ---------------------------------------------------------------- return gaps

VISIT_RETURN_GAPS_SQL = f"""
SELECT userid, shop, visit_day, prev_day, CAST(visit_day - prev_day AS INTEGER) AS gap_days,
       CAST(visit_day + INTERVAL 14 DAY AS DATE) AS due_day
FROM (SELECT userid, shop, visit_day,
             lag(visit_day) OVER (PARTITION BY userid ORDER BY visit_day, shop NULLS FIRST) AS prev_day
      FROM ({_VALID_VISITS_SQL}))
"""


def visit_return_gaps(visits: DataFrame, due_after: int = 14) -> DataFrame:
    """Each valid visit with the day of the user's previous visit (any shop) and the gap.

    Order within a user is by day, then shop (NULL first); rows still tied are identical.
    Visits are counted per (user, day, shop): the first copy of a group follows the previous
    group, every further copy follows its own twin on the same day (gap 0).
    """
    groups = valid_visits(visits).groupBy("userid", "visit_day", "shop").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("userid").orderBy(F.col("visit_day"), F.col("shop").asc_nulls_first())
    groups = groups.withColumn("_prev_group", F.lag("visit_day").over(order))
    entries = weighted_entries(
        ({"prev_day": F.col("_prev_group")}, F.lit(1)),
        ({"prev_day": F.col("visit_day")}, F.col("n") - 1),
    )
    rows = groups.select("userid", "shop", "visit_day", F.explode(entries).alias("_e")).select(
        "userid", "shop", "visit_day", "_e.prev_day", "_e._n"
    )
    return expand_counts(rows, "_n").select(
        "userid", "shop", "visit_day", "prev_day",
        F.datediff("visit_day", "prev_day").alias("gap_days"),
        F.date_add("visit_day", due_after).alias("due_day"),
    )


def run_visit_return_gaps(spark: SparkSession, root: str) -> DataFrame:
    return visit_return_gaps(read_table(spark, root, "visit_log"))


# ---------------------------------------------------------------- sessions

VISIT_SESSIONS_SQL = f"""
WITH d AS (SELECT userid, visit_day, count(*) AS n FROM ({_VALID_VISITS_SQL}) GROUP BY userid, visit_day),
f AS (SELECT *, CASE WHEN lag(visit_day) OVER (PARTITION BY userid ORDER BY visit_day) IS NULL
                       OR visit_day - lag(visit_day) OVER (PARTITION BY userid ORDER BY visit_day) > 7
                     THEN 1 ELSE 0 END AS new_session FROM d),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY userid ORDER BY visit_day) AS session_no FROM f)
SELECT userid, CAST(session_no AS INTEGER) AS session_no, min(visit_day) AS session_start, max(visit_day) AS session_end,
       CAST(sum(n) AS BIGINT) AS visits, count(*) AS days
FROM s GROUP BY userid, session_no
"""


def visit_sessions(visits: DataFrame, max_gap: int = 7) -> DataFrame:
    """Each user's visits split into sessions: a gap of more than ``max_gap`` days between
    consecutive visit days starts a new session.

    One row per (user, session) with its number (1-based, in time order), first and last
    day, visits and distinct visit days.  Sessions are found on one row per (user, day), so
    a user's window holds at most one row per calendar day.
    """
    days = valid_visits(visits).groupBy("userid", "visit_day").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("userid").orderBy("visit_day")
    gap = F.datediff("visit_day", F.lag("visit_day").over(order))
    marked = days.withColumn("_new", F.when(gap.isNull() | (gap > max_gap), 1).otherwise(0))
    numbered = marked.withColumn(
        "session_no", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int"))
    return numbered.groupBy("userid", "session_no").agg(
        F.min("visit_day").alias("session_start"),
        F.max("visit_day").alias("session_end"),
        F.sum("n").alias("visits"),
        F.count(F.lit(1)).alias("days"),
    )


def run_visit_sessions(spark: SparkSession, root: str) -> DataFrame:
    return visit_sessions(read_table(spark, root, "visit_log"))


# ---------------------------------------------------------------- shops with common visitors

SHOP_SHARED_VISITORS_SQL = """
WITH v AS (SELECT DISTINCT userid, shop FROM visit_log WHERE userid IS NOT NULL AND shop IS NOT NULL),
n AS (SELECT shop, count(*) AS n FROM v GROUP BY shop),
p AS (SELECT a.shop AS shop_a, b.shop AS shop_b, count(*) AS shared_visitors
      FROM v a JOIN v b ON a.userid = b.userid AND a.shop < b.shop GROUP BY ALL)
SELECT shop_a, shop_b, shared_visitors, shared_visitors / (a.n + b.n - shared_visitors) AS similarity
FROM p JOIN n a ON a.shop = shop_a JOIN n b ON b.shop = shop_b
"""


def shop_shared_visitors(visits: DataFrame, piece: int = 1000) -> DataFrame:
    """For every two shops with a common visitor, how many they share and that number over the visitors of either.

    Each visitor's list of shops is joined with itself, and the pairs are counted where they arise.
    The list of a visitor of more than ``piece`` shops is dealt out in pieces, each of which meets
    the whole list in a task of its own, so that no visitor's pairs are left to one task.
    """
    lists = visits.filter("userid IS NOT NULL AND shop IS NOT NULL").select("userid", "shop").distinct()
    sizes = lists.groupBy("userid").agg(F.ceil(F.count(F.lit(1)) / piece).cast("int").alias("_pieces"))
    sized = lists.join(sizes.filter("_pieces > 1"), "userid", "left").withColumn("_pieces", F.coalesce("_pieces", F.lit(1)))
    dealt = sized.select("userid", F.pmod(F.xxhash64("shop"), "_pieces").cast("int").alias("_piece"), F.col("shop").alias("shop_a"))
    whole = sized.select("userid", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece"), F.col("shop").alias("shop_b"))
    shared = dealt.join(whole, ["userid", "_piece"]).filter("shop_a < shop_b").groupBy("shop_a", "shop_b").agg(
        F.count(F.lit(1)).alias("shared_visitors"))
    visitors = lists.groupBy("shop").agg(F.count(F.lit(1)).alias("n"))
    for side in ("a", "b"):
        shared = shared.join(visitors.select(F.col("shop").alias(f"shop_{side}"), F.col("n").alias(f"_{side}")), f"shop_{side}")
    either = F.col("_a") + F.col("_b") - F.col("shared_visitors")
    return shared.select("shop_a", "shop_b", "shared_visitors", (F.col("shared_visitors") / either).alias("similarity"))


def run_shop_shared_visitors(spark: SparkSession, root: str) -> DataFrame:
    return shop_shared_visitors(read_table(spark, root, "visit_log"))


SHOP_MONTHLY_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT shop, userid, date_trunc('month', visit_day)::DATE AS month FROM ({_VALID_VISITS_SQL}))
SELECT a.shop, strftime(a.month, '%Y-%m') AS month, count(*) AS visitors, count(b.userid) AS retained,
       count(b.userid) / count(*) AS retention_rate
FROM m a LEFT JOIN m b ON b.shop IS NOT DISTINCT FROM a.shop AND b.userid = a.userid AND b.month = a.month + INTERVAL 1 MONTH
GROUP BY a.shop, a.month
"""


def shop_monthly_retention(visits: DataFrame) -> DataFrame:
    """Per shop and month, its visitors and how many of them came back to it in the next month.

    The months of a visitor in a shop are one set, bounded by the calendar, in which the next
    month is looked up, so the visits are neither joined with themselves nor shuffled twice.
    """
    month = F.year("visit_day") * 12 + F.month("visit_day") - 1
    months = valid_visits(visits).groupBy("shop", "userid").agg(F.collect_set(month).alias("_months"))
    seen = months.select("shop", "_months", F.explode("_months").alias("_month"))
    counts = seen.groupBy("shop", "_month").agg(
        F.count(F.lit(1)).alias("visitors"), F.count_if(F.array_contains("_months", F.col("_month") + 1)).alias("retained"))
    name = F.date_format(F.make_date(F.floor(F.col("_month") / 12).cast("int"), F.col("_month") % 12 + 1, F.lit(1)), "yyyy-MM")
    return counts.select("shop", name.alias("month"), "visitors", "retained", (F.col("retained") / F.col("visitors")).alias("retention_rate"))


def run_shop_monthly_retention(spark: SparkSession, root: str) -> DataFrame:
    return shop_monthly_retention(read_table(spark, root, "visit_log"))


# ---------------------------------------------------------------- the visit job

VISIT_ANALYSIS_JOB_SQL = f"""
SELECT 'visits' AS table_name, count(*) AS row_count FROM visit_log
UNION ALL SELECT 'daily_cumulative_visits', count(*) FROM ({DAILY_CUMULATIVE_VISITS_SQL})
UNION ALL SELECT 'repeat_visitors', count(*) FROM ({REPEAT_VISITORS_SQL})
UNION ALL SELECT 'top_visitors_with_ties', count(*) FROM ({TOP_VISITORS_WITH_TIES_SQL})
UNION ALL SELECT 'top_visitors_exact', count(*) FROM ({TOP_VISITORS_EXACT_SQL})
UNION ALL SELECT 'unique_visitors', count(*) FROM ({UNIQUE_VISITORS_SQL})
"""


def visit_analysis_job(spark: SparkSession, visits: DataFrame, database: str) -> DataFrame:
    """Load the visits, store the five visit analyses as tables and report their sizes.

    Every table is replaced, so a rerun gives the same tables.  Every analysis starts from
    the stored typed table, whose days are already parsed.
    """
    stored = load_visit_table(spark, visits, database)
    results = {
        "daily_cumulative_visits": daily_cumulative_visits(stored),
        "repeat_visitors": repeat_visitors(stored),
        "top_visitors_with_ties": top_visitors_with_ties(stored),
        "top_visitors_exact": top_visitors_exact(stored),
        "unique_visitors": unique_visitors(stored),
    }
    catalog.save_tables({f"{database}.{name}": df for name, df in results.items()})
    names = ["visits", *results]
    return catalog.table_sizes(spark, database, names)


def run_visit_analysis_job(spark: SparkSession, root: str) -> DataFrame:
    database, _ = catalog.scratch_database(spark, "visit_job")
    return visit_analysis_job(spark, read_table(spark, root, "visit_log", VISIT_SCHEMA), database)
