"""Staff, exam and film tables: column functions, manual pivots, sets and hierarchies.

Inputs: ``employees(empno, ename, job, mgr, hiredate, sal, comm, deptno, gender)`` with
``mgr`` naming another employee; ``exam_scores(name, score, class)``;
``movie_genres(movie, category array<string>)``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.functions.dates import parse_day
from tablecraft.functions.numbers import percent_label
from tablecraft.functions.values import mixed_fallback
from tablecraft.session import ensure_checkpoint_dir
from tablecraft.sources import catalog
from tablecraft.sources.tables import read_table
from tablecraft.sources.text import write_delimited

EMPLOYEE_SCHEMA = (
    "empno bigint, ename string, job string, mgr bigint, hiredate string, sal double, comm double, deptno int, "
    "gender string"
)

_HIRE_DAY_SQL = (
    "CASE WHEN regexp_full_match(trim(replace(hiredate, '/', '-')), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN try_cast(trim(replace(hiredate, '/', '-')) AS DATE) END"
)


def _label_sql(x: str) -> str:
    fixed = f"CAST(CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DECIMAL(38,2)) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({fixed}, '0+$', ''), '\\.$', '.0') || '%'"


# ---------------------------------------------------------------- pay

EMPLOYEE_PAY_FALLBACK_SQL = """
SELECT empno, sal + coalesce(comm, 0) AS total_pay, coalesce(comm, sal) AS pay_fallback,
       CASE WHEN comm IS NOT NULL THEN 'comm' WHEN sal IS NOT NULL THEN 'sal' ELSE 'none' END AS pay_source
FROM employees
"""


def employee_pay_fallback(employees: DataFrame) -> DataFrame:
    """Pay with a missing commission counted as 0, and the first available pay figure."""
    return employees.select(
        "empno",
        (F.col("sal") + F.coalesce("comm", F.lit(0.0))).alias("total_pay"),
        F.coalesce("comm", "sal").alias("pay_fallback"),
        F.when(F.col("comm").isNotNull(), "comm").when(F.col("sal").isNotNull(), "sal").otherwise("none")
        .alias("pay_source"),
    )


def run_employee_pay_fallback(spark: SparkSession, root: str) -> DataFrame:
    return employee_pay_fallback(read_table(spark, root, "employees"))


# ---------------------------------------------------------------- dates

EMPLOYEE_DATE_PARTS_SQL = f"""
SELECT empno, hire_day, strftime(hire_day, '%Y-%m') AS hire_month,
       CAST(DATE '2026-01-01' - hire_day AS INTEGER) AS tenure_days,
       CAST(hire_day + INTERVAL 90 DAY AS DATE) AS probation_end, CAST(hire_day - INTERVAL 1 DAY AS DATE) AS day_before
FROM (SELECT empno, {_HIRE_DAY_SQL} AS hire_day FROM employees)
"""


def employee_date_parts(employees: DataFrame, as_of: str = "2026-01-01", probation_days: int = 90) -> DataFrame:
    """Parsed hire day, its month label, tenure in days at ``as_of`` and shifted dates."""
    day = F.col("hire_day")
    return employees.select("empno", parse_day("hiredate").alias("hire_day")).select(
        "empno", "hire_day",
        F.date_format(day, "yyyy-MM").alias("hire_month"),
        F.datediff(F.lit(as_of).cast("date"), day).alias("tenure_days"),
        F.date_add(day, probation_days).alias("probation_end"),
        F.date_sub(day, 1).alias("day_before"),
    )


def run_employee_date_parts(spark: SparkSession, root: str) -> DataFrame:
    return employee_date_parts(read_table(spark, root, "employees"))


# ---------------------------------------------------------------- strings

EMPLOYEE_NAME_STRINGS_SQL = """
SELECT empno, lower(ename) AS name_lower, CAST(length(ename) AS INTEGER) AS name_len, substring(ename, 1, 3) AS name_head,
       right(ename, 2) AS name_tail, reverse(ename) AS name_rev, trim(job) AS job_trim, upper(trim(job)) AS job_norm,
       ename || '-' || job AS label, concat_ws('-', ename, job) AS label_ws,
       regexp_replace(upper(trim(job)), '[^A-Z]+', '_', 'g') AS job_code
FROM employees
"""


def employee_name_strings(employees: DataFrame) -> DataFrame:
    """Standard string transforms of the name and job title.

    ``trim`` removes spaces only (tabs stay); ``label`` is NULL when the job is NULL while
    ``label_ws`` skips the NULL part.
    """
    job_trim = F.trim("job")
    job_norm = F.upper(job_trim)
    return employees.select(
        "empno",
        F.lower("ename").alias("name_lower"),
        F.length("ename").alias("name_len"),
        F.substring("ename", 1, 3).alias("name_head"),
        F.right("ename", F.lit(2)).alias("name_tail"),
        F.reverse("ename").alias("name_rev"),
        job_trim.alias("job_trim"),
        job_norm.alias("job_norm"),
        F.concat("ename", F.lit("-"), "job").alias("label"),
        F.concat_ws("-", "ename", "job").alias("label_ws"),
        F.regexp_replace(job_norm, "[^A-Z]+", "_").alias("job_code"),
    )


def run_employee_name_strings(spark: SparkSession, root: str) -> DataFrame:
    return employee_name_strings(read_table(spark, root, "employees"))


# ---------------------------------------------------------------- manual pivots

DEPARTMENT_HEADCOUNT_SQL = """
SELECT count(*) FILTER (WHERE deptno = 10) AS cnt_10, count(*) FILTER (WHERE deptno = 20) AS cnt_20,
       count(*) FILTER (WHERE deptno = 30) AS cnt_30
FROM employees
"""


def department_headcount(employees: DataFrame, departments: tuple[int, ...] = (10, 20, 30)) -> DataFrame:
    """One row with a staff count column per department (a global conditional count)."""
    return employees.agg(*[F.count_if(F.col("deptno") == d).alias(f"cnt_{d}") for d in departments])


def run_department_headcount(spark: SparkSession, root: str) -> DataFrame:
    return department_headcount(read_table(spark, root, "employees"))


SCORE_BANDS_SQL = """
SELECT class, count(*) FILTER (WHERE score >= 90) AS excellent, count(*) FILTER (WHERE score >= 60 AND score < 90) AS pass,
       count(*) FILTER (WHERE score < 60) AS fail
FROM exam_scores GROUP BY class
"""


def score_bands(scores: DataFrame, edges: tuple[float, float] = (60, 90)) -> DataFrame:
    """Per class, the number of excellent, passing and failing scores."""
    low, high = edges
    s = F.col("score")
    return scores.groupBy("class").agg(
        F.count_if(s >= high).alias("excellent"),
        F.count_if((s >= low) & (s < high)).alias("pass"),
        F.count_if(s < low).alias("fail"),
    )


def run_score_bands(spark: SparkSession, root: str) -> DataFrame:
    return score_bands(read_table(spark, root, "exam_scores"))


SCORE_LABELS_SQL = f"""
SELECT name, class, score, CAST(round(CAST(score AS DECIMAL(38,10)), 0) AS BIGINT) AS rounded,
       CAST(ceil(score) AS BIGINT) AS up, CAST(floor(score) AS BIGINT) AS down, {_label_sql('score')} AS pct,
       CASE WHEN score IS NULL THEN 'missing' WHEN score >= 90 THEN 'A' WHEN score >= 75 THEN 'B'
            WHEN score >= 60 THEN 'C' ELSE 'F' END AS grade,
       score >= 60 AS passed
FROM exam_scores
"""


def grade(score: Column) -> Column:
    return (F.when(score.isNull(), "missing").when(score >= 90, "A").when(score >= 75, "B").when(score >= 60, "C")
            .otherwise("F"))


def score_labels(scores: DataFrame) -> DataFrame:
    """Per exam row: rounded scores, a percentage label, a letter grade and a pass flag."""
    s = F.col("score")
    return scores.select(
        "name", "class", "score",
        F.round(s, 0).cast("bigint").alias("rounded"),
        F.ceil(s).alias("up"),
        F.floor(s).alias("down"),
        percent_label(s).alias("pct"),
        grade(s).alias("grade"),
        (s >= 60).alias("passed"),
    )


def run_score_labels(spark: SparkSession, root: str) -> DataFrame:
    return score_labels(read_table(spark, root, "exam_scores"))


# ---------------------------------------------------------------- sets

GROUP_ROSTER_SQL = """
SELECT CAST(deptno AS VARCHAR) || ',' || gender AS dept_g, array_to_string(list_sort(list_distinct(list(ename))), '|') AS names
FROM employees GROUP BY 1
"""


def group_roster(employees: DataFrame) -> DataFrame:
    """Per 'dept,gender' label, the distinct staff names sorted and joined by '|'."""
    label = F.concat(F.col("deptno").cast("string"), F.lit(","), F.col("gender"))
    return employees.groupBy(label.alias("dept_g")).agg(
        F.array_join(F.sort_array(F.collect_set("ename")), "|").alias("names"))


def run_group_roster(spark: SparkSession, root: str) -> DataFrame:
    return group_roster(read_table(spark, root, "employees"))


MOVIE_GENRE_EXPLODE_SQL = "SELECT movie, unnest(category) AS genre FROM movie_genres"


def movie_genre_explode(movies: DataFrame) -> DataFrame:
    """One row per genre item of each film (``LATERAL VIEW explode``); empty arrays give none."""
    return movies.select("movie", F.explode("category").alias("genre"))


def run_movie_genre_explode(spark: SparkSession, root: str) -> DataFrame:
    return movie_genre_explode(read_table(spark, root, "movie_genres"))


MOVIE_GENRE_SETS_SQL = """
SELECT genre, list_sort(list_distinct(list(movie))) AS movies, CAST(len(list_distinct(list(movie))) AS INTEGER) AS n_movies
FROM (SELECT movie, unnest(category) AS genre FROM movie_genres) GROUP BY genre
"""


def movie_genre_sets(movies: DataFrame) -> DataFrame:
    """Per genre, its distinct film titles as a sorted array and their number."""
    titles = movie_genre_explode(movies).groupBy("genre").agg(F.sort_array(F.collect_set("movie")).alias("movies"))
    return titles.withColumn("n_movies", F.size("movies"))


def run_movie_genre_sets(spark: SparkSession, root: str) -> DataFrame:
    return movie_genre_sets(read_table(spark, root, "movie_genres"))


# ---------------------------------------------------------------- hierarchy

MANAGER_CHAIN_DEPTH_SQL = """
WITH RECURSIVE chain(empno, cur, depth) AS (
  SELECT empno, empno, 0 FROM employees
  UNION ALL
  SELECT c.empno, p.empno, c.depth + 1 FROM chain c JOIN employees e ON e.empno = c.cur JOIN employees p ON p.empno = e.mgr
)
SELECT empno, CAST(max(depth) AS INTEGER) AS depth, arg_max(cur, depth) AS top FROM chain GROUP BY empno
"""


def manager_chain_depth(employees: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Per employee, the number of managers above it and the top of its chain.

    Pointer jumping: each row knows the furthest ancestor found so far and the distance to
    it; joining a row to the row of that ancestor doubles the distance covered, so a chain of
    length d needs about log2(d) joins.  Each round is checkpointed to cut the lineage, and
    the loop stops when no row can move further.
    """
    spark = employees.sparkSession
    ensure_checkpoint_dir(spark)
    people = employees.select("empno", "mgr")
    known = people.select(F.col("empno").alias("_parent"))
    state = (
        people.join(known, F.col("mgr") == F.col("_parent"), "left")
        .select(
            "empno",
            F.coalesce("_parent", "empno").alias("top"),
            F.when(F.col("_parent").isNotNull(), 1).otherwise(0).alias("depth"),
            F.col("_parent").isNull().alias("done"),
        )
        .checkpoint(eager=True)
    )
    for _ in range(max_rounds):
        if state.filter(~F.col("done")).limit(1).count() == 0:
            return state.select("empno", F.col("depth").cast("int"), "top")
        moving = state.filter(~F.col("done")).alias("a")
        hop = state.select(F.col("empno").alias("_at"), F.col("top").alias("_top"), F.col("depth").alias("_d"),
                           F.col("done").alias("_done"))
        moved = moving.join(hop, F.col("a.top") == F.col("_at")).select(
            "empno", F.col("_top").alias("top"), (F.col("depth") + F.col("_d")).alias("depth"),
            F.col("_done").alias("done"))
        state = state.filter("done").unionByName(moved).checkpoint(eager=True)
    raise RuntimeError("manager chains did not end; the mgr column may contain a cycle")


def run_manager_chain_depth(spark: SparkSession, root: str) -> DataFrame:
    return manager_chain_depth(read_table(spark, root, "employees"))


STAFF_DIRECTORY_SQL = """
WITH RECURSIVE below(top, empno) AS (
  SELECT mgr, empno FROM employees WHERE mgr IS NOT NULL
  UNION ALL
  SELECT b.top, e.empno FROM below b JOIN employees e ON e.mgr = b.empno)
SELECT e.empno, e.ename, m.ename AS manager, coalesce(d.n, 0) AS direct_reports, coalesce(t.n, 0) AS team_size,
       coalesce(CAST(e.comm AS VARCHAR), CAST(CAST(e.mgr AS DOUBLE) AS VARCHAR), e.ename) AS first_known
FROM employees e LEFT JOIN employees m ON m.empno = e.mgr
LEFT JOIN (SELECT mgr, count(*) AS n FROM employees GROUP BY mgr) d ON d.mgr = e.empno
LEFT JOIN (SELECT top, count(*) AS n FROM below GROUP BY top) t ON t.top = e.empno
"""


def team_sizes(employees: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Per employee, how many employees report to it directly and on all levels: ``empno, direct_reports, team_size``.

    In round k each row knows the manager 2**k levels up and the size of its team on the levels less than
    that far below.  Adding these sizes to that manager's own doubles the levels covered, so a
    hierarchy of depth d takes about log2(d) joins, and sums are combined before each shuffle,
    however many people a manager has.  A manager number that names nobody counts for nobody.
    """
    ensure_checkpoint_dir(employees.sparkSession)
    state = employees.select("empno", F.col("mgr").alias("up"), F.lit(0).cast("bigint").alias("direct_reports"),
                             F.lit(1).cast("bigint").alias("size"))
    for k in range(max_rounds):
        below = state.filter("up IS NOT NULL").groupBy(F.col("up").alias("empno")).agg(F.sum("size").alias("_more"))
        onward = state.select(F.col("empno").alias("up"), F.col("up").alias("_next"))
        more = F.coalesce("_more", F.lit(0))
        grown = state.join(below, "empno", "left").join(onward, "up", "left")
        direct = more if k == 0 else F.col("direct_reports")
        state = grown.select("empno", F.col("_next").alias("up"), direct.alias("direct_reports"),
                             (F.col("size") + more).alias("size")).checkpoint(eager=True)
        if state.filter("up IS NOT NULL").isEmpty():
            return state.select("empno", "direct_reports", (F.col("size") - 1).alias("team_size"))
    raise RuntimeError("manager chains did not end; the mgr column may contain a cycle")


def staff_directory(employees: DataFrame) -> DataFrame:
    """Every employee with its manager's name, team sizes, and the first known of commission, manager number and name."""
    managers = employees.select(F.col("empno").alias("mgr"), F.col("ename").alias("manager"))
    people = employees.select("empno", "ename", "mgr", mixed_fallback(["comm", "mgr"], ["ename"]).alias("first_known"))
    listed = people.join(managers, "mgr", "left").join(team_sizes(employees), "empno")
    return listed.select("empno", "ename", "manager", "direct_reports", "team_size", "first_known")


def run_staff_directory(spark: SparkSession, root: str) -> DataFrame:
    return staff_directory(read_table(spark, root, "employees"))


# ---------------------------------------------------------------- film file

def film_table_replace(spark: SparkSession, films: DataFrame, path: str, table: str) -> DataFrame:
    """Write films as tab-separated text at ``path`` and replace all rows of ``table`` by that file's.

    Genres are a list field: an empty list and a NULL one stay apart.  Films that the text can't hold
    are stored in ``<table>_rejects`` instead.  Loading the file again gives the same rows.
    """
    rejected = write_delimited(films.select("movie", "category"), path, sep="\t")
    catalog.save_table(rejected, f"{table}_rejects")
    catalog.load_text(spark, path, table, sep="\t", overwrite=True)
    return spark.table(table)


# ---------------------------------------------------------------- key-value text

def text_to_map(text: Column, pair_sep: str = ",", kv_sep: str = ":") -> Column:
    """Parse 'k:v,k:v' text into a map.

    Keys and values are trimmed of spaces; a value is everything after the first
    ``kv_sep`` of its piece, NULL when the piece has none; pieces with an empty key are
    ignored; when a key repeats, its last value wins (unlike ``str_to_map``, which fails).
    NULL text gives NULL.
    """
    kv = re.escape(kv_sep)
    entries = F.transform(
        F.split(text, re.escape(pair_sep), -1),
        lambda p: F.struct(
            F.trim(F.regexp_extract(p, f"^([^{kv}]*)", 1)).alias("k"),
            F.when(p.contains(kv_sep), F.trim(F.regexp_extract(p, f"(?s)^[^{kv}]*{kv}(.*)$", 1))).alias("v"),
        ),
    )
    keyed = F.filter(entries, lambda e: e["k"] != "")
    last = F.filter(keyed, lambda e, i: ~F.exists(F.slice(keyed, i + 2, F.size(keyed) + 1), lambda x: x["k"] == e["k"]))
    return F.when(text.isNotNull(), F.map_from_entries(last))


def key_value_text_to_map(rows: DataFrame, text_col: str = "kv_text", key_col: str | None = None) -> DataFrame:
    """Rows of a 'k:v,k:v' text column as ``key, value`` pairs of the parsed map.

    Maps have no order and are not comparable across engines, so the parsed map is returned
    exploded into one row per entry (with ``key_col`` to tell rows apart when given).
    """
    keep = [key_col] if key_col else []
    parsed = rows.select(*keep, text_to_map(F.col(text_col)).alias("kv"))
    return parsed.select(*keep, F.explode("kv").alias("key", "value"))
