"""Property tests: the distributed operators equal Spark's single-task window functions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablecraft.operators.ranking import global_positions, tile_of
from tablecraft.operators.reshape import expand_counts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.text("abc", max_size=2)),
                         max_size=40)


@SETTINGS
@given(rows=rows_strategy, tiles=st.integers(1, 9), parts=st.integers(1, 5))
def test_positions_and_tiles_match_windows(spark, rows, tiles, parts):
    df = spark.createDataFrame([(i, k, s) for i, (k, s) in enumerate(rows)], "id int, k int, s string")
    order = [F.desc_nulls_last("k"), F.asc("s"), F.asc("id")]
    ours = global_positions(df, order, out="pos", total_out="n", partitions=parts)
    ours = ours.select("id", "pos", tile_of(F.col("pos"), F.col("n"), tiles).alias("tile"))
    w = Window.orderBy(*order)
    native = df.select("id", F.row_number().over(w).alias("pos"), F.ntile(tiles).over(w).alias("tile"))
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, native.collect()))


@SETTINGS
@given(counts=st.lists(st.tuples(st.integers(-2, 5), st.integers(0, 12)), max_size=15), chunk=st.integers(1, 4))
def test_weighted_positions_and_expansion(spark, counts, chunk):
    df = spark.createDataFrame([(v, n) for v, n in counts if n > 0] or [(0, 1)], "v int, n bigint")
    df = df.groupBy("v").agg(F.sum("n").alias("n"))
    starts = global_positions(df, [F.asc("v")], weight=F.col("n"), out="start", partitions=3)
    ranks = expand_counts(starts, "n", chunk=chunk, index_col="i").select((F.col("start") + F.col("i")).alias("r"), "v")
    got = [tuple(r) for r in ranks.orderBy("r").collect()]
    values = sorted(v for v, n in df.collect() for _ in range(n))
    assert got == list(enumerate(values, start=1))


def test_running_sum_frames_agree_on_unique_days(spark, sf001):
    from tablecraft.plans.visits import daily_cumulative_visits, read_table

    daily = daily_cumulative_visits(read_table(spark, sf001, "visit_log"))
    by_range = F.sum("day_visit_cnt").over(Window.partitionBy("userid").orderBy("visit_day"))
    compared = daily.withColumn("by_range", by_range)
    assert compared.filter(F.col("by_range") != F.col("accum_visit_cnt")).count() == 0


def test_scan_reads_only_needed_columns(spark, sf001):
    from tablecraft.plans import visits

    text = visits.run_unique_visitors(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<userid:string,shop:string>" in text


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _window_inputs(node, found):
    """The first node below each Window that is not a projection, filter or another window."""
    if node.nodeName() == "Window":
        below = _children(node)[0]
        while below.nodeName() in ("Project", "Filter", "Window", "WindowGroupLimit"):
            below = _children(below)[0]
        found.append(below.nodeName())
    for child in _children(node):
        _window_inputs(child, found)
    return found


def test_per_key_windows_read_aggregated_rows(spark, sf001):
    from tablecraft.plans import usage, videos, visits

    rows = usage.usage_rows(usage.read_table(spark, sf001, "game_usage_raw"))
    jobs = {
        "daily_cumulative_visits": visits.run_daily_cumulative_visits(spark, sf001),
        "repeat_visitors": visits.run_repeat_visitors(spark, sf001),
        "first_visit_flags": visits.run_first_visit_flags(spark, sf001),
        "visit_return_gaps": visits.run_visit_return_gaps(spark, sf001),
        "visit_sessions": visits.run_visit_sessions(spark, sf001),
        "rapid_posts": videos.run_rapid_posts(spark, sf001),
        "declining_usage": usage.declining_usage(rows),
        "heavy_use_minors": usage.heavy_use_minors(rows),
    }
    for name, df in jobs.items():
        inputs = _window_inputs(df._jdf.queryExecution().optimizedPlan(), [])
        assert inputs and all(kind == "Aggregate" for kind in inputs), (name, inputs)


def _python_day(text):
    import datetime as dt
    import re

    if text is None:
        return None
    s = text.replace("/", "-").strip(" ")
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", s)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


date_text = st.one_of(
    st.none(),
    st.builds(lambda y, m, d, sep, pad: f"{' ' * pad}{y:04d}{sep}{m}{sep}{d}{' ' * pad}",
              st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32), st.sampled_from(["/", "-", "."]),
              st.integers(0, 1)),
    st.text("0123456789/- T:x", max_size=12),
)


@SETTINGS
@given(texts=st.lists(date_text, min_size=1, max_size=30))
def test_parse_day_matches_a_plain_python_reading(spark, texts):
    from tablecraft.functions.dates import parse_day

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse_day("t").alias("d")).collect()}
    assert got == {i: _python_day(t) for i, t in enumerate(texts)}


def _python_long(text):
    import re

    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2 ** 63) <= value < 2 ** 63 else None


long_text = st.one_of(
    st.none(),
    st.builds(lambda sign, n, zeros: f"{sign}{'0' * zeros}{n}", st.sampled_from(["", "+", "-"]),
              st.integers(0, 2 ** 64), st.integers(0, 3)),
    st.text("0123456789+- ٣１x.e", max_size=8),
)


@SETTINGS
@given(values=st.lists(st.tuples(st.one_of(st.none(), st.text("ab,\\N\n\rc ", max_size=6)),
                                 st.one_of(st.none(), st.text("\\,x", max_size=4))), min_size=1, max_size=20))
def test_escaped_text_round_trips_any_values(spark, tmp_path_factory, values):
    from tablecraft.sources import text as tx

    df = spark.createDataFrame(values, "a string, b string")
    path = str(tmp_path_factory.mktemp("escaped") / "lines")
    tx.write_delimited(df, path, ",", escape=True)
    back = tx.read_delimited(spark, path, df.schema, ",", escape=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def _python_map(text):
    if text is None:
        return None
    out = {}
    for piece in text.split(","):
        key, sep, value = piece.partition(":")
        key = key.strip(" ")
        if key:
            out[key] = value.strip(" ") if sep else None
    return out


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), st.text("ab:, ", max_size=12)), min_size=1, max_size=20))
def test_text_to_map_matches_a_plain_python_reading(spark, texts):
    from tablecraft.plans.staff import text_to_map

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.m for r in df.select("i", text_to_map(F.col("t")).alias("m")).collect()}
    assert got == {i: _python_map(t) for i, t in enumerate(texts)}


def _python_label(x):
    from decimal import ROUND_HALF_UP, Decimal

    if x is None:
        return None
    fixed = format(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), "f")
    trimmed = fixed.rstrip("0")
    return (trimmed + "0" if trimmed.endswith(".") else trimmed) + "%"


def test_tiles_are_exact_at_any_row_count(spark):
    from tablecraft.operators.ranking import tile_of

    rows = []
    for total in (100_000_000, 10_000_000_003):
        q, m = divmod(total, 5)
        end = 0
        for tile in range(1, 6):
            rows.append((end + 1, total, tile))
            end += q + (tile <= m)
            rows.append((end, total, tile))
    table = spark.createDataFrame(rows, "position long, total long, tile int")
    assert all(r.got == r.tile for r in table.withColumn("got", tile_of(table.position, table.total, 5)).collect())
