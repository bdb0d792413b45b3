"""Streaming jobs over files written by the test: restarts neither lose nor double rows."""

from tablecraft.plans.visits import VISIT_SCHEMA
from tablecraft.streaming import common
from tablecraft.streaming import visits as vs


def _arrive(spark, landing, rows):
    spark.createDataFrame(rows, VISIT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_ingest_restart_adds_each_file_once(spark, tmp_path):
    landing, table, quarantine, checkpoint = (str(tmp_path / n) for n in ("in", "visits", "bad", "cp"))
    # made-up visits, one with an unreadable date
    _arrive(spark, landing, [("u1", "a", "2022/01/01"), ("u1", "a", "2022/01/01")])
    common.finish(vs.visit_ingest_stream(spark, landing, table, quarantine, checkpoint))
    _arrive(spark, landing, [("u2", "b", "junk")])
    common.finish(vs.visit_ingest_stream(spark, landing, table, quarantine, checkpoint))
    common.finish(vs.visit_ingest_stream(spark, landing, table, quarantine, checkpoint))
    assert spark.read.parquet(table).count() == 3
    assert [r.userid for r in spark.read.parquet(quarantine).collect()] == ["u2"]


def test_late_visit_raises_later_totals(spark, tmp_path):
    landing, folder, checkpoint = (str(tmp_path / n) for n in ("in", "counts", "cp"))
    # made-up visits; the second file brings a late visit for the first day
    _arrive(spark, landing, [("u1", "a", "2022/01/01"), ("u1", "a", "2022/01/03")])
    common.finish([vs.daily_visits_stream(spark, landing, folder, checkpoint, state_partitions=2)])
    _arrive(spark, landing, [("u1", "b", "2022/01/01")])
    common.finish([vs.daily_visits_stream(spark, landing, folder, checkpoint, state_partitions=2)])
    got = sorted((str(r.visit_day), r.day_visit_cnt, r.accum_visit_cnt)
                 for r in vs.daily_visits_result(spark, folder).collect())
    assert got == [("2022-01-01", 2, 2), ("2022-01-03", 1, 3)]


def test_hourly_windows_are_utc_whatever_the_session_zone(spark, tmp_path):
    import datetime as dt

    from tablecraft.streaming import sales

    landing, folder, checkpoint = (str(tmp_path / n) for n in ("in", "hours", "cp"))
    # made-up sales: two in the same UTC hour, one a day late, one without a province
    ms = int(dt.datetime(2024, 3, 1, 5, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    rows = [(ms, "11", "c", "u", "p"), (ms + 60_000, "11", "c", "u", "p"), (ms - 86_400_000, "11", "c", "u", "p"),
            (ms, None, "c", "u", "p")]
    spark.createDataFrame(rows, sales.PURCHASE_SCHEMA).coalesce(1).write.parquet(landing)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        common.finish([sales.hourly_sales_stream(spark, landing, folder, checkpoint, state_partitions=2)])
        got = sorted((r.province, r.window_start, r.units) for r in sales.hourly_sales_result(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [("11", dt.datetime(2024, 2, 29, 5, 0), 1), ("11", dt.datetime(2024, 3, 1, 5, 0), 2)]


def test_results_read_one_snapshot_and_the_batches_since(spark, tmp_path):
    landing, folder, checkpoint = (str(tmp_path / n) for n in ("in", "counts", "cp"))
    # made-up visits, one file a batch; user "u0" is only in the first one, and the stream restarts each time
    for k in range(8):
        _arrive(spark, landing, [(f"u{min(k, 1)}", "a", "2022/01/01"), ("v", "a", "2022/01/02")])
        typed = vs.typed_visits(common.file_stream(spark, landing, VISIT_SCHEMA)).groupBy("userid").count()
        common.finish([common.changelog(typed, folder, checkpoint, ["userid"], state_partitions=2, snapshot_every=3)])
        found = {r.userid: r["count"] for r in common.latest_rows(spark, folder, ["userid"], ["count"]).collect()}
        assert found == {"u0": 1, "v": k + 1} | ({"u1": k} if k else {})
    names = [x.removeprefix(folder) for x in common.current_folders(spark, folder)]
    assert names == ["-snapshots/batch_id=5", "/batch_id=6", "/batch_id=7"]


def test_usage_batches_add_few_files_a_day(spark, tmp_path):
    from tablecraft.plans.usage import RAW_USAGE_SCHEMA
    from tablecraft.streaming.usage import usage_partition_stream

    landing, table, quarantine, checkpoint = (str(tmp_path / n) for n in ("in", "usage", "bad", "cp"))
    rows = [(f"{k:04d}", f"2026010{1 + k % 2}", "m", 20, 1.0) for k in range(400)]
    spark.createDataFrame(rows, RAW_USAGE_SCHEMA).repartition(16).write.parquet(landing)
    common.finish(usage_partition_stream(spark, landing, table, quarantine, checkpoint, files_per_day=2))
    stored = spark.read.parquet(table)
    assert stored.count() == 400 and len(stored.inputFiles()) <= 4
