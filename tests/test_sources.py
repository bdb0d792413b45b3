import pytest
from pyspark.sql import functions as F

from tablecraft.sources import catalog
from tablecraft.sources import text as tx


def test_escaped_text_round_trip(spark, tmp_path):
    # made-up values: separators, line breaks, backslashes, the NULL marker as text, empty text
    rows = [("a,b", "line\nbreak", "\\N"), ("back\\slash", "", None), ("\\c\\\\,", "\r", "x")]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = str(tmp_path / "escaped")
    tx.write_delimited(df, path, ",", escape=True)
    back = tx.read_delimited(spark, path, df.schema, ",", escape=True)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_plain_text_rejects_unsafe_rows(spark, tmp_path):
    rows = [("ok", 1), ("has,comma", 2), ("\\N", 3), (None, 4), ("", None)]
    df = spark.createDataFrame(rows, "s string, n bigint")
    path = str(tmp_path / "plain")
    rejected = tx.write_delimited(df, path, ",")
    back = sorted((tuple(r) for r in tx.read_delimited(spark, path, df.schema).collect()), key=str)
    assert back == sorted([("ok", 1), (None, 4), ("", None)], key=str)
    assert sorted(r.n for r in rejected.collect()) == [2, 3]


def test_array_fields_and_lenient_numbers(spark, tmp_path):
    path = str(tmp_path / "movies")
    # made-up film lines: tab separated, genres joined by commas, a short line and a bad number
    spark.createDataFrame([("Film A\taction,drama\t7",), ("Film B\t\tx",), ("Film C",)], "value string") \
        .write.text(path)
    got = sorted((tuple(r) for r in tx.read_delimited(spark, path, "movie string, genres array<string>, score int",
                                                        sep="\t").collect()), key=str)
    assert got == [("Film A", ["action", "drama"], 7), ("Film B", [], None), ("Film C", None, None)]


def test_parse_records_strict(spark):
    lines = spark.createDataFrame([("1 ann f 30",), ("2  bob m 41",)], "value string")
    schema = "id int, name string, gender string, age int"
    with pytest.raises(Exception):
        tx.parse_records(lines, schema).collect()
    ok = spark.createDataFrame([("1 ann f 30",), ("2 bob\t m 41",)], "value string")
    assert [tuple(r) for r in tx.parse_records(ok, schema).orderBy("id").collect()] == [
        (1, "ann", "f", 30), (2, "bob", "m", 41)]


def test_load_partition_and_overwrite(spark, tmp_path):
    database, _ = catalog.scratch_database(spark, "loads")
    table = f"{database}.students"
    spark.sql(f"CREATE TABLE {table} (id INT, name STRING, month STRING) USING parquet PARTITIONED BY (month)")
    path = str(tmp_path / "students")
    # made-up student lines with zero-padded ids
    spark.createDataFrame([("001\tann",), ("002\tbob",)], "value string").write.text(path)
    catalog.load_partition(spark, path, table, {"month": "2024-01"}, sep="\t")
    catalog.load_partition(spark, path, table, {"month": "2024-02"}, sep="\t")
    catalog.load_partition(spark, path, table, {"month": "2024-02"}, sep="\t", overwrite=True)
    counts = {r.month: r["count"] for r in spark.table(table).groupBy("month").count().collect()}
    assert counts == {"2024-01": 2, "2024-02": 2}


def test_stored_views_read_one_another_and_go(spark):
    database, _ = catalog.scratch_database(spark, "views")
    catalog.save_table(spark.range(10), f"{database}.numbers")
    chain = {"small": "SELECT id FROM {database}.numbers WHERE id < 3", "total": "SELECT sum(id * 2) AS s FROM {database}.small"}
    assert catalog.result_through_views(spark, database, chain, "result").first().s == 6
    with pytest.raises(Exception, match="missing"):
        catalog.result_through_views(spark, database, chain | {"broken": "SELECT missing FROM {database}.total"}, "other")
    assert {t.name for t in spark.catalog.listTables(database) if not t.isTemporary} == {"numbers", "result"}


def test_parse_records_strict_without_ansi(spark):
    lines = spark.createDataFrame([("1 ann f thirty",)], "value string")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="field age"):
            tx.parse_records(lines, "id int, name string, gender string, age int").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
