from collections import Counter

import pytest

from tablecraft.plans import backup
from tablecraft.sources import catalog
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_restored_database_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert assert_same(backup.run_warehouse_backup_restore(spark, root), root, backup.WAREHOUSE_BACKUP_RESTORE_SQL) == 21


def small_database(spark):
    """A made-up database: repeated rows, odd texts, a partition without rows, and a table without rows."""
    database, location = catalog.scratch_database(spark, "small")
    texts = [("a", ["x"]), ("a", ["x"]), ("", []), (None, None), ("\t\n é\\N", [None, ""]), ("a", [])]
    catalog.save_table(spark.createDataFrame(texts, "t string, l array<string>"), f"{database}.texts")
    catalog.save_table(spark.createDataFrame([], "n int"), f"{database}.nothing")
    spark.sql(f"CREATE TABLE {database}.days (n INT, day STRING, kind STRING) USING parquet PARTITIONED BY (day, kind)")
    days = [(1, "007", "a b"), (None, "007", "c=d/e"), (2, None, "x"), (2, None, "x")]
    spark.createDataFrame(days, "n int, day string, kind string").write.insertInto(f"{database}.days")
    spark.sql(f"ALTER TABLE {database}.days ADD PARTITION (day = '08', kind = 'f/g')")
    return database, location


def contents(spark, database):
    names = sorted(r.tableName for r in spark.sql(f"SHOW TABLES IN {database}").collect() if not r.isTemporary)
    partitions = sorted(r.partition for r in spark.sql(f"SHOW PARTITIONS {database}.days").collect())
    tables = {n: (spark.table(f"{database}.{n}").dtypes, Counter(map(str, spark.table(f"{database}.{n}").collect()))) for n in names}
    return tables, partitions


def test_all_rows_types_and_partitions_come_back(spark, tmp_path):
    database, location = small_database(spark)
    before = contents(spark, database)
    folder = str(tmp_path / "backup")
    listed = backup.backup_database(spark, database, folder)
    assert {r.name: r.rows for r in listed.collect()} == {"days": 4, "nothing": 0, "texts": 6}
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert backup.restore_database(spark, folder, database, location) == ["days", "nothing", "texts"]
    assert contents(spark, database) == before
    with pytest.raises(Exception, match="already exists"):
        backup.restore_database(spark, folder, database, location)


def test_fingerprints_tell_missing_from_empty(spark):
    prints = {backup._content(spark.createDataFrame([row], "a string, b string, c array<string>"))
              for row in [("x", None, None), (None, "x", None), ("x", "", None), ("x", None, []), ("x", None, [""]), ("x", None, [None])]}
    assert len(prints) == 6


def test_a_changed_backup_is_noticed(spark, tmp_path):
    database, location = small_database(spark)
    folder = str(tmp_path / "backup")
    backup.backup_database(spark, database, folder)
    spark.createDataFrame([("more", None)], "t string, l array<string>").write.mode("append").parquet(f"{folder}/rows/texts")
    with pytest.raises(RuntimeError, match="texts differs"):
        backup.restore_database(spark, folder, f"{database}_copy", f"{location}-copy")


def test_views_are_refused(spark, tmp_path):
    database, _ = small_database(spark)
    spark.sql(f"CREATE VIEW {database}.few AS SELECT t FROM {database}.texts")
    with pytest.raises(ValueError, match="few"):
        backup.backup_database(spark, database, str(tmp_path / "backup"))
