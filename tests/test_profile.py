from collections import Counter

import pytest

from tablecraft.plans import profile
from tablecraft.sources.tables import read_table


def expected(rows, column, is_text):
    values = Counter(tuple(r[column]) if isinstance(r[column], list) else r[column] for r in rows)
    nulls = values.pop(None, 0)
    blanks = sum(n for v, n in values.items() if is_text and not v.strip(" "))
    return len(rows), nulls, blanks, len(values), max(values.values(), default=0)


def test_all_raw_tables_equal_plain_counts(spark, odd):
    found = {(r.table_name, r.column_name): r for r in profile.run_raw_tables_profile(spark, odd).collect()}
    for name in profile.RAW_TABLES:
        table = read_table(spark, odd, name)
        rows = table.collect()
        for column, kind in table.dtypes:
            r = found.pop((name, column))
            assert tuple(r)[2:7] == expected(rows, column, kind == "string"), (name, column)
            if kind == "string" and r.top_rows:
                assert sum(x[column] == r.top_value for x in rows) == r.top_rows
    assert not found


def test_values_that_look_alike_stay_apart(spark):
    rows = [(["a", "b"], " ", 0.0), (["a,b"], "\t", -0.0), ([], "", 1.5), ([None], "A", None), (["null"], "a", None), (None, None, None), ([], "a", 1.5)]
    table = spark.createDataFrame(rows, "`list.x` array<string>, text string, number double")
    found = {r.column_name: tuple(r)[2:] for r in profile.profile_tables({"t": table}).collect()}
    assert found == {"list.x": (7, 1, 0, 5, 2, "[]"), "text": (7, 1, 2, 5, 2, "a"), "number": (7, 3, 0, 2, 2, "1.5")}


@pytest.mark.parametrize("kind", ["string", "int", "array<string>"])
def test_columns_without_values(spark, kind):
    tables = {"none": spark.createDataFrame([], f"x {kind}"), "unknown": spark.createDataFrame([(None,)] * 3, f"x {kind}")}
    found = {tuple(r) for r in profile.profile_tables(tables).collect()}
    assert found == {("none", "x", 0, 0, 0, 0, 0, None), ("unknown", "x", 3, 3, 0, 0, 0, None)}
