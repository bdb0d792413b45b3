"""A first look at raw tables before they are loaded: what every column holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.sources.tables import read_table

RAW_TABLES = ("visit_log", "videos", "creators", "game_usage_raw", "user_city", "bank_customers", "payment_lines",
              "integer_lines", "purchase_log", "employees", "exam_scores", "movie_genres", "player_settings")


def _readable(field: T.StructField) -> Column:
    """A column's value as text; different values give different texts, and equal ones the same."""
    value = F.col(f"`{field.name.replace('`', '``')}`")
    if isinstance(field.dataType, (T.ArrayType, T.StructType)):
        return F.to_json(value, {"ignoreNullFields": "false"})
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # 0.0 and -0.0 are equal
    return value.cast("string")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, NULLs, blank texts, different values and the most frequent one.

    Every table is read once.  Equal values are counted before they are shuffled, and each count is then one
    row, so neither a frequent value nor a column of many values fills a task.  Of equally frequent values
    the last in text order is named.  A table without rows has a row of zeros for each column.
    """
    spark = next(iter(tables.values())).sparkSession
    cells, columns = [], []
    for name, rows in tables.items():
        fields = rows.schema.fields
        columns += [(name, f.name, isinstance(f.dataType, T.StringType)) for f in fields]
        values = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), _readable(f).alias("value")) for f in fields]))
        cells.append(rows.select(values.alias("cell")).select(F.lit(name).alias("table_name"), "cell.*"))
    counts = reduce(DataFrame.unionAll, cells).groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    known = F.col("value").isNotNull()
    profile = counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(~known, F.col("n"))).alias("nulls"),
        F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("blanks"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(known, F.struct("n", "value"))).alias("top"))
    listed = spark.createDataFrame(columns, "table_name string, column_name string, is_text boolean")
    number = lambda column: F.coalesce(column, F.lit(0)).cast("bigint")
    return listed.join(profile, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", number(F.col("rows")).alias("rows"), number(F.col("nulls")).alias("nulls"),
        number(F.when(F.col("is_text"), F.col("blanks"))).alias("blanks"),
        number(F.col("distinct_values")).alias("distinct_values"),
        number(F.col("top.n")).alias("top_rows"), F.col("top.value").alias("top_value"))


def run_raw_tables_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile every column of all raw tables."""
    return profile_tables({name: read_table(spark, root, name) for name in RAW_TABLES})
