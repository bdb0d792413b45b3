"""Delimited and plain text: the row-oriented files the warehouse tables are loaded from.

Headerless delimited lines carry no quoting.  NULL is written as the two characters ``\\N``.
Two write modes exist:

* ``escape=False`` (export): a text value that contains the separator, a line break or equals
  ``\\N`` cannot be written safely, so its row is rejected instead of written.  A list of texts is
  written as its items between ``,``; an item that is NULL, empty or holds a ``,`` is not safe either.
* ``escape=True`` (storage): a backslash escape keeps every value, so text equal to ``\\N``
  still reads back as text and NULL as NULL.  ``\\`` stands for a backslash, ``\\c`` for
  the separator, ``\\n`` and ``\\r`` for line breaks.

Readers apply the schema leniently: a missing field, ``\\N`` or a number that does not parse
becomes NULL, an empty field is an empty text or an empty list, and extra fields are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecraft.functions.numbers import strip_space

NULL_MARKER = "\\N"


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the files at ``path`` (a file, folder or glob)."""
    return spark.read.text(path)


def scan_text_with_source(spark: SparkSession, path: str) -> DataFrame:
    """Lines with the file they came from: ``file_name, line``."""
    return spark.read.text(path).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"), F.col("value").alias("line")
    )


def _escape(text: Column, sep: str) -> Column:
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit(sep), F.lit("\\c"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def _unescape(field: Column, sep: str) -> Column:
    # split on escaped backslashes first, so every remaining backslash starts an escape
    pieces = F.split(field, re.escape("\\\\"), -1)
    decoded = F.transform(
        pieces,
        lambda p: F.replace(F.replace(F.replace(p, F.lit("\\c"), F.lit(sep)), F.lit("\\n"), F.lit("\n")),
                            F.lit("\\r"), F.lit("\r")),
    )
    return F.array_join(decoded, "\\")


def _is_list(field: T.StructField) -> bool:
    return isinstance(field.dataType, T.ArrayType) and isinstance(field.dataType.elementType, T.StringType)


def unsafe_for_text(df: DataFrame, sep: str = ",", item_sep: str = ",") -> Column:
    """True for rows with a text value, or an item of a list, that plain delimited text cannot hold."""

    def unsafe(x: Column) -> Column:
        return x.contains(sep) | x.rlike("[\\n\\r]") | (x == NULL_MARKER)

    def unsafe_item(x: Column) -> Column:
        return x.isNull() | (x == "") | x.contains(item_sep) | unsafe(x)

    checks = [unsafe(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    checks += [F.exists(f.name, unsafe_item) for f in df.schema.fields if _is_list(f)]
    return F.array_contains(F.array(F.lit(False), *[F.coalesce(c, F.lit(False)) for c in checks]), True)


def to_delimited_lines(df: DataFrame, sep: str = ",", escape: bool = False, item_sep: str = ",") -> DataFrame:
    """Encode every row as one ``value`` line."""
    fields = []
    for f in df.schema.fields:
        text = F.array_join(f.name, item_sep) if _is_list(f) else F.col(f.name).cast("string")
        if escape and isinstance(f.dataType, T.StringType):
            text = _escape(text, sep)
        fields.append(F.coalesce(text, F.lit(NULL_MARKER)))
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def write_delimited(df: DataFrame, path: str, sep: str = ",", escape: bool = False, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as headerless delimited text at ``path`` and return the rejected rows.

    With ``escape=False`` rows that cannot be written safely are left out of the file; the
    returned DataFrame (lazy) holds them so the caller can quarantine them.
    """
    if escape:
        to_delimited_lines(df, sep, escape=True).write.mode(mode).text(path)
        return df.limit(0)
    bad = unsafe_for_text(df, sep)
    to_delimited_lines(df.filter(~bad), sep).write.mode(mode).text(path)
    return df.filter(bad)


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",", escape: bool = False,
                    value_col: str = "value", item_sep: str = ",") -> DataFrame:
    """Apply ``schema`` to delimited ``lines``: split once, then cast each field leniently.

    A field declared as an array of strings is split again at ``item_sep`` (which must
    differ from ``sep``), keeping empty items; an empty field is an empty list.
    """
    parts = lines.select(F.split(F.col(value_col), re.escape(sep), -1).alias("_f"))
    cols = []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        present = raw.isNotNull() & (raw != NULL_MARKER)
        if isinstance(f.dataType, T.StringType):
            value = _unescape(raw, sep) if escape else raw
        elif isinstance(f.dataType, T.ArrayType):
            value = F.when(raw == "", F.array().cast(f.dataType)).otherwise(F.split(raw, re.escape(item_sep), -1))
        else:
            value = F.trim(raw).try_cast(f.dataType)
        cols.append(F.when(present, value).cast(f.dataType).alias(f.name))
    return parts.select(*cols)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",", escape: bool = False,
                   item_sep: str = ",") -> DataFrame:
    """Read headerless delimited text with a declared schema (see :func:`parse_delimited`)."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    return parse_delimited(spark.read.text(path), schema, sep, escape, item_sep=item_sep)


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV files with a header row; column types are inferred from the values.

    Inference reads the data once more before the real read, so prefer a declared schema
    for large inputs that are read often.
    """
    return spark.read.csv(path, header=True, inferSchema=True, sep=sep)


def parse_records(lines: DataFrame, schema: T.StructType | str, sep: str = " ", value_col: str = "value") -> DataFrame:
    """Split each line at ``sep``, strip every field of white space and cast it strictly.

    Unlike :func:`parse_delimited` a field that does not fit its type, or a line with the
    wrong number of fields, fails the job with the offending line in the message, whatever
    the session's ANSI setting, so malformed input is never loaded silently.
    """
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    n = len(schema.fields)
    fields = F.split(F.col(value_col), re.escape(sep), -1)
    checked = F.when(F.size(fields) == n, fields).otherwise(
        F.raise_error(F.concat(F.lit(f"expected {n} fields: "), F.col(value_col))))
    parts = lines.select(checked.alias("_f"), F.col(value_col).alias("_line"))
    cols = []
    for i, f in enumerate(schema.fields):
        text = strip_space(F.get(F.col("_f"), i))
        value = text.try_cast(f.dataType)
        bad = F.concat(F.lit(f"field {f.name} is not {f.dataType.simpleString()}: "), F.col("_line"))
        cols.append(F.when(value.isNull() & text.isNotNull(), F.raise_error(bad).cast(f.dataType)).otherwise(value)
                    .alias(f.name))
    return parts.select(*cols)
