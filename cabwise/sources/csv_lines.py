"""Typed raw bookings from CSV export lines, bound by each file's header.

Input is one row per physical line: ``file_name``, 1-based ``line_no`` and the
``line`` text. Line 1 of each file is its header, and its names bind the fields
of that file's data lines, whatever their order. Parsing is done with built-in
string functions on every line in parallel; each data line meets its header
through one equi-join on ``file_name``.

Rules: a trailing carriage return is dropped and empty lines are skipped; fields
split on commas outside double quotes; a quoted field loses its quotes and a
doubled quote becomes one. A data line whose field count differs from its
header's is set aside. ``NA`` is missing in every column; an empty field is
missing in numeric columns and empty text otherwise; numeric text that is not a
number is null. Text is kept exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabwise.config import RAW_COLUMNS

# A comma that has an even number of double quotes after it, so it is outside quotes.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# What counts as a number in an export; Spark's own cast also takes texts such as NaN, inf or 12.5d.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NUMERIC_TYPES = {"order_id": "bigint", "status": "int", "travel_distance": "double"}
EXTRA_COLUMNS = ("fare_estimate",)
INGEST_COLUMNS = ("file_name", "line_no", *RAW_COLUMNS, *EXTRA_COLUMNS)


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'^"(.*)"$', 1)
    return F.when(field.rlike(r'^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    """Fields of one CSV line, unquoted."""
    return F.transform(F.split(line, FIELD_SEPARATOR, -1), _unquote)


def _typed(name: str, text: Column) -> Column:
    value = F.when(text != F.lit("NA"), text)
    if name in NUMERIC_TYPES:
        return F.when(value.rlike(NUMBER), value).try_cast(NUMERIC_TYPES[name]).alias(name)
    return value.alias(name)


def _split_lines(lines: DataFrame) -> DataFrame:
    return lines.select(
        "file_name", "line_no", F.regexp_replace(F.col("line"), "\r$", "").alias("text")
    ).filter(F.col("text") != F.lit(""))


def _with_headers(lines: DataFrame) -> DataFrame:
    split = _split_lines(lines)
    headers = split.filter(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("text")).alias("header")
    )
    data = split.filter(F.col("line_no") > 1).withColumn("fields", split_fields(F.col("text")))
    return data.join(headers, "file_name", "left")


def _well_formed(df: DataFrame) -> Column:
    unique = F.size(F.array_distinct("header")) == F.size("header")
    return F.col("header").isNotNull() & unique & (F.size("fields") == F.size("header"))


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Typed raw booking rows, one per well-formed data line, keyed by ``file_name`` and ``line_no``."""
    bound = _with_headers(lines)
    good = bound.filter(_well_formed(bound)).withColumn("row", F.map_from_arrays("header", "fields"))
    columns = [_typed(c, F.try_element_at(F.col("row"), F.lit(c))) for c in (*RAW_COLUMNS, *EXTRA_COLUMNS)]
    return good.select("file_name", F.col("line_no").cast("bigint").alias("line_no"), *columns)


def malformed_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines set aside: wrong field count, or no header in their file or one that repeats a name."""
    bound = _with_headers(lines)
    return bound.filter(~_well_formed(bound)).select(
        "file_name",
        "line_no",
        F.col("text").alias("line"),
        F.size("fields").alias("n_fields"),
        F.size("header").alias("n_header_fields"),
        F.when(F.col("header").isNull(), F.lit("no_header"))
        .when(F.size(F.array_distinct("header")) < F.size("header"), F.lit("repeated_column")).otherwise(F.lit("field_count")).alias("reason"),
    )
