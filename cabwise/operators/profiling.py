"""Table shape and per-column profiles.

A profile is one aggregate over a long ``(column, value)`` view of the table, so
every column is profiled in the same pass. Quartiles interpolate linearly
between order statistics at position ``1 + (n - 1) p`` (1, 2, 3, 4 gives 1.75,
2.5, 3.25); they come from :func:`exact_quantiles`, which never gathers a
column's values in one task, so a unique column such as an id profiles at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabwise.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]


def _as_number(name: str, dtype: T.DataType) -> Column | None:
    column = F.col(f"`{name}`")
    if isinstance(dtype, T.NumericType):
        return column.cast("double")
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        # Seconds since 1970-01-01 00:00 on the wall clock.
        return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                column.cast("timestamp_ntz")).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(column).cast("double")
    return None


def _integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.IntegralType, T.TimestampNTZType, T.TimestampType, T.DateType))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, Spark type name, rows, nulls and numeric summary.

    ``min``, ``q1``, ``median``, ``mean``, ``q3`` and ``max`` cover non-null values of
    numeric, timestamp (as seconds) and date (as days) columns; they are null for
    text columns and for columns without values.
    """
    entries = []
    for position, field in enumerate(df.schema.fields, start=1):
        number = _as_number(field.name, field.dataType)
        entries.append(
            F.struct(
                F.lit(position).alias("position"),
                F.col(f"`{field.name}`").isNull().alias("missing"),
                (number if number is not None else F.lit(None).cast("double")).alias("value"),
                (number.cast("decimal(38,0)") if _integral(field.dataType) else F.lit(None).cast("decimal(38,0)"))
                .alias("exact"),
            )
        )
    long = df.select(F.inline(F.array(*entries)))
    stats = long.groupBy("position").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("missing")).alias("n_missing"),
        F.min("value").alias("min"),
        # Integral values (and times and dates) are summed exactly; doubles use avg.
        F.coalesce(F.sum("exact").cast("double") / F.count("exact"), F.avg("value")).alias("mean"),
        F.max("value").alias("max"),
    )
    quartiles = (
        exact_quantiles(long.select("position", "value"), "position", "value", QUARTILES)
        .groupBy("position")
        .pivot("p", QUARTILES)
        .agg(F.first("quantile"))
    )
    quartiles = quartiles.select("position", F.array(*[F.col(f"`{q}`") for q in QUARTILES]).alias("quartiles"))
    stats = stats.join(quartiles, "position", "left")
    names = df.sparkSession.createDataFrame(
        [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields, start=1)],
        "position int, column_name string, data_type string",
    )
    # ``names`` has one row per column of the schema, a size fixed by the table's definition.
    joined = F.broadcast(names).join(stats, "position", "left")
    return joined.select(
        "column_name",
        F.col("position").cast("int"),
        "data_type",
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("bigint").alias("n_missing"),
        "min",
        F.col("quartiles")[0].alias("q1"),
        F.col("quartiles")[1].alias("median"),
        "mean",
        F.col("quartiles")[2].alias("q3"),
        "max",
    ).orderBy("position")


def table_shape(raw: DataFrame, trips: DataFrame) -> DataFrame:
    """Two rows: ``raw`` and ``clean`` stage, each with its row and column counts."""
    raw_shape = raw.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("raw").alias("stage"), "n_rows", F.lit(len(raw.columns)).alias("n_columns")
    )
    clean_shape = trips.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit("clean").alias("stage"), "n_rows", F.lit(len(trips.columns)).alias("n_columns")
    )
    return raw_shape.unionByName(clean_shape)
