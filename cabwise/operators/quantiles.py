"""Exact quantiles of large groups without gathering any group in one task.

Quantile ``p`` of ``n`` sorted values interpolates linearly between the values at
0-based ranks ``floor((n-1)p)`` and ``ceil((n-1)p)``; for 1, 2, 3, 4 the quartiles
are 1.75, 2.5 and 3.25.

The values are first collapsed to distinct ``(key, value, copies)`` rows, then
range-partitioned on ``(key, value)`` and checkpointed so partition ids stay fixed.
Per-partition totals (one row per partition and key) give each partition's first
rank; a running sum inside each partition gives every distinct value its rank
span; only the spans that hold a target rank are kept. No task ever holds more
than one range partition, and only the small table of partition totals reaches
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabwise.storage import shared_dir


def exact_quantiles(values: DataFrame, key: str, value: str, probs: Sequence[float],
                    partitions: int | None = None) -> DataFrame:
    """Columns ``key``, ``p``, ``quantile`` for each key with non-null values; ``key`` must be non-null."""
    spark = values.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = (
        values.filter(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    ranged = distinct.repartitionByRange(parts, key, value).withColumn("pid", F.spark_partition_id()).checkpoint()

    totals = ranged.groupBy("pid", key).agg(F.sum("copies").alias("rows")).collect()
    offsets, sizes = [], {}
    for row in sorted(totals, key=lambda r: (str(r[key]), r["pid"])):
        k = row[key]
        offsets.append((row["pid"], k, sizes.get(k, 0)))
        sizes[k] = sizes.get(k, 0) + row["rows"]
    targets = []
    for k, n in sizes.items():
        for p in probs:
            position = (n - 1) * p
            lo, hi = math.floor(position), math.ceil(position)
            targets.append((k, float(p), lo, hi, position - lo))
    key_type = ranged.schema[key].dataType.simpleString()
    # One row per range partition and key, and one per key and probability: sizes fixed by
    # the partition count and the number of keys, not by the number of values.
    offset_df = spark.createDataFrame(offsets, f"pid int, {key} {key_type}, first_rank long")
    target_df = spark.createDataFrame(targets, f"{key} {key_type}, p double, lo long, hi long, frac double")

    window = Window.partitionBy("pid", key).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        ranged.join(F.broadcast(offset_df), ["pid", key])
        .withColumn("upto", F.sum("copies").over(window))
        .select(
            key,
            F.col(value).cast("double").alias("v"),
            (F.col("first_rank") + F.col("upto") - F.col("copies")).alias("first"),
            (F.col("first_rank") + F.col("upto") - 1).alias("last"),
        )
    )
    t = F.broadcast(target_df)
    low = spans.join(t, [key]).filter(F.col("lo").between(F.col("first"), F.col("last"))).select(
        key, "p", "frac", F.col("v").alias("v_lo"))
    high = spans.join(t, [key]).filter(F.col("hi").between(F.col("first"), F.col("last"))).select(
        key, "p", F.col("v").alias("v_hi"))
    return low.join(high, [key, "p"]).select(
        key, "p", (F.col("v_lo") + (F.col("v_hi") - F.col("v_lo")) * F.col("frac")).alias("quantile")
    )
