"""Lines of CSV export files in a folder, numbered within each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabwise.storage import new_run_dir


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_no, line`` for every line of the text files anywhere below ``folder``.

    Large files are read in blocks by many tasks. Rows of one block keep their order, so a line's number is its place
    in the block plus the lines of the blocks before. The lines are written once, because their order is only known
    while they are read.
    """
    read = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    path = new_run_dir(spark, "export-lines")
    read.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
    ).write.parquet(path)
    lines = spark.read.parquet(path)
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "file_name", "block", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")
    )
    number = F.col("before") + F.col("place") - F.col("first") + 1
    return lines.join(blocks, ["file_name", "block"]).select("file_name", number.alias("line_no"), "line")
