"""Tables that a job writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabwise.storage import new_run_dir


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Writes ``frame`` to the session's shared folder and reads it back.

    What follows starts from the files, so a lost executor costs no recomputation of what came before.
    """
    path = new_run_dir(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)  # repeated texts lie too far apart for the default codec
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
