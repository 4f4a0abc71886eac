"""An upsert table for streaming aggregates, built from idempotent per-batch writes.

Each micro-batch writes its changed rows to its own ``batch=N`` folder with
overwrite, so a batch replayed after a failure replaces its earlier attempt.
Readers take, per key, the row from the newest batch. From time to time the
current rows are written as a snapshot, so that a read needs only the newest
snapshot and the batches after it. No file is ever updated in place, and the
table can be read while the stream runs.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def _numbered(spark: SparkSession, path: str, finished: bool = False) -> list[int]:
    """Numbers of the ``batch=N`` folders in ``path``, in order; with ``finished`` only those written to the end."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    found = [status.getPath() for status in files.listStatus(folder) if status.getPath().getName().startswith(f"{BATCH}=")]
    if finished:
        found = [place for place in found if files.exists(spark._jvm.org.apache.hadoop.fs.Path(place, "_SUCCESS"))]
    return sorted(int(place.getName().split("=")[1]) for place in found)


class UpsertTable:
    """Rows keyed by ``keys``; later micro-batches replace earlier rows of the same key (nulls compare equal).

    Every ``snapshot_every`` batches the current rows are written as a snapshot. The batches before it are not read
    any more, nor deleted.
    """

    def __init__(self, path: str, keys: Sequence[str], snapshot_every: int = 20):
        self.path = path
        self.keys = list(keys)
        self.snapshot_every = snapshot_every

    @property
    def changes_path(self) -> str:
        return os.path.join(self.path, "changes")

    @property
    def snapshots_path(self) -> str:
        return os.path.join(self.path, "snapshots")

    def batch_path(self, batch_id: int) -> str:
        return os.path.join(self.changes_path, f"{BATCH}={batch_id}")

    def write_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed rows; idempotent for a replayed ``batch_id``."""
        changed.write.mode("overwrite").parquet(self.batch_path(batch_id))
        if batch_id and batch_id % self.snapshot_every == 0:
            self._write_snapshot(changed.sparkSession, batch_id - 1)

    def _write_snapshot(self, spark: SparkSession, last: int) -> None:
        """Write the rows as of batch ``last``, which is over once a later one runs."""
        if last not in _numbered(spark, self.snapshots_path, finished=True):
            path = os.path.join(self.snapshots_path, f"{BATCH}={last}")
            self._current(spark, last).write.mode("overwrite").parquet(path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Current rows: per key, the values from the newest batch that wrote the key."""
        return self._current(spark)

    def _current(self, spark: SparkSession, last: int | None = None) -> DataFrame:
        within = lambda numbers: [n for n in numbers if last is None or n <= last]
        snapshots = within(_numbered(spark, self.snapshots_path, finished=True))
        reader = spark.read.option("basePath", self.changes_path)
        if snapshots:
            path = os.path.join(self.snapshots_path, f"{BATCH}={snapshots[-1]}")
            changes = spark.read.parquet(path).withColumn(BATCH, F.lit(snapshots[-1]))
            newer = [n for n in within(_numbered(spark, self.changes_path)) if n > snapshots[-1]]
            if newer:
                changes = changes.unionByName(reader.schema(changes.schema).parquet(*map(self.batch_path, newer)))
        elif last is None:
            changes = spark.read.parquet(self.changes_path)
        else:
            changes = reader.parquet(*map(self.batch_path, within(_numbered(spark, self.changes_path))))
        values = [c for c in changes.columns if c not in self.keys and c != BATCH]
        latest = changes.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col(BATCH)).alias("row")
        )
        return latest.select(*self.keys, *[F.col(f"row.{c}").alias(c) for c in values])
