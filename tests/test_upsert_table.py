"""The upsert table of the streams: newest rows, snapshots and repeated batches."""

from __future__ import annotations

import os
import random

from cabwise.streaming.sinks import UpsertTable


def test_a_read_needs_one_snapshot_and_the_batches_after_it(spark, scratch_dir):
    rng, table, expected = random.Random(2), UpsertTable(scratch_dir, ["place", "day"], snapshot_every=4), {}

    def current():
        return {tuple(r)[:2]: tuple(r)[2:] for r in table.read(spark).collect()}

    for batch in range(11):
        keys = {(rng.choice(["N", "S", None]), rng.randrange(4)) for _ in range(3)}
        rows = [(*key, batch if rng.random() < 0.8 else None, "x") for key in sorted(keys, key=str)]
        changed = spark.createDataFrame(rows, "place string, day int, trips int, note string").coalesce(1)
        if batch in (4, 8):
            # The batch fails after its first attempt and comes again.
            table.write_batch(changed.limit(1), batch)
        table.write_batch(changed, batch)
        expected |= {row[:2]: row[2:] for row in rows}
        assert current() == expected
    folders = {os.path.relpath(os.path.dirname(f).removeprefix("file://"), scratch_dir) for f in table.read(spark).inputFiles()}
    assert folders == {"snapshots/batch=7", "changes/batch=8", "changes/batch=9", "changes/batch=10"}
