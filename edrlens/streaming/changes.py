"""Keep a report current from a stream, as a table of changed groups.

A streaming aggregation in ``update`` mode emits, per micro-batch, only the groups whose value
changed, each with its full new value. :func:`write_changes` stores them in the batch's own
partition, with the batch's number in each row, and :func:`latest_rows` picks the newest row of
every group. A batch neither reads nor rewrites older rows. One that was stopped at any point is
replayed from the stream's checkpoint and replaces its own partition, so nothing is lost or counted
twice. A table belongs to one checkpoint: both are kept, or both are started anew.

Now and then the partitions written since the stream's start are folded into one that holds only
the newest rows. It is written in full before the others are dropped; until then a group may be
there twice, with equal rows, of which :func:`latest_rows` gives one. Whoever reads the table at the
moment of the drop may have to start reading again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edrlens import sinks

BATCH = "batch"
PART = "part"
# Batches after which their partitions are folded into one.
FOLD_AFTER = 50


def latest_rows(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of every group of a table of changes, with the number of its batch."""
    values = [c for c in changes.columns if c not in (*keys, BATCH, PART)]
    newest = [F.max_by(c, BATCH).alias(c) for c in values]
    return changes.groupBy(*keys).agg(*newest, F.max(BATCH).alias(BATCH))


def _labelled(rows: DataFrame, part: str) -> DataFrame:
    return rows.withColumn(PART, F.lit(part))


def _fold(table: DataFrame, name: str, keys: Sequence[str], parts: Sequence[str]) -> str:
    folded = f"fold-{uuid.uuid4().hex}"
    rows = latest_rows(table.where(F.col(PART).isin(*parts)), keys)
    sinks.append_partitioned(_labelled(rows, folded), name, [PART], rebalance=False)
    for part in parts:
        table.sparkSession.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({PART} = '{part}')")
    return folded


def write_changes(
    groups: DataFrame, table: str, keys: Sequence[str], fold_after: int = FOLD_AFTER
) -> Callable[[DataFrame, int], None]:
    """Create ``table`` for the streamed ``groups`` and return the function that writes a batch.

    Rows stay in the tasks that hold the stream's state, so a batch is written without a shuffle.
    """
    sinks.create_table(_labelled(groups.withColumn(BATCH, F.lit(0).cast("long")), ""), table, [PART])
    written: list[str] = []

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        if len(written) >= fold_after:
            written[:] = [_fold(updates.sparkSession.table(table), table, keys, written)]
        part = f"batch-{batch_id}"
        rows = _labelled(updates.withColumn(BATCH, F.lit(batch_id).cast("long")), part)
        sinks.overwrite_partitions(rows, table, [PART], rebalance=False)
        written.append(part)

    return write_batch
