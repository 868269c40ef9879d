"""Exactly-once sinks for streaming jobs, built on ``foreachBatch``.

A keyed sink keeps a table as the changes of each micro-batch (see
``reelframe.sources.changes``).  Micro-batch ``b`` writes version
``b + 1``, which holds just the batch's rows.  A batch replayed after a
restart finds its version already committed and leaves it as it is, so
together with the stream's offset checkpoint every row is applied exactly
once.

An append sink writes each micro-batch to its own ``batch=<b>`` folder,
overwriting a partial earlier attempt of the same batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelframe.sources import changes, snapshots


def keyed_sink(root: str, keys, order=(), after: Callable[[DataFrame, int], None] | None = None):
    """A foreachBatch function adding each batch to the keyed table at ``root``.

    A batch holds all rows of its keys; they replace the stored ones unless
    those are larger in the ``order`` columns.  ``after(table, version)``
    runs once the version is committed, for derived outputs.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        if snapshots.is_committed(spark, root, version):
            # The stream's state is not committed yet: the batch must run, though its rows are in the table.
            batch.write.format("noop").mode("overwrite").save()
        else:
            changes.write_changes(batch, root, version, keys, order)
        if after is not None:
            # Derived outputs read the table more than once: merge its changes only once.
            table = changes.read_table(spark, root, keys, order).persist()
            try:
                after(table, version)
            finally:
                table.unpersist()
    return handle


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:09d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Writes one micro-batch's rows to its own folder, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))
