"""Exactly-once micro-batch sinks.

``batch_partitioned_writer`` returns a ``foreachBatch`` function that writes
each micro-batch into its own ``batch_id=<n>`` folder with overwrite. When a
query restarts from its checkpoint and replays a batch, the replay replaces
that batch's folder instead of adding to it, so every input row is counted
once. Readers sum or union over all batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def batch_partitioned_writer(
    path: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    return write


def split_batch_writer(
    outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]
) -> Callable[[DataFrame, int], None]:
    """Write several outputs of one micro-batch, each idempotently per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        for path, transform in outputs.values():
            transform(batch).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
        batch.unpersist()

    return write
