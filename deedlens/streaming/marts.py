"""Incrementally update marts with exact medians from a stream of cleaned sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from deedlens.jobs.incremental import MartStore
from deedlens.streaming import streams


def maintain_marts(
    sales: DataFrame,
    store: MartStore,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Store each micro-batch as a delivery and refresh the aggregates of the affected quarters.

    The delivery name is derived from the batch ID, so replaying a batch is idempotent.
    """
    last_stored_batch_id = streams.get_last_stored_batch_id(store.sales)
    streams.validate_checkpoint(
        sales.sparkSession, last_stored_batch_id, checkpoint_dir
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.add_delivery(batch_df, streams.get_batch_delivery_name(batch_id))

    return streams.start(
        sales.writeStream.foreachBatch(process_batch), checkpoint_dir, trigger_interval
    )
