"""Exactly-once streaming sink backed by a store."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from largada.sources.store import Transaction, Store


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    write_batch: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` on each micro-batch in a transaction, then commits.

    The batch ID is recorded in the commit. If the query stops before the commit, the batch is retried
    against the same state; if it stops afterwards, the replay is detected and skipped.

    With ``every`` set to a trigger interval such as ``"5 minutes"``, the query keeps running; otherwise it stops
    after processing all available data. In both cases, restarting on the same store resumes from the checkpoint.
    """
    checkpoint_path = f"{store.location}/_streams/{stream_name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so track them by its query ID rather than by stream name.
        stream_id = json.loads(store.files.read_text(f"{checkpoint_path}/metadata"))[
            "id"
        ]
        txn = store.begin()
        if txn.base.has_batch(stream_id, batch_id):
            # Stateful operators commit their state only if the batch is evaluated.
            batch_df.write.save(format="noop", mode="append")
            return
        write_batch(txn, batch_df)
        txn.mark_batch(stream_id, batch_id)
        txn.commit()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
