"""A generic micro-batch runner: a stream, a callback per batch, a trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# State grows with the messages, so it is kept on the executors' disks and not in their
# heaps. Counting its rows would look up each key once more.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(messages: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Run ``on_batch(batch, batch_id)`` for every micro-batch of ``messages``.

    ``trigger`` defaults to 10-second processing-time batches; pass
    ``{"availableNow": True}`` to process what is there and stop. Progress is
    kept in ``checkpoint``, so a restarted query resumes after the last
    completed batch and may replay that batch once: callbacks must be
    idempotent per batch id.

    The query gets the settings of ``STATE_STORE`` that the session leaves open. A
    checkpoint keeps the kind of state store that it was started with."""
    conf = messages.sparkSession.conf
    # A query takes over the session's settings as it starts.
    added = {key: value for key, value in STATE_STORE.items() if conf.get(key, None) is None}
    for key, value in added.items():
        conf.set(key, value)
    try:
        return (messages.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or {"processingTime": "10 seconds"})).start())
    finally:
        for key in added:
            conf.unset(key)
