"""Write streaming micro-batches to a store with exactly-once semantics."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyshed.sinks.store import Draft, Store
from tallyshed.workspace import get_shuffle_task_count, temporary_stages


def create_stream_writer(
    stream: DataFrame, checkpoint_dir: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Create a writer triggered every `trigger_interval` (e.g. "1 minute"), or `availableNow` if unset."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def with_state_partitions(stream: DataFrame, num_partitions: int) -> DataFrame:
    """Bind the stream to a separate session where new queries use `num_partitions` state partitions.

    Spark derives the state partition count from the session's shuffle partitions. That setting is
    sized for full tables and must stay unchanged for the original session's other queries.
    """
    spark = stream.sparkSession
    isolated_session = spark.newSession()
    view_name = f"stream_{uuid.uuid4().hex}"
    for name, value in spark.conf.getAll.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    isolated_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_bucket_expr(column: str, store: Store, buckets: int | None) -> str:
    """Return a hash partition expression for a lookup column, defaulting to one bucket per task."""
    return f"pmod(xxhash64({column}), {buckets or get_shuffle_task_count(store.spark)})"


def publish_batches(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Draft, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs `process_batch` on each micro-batch and publishes a new store version.

    Spark may replay the last batch after a restart. Each version records its batch ID, so replayed
    batches are detected and not applied twice. The checkpoint is kept inside the store because
    neither is valid without the other.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.current().facts.get("batch_id", -1):
            # A stateful query only commits its state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with temporary_stages(store.spark), store.publishing(
            batch_id=batch_id
        ) as draft:
            process_batch(draft, batch_df)

    writer = create_stream_writer(stream, f"{store.root}/checkpoint", trigger_interval)
    return writer.outputMode(output_mode).foreachBatch(publish_batch).start()
