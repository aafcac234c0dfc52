"""Run a streaming query so that each micro-batch is applied to the stored tables exactly once."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimloom.plans.lineage import scratch_scope
from claimloom.sources.store import Step, Store
from claimloom.sources.tables import create_empty_table

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# State never expires, so keep it off-heap and avoid per-batch full snapshot uploads and row count tracking.
_STATE_SETTINGS = {
    STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    store: Store,
    stream_name: str,
    stream: DataFrame,
    process_batch: Callable[[Step, DataFrame], None],
    output_mode: str = "append",
    every: str | None = None,
    prepare: Callable[[DataFrame], DataFrame | None] = lambda batch: batch,
) -> None:
    """Call `process_batch` on each micro-batch of `stream`, inside a store step.

    By default, process all available data and return. If the trigger interval `every` is set (e.g. '1 minute'),
    keep running. The checkpoint is kept in the store, so the next call resumes from it. Replaying a micro-batch
    whose step has already finished is a no-op. Each batch is first passed to `prepare`; if that returns None,
    the batch is skipped without creating a step.
    """
    prefix = get_step_prefix(stream_name)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if f"{prefix}{batch_id}" in store.finished:
            # Spark only commits the streaming state if the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            if (prepared_batch := prepare(batch)) is not None:
                with store.step(f"{prefix}{batch_id}") as step:
                    process_batch(step, prepared_batch)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _use_state_store_defaults(store.spark):
        query = writer.start(
            checkpointLocation=f"{store.root}/_checkpoints/{stream_name}"
        )
    query.awaitTermination()
    if not any(step_name.startswith(prefix) for step_name in store.finished):
        # No data has arrived yet. Process an empty batch so that the output tables exist for readers.
        columns = [column for column in stream.columns if not column.startswith("_")]
        with scratch_scope(), store.step(f"{prefix}empty") as step:
            process_batch(
                step, create_empty_table(store.spark, stream.select(columns).schema)
            )


def get_step_prefix(stream_name: str) -> str:
    """Return the prefix shared by a stream's step names."""
    return f"stream/{stream_name}/"


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for any unset state store settings. A streaming query copies them at startup."""
    missing_settings = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)
