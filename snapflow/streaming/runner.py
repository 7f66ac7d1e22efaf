"""Write a stream to a store, applying each micro-batch exactly once."""

from collections.abc import Callable, Mapping, Sequence
from threading import Lock

from pandas import Timedelta
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from snapflow.session import force_evaluation, session_settings
from snapflow.sources.store import Store, upsert

CYCLE = "10 seconds"

# A query copies the session config on startup, so only one query may start at a time.
_STARTING = Lock()


def _with_checkpoint_and_trigger(
    writer: DataStreamWriter, target: str, until_drained: bool
) -> DataStreamWriter:
    """Checkpoint under `target` and trigger every `CYCLE`, or until the input is drained."""
    writer = writer.option("checkpointLocation", f"{target}/_progress")
    if until_drained:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=CYCLE)


def write_stream_to_store(
    stream: DataFrame,
    target: str,
    apply_batch: Callable[[DataFrame, Store], None],
    until_drained: bool,
    output_mode: str = "append",
    next_stage: Callable[[Store], None] | None = None,
    settings: Mapping[str, str] | None = None,
    refill: Callable[[], None] | None = None,
) -> None:
    """Apply each micro-batch to the store at `target`, blocking until the query terminates.

    `apply_batch` makes a single commit, which also records the batch ID. If the job crashes between
    that commit and Spark's own, Spark redelivers the batch, but it is not applied twice. A stream
    that ends without any input creates empty tables. `next_stage` runs after every batch, including
    redelivered ones, and must track its own progress. `settings` apply to this query only. Unless
    `until_drained` is set, `refill` is called every `CYCLE` to add new input to the source.
    """
    spark = stream.sparkSession

    def apply_batch_once(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, target)
        last_batch_key = f"last batch of {spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if batch_id <= store.notes.get(last_batch_key, -1):
            # Stateful operators save their state only when the batch is evaluated.
            force_evaluation(batch)
        else:
            store.notes[last_batch_key] = batch_id
            apply_batch(batch, store)
        if next_stage:
            next_stage(store)
        store.tidy()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(apply_batch_once)
    with _STARTING, session_settings(spark, settings or {}):
        query = _with_checkpoint_and_trigger(writer, target, until_drained).start()
    try:
        if refill and not until_drained:
            while not query.awaitTermination(Timedelta(CYCLE).total_seconds()):
                refill()
        query.awaitTermination()
    finally:
        query.stop()
    if not (store := Store(spark, target)).tables:
        apply_batch(spark.createDataFrame([], stream.schema), store)


def upsert_streaming_aggregate(
    aggregated: DataFrame,
    target: str,
    table: str,
    key: Sequence[str],
    until_drained: bool,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Upsert a streaming aggregate into `table`, writing only the rows that each batch updated."""

    def upsert_batch(updates: DataFrame, store: Store) -> None:
        store.commit(upsert(table, updates, key))

    write_stream_to_store(
        aggregated, target, upsert_batch, until_drained, "update", settings=settings
    )
