"""Streaming sinks that write micro-batches to tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from coverlens.sources.batches import BatchTable, UpsertTable
from coverlens.sources.storage import Folder


def process_available_batches(
    stream_df: DataFrame,
    folder: Folder,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each available micro-batch, resuming from the folder's checkpoint."""
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", (folder / "checkpoint").path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_aggregates(
    aggregates_df: DataFrame,
    key_columns: Sequence[str],
    folder: Folder,
    view_name: str | None = None,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a table, and return the table.

    There is no watermark, so state is never evicted and late data is always included. The state
    holds one row per table row. If given, ``view_name`` is refreshed when the stream finishes.
    """
    table = UpsertTable(folder / "table", aggregates_df.schema, key_columns)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            # A replayed batch must still be computed, or the aggregation would not commit its state.
            updates_df.write.format("noop").mode("append").save()
        table.upsert(batch_id, updates_df)

    process_available_batches(aggregates_df, folder, upsert_batch, "update")
    if view_name:
        table.expose(view_name)
    return table.read()


def append_transformed(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    folder: Folder,
    view_name: str | None = None,
) -> DataFrame:
    """Apply ``transform`` to each micro-batch, append the result to a table, and return the table.

    If given, ``view_name`` is refreshed when the stream finishes.
    """
    empty_df = folder.spark.read.schema(stream_df.schema).parquet()
    table = BatchTable(folder / "table", transform(empty_df).schema)
    process_available_batches(
        stream_df,
        folder,
        lambda batch_df, batch_id: table.append(batch_id, transform(batch_df)),
    )
    if view_name:
        table.expose(view_name)
    return table.read()
