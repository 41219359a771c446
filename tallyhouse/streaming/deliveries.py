"""Shared streaming helpers. A delivery is one micro-batch: the files that arrived since the previous batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.scratch import scratch_scope
from tallyhouse.sources.tables import SCHEMAS


def read_inbox(
    spark: SparkSession, inbox_dir: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``inbox_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(inbox_dir)


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    state_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch to ``process_batch``, which must be idempotent because a restart can replay a batch.

    The query triggers every ``interval``. Without one, it processes the available data and stops, which suits
    scheduled runs. The checkpoint is stored with the tables in ``state_dir``, as neither is usable without the other.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        # Each stream has its own session, so this scope does not affect other jobs.
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch_with_cleanup)
        .start()
    )
