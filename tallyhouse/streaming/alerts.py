"""Streaming job that turns reports into deduplicated chat alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, sha2
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.notices import build_chat_alerts
from tallyhouse.plans.unions import union_by_name
from tallyhouse.sinks import stored_tables
from tallyhouse.sinks.keyed_table import KeyedTable
from tallyhouse.streaming.deliveries import start_foreach_batch


def alert_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    """Return the outbox table maintained by ``start_chat_alerts``."""
    return stored_tables.distinct_alerts(spark, f"{state_dir}/chat_outbox")


def start_chat_alerts(
    docs: DataFrame, state_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert deduplicated alerts into ``alert_table``, counting how many times each report was submitted.

    Duplicates can arrive arbitrarily late, so state never expires. It holds only a hash and two numbers per alert;
    the text columns bypass the state store and are merged with their totals within the micro-batch.
    """
    outbox = alert_table(docs.sparkSession, state_dir)
    alerts = build_chat_alerts(docs).withColumn("alert_id", sha2("payload", 256))
    totals = alerts.groupBy("alert_id").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copy_count")
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        first_non_nulls = [
            first(name, ignorenulls=True).alias(name)
            for name in batch_df.drop("alert_id").columns
        ]
        outbox.replace(batch_df.groupBy("alert_id").agg(*first_non_nulls))

    return start_foreach_batch(
        union_by_name(totals, alerts.select("alert_id", "receiver", "payload")),
        process_batch,
        state_dir,
        interval,
    )
