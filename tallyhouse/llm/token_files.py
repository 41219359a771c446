"""Parquet storage for token IDs, sorted by document ID and laid out for selective reads.

``<path>/ids`` has one file per shard, with each document's token IDs in a list column alongside its metadata. Row groups
and pages are small and indexed, so range scans read little more than the relevant pages, and metadata can be read
without loading tokens. ``<path>/shards`` stores each shard's start offset. It is written last, so incomplete output
cannot be read.
"""

import math
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyhouse.llm.batches import Batches, map_batches
from tallyhouse.llm.corpus import doc_id, doc_text
from tallyhouse.llm.text_encoder import TextEncoder

# Cap the shard count so the shard index stays small enough to broadcast. Beyond this, shards grow in size instead.
MAX_SHARDS = 500_000

_TOKEN_FILE_SCHEMA = (
    "shard int, doc_id long, offset long, n_tokens long, ids array<int>"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """File sizing and token ID encoding. Dictionary encoding works best for text; metadata is always delta-encoded."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    docs_per_shard: int = 50_000
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10

    def __post_init__(self):
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be 'dictionary' or 'delta'")

    def writer_options(self) -> dict[str, object]:
        """Return options for Spark's Parquet writer, which adds page indexes automatically."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.size.row.check.min": 4,
            "parquet.page.size.row.check.max": 64,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Encode each document with the ``tokenizers`` library, append ``end_id``, and write to a new ``path``.

    Null or empty texts yield only ``end_id``. Special-token strings are encoded as ordinary text to prevent injection.
    Null document IDs sort first, and ties on document ID are broken by a hash of the text.
    """
    encoder = TextEncoder.read(tokenizer_path)

    def encode_partition(batches: Batches) -> Batches:
        encode_texts, tokens_written = encoder.load(), 0
        for batch in batches:
            ids, offsets = encode_texts(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            metadata = {
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            id_lists = pa.ListArray.from_arrays(offsets, ids)
            yield pa.record_batch(
                {
                    "shard": batch["shard"],
                    "doc_id": batch["doc_id"],
                    **metadata,
                    "ids": id_lists,
                }
            )
            tokens_written += len(ids)

    spark = docs.sparkSession
    n_shards = max(
        math.ceil(docs.count() / layout.docs_per_shard),
        spark.sparkContext.defaultParallelism,
    )
    texts = docs.select(doc_id(), doc_text()).withColumn(
        "tie_breaker", xxhash64("text")
    )
    sort_keys = ["doc_id", "tie_breaker"]
    sorted_df = texts.repartitionByRange(
        min(n_shards, MAX_SHARDS), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    tokens_df = map_batches(
        sorted_df.select(spark_partition_id().alias("shard"), "doc_id", "text"),
        encode_partition,
        _TOKEN_FILE_SCHEMA,
    )
    tokens_df.write.options(**layout.writer_options()).parquet(f"{path}/ids")
    _compute_shard_offsets(_read_ids(spark, path)).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document; ``start`` is its global token offset.

    Filters on ``doc_id`` are pushed down to skip row groups and pages. Pruning ``ids`` avoids reading the tokens.
    """
    return _add_global_offsets(
        _read_ids(spark, path), spark.read.parquet(f"{path}/shards")
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token IDs at global offsets ``[start, end)``, as one slice per overlapping document.

    Only those documents' pages are read. The schema matches ``read_token_files``, but each row describes a slice.
    """
    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(end)
    )
    shards = spark.read.parquet(f"{path}/shards").where(overlaps)
    shard_info = struct("shard", "start", "longest")
    first, last = shards.agg(F.min(shard_info), F.max(shard_info)).first()
    range_filter = lit(False)
    if first:
        shard, offset = col("shard"), col("offset")
        start_filter = (shard > first.shard) | (shard == first.shard) & (
            offset > start - first.start - first.longest
        )
        range_filter = start_filter & (
            (shard < last.shard) | (shard == last.shard) & (offset < end - last.start)
        )
    slice_start = greatest("start", lit(start))
    length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
    sliced_ids = F.slice(
        "ids", (slice_start - col("start") + 1).cast("int"), length.cast("int")
    )
    tokens_df = _add_global_offsets(
        _read_ids(spark, path).where(range_filter), shards
    ).where(overlaps)
    return tokens_df.select(
        "doc_id",
        slice_start.alias("start"),
        length.alias("n_tokens"),
        sliced_ids.alias("ids"),
    )


def _read_ids(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_FILE_SCHEMA).parquet(f"{path}/ids")


def _compute_shard_offsets(tokens_df: DataFrame) -> DataFrame:
    shards = tokens_df.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
    )
    return shards.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )


def _add_global_offsets(tokens_df: DataFrame, shards: DataFrame) -> DataFrame:
    joined_df = tokens_df.join(broadcast(shards.select("shard", "start")), "shard")
    return joined_df.select(
        "doc_id", (col("start") + col("offset")).alias("start"), "n_tokens", "ids"
    )
