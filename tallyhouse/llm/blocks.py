"""Corpus storage in size-bounded blocks, for jobs that make multiple passes over the text.

Blocks are written once and bucketed by block ID, so intermediate results can be joined back to their block without
shuffling the text.

Corpus-wide counts use a two-phase aggregation. Each block pre-aggregates its keys and routes them to the owning shards;
each shard sums the partial counts and sends the results back to the blocks. The shard count equals the block count, so
shard size does not grow with the corpus, and even a hot key found in every document reaches its shard once per block.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftright
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import Batches, map_batches
from tallyhouse.plans.scratch import SMALL_ROW_GROUP_OPTIONS, new_scratch_path

# A task needs about 30x the block size in memory. Larger blocks reduce shuffle volume.
BLOCK_BYTES = 8 << 20

# Number of low bits of a row number that hold the row's index within its block. The high bits hold the block ID.
ROW_INDEX_BITS = 15

_BLOCKS_PER_TASK_BITS = 22


@dataclass(frozen=True)
class Blocks:
    """Stored rows with ``text``, ``block`` and unique ``row_no`` columns, along with the block count."""

    rows: DataFrame
    count: int

    @classmethod
    def store(cls, df: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Write ``df`` to shared storage. A block holds at most ``block_bytes`` of text, plus its last document."""
        spark = df.sparkSession
        schema = StructType(list(df.schema)).add("block", "long").add("row_no", "long")
        numbered = map_batches(
            df, lambda batches: _assign_blocks(batches, block_bytes), schema
        )
        limit_confs = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        writer = numbered.write.bucketBy(
            min(int(spark.conf.get(name)) for name in limit_confs), "block"
        )
        # Bucketing metadata requires a catalog table. Dropping the table keeps the files and the DataFrame's bucketing.
        table = f"blocks_{uuid.uuid4().hex}"
        writer.saveAsTable(
            table,
            "parquet",
            path=new_scratch_path(spark, "blocks"),
            compression="zstd",
            **SMALL_ROW_GROUP_OPTIONS,
        )
        stored = spark.table(table)
        spark.sql(f"DROP TABLE {table}")
        return cls(
            stored, stored.where(col("row_no") % (1 << ROW_INDEX_BITS) == 0).count()
        )

    def map(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the ``block``, ``row_no`` and ``text`` columns of each block."""
        texts = self.rows.select("block", "row_no", "text")
        return texts.groupBy("block").applyInArrow(
            lambda block: func(_sort_block(block)), schema
        )

    def map_with(
        self,
        side_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
        columns: Sequence[str] = ("doc_id", "text"),
    ) -> DataFrame:
        """Cogroup with ``side_df`` on ``block`` and apply ``func`` to each block and its (possibly empty) side rows."""
        blocks = self.rows.select("block", "row_no", *columns).groupBy("block")
        # Re-alias the columns to avoid ambiguous references, since side_df may be derived from these blocks.
        side_groups = side_df.select(
            *[col(name).alias(name) for name in side_df.columns]
        ).groupBy("block")
        return blocks.cogroup(side_groups).applyInArrow(
            lambda block, side: func(_sort_block(block), side), schema
        )


def get_block_id(row_no_col: str) -> Column:
    """Extract the block ID from a row number column."""
    return shiftright(row_no_col, ROW_INDEX_BITS).alias("block")


def route_hashes(
    block: pa.Table, hashes: np.ndarray, n_shards: int
) -> dict[str, np.ndarray]:
    """Route a block's 64-bit hashes: the high 32 bits select the ``shard``, the low 32 are the ``probe`` key in it."""
    return {
        "block": np.full(len(hashes), block["block"][0].as_py()),
        "shard": (
            (hashes >> np.uint64(32)).astype(np.uint32) % np.uint32(n_shards)
        ).astype(np.int32),
        "probe": hashes.astype(np.int32),
    }


def aggregate_entries(
    entries: pa.Table, keys: Sequence[str], **aggregations: tuple[str, str]
) -> pa.Table:
    """Aggregate entries by ``keys`` within a task. Each aggregation is a (column, Arrow function name) pair."""
    grouped = entries.group_by(keys, use_threads=False).aggregate(
        list(aggregations.values())
    )
    return grouped.rename_columns([*keys, *aggregations])


def semi_join(entries: pa.Table, other: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Return the entries whose join keys appear in ``other``. Row order is not guaranteed."""
    return entries.join(
        other.select(keys), list(keys), join_type="left semi", use_threads=False
    )


def pack(entries: pa.Table) -> pa.Table:
    """Collect entries into one row of lists per ``block`` and ``shard`` to reduce shuffle size."""
    keys = ["block", "shard"]
    return aggregate_entries(
        entries,
        keys,
        **{name: (name, "list") for name in entries.column_names if name not in keys},
    )


def unpack(packed: pa.Table) -> pa.Table:
    """Explode list columns into one row per entry. Inverse of ``pack``."""
    list_columns = packed.drop_columns(["block", "shard"])
    entries = packed.select(["block", "shard"]).take(
        pc.list_parent_indices(list_columns[0].combine_chunks())
    )
    for name in list_columns.column_names:
        entries = entries.append_column(name, pc.list_flatten(list_columns[name]))
    return entries


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort by ``row_no`` so that a task retried after executor loss sees the same row order."""
    return (
        block
        if (np.diff(block["row_no"].to_numpy()) > 0).all()
        else block.sort_by("row_no")
    )


def _assign_blocks(batches: Batches, block_bytes: int) -> Batches:
    block_id = TaskContext.get().partitionId() << _BLOCKS_PER_TASK_BITS
    row_index = 0
    used_bytes = 0
    for batch in batches:
        row_numbers = np.empty(len(batch), np.int64)
        for i, n_bytes in enumerate(
            pc.binary_length(batch["text"]).fill_null(0).to_pylist()
        ):
            if used_bytes >= block_bytes or row_index == 1 << ROW_INDEX_BITS:
                block_id = block_id + 1
                row_index = 0
                used_bytes = 0
            row_numbers[i] = (block_id << ROW_INDEX_BITS) + row_index
            row_index = row_index + 1
            used_bytes = used_bytes + n_bytes
        yield batch.append_column(
            "block", pa.array(row_numbers >> ROW_INDEX_BITS)
        ).append_column("row_no", row_numbers)
