"""Snapshot rows plus the metadata needed to track each product across snapshots in a single shuffle."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tallyhouse.operators.snapshots import (
    QUANTITIES,
    SNAPSHOT_KEY,
    build_calendar,
    filter_to_snapshots,
)
from tallyhouse.plans.copies import find_groups_and_hot_keys, find_hot_keys
from tallyhouse.plans.scratch import materialize, materialize_with_metrics
from tallyhouse.plans.tasks import ROWS_PER_TASK, compute_num_partitions

# A calendar with this many snapshots takes tens of megabytes. Broadcasting it avoids two shuffles of the full
# history.
MAX_BROADCAST_SNAPSHOTS = 200_000
# This many hot keys take a few megabytes per executor. Any remaining keys have too few rows to cause a straggler.
MAX_BROADCAST_REPEATS = 100_000
# Hash partitioning only balances tasks if each one gets several keys.
KEYS_PER_TASK = 10


@dataclass(frozen=True)
class Timeline:
    """Reusable input for snapshot comparisons and product series. Building one scans the key columns.

    Attributes:
        rows: Snapshot rows.
        calendar: Snapshot calendar, which is cheap to re-read; see ``operators.snapshots``.
        crowded: Materialized hot products (too many rows in a snapshot for one task), or ``None`` if there are none.
        owner: Name of the column that identifies a snapshot's owner, such as a branch.
        snapshot_id: Name of the column that identifies a snapshot within its owner, in both rows and calendar.
        row_count: Upper bound on the number of rows, if the rows have been counted.
        snapshot_count: Number of snapshots, if the rows have been counted.
        largest_snapshot: Upper bound on the number of rows per snapshot, if the rows have been counted.
        most_repeated: Snapshot keys and product codes of the hottest products, limited to a broadcastable size, if the
            rows have been counted.
    """

    rows: DataFrame
    calendar: DataFrame
    crowded: DataFrame | None
    owner: str = "branch_cd"
    snapshot_id: str = "snapshot_ts"
    row_count: int | None = None
    snapshot_count: int | None = None
    largest_snapshot: int | None = None
    most_repeated: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        calendar: DataFrame,
        owner: str = "branch_cd",
        snapshot_id: str = "snapshot_ts",
    ) -> "Timeline":
        """Build a timeline from rows and an already materialized calendar."""
        return cls(
            rows,
            calendar,
            _find_hot_products(rows, owner, snapshot_id),
            owner,
            snapshot_id,
        )

    @classmethod
    def whole(cls, history: DataFrame) -> "Timeline":
        """Build a timeline of the full history. One scan of the key columns finds snapshots, sizes and hot products."""
        key_stats, metrics = materialize_with_metrics(
            find_groups_and_hot_keys(history, SNAPSHOT_KEY, "prod_cd"),
            "snapshots",
            crowded=count_if("is_hot"),
            row_count=F.sum("row_count"),
            snapshot_count=count_if(~col("is_hot")),
            largest_snapshot=F.max("row_count"),
        )
        hot_products = (
            _materialize_hot_products(key_stats.where("is_hot"), "branch_cd")
            if metrics.pop("crowded")
            else None
        )
        top_hot_keys = (
            None if hot_products is None else _top_hot_keys(key_stats.where("is_hot"))
        )
        calendar = build_calendar(key_stats.where("NOT is_hot").select(*SNAPSHOT_KEY))
        sizes = {name: size or 0 for name, size in metrics.items()}
        return cls(history, calendar, hot_products, most_repeated=top_hot_keys, **sizes)

    @classmethod
    def chosen(cls, history: DataFrame, calendar: DataFrame) -> "Timeline":
        """Build a timeline of the snapshots in ``calendar``, materializing their rows to avoid rescanning the history."""
        calendar = materialize(calendar, "calendar")
        rows = filter_to_snapshots(history, calendar).select(
            *SNAPSHOT_KEY, "prod_cd", "prod_nm", *QUANTITIES
        )
        return cls.of(materialize(rows, "chosen-rows"), calendar)

    @property
    def pairs(self) -> DataFrame:
        """Calendar rows that have a previous snapshot to compare against."""
        return self.calendar.where("previous_ts IS NOT NULL")

    def where(self, condition: Column) -> "Timeline":
        """Filter the rows. Snapshots left empty stay in the calendar."""
        return replace(self, rows=self.rows.where(condition))

    def annotate(self, **columns: Column) -> "Timeline":
        """Add columns to the calendar, where they are computed once per snapshot rather than once per row."""
        return replace(self, calendar=self.calendar.withColumns(columns))

    def dated(self, rows: DataFrame) -> DataFrame:
        """Join the calendar onto product rows derived from this timeline.

        If the timeline's row counts are known, the size of each join task is independent of the history's length.
        """
        join_key = [self.owner, self.snapshot_id]
        if self.snapshot_count is None:
            return rows.join(self.calendar, join_key)
        if self.snapshot_count <= MAX_BROADCAST_SNAPSHOTS:
            return rows.join(broadcast(self.calendar), join_key)
        return self._join_in_parts(rows, join_key)

    def _join_in_parts(self, rows: DataFrame, key: list[str]) -> DataFrame:
        """Salt the join key by product, replicate the calendar per salt, and use a shuffle hash join to avoid a sort."""
        num_salts = math.ceil(self.largest_snapshot * KEYS_PER_TASK / ROWS_PER_TASK)
        salted_key = [*key, "_part"]
        num_partitions = compute_num_partitions(
            rows.sparkSession,
            max(self.row_count, self.snapshot_count * num_salts),
            ROWS_PER_TASK,
        )
        rows = rows.withColumn(
            "_part", pmod(xxhash64("prod_cd"), lit(num_salts)).cast("int")
        )
        calendar = self.calendar.withColumn(
            "_part", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        return (
            rows.repartition(num_partitions, *salted_key)
            .join(
                calendar.repartition(num_partitions, *salted_key).hint("shuffle_hash"),
                salted_key,
            )
            .drop("_part")
        )


def _find_hot_products(
    rows: DataFrame, owner: str, snapshot_id: str
) -> DataFrame | None:
    """Find and materialize each owner's products with hundreds of rows in a snapshot, or return ``None`` if none exist."""
    hot_keys = find_hot_keys(rows, [owner, snapshot_id, "prod_cd"])
    return None if hot_keys.isEmpty() else _materialize_hot_products(hot_keys, owner)


def _top_hot_keys(hot_keys: DataFrame) -> DataFrame:
    """Return the most frequently sampled hot keys, breaking ties by key so that the result is deterministic."""
    key = [*SNAPSHOT_KEY, "prod_cd"]
    return (
        hot_keys.orderBy(desc("hits"), *key).limit(MAX_BROADCAST_REPEATS).select(*key)
    )


def _materialize_hot_products(crowded: DataFrame, owner: str) -> DataFrame:
    return materialize(crowded.select(owner, "prod_cd").distinct(), "crowded")
