"""Parquet tables where a write replaces all rows for a key, such as a snapshot or a document's requests.

Each write adds a data directory, a manifest of the keys it covers (its entries), and finally a commit marker::

    rows/run=7/...    entries/run=7/...    complete/7

For each key, readers see the rows from the latest committed run that lists it. Writes are therefore atomic and
idempotent, and listing a key without rows clears its data. In-place partition overwrites provide none of these
guarantees by default, and require a directory per key.

A marker such as ``7.all`` denotes a full overwrite; earlier runs are no longer read and may be archived.
Concurrent writers are not supported.

Writers also compact the manifests in tiers: every eight runs are merged into one directory under ``folded``, every
eight of those into another, and so on. A reader therefore opens about twenty manifests after a thousand runs.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.folders import Folder
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import SMALL_ROW_GROUP_OPTIONS
from tallyhouse.sources.tables import cast_to_schema

log = logging.getLogger(__name__)

Entries = DataFrame | Callable[[DataFrame], DataFrame] | None
_FULL_OVERWRITE_SUFFIX = ".all"
_LAYOUT_FILE = "_layout.json"
_FOLD = 8


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table that supports atomic overwrites by key.

    Attributes:
        schema: The row schema as a DDL string.
        key: The columns that identify which rows a write replaces. If empty, every write is a full overwrite.
        partition_by: The partition columns for each run's rows.
        notes: The DDL for any metadata columns stored alongside the key in manifest entries.
        has_long_texts: Whether a row may contain an entire document.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    notes: str = ""
    has_long_texts: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "KeyedTable":
        """Open the table at ``path`` using the schema and key of its latest committed run."""
        runs = _list_active_runs(spark, path)
        if not runs:
            raise FileNotFoundError(f"There is no stored table at {path}.")
        return cls(
            spark,
            path,
            **json.loads(
                Folder(spark, f"{path}/rows/run={runs[-1]}").read_file(_LAYOUT_FILE)
            ),
        )

    def replace(self, rows: DataFrame, entries: Entries = None) -> None:
        """Overwrite the keys in ``entries`` with ``rows``, leaving all other keys unchanged.

        ``entries`` must include every key in ``rows`` and defaults to exactly those keys. If it is a callable, it
        receives the rows read back from storage, which avoids recomputing them.
        """
        if (
            self.key
            and self.exists()
            and self.open(self.spark, self.path)._layout != self._layout
        ):
            raise ValueError(
                f"{self.path} holds a table with other columns or another key."
            )
        self._add_run(rows, entries, replaces_all=not self.key)

    def compact(self) -> None:
        """Rewrite the current data as a single run so that reads no longer have to merge multiple runs."""
        self._add_run(
            self.read(), self.entries() if self.key else None, replaces_all=True
        )

    def read(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the current rows. The result is isolated from later writes.

        ``wanted`` matches manifest entries on a subset of their columns. Runs with no match are pruned from the scan.
        """
        runs = _list_active_runs(self.spark, self.path)
        if len(runs) < 2:
            return self._scan("rows", runs).drop("run")
        entries = self._judged_entries(runs)
        current = entries.where("is_current")
        stale = entries.where("NOT is_current")
        if wanted is not None:
            current = current.join(
                wanted,
                _null_safe_join_conditions(current, wanted, wanted.columns),
                "left_semi",
            )
        # Safe to collect: at most two rows per run.
        run_statuses = (
            current.union(stale).select("run", "is_current").distinct().collect()
        )
        live_runs = {run for run, is_current in run_statuses if is_current}
        rows = self._scan("rows", sorted(live_runs))
        if partially_stale_runs := [
            run
            for run, is_current in run_statuses
            if run in live_runs and not is_current
        ]:
            superseded = stale.where(col("run").isin(partially_stale_runs))
            rows = rows.join(
                superseded,
                _null_safe_join_conditions(rows, superseded, [*self.key, "run"]),
                "left_anti",
            )
        return rows.drop("run")

    def entries(self) -> DataFrame:
        """Return the current keys and their metadata columns, including keys that have no rows."""
        entries = self._judged_entries(_list_active_runs(self.spark, self.path))
        return entries.where("is_current").drop("run", "is_current")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(_list_active_runs(self.spark, self.path))

    @property
    def _layout(self) -> str:
        layout_fields = [
            field.name for field in fields(self) if field.name not in ("spark", "path")
        ]
        return json.dumps({name: getattr(self, name) for name in layout_fields})

    @cached_property
    def _types(self) -> dict[str, StructType]:
        row_schema = StructType.fromDDL(self.schema)
        metadata_fields = StructType.fromDDL(self.notes).fields if self.notes else []
        return {
            "rows": row_schema,
            "entries": StructType(
                [row_schema[name] for name in self.key] + metadata_fields
            ),
        }

    def _add_run(self, rows: DataFrame, entries: Entries, replaces_all: bool) -> None:
        # Never reuse the number of an uncommitted run, so every write goes to a new directory.
        run = (
            max(
                _parse_run_numbers(
                    self._folder("rows").names() + self._folder("entries").names()
                ),
                default=0,
            )
            + 1
        )
        write_rows = partial(self._write, rows, "rows", run, self.partition_by)
        if isinstance(entries, DataFrame):
            run_concurrently(
                self.spark, write_rows, partial(self._write, entries, "entries", run)
            )
        else:
            write_rows()
            if self.key:
                stored_df = self._scan("rows", [run])
                self._write(
                    (
                        entries(stored_df)
                        if entries
                        else stored_df.select(*self.key).distinct()
                    ),
                    "entries",
                    run,
                )
        self._folder(f"rows/run={run}").add_file(_LAYOUT_FILE, self._layout)
        self._folder("complete").add_file(
            f"{run}{_FULL_OVERWRITE_SUFFIX if replaces_all else ''}"
        )
        log.info("Completed run %d of %s.", run, self.path)
        if self.key and run >= _FOLD:
            self._fold_entries()

    def _fold_entries(self) -> None:
        segments = self._stretches(_list_active_runs(self.spark, self.path))
        while (
            len(
                candidates := [
                    runs
                    for runs in segments
                    if _compaction_level(runs) <= _compaction_level(segments[-1])
                ]
            )
            >= _FOLD
        ):
            runs = [
                run
                for segment in segments
                for run in segment
                if run >= candidates[0][0]
            ]
            # Each attempt writes to a unique directory, which readers ignore until its commit marker exists.
            name = f"{runs[0]}-{runs[-1]}-{uuid.uuid4().hex}"
            self._scan_entries(runs).hint("rebalance").write.parquet(
                f"{self.path}/folded/{name}"
            )
            self._folder("folded/complete").add_file(name)
            segments = [*segments[: segments.index(candidates[0])], runs]

    def _folds(self) -> dict[tuple[int, int], str]:
        """Return the directory names of compacted manifests, keyed by first and last run."""
        return {
            tuple(map(int, name.split("-")[:2])): name
            for name in self._folder("folded/complete").names()
        }

    def _stretches(self, runs: Sequence[int]) -> list[list[int]]:
        """Group the runs into the fewest segments that are each covered by a single manifest."""
        last_run_by_first = {
            first: last
            for first, last in sorted(self._folds())
            if runs and last <= runs[-1]
        }
        segments, segment_end = [], 0
        for run in runs:
            if run > segment_end:
                segments.append([])
                segment_end = last_run_by_first.get(run, run)
            segments[-1].append(run)
        return segments

    def _scan_entries(self, runs: Sequence[int]) -> DataFrame:
        segments = self._stretches(runs)
        compacted_dirs = self._folds()
        uncompacted_df = self._scan(
            "entries", [segment[0] for segment in segments if len(segment) == 1]
        )
        paths = [
            f"{self.path}/folded/{compacted_dirs[segment[0], segment[-1]]}"
            for segment in segments
            if len(segment) > 1
        ]
        return (
            uncompacted_df.union(
                self.spark.read.schema(uncompacted_df.schema).parquet(*paths)
            )
            if paths
            else uncompacted_df
        )

    def _folder(self, subpath: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{subpath}")

    def _judged_entries(self, runs: Sequence[int]) -> DataFrame:
        is_latest = col("run") == F.max("run").over(Window.partitionBy(*self.key))
        return self._scan_entries(runs).withColumn(
            "is_current", is_latest if len(runs) > 1 else lit(True)
        )

    def _write(
        self, rows: DataFrame, part: str, run: int, partition_by: Sequence[str] = ()
    ) -> None:
        writer = cast_to_schema(rows, self._types[part]).write.partitionBy(
            *partition_by
        )
        if self.has_long_texts:
            writer.options(**SMALL_ROW_GROUP_OPTIONS)
        writer.parquet(f"{self.path}/{part}/run={run}")

    def _scan(self, part: str, runs: Sequence[int]) -> DataFrame:
        schema = StructType(list(self._types[part].fields)).add("run", "integer")
        reader = self.spark.read.schema(schema)
        if runs:
            reader.option("basePath", f"{self.path}/{part}")
        return cast_to_schema(
            reader.parquet(*[f"{self.path}/{part}/run={run}" for run in runs]), schema
        )


def _null_safe_join_conditions(
    left: DataFrame, right: DataFrame, names: Sequence[str]
) -> list[Column]:
    return [left[name].eqNullSafe(right[name]) for name in names]


def _compaction_level(runs: Sequence[int]) -> int:
    """Return a segment's compaction level, based on the number of runs it covers."""
    return (len(runs).bit_length() - 1) // (_FOLD.bit_length() - 1)


def _list_active_runs(spark: SparkSession, path: str) -> list[int]:
    markers = Folder(spark, f"{path}/complete").names()
    base_run = max(
        _parse_run_numbers(
            [name for name in markers if name.endswith(_FULL_OVERWRITE_SUFFIX)]
        ),
        default=0,
    )
    return sorted(run for run in _parse_run_numbers(markers) if run >= base_run)


def _parse_run_numbers(names: Sequence[str]) -> list[int]:
    """Parse run numbers from directory or commit marker names."""
    return [
        int(match[1])
        for name in names
        if (match := re.match(r"(?:run=)?([0-9]+)", name))
    ]
