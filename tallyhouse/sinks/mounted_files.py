"""Per-file operations for ``named_files``, run on executors that share a mounted file system.

A *staged* files DataFrame holds each file's ``name`` relative to the target directory and its staging ``path``. Tasks
are safe to retry: each attempt writes to its own directory and skips renames that have already completed.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, create_map

from tallyhouse.folders import Folder
from tallyhouse.plans.scratch import materialize

_NAMES_PER_BATCH = 10_000


def stage_contents(contents_df: DataFrame, staging: Folder) -> DataFrame:
    """Stage the binary ``content`` of consecutive rows with the same ``name`` as one file. Materialize the result.

    Spark's writer needs a directory per file, and on a mounted file system Hadoop may fork a process for every
    directory and file to set its permissions. For small files, that overhead far exceeds the write time.
    """
    root = staging.absolute_path

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, str]]:
        attempt_dir = f"{root}/{uuid.uuid4().hex}"
        os.mkdir(attempt_dir)
        rows = (
            row
            for batch in batches
            for row in zip(batch["name"].to_pylist(), batch["content"], strict=True)
        )
        for file_index, (name, chunks) in enumerate(groupby(rows, itemgetter(0))):
            with open(f"{attempt_dir}/{file_index}", "xb") as file:
                file.writelines(content.as_buffer() for _, content in chunks)
            yield {"name": name, "path": file.name}

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            pa.RecordBatch.from_pylist, batched(write_files(batches), _NAMES_PER_BATCH)
        )

    return contents_df.mapInArrow(stage_partition, "name string, path string")


def move_to_backup(names_df: DataFrame, target: Folder, backup: Folder) -> None:
    """Move the listed paths that exist in ``target`` to the same relative paths in the new ``backup`` directory."""
    root = target.absolute_path
    backup_root = backup.absolute_path

    @arrow_udf("boolean")
    def path_exists(batch: pa.Array) -> pa.Array:
        return pa.array(
            [os.path.lexists(f"{root}/{name}") for name in batch.to_pylist()],
            pa.bool_(),
        )

    def move_files(files: Iterable[Row]) -> None:
        for (name,) in files:
            if not os.path.lexists(f"{backup_root}/{name}"):
                os.makedirs(os.path.dirname(f"{backup_root}/{name}"), exist_ok=True)
                os.rename(f"{root}/{name}", f"{backup_root}/{name}")

    # Materialize the list first so that a straggler task does not mistake a new file for an old one.
    materialize(
        names_df.where(path_exists("name")).distinct(), "taken-names"
    ).foreachPartition(move_files)


def commit_staged_files(staged_df: DataFrame, target: Folder) -> None:
    """Move staged files to their final paths, which must not exist. A directory's ``parts`` are renamed first."""
    root = target.absolute_path
    parts = col("parts") if "parts" in staged_df.columns else create_map()

    def move_files(files: Iterable[Row]) -> None:
        for name, staged_path, part_renames in files:
            final_path = f"{root}/{name}"
            os.makedirs(os.path.dirname(final_path), exist_ok=True)
            for src, dst in [*part_renames.items(), (staged_path, final_path)]:
                try:
                    os.rename(src, dst)
                except FileNotFoundError:
                    if not (os.path.exists(dst) or os.path.exists(final_path)):
                        raise

    staged_df.select("name", "path", parts).foreachPartition(move_files)
