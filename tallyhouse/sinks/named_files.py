"""Publish Spark output under custom file names.

A single job writes a run's files to a staging directory. They are renamed only after that job commits, so a run
that fails while writing publishes nothing. Replaced files are backed up under ``_replaced``.
"""

import logging
import posixpath
import re
from collections import defaultdict
from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    substr,
    when,
)

from tallyhouse.folders import Folder
from tallyhouse.functions.text import empty_if_null, replace_literal
from tallyhouse.plans.scratch import materialize_with_metrics
from tallyhouse.sinks import mounted_files

log = logging.getLogger(__name__)

# Partition columns for a row's output path. The path is split because it may exceed the directory name length limit.
PATH_PARTITION_COLUMNS = ("path_head", "path_tail")

_STAGING_PREFIX = "_staging"
_PATH_TAIL_LENGTH = 60
_STAGED_FILE_PATTERN = re.compile(r"path_head=([^/]*)/path_tail=([^/]*)/part-([0-9]+)")

# On a local file system, Hadoop would write a checksum beside each file and reject the file after a manual edit.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def publish_text(
    df: DataFrame,
    root: str,
    order: Sequence[Column | str] = (),
    owned: DataFrame | None = None,
) -> None:
    """Write the ``text`` column, sorted by ``order``, to one UTF-8 file per ``file_name``; see ``publish``.

    A trailing newline is added to each value that lacks one. Each file is streamed by one task, regardless of size.
    """
    spark = df.sparkSession
    target = Folder(df.sparkSession, root)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = col("text")
    stripped_text = when(text.endswith("\n"), left(text, length(text) - 1)).otherwise(
        text
    )
    lines_df = (
        with_path_partitions(df)
        .repartition(num_partitions, *PATH_PARTITION_COLUMNS)
        .sortWithinPartitions(*PATH_PARTITION_COLUMNS, *order)
    )
    if not target.is_mounted:
        publish(
            lines_df.select(*PATH_PARTITION_COLUMNS, stripped_text),
            root,
            owned,
            in_parts=False,
            format="text",
        )
        return
    contents_df = lines_df.select(
        _name(),
        concat(empty_if_null(stripped_text), lit("\n")).cast("binary").alias("content"),
    )
    with Folder.temporary(spark, root, _STAGING_PREFIX) as staging:
        is_new_target = _contains_only_staging(target)
        written_df = mounted_files.stage_contents(contents_df, staging)
        staged_df, metrics = materialize_with_metrics(
            written_df, "staged-files", files=count("*")
        )
        _rename_on_executors(staged_df, owned, target, staging, is_new_target)
    log.info("Published %d files under %s.", metrics["files"], root)


def with_path_partitions(rows: DataFrame) -> DataFrame:
    """Split ``file_name`` into the ``PATH_PARTITION_COLUMNS``.

    Names come from data, so path traversal segments are escaped, as are colons, which Hadoop rejects.
    """
    escaped = replace_literal(empty_if_null("file_name"), ":", "%3A")
    path = regexp_replace(concat(lit("/"), escaped), r"/(?=\.{0,2}(?:/|\z))", "/%")
    split_pos = greatest(length(path) - _PATH_TAIL_LENGTH, lit(1))
    return rows.withColumns(
        dict(
            zip(
                PATH_PARTITION_COLUMNS,
                (left(path, split_pos), substr(path, split_pos + 1)),
                strict=True,
            )
        )
    )


def publish(
    rows: DataFrame,
    root: str,
    owned: DataFrame | None,
    in_parts: bool,
    **options: str | bool,
) -> None:
    """Write ``rows`` with ``options``, partitioned by ``PATH_PARTITION_COLUMNS``, and move the files under ``root``.

    With ``in_parts``, each output is a directory of ``part-N-of-M`` files, written by any number of tasks.
    ``owned`` lists the ``file_name`` values this run manages: those without rows are moved to the backup directory.
    """
    spark = rows.sparkSession
    target = Folder(rows.sparkSession, root)
    with Folder.temporary(spark, root, _STAGING_PREFIX) as staging:
        is_new_target = _contains_only_staging(target)
        writer = rows.write.options(maxRecordsPerFile=0, **_NO_CHECKSUM_OPTIONS)
        writer.save(
            staging.location,
            mode="append",
            partitionBy=PATH_PARTITION_COLUMNS,
            **options,
        )
        staged_parts = _list_staged_parts(staging)
        if target.is_mounted and in_parts:
            _rename_on_executors(
                _build_staged_folder_manifest(spark, staged_parts, staging),
                owned,
                target,
                staging,
                is_new_target,
            )
        else:
            _rename_through_hadoop(staged_parts, owned, target, staging, in_parts)
    log.info("Published %d files under %s.", len(staged_parts), root)


def _rename_on_executors(
    staged_df: DataFrame,
    owned: DataFrame | None,
    target: Folder,
    staging: Folder,
    is_new_target: bool,
) -> None:
    if not is_new_target:
        names_df = staged_df.select("name")
        if owned is not None:
            names_df = names_df.union(with_path_partitions(owned).select(_name()))
        mounted_files.move_to_backup(
            names_df, target, target.below(_backup_path(staging))
        )
    mounted_files.commit_staged_files(staged_df, target)


def _rename_through_hadoop(
    staged_parts: dict[str, list[str]],
    owned: DataFrame | None,
    target: Folder,
    staging: Folder,
    in_parts: bool,
) -> None:
    """Rename on the driver for non-mounted file systems, as Python workers lack Hadoop's connectors and credentials."""
    names = set(staged_parts)
    backup_dir = _backup_path(staging)
    if owned is not None:
        names.update(
            name
            for (name,) in with_path_partitions(owned)
            .select(_name())
            .toLocalIterator(True)
        )

    for folder in {posixpath.dirname(name) for name in names}:
        existing = {
            posixpath.join(folder, name) for name in target.below(folder).names()
        }
        target.move({name: f"{backup_dir}/{name}" for name in existing & names})
    if in_parts:
        staging.move(
            {
                src: dst
                for parts in staged_parts.values()
                for src, dst in _assign_part_names(parts).items()
            }
        )
    staged_paths = {
        name: posixpath.dirname(parts[0]) if in_parts else parts[0]
        for name, parts in staged_parts.items()
    }
    target.move({f"{staging.name}/{path}": name for name, path in staged_paths.items()})


def _name() -> Column:
    """Reconstruct the relative output path from the ``PATH_PARTITION_COLUMNS``."""
    return substr(concat(*PATH_PARTITION_COLUMNS), lit(2)).alias("name")


def _contains_only_staging(target: Folder) -> bool:
    return all(name.startswith(f"{_STAGING_PREFIX}-") for name in target.names())


def _backup_path(staging: Folder) -> str:
    return f"_replaced/{staging.name.removeprefix('_')}"


def _build_staged_folder_manifest(
    spark: SparkSession, staged_parts: dict[str, list[str]], staging: Folder
) -> DataFrame:
    """Build a staged files DataFrame with one row per directory of part files; see ``mounted_files``."""
    root = staging.absolute_path
    part_groups = [
        [f"{root}/{part}" for part in parts] for parts in staged_parts.values()
    ]
    columns = {
        "name": pa.array(list(staged_parts), pa.string()),
        "path": pa.array(
            [posixpath.dirname(parts[0]) for parts in part_groups], pa.string()
        ),
        "parts": pa.array(
            [_assign_part_names(parts) for parts in part_groups],
            pa.map_(pa.string(), pa.string()),
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def _list_staged_parts(staging: Folder) -> dict[str, list[str]]:
    """Map each output name to its staged part files, in task order."""
    parts_by_name = defaultdict(list)
    for match in sorted(
        map(_STAGED_FILE_PATTERN.match, staging.find("*/*/part-*")),
        key=lambda match: int(match[3]),
    ):
        parts_by_name[unquote(match[1] + match[2])[1:]].append(match.string)
    return parts_by_name


def _assign_part_names(parts: list[str]) -> dict[str, str]:
    """Map each part file to a ``part-N-of-M`` name so that readers can detect missing parts."""
    folder = posixpath.dirname(parts[0])
    extension = posixpath.splitext(parts[0])[1]
    return {
        part: f"{folder}/part-{part_no:06d}-of-{len(parts):06d}{extension}"
        for part_no, part in enumerate(parts, 1)
    }
