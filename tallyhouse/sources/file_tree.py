"""Read directory trees into DataFrames with the ``snapshot_files`` schema."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    url_decode,
)

from tallyhouse.folders import Folder, escape_glob
from tallyhouse.functions.text import replace_literal, remove_prefix
from tallyhouse.plans.scratch import materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HIDDEN_PATH_PATTERN = "(^|/)[_.]"
_CSV_PART_PATTERN = r"(?<=\.csv)/part-([0-9]+)-of-([0-9]+)\.csv\z"


def relative_path(root: Folder) -> Column:
    """Return each row's source file path relative to ``root``. Filters on it prune files before they are opened."""
    encoded_path = regexp_replace("_metadata.file_path", "^[^:/]+:(//[^/]*)?", "")
    return remove_prefix(
        url_decode(replace_literal(encoded_path, "+", "%2B")),
        root.absolute_path.rstrip("/") + "/",
    )


def logical_file_path(file_path: Column) -> Column:
    """Map part file paths ``X.csv/part-N-of-M.csv`` to ``X.csv``, leaving other paths unchanged."""
    return regexp_replace(file_path, _CSV_PART_PATTERN, "")


def read_file_tree(
    spark: SparkSession, root: str, within: Sequence[str] = ("*",)
) -> DataFrame:
    """Read files under ``root``, skipping names that start with ``_`` or ``.``. Timestamps use the session time zone.

    Only files and directories that match one of the glob patterns in ``within`` are listed and read.
    """
    folder = Folder(spark, root)
    input_paths = _glob_visible_paths(folder, within)
    reader = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    files_df = reader.load(
        [escape_glob(f"{folder.location}/{path}") for path in input_paths]
    )
    return _as_file_rows(files_df, folder).unionByName(
        materialize(_find_empty_files(spark, folder, input_paths), "empty-files")
    )


def read_snapshot_tree(
    spark: SparkSession, root: str, within: Sequence[str] = ("*",)
) -> DataFrame:
    """Read files like ``read_file_tree``, adding part columns so loaders can treat a multipart snapshot as one file.

    The parts share a ``file_path``, and every row has a 1-based ``part_no`` and a ``part_count``.
    """
    return _add_part_columns(read_file_tree(spark, root, within))


def stream_snapshot_tree(spark: SparkSession, root: str) -> DataFrame:
    """Stream the files and parts that land under ``root``, except empty ones; see ``find_empty_snapshot_files``."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return _add_part_columns(
        _as_file_rows(reader.load(escape_glob(root)), Folder(spark, root))
    )


def find_empty_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``read_snapshot_tree`` rows for zero-byte files."""
    folder = Folder(spark, root)
    return _add_part_columns(
        _find_empty_files(spark, folder, _glob_visible_paths(folder, ["*"]))
    )


def list_top_level_entries(spark: SparkSession, root: str) -> DataFrame:
    """Return the ``name`` of each non-hidden file or directory directly under ``root``."""
    return spark.createDataFrame(
        pa.table(
            {
                "name": pa.array(
                    _glob_visible_paths(Folder(spark, root), ["*"]), "string"
                )
            }
        )
    )


def _glob_visible_paths(root: Folder, patterns: Sequence[str]) -> list[str]:
    return sorted(
        {
            path
            for pattern in patterns
            for path in root.find(pattern)
            if not re.search(_HIDDEN_PATH_PATTERN, path)
        }
    )


def _add_part_columns(files_df: DataFrame) -> DataFrame:
    def extract_number(group: int) -> Column:
        return coalesce(
            regexp_extract("file_path", _CSV_PART_PATTERN, group).try_cast("int"),
            lit(1),
        )

    logical_path = logical_file_path(col("file_path"))
    return files_df.withColumns(
        {
            "part_no": extract_number(1),
            "part_count": extract_number(2),
            "file_path": logical_path,
        }
    )


def _as_file_rows(files_df: DataFrame, root: Folder) -> DataFrame:
    return files_df.select(
        relative_path(root).alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def _find_empty_files(
    spark: SparkSession, root: Folder, input_paths: Sequence[str]
) -> DataFrame:
    """Find zero-byte files. Spark's file sources skip them, but they indicate failed exports and must be detected."""
    fs, base_path = FileSystem.from_uri(root.arrow_uri)

    def scan_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in fs.get_file_info(
            [path for batch in batches for path in batch["path"].to_pylist()]
        ):
            file_infos = (
                [entry]
                if entry.is_file
                else fs.get_file_info(FileSelector(entry.path, recursive=True))
            )
            empty_files = [
                info for info in file_infos if info.is_file and info.size == 0
            ]
            paths = pa.array(
                [info.path[len(base_path) + 1 :] for info in empty_files], pa.string()
            )
            mtime_micros = pa.array(
                [info.mtime_ns // 1000 for info in empty_files], pa.int64()
            )
            yield pa.record_batch([paths, mtime_micros], names=["file_path", "micros"])

    return (
        spark.createDataFrame(
            pa.table(
                {
                    "path": pa.array(
                        [f"{base_path}/{path}" for path in input_paths], pa.string()
                    )
                }
            )
        )
        .mapInArrow(scan_paths, "file_path string, micros bigint")
        .where(~col("file_path").rlike(_HIDDEN_PATH_PATTERN))
        .select(
            "file_path",
            timestamp_micros("micros").cast("timestamp_ntz").alias("modified_at"),
            lit(b"").alias("file_bytes"),
        )
    )
