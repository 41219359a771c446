"""Discover snapshot files by path (``DEPOT/yyyy-MM/NAME`` or ``DEPOT/NAME``) without reading their contents."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    btrim,
    col,
    concat,
    desc,
    format_string,
    lit,
    regexp_extract,
    row_number,
    substring_index,
    when,
    year,
)

from tallyhouse.functions.times import (
    day_key,
    minute_label,
    month_key,
    previous_month_key,
)

# Timestamp patterns for snapshot file names, and the label suffix for date-only names.
FILENAME_DATE_PATTERN = r"Stock_?(\d{4}-\d{2}-\d{2})"
FILENAME_TIME_PATTERN = FILENAME_DATE_PATTERN + r"_(\d{2})(\d{2})"
UNKNOWN_TIME_SUFFIX = " (시간 미상)"


def depot() -> Column:
    """Return the depot, which is the first path segment."""
    return substring_index("file_path", "/", 1)


def base_name() -> Column:
    """Return the file name, which is the last path segment."""
    return substring_index("file_path", "/", -1)


def folder() -> Column:
    """Return the directory path between the depot and the file name."""
    return btrim(regexp_extract("file_path", r"(?s)/(.*)/", 1), lit("/"))


def is_snapshot_name() -> Column:
    """Check whether the file name follows the snapshot naming convention (case-sensitive)."""
    return base_name().startswith("Stock") & base_name().endswith(".csv")


def list_depots(files: DataFrame) -> DataFrame:
    """Return the distinct depots that contain at least one file."""
    return files.select(depot().alias("depot")).distinct()


def catalog_files(files: DataFrame) -> DataFrame:
    """Filter to snapshot files and add their depot, folder, timestamp and label.

    The timestamp is parsed from the file name, falling back to the modification time if it is missing or invalid.
    """
    day, hour, minute = (
        regexp_extract(base_name(), FILENAME_TIME_PATTERN, group) for group in (1, 2, 3)
    )
    has_time = base_name().rlike(FILENAME_TIME_PATTERN)
    timestamp_text = when(
        has_time, format_string("%s %s:%s", day, hour, minute)
    ).otherwise(regexp_extract(base_name(), FILENAME_DATE_PATTERN, 1))
    filename_ts = col("named_ts")
    time_source = col("time_source")
    snapshot_ts = col("snapshot_ts")
    has_valid_ts = year(filename_ts) > 0
    return (
        files.where(is_snapshot_name())
        .withColumns(
            {
                "depot": depot(),
                "folder": folder(),
                "named_ts": timestamp_text.try_cast("timestamp_ntz"),
            }
        )
        .withColumns(
            {
                "time_source": when(has_valid_ts & has_time, "name")
                .when(has_valid_ts, "date_only")
                .otherwise("modified"),
                "snapshot_ts": when(has_valid_ts, filename_ts).otherwise(
                    minute_label(col("modified_at")).cast("timestamp_ntz")
                ),
            }
        )
        .withColumns(
            {
                "label": when(
                    time_source == "date_only",
                    concat(day_key(snapshot_ts), lit(UNKNOWN_TIME_SUFFIX)),
                ).otherwise(minute_label(snapshot_ts)),
                "snapshot_month": month_key(snapshot_ts),
                "previous_month": previous_month_key(snapshot_ts),
            }
        )
        .drop("named_ts")
    )


def get_lookback_months(run_date: date) -> tuple[str, str]:
    """Return the folder names for the month of ``run_date`` and the previous month."""
    return f"{run_date:%Y-%m}", f"{run_date - timedelta(days=run_date.day):%Y-%m}"


def is_in_search_scope(run_date: date) -> Column:
    """Check whether a file is in one of the ``get_lookback_months`` folders or in the depot root."""
    return folder().isin(*get_lookback_months(run_date), "")


def get_latest_files(files: DataFrame, run_date: date, count: int = 2) -> DataFrame:
    """Return the latest snapshot files for each depot, ranked by ``recency``.

    Files in the depot root are used only when neither month folder contains a snapshot.
    """
    if "part_no" in files.columns:
        files = files.groupBy("file_path").agg(
            F.max("modified_at").alias("modified_at")
        )
    is_in_root = col("folder") == ""
    priority_window = Window.partitionBy("depot").orderBy(
        is_in_root, desc("snapshot_ts"), "file_path"
    )
    return (
        catalog_files(files.where(is_in_search_scope(run_date)))
        .withColumn("recency", row_number().over(priority_window))
        .where(col("recency") <= count)
        .withColumn(
            "falls_back", bool_and(is_in_root).over(Window.partitionBy("depot"))
        )
        .where(is_in_root == col("falls_back"))
        .select("depot", "recency", "file_path", "snapshot_ts", "label")
    )
