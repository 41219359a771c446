"""Data quality audits of the inputs: duplicate keys, export health and inconsistent accuracy scores."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.accuracy import analysis_accuracy
from tallyhouse.operators.snapshots import SNAPSHOT_KEY, calendar_window
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.unions import union_by_name
from tallyhouse.plans.wide_rows import compute_once

# The columns that should uniquely identify a row in each lookup table.
EXPECTED_PRIMARY_KEYS = {
    "product_master": ("prod_cd",),
    "product_lang": ("prod_cd", "lang_cd"),
    "brand_lang": ("brand_cd", "lang_cd"),
    "branch_warehouse": ("whouse_cd", "branch_cd"),
    "location_type": ("loc_barcode", "site_cd"),
    "robot_stock": ("prod_cd", "feed_cd"),
}


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate keys with their row and distinct version counts. One version means exact duplicates."""
    key_cols = ["table_name", "key_1", "key_2"]
    return (
        union_by_name(*[_select_key_versions(name, df) for name, df in tables.items()])
        .groupBy(*key_cols, "version")
        .count()
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("row_count"), count("*").alias("version_count"))
        .where("row_count > 1")
    )


def summarize_export_health(
    history: DataFrame, report_delay: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return the export count, late-arriving row count and effective snapshot for each branch and day."""
    is_late = col("arrived_at") > col("snapshot_ts") + lit(report_delay)
    snapshots = materialize(
        history.groupBy(*SNAPSHOT_KEY)
        .agg(count("*").alias("row_count"), count_if(is_late).alias("late_rows"))
        .withColumn("day", col("snapshot_ts").cast("date")),
        "calendar",
    )
    snapshot_window = calendar_window()
    day_window = Window.partitionBy("branch_cd", "day")
    effective_snapshots = snapshots.withColumns(
        {
            "is_short": (
                col("row_count") * 2 < lag("row_count").over(snapshot_window)
            ).eqNullSafe(True),
            "next_day": lead("day").over(snapshot_window),
            "snapshot_count": count("*").over(day_window),
            "late_rows": F.sum("late_rows").over(day_window),
        }
    ).where("NOT next_day <=> day")
    last_day = coalesce(
        date_sub("next_day", 1), snapshots.select(F.max("day")).scalar()
    )
    age = datediff("calendar_day", "day")
    return (
        effective_snapshots.withColumn("last_day", last_day)
        .withColumn("calendar_day", explode(sequence("day", "last_day")))
        .select(
            "branch_cd",
            "calendar_day",
            *[
                when(age == 0, col(name)).otherwise(0).alias(name)
                for name in ("snapshot_count", "late_rows")
            ],
            col("snapshot_ts").alias("effective_ts"),
            age.alias("age_days"),
            "row_count",
            "is_short",
        )
    )


def find_inconsistent_accuracy(records: DataFrame) -> DataFrame:
    """Return loaded records whose stored accuracy differs from the score recomputed from their quantities."""
    # Scoring references each quantity several times; evaluate once to avoid re-parsing the text for every reference.
    parsed = compute_once(records, "record", struct("*")).select("record.*")
    accuracy_cols = col("accuracy").alias("stored_accuracy"), analysis_accuracy().alias(
        "computed_accuracy"
    )
    return (
        parsed.select("file_path", "record_no", "prod_cd", *accuracy_cols)
        .where("stored_accuracy != computed_accuracy")
        .withColumn("difference", col("stored_accuracy") - col("computed_accuracy"))
    )


def _select_key_versions(table: str, df: DataFrame) -> DataFrame:
    key_cols = EXPECTED_PRIMARY_KEYS[table]
    key_1, key_2, *_ = [col(name).cast("string") for name in key_cols] + [lit("")]
    payload = struct(*[name for name in df.columns if name not in key_cols])
    return df.dropna(subset=list(key_cols)).select(
        lit(table).alias("table_name"),
        key_1.alias("key_1"),
        key_2.alias("key_2"),
        to_json(payload).alias("version"),
    )
