"""Helpers to detect hot keys and to represent duplicate rows as a single row with a count.

The ``copies`` column holds each row's number of occurrences. Without that column, each row counts once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    posexplode,
    rand,
    sequence,
    struct,
    when,
)

COPIES_COLUMN = "copies"
COPIES_PER_STEP = 10_000

# The chance that sampling misses a key with 2,000 rows, or flags one with 40, is less than one in a million.
SAMPLE_FRACTION = 1 / 64
PROBE_HITS = 8


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys estimated by sampling to have hundreds of rows or more.

    Use the result only to choose a plan: false positives and negatives may affect performance, but never correctness.
    """
    sample_counts = (
        rows.select(*key).sample(SAMPLE_FRACTION, seed=0).groupBy(*key).count()
    )
    return sample_counts.where(col("count") >= PROBE_HITS).drop("count")


def find_groups_and_hot_keys(
    rows: DataFrame, group: Sequence[str], key_col: str
) -> DataFrame:
    """Return one row per group, plus a row flagged ``is_hot`` for each hot key within it (see ``find_hot_keys``).

    ``row_count`` is the exact group size on group rows and 0 on hot key rows. On hot key rows, ``hits`` is the number
    of rows sampled for that key.
    """
    sampled_key = when(rand(seed=0) < SAMPLE_FRACTION, struct(key_col)).alias("probed")
    counts = rows.select(*group, sampled_key).groupBy(*group, "probed").count()
    entries = posexplode(
        array(lit(None), when(col("count") >= PROBE_HITS, col("probed")))
    )
    return (
        counts.select(*group, "count", entries.alias("place", "hot"))
        .select(*group, "count", "place", "hot.*", isnotnull("hot").alias("is_hot"))
        .groupBy(*group, key_col, "is_hot")
        .agg(
            expr("sum(if(place = 0, count, 0)) AS row_count"),
            expr("sum(if(is_hot, count, 0)) AS hits"),
        )
    )


def duplicate_count(rows: DataFrame) -> Column:
    """Return each row's number of occurrences: the ``copies`` column if present, otherwise 1."""
    return (
        col(COPIES_COLUMN) if COPIES_COLUMN in rows.columns else lit(1).cast("bigint")
    )


def collapse_duplicates(rows: DataFrame) -> DataFrame:
    """Collapse duplicate rows into one with a ``copies`` count. Most of the aggregation happens before the shuffle."""
    value_cols = [name for name in rows.columns if name != COPIES_COLUMN]
    return rows.groupBy(*value_cols).agg(
        F.sum(duplicate_count(rows)).alias(COPIES_COLUMN)
    )


def expand_duplicates_without_shuffle(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times without a shuffle. Use only when the counts are known to be small."""
    return rows.withColumn(
        COPIES_COLUMN, explode(sequence(lit(1), COPIES_COLUMN))
    ).drop(COPIES_COLUMN)


def expand_duplicates(rows: DataFrame, count_up: str | None = None) -> DataFrame:
    """Repeat each row ``copies`` times, distributing large counts across tasks.

    If ``count_up`` is given, that column is incremented by one for each successive copy.
    """
    if COPIES_COLUMN not in rows.columns:
        return rows
    last_index = col(COPIES_COLUMN) - 1
    chunk_start = col("_first_copy")
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    expanded = (
        rows.withColumn(
            "_first_copy", explode(sequence(lit(0), last_index, lit(COPIES_PER_STEP)))
        )
        .repartition(num_partitions)
        .withColumn(
            "_copy",
            explode(
                sequence(
                    chunk_start, least(chunk_start + (COPIES_PER_STEP - 1), last_index)
                )
            ),
        )
    )
    if count_up:
        expanded = expanded.withColumn(count_up, col(count_up) + col("_copy"))
    return expanded.drop(COPIES_COLUMN, "_first_copy", "_copy")
