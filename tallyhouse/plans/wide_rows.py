"""Helpers for tables whose rows each hold a whole file or document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from tallyhouse.folders import is_input_smaller_than

# Default size of a Parquet row group, the smallest unit that a scan can assign to a task.
ROW_GROUP_BYTES = 128 << 20


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame across all cores if its input files are too few and too small to use them all."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    if not rows.isStreaming and is_input_smaller_than(
        rows, files=num_cores, total_bytes=num_cores * ROW_GROUP_BYTES
    ):
        return rows.repartition(num_cores)
    return rows


def compute_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column behind an optimization barrier, so that downstream filters and lambdas do not re-evaluate it.

    Spark inlines projected expressions into downstream filters and lambdas, but never across a generator.
    """
    return rows.withColumn(name, explode(array(value)))
