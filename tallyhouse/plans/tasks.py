"""Size shuffles by row count, so that larger tables get more partitions rather than larger ones."""

import math

from pyspark.sql import SparkSession

# A task holds several copies of its rows to aggregate, sort and group them. Spark would size tasks by compressed bytes,
# a small fraction of that memory footprint, and would cap the task count at the session's shuffle partition count.
ROWS_PER_TASK = 500_000


def compute_num_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> int:
    """Return the number of partitions needed for ``row_count`` rows, rounded up to a positive multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(row_count / (num_cores * rows_per_task)), 1)
