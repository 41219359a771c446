"""Materialize intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyhouse.folders import Folder
from tallyhouse.session import is_local_mode

# The Parquet reader decodes up to 4,096 rows of a row group per batch. If each row holds a highly compressible file or
# sheet of text, a default 128 MB row group would take gigabytes of memory.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 10,
}

_SCOPE_CONFIG_KEY = "tallyhouse.scratch.scope"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _get_local_temp_dir().name


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is reused for the lifetime of the process."""
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    parent_dir = spark.conf.get(_SCOPE_CONFIG_KEY, "") or get_checkpoint_dir(spark)
    return f"{parent_dir}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results created inside the block on exit.

    DataFrames built inside the block must not be used afterwards. The scope is session-wide, so wrap the whole
    application rather than one of several concurrent jobs.
    """
    previous_scope = spark.conf.get(_SCOPE_CONFIG_KEY, "")
    with Folder.temporary(spark, get_checkpoint_dir(spark), "tallyhouse") as folder:
        spark.conf.set(_SCOPE_CONFIG_KEY, folder.location)
        try:
            yield
        finally:
            spark.conf.set(_SCOPE_CONFIG_KEY, previous_scope)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the checkpoint directory as Parquet and read them back.

    This truncates the lineage, lets several consumers share one computation, and gives Spark accurate size statistics.
    Joins therefore broadcast the result only if it is below ``spark.sql.autoBroadcastJoinThreshold``; otherwise they
    use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and observe aggregate metrics during the write, which avoids an extra job."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in metric_exprs.items()]
        ),
        label,
    )
    return materialized, observation.get
