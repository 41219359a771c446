"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark expressions.

Two texts are duplicates if they are identical after collapsing consecutive ASCII whitespace to a single space.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat_ws,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    passthrough_columns,
    doc_text,
    id_sort_key,
    select_id_and_text,
    collapse_whitespace,
    unwrap,
    wrap,
)
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.wide_rows import compute_once

# To guard against digest collisions, the byte length and a second, independent hash ("witness") must also match.
_DEDUP_KEY = ["digest", "n_bytes", "witness"]


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 16, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the binary ``digest`` for each document.

    Each duplicate group keeps the row with the smallest ID (nulls last), and exactly one row is kept on ties. Null and
    empty texts are duplicates of each other; whitespace-only text normalizes to one space and is distinct from both.

    Each input partition starts as one run of digests, and each round merges ``fan_in`` runs into one. The text is
    read once and never shuffled.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    leaves = materialize(_compute_digests(docs, digest), "digests")
    runs = _merge_runs(
        leaves.withColumns({"keeper": id_sort_key("row_no"), "group_size": lit(1)})
    )
    root = runs
    max_run_id = leaves.agg(F.max("run")).first()[0]
    while max_run_id:
        root = _merge_runs(root.withColumn("run", floor(col("run") / fan_in)))
        max_run_id //= fan_in

    # Join back to the runs first and then to the rows to avoid skew: no task receives all duplicates of one text.
    duplicate_groups = (
        root.where("group_size > 1")
        .drop("run")
        .join(runs.select("run", *_DEDUP_KEY), _DEDUP_KEY)
    )
    canonical = coalesce("keeper", id_sort_key("row_no"))
    return leaves.join(duplicate_groups, ["run", *_DEDUP_KEY], "left").select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (canonical["row_no"] == col("row_no")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, unchanged. Ties on ID and text are broken by a row hash."""
    kept_keys = (
        find_exact_duplicates(docs, fan_in)
        .where("kept")
        .select(_identity_key(col("digest")))
    )
    keyed = wrap(docs).select(
        "*", _identity_key(sha256(collapse_whitespace(doc_text())))
    )
    window = Window.partitionBy("identity").orderBy(
        xxhash64("text", struct(*passthrough_columns(keyed)).cast("string"))
    )
    deduplicated = keyed.withColumn("place", row_number().over(window)).where(
        "place = 1"
    )
    return unwrap(deduplicated.join(kept_keys, "identity", "left_semi"), docs)


def _compute_digests(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    return compute_once(
        select_id_and_text(docs), "spaced", collapse_whitespace(col("text"))
    ).select(
        spark_partition_id().alias("run"),
        monotonically_increasing_id().alias("row_no"),
        "doc_id",
        digest(col("spaced")).alias("digest"),
        octet_length("spaced").alias("n_bytes"),
        xxhash64("spaced").alias("witness"),
    )


def _merge_runs(entries: DataFrame) -> DataFrame:
    """Merge runs that share a run ID, keeping the smallest document ID and the total count per deduplication key.

    Taking the minimum of a struct forces a sort-based aggregation, so runs are shuffled and merged in digest order.
    The shuffle key includes both run and digest, so every run, including the final one, is spread across all tasks.
    """
    grouped = entries.groupBy("run", *_DEDUP_KEY)
    return grouped.agg(
        F.min("keeper").alias("keeper"), F.sum("group_size").alias("group_size")
    )


def _identity_key(digest: Column) -> Column:
    return concat_ws(":", base64(digest), "doc_id").alias("identity")
