"""Input schema for the corpus operators: one row per document, with an integer ``doc_id`` and a ``text``.

Unless its docstring says otherwise, every operator follows these rules:

- Null text is treated as empty, and text is never truncated.
- Each row is a separate document, even if its ID is null or duplicated, or the entire row is a duplicate.
- Empty input produces an empty result with the usual schema.
- Extra columns never cause conflicts, whatever their names. Reports omit them; filters pass them through unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_replace,
    struct,
)

from tallyhouse.plans.wide_rows import ensure_min_parallelism
from tallyhouse.sources.tables import require_columns

_PASSTHROUGH_PREFIX = "carried_"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``<data_dir>/documents.parquet``, a file or a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    require_columns(docs, ["doc_id", "text"], "documents")
    return docs


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def doc_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with enough partitions to use every core."""
    return ensure_min_parallelism(docs.select(doc_id(), doc_text()))


def collapse_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The regex skips single spaces, the most common case."""
    return regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def wrap(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the raw ``text`` and ``extra_cols``, then every column but ``text`` as a passthrough column.

    Passthrough columns are aliased by position to avoid name collisions with the columns an operator adds.
    """
    renamed = [
        col(_quote_identifier(name)).alias(alias)
        for name, alias in _column_aliases(docs).items()
        if alias != "text"
    ]
    return ensure_min_parallelism(
        docs.select(
            doc_id(), col("text").cast("string").alias("text"), *extra_cols, *renamed
        )
    )


def passthrough_columns(wrapped: DataFrame) -> list[str]:
    """Return the names of the passthrough columns, which ``unwrap`` needs in addition to ``text``."""
    return [name for name in wrapped.columns if name.startswith(_PASSTHROUGH_PREFIX)]


def unwrap(wrapped: DataFrame, docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Restore the original columns of ``docs`` and append ``extra_cols``, replacing any columns of the same name."""
    restored = [
        col(alias).alias(name)
        for name, alias in _column_aliases(docs).items()
        if name.lower() not in extra_cols
    ]
    return wrapped.select(
        *restored, *[value.alias(name) for name, value in extra_cols.items()]
    )


def id_sort_key(*tie_breakers: str) -> Column:
    """Return a struct that sorts by ``doc_id`` ascending with nulls last, then by ``tie_breakers``."""
    return struct(col("doc_id").isNull().alias("no_id"), "doc_id", *tie_breakers)


def _column_aliases(docs: DataFrame) -> dict[str, str]:
    return {
        name: "text" if name.lower() == "text" else f"{_PASSTHROUGH_PREFIX}{i}"
        for i, name in enumerate(docs.columns)
    }


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
