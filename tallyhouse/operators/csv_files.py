"""Parse UTF-8 or CP949 CSV files with any header. Each file is parsed within its partition, without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from tallyhouse.functions import csv_text
from tallyhouse.plans.wide_rows import compute_once, ensure_min_parallelism


def parse_csv(files: DataFrame, retry_cp949: bool = True) -> DataFrame:
    """Replace ``file_bytes`` with ``encoding``, ``header``, ``records`` and ``status``. Other columns pass through.

    The status is ``undecodable``, ``empty``, ``malformed`` (an unclosed quote, or a record with more fields than the
    header) or ``ok``. Invalid files do not raise, so one bad file cannot fail the batch.
    """
    content = col("file_bytes")
    utf8 = col("utf8")
    text = col("text")
    lines = col("lines")
    files = compute_once(
        ensure_min_parallelism(files), "utf8", csv_text.decode_utf8(content)
    )
    # Only files that are not valid UTF-8 are sent to Python for decoding.
    fallback_text = (
        csv_text.decode_cp949(when(utf8.isNull(), content))
        if retry_cp949
        else lit(None)
    )
    decoded = compute_once(files, "text", coalesce(utf8, fallback_text))
    decoded = decoded.withColumn(
        "encoding", when(utf8.isNotNull(), "utf-8").when(text.isNotNull(), "cp949")
    )

    parsed = compute_once(decoded, "lines", csv_text.split_records(text))
    parsed = compute_once(parsed, "fields", transform(lines, csv_text.split_fields))
    header = get("fields", 0)
    line_count = size(lines)
    is_malformed = csv_text.has_unclosed_quote(get(lines, line_count - 1)) | exists(
        "fields", lambda record: size(record) > size(header)
    )
    status = (
        when(col("encoding").isNull(), "undecodable")
        .when(line_count == 0, "empty")
        .when(is_malformed, "malformed")
        .otherwise("ok")
    )
    return (
        compute_once(parsed, "status", status)
        .withColumns(
            {
                "header": header,
                "records": F.filter("fields", lambda _, index: index > 0),
            }
        )
        .drop("file_bytes", "utf8", "text", "lines", "fields")
    )


def explode_csv_cells(files: DataFrame) -> DataFrame:
    """Explode each valid file into one row per data record and header column, both numbered from 1."""
    return (
        parse_csv(files)
        .where("status = 'ok'")
        .select(
            "file_path",
            "encoding",
            "header",
            posexplode("records").alias("record_index", "record"),
        )
        .select("*", posexplode("header").alias("column_index", "column_name"))
        .select(
            "file_path",
            (col("record_index") + 1).cast("bigint").alias("record_no"),
            (col("column_index") + 1).alias("column_no"),
            "encoding",
            "column_name",
            csv_text.cell_at(col("record"), col("column_index")).alias("cell"),
        )
    )


def drop_empty_records(parsed: DataFrame) -> DataFrame:
    """Drop all-empty records, serialize the rest as CSV ``text``, and count input rows, output rows and non-null cells."""

    def align_to_header(record: Column) -> Column:
        return transform("header", lambda _, index: csv_text.cell_at(record, index))

    non_empty_records = F.filter(
        transform("records", align_to_header), lambda record: exists(record, isnotnull)
    )
    lines = transform(array_prepend("kept", col("header")), csv_text.csv_record)
    return (
        compute_once(parsed, "kept", when(col("status") == "ok", non_empty_records))
        .withColumns(
            {
                "rows_in": array_size("records").cast("bigint"),
                "rows_out": array_size("kept").cast("bigint"),
                "filled_cells": array_size(array_compact(flatten("kept"))).cast(
                    "bigint"
                ),
                "text": concat(array_join(lines, "\n"), lit("\n")),
            }
        )
        .drop("header", "records", "kept")
    )
