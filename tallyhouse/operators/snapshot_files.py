"""Load CSV snapshots with different header dialects into a common schema."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    col,
    count,
    exists,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from tallyhouse.functions.accuracy import analysis_accuracy, zero_if_null
from tallyhouse.functions.csv_text import cell_at
from tallyhouse.functions.text import (
    empty_if_null,
    parse_number,
    strip,
    replace_literal,
)
from tallyhouse.operators.csv_files import parse_csv
from tallyhouse.operators.snapshots import QUANTITIES
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.wide_rows import compute_once

LOADED_COLUMNS = ["record_no", "prod_cd", "prod_nm", *QUANTITIES, "accuracy"]
REQUIRED_COLUMNS = ("prod_cd", "cms_qty", "wms_qty")
# Ordered from most to least severe. Only a multipart file can be incomplete.
STATUSES = (
    "incomplete",
    "undecodable",
    "empty",
    "malformed",
    "missing_column",
    "bad_accuracy",
    "ok",
)

# Accepted header aliases for each column. A column with the header "accuracy" is not trusted and is recomputed.
CURRENT_HEADERS = {
    "prod_cd": ("prod_cd", "상품코드"),
    "prod_nm": ("prod_nm", "상품명"),
    "cms_qty": ("cms_qty", "CMS 재고"),
    "wms_qty": ("wms_qty", "WMS 재고"),
    "waiting_qty": ("waiting_qty", "대기 수량"),
    "accuracy": ("일치율",),
}
LEGACY_HEADERS = {"cms_qty": ("cms_total_qty",), "wms_qty": ("wms_total_qty",)}


@dataclass(frozen=True)
class FileDialect:
    """A file format's header aliases, and whether its last line is a total even if it has a product code."""

    headers: Mapping[str, tuple[str, ...]]
    always_has_total_line: bool


ARCHIVE_FILES = FileDialect(
    {
        name: headers + LEGACY_HEADERS.get(name, ())
        for name, headers in CURRENT_HEADERS.items()
    },
    always_has_total_line=False,
)
DATED_FILES = FileDialect(CURRENT_HEADERS, always_has_total_line=True)


def inspect_snapshots(
    files: DataFrame, dialect: FileDialect = ARCHIVE_FILES
) -> DataFrame:
    """Parse and validate each file. Pass the result to ``summarize_file_statuses`` and ``load_records``.

    A file may span several rows, as returned by ``sources.file_tree.read_snapshot_tree``.
    """
    if "part_no" in files.columns:
        return _propagate_file_status(
            materialize(_inspect_parts(files, dialect), "parts")
        )
    single_part_files = files.selectExpr(
        "*",
        "1 AS part_no",
        "1 AS part_count",
        "true AS is_first_part",
        "0L AS records_before",
    )
    return _inspect_parts(single_part_files, dialect)


def summarize_file_statuses(inspected: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, ``record_count`` and ``byte_count``."""
    return inspected.where("is_first_part").drop("positions", "records")


def load_records(inspected: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return the records of files with status ``ok``, preceded by the file-level ``passthrough_columns``.

    Unparseable quantities become 0. Reported accuracy is kept even if it contradicts the quantities; it is computed
    only when the file has no recognized accuracy column.
    """
    record = col("record")
    reported_accuracy = zero_if_null(parse_number(_accuracy_text(record)))
    return (
        inspected.where("status = 'ok'")
        .select(
            *passthrough_columns,
            "positions",
            "records_before",
            posexplode("records").alias("index", "record")
        )
        .withColumns(
            {
                "record_no": col("records_before") + col("index") + 1,
                "prod_cd": _cell(record, "prod_cd"),
                "prod_nm": _cell(record, "prod_nm"),
                **{
                    name: zero_if_null(
                        parse_number(get(record, col("positions")[name]))
                    )
                    for name in QUANTITIES
                },
            }
        )
        .withColumn(
            "accuracy",
            when(col("positions.accuracy") >= 0, reported_accuracy).otherwise(
                analysis_accuracy()
            ),
        )
        .select(*passthrough_columns, *LOADED_COLUMNS)
    )


def _inspect_parts(parts: DataFrame, dialect: FileDialect) -> DataFrame:
    """Add each part's ``status``, column ``positions`` and ``records``, excluding any total line."""
    parsed = parse_csv(
        parts.withColumn("byte_count", length("file_bytes").cast("bigint"))
    )
    positions = struct(
        *[
            _find_header_index(headers).alias(name)
            for name, headers in dialect.headers.items()
        ]
    )

    record_count = size("records")
    is_readable = col("status") == "ok"
    ends_without_code = (
        strip(empty_if_null(_cell(get("records", record_count - 1), "prod_cd"))) == ""
    )
    has_total_line = expr("part_no = part_count") & (
        lit(dialect.always_has_total_line) | ends_without_code
    )
    data_records = F.slice(
        "records", 1, greatest(record_count - has_total_line.cast("int"), lit(0))
    )
    status = (
        when(~is_readable, col("status"))
        .when(
            least(*[col("positions")[name] for name in REQUIRED_COLUMNS]) < 0,
            "missing_column",
        )
        .when(exists("kept", _has_invalid_accuracy), "bad_accuracy")
        .otherwise("ok")
    )
    return (
        parsed.withColumn(
            "record_count", when(is_readable, record_count.cast("bigint"))
        )
        .transform(compute_once, "positions", positions)
        .transform(compute_once, "kept", data_records)
        .transform(compute_once, "verdict", status)
        .drop("status", "records", "header", "encoding")
        .withColumnsRenamed({"verdict": "status", "kept": "records"})
    )


def _find_header_index(headers: tuple[str, ...]) -> Column:
    """Return the zero-based index of the first column matching one of ``headers``, or -1 if none matches."""
    return (
        array_position(transform("header", lambda header: header.isin(*headers)), True)
        - 1
    ).cast("int")


def _cell(record: Column, column_name: str) -> Column:
    return cell_at(record, col("positions")[column_name])


def _accuracy_text(record: Column) -> Column:
    return replace_literal(_cell(record, "accuracy"), "%", "")


def _has_invalid_accuracy(record: Column) -> Column:
    accuracy_text = _accuracy_text(record)
    return parse_number(accuracy_text).isNull() & ~strip(
        empty_if_null(accuracy_text)
    ).isin("", "nan")


def _propagate_file_status(parts: DataFrame) -> DataFrame:
    """Propagate the file-level status and totals to every part of a large snapshot without shuffling its records."""
    file_window = Window.partitionBy("file_path")
    preceding_window = file_window.orderBy("part_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    severity = array_position(lit(list(STATUSES)), col("status"))
    is_complete = count("*").over(file_window) == F.max("part_count").over(file_window)
    all_parts_counted = bool_and(col("record_count").isNotNull()).over(file_window)
    file_stats = {
        "status": when(
            is_complete, min_by("status", severity).over(file_window)
        ).otherwise("incomplete"),
        "is_first_part": col("part_no") == F.min("part_no").over(file_window),
        "record_count": when(
            all_parts_counted, F.sum("record_count").over(file_window)
        ),
        "byte_count": F.sum("byte_count").over(file_window),
        "modified_at": F.max("modified_at").over(file_window),
        "records_before": zero_if_null(F.sum("record_count").over(preceding_window)),
    }
    part_metadata = parts.select(
        "file_path",
        "part_no",
        *[value.alias(name) for name, value in file_stats.items()]
    )
    return parts.drop(*file_stats).join(
        materialize(part_metadata, "part-totals"), ["file_path", "part_no"]
    )
