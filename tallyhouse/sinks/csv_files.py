"""Spreadsheet-ready CSV files: UTF-8 with a byte order mark and Korean headers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.folders import Folder, escape_glob
from tallyhouse.functions.csv_text import BYTE_ORDER_MARK
from tallyhouse.sinks.named_files import (
    PATH_PARTITION_COLUMNS,
    publish,
    with_path_partitions,
)
from tallyhouse.sources.file_tree import relative_path, logical_file_path

# Column-to-header mappings for each file type, in output order.
SNAPSHOT_HEADERS = {
    "prod_cd": "상품코드",
    "prod_nm": "상품명",
    "cms_qty": "CMS 재고",
    "wms_qty": "WMS 재고",
    "waiting_qty": "대기 수량",
    "accuracy": "일치율",
}
CHANGE_REPORT_HEADERS = {
    "prod_cd": "상품코드",
    "prod_nm": "상품명",
    "accuracy_yesterday": "어제_일치율(%)",
    "accuracy_today": "오늘_일치율(%)",
    "change": "변동(%)",
    "cms_qty_yesterday": "어제_CMS재고",
    "cms_qty_today": "오늘_CMS재고",
    "wms_qty_yesterday": "어제_WMS재고",
    "wms_qty_today": "오늘_WMS재고",
    "waiting_qty_yesterday": "어제_대기재고",
    "waiting_qty_today": "오늘_대기재고",
}
TEXT_COLUMNS = ("prod_cd", "prod_nm")

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}


def publish_csv(
    df: DataFrame,
    root: str,
    headers: Mapping[str, str],
    order: Sequence[Column | str] = (),
    owned: DataFrame | None = None,
) -> None:
    """Write the columns in ``headers`` as CSV, partitioned by ``file_name``; see ``named_files.publish``.

    Each ``file_name`` becomes a directory of part files, each with a header. Rows are sorted by ``order`` across parts.
    """
    with_paths_df = (
        with_path_partitions(df).orderBy(*PATH_PARTITION_COLUMNS, *order)
        if order
        else with_path_partitions(df)
    )
    first_header, *other_headers = headers.values()
    output_df = with_paths_df.select(*PATH_PARTITION_COLUMNS, *headers).toDF(
        *PATH_PARTITION_COLUMNS, BYTE_ORDER_MARK + first_header, *other_headers
    )
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    publish(
        output_df,
        root,
        owned,
        in_parts=True,
        format="csv",
        emptyValue="",
        **no_trim_options,
        **_CSV_OPTIONS,
    )


def read_published_csv(
    spark: SparkSession, root: str, headers: Mapping[str, str], subpath: str = ""
) -> DataFrame:
    """Read the CSV files at or under ``root/subpath`` and add ``file_name``. Empty fields are read as null."""
    source = Folder(spark, f"{root}/{subpath}")
    schema = ", ".join(
        f"{name} {'string' if name in TEXT_COLUMNS else 'double'}" for name in headers
    )
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.csv", mode="FAILFAST"
    )
    df = reader.csv(
        [escape_glob(source.location)] if source.exists() else [],
        multiLine=True,
        **_CSV_OPTIONS,
    )
    return df.select(
        logical_file_path(relative_path(Folder(spark, root))).alias("file_name"),
        *headers,
    )
