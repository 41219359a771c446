"""The input tables and their declared schemas."""

from collections.abc import Iterable
from dataclasses import dataclass, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.plans.parallel import run_concurrently

SCHEMAS = {
    "product_master": "prod_cd string, brand_cd string, use_yn string",
    "product_lang": "prod_cd string, lang_cd string, prod_nm string",
    "brand_lang": "brand_cd string, lang_cd string, brand_nm string",
    "branch_warehouse": "whouse_cd string, whouse_nm string, comp_cd string, branch_cd bigint",
    "ledger_stock": "whouse_cd string, prod_cd string, stock_qty double, trbl_yn int",
    "location_type": "loc_barcode string, site_cd string, branch_cd bigint",
    "location_detail": "loc_barcode string, site_cd string, prod_cd string, qty double",
    "robot_stock": "prod_cd string, feed_cd string, base_qty double, in_qty double, out_qty double",
    "waiting_moves": "branch_cd bigint, prod_cd string, io_qty double",
    "stock_history": (
        "branch_cd bigint, comp_cd string, snapshot_ts timestamp_ntz, prod_cd string, prod_nm string, "
        "brand_nm string, is_active int, cms_qty double, wms_qty double, waiting_qty double, arrived_at timestamp_ntz"
    ),
    "snapshot_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "report_docs": (
        "doc_id bigint, doc_title string, date_from date, date_to date, flagged_count int, receiver string, "
        "page_url string, markdown string"
    ),
    "page_receipts": (
        "receipt_id bigint, doc_id bigint, batch_no int, received_at timestamp_ntz, succeeded boolean, "
        "page_id string, page_url string"
    ),
}


def require_columns(df: DataFrame, required_columns: Iterable[str], label: str) -> None:
    """Raise a ``ValueError`` naming ``label`` if any required column is missing, ignoring case in ``df``."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise ValueError(f"{label} lacks the columns {', '.join(missing)}")


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return df.selectExpr(
        *[
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
    )


def conform_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform ``df`` to the declared schema of ``table``, raising if a column is missing.

    A history table partitioned by ``snapshot_month`` keeps that column to allow partition pruning.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    require_columns(df, schema.names, table)
    if table == "stock_history" and ("snapshot_month", "string") in df.dtypes:
        schema.add("snapshot_month", "string")
    return cast_to_schema(df, schema)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``, which may be a file or a directory.

    The schema is validated against the files rather than passed to the reader, which would fill a missing column
    with nulls.
    """
    return conform_to_table_schema(
        spark.read.parquet(f"{data_dir}/{table}.parquet"), table
    )


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``stock_history`` table."""
    return read_table(spark, data_dir, "stock_history")


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables, listing their files concurrently."""
    return run_concurrently(
        spark, *[partial(read_table, spark, data_dir, table) for table in tables]
    )


@dataclass(frozen=True)
class SourceTables:
    """The operational database tables used to compute a stock position."""

    product_master: DataFrame
    product_lang: DataFrame
    brand_lang: DataFrame
    branch_warehouse: DataFrame
    ledger_stock: DataFrame
    location_type: DataFrame
    location_detail: DataFrame
    robot_stock: DataFrame
    waiting_moves: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "SourceTables":
        """Read all source tables from a directory of Parquet tables."""
        return cls(
            *read_tables(spark, data_dir, *[field.name for field in fields(cls)])
        )
