"""Helpers for building small input tables from Python values."""

from collections.abc import Iterable
from dataclasses import fields
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.tables import SCHEMAS, SourceTables

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
KOREAN_HEADER = "상품코드,상품명,CMS 재고,WMS 재고,대기 수량,일치율"
SINGLE_PART_FILENAME = "part-000001-of-000001.csv"


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is an input table name or a DDL schema string."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_table(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(SCHEMAS[table_name], rows), path)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def day(day_number: float) -> datetime:
    """Return 08:00 on the given day of January 2026. Day 0 is 2025-12-31."""
    return datetime(2025, 12, 31, 8) + timedelta(days=day_number)


def make_stock_row(
    day_number: float,
    product_code: str,
    book_qty: float,
    warehouse_qty: float | None,
    waiting_qty: float = 0,
    branch: int = 0,
    name: str | None = None,
    active: int | None = 1,
    company: str = "HQ",
    days_late: float = 0,
) -> tuple:
    """Build a ``stock_history`` row for the snapshot taken on ``day_number``."""
    return (
        branch,
        company,
        day(day_number),
        product_code,
        name,
        "brand",
        active,
        book_qty,
        warehouse_qty,
        waiting_qty,
        day(day_number + days_late),
    )


def _build_drift_example_rows() -> list[tuple]:
    """Build two snapshots of (book, warehouse, waiting) quantities, with one product per drift or no-drift scenario."""
    quantities_by_product = {
        "P001": [(100, 100, 0), (100, 100, 0)],
        "P002": [(50, 48, 2), (100, 80, 0)],
        "P003": [(100, 80, 0), (100, 98, 2)],
        "P004": [(100, 80, 0), (110, 90, 0)],
        "P005": [(100, 50, 0), (200, 100, 0)],
        "P006": [(3, 1, 0), None],
        "P007": [None, (16, 1, 0)],
        "P008": [(5, 0, 0), (9, 0, 0)],
        "P009": [(10000, 10000, 0), (10000, 9999, 0)],
    }
    return [
        make_stock_row(day_number, code, *quantities)
        for code, snapshots in quantities_by_product.items()
        for day_number, quantities in enumerate(snapshots, 1)
        if quantities
    ]


DRIFT_EXAMPLE_ROWS = _build_drift_example_rows()


def history(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_df(spark, "stock_history", rows)


def make_csv_bytes(
    *records: str, header: str = KOREAN_HEADER, encoding: str = "utf-8-sig"
) -> bytes:
    return "".join(f"{line}\r\n" for line in (header, *records)).encode(encoding)


def make_source_rows(**overrides: list[tuple]) -> dict[str, list[tuple]]:
    """Build rows for each source table. By default, P1 has book stock 100 and physical stock 60 + 25 + 10 + 5 at the head office."""
    return {
        "product_master": [("P1", "B1", "Y")],
        "product_lang": [("P1", "KOR", "상품"), ("P1", "ENG", "product")],
        "brand_lang": [("B1", "KOR", "브랜드")],
        "branch_warehouse": [("W1", "Main", "HQ", 0)],
        "ledger_stock": [("W1", "P1", 100, 0)],
        "location_type": [("L1", "HOME", None), ("L1", "OVERSEAS", 0)],
        "location_detail": [("L1", "HOME", "P1", 60), ("L1", "OVERSEAS", "P1", 70)],
        "robot_stock": [
            ("P1", "BALANCE", 25, None, None),
            ("P1", "FLOW", None, 20, 10),
        ],
        "waiting_moves": [(0, "P1", 5)],
    } | overrides


def sources(spark: SparkSession, **overrides: list[tuple]) -> SourceTables:
    rows_by_table = make_source_rows(**overrides)
    return SourceTables(
        *[
            create_df(spark, field.name, rows_by_table[field.name])
            for field in fields(SourceTables)
        ]
    )


def write_tree(root: Path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def read_published_files(root: Path) -> dict[str, bytes]:
    """Return file contents by relative path, skipping files and directories prefixed with ``_`` or ``.``."""
    paths = [
        path.relative_to(root) for path in sorted(root.rglob("*")) if path.is_file()
    ]
    return {
        str(path): (root / path).read_bytes()
        for path in paths
        if not any(part[0] in "_." for part in path.parts)
    }
