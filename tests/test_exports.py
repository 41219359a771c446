"""Tests for the export jobs with Parquet and database sources."""

import logging
import uuid

import pytest
from tallyhouse.operators.position import build_stock_position
from tallyhouse.sources.tables import read_table
from tests.support.tables import (
    KOREAN_HEADER,
    SINGLE_PART_FILENAME,
    day,
    history,
    sources,
)

NEW_YEAR_EXPORT_PATH = f"2026-01/Stock_2026-01-01_0800.csv/{SINGLE_PART_FILENAME}"
LOTS = [
    *[(None, "001", 1.0)] * 2,
    (-5, "a ", None),
    *[(lot_no, "A", 2.5) for lot_no in range(20)],
    (999, None, 0.0),
]


def make_snapshot_csv(*records: str) -> bytes:
    return "".join(f"{line}\n" for line in (KOREAN_HEADER, *records)).encode(
        "utf-8-sig"
    )


def test_missing_source_column_raises(spark, tmp_path):
    sources(spark).ledger_stock.drop("trbl_yn").write.parquet(
        f"{tmp_path}/ledger_stock.parquet"
    )
    with pytest.raises(ValueError, match="ledger_stock lacks the columns trbl_yn"):
        read_table(spark, str(tmp_path), "ledger_stock")
