"""Reference implementation of the file operators, processing one file at a time with the standard ``csv`` module."""

import csv
import io
import math
from dataclasses import dataclass

from pandas.io.parsers.readers import STR_NA_VALUES

ALIASES = {
    "상품코드": "prod_cd",
    "상품명": "prod_nm",
    "CMS 재고": "cms_qty",
    "WMS 재고": "wms_qty",
    "대기 수량": "waiting_qty",
}
LEGACY_ALIASES = {"cms_total_qty": "cms_qty", "wms_total_qty": "wms_qty"}
END_SENTINEL = "\0"
LONE_CR_SENTINEL = "\1"


def compute_accuracy(book_qty: float, physical_qty: float) -> float:
    low, high = sorted((book_qty, physical_qty))
    if low == high >= 0:
        return 100.0
    return min(round(low / high * 100, 1), 99.9) if low > 0 else 0.0


@dataclass
class CsvFile:
    status: str
    encoding: str | None = None
    header: list[str] | None = None
    records: list[list[str | None]] | None = None


def parse(content: bytes, encodings: tuple[str, ...] = ("utf-8", "cp949")) -> CsvFile:
    for encoding in encodings:
        try:
            text = content.decode(encoding).removeprefix("\ufeff")
        except UnicodeDecodeError:
            continue
        text = "\r\n".join(
            segment.replace("\r", LONE_CR_SENTINEL) for segment in text.split("\r\n")
        )
        *rows, last_row = filter(
            None, csv.reader(io.StringIO(f"{text}\n{END_SENTINEL}", newline=""))
        )
        rows = [[cell.replace(LONE_CR_SENTINEL, "\r") for cell in row] for row in rows]
        if last_row != [END_SENTINEL] or any(len(row) > len(rows[0]) for row in rows):
            return CsvFile("malformed")
        if not rows:
            return CsvFile("empty")
        padded_rows = [row + [""] * (len(rows[0]) - len(row)) for row in rows[1:]]
        records = [
            [None if cell in STR_NA_VALUES else cell for cell in row]
            for row in padded_rows
        ]
        return CsvFile("ok", encoding, rows[0], records)
    return CsvFile("undecodable")


def parse_number(cell: str | None) -> float | None:
    text = (cell or "").strip()
    try:
        return (
            float(text)
            if text.isascii() and "_" not in text and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def load(content: bytes, dated: bool = False) -> tuple[str, list[tuple]]:
    """Return the file status and, if it is ``ok``, the parsed rows (columns ``record_no`` through ``accuracy``)."""
    csv_file = parse(content)
    if csv_file.status != "ok":
        return csv_file.status, []
    columns = [
        (ALIASES if dated else ALIASES | LEGACY_ALIASES).get(name, name)
        for name in csv_file.header
    ]
    if not {"prod_cd", "cms_qty", "wms_qty"} <= set(columns):
        return "missing_column", []
    records = [
        {name: record[columns.index(name)] for name in columns}
        for record in csv_file.records
    ]
    if records and (dated or not (records[-1]["prod_cd"] or "").strip()):
        records.pop()
    rows = []
    for record_no, record in enumerate(records, 1):
        book_qty, warehouse_qty, waiting_qty = (
            parse_number(record.get(name)) or 0.0
            for name in ("cms_qty", "wms_qty", "waiting_qty")
        )
        accuracy = compute_accuracy(book_qty, warehouse_qty + waiting_qty)
        if "일치율" in record:
            raw_accuracy = (record["일치율"] or "").replace("%", "").strip()
            accuracy = (
                0.0 if raw_accuracy in ("", "nan") else parse_number(raw_accuracy)
            )
        rows.append(
            (
                record_no,
                record["prod_cd"],
                record.get("prod_nm"),
                book_qty,
                warehouse_qty,
                waiting_qty,
                accuracy,
            )
        )
    return (
        ("bad_accuracy", []) if any(row[-1] is None for row in rows) else ("ok", rows)
    )


def compute_file_totals(content: bytes) -> tuple:
    """Return the file's status, row count, total book stock, total physical stock and mean accuracy."""
    status, rows = load(content)
    if not rows:
        return status, 0, None, None, None
    book_qty, warehouse_qty, waiting_qty, accuracy_sum = (
        sum(row[column_index] for row in rows) for column_index in range(3, 7)
    )
    return (
        status,
        len(rows),
        book_qty,
        warehouse_qty + waiting_qty,
        accuracy_sum / len(rows),
    )
