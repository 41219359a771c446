"""Column expressions that decode, parse and serialize CSV content.

Spark's CSV source requires the same encoding and header for all files, and it repairs or drops malformed records.
Depot files vary in both encoding and header, and a malformed file must be rejected as a whole.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat,
    get,
    is_valid_utf8,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    substr,
    transform,
    when,
)

from tallyhouse.functions.text import empty_if_null, replace_literal

BYTE_ORDER_MARK = "\ufeff"

# Cell values that are parsed as null.
MISSING_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every quantifier is possessive, so matching takes linear time and constant stack space regardless of field length.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED}'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n|\z)'
_RECORD = rf"{_LINE_WITHOUT_QUOTES}|(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_QUOTED_AND_REST = rf'(?s)\A"({_QUOTED_CONTENT})"?+(.*+)'


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes and strip the byte order mark. Return null if any byte is invalid."""
    text = content.cast("string")
    return when(
        is_valid_utf8(text),
        when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text),
    )


def decode_cp949(content: Column) -> Column:
    """Decode Windows CP949 bytes, which Spark's ``decode`` does not support. Return null if any byte is invalid."""

    def decode_value(raw: bytes | None) -> str | None:
        try:
            return None if raw is None else raw.decode("cp949")
        except UnicodeDecodeError:
            return None

    @arrow_udf("string")
    def decode_cp949_udf(batch: pa.Array) -> pa.Array:
        return pa.array([decode_value(raw) for raw in batch.to_pylist()], pa.string())

    return decode_cp949_udf(content)


def split_records(text: Column) -> Column:
    """Split CSV text into records, skipping empty lines. An unclosed quoted field extends to the end of the file."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def has_unclosed_quote(record: Column) -> Column:
    """Return whether a record ends inside a quoted field, as the last record of a truncated file may."""
    return ~record.rlike(_CLOSED_RECORD)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    quoted_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    content, suffix = (
        regexp_extract(field, _QUOTED_AND_REST, group) for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace_literal(content, '""', '"'), suffix)
    ).otherwise(field)


def cell_at(fields: Column, index: Column) -> Column:
    """Return the untrimmed cell at a zero-based index, or null if it is out of bounds or in ``MISSING_VALUES``."""
    field = get(fields, index)
    return when(~field.isin(*MISSING_VALUES), field)


def csv_field(cell: Column) -> Column:
    """Serialize a string as a CSV field, quoting it if needed. Null becomes an empty field."""
    quoted = concat(lit('"'), replace_literal(cell, '"', '""'), lit('"'))
    return when(cell.rlike(r'[",\r\n]'), quoted).otherwise(empty_if_null(cell))


def csv_record(cells: Column) -> Column:
    """Serialize a string array as a CSV record. A lone empty field is quoted because readers skip empty lines."""
    is_single_empty_field = (size(cells) == 1) & (empty_if_null(get(cells, 0)) == "")
    return when(is_single_empty_field, '""').otherwise(
        array_join(transform(cells, csv_field), ",")
    )
