"""Tests for the stock position: hand-computed cases, and parity between the DataFrame code and the bundled SQL file."""

import pytest

from tallyhouse.jobs.audits import audit_excluded_stock
from tallyhouse.operators.position import POSITION_COLUMNS, build_stock_position
from tallyhouse.settings import SiteRules
from tallyhouse.sinks import stored_tables
from tallyhouse.sources.sql_file import DEFAULT_EXTRACT_PATH, run_extract
from tallyhouse.sources.tables import SourceTables
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.tables import sources

MEASURES = [
    "cms_total_qty",
    "wms_total_qty",
    "agv1_qty",
    "agv4_qty",
    "loc_qty",
    "waiting_qty",
    "has_waiting_qty",
]
NO_STOCK = {"ledger_stock": [], "location_detail": [], "robot_stock": []}
CASES = {
    "head office": ({}, [(100, 95, 10, 25, 60, 5, 1)]),
    "home company elsewhere": (
        {"branch_warehouse": [("W1", "Main", "HQ", 1)]},
        [(100, 0, 0, 0, 0, 0, 0)],
    ),
    "overseas ignores robots": (
        {"branch_warehouse": [("W1", "Main", "OVERSEAS", 0)]},
        [(100, 70, 10, 25, 70, 5, 1)],
    ),
    "unknown warehouse stock": (
        {"branch_warehouse": [("W1", "Main", "X", 0)]},
        [(100, None, 10, 25, None, 5, 1)],
    ),
    "half a robot flow": (
        {"robot_stock": [("P1", "FLOW", None, 20, None)]},
        [(100, 60, 0, 0, 60, 5, 1)],
    ),
    "two robot balances": (
        {"robot_stock": [("P1", "BALANCE", 1, None, None)] * 2},
        [(100, 61, 0, 1, 60, 5, 1)] * 2,
    ),
    "moves that cancel out": (
        NO_STOCK | {"waiting_moves": [(0, "P1", 3), (0, "P1", -3)]},
        [(0, 0, 0, 0, 0, 0, 1)],
    ),
    "nothing at all": (NO_STOCK | {"waiting_moves": [(0, "P1", None)]}, []),
    "no brand name": ({"brand_lang": [("B1", "ENG", "brand")]}, []),
    "excluded stock": (
        {
            "branch_warehouse": [
                ("W1", "Main", "HQ", 0),
                ("W2", "Trouble bay", "HQ", 0),
                ("W3", None, "HQ", 0),
            ],
            "ledger_stock": [
                ("W1", "P1", 1, 0),
                ("W1", "P1", 2, 1),
                ("W2", "P1", 4, 0),
                ("W3", "P1", 8, 0),
            ],
            "location_type": [("999000000000", "HOME", None)],
            "location_detail": [("999000000000", "HOME", "P1", 16)],
        },
        [(1, 35, 10, 25, 0, 5, 1)],
    ),
}


@pytest.mark.parametrize(("changes", "expected"), CASES.values(), ids=CASES)
def test_position(spark, changes, expected):
    assert (
        collect_tuples(build_stock_position(sources(spark, **changes)), *MEASURES)
        == expected
    )


@pytest.mark.parametrize(
    ("company", "branch", "rules"),
    [
        ("HQ", 0, SiteRules()),
        ("HQ", None, SiteRules(home_company="nobody")),
        (
            "OVERSEAS",
            None,
            SiteRules(
                home_company="OVERSEAS", overseas_company="HQ", adjustment_zone="L3"
            ),
        ),
    ],
)
def test_bundled_sql_matches_dataframe_position(
    spark, messy_dir, company, branch, rules
):
    tables = SourceTables.read(spark, messy_dir)
    position = collect_tuples(build_stock_position(tables, rules), *POSITION_COLUMNS)
    expected = [
        row[1:] for row in position if row[0] == company and branch in (None, row[1])
    ]
    assert expected
    assert_same_rows(
        run_extract(
            DEFAULT_EXTRACT_PATH.read_text("utf-8"), tables, company, branch, rules
        ),
        expected,
    )


def test_audit_stores_each_excluded_row_with_reason(spark, tmp_path):
    audit_excluded_stock(sources(spark, brand_lang=[]), str(tmp_path))
    unmatched_moves = {
        "waiting_moves": [(0, "P1", 5), (9, "P1", 32), (0, "p1", 64), (0, None, 128)]
    }
    audit_excluded_stock(
        sources(spark, **CASES["excluded stock"][0], **unmatched_moves), str(tmp_path)
    )
    assert sorted(
        collect_tuples(
            stored_tables.excluded_stock(spark, str(tmp_path)).read(), "qty", "reason"
        )
    ) == [
        (2, "flagged"),
        (4, "trouble_warehouse"),
        (8, "trouble_warehouse"),
        (16, "adjustment_zone"),
        (32, "unknown_branch"),
        (64, "unlisted_product"),
        (128, "unlisted_product"),
    ]


def test_sql_parameters_are_bound_not_interpolated(spark):
    sql = "SELECT :company AS prod_cd, '{x}' AS prod_nm, 1 AS cms_total_qty, 1 AS wms_total_qty, 0 AS waiting_qty;"
    extract_df = run_extract(sql, sources(spark), "x' OR '1'='1", 7)
    assert collect_tuples(extract_df, "prod_cd", "prod_nm", "branch_cd") == [
        ("x' OR '1'='1", "{x}", 7)
    ]


def test_rejects_extract_missing_required_columns(spark):
    with pytest.raises(ValueError, match="cms_total_qty, wms_total_qty, waiting_qty"):
        run_extract("SELECT * FROM product_lang", sources(spark), "HQ", 0)
