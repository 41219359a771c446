"""Generate small, randomized versions of all input tables with far more data quality issues than real data.

All data is synthetic, including the addresses and the deliberately corrupted files and reports.
"""

import itertools
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.support.tables import KOREAN_HEADER, write_table

CODES = [
    "001",
    "0010",
    "A1",
    "a1",
    "A1 ",
    "",
    "가",
    "😀",
    "￮",
    'Q"x',
    "B,2",
    "#1",
    "NA",
    *[f"P{n}" for n in range(12)],
]
NAMES = [
    None,
    "",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "똠방",
    "NA",
    "#1",
    "🙂",
    '\\"',
]
QUANTITIES = [0, 0, 0.5, 1, 1, 2, 2.5, 3, 5, 16, 100, 2000, 9999, 10000, -0.5, -5]
BARCODES = ["999000000000", *[f"L{n}" for n in range(30)]]
SITES = ["HOME", "OVERSEAS", "OVERSEAS", "home"]

HEADERS = [
    *[KOREAN_HEADER] * 8,
    "prod_cd,prod_nm,cms_total_qty,wms_total_qty,waiting_qty,memo",
    "prod_cd,prod_nm,cms_qty,wms_qty,waiting_qty,accuracy",
    '"상품코드",비고,WMS 재고,cms_total_qty,CMS 재고,일치율',
    "상품코드,상품명,CMS 재고,,NA,일치율",
]
NUMBER_CELLS = [
    *["1", "2", "16", "100", "0", "2.5", "-3"] * 4,
    "",
    " 7 ",
    "+.5",
    "5.",
    "1e2",
    "1e999",
    '"1,000"',
    "5f",
    "nan",
    "inf",
    "0x10",
    "１",
    "\u30004",
    "NULL",
]
RATE_CELLS = [
    *["100.0", "95.5%", "50", "6.2", "0"] * 8,
    "",
    " ",
    "nan",
    " nan%",
    "N/A",
    "9%9",
    "12.345",
    "abc",
]
CODE_CELLS = ["A", "B", "C", "D", "E", "001", " A", "", " ", "NA", "TOTAL", '"x,y"']
NAME_CELLS = [
    "똠방",
    "",
    '"a,b"',
    '"q""q"',
    '"l1\nl2"',
    '"l1\r\n\r\nl2"',
    "back\\",
    '5" disk',
    '"a"b',
    '""',
    "x\ry",
]

MARKDOWN_LINES = [
    "",
    "",
    " ",
    "\u3000",
    "# 제목 ",
    "# ",
    "#no",
    "## **둘**",
    "### 변동 방향",
    "변동 방향",
    "#### four",
    " # late",
    "##",
    "---",
    " --- ",
    "----",
    "- item",
    "  - **a** b ",
    "- ",
    "-x",
    "1. one",
    "2026 was good. Yes",
    "３. wide",
    "②. ring",
    "7. ",
    "1.5 kg",
    "| a | b | c |",
    "| a | | c |",
    "|",
    "| |",
    "|---|---|",
    "| --- |",
    "x |---",
    " | **[t](u)** |x",
    "|a|b|c|d|e|",
    "a **b",
    "****",
    "**",
    "***a***",
    "**[P1](https://stock.example/item?code=P1)** and [b](v) **c**",
    "[x](https://stock.example/item?code=001)",
    "[](u) [t]() [[a](b))",
    "**[a](b)x** **[c](d)",
    '"q" \\ / \t 😀',
    "| [q](https://stock.example/item?code=zz) | **b** |",
    "\xa0text\xa0",
    "$1 \\E",
]
LINE_ENDS = [*["\n"] * 8, "\r\n", "\r\n", "\r", "\u2028", "\x0b", "\x1c", "\x85"]


def write_messy_tables(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    tables = _generate_source_rows(rng) | {
        "stock_history": _generate_history_rows(rng),
        "snapshot_files": _files(rng),
        "report_docs": _generate_report_rows(rng),
        "page_receipts": _generate_receipt_rows(rng),
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def _generate_source_rows(rng: Random) -> dict[str, list[tuple]]:
    def generate_rows(count: int, *pools: list) -> list[tuple]:
        return [
            tuple(None if rng.random() < 0.06 else rng.choice(pool) for pool in pools)
            for _ in range(count)
        ]

    brands = ["B1", "B2", "B3"]
    languages = ["KOR"] * 4 + ["kor"]
    warehouses = list("uvwxyz")
    branches = [0, 0, 1, 2, 3]
    warehouse_names = ["Main", "Main", "", "TROUBLE 1", "trouble", " TROUBLE"]
    return {
        "product_master": generate_rows(40, CODES, brands, ["Y", "N"]),
        "product_lang": generate_rows(60, CODES, languages, NAMES),
        "brand_lang": [
            ("B1", "KOR", "하나"),
            *generate_rows(4, brands, languages, NAMES),
        ],
        "branch_warehouse": [
            ("u", "Main", "HQ", 0),
            ("v", "Main", "OVERSEAS", 0),
            *generate_rows(
                12,
                warehouses,
                warehouse_names,
                ["HQ", "OVERSEAS", "OVERSEAS", "OTHER"],
                branches,
            ),
        ],
        "ledger_stock": generate_rows(
            200, [*warehouses, "gone"], CODES, QUANTITIES, [0, 0, 0, 1]
        ),
        "location_type": generate_rows(90, BARCODES, SITES, branches),
        "location_detail": generate_rows(
            260, [*BARCODES, *BARCODES[:1] * 4], SITES, CODES, QUANTITIES
        ),
        "robot_stock": generate_rows(
            30,
            CODES,
            ["BALANCE", "FLOW", "FLOW", "other"],
            QUANTITIES,
            QUANTITIES,
            QUANTITIES,
        ),
        "waiting_moves": generate_rows(50, [*branches, 9], CODES, QUANTITIES),
    }


def _generate_history_rows(rng: Random) -> list[tuple]:
    start = datetime(2025, 11, 27, 8)
    snapshot_times = {
        0: [start + timedelta(days=3.5 * step) for step in range(13)],
        1: [
            datetime(2025, 10, 31),
            datetime(2025, 12, 1),
            datetime(2026, 1, 1),
            datetime(2026, 1, 1, 0, 0, 30, 500),
        ],
        # The last two timestamps are after the run time, and one of them falls in a daylight saving time gap.
        2: [
            *(start + timedelta(5 * step) for step in range(9)),
            datetime(2026, 3, 1),
            datetime(2026, 3, 8, 2, 30),
        ],
        3: [start],
    }
    rows = []
    for branch, code in itertools.product(snapshot_times, CODES):
        book_qty, warehouse_qty, waiting_qty = 5, 5, 0
        for snapshot_time in snapshot_times[branch]:
            if rng.random() < 0.5:
                book_qty = rng.choice(QUANTITIES)
                warehouse_qty = rng.choice(
                    [
                        *[book_qty - waiting_qty] * 3,
                        book_qty - 1,
                        book_qty + 1,
                        rng.choice(QUANTITIES),
                        None,
                    ]
                )
            if rng.random() < 0.15:
                waiting_qty = rng.choice([0, 0, 2, -2])
            for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2, 3])):
                quantities = rng.choice(
                    [
                        *[(book_qty, warehouse_qty, waiting_qty)] * 9,
                        (1, 3, -waiting_qty),
                    ]
                )
                attributes = list(
                    map(
                        rng.choice,
                        (NAMES, ["x", "x", "x", "x ", None], [1, 1, 0, None]),
                    )
                )
                arrival_time = snapshot_time + rng.choice(
                    [
                        *[timedelta(minutes=30)] * 20,
                        timedelta(seconds=1801),
                        timedelta(60),
                    ]
                )
                rows.append(
                    (
                        branch,
                        rng.choice(["HQ", "OTHER"]),
                        snapshot_time,
                        code,
                        *attributes,
                        *quantities,
                        arrival_time,
                    )
                )
    return rows


def _files(rng: Random) -> list[tuple]:
    paths = [
        "2026-01/Stock_2026-01-09_0800.csv",
        "2026-01/Stock_2026-01-09_0800 (1).csv",
        "2026-01/Stock2026-01-08.csv",
        "2025-12/Stock_2025-12-31_2400.csv",
        "2025-12/Stock_2025-02-29.csv",
        "2025-11/Stock_2025-11-30_0800.csv",
        "2026-01/old/Stock_2026-01-09_0800.csv",
        "2026-01/Stock_2026-01-01_Stock2026-01-07_09301_수정.csv",
        "Stock_2026-01-09.csv",
        "Stock_2026-01-09.csv",
        "Stock_2026-01-02.csv",
        "Stock.csv",
        "2026-01/a+b 100%.csv",
        "2026-01/stock_2026-01-09.csv",
        "2026-01/Stock_2026-01-09.CSV",
    ]
    rows = []
    for depot in range(40):
        for path in sorted(set(rng.sample(paths, rng.randint(1, 8)))):
            modified_time = datetime(
                2026, 1, rng.randint(7, 9), 9, 0, rng.choice([0, 0, 59])
            )
            rows.append(
                (f"depot {depot}/{path}", modified_time, _generate_file_content(rng))
            )
    return rows


def _generate_file_content(rng: Random) -> bytes:
    def generate_record() -> str:
        pools = (
            CODE_CELLS,
            NAME_CELLS,
            NUMBER_CELLS,
            NUMBER_CELLS,
            NUMBER_CELLS,
            RATE_CELLS,
            ["extra"],
        )
        cells = [rng.choice(pool) for pool in pools][
            : rng.choice([*[6] * 150, *[3] * 8, 1, 1, 7])
        ]
        return rng.choice([*[",".join(cells)] * 20, "", ",,,", " ", '""'])

    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(
        [rng.choice(HEADERS), *[generate_record() for _ in range(rng.randint(0, 9))]]
    )
    edge_cases = [
        line_ending + text,
        f'{text}{line_ending}Z,"cut',
        "",
        line_ending,
        "a\n\n1",
    ]
    text = rng.choice([*[text + line_ending] * 25, *[text] * 6, *edge_cases])
    return text.encode(
        rng.choice([*["utf-8-sig"] * 10, *["utf-8"] * 5, *["cp949"] * 4, "utf-16"])
    )


def _generate_report_rows(rng: Random) -> list[tuple]:
    def generate_markdown(count: int) -> str:
        fragments = rng.choices(
            [*MARKDOWN_LINES, *["| h | **i** |\n|---|"] * 4, "||\n|---"], k=count
        )
        return "".join(fragment + rng.choice(LINE_ENDS) for fragment in fragments)

    texts = [None, "", " \n", *["x\n" * count for count in (100, 101, 250)]]
    texts += [
        generate_markdown(rng.randint(1, 30))[: rng.choice([None, -1])]
        for _ in range(150)
    ]
    dates = [None, date(2025, 10, 5), date(2025, 12, 31)]
    receivers = [None, "", *["a@ops.example"] * 4]
    pools = (
        NAMES,
        dates,
        dates,
        [None, -1, 0, 3, 3, 3],
        receivers,
        [None, "", "https://p.example"],
    )
    reports = [(*map(rng.choice, pools), text) for text in texts]
    return [
        (doc_id, *report)
        for doc_id, report in enumerate(reports + rng.choices(reports, k=30))
    ]


def _generate_receipt_rows(rng: Random) -> list[tuple]:
    timestamps = [datetime(2026, 1, 9, hour) for hour in (8, 9)]
    pools = (
        [None, *range(190), *[4, 5] * 10],
        [None, 0, 0, 0, 1, 2],
        timestamps,
        [None, False, True, True],
        [None, "", "a", "a", "b"],
        [None, "", "https://p.example/a", 'https://p.example/"쪽"\\ '],
    )
    return [
        (receipt_id, *map(rng.choice, pools))
        for receipt_id in rng.sample(range(1_000), 500)
    ]
