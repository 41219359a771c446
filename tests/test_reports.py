"""Tests for the daily job and the reports and notifications it generates."""

import json
from datetime import timedelta

import pytest

from tallyhouse.jobs import publishing
from tallyhouse.jobs.daily import Mode, run_daily
from tallyhouse.jobs.reporting import (
    DriftReports,
    export_change_reports,
    save_history_reports,
    timestamped_name,
)
from tallyhouse.operators.comparison import compare
from tallyhouse.operators.notices import build_page_requests
from tallyhouse.operators.reports import REPORT_FOOTER
from tallyhouse.operators.timeline import Timeline
from tallyhouse.queries.parameters import REPORT_SETTINGS
from tallyhouse.queries.sql import load_statement
from tallyhouse.settings import NotificationChannels, ReportSettings
from tallyhouse.sinks import stored_tables
from tallyhouse.sources.tables import read_history
from tests.support import plain_markdown
from tests.support.compare import connect_duckdb, collect_tuples
from tests.support.tables import (
    SINGLE_PART_FILENAME,
    DRIFT_EXAMPLE_ROWS,
    day,
    create_df,
    history,
    read_published_files,
    sources,
    make_stock_row,
)

# Dummy addresses for testing.
CHANNELS = NotificationChannels(
    True,
    "parent",
    True,
    "team@ops.example",
    report_url="https://stock.example/reports/",
)


def read_outboxes(spark, output_dir) -> tuple[list[tuple], list[tuple]]:
    pages_df = stored_tables.report_page_outbox(
        spark, f"{output_dir}/page_outbox"
    ).read()
    alerts_df = stored_tables.report_chat_outbox(
        spark, f"{output_dir}/chat_outbox"
    ).read()
    return sorted(
        collect_tuples(pages_df, "doc_id", "batch_no", "payload")
    ), collect_tuples(alerts_df, "doc_id", "payload")


def deliver(
    spark, output_dir, rows, settings=REPORT_SETTINGS, channels=CHANNELS, page_urls=None
) -> None:
    timeline = Timeline.whole(history(spark, *rows))
    reports = DriftReports.build(
        compare(timeline), timeline.pairs, "branch_cd", settings
    )
    reports.deliver(str(output_dir), channels, page_urls)


def make_report_row(doc_id: int, markdown: str, flagged: int = 1) -> tuple:
    return doc_id, "title", None, None, flagged, CHANNELS.receiver, None, markdown


def test_report_outputs_match_and_rerun_without_drift_clears_csv_and_outboxes(
    spark, tmp_path
):
    deliver(spark, tmp_path, DRIFT_EXAMPLE_ROWS, ReportSettings(day(2), test_mode=True))
    published_files = read_published_files(tmp_path / "reports")
    markdown = published_files["0/report_2026-01-02_0800.md"].decode()
    assert markdown.startswith("# [TEST] 📊")
    assert (
        "| 1 | **[P007](https://stock.example/item?code=P007)** | 100.0% | 6.2% | -93.8% | 16 | +16 |"
        in markdown
    )
    codes = [
        line.split(",")[0]
        for line in published_files[
            f"0/report_2026-01-02_0800.csv/{SINGLE_PART_FILENAME}"
        ]
        .decode()
        .splitlines()
    ]
    assert codes == ["\ufeff상품코드", "P007", "P006", "P002", "P003", "P009"]

    [(_, _, page_payload)], [(_, alert_payload)] = read_outboxes(spark, tmp_path)
    page, (message,) = json.loads(page_payload), json.loads(alert_payload)
    assert page["properties"]["title"]["title"] == [
        {"text": {"content": "[TEST] 재고 일치율 변동 분석 (2026-01-02)"}}
    ]
    assert page["children"] == list(
        map(plain_markdown.page_block, plain_markdown.blocks(markdown))
    )
    assert (message["date_from"], message["date_to"]) == ("2026-01-01", "2026-01-02")
    assert message["contents"].startswith(plain_markdown.digest(markdown) + "\n\n━")
    assert message["contents"].endswith(
        "\nhttps://stock.example/reports/0/report_2026-01-02_0800.md"
    )

    deliver(
        spark, tmp_path, [make_stock_row(1, "A", 1, 1), make_stock_row(2, "A", 1, 1)]
    )
    assert list(read_published_files(tmp_path / "reports")) == [
        "0/report_2026-01-02_0800.md"
    ]
    assert read_outboxes(spark, tmp_path) == ([], [])


@pytest.mark.parametrize(("rises", "falls"), [(1_001, 0), (0, 3), (4, 2_500)])
def test_page_requests_match_saved_markdown_for_any_report_length(
    spark, tmp_path, rises, falls
):
    rows = [make_stock_row(1, f"up{i}", 2, 1) for i in range(rises)] + [
        make_stock_row(2, f'd"|{i}', 2, 1) for i in range(falls)
    ]
    deliver(
        spark,
        tmp_path,
        [*rows, make_stock_row(1, "still", 1, 1), make_stock_row(2, "still", 1, 1)],
    )
    markdown = (tmp_path / "reports/0/report_2026-01-02_0800.md").read_text(
        encoding="utf-8"
    )
    doc = "0/report_2026-01-02_0800", "재고 일치율 변동 분석 (2026-01-02)", markdown
    expected_df = build_page_requests(
        create_df(spark, "doc_id string, doc_title string, markdown string", [doc]),
        "parent",
    )
    assert read_outboxes(spark, tmp_path)[0] == collect_tuples(
        expected_df, "doc_id", "batch_no", "payload"
    )


def test_alert_is_queued_with_page_link_only_when_available(spark, tmp_path):
    rows = [
        make_stock_row(day_number, "A", 2, day_number, branch=branch)
        for day_number in (1, 2)
        for branch in (0, 1)
    ]
    page_urls_df = create_df(
        spark,
        "doc_id string, page_url string",
        [("0/report_2026-01-02_0800", "https://pages.example/1")],
    )
    deliver(
        spark,
        tmp_path,
        rows,
        channels=NotificationChannels(chat=True, receiver=CHANNELS.receiver),
        page_urls=page_urls_df,
    )
    with_link, without_link = (
        json.loads(payload)[0]["contents"]
        for _, payload in sorted(read_outboxes(spark, tmp_path)[1])
    )
    assert with_link.endswith("\nhttps://pages.example/1")
    assert "전체 리포트" not in without_link


def test_page_request_failure_does_not_block_alerts_or_files(spark, tmp_path):
    with pytest.raises(ValueError, match="parent page"):
        deliver(
            spark,
            tmp_path,
            DRIFT_EXAMPLE_ROWS,
            channels=NotificationChannels(
                pages=True, chat=True, receiver=CHANNELS.receiver
            ),
        )
    assert list(map(len, read_outboxes(spark, tmp_path))) == [0, 1]
    assert len(read_published_files(tmp_path / "reports")) == 2


def test_each_snapshot_pair_gets_complete_report_with_small_sheet_size(
    spark, messy_dir, tmp_path, small_partitions
):
    settings = ReportSettings(REPORT_SETTINGS.generated_at, lines_per_sheet=2)
    save_history_reports(read_history(spark, messy_dir), str(tmp_path), settings)
    expected_bodies = (
        connect_duckdb(messy_dir)
        .sql(load_statement("report_documents"))
        .select("report_body")
        .fetchall()
    )
    assert sorted(read_published_files(tmp_path).values()) == sorted(
        (body + REPORT_FOOTER).encode() for (body,) in expected_bodies
    )


def test_export_change_reports_uses_custom_name(spark, tmp_path):
    exported_df = export_change_reports(
        history(spark, *DRIFT_EXAMPLE_ROWS),
        str(tmp_path),
        timestamped_name("moves", day(2)),
    )
    assert (
        collect_tuples(exported_df, "report_name")
        == [("moves_20260102_080000.csv",)] * 5
    )
    assert list(read_published_files(tmp_path)) == [
        f"0/moves_20260102_080000.csv/{SINGLE_PART_FILENAME}"
    ]


def test_restart_resumes_at_report_step_and_is_idempotent(spark, tmp_path):
    earlier_history_df = history(
        spark, make_stock_row(-40, "P1", 100, 50), make_stock_row(5, "P1", 1, 1)
    )
    assert run_daily(spark, Mode.EXPORT, day(1), str(tmp_path), sources(spark)) is None
    assert not (tmp_path / "reports").exists()
    for _ in range(2):
        summary_df = run_daily(
            spark,
            Mode.BOTH,
            day(1),
            str(tmp_path),
            earlier_history=earlier_history_df,
            channels=CHANNELS,
        )
        assert collect_tuples(
            summary_df, "snapshot_ts", "previous_ts", "total", "increased"
        ) == [(day(1), day(-40), 1, 1)]
    assert (
        stored_tables.exported_snapshots(spark, f"{tmp_path}/history").read().count()
        == 1
    )
    assert list(map(len, read_outboxes(spark, tmp_path))) == [1, 1]


def test_report_uses_latest_complete_export(spark, tmp_path):
    for day_number, waiting_qty in enumerate((5, 0, -5), 1):
        run_daily(
            spark,
            Mode.EXPORT,
            day(day_number),
            str(tmp_path),
            sources(spark, waiting_moves=[(0, "P1", waiting_qty)]),
        )
    # Simulate the third export failing just before it writes its completion marker.
    (tmp_path / "history/complete/3").unlink()
    overlapping_history_df = history(spark, make_stock_row(1, "P1", 100, 1))
    summary_df = run_daily(
        spark,
        Mode.REPORT,
        day(3) + timedelta(minutes=30),
        str(tmp_path),
        None,
        overlapping_history_df,
    )
    assert collect_tuples(
        summary_df, "snapshot_ts", "previous_ts", "total", "max_change"
    ) == [(day(2), day(1), 1, 5.0)]
    assert read_outboxes(spark, tmp_path) == ([], [])


def test_requeuing_shorter_document_removes_stale_requests(spark, tmp_path):
    docs_df = create_df(
        spark, "report_docs", [make_report_row(1, "x\n" * 250), make_report_row(2, "y")]
    )
    publishing.queue_pages(docs_df, "p", str(tmp_path))
    outbox_df = publishing.queue_pages(
        create_df(spark, "report_docs", [make_report_row(1, "x\n" * 101)]),
        "p",
        str(tmp_path),
    )
    assert sorted(collect_tuples(outbox_df, "doc_id", "batch_no", "block_count")) == [
        (1, 0, 100),
        (1, 1, 1),
        (2, 0, 1),
    ]


@pytest.mark.parametrize(
    "queue", [publishing.queue_pages, publishing.queue_database_pages]
)
def test_queuing_pages_requires_parent_id(spark, tmp_path, queue):
    with pytest.raises(ValueError, match="id is required"):
        queue(
            create_df(spark, "report_docs", [make_report_row(1, "x")]),
            " ",
            str(tmp_path),
        )
    assert list(tmp_path.iterdir()) == []


def test_alerts_are_queued_once_and_only_when_enabled(spark, tmp_path):
    docs_df = create_df(
        spark,
        "report_docs",
        [make_report_row(1, "x"), make_report_row(2, "x", flagged=0)],
    )
    assert publishing.queue_chat_alerts(docs_df, str(tmp_path), enabled=False).isEmpty()
    for _ in range(2):
        assert collect_tuples(
            publishing.queue_chat_alerts(docs_df, str(tmp_path)), "doc_id"
        ) == [(1,)]
