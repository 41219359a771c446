"""Fixed run parameters for the predefined queries."""

from datetime import date, datetime

from tallyhouse.settings import NotificationChannels, ReportSettings

RUN_TIME = datetime(2026, 1, 10, 8, 0)
RUN_DATE = RUN_TIME.date()
PREVIOUS_DATE = date(2026, 1, 9)
MONTH_START = datetime(2026, 1, 1)
PREVIOUS_MONTH_START = datetime(2025, 12, 1)
FIRST_BACKFILL_TIME = datetime(2026, 1, 8, 9, 0)

REPORT_SETTINGS = ReportSettings(generated_at=datetime(2026, 1, 10, 8, 30))
CHANNELS = NotificationChannels(
    pages=True,
    parent_page_id="stock-reports",
    chat=True,
    receiver="stock-team@ops.example",
)
PAGE_DATABASE_ID = "stock-report-db"
SAMPLE_SEED = 1
