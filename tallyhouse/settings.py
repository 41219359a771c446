"""Site-specific codes and flags. Jobs take them as arguments; nothing is read from global state."""

from dataclasses import dataclass
from datetime import datetime

PRODUCT_URL = "https://stock.example/item?code="


@dataclass(frozen=True)
class SiteRules:
    """Codes that determine which stock is included in a position."""

    language: str = "KOR"
    home_company: str = "HQ"
    overseas_company: str = "OVERSEAS"
    home_site: str = "HOME"
    overseas_site: str = "OVERSEAS"
    head_office_branch: int = 0
    adjustment_zone: str = "999000000000"
    trouble_prefix: str = "TROUBLE"


@dataclass(frozen=True)
class ReportSettings:
    """Report rendering settings. The timestamp is explicit so that reruns produce identical text.

    ``lines_per_sheet`` limits the number of table lines held in a single value. It does not affect the output.
    """

    generated_at: datetime
    test_mode: bool = False
    product_url: str = PRODUCT_URL
    lines_per_sheet: int = 1_000

    @property
    def title_prefix(self) -> str:
        """The prefix for report titles, empty unless in test mode."""
        return "[TEST] " if self.test_mode else ""


@dataclass(frozen=True)
class NotificationChannels:
    """Enabled notification channels and recipients for a report run.

    If the report directory is served at ``report_url``, an alert without a known page links to its report there.
    """

    pages: bool = False
    parent_page_id: str = ""
    chat: bool = False
    receiver: str = ""
    report_url: str = ""


DEFAULT_RULES = SiteRules()
NO_CHANNELS = NotificationChannels()
