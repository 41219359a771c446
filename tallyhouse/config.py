"""A site's settings file; see ``site.example.toml``."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from pathlib import Path
from typing import Any

from tallyhouse.settings import (
    DEFAULT_RULES,
    NO_CHANNELS,
    NotificationChannels,
    ReportSettings,
    SiteRules,
)
from tallyhouse.sources.database import Database

PASSWORD_ENV_VAR = "TALLYHOUSE_DB_PASSWORD"
_DEFAULT_REPORT_SETTINGS = ReportSettings(generated_at=datetime.min)


@dataclass(frozen=True)
class SiteConfig:
    """Site configuration, with one attribute per section of the config file."""

    rules: SiteRules = DEFAULT_RULES
    channels: NotificationChannels = NO_CHANNELS
    database: Database | None = None
    extracts: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    report: ReportSettings = _DEFAULT_REPORT_SETTINGS

    @classmethod
    def load(cls, path: Path) -> "SiteConfig":
        """Load a TOML file, raising on unknown sections or keys. The database password comes from the environment."""
        sections = tomllib.loads(path.read_text(encoding="utf-8"))
        if "database" in sections:
            db_factory = Database if "url" in sections["database"] else Database.at
            sections["database"] = db_factory(
                **sections["database"], password=os.environ.get(PASSWORD_ENV_VAR, "")
            )
        sections["rules"] = SiteRules(**sections.get("rules", {}))
        sections["channels"] = NotificationChannels(**sections.get("channels", {}))
        sections["report"] = replace(
            _DEFAULT_REPORT_SETTINGS, **sections.get("report", {})
        )
        return cls(**sections)

    def report_settings(self, generated_at: datetime) -> ReportSettings:
        """Return the report settings for a run at ``generated_at``."""
        return replace(self.report, generated_at=generated_at)

    def require_database(self) -> Database:
        """Return the configured database, or raise ``ValueError`` if there is none."""
        if self.database is None:
            raise ValueError("The settings file has no [database] section.")
        return self.database
