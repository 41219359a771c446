"""Write reports and queue notifications from a snapshot comparison, for both branches and depots.

The output directory contains ``reports/<branch or depot>/report_<time>.md`` and ``.csv``, ``page_outbox`` and
``chat_outbox``.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    replace,
    struct,
    substring_index,
    transform,
)

from tallyhouse.functions.accuracy import zero_if_null
from tallyhouse.functions.page_json import body_rows_json
from tallyhouse.functions.text import render_template, empty_if_null
from tallyhouse.functions.times import day_key, exact_stamp, minute_stamp
from tallyhouse.operators import reports
from tallyhouse.operators.comparison import compare
from tallyhouse.operators.drift import (
    SUMMARY_MEASURES,
    filter_changed_rows,
    materialize_changes,
    materialize_changes_with_summary,
)
from tallyhouse.operators.notices import build_chat_alerts, build_page_requests
from tallyhouse.operators.receipts import with_page_urls
from tallyhouse.operators.snapshots import SNAPSHOT_KEY, build_latest_calendar
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.scratch import materialize_with_metrics
from tallyhouse.plans.wide_rows import compute_once, ensure_min_parallelism
from tallyhouse.settings import NotificationChannels, ReportSettings
from tallyhouse.sinks import stored_tables
from tallyhouse.sinks.csv_files import (
    CHANGE_REPORT_HEADERS,
    publish_csv,
    read_published_csv,
)
from tallyhouse.sinks.named_files import publish_text


@dataclass(frozen=True)
class DriftReports:
    """Drift reports for multiple snapshot pairs, materialized so that no output has to recompute the comparison.

    Attributes:
        owner: Name of the column that identifies the branch or depot.
        settings: Report rendering settings.
        changes: The rows with drift, across all pairs.
        summary: One row per pair with its measures and its ``overview``.
        bundles: The report table lines, grouped into chunks; see ``operators.reports``.
    """

    owner: str
    settings: ReportSettings
    changes: DataFrame
    summary: DataFrame
    bundles: DataFrame

    @classmethod
    def build(
        cls,
        comparison: DataFrame,
        pairs: DataFrame,
        owner: str,
        settings: ReportSettings,
    ) -> "DriftReports":
        """Evaluate the comparison once and render a report for each row of ``pairs``, even one with no products."""
        keys = [owner, "snapshot_ts"]
        changes, measures = materialize_changes_with_summary(comparison, keys)
        overviews = reports.render_report_overviews(
            pairs.join(measures, keys, "left").fillna(0, SUMMARY_MEASURES), settings
        )
        summary, metrics = materialize_with_metrics(
            overviews, "summary", most_changes=zero_if_null(F.max("changed"))
        )
        chunks = reports.chunk_lines(
            reports.render_report_lines(changes, keys, settings, **metrics),
            keys,
            settings,
        )
        return cls(owner, settings, changes, summary, chunks)

    @property
    def sheets(self) -> DataFrame:
        """The rendered report text."""
        return reports.build_report_sheets(
            self.summary, self.bundles, [self.owner, "snapshot_ts"]
        )

    def deliver(
        self,
        output_dir: str,
        channels: NotificationChannels,
        page_urls: DataFrame | None = None,
    ) -> None:
        """Save the Markdown and CSV reports and queue notifications. If one step fails, the others still run."""
        report_dir = f"{output_dir}/reports"
        steps = [
            partial(self.save_markdown, report_dir),
            partial(
                save_change_reports, self.changes, self.summary, self.owner, report_dir
            ),
        ]
        if channels.pages:
            steps.append(
                partial(
                    self.queue_pages,
                    channels.parent_page_id,
                    f"{output_dir}/page_outbox",
                )
            )
        if channels.chat:
            outbox_dir = f"{output_dir}/chat_outbox"
            steps.append(
                partial(
                    self.queue_alerts,
                    channels.receiver,
                    channels.report_url,
                    outbox_dir,
                    page_urls,
                )
            )
        run_concurrently(self.summary.sparkSession, *steps)

    def save_markdown(self, report_dir: str) -> None:
        """Write one Markdown file per report, including reports with no changes."""
        file_columns = {
            "file_name": render_template("{name}.md", name=self._name()),
            "text": concat("body", "closing"),
        }
        publish_text(
            self.sheets.withColumns(file_columns), report_dir, order=["line_no"]
        )

    def queue_pages(self, parent_page_id: str, outbox_dir: str) -> None:
        """Queue one request for each report with changes. A table is a single block regardless of its row count.

        Table rows are rendered per chunk, then substituted for the placeholders in the report outline's request.
        """
        title = render_template(
            reports.PAGE_TITLE_TEMPLATE,
            prefix=self.settings.title_prefix,
            day=day_key(col("snapshot_ts")),
        )
        docs = self.summary.withColumns({"doc_id": self._name(), "doc_title": title})
        outlines = docs.where("changed > 0").withColumn(
            "markdown", reports.build_report_outline()
        )
        # Force a sort-merge join: the rendered rows far exceed their size estimate and must not be broadcast.
        requests = build_page_requests(outlines, parent_page_id).join(
            self._rendered_tables().hint("merge"), "doc_id"
        )
        full_payload = aggregate(
            "tables",
            "payload",
            lambda payload, table: replace(payload, table.stand_in, table.rows),
        )
        requests = requests.withColumn("payload", full_payload)
        stored_tables.report_page_outbox(docs.sparkSession, outbox_dir).replace(
            requests, entries=docs
        )

    def queue_alerts(
        self,
        receiver: str,
        report_url: str,
        outbox_dir: str,
        page_urls: DataFrame | None = None,
    ) -> None:
        """Queue an alert for each report with changes. Only the overview is needed, since the digest stops there.

        ``page_urls`` optionally provides one ``page_url`` per ``doc_id``. Other reports link to their Markdown file
        under ``report_url``, or have no link if ``report_url`` is empty.
        """
        docs = self.summary.select(
            self._name().alias("doc_id"),
            col("previous_ts").cast("date").alias("date_from"),
            col("snapshot_ts").cast("date").alias("date_to"),
            col("changed").alias("flagged_count"),
            lit(receiver).alias("receiver"),
            lit(None).cast("string").alias("page_url"),
            col("overview").alias("markdown"),
        )
        linked_docs = docs if page_urls is None else with_page_urls(docs, page_urls)
        if report_url:
            fallback_url = render_template(
                "{url}/{doc_id}.md", url=report_url.rstrip("/")
            )
            linked_docs = linked_docs.withColumn(
                "page_url", coalesce("page_url", fallback_url)
            )
        stored_tables.report_chat_outbox(docs.sparkSession, outbox_dir).replace(
            build_chat_alerts(linked_docs), entries=docs
        )

    def _rendered_tables(self) -> DataFrame:
        """Return each report's ``tables``, each with the JSON for its ``rows`` and their placeholder (``stand_in``)."""
        sources = array(
            render_template(reports.TABLE_HEADER + "{lines}"),
            render_template(reports.TABLE_HEADER + reports.PLACEHOLDER_LINE),
        )
        rendered = compute_once(
            ensure_min_parallelism(self.bundles),
            "json",
            transform(sources, body_rows_json),
        )
        rows = expr("listagg(json[0], ',') WITHIN GROUP (ORDER BY first_rank) AS rows")
        table = struct(rows, expr("first(json[1]) AS stand_in")).alias("table")
        report_chunks = rendered.select(
            self._name().alias("doc_id"), "direction", "first_rank", "json"
        )
        tables = (
            report_chunks.repartition("doc_id")
            .groupBy("doc_id", "direction")
            .agg(table)
        )
        return tables.groupBy("doc_id").agg(collect_list("table").alias("tables"))

    def _name(self) -> Column:
        return render_template(
            "{owner}/report_{stamp}",
            owner=col(self.owner),
            stamp=exact_stamp(col("snapshot_ts")),
        )


def timestamped_name(prefix: str, timestamp: datetime) -> str:
    """Return a CSV report name with a second-precision timestamp suffix."""
    return f"{prefix}_{timestamp:%Y%m%d_%H%M%S}.csv"


def save_change_reports(
    changes: DataFrame,
    pairs: DataFrame,
    owner: str,
    report_dir: str,
    name: str | None = None,
) -> DataFrame:
    """Save each pair's materialized changes as CSV, largest absolute change first, and return each ``file_name``.

    No file is written for a pair without changes, and any file from an earlier run is deleted.
    """
    stem = (
        name.removesuffix(".csv")
        if name
        else render_template("report_{stamp}", stamp=minute_stamp(col("snapshot_ts")))
    )
    file_name = render_template(
        "{owner}/{stem}.csv", owner=col(owner), stem=stem
    ).alias("file_name")
    file_names = pairs.select(owner, file_name)
    rows = filter_changed_rows(changes).select("*", file_name)
    publish_csv(
        rows,
        report_dir,
        CHANGE_REPORT_HEADERS,
        order=[desc("change_abs"), "prod_cd"],
        owned=file_names,
    )
    return file_names


def export_change_reports(
    history: DataFrame, report_dir: str, name: str | None = None
) -> DataFrame:
    """Save the changes between each branch's two latest snapshots as CSV, then read them back and return them.

    Files are named after the snapshot timestamp unless a ``name`` is given, such as one from ``timestamped_name``.
    """
    timeline = Timeline.chosen(history, build_latest_calendar(history))
    file_names = save_change_reports(
        materialize_changes(compare(timeline), SNAPSHOT_KEY),
        timeline.pairs,
        "branch_cd",
        report_dir,
        name,
    )
    return (
        read_published_csv(history.sparkSession, report_dir, CHANGE_REPORT_HEADERS)
        .join(file_names, "file_name")
        .withColumn("prod_cd", empty_if_null("prod_cd"))
        .select(
            "branch_cd",
            substring_index("file_name", "/", -1).alias("report_name"),
            *CHANGE_REPORT_HEADERS,
        )
    )


def save_history_reports(
    history: DataFrame, report_dir: str, settings: ReportSettings
) -> DriftReports:
    """Save a Markdown report for each pair of consecutive snapshots."""
    # The Markdown reports omit product names, so avoid reading that column.
    timeline = Timeline.whole(history.withColumn("prod_nm", lit(None).cast("string")))
    drift_reports = DriftReports.build(
        compare(timeline), timeline.pairs, "branch_cd", settings
    )
    drift_reports.save_markdown(report_dir)
    return drift_reports
