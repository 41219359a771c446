"""Queries on the source tables: stock position, exports, audits and recounts."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import audits, exclusions, recounts, spot_checks
from tallyhouse.jobs import exports
from tallyhouse.jobs.audits import audit_excluded_stock
from tallyhouse.jobs.daily import Mode, run_daily
from tallyhouse.operators import position
from tallyhouse.plans.scratch import new_scratch_path
from tallyhouse.queries.parameters import CHANNELS, REPORT_SETTINGS, RUN_TIME
from tallyhouse.settings import DEFAULT_RULES
from tallyhouse.sources.sql_file import DEFAULT_EXTRACT_PATH
from tallyhouse.sources.tables import SourceTables, read_table, read_tables


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension with Korean product and brand names."""
    return position.product_dimension(
        *read_tables(spark, data_dir, "product_master", "product_lang", "brand_lang")
    )


def book_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ledger stock by company, branch and product, excluding trouble stock."""
    return position.aggregate_book_stock(
        *read_tables(spark, data_dir, "ledger_stock", "branch_warehouse")
    )


def location_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock in known storage locations by site, branch and product."""
    return position.aggregate_location_stock(
        *read_tables(spark, data_dir, "location_detail", "location_type")
    )


def robot_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's balance and net flow in robot storage."""
    return position.get_robot_quantities(read_table(spark, data_dir, "robot_stock"))


def waiting_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pending stock movements by branch and product."""
    return position.aggregate_waiting_stock(
        read_table(spark, data_dir, "waiting_moves")
    )


def stock_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book, warehouse, robot and waiting stock by company, branch and product."""
    return position.build_stock_position(SourceTables.read(spark, data_dir))


def stock_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the head office's scored position as a CSV snapshot and read it back."""
    sources = SourceTables.read(spark, data_dir)
    output_dir = new_scratch_path(spark, "snapshots")
    company = DEFAULT_RULES.home_company
    branch = DEFAULT_RULES.head_office_branch
    return exports.export_branch(sources, company, branch, RUN_TIME, output_dir)


def all_branches_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every branch's scored position to the history table."""
    return exports.export_all_branches(
        SourceTables.read(spark, data_dir), RUN_TIME, new_scratch_path(spark, "history")
    )


def sql_file_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all overseas branches using the configurable SQL file."""
    sources = SourceTables.read(spark, data_dir)
    output_dir = new_scratch_path(spark, "snapshots")
    company = DEFAULT_RULES.overseas_company
    return exports.export_from_sql_file(
        sources, DEFAULT_EXTRACT_PATH, company, None, RUN_TIME, output_dir
    )


def daily_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all branches, report drift against the history, queue notifications and return a summary."""
    sources = SourceTables.read(spark, data_dir)
    history = read_table(spark, data_dir, "stock_history")
    work_dir = new_scratch_path(spark, "daily")
    return run_daily(
        spark,
        Mode.BOTH,
        RUN_TIME,
        work_dir,
        sources,
        history,
        REPORT_SETTINGS,
        CHANNELS,
    )


def source_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the lookup tables, which cause duplicate products or inflated sums."""
    tables = read_tables(spark, data_dir, *audits.EXPECTED_PRIMARY_KEYS)
    return audits.find_duplicate_keys(
        dict(zip(audits.EXPECTED_PRIMARY_KEYS, tables, strict=True))
    )


def excluded_stock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise stock excluded from the position by reason, and persist the excluded rows."""
    return audit_excluded_stock(
        SourceTables.read(spark, data_dir), new_scratch_path(spark, "excluded-stock")
    )


def gaps_explained_by_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stock gaps with the adjustment-zone or trouble stock that may explain them."""
    return exclusions.explain_gaps(SourceTables.read(spark, data_dir))


def recount_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the locations of all mismatched products in walking order."""
    return recounts.build_worklist(
        recounts.find_lots_to_recount(SourceTables.read(spark, data_dir))
    )


def recount_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mismatched products that share locations into zones that must be frozen and counted together."""
    return recounts.assign_recount_zones(
        recounts.find_lots_to_recount(SourceTables.read(spark, data_dir))
    )


def spot_check_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten locations per branch to cover as many distinct mismatched products as possible."""
    return spot_checks.select_spot_check_locations(
        recounts.find_lots_to_recount(SourceTables.read(spark, data_dir))
    )
