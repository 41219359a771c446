"""Audit jobs that write their findings to a table for manual review."""

from pyspark.sql import DataFrame

from tallyhouse.analytics.exclusions import (
    summarize_exclusions,
    classify_source_rows,
    aggregate_by_product,
    get_excluded_rows,
)
from tallyhouse.operators.position import get_listed_products
from tallyhouse.plans.scratch import materialize
from tallyhouse.settings import DEFAULT_RULES, SiteRules
from tallyhouse.sinks import stored_tables
from tallyhouse.sources.tables import SourceTables


def audit_excluded_stock(
    sources: SourceTables, table_dir: str, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Write the source rows excluded from all stock positions, with their reasons, and return the totals per reason."""
    classified = classify_source_rows(sources, rules)
    per_product = materialize(
        aggregate_by_product(classified, get_listed_products(sources, rules)),
        "products",
    )
    stored_tables.excluded_stock(classified.sparkSession, table_dir).replace(
        get_excluded_rows(classified, per_product)
    )
    return summarize_exclusions(per_product)
