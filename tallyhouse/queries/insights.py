"""Queries that look for trends, patterns and likely root causes in the snapshot history."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import (
    audits,
    corrections,
    drift_patterns,
    mismatches,
    movements,
    recounts,
    trends,
)
from tallyhouse.models import causes, effects, next_snapshot, outflow, profiles
from tallyhouse.operators.comparison import compare_history
from tallyhouse.queries.parameters import MONTH_START, SAMPLE_SEED
from tallyhouse.sources.tables import read_history


def export_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing, late and unusually small exports per branch and day."""
    return audits.summarize_export_health(read_history(spark, data_dir))


def accuracy_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, shortage and surplus per snapshot, with a seven-day moving average."""
    return trends.compute_accuracy_trend(read_history(spark, data_dir))


def accuracy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accuracy by month, company, branch and brand, with subtotals."""
    return trends.compute_accuracy_rollup(read_history(spark, data_dir))


def accuracy_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count product transitions between accuracy bands across consecutive snapshots."""
    return trends.count_band_transitions(read_history(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of gap size per branch and month."""
    return trends.estimate_gap_quantiles(read_history(spark, data_dir))


def approx_mismatched_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of stocked and mismatched products over a rolling 28-day window."""
    return trends.estimate_rolling_product_counts(read_history(spark, data_dir))


def chronic_drifters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's top 20 products by drift frequency."""
    return drift_patterns.chronic_drifters(
        compare_history(read_history(spark, data_dir))
    )


def unreported_gap_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gap changes that go unreported because the accuracy score did not change."""
    return drift_patterns.unreported_gap_moves(
        compare_history(read_history(spark, data_dir))
    )


def drift_by_moving_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each branch's monthly drift by which stock quantity changed."""
    return drift_patterns.drift_by_moving_side(
        compare_history(read_history(spark, data_dir))
    )


def drift_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each reported accuracy drop was resolved by the next snapshot."""
    return drift_patterns.track_accuracy_drops(
        compare_history(read_history(spark, data_dir))
    )


def mismatch_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each period in which a product's book and physical stock differed, along with its outcome."""
    return mismatches.find_mismatch_episodes(read_history(spark, data_dir))


def stuck_waiting_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending stock movements that have not changed for a week."""
    return mismatches.find_stale_pending_stock(read_history(spark, data_dir))


def cross_branch_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with a shortage at some branches and a surplus at others."""
    return mismatches.find_cross_branch_offsets(read_history(spark, data_dir))


def swapped_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of same-brand products that were likely swapped during picking."""
    return mismatches.find_swapped_products(read_history(spark, data_dir))


def gap_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps that are outliers relative to the product's own history."""
    return mismatches.find_gap_outliers(read_history(spark, data_dir))


def adjustment_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose book stock adjustments for gaps that have not changed for a week."""
    return corrections.propose_adjustments(read_history(spark, data_dir))


def transfer_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose book transfers that offset a product's shortages against its surpluses within the same company."""
    return corrections.propose_transfers(read_history(spark, data_dir))


def assortment_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute assortment churn per snapshot: new, returning and removed products."""
    return movements.compute_assortment_churn(read_history(spark, data_dir))


def monthly_stock_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly roll-forward of each product's book stock."""
    return movements.build_monthly_statement(read_history(spark, data_dir))


def abc_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ABC class by outflow, along with its accuracy."""
    return movements.assign_abc_classes(read_history(spark, data_dir))


def cycle_count_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible cycle count sample, weighted towards mismatched products."""
    return recounts.mark_cycle_count_sample(read_history(spark, data_dir), SAMPLE_SEED)


def branch_product_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose accuracy into a baseline per branch and an effect per product."""
    return effects.fit_branch_and_product_effects(read_history(spark, data_dir))


def drift_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a gap in the next snapshot for this month's products with matching stock."""
    return next_snapshot.drift_risk(read_history(spark, data_dir), MONTH_START)


def mismatch_recovery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each of this month's mismatches is resolved by the next snapshot."""
    return next_snapshot.mismatch_recovery(read_history(spark, data_dir), MONTH_START)


def stock_outflow_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's outflow for the first week of the month from the preceding weeks."""
    return (
        outflow.forecast_outflow(read_history(spark, data_dir), MONTH_START)
        .where("is_observed")
        .drop("is_observed")
    )


def mismatch_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into five clusters by mismatch profile."""
    return profiles.cluster_profiles(read_history(spark, data_dir))


def drift_root_cause_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the root cause of each product's drift, training on earlier months and evaluating on the current one."""
    return causes.predict_drift_causes(read_history(spark, data_dir), MONTH_START)
