"""Tests for the models: exact labels, accuracy on held-out days, and no leakage of future data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.times import timestamp_ntz_lit
from tallyhouse.models import causes, effects, next_snapshot, outflow, profiles
from tallyhouse.models.logistic import fit_logistic_regression
from tallyhouse.queries import insights
from tallyhouse.queries.parameters import MONTH_START
from tallyhouse.queries.sql import load_statement
from tallyhouse.sources.tables import read_history
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_tuples,
)
from tests.support.tables import day, history, make_stock_row


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_roc_auc(labels: pd.Series, probabilities: pd.Series) -> float:
    positives = labels.sum()
    return (probabilities.rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.mark.parametrize(
    ("query", "cases", "label", "chance", "least_area"),
    [
        (insights.drift_risk_model, "drift_risk_cases", "drifted", "risk", 0.62),
        (
            insights.mismatch_recovery_model,
            "mismatch_recovery_cases",
            "cleared",
            "clear_chance",
            0.7,
        ),
    ],
)
def test_next_snapshot_models(
    spark, data_dir, sample_dir, query, cases, label, chance, least_area
):
    predictions_df = query(spark, data_dir)
    assert_matches_sql(predictions_df.drop(chance), load_statement(cases), data_dir)
    pdf = to_pandas(predictions_df)
    assert pdf[chance].between(0, 1).all()
    if data_dir == sample_dir:
        held_out = pdf.dropna()
        assert compute_roc_auc(held_out[label], held_out[chance]) >= least_area
        assert held_out[chance].mean() == pytest.approx(held_out[label].mean(), rel=0.3)


@pytest.mark.parametrize(
    "model", [next_snapshot.drift_risk, next_snapshot.mismatch_recovery]
)
def test_predictions_do_not_leak_future_data(spark, messy_dir, model):
    history_df = read_history(spark, messy_dir)
    within_cutoff = col("snapshot_ts") <= timestamp_ntz_lit(day(2))
    full_df = model(history_df, MONTH_START).drop("drifted", "cleared")
    truncated_df = model(history_df.where(within_cutoff), MONTH_START).drop(
        "drifted", "cleared"
    )
    expected = {row[:-1]: row[-1] for row in collect_tuples(truncated_df)}
    assert expected
    assert {
        row[:-1]: row[-1] for row in collect_tuples(full_df.where(within_cutoff))
    } == pytest.approx(expected)


def test_risk_defaults_to_half_without_training_data(spark):
    assert collect_tuples(
        next_snapshot.drift_risk(
            history(spark, make_stock_row(1, "A", 1, 1)), MONTH_START
        ),
        "risk",
    ) == [(0.5,)]


def test_outflow_forecast(spark, data_dir, sample_dir):
    forecast_df = insights.stock_outflow_forecast(spark, data_dir)
    assert_matches_sql(
        forecast_df.drop("forecast_outflow"),
        load_statement("first_week_outflow"),
        data_dir,
    )
    pdf = to_pandas(forecast_df)
    assert pdf.forecast_outflow.between(0, np.inf, inclusive="left").all()
    if data_dir == sample_dir:
        assert (
            np.log1p(pdf.forecast_outflow) - np.log1p(pdf.actual_outflow)
        ).abs().mean() <= 0.5


def test_forecast_tracks_demand_and_accounts_for_duplicate_rows(spark):
    steady_rows = [
        make_stock_row(day_no, code, 100 - 2 * day_no, 0)
        for day_no in range(-9, 1)
        for code in ("plain", "once", "now")
    ]
    duplicate_rows = [
        make_stock_row(-5, "once", 110, 0),
        make_stock_row(0, "now", 100, 0),
    ]
    history_df = history(
        spark,
        *steady_rows,
        *duplicate_rows,
        make_stock_row(0, "new", 5, 5),
        make_stock_row(1, "plain", 0, 0),
    )
    for input_df in (
        history_df,
        history_df.where(col("snapshot_ts") < timestamp_ntz_lit(MONTH_START)),
    ):
        forecast = dict(
            collect_tuples(
                outflow.forecast_outflow(input_df, MONTH_START),
                "prod_cd",
                "forecast_outflow",
            )
        )
        assert forecast == pytest.approx(
            {"plain": 14, "once": 14, "now": 114, "new": 0}
        )


def test_effects_match_closed_form_ridge_solution(spark, data_dir):
    scored = connect_duckdb(data_dir).sql(load_statement("scored_history"))
    aggregates = scored.aggregate(
        "branch_cd::VARCHAR, prod_cd, count(*), sum(accuracy)"
    )
    actual = collect_tuples(insights.branch_product_effects(spark, data_dir))
    index_by_level = {
        (factor, code): i for i, (factor, code, _, _) in enumerate(actual)
    }
    counts = np.zeros((len(actual), len(actual)))
    totals = np.zeros(len(actual))
    for branch, code, row_count, total in aggregates.fetchall():
        indices = [index_by_level["branch", branch], index_by_level["product", code]]
        counts[np.ix_(indices, indices)] += row_count
        totals[indices] += total
    expected = np.linalg.solve(
        counts + np.diag([50 * (row[0] == "product") for row in actual]), totals
    )
    assert [row[2] for row in actual] == counts.diagonal().tolist()
    assert [row[3] for row in actual] == pytest.approx(expected, abs=0.002)


def test_effects_scale_to_high_branch_cardinality(spark):
    quantities = "4D AS cms_qty", "double(1 + id % 4) AS wms_qty", "0D AS waiting_qty"
    history_df = spark.range(100_001).selectExpr(
        "id AS branch_cd", "string(id) AS prod_cd", *quantities
    )
    branch_effects_df = effects.fit_branch_and_product_effects(history_df).where(
        "factor = 'branch'"
    )
    assert (
        branch_effects_df.where(
            "abs(effect - 25 * (1 + int(factor_cd) % 4)) < 0.001"
        ).count()
        == 100_001
    )


def test_profile_clusters(spark, data_dir):
    clustered_df = insights.mismatch_profile_clusters(spark, data_dir)
    assert_matches_sql(
        clustered_df.drop("cluster_no"), load_statement("mismatch_profiles"), data_dir
    )
    pdf = to_pandas(clustered_df)
    features = pdf[profiles.PROFILE_FEATURES]
    assert set(pdf.cluster_no) == set(range(5))
    assert pdf.groupby(profiles.PROFILE_FEATURES).cluster_no.nunique().max() == 1
    cluster_residuals = features - features.groupby(pdf.cluster_no).transform("mean")
    global_residuals = features - features.mean()
    assert (
        np.square(cluster_residuals).to_numpy().sum()
        <= 0.4 * np.square(global_residuals).to_numpy().sum()
    )


def test_fewer_profiles_than_clusters(spark):
    history_df = history(
        spark,
        make_stock_row(1, "A", 1, 1),
        make_stock_row(1, "B", 1, 1),
        make_stock_row(1, "C", 2, 1),
    )
    assert dict(
        collect_tuples(profiles.cluster_profiles(history_df), "prod_cd", "cluster_no")
    ) == {"A": 0, "B": 0, "C": 1}


def test_every_drifted_product_gets_one_cause(spark, data_dir):
    causes_df = insights.drift_root_cause_model(spark, data_dir)
    drifted = (
        connect_duckdb(data_dir)
        .sql(load_statement("drift_history"))
        .select("branch_cd, snapshot_ts, prod_cd")
        .distinct()
    )
    assert_same_rows(
        causes_df.select("branch_cd", "snapshot_ts", "prod_cd"), drifted.fetchall()
    )
    assert {cause for (cause,) in collect_tuples(causes_df, "cause")} <= set(
        causes.CAUSES
    )
    assert causes_df.where(
        "basis = 'rule' AND (confidence IS NOT NULL OR cause != hindsight_cause)"
    ).isEmpty()


def test_predicted_causes_generalize_to_held_out_days(spark, sample_dir):
    causes_df = insights.drift_root_cause_model(spark, sample_dir)
    held_out = to_pandas(causes_df.where("basis = 'forecast' AND is_held_out")).dropna()
    agreement = (held_out.cause == held_out.hindsight_cause).mean()
    assert agreement == pytest.approx(held_out.held_out_agreement.mean())
    assert agreement == pytest.approx(held_out.confidence.mean(), abs=0.1)
    assert agreement > held_out.hindsight_cause.value_counts(normalize=True).max()


def test_causes_do_not_leak_future_data(spark, messy_dir):
    history_df = read_history(spark, messy_dir)
    within_cutoff = col("snapshot_ts") <= timestamp_ntz_lit(day(2))
    full_df, truncated_df = (
        causes.predict_drift_causes(df, MONTH_START)
        for df in (history_df, history_df.where(within_cutoff))
    )
    hindsight_columns = ["held_out_agreement", "hindsight_cause"]
    assert_same_rows(
        full_df.where(within_cutoff).drop(*hindsight_columns),
        truncated_df.drop(*hindsight_columns),
    )


def test_predicts_latest_day_causes_from_earlier_examples(spark):
    # (book, warehouse) quantities for each cause on the event day and the day after. Both start at 100.
    scenarios = {
        causes.UNPOSTED: [(90, 100), (90, 90)],
        causes.COUNT: [(100, 95), (100, 95)],
        causes.SYNC: [(1000, 100), (100, 100)],
        causes.RETURN: [(100, 103), (103, 103)],
    }
    rows = []
    for cause, (event, follow_up) in scenarios.items():
        for code in (f"{cause} {i}" for i in range(6)):
            rows += [
                make_stock_row(1, code, 100, 100),
                make_stock_row(2, code, *event),
                make_stock_row(3, code, *follow_up),
                make_stock_row(4, code, *follow_up),
            ]
        rows += [
            *(make_stock_row(day_no, cause, 100, 100) for day_no in (1, 2, 3)),
            make_stock_row(4, cause, *event),
        ]
    held_out_df = causes.predict_drift_causes(history(spark, *rows), day(4)).where(
        "is_held_out"
    )
    # A small book-only change or a small stock increase is classified by rule, without a follow-up snapshot.
    confidence = {
        causes.UNPOSTED: None,
        causes.COUNT: 0.7,
        causes.SYNC: 0.7,
        causes.RETURN: None,
    }
    expected = [(cause, cause, confidence[cause]) for cause in scenarios]
    assert_same_rows(held_out_df.select("prod_cd", "cause", "confidence"), expected)


def test_probabilities_distinguish_close_feature_values(spark):
    training_df = spark.range(100).selectExpr(
        "id / 100 AS share", "int(id % 10 < id div 10) AS label"
    )
    probabilities = [
        p
        for _, p in sorted(
            collect_tuples(
                training_df,
                "share",
                fit_logistic_regression(training_df, "label", ["share"]),
            )
        )
    ]
    assert probabilities == sorted(set(probabilities))
