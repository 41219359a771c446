"""Tests for the physical plan properties that determine whether a query scales to 1000x the data."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.times import month_key
from tallyhouse.operators.comparison import compare_latest
from tallyhouse.operators.documents import extract_rich_text_spans
from tallyhouse.queries import documents, drift, files, insights, positions
from tallyhouse.sources.sql_file import DEFAULT_EXTRACT_PATH, run_extract
from tallyhouse.sources.tables import SourceTables, read_history, read_table
from tests.support.effort import executed_plans, get_job_count


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Arguments: hashpartitioning\((.*)\)", plan)
    ]


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


@pytest.mark.parametrize(
    "query",
    [
        drift.drift_summary,
        drift.snapshot_comparison,
        insights.drift_follow_up,
        insights.chronic_drifters,
        insights.mismatch_episodes,
        insights.monthly_stock_statement,
        insights.gap_outliers,
        insights.stock_outflow_forecast,
    ],
)
def test_history_rows_are_shuffled_once(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert [keys for keys in get_shuffle_keys(plan) if "prod_cd" in keys] == [
        ["branch_cd", "prod_cd"]
    ]
    assert not re.search(
        "SortMergeJoin|SinglePartition|CartesianProduct|NestedLoop|Python", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        drift.snapshot_comparison,
        drift.drift_summary,
        drift.current_stock_merge,
        positions.daily_reconciliation_job,
    ],
)
def test_history_is_scanned_once_for_keys_and_once_for_rows(spark, sample_dir, query):
    with executed_plans(spark) as plans:
        query(spark, sample_dir).write.format("noop").save(mode="append")
    assert len(re.findall(r"FileScan .*stock_history\.parquet", "\n".join(plans))) == 2


@pytest.mark.parametrize(
    ("query", "most"),
    [(positions.daily_reconciliation_job, 65), (files.drift_report_job, 40)],
)
def test_daily_jobs_stay_within_spark_job_limit(spark, sample_dir, query, most):
    initial_job_count = get_job_count(spark)
    query(spark, sample_dir).write.format("noop").save(mode="append")
    assert get_job_count(spark) - initial_job_count <= most


def test_position_avoids_skew_prone_full_outer_join(spark, sample_dir, plan_of):
    assert "FullOuter" not in plan_of(positions.stock_position(spark, sample_dir))


def test_summary_prunes_unused_columns(spark, sample_dir, plan_of):
    assert not get_scanned_columns(plan_of(drift.drift_summary(spark, sample_dir))) & {
        "prod_nm",
        "brand_nm",
        "arrived_at",
    }


def test_file_discovery_reads_only_metadata(spark, sample_dir, plan_of):
    plan = plan_of(files.latest_snapshot_files(spark, sample_dir))
    assert get_scanned_columns(plan) == {"file_path", "modified_at"}
    assert "WindowGroupLimit" in plan


def test_position_branch_filter_is_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(
        positions.stock_position(spark, sample_dir).where(
            "comp_cd = 'OVERSEAS' AND branch_cd = 5"
        )
    )
    pushed_filters = dict(re.findall(r"/(\w+)\.parquet\]\nPushedFilters: (.*)", plan))
    assert "EqualTo(branch_cd,5)" in pushed_filters["waiting_moves"]
    assert "EqualTo(comp_cd,OVERSEAS)" in pushed_filters["branch_warehouse"]
    assert "EqualTo(trbl_yn,0)" in pushed_filters["ledger_stock"]
    assert not re.search("CartesianProduct|NestedLoop|Python", plan)


@pytest.mark.parametrize(("company", "branch"), [("HQ", 0), ("OVERSEAS", None)])
def test_bundled_sql_uses_only_equi_joins(spark, sample_dir, plan_of, company, branch):
    extract_df = run_extract(
        DEFAULT_EXTRACT_PATH.read_text("utf-8"),
        SourceTables.read(spark, sample_dir),
        company,
        branch,
    )
    assert not re.search("CartesianProduct|NestedLoop", plan_of(extract_df))


def test_history_partitioned_by_month_uses_partition_pruning(
    spark, sample_dir, tmp_path
):
    history_df = read_history(spark, sample_dir).withColumn(
        "snapshot_month", month_key(col("snapshot_ts"))
    )
    history_df.where("branch_cd = 0").write.partitionBy("snapshot_month").parquet(
        f"{tmp_path}/stock_history.parquet"
    )
    with executed_plans(spark) as plans:
        compare_latest(read_history(spark, str(tmp_path)))
    assert re.search(
        r"PartitionFilters: .*snapshot_month#\d+ = 2026-01", "".join(plans)
    )


def test_document_rendering_uses_no_python_udfs(spark, sample_dir, plan_of):
    assert "Python" not in plan_of(documents.page_block_json(spark, sample_dir))


def test_documents_with_enough_input_files_are_not_shuffled(
    spark, messy_dir, tmp_path, plan_of
):
    read_table(spark, messy_dir, "report_docs").repartition(8).write.parquet(
        f"{tmp_path}/report_docs.parquet"
    )
    assert "Exchange" not in plan_of(
        extract_rich_text_spans(read_table(spark, str(tmp_path), "report_docs"))
    )
