"""Tests comparing recount zones, spot checks and cycle count samples with brute-force references."""

import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql.functions import rand

from tallyhouse.analytics import spot_checks
from tallyhouse.analytics.recounts import mark_cycle_count_sample
from tallyhouse.queries import insights, positions
from tallyhouse.queries.sql import load_statement
from tallyhouse.sources.tables import read_history
from tests.support.compare import assert_same_rows, connect_duckdb, collect_tuples
from tests.support.plain_graphs import greedy_max_coverage, merge_overlapping_groups
from tests.support.tables import create_df

LOTS_SCHEMA = "branch_cd bigint, site_cd string, loc_barcode string, prod_cd string"


def group_products_by_location(lots: list[tuple]) -> dict[int, dict[tuple, set]]:
    branches = defaultdict(lambda: defaultdict(set))
    for branch, site, barcode, code in lots:
        branches[branch][site, barcode].add(code)
    return branches


def reference_picks(lots: list[tuple], max_picks: int = 10) -> list[tuple]:
    return [
        (branch, *pick)
        for branch, locations in group_products_by_location(lots).items()
        for pick in greedy_max_coverage(locations, max_picks)
    ]


@pytest.fixture(scope="module")
def worklist(data_dir) -> list[tuple]:
    relation = connect_duckdb(data_dir).sql(load_statement("recount_worklist"))
    return relation.select("branch_cd, site_cd, loc_barcode, prod_cd").fetchall()


def test_zones(spark, data_dir, worklist):
    expected = [
        (
            branch,
            code,
            min(zone),
            len(zone),
            sum(products <= zone for products in locations.values()),
        )
        for branch, locations in group_products_by_location(worklist).items()
        for zone in merge_overlapping_groups(locations.values())
        for code in zone
    ]
    assert_same_rows(positions.recount_zones(spark, data_dir), expected)


def test_spot_checks(spark, data_dir, worklist):
    assert_same_rows(
        positions.spot_check_locations(spark, data_dir), reference_picks(worklist)
    )


@pytest.mark.parametrize(("length", "lots_limit"), [(3, 10_000), (500, 0)])
def test_spot_checks_match_reference_when_shortlist_is_exhausted(
    spark, monkeypatch, length, lots_limit
):
    monkeypatch.setattr(spot_checks, "SHORTLISTED_LOTS", lots_limit)
    rng = Random(2)
    random_lots = {
        (0, rng.choice("ab"), f"L{rng.randint(0, 30)}", f"P{rng.randint(0, 60)}")
        for _ in range(400)
    }
    overlapping_lots = [(1, "a", f"L{i}", code) for i in range(30) for code in "XY"]
    lots = [
        *sorted(random_lots),
        *overlapping_lots,
        (1, "b", "last", "Z"),
        (2, "a", "only", "X"),
    ]
    assert_same_rows(
        spot_checks.select_spot_check_locations(
            create_df(spark, LOTS_SCHEMA, lots), 6, length
        ),
        reference_picks(lots, 6),
    )


def test_stratified_sample_has_exact_sizes_and_no_product_code_bias(spark, data_dir):
    sample = insights.cycle_count_sample(spark, data_dir).toArrow().to_pandas()
    products = connect_duckdb(data_dir).sql(
        "SELECT branch_cd, prod_cd, if(sum(coalesce(wms_qty, 0) + waiting_qty - cms_qty) = 0, 'matched', 'mismatched') "
        "FROM (FROM stock_history QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY branch_cd)) GROUP BY ALL"
    )
    assert sorted(
        zip(sample.branch_cd, sample.prod_cd, sample.stratum, strict=True)
    ) == sorted(products.fetchall())
    strata = sample.groupby(["branch_cd", "stratum"])
    for (_, stratum), rows in strata:
        expected_size = math.ceil(len(rows) / (20 if stratum == "matched" else 2))
        assert rows.is_drawn.sum() == expected_size
        reported_stats = set(
            zip(rows.stratum_size, rows.sample_size, rows.sample_weight, strict=True)
        )
        assert reported_stats == {(len(rows), expected_size, len(rows) / expected_size)}
    percentile_ranks = ((strata.prod_cd.rank() - 0.5) / sample.stratum_size)[
        sample.is_drawn
    ]
    assert abs(percentile_ranks.mean() - 0.5) <= 1.2 / math.sqrt(len(percentile_ranks))


def test_sample_depends_on_seed_not_row_order(spark, sample_dir):
    def collect_sampled_keys(df, seed: int) -> set[tuple]:
        return set(
            collect_tuples(
                mark_cycle_count_sample(df, seed).where("is_drawn"),
                "branch_cd",
                "prod_cd",
            )
        )

    history_df = read_history(spark, sample_dir)
    assert (
        collect_sampled_keys(history_df.repartition(3).sortWithinPartitions(rand(1)), 1)
        == collect_sampled_keys(history_df, 1)
        != collect_sampled_keys(history_df, 2)
    )
