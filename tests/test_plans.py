"""Tests for the plan helpers, with thresholds low enough to exercise the code paths for very large groups."""

import itertools
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array, spark_partition_id

from tallyhouse.folders import Folder
from tallyhouse.plans.components import connected_components
from tallyhouse.plans.copies import expand_duplicates, find_hot_keys
from tallyhouse.plans.parallel import run_concurrently
from tallyhouse.plans.ranking import add_preceding_totals
from tallyhouse.plans.scratch import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.plain_graphs import merge_overlapping_groups
from tests.support.tables import create_df


@pytest.mark.parametrize("rows_per_task", [10, 10_000])
@pytest.mark.parametrize("share_ties", [False, True])
def test_preceding_totals(spark, small_partitions, rows_per_task, share_ties):
    rng = Random(3)
    rows = [
        (rng.choice("aaab"), rng.randint(0, 20) if share_ties else i, i % 7)
        for i in range(300)
    ]
    df = create_df(spark, "owner string, score bigint, weight bigint", rows)
    weights = {"ahead": col("weight")}
    result_df = add_preceding_totals(
        df, ["owner"], [-col("score")], weights, share_ties, rows_per_task
    )
    assert_same_rows(
        result_df,
        [
            (*row, sum(w for o, s, w in rows if o == row[0] and s > row[1]))
            for row in rows
        ],
    )


@pytest.mark.parametrize("groups", [1, 400])
def test_ranking_partition_count_scales_with_row_count(spark, groups):
    df = spark.range(2000).withColumn("owner", col("id") % groups)
    result_df = add_preceding_totals(
        df, ["owner"], ["id"], {"ahead": lit(1)}, rows_per_task=100
    )
    partitions = result_df.select("id", "ahead").rdd.map(tuple).glom().collect()
    assert sorted(itertools.chain(*partitions)) == [
        (i, i // groups) for i in range(2000)
    ]
    assert len(partitions) == 20


def test_preceding_totals_on_empty_input(spark):
    empty_df = materialize(create_df(spark, "owner string, score bigint", []), "scores")
    assert (
        collect_tuples(
            add_preceding_totals(empty_df, ["owner"], ["score"], {"ahead": lit(1)})
        )
        == []
    )


@pytest.mark.parametrize("edges_per_task", [15, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_task):
    rng = Random(5)
    graphs = {
        "chain": list(itertools.pairwise(rng.sample(range(200), 200))),
        "hub": [(7, node) for node in range(100)],
        "random": [tuple(rng.sample(range(150), 2)) for _ in range(80)] * 2,
    }
    edges_df = create_df(
        spark,
        "graph string, node bigint, other bigint",
        [(n, *e) for n in graphs for e in graphs[n]],
    )
    labels_df = connected_components(edges_df, ["graph"], edges_per_task)
    components_df = labels_df.groupBy("graph", "component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    expected = [
        (name, sorted(group))
        for name, edges in graphs.items()
        for group in merge_overlapping_groups(edges)
    ]
    assert sorted(collect_tuples(components_df, "graph", "nodes")) == sorted(expected)


def test_find_hot_keys_returns_only_skewed_keys(spark):
    df = spark.range(100_000).selectExpr("if(id < 2000, -1, id div 2) AS key")
    assert collect_tuples(find_hot_keys(df, ["key"])) == [(-1,)]


def test_large_duplicate_count_expands_across_partitions(spark):
    counts_df = create_df(
        spark, "number bigint, copies bigint", [(1, 35_000), (35_001, 1)]
    )
    expanded = collect_tuples(
        expand_duplicates(counts_df, count_up="number").select(
            "number", spark_partition_id()
        )
    )
    assert sorted(number for number, _ in expanded) == list(range(1, 35_002))
    assert (
        len({partition_id for number, partition_id in expanded if number <= 35_000}) > 1
    )


def test_failing_step_does_not_cancel_concurrent_steps(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope(spark):
        scope_dir = Path(
            Folder(spark, new_scratch_path(spark, "any")).absolute_path
        ).parent
        assert materialize(spark.range(5), "inner").count() == 5
        assert scope_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert len(list(scope_dir.glob("inner-*"))) == 1
    assert not scope_dir.exists()
    assert outer_df.count() == 3


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(cluster_session)
