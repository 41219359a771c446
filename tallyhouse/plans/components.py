"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from tallyhouse.plans.ranking import ROWS_PER_TASK, all_groups_fit_in_task
from tallyhouse.plans.scratch import materialize


def connected_components(
    edges: DataFrame, by: Sequence[str], edges_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Label each connected ``node`` with a representative node as its ``component``. Edges link ``node`` and ``other``.

    Each iteration merges every node into its leader: the node with the lowest hash among itself and its neighbours.
    Reseeding the hash per iteration shrinks any graph by a constant factor, so long chains take O(log n) iterations.
    Adjacency lists are never collected, so a high-degree node only costs a partial minimum per task. Once no group has
    more than ``edges_per_task`` edges left, each group is labelled in memory in a single step.
    """
    edges = materialize(_normalize_edges(edges, by), "edges")
    leader_mappings = []
    while not all_groups_fit_in_task(edges, by, edges_per_task):
        leaders = materialize(
            _choose_leaders(edges, by, seed=len(leader_mappings)), "leaders"
        )
        for endpoint in ("node", "other"):
            relabelled = edges.join(
                leaders.withColumnRenamed("node", endpoint), [*by, endpoint]
            )
            edges = relabelled.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = materialize(_normalize_edges(edges, by), "edges")
        leader_mappings.append(leaders)

    labels = _label_small_graphs(edges, by)
    for leaders in reversed(leader_mappings):
        labels = leaders.join(
            labels.withColumnRenamed("node", "leader"), [*by, "leader"], "left"
        ).select(*by, "node", coalesce("component", "leader").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return edges.where("node != other").select(*by, *endpoints).distinct()


def _choose_leaders(edges: DataFrame, by: Sequence[str], seed: int) -> DataFrame:
    def build_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("id")
        )

    min_endpoint = least(build_sort_key("node"), build_sort_key("other")).alias(
        "lower_end"
    )
    candidates = edges.select(
        *by, min_endpoint, explode(array("node", "other")).alias("node")
    )
    return candidates.groupBy(*by, "node").agg(F.min("lower_end")["id"].alias("leader"))


def _label_small_graphs(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    def label_components(key: tuple, graph: pd.DataFrame) -> pd.DataFrame:
        """Run vectorized union-find: attach each edge's higher root to its lower one and compress paths until stable."""
        codes, nodes = pd.factorize(pd.concat([graph["node"], graph["other"]]))
        endpoints = codes.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            lower, higher = np.sort(root[endpoints], axis=0)
            np.minimum.at(root, higher, lower)
            while (root != root[root]).any():
                root = root[root]
        return pd.DataFrame(
            {**dict(zip(by, key, strict=True)), "node": nodes, "component": nodes[root]}
        )

    return edges.groupBy(*by).applyInPandas(
        label_components, edges.withColumnRenamed("other", "component").schema
    )
