"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

Documents with identical shingle sets form an equivalence class, represented by one row. Each class has postings
(``seats``) in the cells of a prefix index (see ``shingles``), and cells too large for one task are partitioned.
A *tile* pairs two partitions, or one partition with itself: it builds an R-tree over the second, probes it with every
set of the first, and verifies the remaining candidates by exact intersection.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import Batches, binary_array, map_batches
from tallyhouse.llm.blocks import BLOCK_BYTES, Blocks, get_block_id
from tallyhouse.llm.corpus import (
    passthrough_columns,
    id_sort_key,
    select_id_and_text,
    unwrap,
    wrap,
)
from tallyhouse.llm.count_tree import CountTree, meets_jaccard_threshold
from tallyhouse.llm.shingles import ShingleSets, profile_documents
from tallyhouse.plans.components import connected_components
from tallyhouse.plans.scratch import materialize

_EDGE_SCHEMA = pa.schema(
    [("node", pa.int64()), ("other", pa.int64()), ("similarity", pa.float64())]
)
_EDGES_PER_BATCH = 50_000


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the similarity join.

    Two documents match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.
    The other settings limit per-task memory and never affect the result. Each partition of a cell holds about
    ``shingles_per_part`` shingles or ``sets_per_part`` sets, whichever limit is reached first.
    """

    width: int = 5
    percent: int = 80
    shingles_per_part: int = 500_000
    sets_per_part: int = 500
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent between 1 and 100")


def find_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``class_id`` and ``kept`` for each document.

    ``component_id`` is the smallest ID in the document's connected component, and ``class_id`` is the smallest ID with
    an identical shingle set. Each component keeps exactly one row, the one with the smallest ID (nulls last). Text
    shorter than the shingle width forms a single shingle. Null or blank text has no shingles and never matches.
    """
    return _find_components(
        Blocks.store(select_id_and_text(docs), settings.block_bytes), settings
    ).drop("row_no")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, unchanged."""
    blocks = Blocks.store(wrap(docs), settings.block_bytes)
    columns = ["text", *passthrough_columns(blocks.rows)]

    def filter_block(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        return block.filter(
            pc.invert(pc.is_in(block["row_no"], duplicates["row_no"]))
        ).select(columns)

    duplicates = (
        _find_components(blocks, settings)
        .where("NOT kept")
        .select(get_block_id("row_no"), "row_no")
    )
    return unwrap(
        blocks.map_with(
            duplicates, filter_block, blocks.rows.select(*columns).schema, columns
        ),
        docs,
    )


def find_similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the mapping from documents to classes.

    The first DataFrame has ``class_id``, ``other_class_id`` (never the smaller of the two) and ``similarity``. The
    second has the ``doc_id`` and ``class_id`` of every document. The pair count is quadratic in the size of a
    near-duplicate cluster, so prefer ``find_near_duplicates`` unless you need the pairs themselves.
    """
    blocks = Blocks.store(select_id_and_text(docs), settings.block_bytes)
    profiles, classes, postings = _build_prefix_index(blocks, settings)
    tiles = _replicate_to_tiles(postings, sequence(lit(0), col("parts") - 1))
    edges = _find_edges(blocks, tiles, settings, all_links=True).distinct()
    for side in ("node", "other"):
        edges = edges.join(
            classes.select(
                col("node").alias(side), col("first.doc_id").alias(f"{side}_id")
            ),
            side,
        )
    ids = array_sort(array("node_id", "other_id"))
    pairs = edges.select(
        ids[0].alias("class_id"), ids[1].alias("other_class_id"), "similarity"
    )
    return pairs, _label_rows(
        profiles, classes.withColumn("keeper", col("first"))
    ).select("doc_id", "class_id")


def _find_components(blocks: Blocks, settings: JoinSettings) -> DataFrame:
    """Compute connected components without an all-pairs comparison of large clusters.

    The first pass compares each partition with itself and its two neighbours, which takes linear time and connects
    nearly all of a near-duplicate cluster. In cells with more than two partitions, a second pass compares every set
    outside the largest component with the entire cell.
    """
    profiles, classes, postings = _build_prefix_index(blocks, settings)
    neighbours = sequence(
        greatest(col("part") - 1, lit(0)), least(col("part") + 1, col("parts") - 1)
    )
    labels = _label_components(
        _find_edges(blocks, _replicate_to_tiles(postings, neighbours), settings)
    )
    remaining = postings.where("parts > 2")
    if not remaining.isEmpty():
        edges = _find_edges(blocks, _plan_remaining_tiles(remaining, labels), settings)
        labels = _label_components(edges.select("node", "other").union(labels))

    labelled = classes.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    canonical_rows = materialize(
        labelled.groupBy("component").agg(F.min("first").alias("keeper")), "keepers"
    )
    return _label_rows(profiles, labelled.join(canonical_rows, "component"))


def _build_prefix_index(
    blocks: Blocks, settings: JoinSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the profile of every row, the classes that have postings, and the postings that can produce a match."""
    profiles = materialize(
        profile_documents(blocks, settings.width, settings.percent), "profiles"
    )
    grouped_by_set = profiles.where(size("seats") > 0).groupBy("set_key", "n_shingles")
    classes = grouped_by_set.agg(
        F.min(id_sort_key("row_no")).alias("first"), first("seats").alias("seats")
    )
    classes = materialize(classes.withColumn("node", col("first.row_no")), "classes")
    postings = classes.select("node", "n_shingles", inline("seats"))

    def can_meet_threshold(other_size_col: str) -> Column:
        return meets_jaccard_threshold(
            col("reach"), col("n_shingles"), col(other_size_col), settings.percent
        )

    # Length filter: the smaller set of a matching pair could also match a set of its own size, so the smallest
    # such set in a cell is a lower bound on the size of any match.
    load = greatest(
        col("n_shingles") / settings.shingles_per_part, lit(1 / settings.sets_per_part)
    )
    postings = postings.withColumn("load", least(load, lit(1.0)).cast("decimal(10, 9)"))
    cells = postings.groupBy("cell").agg(
        count("*").alias("n_seats"),
        F.min(when(can_meet_threshold("n_shingles"), col("n_shingles"))).alias(
            "smallest"
        ),
        _partition_count(F.sum("load")).alias("parts"),
    )
    candidates = postings.join(materialize(cells.where("n_seats > 1"), "cells"), "cell")
    candidates = candidates.where(
        (col("n_shingles") >= col("smallest")) & can_meet_threshold("smallest")
    )
    postings = materialize(
        candidates.select("cell", "node", "reach", "load", "parts"), "seats"
    )
    return (
        profiles,
        classes,
        postings.withColumns(
            {"part": _hash_partition(col("parts")), "component": col("node")}
        ),
    )


def _partition_count(load: Column) -> Column:
    return ceil(load).cast("long")


def _hash_partition(n_partitions: Column) -> Column:
    return pmod(xxhash64("cell", "node"), n_partitions)


def _plan_remaining_tiles(postings: DataFrame, labels: DataFrame) -> DataFrame:
    """Repartition each cell and plan the tiles for the second pass.

    Sets outside the cell's largest (``main``) component fill the first partitions and are compared with every
    partition. The main component fills the remaining ones.
    """
    postings = postings.drop("component").join(labels, "node", "left")
    postings = materialize(
        postings.withColumn("component", coalesce("component", "node")), "seats"
    )
    loads = postings.groupBy("cell", "component").agg(F.sum("load").alias("load"))
    cells = loads.groupBy("cell").agg(
        F.max(struct("load", "component"))["component"].alias("main"),
        _partition_count(F.max("load")).alias("main_parts"),
        _partition_count(F.sum("load") - F.max("load")).alias("straggler_parts"),
    )
    postings = postings.join(
        materialize(cells.where("straggler_parts > 0"), "cells"), "cell"
    )
    is_main = col("component") == col("main")
    n_other = col("straggler_parts")
    n_main = col("main_parts")
    partition = when(is_main, n_other + _hash_partition(n_main)).otherwise(
        _hash_partition(n_other)
    )
    last_target = when(is_main, n_other).otherwise(n_other + n_main) - 1
    return _replicate_to_tiles(
        postings.withColumn("part", partition), sequence(lit(0), last_target)
    )


def _replicate_to_tiles(postings: DataFrame, target_partitions: Column) -> DataFrame:
    """Replicate each posting once per partition of its cell that it must be compared with."""
    replicated = postings.withColumn("partner", explode(target_partitions))
    tile_cols = least("part", "partner").alias("searching"), greatest(
        "part", "partner"
    ).alias("indexed")
    return replicated.select(
        "node", struct("cell", *tile_cols, "part", "reach", "component").alias("tile")
    )


def _find_edges(
    blocks: Blocks, tiles: DataFrame, settings: JoinSettings, all_links: bool = False
) -> DataFrame:
    """Shuffle the shingle sets to their tiles and return the similarity edges found in each tile."""

    def compute_shingles(block: pa.Table, node_tiles: pa.Table) -> pa.Table:
        sets = ShingleSets.of(
            block["text"].take(pc.index_in(node_tiles["node"], block["row_no"])),
            settings.width,
        )
        shingles = binary_array(sets.hashes, sets.bounds * sets.hashes.itemsize).cast(
            pa.binary()
        )
        return node_tiles.select(["node", "tiles"]).append_column("shingles", shingles)

    def search_tiles(batches: Batches) -> Batches:
        edges = []
        for _, tile_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter(*keys)
        ):
            edges += _find_tile_edges(list(tile_rows), settings.percent, all_links)
            if len(edges) >= _EDGES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)
                edges = []
        yield pa.RecordBatch.from_pylist(edges, _EDGE_SCHEMA)

    keys = ["cell", "searching", "indexed"]
    tiles_by_node = tiles.groupBy("node").agg(collect_list("tile").alias("tiles"))
    schema = StructType(list(tiles_by_node.schema)).add("shingles", "binary")
    sets = blocks.map_with(
        tiles_by_node.select(get_block_id("node"), "*"),
        compute_shingles,
        schema,
        ["text"],
    )
    members = (
        sets.select("node", "shingles", inline("tiles"))
        .repartition(*keys)
        .sortWithinPartitions(*keys, "node")
    )
    return map_batches(
        members, search_tiles, "node long, other long, similarity double"
    )


def _find_tile_edges(
    rows: list[dict], threshold_pct: int, all_links: bool
) -> Iterator[dict]:
    """Yield the edges of one tile. Pairs already in the same component are skipped unless ``all_links`` is set."""
    probe_side, build_side = (
        np.array(
            [i for i, row in enumerate(rows) if row["part"] == row[side]], np.int64
        )
        for side in ("searching", "indexed")
    )
    if len(rows) < 2 or not len(build_side):
        return
    sets = [np.frombuffer(row["shingles"], np.uint64) for row in rows]
    components = np.array([row["component"] for row in rows])
    tree = CountTree(
        [sets[i] for i in build_side], [rows[i]["reach"] for i in build_side]
    )
    for probe in probe_side:
        if (components[build_side] == components[probe]).all():
            continue
        candidates = build_side[
            tree.candidates(sets[probe], rows[probe]["reach"], threshold_pct)
        ]
        if rows[probe]["searching"] == rows[probe]["indexed"]:
            candidates = candidates[candidates > probe]
        for candidate in candidates[components[candidates] != components[probe]]:
            if components[candidate] == components[probe]:
                continue
            overlap = len(
                np.intersect1d(sets[probe], sets[candidate], assume_unique=True)
            )
            if meets_jaccard_threshold(
                overlap, len(sets[probe]), len(sets[candidate]), threshold_pct
            ):
                endpoints = sorted([rows[probe]["node"], rows[candidate]["node"]])
                union_size = len(sets[probe]) + len(sets[candidate]) - overlap
                yield {
                    "node": endpoints[0],
                    "other": endpoints[1],
                    "similarity": overlap / union_size,
                }
                if not all_links:
                    components[components == components[candidate]] = components[probe]


def _label_components(edges: DataFrame) -> DataFrame:
    labels = connected_components(
        edges.select(lit(0).alias("graph"), "node", "other"), ["graph"]
    )
    return materialize(labels.select("node", "component"), "components")


def _label_rows(profiles: DataFrame, classes: DataFrame) -> DataFrame:
    """Label each row using the ``first`` and ``keeper`` rows of its class. Rows without postings are singletons."""
    indexed = profiles.where(size("seats") > 0).join(
        classes.select("set_key", "first", "keeper"), "set_key"
    )
    singletons = profiles.where(size("seats") == 0).withColumns(
        dict.fromkeys(["first", "keeper"], id_sort_key("row_no"))
    )
    return indexed.unionByName(singletons).select(
        "row_no",
        "doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("first.doc_id").alias("class_id"),
        (col("keeper.row_no") == col("row_no")).alias("kept"),
    )
