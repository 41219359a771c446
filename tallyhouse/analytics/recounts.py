"""Physical count planning: recount routes, zones to freeze together, and cycle count sampling."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from tallyhouse.functions.accuracy import EXACT_MATCH_SCORE, gap, zero_if_null
from tallyhouse.operators.position import (
    get_eligible_location_lots,
    to_scored_snapshot,
    build_stock_position,
)
from tallyhouse.operators.series import PRODUCT_KEY, aggregate_product_totals
from tallyhouse.operators.snapshots import get_latest_snapshot_rows
from tallyhouse.plans.components import connected_components
from tallyhouse.plans.ranking import add_preceding_totals
from tallyhouse.plans.scratch import materialize
from tallyhouse.settings import DEFAULT_RULES, SiteRules
from tallyhouse.sources.tables import SourceTables

ROUTE_ORDER = ["site_cd", "loc_barcode"]
LOCATION_KEY = ["branch_cd", *ROUTE_ORDER]
# A cycle count samples 1 in N products from each stratum.
SAMPLING_STEPS = MappingProxyType({"matched": 20, "mismatched": 2})


def find_lots_to_recount(
    sources: SourceTables, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Materialize one row per location and currently mismatched product, with the expected quantity."""
    mismatched = (
        to_scored_snapshot(build_stock_position(sources, rules))
        .where(col("accuracy") < EXACT_MATCH_SCORE)
        .groupBy(*PRODUCT_KEY)
        .agg(F.min("accuracy").alias("accuracy"))
    )
    lots = (
        get_eligible_location_lots(
            sources.location_detail, sources.location_type, rules
        )
        .join(materialize(mismatched, "mismatched"), PRODUCT_KEY)
        .groupBy(*LOCATION_KEY, "prod_cd")
        .agg(
            zero_if_null(F.sum("qty")).alias("expected_qty"),
            F.min("accuracy").alias("accuracy"),
        )
    )
    return materialize(lots, "lots")


def build_worklist(lots: DataFrame) -> DataFrame:
    """Return each lot with ``stop_no``, the position of its location on the branch's route."""
    locations = materialize(lots.select(*LOCATION_KEY).distinct(), "locations")
    stops = add_preceding_totals(
        locations, ["branch_cd"], ROUTE_ORDER, {"passed": lit(1)}
    )
    return lots.join(stops, LOCATION_KEY).select(
        *LOCATION_KEY,
        "prod_cd",
        (col("passed") + 1).alias("stop_no"),
        "expected_qty",
        "accuracy",
    )


def assign_recount_zones(lots: DataFrame) -> DataFrame:
    """Group products into connected components by shared location. A zone's ID is its smallest product code."""
    # Linking each product to one anchor per location yields the same components as linking all pairs.
    anchors = materialize(
        lots.groupBy(*LOCATION_KEY).agg(F.min("prod_cd").alias("other")), "anchors"
    )
    edges = lots.join(anchors, LOCATION_KEY).select(
        "branch_cd", col("prod_cd").alias("node"), "other"
    )
    members = materialize(
        edges.groupBy("branch_cd", "node")
        .agg(count_if(col("node") == col("other")).alias("anchored_locations"))
        .join(connected_components(edges, ["branch_cd"]), ["branch_cd", "node"], "left")
        .withColumn("component", coalesce("component", "node")),
        "members",
    )
    zones = members.groupBy("branch_cd", "component").agg(
        F.min("node").alias("zone_id"),
        count("*").alias("zone_products"),
        F.sum("anchored_locations").alias("zone_locations"),
    )
    return members.join(materialize(zones, "zones"), ["branch_cd", "component"]).select(
        "branch_cd",
        col("node").alias("prod_cd"),
        "zone_id",
        "zone_products",
        "zone_locations",
    )


def mark_cycle_count_sample(
    history: DataFrame, seed: int, steps: Mapping[str, int] = SAMPLING_STEPS
) -> DataFrame:
    """Flag an exact-size stratified sample in each branch's latest snapshot.

    Products are sampled in seeded hash order, so the sample is independent of row order and partitioning.
    """
    stratum_cols = ["branch_cd", "stratum"]
    products = materialize(
        aggregate_product_totals(
            get_latest_snapshot_rows(history),
            stratum=when(F.sum(gap()) == 0, "matched").otherwise("mismatched"),
        ),
        "products",
    )
    sampling_step = when(col("stratum") == "matched", steps["matched"]).otherwise(
        steps["mismatched"]
    )
    stratum_sizes = (
        products.groupBy(*stratum_cols)
        .agg(count("*").alias("stratum_size"))
        .withColumn("sample_size", ceil(col("stratum_size") / sampling_step))
    )
    sample_hash = xxhash64(lit(seed), *PRODUCT_KEY)
    ranked = add_preceding_totals(
        products, stratum_cols, [sample_hash, "prod_cd"], {"ahead": lit(1)}
    )
    return ranked.join(materialize(stratum_sizes, "strata"), stratum_cols).select(
        *PRODUCT_KEY,
        "stratum",
        "stratum_size",
        "sample_size",
        (col("stratum_size") / col("sample_size")).alias("sample_weight"),
        (col("ahead") < col("sample_size")).alias("is_drawn"),
    )
