"""Selection of spot check locations that cover the most distinct mismatched products.

Uses greedy maximum coverage: each pick is the location that adds the most products. A naive implementation scans all
lots per pick. Since marginal gains never increase, picks can instead come from a shortlist of the largest locations
as long as they beat the *runner-up*, the largest location not shortlisted. One shortlist is usually enough; it is
rebuilt for any branch where the runner-up might win. The result is identical to that of the naive greedy algorithm.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    desc,
    lag,
    row_number,
    size,
    sort_array,
)

from tallyhouse.analytics.recounts import LOCATION_KEY, ROUTE_ORDER
from tallyhouse.operators.series import PRODUCT_KEY
from tallyhouse.plans.scratch import materialize

# A task receives one row per combination of overlapping shortlisted locations: at most 2^17 rows for 17 locations of
# any size. More locations are shortlisted only while the total lot count stays within the same limit.
MAX_UNCHECKED_SHORTLIST_LENGTH = 17
SHORTLISTED_LOTS = 2**MAX_UNCHECKED_SHORTLIST_LENGTH


def select_spot_check_locations(
    lots: DataFrame, max_picks: int = 10, shortlist_length: int = 500
) -> DataFrame:
    """Return each branch's picks and the ``new_products`` each adds, given ``recounts.find_lots_to_recount`` output."""
    selected = _pick_from_shortlist(lots, max_picks, shortlist_length)
    while not (unfinished := _get_unfinished_branches(selected, max_picks)).isEmpty():
        covered = lots.join(selected, LOCATION_KEY, "left_semi").select(*PRODUCT_KEY)
        uncovered = lots.join(unfinished, "branch_cd", "left_semi").join(
            materialize(covered, "seen"), PRODUCT_KEY, "left_anti"
        )
        if uncovered.isEmpty():
            break
        selected = selected.union(
            _pick_from_shortlist(uncovered, max_picks, shortlist_length)
        )
    # Recover the pick order: later picks add fewer products or, on a tie, come later in route order.
    pick_window = Window.partitionBy("branch_cd").orderBy(
        desc("new_products"), *ROUTE_ORDER
    )
    return selected.select(
        "branch_cd",
        row_number().over(pick_window).alias("pick_no"),
        *ROUTE_ORDER,
        "new_products",
        F.sum("new_products").over(pick_window).alias("covered_products"),
    ).where(col("pick_no") <= max_picks)


def _get_unfinished_branches(selected: DataFrame, max_picks: int) -> DataFrame:
    is_finished = (count("*") >= max_picks) | bool_or("saw_all")
    return (
        selected.groupBy("branch_cd")
        .agg(is_finished.alias("is_finished"))
        .where("NOT is_finished")
    )


def _build_shortlist(lots: DataFrame, length: int) -> DataFrame:
    """Return each branch's largest locations and its runner-up, indexed by ``slot`` in route order."""
    rank_window = Window.partitionBy("branch_cd").orderBy(
        desc("new_products"), *ROUTE_ORDER
    )
    rank = col("place")
    cumulative_lots = F.sum("new_products").over(rank_window)
    is_listed = (rank <= length) & (
        (rank <= MAX_UNCHECKED_SHORTLIST_LENGTH) | (cumulative_lots <= SHORTLISTED_LOTS)
    )
    return (
        lots.groupBy(*LOCATION_KEY)
        .agg(count("*").alias("new_products"))
        .withColumn("place", row_number().over(rank_window))
        .where(rank <= length + 1)
        .withColumn("is_listed", is_listed)
        .withColumn("follows_listed", lag("is_listed", default=True).over(rank_window))
        .where("follows_listed")
        .withColumn(
            "slot",
            row_number().over(Window.partitionBy("branch_cd").orderBy(*ROUTE_ORDER))
            - 1,
        )
    )


def _pick_from_shortlist(
    lots: DataFrame, max_picks: int, shortlist_length: int
) -> DataFrame:
    """Return the greedy picks one shortlist guarantees, at least one per branch. ``saw_all`` means no runner-up."""

    def select_greedily(
        locations: pd.DataFrame, overlaps: pd.DataFrame
    ) -> pd.DataFrame:
        """Select one branch's locations. ``overlaps`` counts products per combination of two or more ``slots``."""
        # Sort by route order so that argmax breaks ties in favor of the earliest location.
        locations = locations.sort_values("slot", ignore_index=True)
        gains = locations["new_products"].to_numpy(copy=True)
        selected_gains = {}
        # One row per combination and slot. Rows from the same combination share an index label.
        uncovered = overlaps.explode("slots").astype({"slots": int})
        while len(selected_gains) < max_picks:
            best_slot = gains.argmax()
            if gains[best_slot] == 0 or not locations["is_listed"][best_slot]:
                break
            selected_gains[best_slot] = gains[best_slot]
            newly_covered = uncovered.loc[
                uncovered.index[uncovered["slots"] == best_slot]
            ]
            np.subtract.at(
                gains,
                newly_covered["slots"].to_numpy(),
                newly_covered["count"].to_numpy(),
            )
            gains[best_slot], uncovered = 0, uncovered.drop(newly_covered.index)
        selected = locations.loc[list(selected_gains), LOCATION_KEY]
        return selected.assign(
            new_products=list(selected_gains.values()),
            saw_all=locations["is_listed"].all(),
        )

    shortlist = materialize(_build_shortlist(lots, shortlist_length), "shortlist")
    overlaps = (
        lots.join(shortlist.where("is_listed"), LOCATION_KEY)
        .groupBy(*PRODUCT_KEY)
        .agg(sort_array(collect_list("slot")).alias("slots"))
        .where(size("slots") > 1)
        .groupBy("branch_cd", "slots")
        .count()
    )
    schema = shortlist.select(
        *LOCATION_KEY, "new_products", col("is_listed").alias("saw_all")
    ).schema
    cogrouped = shortlist.groupBy("branch_cd").cogroup(overlaps.groupBy("branch_cd"))
    return materialize(cogrouped.applyInPandas(select_greedily, schema), "picks")
