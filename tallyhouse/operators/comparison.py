"""Compare pairs of snapshots product by product.

"Today" and "yesterday" are the newer and older snapshot of a pair, regardless of date. A product missing from one side
is compared against defaults, duplicate codes produce a Cartesian product of their rows, and null codes never match.
This is equivalent to a full outer join per pair, but a join would shuffle each row twice, once for each pair it belongs
to. Instead, rows are shuffled once by product and matched to adjacent snapshots with window functions.

Skewed product keys are handled separately: their rows are deduplicated with counts and matched by joins that Spark can
split across tasks. Only then does a comparison have a ``copies`` column; see ``plans.copies``.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tallyhouse.functions.accuracy import EXACT_MATCH_SCORE, export_accuracy
from tallyhouse.operators.snapshots import QUANTITIES, build_latest_calendar
from tallyhouse.operators.timeline import Timeline
from tallyhouse.plans.copies import COPIES_COLUMN, collapse_duplicates
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.unions import union_by_name

VALUES = [*QUANTITIES, "accuracy"]
SIDES = ("yesterday", "today")
SIDE_VALUES = [f"{name}_{side}" for name in VALUES for side in SIDES]


def compare_history(history: DataFrame) -> DataFrame:
    """Compare every snapshot with the previous snapshot of the same branch."""
    return compare(Timeline.whole(history))


def compare_latest(history: DataFrame) -> DataFrame:
    """Compare each branch's two latest snapshots."""
    return compare(Timeline.chosen(history, build_latest_calendar(history)))


def compare(timeline: Timeline) -> DataFrame:
    """Score rows with ``export_accuracy`` and compare every snapshot pair in the timeline."""
    return compare_scored(
        replace(timeline, rows=timeline.rows.withColumn("accuracy", export_accuracy()))
    )


def compare_scored(timeline: Timeline) -> DataFrame:
    """Compare every snapshot pair in a timeline whose rows already have an ``accuracy`` column.

    The output has the owner column, ``snapshot_ts``, ``previous_ts`` and ``prod_cd``; the product names ``prod_nm``
    (today) and ``prod_nm_yesterday``; ``SIDE_VALUES``; ``listed_yesterday`` and ``listed_today``; and the columns
    added by ``add_differences``.
    """
    owner = timeline.owner
    skewed_keys = timeline.crowded
    df = timeline.rows.select(
        owner, timeline.snapshot_id, "prod_cd", "prod_nm", *VALUES
    )
    if skewed_keys is None:
        matched = _match_adjacent_snapshots(df, timeline)
    else:
        join_condition = [
            df[name].eqNullSafe(skewed_keys[name]) for name in (owner, "prod_cd")
        ]
        matched = union_by_name(
            _match_adjacent_snapshots(
                df.join(skewed_keys, join_condition, "left_anti"), timeline
            ).withColumn(COPIES_COLUMN, lit(1)),
            _match_by_joins(
                df.join(skewed_keys, join_condition, "left_semi"), timeline
            ),
        )
    return add_differences(_fill_missing_side(matched))


def add_differences(df: DataFrame) -> DataFrame:
    """Derive physical stock and the deltas between snapshots from ``SIDE_VALUES``.

    ``is_changed`` is true if accuracy changed and the book and physical stock deltas differ.
    """
    return (
        df.selectExpr(
            "*",
            "wms_qty_yesterday + waiting_qty_yesterday AS physical_yesterday",
            "wms_qty_today + waiting_qty_today AS physical_today",
            "accuracy_today - accuracy_yesterday AS change",
            "cms_qty_today - cms_qty_yesterday AS cms_diff",
        )
        .selectExpr(
            "*",
            "abs(change) AS change_abs",
            "physical_today - physical_yesterday AS physical_diff",
        )
        .selectExpr("*", "change != 0 AND cms_diff != physical_diff AS is_changed")
    )


def _match_adjacent_snapshots(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Match rows by product to the previous snapshot, and emit a removal row if the next snapshot has no match."""
    product_key = [timeline.owner, "prod_cd"]
    # Lead with a hash: Spark sorts fastest when the 8-byte key prefix is distinct, and product codes share prefixes.
    window = Window.partitionBy(xxhash64(*product_key), *product_key).orderBy(
        "snapshot_no"
    )

    def collect_previous_rows(*columns: str) -> Column:
        return collect_list(when(isnotnull("prod_cd"), struct(*columns))).over(
            window.rangeBetween(-1, -1)
        )

    window_columns = {
        "earlier": collect_previous_rows(*VALUES),
        # Collect names separately so column pruning can skip them when a query does not use them.
        "earlier_names": collect_previous_rows("prod_nm"),
        "later_count": count("prod_cd").over(window.rangeBetween(1, 1)),
    }
    return (
        timeline.dated(df.repartition(*product_key))
        .withColumns(window_columns)
        .withColumn("own", struct(*VALUES))
        .selectExpr("*", "explode(array(false, true)) AS is_removal")
        .where(
            "if(is_removal, next_ts IS NOT NULL AND later_count = 0, previous_ts IS NOT NULL)"
        )
        .selectExpr(
            "*",
            "posexplode_outer(if(is_removal, array(own), earlier)) AS (match_no, yesterday)",
        )
        .selectExpr(
            *product_key,
            "if(is_removal, next_ts, snapshot_ts) AS snapshot_ts",
            "if(is_removal, snapshot_ts, previous_ts) AS previous_ts",
            "if(is_removal, NULL, prod_nm) AS prod_nm",
            "if(is_removal, prod_nm, get(earlier_names, match_no).prod_nm) AS prod_nm_yesterday",
            "if(is_removal, NULL, own) AS today",
            "yesterday",
        )
    )


def _match_by_joins(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Match skewed products across snapshots using an inner join and two anti joins.

    Adaptive query execution can split a skewed key across tasks for these join types, but not for a full outer join.
    """
    product_key = [timeline.owner, "prod_cd"]
    join_key = [*product_key, "snapshot_ts", "previous_ts"]
    deduplicated = materialize(timeline.dated(collapse_duplicates(df)), "crowded-rows")
    deduplicated = deduplicated.withColumn("own", struct(*VALUES))
    today = deduplicated.where("previous_ts IS NOT NULL").selectExpr(
        *join_key, "prod_nm", "own AS today", f"{COPIES_COLUMN} AS copies_today"
    )
    yesterday = deduplicated.where("next_ts IS NOT NULL").selectExpr(
        *product_key,
        "snapshot_ts AS previous_ts",
        "next_ts AS snapshot_ts",
        "prod_nm AS prod_nm_yesterday",
        "own AS yesterday",
        f"{COPIES_COLUMN} AS copies_yesterday",
    )
    matched = union_by_name(
        today.join(yesterday, join_key),
        today.join(yesterday.select(*join_key).distinct(), join_key, "left_anti"),
        yesterday.join(today.select(*join_key).distinct(), join_key, "left_anti"),
    )
    copies = expr("coalesce(copies_today, 1) * coalesce(copies_yesterday, 1)")
    return matched.withColumn(COPIES_COLUMN, copies).drop(
        "copies_today", "copies_yesterday"
    )


def _fill_missing_side(matched: DataFrame) -> DataFrame:
    """Flatten both side structs. A missing side defaults to zero book and physical stock, which is an exact match."""
    defaults = dict.fromkeys(QUANTITIES, 0) | {"accuracy": EXACT_MATCH_SCORE}
    return matched.selectExpr(
        "*",
        *[
            f"coalesce({side}.{name}, {defaults[name]}) AS {name}_{side}"
            for name in VALUES
            for side in SIDES
        ],
        *[f"{side} IS NOT NULL AS listed_{side}" for side in SIDES],
    ).drop(*SIDES)
