"""Analysis of stock that is silently excluded from the stock position, and the gaps it explains."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, lit, when

from tallyhouse.functions.accuracy import zero_if_null
from tallyhouse.operators import position
from tallyhouse.operators.position import LOCATION_KEY, POSITION_KEY
from tallyhouse.plans.scratch import materialize
from tallyhouse.plans.unions import union_by_name
from tallyhouse.settings import DEFAULT_RULES, SiteRules
from tallyhouse.sources.tables import SourceTables

COUNTED = "counted"


def classify_source_rows(
    sources: SourceTables, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return each ledger, location and pending row once, with any location- or flag-based exclusion ``reason``."""
    warehouse_links = position.get_warehouse_links(sources.branch_warehouse, rules)
    is_unknown = col("is_known").isNull()

    warehouses = warehouse_links.groupBy("whouse_cd").agg(
        bool_or("is_sound").alias("is_sound")
    )
    ledger = sources.ledger_stock.withColumnRenamed("stock_qty", "qty").join(
        warehouses, "whouse_cd", "left"
    )
    ledger_reason = (
        when(col("is_sound").isNull(), "unknown_warehouse")
        .when(~col("is_sound"), "trouble_warehouse")
        .when(~col("trbl_yn").eqNullSafe(0), "flagged")
    )

    locations = _build_key_lookup(
        position.get_eligible_locations(sources.location_type, rules), *LOCATION_KEY
    )
    # Spark can split a skewed location's join partition only if no aggregation shares the join's shuffle.
    lots = sources.location_detail.join(
        materialize(locations, "locations"), LOCATION_KEY, "left"
    )
    lot_reason = when(position.in_adjustment_zone(rules), "adjustment_zone").when(
        is_unknown, "unknown_location"
    )

    branches = _build_key_lookup(warehouse_links, "branch_cd")
    pending_moves = sources.waiting_moves.withColumnRenamed("io_qty", "qty").join(
        branches, "branch_cd", "left"
    )
    return union_by_name(
        _label_with_reason(ledger, "ledger_stock", ledger_reason),
        _label_with_reason(lots, "location_detail", lot_reason),
        _label_with_reason(
            pending_moves, "waiting_moves", when(is_unknown, "unknown_branch")
        ),
    )


def aggregate_by_product(
    classified_rows: DataFrame, listed_products: DataFrame
) -> DataFrame:
    """Aggregate ``classify_source_rows`` output by table, reason and product before joining the product lookup."""
    return (
        classified_rows.groupBy("table_name", "reason", "prod_cd")
        .agg(count("*").alias("row_count"), F.sum("qty").alias("qty"))
        .join(_build_key_lookup(listed_products, "prod_cd"), "prod_cd", "left")
        .withColumn("is_unlisted", col("is_known").isNull())
        .drop("is_known")
    )


def summarize_exclusions(product_totals: DataFrame) -> DataFrame:
    """Roll up ``aggregate_by_product`` output to row count, product count and quantity per table and final reason."""
    return product_totals.groupBy("table_name", _final_reason().alias("reason")).agg(
        F.sum("row_count").alias("row_count"),
        count_distinct("prod_cd").alias("product_count"),
        zero_if_null(F.sum("qty")).alias("qty"),
    )


def get_excluded_rows(
    classified_rows: DataFrame, product_totals: DataFrame
) -> DataFrame:
    """Return excluded rows with their final reason, joining the few unlisted codes instead of all listed ones."""
    unlisted = materialize(
        product_totals.where("is_unlisted").select("prod_cd", "is_unlisted").distinct(),
        "unlisted",
    )
    return (
        classified_rows.join(unlisted, "prod_cd", "left")
        .withColumn("reason", _final_reason())
        .where(col("reason") != COUNTED)
        .drop("is_unlisted")
    )


def explain_gaps(sources: SourceTables, rules: SiteRules = DEFAULT_RULES) -> DataFrame:
    """Check whether adjustment-zone stock explains each shortage, and stock booked as trouble each surplus."""
    adjustment_stock = (
        sources.location_detail.where(position.in_adjustment_zone(rules))
        .groupBy("prod_cd")
        .agg(F.sum("qty").alias("parked_qty"))
    )
    trouble_stock = (
        sources.ledger_stock.join(
            position.get_warehouse_links(sources.branch_warehouse, rules), "whouse_cd"
        )
        .where("NOT (is_sound AND trbl_yn <=> 0)")
        .groupBy(*POSITION_KEY)
        .agg(F.sum("stock_qty").alias("trouble_qty"))
    )
    is_head_office = (col("comp_cd") == rules.home_company) & (
        col("branch_cd") == rules.head_office_branch
    )
    abs_gap = F.abs("gap_qty")
    offset = when(col("gap_qty") < 0, col("parked_qty")).otherwise(col("trouble_qty"))
    verdict = (
        when(offset > abs_gap, "exceeded")
        .when(offset == abs_gap, "explained")
        .when(offset > 0, "partly")
    )
    return (
        position.build_stock_position(sources, rules)
        .selectExpr(
            *POSITION_KEY, "wms_total_qty + waiting_qty - cms_total_qty AS gap_qty"
        )
        .where("gap_qty != 0")
        .join(adjustment_stock, "prod_cd", "left")
        .withColumn("parked_qty", when(is_head_office, col("parked_qty")))
        .join(trouble_stock, POSITION_KEY, "left")
        .fillna(0, ["parked_qty", "trouble_qty"])
        .withColumn("verdict", verdict.otherwise("unexplained"))
    )


def _final_reason() -> Column:
    """Return the final exclusion reason. Unlisted products are excluded regardless of location."""
    return when(
        col("is_unlisted") | col("prod_cd").isNull(), "unlisted_product"
    ).otherwise(col("reason"))


def _build_key_lookup(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.select(*key_cols).distinct().withColumn("is_known", lit(True))


def _label_with_reason(df: DataFrame, table: str, reason: Column) -> DataFrame:
    labelled = df.withColumns(
        {"table_name": lit(table), "reason": reason.otherwise(COUNTED)}
    )
    return labelled.drop("is_known", "is_sound")
