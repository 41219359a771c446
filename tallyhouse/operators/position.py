"""Compute the stock position: book, warehouse, robot and waiting stock per company, branch and product.

The source tables have no primary keys. Duplicate rows fan out in joins, as they do in the operational database;
``analytics.audits`` reports where this happens.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.accuracy import export_accuracy, zero_if_null
from tallyhouse.plans.unions import union_by_name
from tallyhouse.settings import DEFAULT_RULES, SiteRules
from tallyhouse.sources.tables import SourceTables

POSITION_KEY = ["comp_cd", "branch_cd", "prod_cd"]
# The barcode comes first because Spark sorts fastest on a high-cardinality leading column.
LOCATION_KEY = ["loc_barcode", "site_cd"]
POSITION_COLUMNS = [
    *POSITION_KEY,
    "prod_nm",
    "brand_nm",
    "prod_use_yn",
    "cms_total_qty",
    "wms_total_qty",
    "agv1_qty",
    "agv4_qty",
    "loc_qty",
    "waiting_qty",
    "has_waiting_qty",
]


def product_dimension(
    product_master: DataFrame,
    product_lang: DataFrame,
    brand_lang: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Join products to their product and brand names in the site's language, dropping those that lack either."""
    is_site_language = col("lang_cd") == rules.language
    return (
        product_master.join(brand_lang.where(is_site_language), "brand_cd")
        .join(product_lang.where(is_site_language), "prod_cd")
        .select("prod_cd", "prod_nm", "brand_nm", col("use_yn").alias("prod_use_yn"))
    )


def get_listed_products(
    sources: SourceTables, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Apply ``product_dimension`` to the source tables."""
    return product_dimension(
        sources.product_master, sources.product_lang, sources.brand_lang, rules
    )


def get_warehouse_links(
    branch_warehouse: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Map warehouses to branches. ``is_sound`` is false if the warehouse name is null or has the trouble prefix."""
    is_trouble = col("whouse_nm").rlike(rf"(?iu)\A\Q{rules.trouble_prefix}\E")
    return branch_warehouse.where(
        "comp_cd IS NOT NULL AND branch_cd IS NOT NULL"
    ).select(
        "whouse_cd",
        "comp_cd",
        "branch_cd",
        is_trouble.eqNullSafe(False).alias("is_sound"),
    )


def get_valid_ledger_lots(
    ledger_stock: DataFrame,
    branch_warehouse: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Return ledger rows that are neither flagged nor in a trouble warehouse, once per warehouse-to-branch link."""
    return (
        ledger_stock.where("trbl_yn = 0 AND prod_cd IS NOT NULL")
        .join(
            get_warehouse_links(branch_warehouse, rules).where("is_sound"), "whouse_cd"
        )
        .select(*POSITION_KEY, "stock_qty")
    )


def aggregate_book_stock(
    ledger_stock: DataFrame,
    branch_warehouse: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Sum valid ledger stock per company, branch and product."""
    lots = get_valid_ledger_lots(ledger_stock, branch_warehouse, rules)
    return lots.groupBy(*POSITION_KEY).agg(F.sum("stock_qty").alias("book_qty"))


def in_adjustment_zone(rules: SiteRules = DEFAULT_RULES) -> Column:
    """Check whether a location is the head office's zone for stock awaiting adjustment."""
    return (col("site_cd") == rules.home_site) & (
        col("loc_barcode") == rules.adjustment_zone
    )


def get_eligible_locations(
    location_type: DataFrame, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Return the locations included in stock totals, with their branch and row count per branch (``listings``)."""
    site = col("site_cd")
    branch = when(site == rules.home_site, rules.head_office_branch).otherwise(
        col("branch_cd")
    )
    return (
        location_type.where(
            site.isin(rules.home_site, rules.overseas_site) & ~in_adjustment_zone(rules)
        )
        .withColumn("branch_cd", branch)
        .where("branch_cd IS NOT NULL")
        .groupBy(*LOCATION_KEY, "branch_cd")
        .agg(count("*").alias("listings"))
    )


def get_eligible_location_lots(
    location_detail: DataFrame,
    location_type: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the lots in eligible locations. If a location is listed twice, its stock is counted twice."""
    return (
        location_detail.where("prod_cd IS NOT NULL")
        .join(get_eligible_locations(location_type, rules), LOCATION_KEY)
        .select(
            "branch_cd",
            "site_cd",
            "loc_barcode",
            "prod_cd",
            (col("qty") * col("listings")).alias("qty"),
        )
    )


def aggregate_location_stock(
    location_detail: DataFrame,
    location_type: DataFrame,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Sum stock in known locations outside the adjustment zone, per site, branch and product."""
    lots = get_eligible_location_lots(location_detail, location_type, rules)
    return lots.groupBy("site_cd", "branch_cd", "prod_cd").agg(
        F.sum("qty").alias("loc_qty")
    )


def get_robot_quantities(robot_stock: DataFrame) -> DataFrame:
    """Join each product's net robot flow (``agv1_qty``) to its robot balance (``agv4_qty``) without aggregating."""
    valid_stock = robot_stock.where("prod_cd IS NOT NULL")
    flows = valid_stock.where("feed_cd = 'FLOW'").selectExpr(
        "prod_cd", "in_qty - out_qty AS agv1_qty"
    )
    balances = valid_stock.where("feed_cd = 'BALANCE'").selectExpr(
        "prod_cd", "base_qty AS agv4_qty"
    )
    # Adaptive query execution splits skewed partitions for inner and anti joins, but not for full outer joins.
    return union_by_name(
        flows.join(balances, "prod_cd"),
        flows.join(balances, "prod_cd", "left_anti"),
        balances.join(flows, "prod_cd", "left_anti"),
    ).fillna(0, ["agv1_qty", "agv4_qty"])


def aggregate_waiting_stock(waiting_moves: DataFrame) -> DataFrame:
    """Sum pending movements per branch and product. ``has_waiting_qty`` is 1 even when they net to zero."""
    return (
        waiting_moves.where("branch_cd IS NOT NULL AND prod_cd IS NOT NULL")
        .groupBy("branch_cd", "prod_cd")
        .agg(F.sum("io_qty").alias("waiting_qty"))
        .withColumn("has_waiting_qty", col("waiting_qty").isNotNull().cast("int"))
    )


def build_stock_position(
    sources: SourceTables, rules: SiteRules = DEFAULT_RULES
) -> DataFrame:
    """Build the position of every listed product with stock or pending movements, per company and branch.

    Company and branch filters on the result are pushed down to the source scans, so a single-branch query is cheap.
    """
    stock_totals = _aggregate_stock_quantities(sources, rules)
    robot_quantities = get_robot_quantities(sources.robot_stock).withColumnRenamed(
        "prod_cd", "robot_prod_cd"
    )
    join_condition = (col("prod_cd") == col("robot_prod_cd")) & (
        col("branch_cd") == rules.head_office_branch
    )
    return (
        stock_totals.join(robot_quantities, join_condition, "left")
        .fillna(0, ["agv1_qty", "agv4_qty"])
        .transform(_add_warehouse_total, rules)
        .where("cms_total_qty != 0 OR wms_total_qty != 0 OR has_waiting_qty = 1")
        .join(get_listed_products(sources, rules), "prod_cd")
        .select(*POSITION_COLUMNS)
    )


def to_scored_snapshot(position: DataFrame) -> DataFrame:
    """Map position rows to the snapshot columns and add their accuracy."""
    return position.withColumns(
        {
            "prod_cd": col("prod_cd").cast("string"),
            "cms_qty": col("cms_total_qty").cast("double"),
            "wms_qty": col("wms_total_qty").cast("double"),
            "waiting_qty": col("waiting_qty").cast("double"),
        }
    ).withColumn("accuracy", export_accuracy())


def _aggregate_stock_quantities(sources: SourceTables, rules: SiteRules) -> DataFrame:
    """Sum book, location and waiting quantities wherever stock exists, without cross joining products and branches.

    All lots and movements go through a single aggregation, so a skewed product is pre-aggregated map-side
    and enters the joins on product code as one row per branch.
    """
    branches = (
        get_warehouse_links(sources.branch_warehouse, rules)
        .select("comp_cd", "branch_cd")
        .distinct()
    )
    physical_stock = union_by_name(
        get_eligible_location_lots(
            sources.location_detail, sources.location_type, rules
        ),
        sources.waiting_moves,
        sources.robot_stock.select(
            "prod_cd", lit(rules.head_office_branch).alias("branch_cd")
        ),
    )
    company_site = when(
        col("comp_cd") == rules.home_company, rules.home_site
    ).otherwise(rules.overseas_site)
    return (
        union_by_name(
            get_valid_ledger_lots(
                sources.ledger_stock, sources.branch_warehouse, rules
            ),
            physical_stock.join(branches, "branch_cd"),
        )
        .groupBy(*POSITION_KEY)
        .agg(
            zero_if_null(F.sum("stock_qty")).alias("cms_total_qty"),
            zero_if_null(F.sum(when(col("site_cd") == company_site, col("qty")))).alias(
                "loc_qty"
            ),
            zero_if_null(F.sum("io_qty")).alias("waiting_qty"),
            F.sum("io_qty").isNotNull().cast("int").alias("has_waiting_qty"),
        )
    )


def _add_warehouse_total(quantities: DataFrame, rules: SiteRules) -> DataFrame:
    """Robots count for the home company only. Companies without a warehouse system have unknown warehouse stock."""
    company = col("comp_cd")
    location_qty = when(
        company.isin(rules.home_company, rules.overseas_company), col("loc_qty")
    )
    total_qty = when(
        company == rules.home_company, col("agv4_qty") + location_qty + col("agv1_qty")
    ).otherwise(location_qty)
    return quantities.withColumns({"wms_total_qty": total_qty, "loc_qty": location_qty})
