"""Stock extracts defined by a Spark SQL file that users can replace."""

from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyhouse.settings import DEFAULT_RULES, SiteRules
from tallyhouse.sources.tables import SourceTables, require_columns

DEFAULT_EXTRACT_PATH = resources.files("tallyhouse.sources") / "position_extract.sql"
EXTRACT_COLUMNS = (
    "prod_cd",
    "prod_nm",
    "cms_total_qty",
    "wms_total_qty",
    "waiting_qty",
)


def run_extract(
    sql: str,
    sources: SourceTables,
    company: str,
    branch: int | None,
    rules: SiteRules = DEFAULT_RULES,
) -> DataFrame:
    """Run one SELECT statement over the source tables with ``:company``, ``:branch`` and each rule as parameters.

    Parameters are bound, never interpolated into the SQL. The table names are scoped to this statement.
    If the result has no ``branch_cd`` column, it is added with the value of ``branch``.
    """
    tables = vars(sources)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    statement = sql.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    params = {"company": company, "branch": branch, **vars(rules)}
    spark = sources.ledger_stock.sparkSession
    extract_df = spark.sql(
        f"WITH {ctes} SELECT * FROM ({statement}\n)", args=params, **tables
    )
    require_columns(extract_df, EXTRACT_COLUMNS, "The extract")
    if "branch_cd" in map(str.lower, extract_df.columns):
        return extract_df
    return extract_df.withColumn("branch_cd", lit(branch).cast("bigint"))
