"""Analysis of product links in archived reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from tallyhouse.functions.text import remove_prefix
from tallyhouse.operators.documents import extract_rich_text_spans
from tallyhouse.settings import PRODUCT_URL


def summarize_product_mentions(
    docs: DataFrame, products: DataFrame, product_url: str = PRODUCT_URL
) -> DataFrame:
    """Return the mention count, report count and date range of each linked product, plus its name if it is listed."""
    mentions = (
        extract_rich_text_spans(docs.where(col("markdown").contains(product_url)))
        .where(col("url").startswith(product_url))
        .groupBy(remove_prefix(col("url"), product_url).alias("prod_cd"))
        .agg(
            count("*").alias("mention_count"),
            count_if(col("block_type") == "table").alias("table_mentions"),
            count_distinct("doc_id").alias("doc_count"),
            F.min("date_to").alias("first_date"),
            F.max("date_to").alias("last_date"),
        )
    )
    product_names = products.groupBy("prod_cd").agg(
        F.min("prod_nm").alias("prod_nm"), lit(True).alias("is_listed")
    )
    return product_names.join(mentions, "prod_cd", "right").fillna(False, ["is_listed"])
