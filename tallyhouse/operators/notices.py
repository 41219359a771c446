"""Build the request payloads that publish a report as a page and announce it in chat. Nothing is sent from here."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)

from tallyhouse.functions.chat import build_chat_digest, with_page_link
from tallyhouse.functions.markdown import split_blocks
from tallyhouse.functions.page_json import (
    to_compact_json,
    database_page_blocks,
    json_object,
    page_blocks,
)
from tallyhouse.functions.text import empty_if_null
from tallyhouse.plans.wide_rows import compute_once, ensure_min_parallelism

# The page service's block limit per request, and the message type the chat service expects.
BLOCKS_PER_REQUEST = 100
CHAT_MESSAGE_TYPE = "daily-stock-report"


def build_page_requests(docs: DataFrame, parent_page_id: str) -> DataFrame:
    """Build the ordered requests that create each document's page under a parent page; see ``batch_blocks``."""
    if not parent_page_id.strip():
        raise ValueError("A parent page id is required.")
    properties = json_object(title=_title_property())
    return _build_requests(
        batch_blocks(docs), json_object(page_id=parent_page_id), properties, page_blocks
    )


def build_database_page_requests(docs: DataFrame, database_id: str) -> DataFrame:
    """Build the ordered requests that create each document's page in a page database, dated by ``date_to``."""
    if not database_id.strip():
        raise ValueError("A page database id is required.")
    page_date = col("date_to").cast("string")
    properties = json_object(
        Name=_title_property(),
        Date=when(
            page_date.isNotNull(), json_object(date=json_object(start=page_date))
        ),
    )
    return _build_requests(
        batch_blocks(docs),
        json_object(database_id=database_id),
        properties,
        database_page_blocks,
    )


def batch_blocks(docs: DataFrame) -> DataFrame:
    """Split each document into numbered batches of block ``sources``. An empty document still produces one batch."""
    split_docs = compute_once(
        ensure_min_parallelism(docs), "blocks", split_blocks(empty_if_null("markdown"))
    )
    batch_starts = sequence(
        lit(1), greatest(size("blocks"), lit(1)), lit(BLOCKS_PER_REQUEST)
    )
    batches = transform(
        batch_starts, lambda start: F.slice("blocks", start, BLOCKS_PER_REQUEST)
    )
    return split_docs.select(
        "*", posexplode(batches).alias("batch_no", "sources")
    ).drop("markdown", "blocks")


def build_chat_alerts(docs: DataFrame) -> DataFrame:
    """Build one alert for each report that has changed products, non-null Markdown and a receiver."""
    eligible_docs = docs.where(
        "flagged_count > 0 AND markdown IS NOT NULL AND receiver != ''"
    )
    message = json_object(
        msgType=CHAT_MESSAGE_TYPE,
        dmReceiver=col("receiver"),
        date_from=empty_if_null(col("date_from").cast("string")),
        date_to=empty_if_null(col("date_to").cast("string")),
        contents=col("contents"),
    )
    alerts = compute_once(
        ensure_min_parallelism(eligible_docs),
        "contents",
        with_page_link(build_chat_digest(col("markdown")), col("page_url")),
    )
    return alerts.select(
        "doc_id",
        "receiver",
        "page_url",
        "contents",
        to_compact_json(array(message)).alias("payload"),
    )


def _title_property() -> Column:
    return json_object(
        title=array(json_object(text=json_object(content=empty_if_null("doc_title"))))
    )


def _build_requests(
    batches: DataFrame,
    parent: Column,
    properties: Column,
    render_blocks: Callable[[Column], Column],
) -> DataFrame:
    is_first_batch = col("batch_no") == 0
    body = json_object(
        parent=when(is_first_batch, parent),
        properties=when(is_first_batch, properties),
        children=render_blocks(col("sources")),
    )
    return batches.select(
        "doc_id",
        "batch_no",
        when(is_first_batch, "create").otherwise("append").alias("action"),
        size("sources").alias("block_count"),
        to_compact_json(body).alias("payload"),
    )
