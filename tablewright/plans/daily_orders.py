"""Keeping an orders table current day by day: each batch of the order feed is a load of its own.

The table is stored as loads that only add files (see ``tablewright.operators.delta_loads``), so a day's load costs as much
as its batch. The feed is dealt out by batch once, and each load reads its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.delta_loads import DeltaTable
from tablewright.plans.order_feed import (CURRENT_ORDER_COLUMNS, FEED_COLUMNS, MERGED_ORDERS_SQL, REPLACED_ORDERS_SQL,
                                          batch_ids, by_batch, export_as_current, first_batch_with, newest_per_order, read_feed)
from tablewright.plans.shop import read_source
from tablewright.session import job_database

__all__ = ["MERGED_ORDERS_SQL", "REPLACED_ORDERS_SQL", "merge_daily", "merged_daily_job", "replace_daily", "replaced_daily_job"]


def merge_daily(table: DeltaTable, export: DataFrame, feed: DataFrame) -> DataFrame:
    """Start from the order export, then merge batch after batch on the order, each reduced to its newest row per order.

    The table gets ``discount_code`` with the first batch that has one.
    """
    table.create(export_as_current(export.distinct(), with_discount=False))
    feed = feed.select(*[c for c in FEED_COLUMNS if c != "note"])
    code_from, batch = first_batch_with(feed, "discount_code"), by_batch(feed)
    for number in batch_ids(feed):
        has_code = code_from is not None and number >= code_from
        columns = [c for c in CURRENT_ORDER_COLUMNS if c != "discount_code" or has_code]
        table.load(newest_per_order(batch(number).select(*columns, "update_id")).select(*columns), new_columns=True)
    return table.current()


def merged_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders kept current by one merge load per feed batch; run order decides, so a late older version wins."""
    table = DeltaTable(spark, f"{job_database(spark, 'orders_feed_merge')}.orders_current", "order_id")
    merged = merge_daily(table, read_source(spark, data_dir, "raw_orders"), read_feed(spark, data_dir))
    if "discount_code" not in merged.columns:
        merged = merged.selectExpr("*", "CAST(NULL AS STRING) AS discount_code")
    return merged.select(*CURRENT_ORDER_COLUMNS)


def replace_daily(table: DeltaTable, export: DataFrame, feed: DataFrame) -> DataFrame:
    """Start from the order export as it is, then let each batch's rows replace all stored rows of its orders, repeats kept."""
    table.create(export_as_current(export, with_discount=True, with_update_id=True))
    feed = feed.select(*CURRENT_ORDER_COLUMNS, "update_id", "batch_id")
    batch = by_batch(feed)
    for number in batch_ids(feed):
        table.load(batch(number), one_row_per_key=False)
    return table.current()


def replaced_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows kept current by one delete+insert load per feed batch: an order has the rows of its highest batch."""
    table = DeltaTable(spark, f"{job_database(spark, 'orders_feed_delete_insert')}.orders_rows", "order_id")
    return replace_daily(table, read_source(spark, data_dir, "raw_orders"), read_feed(spark, data_dir))
