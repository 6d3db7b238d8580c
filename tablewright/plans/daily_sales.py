"""Daily sales totals, kept current batch by batch from the feeds of orders and pre-orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.delta_loads import DeltaTable
from tablewright.operators.running_totals import RunningTotals
from tablewright.operators.snapshots import latest_per_key
from tablewright.plans.order_feed import VERSION_ORDER, export_as_current, read_feed
from tablewright.plans.shop import read_source
from tablewright.session import job_database
from tablewright.sources.tables import source, table_path

PREORDER_COLUMNS = {"update_id": "bigint", "batch_id": "int", "loaded_at": "timestamp_ntz", "order_id": "bigint",
                    "user_id": "bigint", "order_date": "date", "status": "string", "total_cents": "bigint",
                    "updated_at": "timestamp_ntz"}
ORDER_COLUMNS = ["order_id", "user_id", "order_date", "status", "total_cents", "updated_at"]


def read_preorders(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, table_path(data_dir, "preorder_updates"), PREORDER_COLUMNS, "preorder_updates")


def both_feeds(orders: DataFrame, preorders: DataFrame) -> DataFrame:
    """The versions of orders and pre-orders in one feed; ``preorder`` is 1 for the latter, which win ties."""
    columns = [*ORDER_COLUMNS, "update_id", "batch_id"]
    return (orders.select(*columns, F.lit(0).alias("preorder"))
            .unionByName(preorders.select(*columns, F.lit(1).alias("preorder"))))


def sales_totals(orders: DeltaTable, name: str) -> RunningTotals:
    """Per order date: the orders, those returned, and the sum of their totals."""
    return RunningTotals(orders, name, "order_date", {
        "orders": F.lit(1).cast("bigint"),
        "returned": F.when(F.col("status") == "returned", 1).otherwise(0).cast("bigint"),
        "total_cents": F.col("total_cents")})


def load_daily_sales(orders: DeltaTable, totals: RunningTotals, export: DataFrame, feed: DataFrame) -> DataFrame:
    """Start from the order export; merge each batch into the orders and bring the totals of its days up to date.

    All batches are waiting, so they are taken in together. Each is still a load of its own and has its own difference stored.
    """
    orders.create(export_as_current(export.distinct(), with_discount=False))
    totals.refresh()
    newest = latest_per_key(feed, ["order_id", "batch_id"], [*VERSION_ORDER, "preorder"])
    orders.load_all(newest.select(*ORDER_COLUMNS, "batch_id"), "batch_id")
    totals.refresh_each()
    return totals.current()


def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, returned orders and sales per day; each feed batch changes only the days that its orders enter or leave."""
    database = job_database(spark, "daily_sales")
    orders = DeltaTable(spark, f"{database}.orders_current", "order_id")
    feed = both_feeds(read_feed(spark, data_dir), read_preorders(spark, data_dir))
    return load_daily_sales(orders, sales_totals(orders, f"{database}.daily_sales"), read_source(spark, data_dir, "raw_orders"), feed)


DAILY_SALES_SQL = """
WITH feeds AS (
    SELECT order_id, order_date, status, total_cents, batch_id, updated_at, update_id, 0 AS preorder FROM order_updates
    UNION ALL
    SELECT order_id, order_date, status, total_cents, batch_id, updated_at, update_id, 1 FROM preorder_updates
),
newest AS (SELECT arg_max(f, (f.batch_id, f.updated_at, f.update_id, f.preorder)) AS v FROM feeds f GROUP BY f.order_id),
current_orders AS (
    SELECT v.order_date AS order_date, v.status AS status, v.total_cents AS total_cents FROM newest
    UNION ALL
    SELECT order_date, status, NULL FROM (SELECT DISTINCT * FROM raw_orders)
    WHERE id NOT IN (SELECT order_id FROM feeds)
)
SELECT order_date, count(*) AS orders, count(*) FILTER (WHERE status = 'returned') AS returned,
       CAST(sum(total_cents) AS BIGINT) AS total_cents
FROM current_orders GROUP BY order_date
"""
