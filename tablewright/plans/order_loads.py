"""Incremental models over the order export, the order feed and payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ntz
from tablewright.operators.incremental import high_water_mark, incremental, newer_than
from tablewright.operators.materialize import Layout
from tablewright.operators.snapshots import latest_per_key
from tablewright.plans.materializations import with_pay_month
from tablewright.plans.order_feed import by_batch, read_feed
from tablewright.plans.shop import read_source
from tablewright.session import job_database

ORDER_COLUMNS = ["id", "user_id", "order_date", "status", "updated_at"]
FEED_COLUMNS = ["update_id", "batch_id", "order_id", "status", "updated_at"]


def two_run_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An incremental model keyed by id, run twice with overlapping windows.

    Run 1 creates the table from orders updated before July 2024; run 2 loads
    orders updated from June on (delete+insert, the default with a key). The
    overlap is replaced, not doubled: the table ends equal to the export.
    """
    orders = read_source(spark, data_dir, "raw_orders")
    table = f"{job_database(spark, 'orders_incremental')}.orders"
    cut = ntz(dt.datetime(2024, 7, 1))
    incremental(orders.filter(F.col("updated_at") < cut), table, unique_key="id")
    incremental(orders.filter(F.col("updated_at") >= ntz(dt.datetime(2024, 6, 1))), table,
                unique_key="id")
    return spark.table(table)


ALL_ORDERS_SQL = "SELECT id, user_id, order_date, status, updated_at FROM raw_orders"


def refreshed_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed batches 1-100, one load each, then fully refresh the table from 'batches up to 200'.

    The refresh rebuilds under a side name and swaps, so nothing of the
    earlier appends survives.
    """
    feed = read_feed(spark, data_dir).select(*FEED_COLUMNS)
    table = f"{job_database(spark, 'feed_full_refresh')}.feed_rows"
    batch = by_batch(feed.filter(F.col("batch_id") <= 100))
    for number in range(1, 101):
        incremental(batch(number), table, strategy="append", stage_batch=False)
    incremental(feed.filter(F.col("batch_id") <= 200), table, full_refresh=True)
    return spark.table(table)


REFRESHED_FEED_SQL = "SELECT update_id, batch_id, order_id, status, updated_at FROM order_updates WHERE batch_id <= 200"


def above_mark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed rows strictly above the stored maximum updated_at (late rows are skipped)."""
    feed = read_feed(spark, data_dir).select(*FEED_COLUMNS)
    table = f"{job_database(spark, 'feed_high_water')}.feed_rows"
    incremental(feed.filter(F.col("batch_id") <= 200), table)
    mark = high_water_mark(spark.table(table), "updated_at")
    incremental(newer_than(feed, mark, "updated_at"), table, strategy="append", stage_batch=False)
    return spark.table(table)


ABOVE_MARK_SQL = """
WITH t AS (SELECT update_id, batch_id, order_id, status, updated_at FROM order_updates WHERE batch_id <= 200)
SELECT * FROM t
UNION ALL
SELECT update_id, batch_id, order_id, status, updated_at FROM order_updates
WHERE updated_at > (SELECT max(updated_at) FROM t)
"""


def newest_feed_orders(feed: DataFrame, last_batch: int) -> DataFrame:
    """Feed batches up to ``last_batch``, one row per order (latest batch, then updated_at, then update_id)."""
    rows = feed.filter(F.col("batch_id") <= last_batch)
    newest = latest_per_key(rows, "order_id", ["batch_id", "updated_at", "update_id"])
    return newest.select(F.col("order_id").alias("id"), "user_id", "order_date", "status", "updated_at")


def _merge_job(spark: SparkSession, data_dir: str, exclude: list[str] | None, name: str) -> DataFrame:
    table = f"{job_database(spark, name)}.orders"
    incremental(read_source(spark, data_dir, "raw_orders").distinct(), table)
    incremental(newest_feed_orders(read_feed(spark, data_dir), 30), table, unique_key="id", strategy="merge",
                exclude_columns=exclude)
    return spark.table(table)


def merged_first_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newest version of each order from feed batches 1-30 into the distinct export."""
    return _merge_job(spark, data_dir, None, "orders_merge")


def merged_keep_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same upsert, but matched orders keep their stored user_id and order_date."""
    return _merge_job(spark, data_dir, ["user_id", "order_date"], "orders_merge_exclude")


_NEWEST_30 = """
b AS (
    SELECT w.order_id AS id, w.user_id AS user_id, w.order_date AS order_date, w.status AS status,
           w.updated_at AS updated_at
    FROM (SELECT arg_max(u, (u.batch_id, u.updated_at, u.update_id)) AS w FROM order_updates u
          WHERE u.batch_id <= 30 GROUP BY u.order_id)
),
t AS (SELECT DISTINCT id, user_id, order_date, status, updated_at FROM raw_orders)"""

MERGED_FIRST_MONTH_SQL = f"""
WITH {_NEWEST_30}
SELECT * FROM t WHERE id NOT IN (SELECT id FROM b)
UNION ALL SELECT * FROM b
"""

MERGED_KEEP_ORIGIN_SQL = f"""
WITH {_NEWEST_30}
SELECT coalesce(b.id, t.id) AS id,
       CASE WHEN t.id IS NOT NULL THEN t.user_id ELSE b.user_id END AS user_id,
       CASE WHEN t.id IS NOT NULL THEN t.order_date ELSE b.order_date END AS order_date,
       CASE WHEN b.id IS NOT NULL THEN b.status ELSE t.status END AS status,
       CASE WHEN b.id IS NOT NULL THEN b.updated_at ELSE t.updated_at END AS updated_at
FROM t FULL OUTER JOIN b ON t.id = b.id
"""


def corrected_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the March and April 2024 partitions of a month-partitioned payments table.

    The corrected batch (those months' payments with an amount) overwrites
    exactly its partitions; other months keep their files.
    """
    payments = with_pay_month(read_source(spark, data_dir, "raw_payments"))
    table = f"{job_database(spark, 'payments_overwrite')}.payments"
    incremental(payments, table, layout=Layout(partition_by=("pay_month",)))
    months = [dt.date(2024, 3, 1), dt.date(2024, 4, 1)]
    batch = payments.filter(F.col("pay_month").isin(months) & F.col("amount").isNotNull())
    incremental(batch, table, strategy="insert_overwrite")
    return spark.table(table)


CORRECTED_MONTHS_SQL = """
WITH p AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS pay_month FROM raw_payments)
SELECT * FROM p WHERE pay_month NOT IN (DATE '2024-03-01', DATE '2024-04-01')
UNION ALL
SELECT * FROM p WHERE pay_month IN (DATE '2024-03-01', DATE '2024-04-01') AND amount IS NOT NULL
"""


def refreshed_payment_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and their amount per month, after a full refresh of the table they are stored in.

    The table is partitioned by month and loaded in two runs with amounts in cents. Then its model changes to currency
    units, and a full refresh rebuilds it in the same partitions.
    """
    payments = with_pay_month(read_source(spark, data_dir, "raw_payments"))
    table = f"{job_database(spark, 'payments_refresh')}.payments"
    cut = ntz(dt.datetime(2024, 7, 1))
    incremental(payments.filter(F.col("created_at") < cut), table, layout=Layout(partition_by=("pay_month",)))
    incremental(payments.filter(F.col("created_at") >= cut), table, strategy="append", stage_batch=False)
    in_units = payments.withColumn("amount", (F.col("amount").cast("decimal(20,0)") / 100).cast("decimal(22,2)"))
    incremental(in_units, table, full_refresh=True)
    return spark.table(table).groupBy("pay_month").agg(
        F.count("*").alias("payments"), F.sum("amount").cast("decimal(38,2)").alias("amount"))


REFRESHED_PAYMENT_MONTHS_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS pay_month, count(*) AS payments,
       CAST(sum(CAST(amount AS DECIMAL(20, 0)) * 0.01) AS DECIMAL(38, 2)) AS amount
FROM raw_payments GROUP BY 1
"""
