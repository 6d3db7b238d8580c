"""Python models over orders and payments."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.python_models import pandas_model, python_model
from tablewright.plans.shop import read_source
from tablewright.session import job_database


def payments_per_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """A user model: per order id, the number of payment rows and the sum of their amounts."""
    per_order = payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("payments"),
                                                 F.sum("amount").alias("paid_cents"))
    ids = orders.select(F.col("id").alias("oid")).distinct()
    return (ids.join(per_order, F.col("oid") == F.col("order_id"), "left")
            .select(F.col("oid").alias("order_id"), F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    F.col("paid_cents").cast("bigint").alias("paid_cents")))


def payments_per_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the payments-per-order Python model and store its frame as a table."""
    table = f"{job_database(spark, 'python_model')}.payments_per_order"
    return python_model(payments_per_order, {"orders": read_source(spark, data_dir, "raw_orders").distinct(),
                                             "payments": read_source(spark, data_dir, "raw_payments")}, table)


PAYMENTS_PER_ORDER_SQL = """
WITH ids AS (SELECT DISTINCT id FROM raw_orders),
p AS (SELECT order_id, count(*) AS payments, sum(amount) AS paid_cents FROM raw_payments GROUP BY order_id)
SELECT ids.id AS order_id, CAST(coalesce(p.payments, 0) AS BIGINT) AS payments, CAST(p.paid_cents AS BIGINT) AS paid_cents
FROM ids LEFT JOIN p ON p.order_id = ids.id
"""

ORDER_RHYTHM_SCHEMA = "user_id long, orders long, order_days long, median_gap_days double"


def order_rhythm(days: pd.DataFrame) -> pd.DataFrame:
    """Per customer (pandas): orders, distinct order days and the median gap between those days; for many customers at once."""
    days = days.assign(day=pd.to_datetime(days["order_date"])).sort_values(["user_id", "day"])
    days["gap"] = days.groupby("user_id")["day"].diff().dt.days
    return days.groupby("user_id", as_index=False).agg(orders=("n", "sum"), order_days=("day", "size"),
                                                       median_gap_days=("gap", "median"))


def order_rhythm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, order days and median days between consecutive order days.

    Spark first reduces the distinct orders to one row per (customer, day)
    with a count, so each customer has at most one row per calendar
    day in pandas, however many orders a customer (such as the guest account) has.
    """
    orders = (read_source(spark, data_dir, "raw_orders").distinct()
              .filter(F.col("user_id").isNotNull() & F.col("order_date").isNotNull()))
    per_day = orders.groupBy("user_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    return pandas_model(per_day, order_rhythm, ORDER_RHYTHM_SCHEMA, group_by=["user_id"], many_groups=True)


ORDER_RHYTHM_SQL = """
WITH o AS (SELECT DISTINCT * FROM raw_orders WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
d AS (SELECT user_id, order_date, count(*) AS n FROM o GROUP BY 1, 2),
g AS (SELECT user_id, n, order_date - lag(order_date) OVER (PARTITION BY user_id ORDER BY order_date) AS gap FROM d)
SELECT user_id, CAST(sum(n) AS BIGINT) AS orders, CAST(count(*) AS BIGINT) AS order_days,
       CAST(median(gap) AS DOUBLE) AS median_gap_days
FROM g GROUP BY user_id
"""
