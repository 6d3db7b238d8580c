"""Orders and active customers for every calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.plans.order_feed import STREAMED_ORDERS_SQL, streamed_orders_job

#: Days, the day itself included, for which an order keeps a customer active.
ACTIVE_DAYS = 28


def active_customers(orders: DataFrame, active_days: int = ACTIVE_DAYS) -> DataFrame:
    """Per calendar day from the first order to the last: orders, active customers and new customers.

    An order opens a stretch of active days that ends where the customer's next one begins, so stretches never overlap
    and the active customers of a day are those that began minus those that ended. That needs one row per customer and
    order day instead of one per day of each stretch. Orders without a date are left out; those without a customer only
    count as orders.
    """
    dated = orders.where("order_date IS NOT NULL")
    per_day = dated.groupBy(F.col("order_date").alias("day")).agg(F.count("*").alias("orders"))
    days = dated.where("user_id IS NOT NULL").select("user_id", "order_date").distinct()
    in_order = Window.partitionBy("user_id").orderBy("order_date")
    end = F.date_add("order_date", active_days)
    stretches = days.select("order_date", F.lag("order_date").over(in_order).isNull().alias("is_new"),
                            F.least(end, F.lead("order_date").over(in_order)).alias("end"))
    steps = (stretches.select(F.inline(F.array(
        F.struct(F.col("order_date").alias("day"), F.lit(1).alias("step"), F.col("is_new").cast("int").alias("new")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("step"), F.lit(0).alias("new")))))
        .groupBy("day").agg(F.sum("step").alias("step"), F.sum("new").alias("new_customers")))
    calendar = (per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("day")))
    # One row per calendar day is left, so the running total needs no partitions.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(per_day, "day", "left").join(steps, "day", "left").select(
        "day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("step").over(so_far), F.lit(0)).cast("bigint").alias("active_customers"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"))


def active_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity per day of the orders table that the order stream keeps current."""
    return active_customers(streamed_orders_job(spark, data_dir))


ACTIVE_CUSTOMERS_SQL = f"""
WITH o AS (SELECT * FROM ({STREAMED_ORDERS_SQL}) WHERE order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
firsts AS (SELECT user_id, min(order_date) AS day FROM o WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT d.day, (SELECT count(*) FROM o WHERE o.order_date = d.day) AS orders,
       (SELECT count(DISTINCT o.user_id) FROM o WHERE o.order_date BETWEEN d.day - 27 AND d.day) AS active_customers,
       (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS new_customers
FROM days d
"""
