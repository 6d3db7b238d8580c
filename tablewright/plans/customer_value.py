"""Customer lifetime value: first and latest order, order count and money paid.

This is the shop project's ``customers`` mart, run here over the shared order
tables: ``customer``, ``orders`` (kept from 2001 on) and ``lineitem`` used as
payments, one payment of ``round(l_extendedprice * 100)`` cents per line.

Plan shape, chosen for large inputs:

* line items are summed per order first (map-side partial aggregate), so the
  join sees one row per order instead of one per line;
* that aggregate comes out hash-partitioned on the order key, which is the
  join key with the kept orders, so a shuffle join adds no exchange on that
  side (when the aggregate proves small at run time, adaptive execution
  broadcasts it instead);
* orders are then aggregated per customer with partial aggregation, which
  keeps a customer holding a large share of the orders from landing in one
  task as raw rows;
* the customer table is joined last, to one row per customer.

Money is summed as integer cents and divided once at the end, so the result is
exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ntz
from tablewright.sources.tables import read_table

KEEP_ORDERS_FROM = dt.datetime(2001, 1, 1)

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH kept_orders AS (
    SELECT o_orderkey, o_custkey, o_orderdate FROM orders
    WHERE o_orderdate >= TIMESTAMP '2001-01-01 00:00:00'
),
order_cents AS (
    SELECT l_orderkey, sum(CAST(round(l_extendedprice * 100) AS BIGINT)) AS cents
    FROM lineitem GROUP BY l_orderkey
),
per_customer AS (
    SELECT o.o_custkey,
           min(o.o_orderdate) AS first_order,
           max(o.o_orderdate) AS most_recent_order,
           count(*) AS number_of_orders,
           sum(c.cents) AS cents
    FROM kept_orders o LEFT JOIN order_cents c ON c.l_orderkey = o.o_orderkey
    GROUP BY o.o_custkey
)
SELECT cu.c_custkey AS customer_id, cu.c_name AS name,
       p.first_order, p.most_recent_order,
       CAST(p.number_of_orders AS BIGINT) AS number_of_orders,
       CAST(CAST(p.cents AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2)) AS customer_lifetime_value
FROM customer cu LEFT JOIN per_customer p ON p.o_custkey = cu.c_custkey
"""


def cents_of_price(price: str) -> F.Column:
    """A price in currency units as whole cents, halves rounded away from zero."""
    return F.round(F.col(price) * 100).cast("bigint")


def cents_to_money(cents: F.Column) -> F.Column:
    """Integer cents to an exact DECIMAL(38,2) amount."""
    return (cents.cast("decimal(38,0)") / 100).cast("decimal(38,2)")


def customer_lifetime_value(customers: DataFrame, orders: DataFrame, lineitem: DataFrame,
                            keep_from: dt.datetime = KEEP_ORDERS_FROM) -> DataFrame:
    """Per customer: first and latest kept order, their count and lifetime value.

    A customer with no kept order gets NULL in all four measures; one whose
    orders have no line items gets a NULL value. Repeated order rows each
    count; NULL keys match nothing.
    """
    kept = (orders.select("o_orderkey", "o_custkey", "o_orderdate")
            .filter(F.col("o_orderdate") >= ntz(keep_from)))
    order_cents = (lineitem.groupBy("l_orderkey")
                   .agg(F.sum(cents_of_price("l_extendedprice")).alias("cents")))
    per_customer = (kept.join(order_cents, kept.o_orderkey == order_cents.l_orderkey, "left")
                    .groupBy("o_custkey")
                    .agg(F.min("o_orderdate").alias("first_order"),
                         F.max("o_orderdate").alias("most_recent_order"),
                         F.count(F.lit(1)).alias("number_of_orders"),
                         F.sum("cents").alias("cents")))
    return (customers.select("c_custkey", "c_name")
            .join(per_customer, F.col("c_custkey") == F.col("o_custkey"), "left")
            .select(F.col("c_custkey").alias("customer_id"),
                    F.col("c_name").alias("name"),
                    "first_order", "most_recent_order",
                    F.col("number_of_orders").cast("bigint").alias("number_of_orders"),
                    cents_to_money(F.col("cents")).alias("customer_lifetime_value")))


def customer_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lifetime-value mart over the tables stored in ``data_dir``."""
    return customer_lifetime_value(read_table(spark, data_dir, "customer"),
                                   read_table(spark, data_dir, "orders"),
                                   read_table(spark, data_dir, "lineitem"))
