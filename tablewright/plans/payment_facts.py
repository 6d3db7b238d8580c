"""Wide payment facts, and a quarantine for payments that cannot be used."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.materialize import store_table
from tablewright.plans.shop import read_source
from tablewright.session import job_database


def payment_facts(payments: DataFrame, orders: DataFrame, customers: DataFrame, methods: DataFrame) -> DataFrame:
    """One row per payment with its order, customer and method, and the first reason to reject it, if any.

    Repeated order rows count once. Method codes match after outer spaces are removed, A-Z are lower-cased and inner
    spaces become underscores. Orders and customers are joined through shuffles of their own, so adaptive execution can
    split an account or a missing key that very many payments share.
    """
    o = orders.distinct().select(F.col("id").alias("found_order"), F.col("user_id").alias("customer_id"), "order_date",
                                 F.col("status").alias("order_status"))
    c = customers.select(F.col("id").alias("found_customer"), "last_name")
    m = methods.where("active").select(F.col("method").alias("found_method"), F.col("label").alias("method_label"), "is_prepaid")
    code = F.translate(F.trim("payment_method"), string.ascii_uppercase + " ", string.ascii_lowercase + "_")
    joined = (payments.join(o, F.col("order_id") == F.col("found_order"), "left")
              .join(c, F.col("customer_id") == F.col("found_customer"), "left")
              .join(m, code == F.col("found_method"), "left"))
    reason = (F.when(F.col("found_order").isNull(), "order").when(F.col("found_customer").isNull(), "customer")
              .when(F.col("found_method").isNull(), "method").when(F.col("amount").isNull(), "amount"))
    return joined.select(
        F.col("id").alias("payment_id"), "order_id", "customer_id", "last_name", "order_date", "order_status",
        F.col("found_method").alias("payment_method"), "method_label", "is_prepaid",
        (F.col("amount").cast("decimal(20,0)") / 100).cast("decimal(22,2)").alias("amount"), reason.alias("reject_reason"))


def payment_facts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store usable payments as facts and the others in quarantine with their reason; return both."""
    db = job_database(spark, "payment_facts")
    rows = payment_facts(*[read_source(spark, data_dir, name)
                           for name in ("raw_payments", "raw_orders", "raw_customers", "payment_methods")])
    facts = store_table(rows.where("reject_reason IS NULL").drop("reject_reason"), f"{db}.payment_facts")
    rejected = store_table(rows.where("reject_reason IS NOT NULL"), f"{db}.payment_quarantine")
    return facts.withColumn("reject_reason", F.lit(None).cast("string")).unionByName(rejected)


PAYMENT_FACTS_SQL = """
SELECT p.id AS payment_id, p.order_id, o.user_id AS customer_id, c.last_name, o.order_date, o.status AS order_status,
       m.method AS payment_method, m.label AS method_label, m.is_prepaid,
       CAST(CAST(p.amount AS DECIMAL(20, 0)) * 0.01 AS DECIMAL(22, 2)) AS amount,
       CASE WHEN o.id IS NULL THEN 'order' WHEN c.id IS NULL THEN 'customer' WHEN m.method IS NULL THEN 'method'
            WHEN p.amount IS NULL THEN 'amount' END AS reject_reason
FROM raw_payments p
LEFT JOIN (SELECT DISTINCT * FROM raw_orders) o ON o.id = p.order_id
LEFT JOIN raw_customers c ON c.id = o.user_id
LEFT JOIN payment_methods m ON m.active AND m.method = replace(lower(trim(p.payment_method)), ' ', '_')
"""
