"""Materialization jobs: the same model kept as a table, a view, inline, or laid out by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.materialize import Layout, relation_kind, store_table, store_view
from tablewright.plans.shop import read_source, register_sources
from tablewright.session import job_database
from tablewright.sources.tables import table_path


class ModelFailed(RuntimeError):
    """Raised by a job when a build that was expected to fail succeeded."""


def distinct_orders(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.distinct()


def rebuilt_orders_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store distinct raw_orders twice under one name, then show a failing build keeps it.

    The third build's model fails while its rows are written; the side table
    is discarded and the stored table stays readable and unchanged.
    """
    db = job_database(spark, "orders_table")
    name = f"{db}.orders_snapshot"
    model = distinct_orders(read_source(spark, data_dir, "raw_orders"))
    store_table(model, name)
    store_table(model, name)
    broken = model.withColumn("status", F.when(F.col("id").isNotNull(), F.raise_error(F.lit("model failed")))
                              .cast("string"))
    try:
        store_table(broken, name)
    except Exception:
        pass
    else:
        raise ModelFailed("the failing build did not fail")
    return spark.table(name)


DISTINCT_ORDERS_SQL = "SELECT DISTINCT id, user_id, order_date, status, updated_at FROM raw_orders"

POSITIVE_PAYMENTS_VIEW = "SELECT id, order_id, payment_method, amount FROM {db}.raw_payments WHERE amount > 0"


def positive_payments_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep payments with a positive amount as a view, replacing a table that held the name."""
    db = job_database(spark, "payments_view")
    register_sources(spark, db, data_dir, ["raw_payments"])
    name = f"{db}.positive_payments"
    store_table(read_source(spark, data_dir, "raw_payments").limit(0), name)
    return store_view(spark, name, POSITIVE_PAYMENTS_VIEW.format(db=f"`{db}`"))


POSITIVE_PAYMENTS_SQL = "SELECT id, order_id, payment_method, amount FROM raw_payments WHERE amount > 0"


def active_flag_counts(users: DataFrame) -> DataFrame:
    """Users per is_active text value (NULL is its own group)."""
    return users.groupBy("is_active").agg(F.count(F.lit(1)).alias("users"))


def active_flag_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An inline (ephemeral) user model read by a stored per-flag count.

    The ephemeral model is a DataFrame transformation: it is planned into the
    stored model's query and no table or view is created for it.
    """
    db = job_database(spark, "ephemeral")
    users = spark.read.parquet(table_path(data_dir, "user_seed"))
    out = store_table(users.transform(active_flag_counts), f"{db}.active_flag_counts")
    if relation_kind(spark, f"{db}.users") is not None:
        raise ModelFailed("the ephemeral model must not be stored")
    return out


ACTIVE_FLAG_COUNTS_SQL = "SELECT is_active, count(*) AS users FROM user_seed GROUP BY is_active"

CUSTOMER_EMAILS_VIEW = "SELECT id, email FROM {db}.raw_customers WHERE email IS NOT NULL"


def customer_emails_kind_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the customer-email model as a view, then a table, then a view again under one name."""
    db = job_database(spark, "change_kind")
    register_sources(spark, db, data_dir, ["raw_customers"])
    name = f"{db}.customer_emails"
    sql = CUSTOMER_EMAILS_VIEW.format(db=f"`{db}`")
    store_view(spark, name, sql)
    store_table(spark.sql(sql), name)
    store_view(spark, name, sql)
    if relation_kind(spark, name) != "view":
        raise ModelFailed("the name should end as a view")
    return spark.table(name)


CUSTOMER_EMAILS_SQL = "SELECT id, email FROM raw_customers WHERE email IS NOT NULL"


def with_pay_month(payments: DataFrame) -> DataFrame:
    return payments.withColumn("pay_month", F.trunc(F.col("created_at").cast("date"), "month"))


PAYMENTS_LAYOUT = Layout(partition_by=("pay_month",), sort_by=("order_id",))


def payments_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store payments partitioned by month of creation and sorted by order; built twice."""
    db = job_database(spark, "layout")
    name = f"{db}.payments_by_month"
    model = with_pay_month(read_source(spark, data_dir, "raw_payments"))
    store_table(model, name, PAYMENTS_LAYOUT)
    store_table(model, name, PAYMENTS_LAYOUT)
    return spark.table(name)


PAYMENTS_BY_MONTH_SQL = """
SELECT id, order_id, payment_method, amount, created_at, CAST(date_trunc('month', created_at) AS DATE) AS pay_month
FROM raw_payments
"""
