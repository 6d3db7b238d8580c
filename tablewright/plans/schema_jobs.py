"""Schema evolution jobs on stored shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.incremental import incremental
from tablewright.operators.materialize import declared_types, store_table, table_columns
from tablewright.operators.schema import (SCHEMA_CHANGE_MODES, alter_column_type, conform, remove_columns,
                                          widen_columns)
from tablewright.plans.order_feed import read_feed
from tablewright.plans.shop import read_source
from tablewright.session import job_database
from tablewright.sources.tables import table_path


def feed_as_orders(feed: DataFrame, batch: int) -> DataFrame:
    """One feed batch in the export's shape, with the feed's discount_code as an extra column."""
    return (feed.filter(F.col("batch_id") == batch)
            .select(F.col("order_id").alias("id"), "user_id", "order_date", "status", "updated_at", "discount_code"))


def schema_policies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a batch with a new column under each schema-change mode, each on a fresh copy.

    Reports per mode whether the load failed, the stored columns afterwards
    and the stored row count. A failed load leaves the table as it was.
    """
    orders = read_source(spark, data_dir, "raw_orders").distinct()
    batch = feed_as_orders(read_feed(spark, data_dir), 200)
    db = job_database(spark, "schema_policy")
    results = []
    for mode in SCHEMA_CHANGE_MODES:
        table = f"{db}.orders_{mode}"
        store_table(orders, table)
        try:
            incremental(batch, table, strategy="append", on_schema_change=mode)
            failed = False
        except ValueError:
            failed = True
        results.append((mode, failed, table_columns(spark, table), spark.table(table).count()))
    schema = T.StructType([T.StructField("mode", T.StringType()), T.StructField("failed", T.BooleanType()),
                           T.StructField("final_columns", T.ArrayType(T.StringType())),
                           T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(results, schema)


SCHEMA_POLICIES_SQL = """
WITH t AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM raw_orders)),
b AS (SELECT count(*) AS n FROM order_updates WHERE batch_id = 200)
SELECT 'ignore' AS mode, false AS failed, ['id', 'user_id', 'order_date', 'status', 'updated_at'] AS final_columns,
       t.n + b.n AS row_count FROM t, b
UNION ALL SELECT 'fail', true, ['id', 'user_id', 'order_date', 'status', 'updated_at'], t.n FROM t
UNION ALL SELECT 'append_new_columns', false,
       ['id', 'user_id', 'order_date', 'status', 'updated_at', 'discount_code'], t.n + b.n FROM t, b
UNION ALL SELECT 'sync_all_columns', false,
       ['id', 'user_id', 'order_date', 'status', 'updated_at', 'discount_code'], t.n + b.n FROM t, b
"""


def customers_without_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store raw_customers, then drop gender and ip_address from the stored table."""
    table = f"{job_database(spark, 'remove_columns')}.customers"
    store_table(read_source(spark, data_dir, "raw_customers"), table)
    return remove_columns(spark, table, ["gender", "ip_address"])


CUSTOMERS_WITHOUT_PROFILE_SQL = "SELECT id, first_name, last_name, email, created_at FROM raw_customers"


def widened_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users' genders in a table whose bounded gender column was widened to fit them all."""
    return widened_gender(spark, data_dir, f"{job_database(spark, 'widen')}.user_gender")


def widened_gender(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load users into an (id, gender VARCHAR(10)) table, then widen gender so longer values fit.

    Users whose gender fits 10 characters (or is NULL) are stored first; the
    rest arrive as a batch. The column is widened to the batch's longest
    value before the append; nothing is truncated.
    """
    users = spark.read.parquet(table_path(data_dir, "user_seed")).select(F.col("id").cast("bigint").alias("id"),
                                                                          "gender")
    short = F.col("gender").isNull() | (F.char_length("gender") <= 10)
    store_table(users.filter(short), table, column_types={"id": "bigint", "gender": "varchar(10)"})
    batch = users.filter(~short)
    widen_columns(spark, table, batch)
    incremental(batch, table, strategy="append", stage_batch=False)
    return spark.table(table)


def declared_gender_type(spark: SparkSession, table: str) -> str:
    return declared_types(spark, table)["gender"]


WIDENED_GENDER_SQL = "SELECT CAST(id AS BIGINT) AS id, gender FROM user_seed"


def orders_with_timestamp_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store distinct orders, then change order_date from DATE to TIMESTAMP_NTZ in place."""
    table = f"{job_database(spark, 'alter_type')}.orders"
    store_table(read_source(spark, data_dir, "raw_orders").distinct(), table)
    return alter_column_type(spark, table, "order_date", "timestamp")


ORDERS_WITH_TIMESTAMP_DATES_SQL = """
SELECT DISTINCT id, user_id, CAST(order_date AS TIMESTAMP) AS order_date, status, updated_at FROM raw_orders
"""

# Portable types of the user file's columns.
USER_TYPES = {"id": "bigint", "first_name": "string", "is_active": "boolean", "age": "int",
              "signed_up_at": "timestamp"}


def typed_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text-only user file to portable types; score as both float and numeric."""
    users = spark.read.parquet(table_path(data_dir, "user_seed"))
    typed = conform(users.select("id", "first_name", "is_active", "age", "signed_up_at",
                                 F.col("score").alias("score_float"), F.col("score").alias("score_numeric")),
                    {**USER_TYPES, "score_float": "float", "score_numeric": "numeric"})
    return typed.select("id", "first_name", "is_active", "age", "score_float", "score_numeric", "signed_up_at")


TYPED_USERS_SQL = """
SELECT CAST(id AS BIGINT) AS id, first_name, CAST(is_active AS BOOLEAN) AS is_active, CAST(age AS INTEGER) AS age,
       CAST(score AS DOUBLE) AS score_float, CAST(score AS DECIMAL(28, 6)) AS score_numeric,
       CAST(signed_up_at AS TIMESTAMP) AS signed_up_at
FROM user_seed
"""
