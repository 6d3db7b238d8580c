"""Column jobs applied to the shop's tables: digests, keys, split parts, time shifts, stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import (digest, load_time, parse_date, split_piece, surrogate_key,
                                           timestamp_shift, timestamp_text)
from tablewright.plans.shop import read_source
from tablewright.sources.tables import table_path

# Run time stamped on every row by the load-time job.
LOAD_TIME = dt.datetime(2026, 1, 1, 6, 30, 0)


def email_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: MD5 and SHA-256 hex digests of the email exactly as stored."""
    c = read_source(spark, data_dir, "raw_customers")
    return c.select("id", digest("email", "md5").alias("email_md5"), digest("email", "sha256").alias("email_sha256"))


EMAIL_DIGESTS_SQL = "SELECT id, md5(email) AS email_md5, sha256(email) AS email_sha256 FROM raw_customers"


def payment_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment: MD5 key over order_id, payment_method and created_at (NULL parts empty)."""
    p = read_source(spark, data_dir, "raw_payments")
    return p.select("id", surrogate_key("order_id", "payment_method", timestamp_text("created_at"))
                    .alias("surrogate_key"))


PAYMENT_KEYS_SQL = """
SELECT id, md5(coalesce(CAST(order_id AS VARCHAR), '') || '|' || coalesce(payment_method, '') || '|' ||
               coalesce(strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'), '')) AS surrogate_key
FROM raw_payments
"""


def address_octets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and fourth '.'-separated pieces of ip_address."""
    c = read_source(spark, data_dir, "raw_customers")
    return c.select("id", split_piece("ip_address", ".", 1).alias("first_octet"),
                    split_piece("ip_address", ".", 4).alias("last_octet"))


ADDRESS_OCTETS_SQL = """
SELECT id, split_part(ip_address, '.', 1) AS first_octet, split_part(ip_address, '.', 4) AS last_octet
FROM raw_customers
"""


def payment_time_shifts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment: created_at plus one hour and minus three days (wall clock)."""
    p = read_source(spark, data_dir, "raw_payments")
    return p.select("id", timestamp_shift("created_at").alias("created_plus_hour"),
                    timestamp_shift("created_at", -3, "day").alias("created_minus_days"))


PAYMENT_TIME_SHIFTS_SQL = """
SELECT id, created_at + INTERVAL 1 HOUR AS created_plus_hour, created_at - INTERVAL 3 DAY AS created_minus_days
FROM raw_payments
"""


def customer_load_stamp_job(spark: SparkSession, data_dir: str, now: dt.datetime = LOAD_TIME) -> DataFrame:
    """Per customer: the run's load time and date, the same on every row."""
    c = read_source(spark, data_dir, "raw_customers")
    stamp = load_time(now)
    return c.select("id", stamp.alias("loaded_at"), stamp.cast("date").alias("load_date"))


CUSTOMER_LOAD_STAMP_SQL = """
SELECT id, TIMESTAMP '2026-01-01 06:30:00' AS loaded_at, DATE '2026-01-01' AS load_date FROM raw_customers
"""


def birth_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seeded user: id as bigint and birth_date parsed from MM/dd/yyyy text."""
    u = spark.read.parquet(table_path(data_dir, "user_seed"))
    return u.select(F.col("id").cast("bigint").alias("id"), parse_date("birth_date", "MM/dd/yyyy").alias("birth_date"))


BIRTH_DATES_SQL = """
SELECT CAST(id AS BIGINT) AS id, CAST(strptime(birth_date, '%m/%d/%Y') AS DATE) AS birth_date FROM user_seed
"""
