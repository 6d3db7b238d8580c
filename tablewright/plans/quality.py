"""Data-quality jobs over the shop's raw tables: tests, verdicts, diffs and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.checks import (Thresholds, accepted_values, catalog_profile, catalog_tables,
                                          not_null, relation_diff, relationships, unique, verdict)
from tablewright.operators.materialize import quote, store_table
from tablewright.plans.shop import ORDER_STATUSES, read_source
from tablewright.session import job_database
from tablewright.sources.tables import table_path


def duplicate_order_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids of raw_orders that occur on more than one row, with their row counts."""
    return unique(read_source(spark, data_dir, "raw_orders"), "id")


DUPLICATE_ORDER_IDS_SQL = """
SELECT id, count(*) AS n_records FROM raw_orders WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""


def payments_without_method_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose payment_method is NULL (blank text does not fail)."""
    return not_null(read_source(spark, data_dir, "raw_payments"), "payment_method").select("id", "order_id", "amount")


PAYMENTS_WITHOUT_METHOD_SQL = "SELECT id, order_id, amount FROM raw_payments WHERE payment_method IS NULL"


def unexpected_statuses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status values of raw_orders outside the accepted list (compared exactly), with row counts."""
    return accepted_values(read_source(spark, data_dir, "raw_orders"), "status", ORDER_STATUSES)


UNEXPECTED_STATUSES_SQL = """
SELECT status, count(*) AS n_records FROM raw_orders
WHERE status IS NOT NULL AND status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned')
GROUP BY status
"""


def orphan_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose non-NULL order_id matches no raw_orders id."""
    payments = read_source(spark, data_dir, "raw_payments")
    orders = read_source(spark, data_dir, "raw_orders")
    return relationships(payments, "order_id", orders, "id").select("id", "order_id")


ORPHAN_PAYMENTS_SQL = """
SELECT id, order_id FROM raw_payments p
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_orders o WHERE o.id = p.order_id)
"""


def early_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments made on a day before their order's date (a hand-written test).

    Orders are deduplicated on the two columns used; copies of an order row
    are identical, so this is the distinct order list.
    """
    o = orders.select(F.col("id").alias("oid"), "order_date").filter(F.col("order_date").isNotNull()).distinct()
    return (payments.join(o, F.col("order_id") == F.col("oid"))
            .filter(F.col("created_at").cast("date") < F.col("order_date"))
            .select("id", "order_id", "created_at", "order_date"))


EARLY_PAYMENTS_SQL = """
SELECT p.id, p.order_id, p.created_at, o.order_date
FROM raw_payments p JOIN (SELECT DISTINCT id, order_date FROM raw_orders WHERE order_date IS NOT NULL) o
  ON o.id = p.order_id
WHERE CAST(p.created_at AS DATE) < o.order_date
"""


def early_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the early-payment test: store the failing rows and their verdict; return the rows."""
    db = job_database(spark, "early_payments")
    failing = store_table(early_payments(read_source(spark, data_dir, "raw_payments"),
                                         read_source(spark, data_dir, "raw_orders")), f"{db}.failures")
    store_table(verdict(failing), f"{db}.verdict")
    return failing


# Threshold configurations reported by the verdict job.
THRESHOLD_CONFIGS = {
    "default": Thresholds(),
    "bands": Thresholds(warn_if=">= 10", error_if="> 1000"),
    "warn_only": Thresholds(severity="warn"),
    "limited": Thresholds(limit=5),
}


def null_customer_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of the 'orders without customer' test under several threshold settings.

    The failing rows are stored once and every configuration reads them.
    """
    db = job_database(spark, "thresholds")
    failing = store_table(not_null(read_source(spark, data_dir, "raw_orders"), "user_id"), f"{db}.failures")
    parts = [verdict(failing, th).select(F.lit(name).alias("config"), "*") for name, th in THRESHOLD_CONFIGS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


NULL_CUSTOMER_VERDICTS_SQL = """
WITH f AS (SELECT count(*) AS n FROM raw_orders WHERE user_id IS NULL)
SELECT 'default' AS config, n AS failures, n <> 0 AS should_warn, n <> 0 AS should_error FROM f
UNION ALL SELECT 'bands', n, n >= 10, n > 1000 FROM f
UNION ALL SELECT 'warn_only', n, n <> 0, false FROM f
UNION ALL SELECT 'limited', least(n, 5), least(n, 5) <> 0, least(n, 5) <> 0 FROM f
"""


def export_duplicates_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw_orders with its distinct rows as multisets: the diff counts."""
    a = read_source(spark, data_dir, "raw_orders")
    return relation_diff(a, a.distinct())


EXPORT_DUPLICATES_DIFF_SQL = """
WITH a AS (SELECT * FROM raw_orders), b AS (SELECT DISTINCT * FROM raw_orders),
ea AS (SELECT * FROM a EXCEPT ALL SELECT * FROM b), eb AS (SELECT * FROM b EXCEPT ALL SELECT * FROM a)
SELECT (SELECT count(*) FROM a) AS count_a, (SELECT count(*) FROM b) AS count_b,
       (SELECT count(*) FROM a) - (SELECT count(*) FROM b) AS count_difference,
       (SELECT count(*) FROM ea) AS only_in_a, (SELECT count(*) FROM eb) AS only_in_b
"""

# The shop's tables and their columns with Spark's simple type names, in table order.
SHOP_TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "raw_customers": [("id", "bigint"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
                      ("gender", "string"), ("ip_address", "string"), ("created_at", "timestamp_ntz")],
    "raw_orders": [("id", "bigint"), ("user_id", "bigint"), ("order_date", "date"), ("status", "string"),
                   ("updated_at", "timestamp_ntz")],
    "raw_payments": [("id", "bigint"), ("order_id", "bigint"), ("payment_method", "string"), ("amount", "bigint"),
                     ("created_at", "timestamp_ntz")],
    "order_updates": [("update_id", "bigint"), ("batch_id", "int"), ("loaded_at", "timestamp_ntz"),
                      ("order_id", "bigint"), ("user_id", "bigint"), ("order_date", "date"), ("status", "string"),
                      ("total_cents", "bigint"), ("updated_at", "timestamp_ntz"), ("discount_code", "string"),
                      ("note", "string")],
    "customer_updates": [("change_id", "bigint"), ("customer_id", "bigint"), ("first_name", "string"),
                         ("last_name", "string"), ("email", "string"), ("gender", "string"),
                         ("ip_address", "string"), ("op", "string"), ("updated_at", "timestamp_ntz"),
                         ("received_at", "timestamp_ntz")],
    "user_seed": [(c, "string") for c in ("id", "first_name", "last_name", "email", "gender", "ip_address",
                                          "zip_code", "is_active", "score", "age", "signed_up_at", "birth_date")],
    "payment_methods": [("method", "string"), ("label", "string"), ("is_prepaid", "boolean"),
                        ("active", "boolean"), ("sort_order", "int")],
}

CATALOG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS position, '{ty}' AS data_type, "
    f"count(*) AS row_count, count(*) - count(\"{c}\") AS null_count, count(DISTINCT \"{c}\") AS distinct_count "
    f"FROM {t}"
    for t, cols in SHOP_TABLE_COLUMNS.items() for i, (c, ty) in enumerate(cols))


def shop_catalog_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the shop's seven tables in a catalog database and profile every column."""
    db = job_database(spark, "catalog")
    for name in SHOP_TABLE_COLUMNS:
        spark.sql(f"CREATE TABLE {quote(db + '.' + name)} USING parquet LOCATION '{table_path(data_dir, name)}'")
    tables = catalog_tables(spark, db)
    ordered = {n: tables[n] for n in SHOP_TABLE_COLUMNS}
    return catalog_profile(ordered)
