"""The shop project: raw exports in, staging views and two marts out.

Sources are the shop's raw exports (``raw_customers``, ``raw_orders``,
``raw_payments``), declared with their schemas. Staging models rename
columns (and turn payment cents into currency units); they are kept as
views, so they cost nothing until a mart reads them. The marts are stored
as tables:

* ``customers``: per customer, first and latest order date, order count and
  lifetime value;
* ``orders``: per order row, the amount paid with each payment method and
  the total.

Both marts sum payments per order first (a partial aggregate before any
join), so the join with orders sees one row per order, and aggregate per
customer with map-side combining, so the guest account that holds a large
share of all orders never reaches one task as raw rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import split_piece
from tablewright.operators.checks import (accepted_values, not_null, relationships, unique,
                                          verdict)
from tablewright.operators.materialize import quote, store_table, store_view
from tablewright.session import job_database
from tablewright.sources.tables import check_schema, declared_schema, source, table_path

# Declared schemas of the shop's sources.
SOURCE_COLUMNS: dict[str, dict[str, str]] = {
    "raw_customers": {"id": "bigint", "first_name": "string", "last_name": "string", "email": "string",
                      "gender": "string", "ip_address": "string", "created_at": "timestamp"},
    "raw_orders": {"id": "bigint", "user_id": "bigint", "order_date": "date", "status": "string",
                   "updated_at": "timestamp"},
    "raw_payments": {"id": "bigint", "order_id": "bigint", "payment_method": "string", "amount": "bigint",
                     "created_at": "timestamp"},
    "payment_methods": {"method": "string", "label": "string", "is_prepaid": "boolean", "active": "boolean",
                        "sort_order": "int"},
}

# The payment methods the orders mart reports, in column order.
PAYMENT_METHODS = ("credit_card", "coupon", "bank_transfer", "gift_card")

# Order statuses the project accepts.
ORDER_STATUSES = ("placed", "shipped", "completed", "return_pending", "returned")


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the shop's sources with its declared schema (mismatch is an error)."""
    return source(spark, table_path(data_dir, name), SOURCE_COLUMNS[name], name=name)


def register_sources(spark: SparkSession, database: str, data_dir: str, names=None) -> None:
    """Declare the sources as external tables of ``database`` over their files."""
    for name in names or ("raw_customers", "raw_orders", "raw_payments"):
        path = table_path(data_dir, name)
        declared = declared_schema(SOURCE_COLUMNS[name])
        check_schema(spark.read.parquet(path).schema, declared, what=name)
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in declared.fields)
        spark.sql(f"CREATE TABLE {quote(database + '.' + name)} ({cols}) USING parquet LOCATION '{path}'")


# --- staging -------------------------------------------------------------

STAGING_SQL = {
    "stg_customers": "SELECT id AS customer_id, first_name, last_name FROM {db}.raw_customers",
    "stg_orders": "SELECT id AS order_id, user_id AS customer_id, order_date, status FROM {db}.raw_orders",
    "stg_payments": ("SELECT id AS payment_id, order_id, payment_method, "
                     "CAST(CAST(amount AS DECIMAL(20, 0)) / 100 AS DECIMAL(22, 2)) AS amount "
                     "FROM {db}.raw_payments"),
}


def cents_to_units(c) -> F.Column:
    """Exact conversion of integer cents to currency units, DECIMAL(22,2)."""
    return (F.col(c).cast("decimal(20,0)") / 100).cast("decimal(22,2)") if isinstance(c, str) else \
        (c.cast("decimal(20,0)") / 100).cast("decimal(22,2)")


def stage_payments(raw_payments: DataFrame) -> DataFrame:
    """payment_id, order_id, payment_method as is, amount in currency units."""
    return raw_payments.select(F.col("id").alias("payment_id"), "order_id", "payment_method",
                               cents_to_units("amount").alias("amount"))


def stage_orders(raw_orders: DataFrame) -> DataFrame:
    return raw_orders.select(F.col("id").alias("order_id"), F.col("user_id").alias("customer_id"),
                             "order_date", "status")


def stage_customers(raw_customers: DataFrame) -> DataFrame:
    return raw_customers.select(F.col("id").alias("customer_id"), "first_name", "last_name")


STAGED_PAYMENTS_SQL = """
SELECT id AS payment_id, order_id, payment_method,
       CAST(CAST(amount AS DECIMAL(20, 0)) / 100 AS DECIMAL(22, 2)) AS amount
FROM raw_payments
"""


def staged_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments staging model over the declared raw_payments source."""
    return stage_payments(read_source(spark, data_dir, "raw_payments"))


SOURCE_PAYMENTS_SQL = "SELECT id, order_id, payment_method, amount, created_at FROM raw_payments"


def source_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_payments read as a declared source: every row, declared columns and types."""
    return read_source(spark, data_dir, "raw_payments")


# --- marts ---------------------------------------------------------------

def _money(c: F.Column) -> F.Column:
    return c.cast("decimal(38,2)")


def orders_mart(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Per order row: amount per payment method (0 when unused) and the total.

    Payments are summed per order before the join. An order with no payments
    gets NULL in every amount; a sum whose terms are all NULL is NULL; other
    or misspelt methods count only toward ``amount``.
    """
    per_order = stg_payments.groupBy("order_id").agg(
        *[F.sum(F.when(F.col("payment_method") == m, F.col("amount")).otherwise(F.lit(0)))
          .alias(f"{m}_amount") for m in PAYMENT_METHODS],
        F.sum("amount").alias("amount"))
    o = stg_orders.alias("o")
    p = per_order.alias("p")
    return (o.join(p, F.col("o.order_id") == F.col("p.order_id"), "left")
            .select("o.order_id", "o.customer_id", "o.order_date", "o.status",
                    *[_money(F.col(f"p.{m}_amount")).alias(f"{m}_amount") for m in PAYMENT_METHODS],
                    _money(F.col("p.amount")).alias("amount")))


def customers_mart(stg_customers: DataFrame, stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Per customer: first and latest order date, order rows and lifetime value.

    A customer with no order rows gets NULL in all four measures; a repeated
    order row counts (and counts its payments) each time.
    """
    paid = stg_payments.groupBy("order_id").agg(F.sum("amount").alias("paid"))
    o = stg_orders.alias("o")
    per_customer = (o.join(paid.alias("p"), F.col("o.order_id") == F.col("p.order_id"), "left")
                    .groupBy(F.col("o.customer_id").alias("cid"))
                    .agg(F.min("o.order_date").alias("first_order"),
                         F.max("o.order_date").alias("most_recent_order"),
                         F.count(F.lit(1)).alias("number_of_orders"),
                         F.sum("p.paid").alias("customer_lifetime_value")))
    return (stg_customers.join(per_customer, F.col("customer_id") == F.col("cid"), "left")
            .select("customer_id", "first_name", "last_name", "first_order", "most_recent_order",
                    F.col("number_of_orders").cast("bigint").alias("number_of_orders"),
                    _money(F.col("customer_lifetime_value")).alias("customer_lifetime_value")))


ORDERS_MART_SQL = """
WITH per_order AS (
    SELECT order_id,
           sum(CASE WHEN payment_method = 'credit_card' THEN amount ELSE 0 END) AS credit_card_amount,
           sum(CASE WHEN payment_method = 'coupon' THEN amount ELSE 0 END) AS coupon_amount,
           sum(CASE WHEN payment_method = 'bank_transfer' THEN amount ELSE 0 END) AS bank_transfer_amount,
           sum(CASE WHEN payment_method = 'gift_card' THEN amount ELSE 0 END) AS gift_card_amount,
           sum(amount) AS amount
    FROM raw_payments GROUP BY order_id
)
SELECT o.id AS order_id, o.user_id AS customer_id, o.order_date, o.status,
       CAST(p.credit_card_amount / 100 AS DECIMAL(38, 2)) AS credit_card_amount,
       CAST(p.coupon_amount / 100 AS DECIMAL(38, 2)) AS coupon_amount,
       CAST(p.bank_transfer_amount / 100 AS DECIMAL(38, 2)) AS bank_transfer_amount,
       CAST(p.gift_card_amount / 100 AS DECIMAL(38, 2)) AS gift_card_amount,
       CAST(p.amount / 100 AS DECIMAL(38, 2)) AS amount
FROM raw_orders o LEFT JOIN per_order p ON p.order_id = o.id
"""

CUSTOMERS_MART_SQL = """
WITH paid AS (
    SELECT order_id, sum(amount) AS cents FROM raw_payments GROUP BY order_id
), per_customer AS (
    SELECT o.user_id AS cid, min(o.order_date) AS first_order, max(o.order_date) AS most_recent_order,
           count(*) AS number_of_orders, sum(p.cents) AS cents
    FROM raw_orders o LEFT JOIN paid p ON p.order_id = o.id
    GROUP BY o.user_id
)
SELECT c.id AS customer_id, c.first_name, c.last_name, pc.first_order, pc.most_recent_order,
       CAST(pc.number_of_orders AS BIGINT) AS number_of_orders,
       CAST(CAST(pc.cents AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2)) AS customer_lifetime_value
FROM raw_customers c LEFT JOIN per_customer pc ON pc.cid = c.id
"""


def payment_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders mart computed from the raw sources (not stored)."""
    return orders_mart(stage_orders(read_source(spark, data_dir, "raw_orders")),
                       stage_payments(read_source(spark, data_dir, "raw_payments")))


def build_shop(spark: SparkSession, data_dir: str, database: str | None = None) -> str:
    """Build the project: sources, staging views, then the two marts as tables.

    Returns the database holding them. A failing mart build leaves the
    previous table of that name readable (side build and swap).
    """
    db = database or job_database(spark, "shop")
    existing = {t.name for t in spark.catalog.listTables(db)}
    missing = [n for n in ("raw_customers", "raw_orders", "raw_payments") if n not in existing]
    register_sources(spark, db, data_dir, missing)
    for name, sql in STAGING_SQL.items():
        store_view(spark, f"{db}.{name}", sql.format(db=f"`{db}`"))
    stg = {n: spark.table(f"{db}.{n}") for n in STAGING_SQL}
    marts = {"orders": orders_mart(stg["stg_orders"], stg["stg_payments"]),
             "customers": customers_mart(stg["stg_customers"], stg["stg_orders"], stg["stg_payments"])}
    # The marts depend only on the staging views, so both builds run side by side.
    with ThreadPoolExecutor(max_workers=len(marts)) as pool:
        list(pool.map(lambda item: store_table(item[1], f"{db}.{item[0]}"), marts.items()))
    return db


def shop_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shop project end to end and return the stored customers mart."""
    db = build_shop(spark, data_dir)
    return spark.table(f"{db}.customers")


# --- the project's declared data tests ------------------------------------

def declared_tests(spark: SparkSession, db: str) -> dict[str, DataFrame]:
    """The project's 20 data tests, by name, each as a DataFrame of failing rows.

    unique and accepted_values report one failing row per offending value.
    """
    t = {n: spark.table(f"{db}.{n}") for n in
         ("customers", "orders", "stg_customers", "stg_orders", "stg_payments")}
    tests: dict[str, DataFrame] = {}
    for model, col in (("customers", "customer_id"), ("orders", "order_id"), ("stg_customers", "customer_id"),
                       ("stg_orders", "order_id"), ("stg_payments", "payment_id")):
        tests[f"unique_{model}_{col}"] = unique(t[model], col)
        tests[f"not_null_{model}_{col}"] = not_null(t[model], col)
    for col in ("customer_id", "amount", *[f"{m}_amount" for m in PAYMENT_METHODS]):
        tests[f"not_null_orders_{col}"] = not_null(t["orders"], col)
    tests["relationships_orders_customer_id"] = relationships(t["orders"], "customer_id", t["customers"],
                                                              "customer_id")
    tests["accepted_values_orders_status"] = accepted_values(t["orders"], "status", ORDER_STATUSES)
    tests["accepted_values_stg_orders_status"] = accepted_values(t["stg_orders"], "status", ORDER_STATUSES)
    tests["accepted_values_stg_payments_payment_method"] = accepted_values(t["stg_payments"], "payment_method",
                                                                           PAYMENT_METHODS)
    return tests


def run_tests(spark: SparkSession, db: str, tests: dict[str, DataFrame], store_failures: bool = True,
              parallelism: int = 8) -> DataFrame:
    """Verdicts of several tests as one DataFrame (test_name, failures, should_warn, should_error).

    With ``store_failures`` each test's failing rows are stored as a table
    ``<db>.test_failures__<test_name>`` and the verdict is computed from that
    table, so the failing rows are evaluated once and can be inspected
    afterwards. The tests are independent, so their jobs are submitted from
    ``parallelism`` driver threads and run side by side on the cluster.
    """
    def evaluate(item):
        name, failing = item
        if store_failures:
            failing = store_table(failing, f"{db}.test_failures__{name}")
        return verdict(failing).select(F.lit(name).alias("test_name"), "*")

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        verdicts = list(pool.map(evaluate, tests.items()))
    out = verdicts[0]
    for v in verdicts[1:]:
        out = out.unionByName(v)
    return out


def shop_data_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shop project, run its 20 declared data tests and return one verdict per test."""
    db = build_shop(spark, data_dir)
    return run_tests(spark, db, declared_tests(spark, db))


SHOP_DATA_TESTS_SQL = """
WITH stg_customers AS (SELECT id AS customer_id FROM raw_customers),
stg_orders AS (SELECT id AS order_id, user_id AS customer_id, status FROM raw_orders),
stg_payments AS (SELECT id AS payment_id, payment_method FROM raw_payments),
customers AS (SELECT id AS customer_id FROM raw_customers),
per_order AS (
    SELECT order_id,
           sum(CASE WHEN payment_method = 'credit_card' THEN amount ELSE 0 END) AS credit_card_amount,
           sum(CASE WHEN payment_method = 'coupon' THEN amount ELSE 0 END) AS coupon_amount,
           sum(CASE WHEN payment_method = 'bank_transfer' THEN amount ELSE 0 END) AS bank_transfer_amount,
           sum(CASE WHEN payment_method = 'gift_card' THEN amount ELSE 0 END) AS gift_card_amount,
           sum(amount) AS amount
    FROM raw_payments GROUP BY order_id),
orders AS (
    SELECT o.id AS order_id, o.user_id AS customer_id, o.status, p.credit_card_amount, p.coupon_amount,
           p.bank_transfer_amount, p.gift_card_amount, p.amount
    FROM raw_orders o LEFT JOIN per_order p ON p.order_id = o.id),
results AS (
    SELECT 'unique_customers_customer_id' AS test_name,
           (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null_customers_customer_id', (SELECT count(*) FROM customers WHERE customer_id IS NULL)
    UNION ALL SELECT 'unique_orders_order_id',
           (SELECT count(*) FROM (SELECT order_id FROM orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null_orders_order_id', (SELECT count(*) FROM orders WHERE order_id IS NULL)
    UNION ALL SELECT 'unique_stg_customers_customer_id',
           (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null_stg_customers_customer_id', (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL)
    UNION ALL SELECT 'unique_stg_orders_order_id',
           (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null_stg_orders_order_id', (SELECT count(*) FROM stg_orders WHERE order_id IS NULL)
    UNION ALL SELECT 'unique_stg_payments_payment_id',
           (SELECT count(*) FROM (SELECT payment_id FROM stg_payments WHERE payment_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null_stg_payments_payment_id', (SELECT count(*) FROM stg_payments WHERE payment_id IS NULL)
    UNION ALL SELECT 'not_null_orders_customer_id', (SELECT count(*) FROM orders WHERE customer_id IS NULL)
    UNION ALL SELECT 'not_null_orders_amount', (SELECT count(*) FROM orders WHERE amount IS NULL)
    UNION ALL SELECT 'not_null_orders_credit_card_amount', (SELECT count(*) FROM orders WHERE credit_card_amount IS NULL)
    UNION ALL SELECT 'not_null_orders_coupon_amount', (SELECT count(*) FROM orders WHERE coupon_amount IS NULL)
    UNION ALL SELECT 'not_null_orders_bank_transfer_amount',
           (SELECT count(*) FROM orders WHERE bank_transfer_amount IS NULL)
    UNION ALL SELECT 'not_null_orders_gift_card_amount', (SELECT count(*) FROM orders WHERE gift_card_amount IS NULL)
    UNION ALL SELECT 'relationships_orders_customer_id',
           (SELECT count(*) FROM orders o WHERE o.customer_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
    UNION ALL SELECT 'accepted_values_orders_status',
           (SELECT count(DISTINCT status) FROM orders WHERE status IS NOT NULL
              AND status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned'))
    UNION ALL SELECT 'accepted_values_stg_orders_status',
           (SELECT count(DISTINCT status) FROM stg_orders WHERE status IS NOT NULL
              AND status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned'))
    UNION ALL SELECT 'accepted_values_stg_payments_payment_method',
           (SELECT count(DISTINCT payment_method) FROM stg_payments WHERE payment_method IS NOT NULL
              AND payment_method NOT IN ('credit_card', 'coupon', 'bank_transfer', 'gift_card'))
)
SELECT test_name, CAST(failures AS BIGINT) AS failures, failures <> 0 AS should_warn, failures <> 0 AS should_error
FROM results
"""


# --- other project models --------------------------------------------------

def status_counts(raw_orders: DataFrame) -> DataFrame:
    """Rows per status value (NULL is one group), most frequent first, then by status."""
    return (raw_orders.groupBy("status").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("orders").desc(), F.col("status").asc_nulls_last()))


STATUS_COUNTS_SQL = """
SELECT status, count(*) AS orders FROM raw_orders GROUP BY status ORDER BY orders DESC, status ASC NULLS LAST
"""


def status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return status_counts(read_source(spark, data_dir, "raw_orders"))


def distinct_emails(users: DataFrame) -> DataFrame:
    """Distinct email values, compared exactly; NULL is one row if present."""
    return users.select("email").distinct()


DISTINCT_EMAILS_SQL = "SELECT DISTINCT email FROM user_seed"


def distinct_emails_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_emails(spark.read.parquet(table_path(data_dir, "user_seed")))


def order_status_log(raw_orders: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Export rows then feed rows as one log; every row and duplicate kept (UNION ALL)."""
    export = raw_orders.select(F.col("id").alias("order_id"), "user_id", "status", "updated_at",
                               F.lit("export").alias("origin"))
    feed = order_updates.select("order_id", "user_id", "status", "updated_at", F.lit("feed").alias("origin"))
    return export.unionByName(feed)


ORDER_STATUS_LOG_SQL = """
SELECT id AS order_id, user_id, status, updated_at, 'export' AS origin FROM raw_orders
UNION ALL
SELECT order_id, user_id, status, updated_at, 'feed' AS origin FROM order_updates
"""


def order_status_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_log(read_source(spark, data_dir, "raw_orders"),
                            spark.read.parquet(table_path(data_dir, "order_updates")))


def largest_payments(raw_payments: DataFrame, method: str = "credit_card", n: int = 100) -> DataFrame:
    """The ``n`` largest payments of one method, ranked by amount desc then id.

    A top-n: each task keeps its own best ``n`` rows before one small final
    merge (``TakeOrderedAndProject``), so no full sort or shuffle of the
    table happens.
    """
    top = (raw_payments.filter((F.col("payment_method") == method) & F.col("amount").isNotNull())
           .select("id", "order_id", "amount")
           .orderBy(F.col("amount").desc(), F.col("id").asc()).limit(n))
    w = Window.orderBy(F.col("amount").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "order_id", "amount")


LARGEST_PAYMENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY amount DESC, id) AS INTEGER) AS rank, id, order_id, amount
FROM raw_payments WHERE payment_method = 'credit_card' AND amount IS NOT NULL
ORDER BY amount DESC, id LIMIT 100
"""


def largest_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_payments(read_source(spark, data_dir, "raw_payments"))


def email_domains(raw_customers: DataFrame) -> DataFrame:
    """Customers per email domain: the second '@' piece, trimmed and lower-cased."""
    with_mail = raw_customers.filter(F.col("email").isNotNull() & F.col("email").contains("@"))
    domain = F.lower(F.trim(split_piece("email", "@", 2)))
    return with_mail.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("customers"))


EMAIL_DOMAINS_SQL = """
SELECT lower(trim(split_part(email, '@', 2))) AS domain, count(*) AS customers
FROM raw_customers WHERE email IS NOT NULL AND contains(email, '@') GROUP BY 1
"""


def email_domains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return email_domains(read_source(spark, data_dir, "raw_customers"))
