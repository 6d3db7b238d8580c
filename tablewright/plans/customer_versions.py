"""The full customer history, rebuilt from the change log.

Snapshots see a customer only at their run times. The change log has every change, so versions between two runs can be
recovered from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.materialize import store_table
from tablewright.operators.snapshots import latest_per_key
from tablewright.plans.customer_history import read_changes
from tablewright.session import job_database

VERSIONED = ["first_name", "last_name", "email", "gender"]


def with_neighbour(rows: DataFrame, value: Column, name: str, ahead: bool = False) -> DataFrame:
    """Add ``value`` of the customer's previous row by ``updated_at`` (the next one with ``ahead``).

    Windows cover one month of a customer each, and one row per month carries the value over to the next, so a customer
    with very many changes is spread over many tasks.
    """
    def order(column: str) -> Column:
        return F.desc(column) if ahead else F.asc(column)
    last_in_month = (F.min_by if ahead else F.max_by)(F.struct(value.alias("value")), F.col("updated_at"))
    months = (rows.groupBy("customer_id", "month").agg(last_in_month.alias("carried"))
              .withColumn("carried", F.lag("carried").over(Window.partitionBy("customer_id").orderBy(order("month")))))
    inside = Window.partitionBy("customer_id", "month").orderBy(order("updated_at"))
    return (rows.withColumn(name, F.lag(F.struct(value.alias("value"))).over(inside))
            .join(months, ["customer_id", "month"])
            .withColumn(name, F.coalesce(name, "carried")["value"]).drop("carried"))


def with_upserts_before(rows: DataFrame) -> DataFrame:
    """Add the number of the customer's upserts before each row, and in all; counted by month, then carried over."""
    upserts = F.count_if(F.col("op") == "upsert")
    customer = Window.partitionBy("customer_id")
    months = (rows.groupBy("customer_id", "month").agg(upserts.alias("n")).withColumns({
        "earlier": F.sum("n").over(customer.orderBy("month")) - F.col("n"), "n_upserts": F.sum("n").over(customer)}).drop("n"))
    so_far = upserts.over(Window.partitionBy("customer_id", "month").orderBy("updated_at"))
    return (rows.withColumn("upserts_before", so_far - (F.col("op") == "upsert").cast("int"))
            .join(months, ["customer_id", "month"])
            .withColumn("upserts_before", F.col("upserts_before") + F.col("earlier")).drop("earlier"))


def customer_versions(changes: DataFrame) -> DataFrame:
    """Every version of every customer: its values, when it held, and the number of upserts that it spans.

    Of changes at one time the one with the greatest ``change_id`` counts. An upsert that changes nothing continues the
    version before it; a version ends with the next one or with a delete.
    """
    rows = latest_per_key(changes.select("customer_id", "updated_at", "change_id", "op", *VERSIONED),
                          ["customer_id", "updated_at"], ["change_id"])
    state = F.struct("op", *VERSIONED)
    rows = with_neighbour(rows.withColumn("month", F.trunc("updated_at", "month")), state, "before")
    is_edge = F.when(F.col("op") == "upsert", ~F.col("before").eqNullSafe(state)).otherwise(F.col("before.op") == "upsert")
    edges = with_upserts_before(rows).where(is_edge)
    edges = with_neighbour(edges, F.struct("updated_at", "upserts_before"), "next", ahead=True)
    return edges.where("op = 'upsert'").select(
        "customer_id", *VERSIONED, F.col("updated_at").alias("valid_from"), F.col("next.updated_at").alias("valid_to"),
        (F.coalesce("next.upserts_before", "n_upserts") - F.col("upserts_before")).cast("bigint").alias("changes"))


def customer_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the versions of all customers as a table."""
    table = f"{job_database(spark, 'customer_versions')}.customer_versions"
    return store_table(customer_versions(read_changes(spark, data_dir)), table)


CUSTOMER_VERSIONS_SQL = """
WITH one AS (SELECT arg_max(u, u.change_id) AS r FROM customer_updates u GROUP BY u.customer_id, u.updated_at),
c AS (SELECT r.customer_id AS customer_id, r.updated_at AS changed_at, r.op AS op,
             row(r.first_name, r.last_name, r.email, r.gender) AS v FROM one),
b AS (SELECT *, lag(op) OVER (PARTITION BY customer_id ORDER BY changed_at) AS old_op,
             lag(v) OVER (PARTITION BY customer_id ORDER BY changed_at) AS old_v FROM c),
n AS (SELECT *, sum(CASE WHEN op = 'delete' OR old_op IS NULL OR old_op = 'delete' OR v IS DISTINCT FROM old_v
                         THEN 1 ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY changed_at) AS part FROM b),
g AS (SELECT customer_id, part, min(changed_at) AS valid_from, min(op) AS op, arg_min(v, changed_at) AS v, count(*) AS changes
      FROM n GROUP BY customer_id, part),
e AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY part) AS valid_to FROM g)
SELECT customer_id, v[1] AS first_name, v[2] AS last_name, v[3] AS email, v[4] AS gender, valid_from, valid_to, changes
FROM e WHERE op = 'upsert'
"""
