"""Current customers kept from the customer change log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.materialize import store_table
from tablewright.plans.order_feed import stream_location
from tablewright.session import job_database, job_folder
from tablewright.sources.tables import declared_schema, table_path
from tablewright.streaming.upserts import MICRO_BATCH_BYTES, StreamSpec, needs_start, run_upsert_stream

# Declared schema of the customer change log.
CHANGE_COLUMNS = {"change_id": "bigint", "customer_id": "bigint", "first_name": "string", "last_name": "string",
                  "email": "string", "gender": "string", "ip_address": "string", "op": "string",
                  "updated_at": "timestamp", "received_at": "timestamp"}
CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "email", "gender", "ip_address", "updated_at"]
STATE_COLUMNS = CUSTOMER_COLUMNS + ["op", "change_id"]


def current_customers(spark: SparkSession, data_dir: str, table: str, checkpoint: str) -> DataFrame:
    """Stream the change log into ``table``, newest change per customer winning; return live customers.

    The stored table keeps each customer's newest change, deletes included as
    tombstones, so a late older upsert never revives a deleted customer. The
    stream runs twice; the second run resumes from the checkpoint. Called again
    with the same table and checkpoint, it goes on with the stored table.
    """
    schema = declared_schema(CHANGE_COLUMNS)
    if needs_start(spark, table, checkpoint):
        store_table(spark.createDataFrame([], schema).select(*STATE_COLUMNS), table)
    folder, pattern = stream_location(spark, table_path(data_dir, "customer_updates"))
    spec = StreamSpec(folder=folder, pattern=pattern, schema=schema, key="customer_id",
                      order=["updated_at", "change_id"], max_bytes_per_trigger=MICRO_BATCH_BYTES)
    for _ in range(2):
        run_upsert_stream(spark, spec, table, checkpoint, prepare=lambda df: df.select(*STATE_COLUMNS))
    return spark.table(table).filter(F.col("op") == "upsert").select(*CUSTOMER_COLUMNS)


def current_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live customers from the change log read as a stream, with deletes applied."""
    db = job_database(spark, "customer_stream")
    return current_customers(spark, data_dir, f"{db}.customers_state", job_folder(spark, "customer_stream"))


CURRENT_CUSTOMERS_SQL = """
WITH w AS (SELECT arg_max(u, (u.updated_at, u.change_id)) AS r FROM customer_updates u GROUP BY u.customer_id)
SELECT r.customer_id AS customer_id, r.first_name AS first_name, r.last_name AS last_name, r.email AS email,
       r.gender AS gender, r.ip_address AS ip_address, r.updated_at AS updated_at
FROM w WHERE r.op = 'upsert'
"""
