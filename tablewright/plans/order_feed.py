"""Keeping an orders table current from the daily order feed.

``order_updates`` arrives in daily batches (``batch_id``). Each row is one
version of an order; versions can arrive late, twice, or share a timestamp.
The jobs here load the feed the ways a team would:

* merge each batch on ``order_id`` (run order decides, so a late older
  version overwrites a newer one);
* delete+insert each batch (an order keeps exactly the rows of its latest batch);
* append only rows above the stored high-water mark;
* stream the feed and keep the newest version per order (late rows lose);

plus a per-batch quality report and a comparison of the merge and stream
results. A daily schedule runs one incremental load per batch
(``one_by_one=True``); a schedule that catches up on many batches applies
them in one set-based load that leaves the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.incremental import (delete_insert_batches, high_water_batches, high_water_mark,
                                               incremental, merge_batches, newer_than)
from tablewright.operators.materialize import Layout, cluster_by_partition, store_table
from tablewright.operators.schema import add_columns
from tablewright.operators.snapshots import latest_per_key
from tablewright.plans.shop import ORDER_STATUSES, read_source
from tablewright.session import job_database, job_folder
from tablewright.sources.tables import declared_schema, table_path
from tablewright.streaming.upserts import MICRO_BATCH_BYTES, StreamSpec, needs_start, run_upsert_stream

# Declared schema of the order feed.
FEED_COLUMNS = {"update_id": "bigint", "batch_id": "int", "loaded_at": "timestamp", "order_id": "bigint",
                "user_id": "bigint", "order_date": "date", "status": "string", "total_cents": "bigint",
                "updated_at": "timestamp", "discount_code": "string", "note": "string"}
FEED_SCHEMA: T.StructType = declared_schema(FEED_COLUMNS)

# Newest version first by update time, then by arrival (update_id).
VERSION_ORDER = ["updated_at", "update_id"]

CURRENT_ORDER_COLUMNS = ["order_id", "user_id", "order_date", "status", "total_cents", "discount_code",
                         "updated_at"]


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "order_updates"))


def batch_ids(feed: DataFrame) -> list[int]:
    """The delivered batch numbers in load order (one small aggregate; one value per day)."""
    return [r[0] for r in feed.select("batch_id").distinct().orderBy("batch_id").collect()]


def dealt_out(feed: DataFrame, column: str) -> Callable[[object], DataFrame]:
    """Deal a feed out by a column, in one pass, and return a function that reads the rows of one value and nothing else."""
    spark = feed.sparkSession
    folder = job_folder(spark, f"feed_by_{column}")
    cluster_by_partition(feed, [column]).write.partitionBy(column).parquet(folder)
    dealt = spark.read.schema(feed.schema).parquet(folder).select(*feed.columns)
    return lambda value: dealt.filter(F.col(column) == F.lit(value))


def by_batch(feed: DataFrame) -> Callable[[int], DataFrame]:
    """A function that reads one batch of the feed and nothing else."""
    return dealt_out(feed, "batch_id")


def newest_per_order(batch: DataFrame) -> DataFrame:
    """One row per order: the greatest ``updated_at``, ties to the greater ``update_id``.

    Exact repeats are identical rows, so picking the newest collapses them too.
    """
    return latest_per_key(batch, "order_id", VERSION_ORDER)


def export_as_current(raw_orders: DataFrame, with_discount: bool, with_update_id: bool = False) -> DataFrame:
    """The order export in the current-orders shape: feed-only columns are NULL."""
    cols = [F.col("id").alias("order_id"), "user_id", "order_date", "status",
            F.lit(None).cast("bigint").alias("total_cents")]
    if with_discount:
        cols.append(F.lit(None).cast("string").alias("discount_code"))
    cols.append("updated_at")
    if with_update_id:
        cols.append(F.lit(None).cast("bigint").alias("update_id"))
    return raw_orders.select(*cols)


def first_batch_with(feed: DataFrame, column: str):
    """The first batch in which ``column`` carries a value (when upstream added it), or None."""
    return feed.filter(F.col(column).isNotNull()).agg(F.min("batch_id")).first()[0]


def merged_orders(spark: SparkSession, data_dir: str, table: str, one_by_one: bool = False) -> DataFrame:
    """Load the export, then merge every feed batch in batch order; return the stored table.

    With ``one_by_one`` each batch is its own incremental merge run (as a
    daily schedule runs it), adding ``discount_code`` to the table when the
    first batch carries it. Otherwise the whole run of batches is applied in
    one catch-up load with the same result: each order takes its newest row
    of its highest batch.
    """
    feed = read_feed(spark, data_dir)
    incremental(export_as_current(read_source(spark, data_dir, "raw_orders").distinct(), with_discount=False), table)
    code_from = first_batch_with(feed, "discount_code")
    base = ["order_id", "user_id", "order_date", "status", "total_cents", "updated_at"]
    if one_by_one:
        for b in batch_ids(feed):
            cols = base + (["discount_code"] if code_from is not None and b >= code_from else [])
            batch = newest_per_order(feed.filter(F.col("batch_id") == b).select(*cols, "update_id")).select(*cols)
            incremental(batch, table, unique_key="order_id", strategy="merge",
                        on_schema_change="append_new_columns", stage_batch=False)
    else:
        cols = base + (["discount_code"] if code_from is not None else [])
        feed_rows = feed.select(*cols, "update_id", "batch_id")
        if code_from is not None:
            add_columns(spark, table, feed_rows, ["discount_code"])
        store_table(merge_batches(spark.table(table), feed_rows, "order_id", "batch_id", VERSION_ORDER), table)
    out = spark.table(table)
    if "discount_code" not in out.columns:
        out = out.withColumn("discount_code", F.lit(None).cast("string"))
    return out.select(*CURRENT_ORDER_COLUMNS)


def merged_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders brought up to date with a backlog of feed batches, merged on order_id in one catch-up load."""
    return merged_orders(spark, data_dir, f"{job_database(spark, 'orders_feed_merge')}.orders_current")


MERGED_ORDERS_SQL = """
WITH last_batch AS (SELECT order_id, max(batch_id) AS b FROM order_updates GROUP BY order_id),
pick AS (
    SELECT arg_max(u, (u.updated_at, u.update_id)) AS w
    FROM order_updates u JOIN last_batch l ON l.order_id = u.order_id AND l.b = u.batch_id
    GROUP BY u.order_id
)
SELECT w.order_id AS order_id, w.user_id AS user_id, w.order_date AS order_date, w.status AS status,
       w.total_cents AS total_cents, w.discount_code AS discount_code, w.updated_at AS updated_at
FROM pick
UNION ALL
SELECT DISTINCT id, user_id, order_date, status, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), updated_at
FROM raw_orders WHERE id NOT IN (SELECT order_id FROM last_batch)
"""


def replaced_orders(spark: SparkSession, data_dir: str, table: str, one_by_one: bool = False) -> DataFrame:
    """Load the export as is, then delete+insert every feed batch on order_id, repeats kept.

    With ``one_by_one`` each batch is its own incremental run; otherwise one
    catch-up load gives the same table: each order in the feed keeps exactly
    the rows of its highest batch.
    """
    feed = read_feed(spark, data_dir)
    cols = ["order_id", "user_id", "order_date", "status", "total_cents", "discount_code", "updated_at",
            "update_id"]
    incremental(export_as_current(read_source(spark, data_dir, "raw_orders"), True, True), table)
    if one_by_one:
        for b in batch_ids(feed):
            incremental(feed.filter(F.col("batch_id") == b).select(*cols), table, unique_key="order_id",
                        stage_batch=False)
    else:
        rows = feed.select(*cols, "batch_id")
        store_table(delete_insert_batches(spark.table(table), rows, "order_id", "batch_id"), table)
    return spark.table(table)


def replaced_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders brought up to date with a backlog of feed batches: delete+insert on order_id in one load, repeats kept."""
    return replaced_orders(spark, data_dir, f"{job_database(spark, 'orders_feed_delete_insert')}.orders_rows")


REPLACED_ORDERS_SQL = """
WITH last_batch AS (SELECT order_id, max(batch_id) AS b FROM order_updates GROUP BY order_id)
SELECT u.order_id, u.user_id, u.order_date, u.status, u.total_cents, u.discount_code, u.updated_at, u.update_id
FROM order_updates u JOIN last_batch l ON l.order_id = u.order_id AND l.b = u.batch_id
UNION ALL
SELECT id, user_id, order_date, status, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), updated_at, CAST(NULL AS BIGINT)
FROM raw_orders WHERE id NOT IN (SELECT order_id FROM last_batch)
"""

HIGH_WATER_COLUMNS = ["update_id", "batch_id", "order_id", "status", "updated_at"]


def high_water_appends(spark: SparkSession, data_dir: str, table: str, one_by_one: bool = False) -> DataFrame:
    """Append feed rows above the stored maximum updated_at, batch by batch, to an empty table.

    With ``one_by_one`` each run reads the stored maximum, then appends the
    batch's newer rows. Otherwise one catch-up append loads the same rows:
    each batch's mark is the running maximum of the batches before it,
    starting from the stored maximum.
    """
    feed = read_feed(spark, data_dir).select(*HIGH_WATER_COLUMNS)
    store_table(feed.limit(0), table)
    if one_by_one:
        batch = by_batch(feed)
        for b in batch_ids(feed):
            mark = high_water_mark(spark.table(table), "updated_at")
            incremental(newer_than(batch(b), mark, "updated_at"), table, strategy="append", stage_batch=False)
    else:
        mark = high_water_mark(spark.table(table), "updated_at")
        incremental(high_water_batches(feed, "updated_at", "batch_id", mark), table, strategy="append",
                    stage_batch=False)
    return spark.table(table)


def high_water_appends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows appended run by run above the stored high-water mark of updated_at."""
    return high_water_appends(spark, data_dir, f"{job_database(spark, 'orders_event_high_water')}.order_events",
                              one_by_one=True)


HIGH_WATER_APPENDS_SQL = """
WITH marks AS (
    SELECT batch_id, max(max(updated_at)) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS mark
    FROM order_updates GROUP BY batch_id
)
SELECT u.update_id, u.batch_id, u.order_id, u.status, u.updated_at
FROM order_updates u JOIN marks m ON m.batch_id = u.batch_id
WHERE m.mark IS NULL OR u.updated_at > m.mark
"""


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file-name pattern) to stream a table stored as one file or as a folder of files."""
    files = spark.read.parquet(path).inputFiles()
    clean = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(clean.split("/")[-1]) and \
            files[0].rstrip("/").split("/")[-1] == clean.split("/")[-1]:
        return clean.rsplit("/", 1)[0], clean.split("/")[-1]
    return clean, None


# Layout column of the streamed orders table: month of order_date, a fixed early month when
# the date is missing. A micro-batch rewrites only the months its orders are in or leave.
ORDER_MONTH = "order_month"
NO_DATE_MONTH = "1900-01-01"


def order_month(order_date: str = "order_date") -> F.Column:
    return F.coalesce(F.trunc(F.col(order_date), "month"), F.lit(NO_DATE_MONTH).cast("date"))


def run_order_stream(spark: SparkSession, raw_orders: DataFrame, feed_path: str, table: str, checkpoint: str,
                     max_bytes_per_trigger: int = MICRO_BATCH_BYTES) -> int:
    """Take what is new in the feed into the orders table, then stop; return the number of feed rows taken in.

    The first run creates the table from the order export; later ones go on with it.
    """
    start = export_as_current(raw_orders.distinct(), True, True).withColumn(ORDER_MONTH, order_month())
    if needs_start(spark, table, checkpoint):
        store_table(start, table, Layout(partition_by=(ORDER_MONTH,)))
    folder, pattern = stream_location(spark, feed_path)
    spec = StreamSpec(folder=folder, pattern=pattern, schema=FEED_SCHEMA, key="order_id",
                      order=VERSION_ORDER, max_bytes_per_trigger=max_bytes_per_trigger)
    columns = [c for c in start.columns if c != ORDER_MONTH]
    taken_in: list[int] = []
    run_upsert_stream(spark, spec, table, checkpoint, on_batch=taken_in.append,
                      prepare=lambda df: df.select(*columns).withColumn(ORDER_MONTH, order_month()))
    return sum(taken_in)


def run_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row on what a run did to a current-orders table: changed_rows (new or different) and table_rows."""
    old = before.select(F.col("order_id").alias("old_id"), F.struct(*CURRENT_ORDER_COLUMNS).alias("old"))
    changed = ~F.col("old").eqNullSafe(F.struct(*CURRENT_ORDER_COLUMNS))
    return (after.join(old, F.col("order_id") == F.col("old_id"), "left")
            .agg(F.count_if(changed).alias("changed_rows"), F.count("*").alias("table_rows")))


def streamed_orders(spark: SparkSession, data_dir: str, table: str, checkpoint: str,
                    max_bytes_per_trigger: int = MICRO_BATCH_BYTES) -> DataFrame:
    """Start from the distinct export, then stream the feed with newest-version-wins upserts.

    The stored table keeps ``update_id`` so ties on ``updated_at`` are decided
    by arrival; export rows have none and lose ties to feed versions. It is
    partitioned by order month, so each micro-batch rewrites only the months
    it touches. The stream runs twice: the second run resumes from the
    checkpoint and finds nothing new. A later call with the same table and
    checkpoint goes on with the stored table.
    """
    raw_orders = read_source(spark, data_dir, "raw_orders")
    for _ in range(2):
        run_order_stream(spark, raw_orders, table_path(data_dir, "order_updates"), table, checkpoint, max_bytes_per_trigger)
    return spark.table(table).select(*CURRENT_ORDER_COLUMNS)


def streamed_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders kept current from the feed read as a stream; newest version per order wins."""
    db = job_database(spark, "orders_feed_stream")
    return streamed_orders(spark, data_dir, f"{db}.orders_current", job_folder(spark, "orders_feed_stream"))


STREAMED_ORDERS_SQL = """
WITH versions AS (
    SELECT order_id, user_id, order_date, status, total_cents, discount_code, updated_at, update_id FROM order_updates
    UNION ALL
    SELECT id, user_id, order_date, status, NULL, NULL, updated_at, NULL FROM raw_orders
),
pick AS (SELECT arg_max(v, (v.updated_at, coalesce(v.update_id, -1))) AS w FROM versions v GROUP BY v.order_id)
SELECT w.order_id AS order_id, w.user_id AS user_id, w.order_date AS order_date, w.status AS status,
       CAST(w.total_cents AS BIGINT) AS total_cents, CAST(w.discount_code AS VARCHAR) AS discount_code,
       w.updated_at AS updated_at
FROM pick
"""


def changed_orders(merged: DataFrame, streamed: DataFrame) -> DataFrame:
    """Orders whose rows differ (NULL equal to NULL) between two current-orders tables."""
    a = merged.alias("a")
    b = streamed.alias("b")
    differs = None
    for c in CURRENT_ORDER_COLUMNS:
        d = ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))
        differs = d if differs is None else differs | d
    return (a.join(b, F.col("a.order_id") == F.col("b.order_id"), "full_outer").filter(differs)
            .select(F.coalesce("a.order_id", "b.order_id").alias("order_id"),
                    F.col("a.status").alias("merge_status"), F.col("b.status").alias("stream_status"),
                    F.col("a.updated_at").alias("merge_updated_at"), F.col("b.updated_at").alias("stream_updated_at")))


def merge_vs_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that end differently when the backlog is merged in batch order than when the newest version wins."""
    return changed_orders(merged_orders_job(spark, data_dir), streamed_orders_job(spark, data_dir))


MERGE_VS_STREAM_SQL = f"""
WITH a AS ({MERGED_ORDERS_SQL}), b AS ({STREAMED_ORDERS_SQL})
SELECT coalesce(a.order_id, b.order_id) AS order_id, a.status AS merge_status, b.status AS stream_status,
       a.updated_at AS merge_updated_at, b.updated_at AS stream_updated_at
FROM a FULL OUTER JOIN b ON a.order_id = b.order_id
WHERE a.order_id IS NULL OR b.order_id IS NULL
   OR a.user_id IS DISTINCT FROM b.user_id OR a.order_date IS DISTINCT FROM b.order_date
   OR a.status IS DISTINCT FROM b.status OR a.total_cents IS DISTINCT FROM b.total_cents
   OR a.discount_code IS DISTINCT FROM b.discount_code OR a.updated_at IS DISTINCT FROM b.updated_at
"""

# The feed's batch n is loaded n days after this date.
FEED_EPOCH = "2025-01-01"


def batch_quality(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Per batch: rows, exact repeats, orders, late versions and failing values.

    Late means ``updated_at`` before the day preceding the load
    (epoch + batch_id - 1 days). Orphan users are non-NULL ``user_id`` values
    with no customer. Copies are counted per distinct row, with the digest of
    the long notes in their place. Users are counted per batch before they meet
    the customers, so an account with very many orders is one row per batch there.
    """
    users = feed.filter(F.col("user_id").isNotNull()).groupBy("batch_id", "user_id").agg(F.count(F.lit(1)).alias("__tw_u"))
    orphans = (users.join(customers, users["user_id"] == customers["id"], "left_anti")
               .groupBy(F.col("batch_id").alias("__tw_batch")).agg(F.sum("__tw_u").alias("orphan_users")))
    copies = feed.withColumn("note", F.md5("note")).groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("__tw_n"))
    n = F.col("__tw_n")
    late_before = F.date_add(F.lit(FEED_EPOCH).cast("date"), F.col("batch_id") - 1).cast("timestamp_ntz")
    bad = F.col("status").isNotNull() & ~F.col("status").isin(list(ORDER_STATUSES))
    report = copies.groupBy("batch_id").agg(
        F.sum(n).cast("bigint").alias("n_rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.countDistinct("order_id").cast("bigint").alias("orders"),
        F.sum(F.when(F.col("updated_at") < late_before, n).otherwise(0)).cast("bigint").alias("late_rows"),
        F.sum(F.when(F.col("status").isNull(), n).otherwise(0)).cast("bigint").alias("null_status"),
        F.sum(F.when(bad, n).otherwise(0)).cast("bigint").alias("bad_status"))
    return (report.join(orphans, F.col("batch_id").eqNullSafe(F.col("__tw_batch")), "left")
            .select(*report.columns, F.coalesce("orphan_users", F.lit(0)).cast("bigint").alias("orphan_users")))


def batch_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of every delivered feed batch."""
    return batch_quality(read_feed(spark, data_dir), read_source(spark, data_dir, "raw_customers"))


BATCH_QUALITY_SQL = """
SELECT u.batch_id, count(*) AS n_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_updates d WHERE d.batch_id = u.batch_id))
           AS repeated_rows,
       count(DISTINCT u.order_id) AS orders,
       count(*) FILTER (WHERE u.updated_at < CAST(DATE '2025-01-01' + (u.batch_id - 1) * INTERVAL 1 DAY AS TIMESTAMP))
           AS late_rows,
       count(*) FILTER (WHERE u.status IS NULL) AS null_status,
       count(*) FILTER (WHERE u.status IS NOT NULL
                          AND u.status NOT IN ('placed', 'shipped', 'completed', 'return_pending', 'returned'))
           AS bad_status,
       count(*) FILTER (WHERE u.user_id IS NOT NULL AND u.user_id NOT IN (SELECT id FROM raw_customers))
           AS orphan_users
FROM order_updates u GROUP BY u.batch_id
"""
