"""A profile of the order feed's columns, kept current by one load per month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.incremental import insert_overwrite
from tablewright.operators.materialize import Layout, relation_kind, store_table
from tablewright.operators.running_profile import distinct_count, merge_profiles, profile_part
from tablewright.plans.order_feed import dealt_out, read_feed
from tablewright.session import job_database

MONTH = "load_month"


def load_month_profile(table: str, month, rows: DataFrame) -> None:
    """Profile one month's rows and store the result in the month's partition; loading a month again replaces it."""
    profile = profile_part(rows).withColumn(MONTH, F.lit(month).cast("date"))
    if relation_kind(rows.sparkSession, table):
        insert_overwrite(profile, table)
    else:
        store_table(profile, table, Layout(partition_by=(MONTH,)))


def feed_profile(profiles: DataFrame) -> DataFrame:
    """The stored months' profiles, and the whole table's with a NULL month, derived from them."""
    whole = merge_profiles(profiles).withColumn(MONTH, F.lit(None).cast("date"))
    return profiles.unionByName(whole).select(MONTH, "column_name", "row_count", "null_count", distinct_count())


def feed_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of each order feed column, per month of loading and for the whole table."""
    feed = read_feed(spark, data_dir)
    table = f"{job_database(spark, 'feed_profile')}.feed_profiles"
    by_month = feed.withColumn(MONTH, F.trunc("loaded_at", "month"))
    month_rows = dealt_out(by_month, MONTH)
    for (month,) in by_month.select(MONTH).distinct().orderBy(MONTH).collect():
        load_month_profile(table, month, month_rows(month).drop(MONTH))
    return feed_profile(spark.table(table))
