"""Running a job again keeps what earlier runs stored. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from tablewright.functions.columns import timestamp_text
from tablewright.operators.incremental import delete_insert_batches
from tablewright.operators.materialize import Layout, store_table
from tablewright.operators.schema import _wider
from tablewright.plans.customer_stream import current_customers
from tablewright.plans.users import load_user_seed
from tablewright.session import job_database, job_folder

NOW = dt.datetime(2024, 5, 1)


def test_a_stream_called_again_keeps_its_table(spark, tiny_dir):
    table, checkpoint = f"{job_database(spark, 'again')}.customers", job_folder(spark, "again")
    first = sorted(map(tuple, current_customers(spark, tiny_dir, table, checkpoint).collect()), key=str)
    again = sorted(map(tuple, current_customers(spark, tiny_dir, table, checkpoint).collect()), key=str)
    assert first and again == first
    spark.sql(f"DROP TABLE {table}")
    with pytest.raises(ValueError, match="checkpoint"):
        current_customers(spark, tiny_dir, table, checkpoint)


def test_the_user_seed_stores_its_column_report(spark, tmp_path):
    names = ["first_name", "last_name", "email", "gender", "ip_address", "birth_date"]
    (tmp_path / "seed.csv").write_text("id," + ",".join(names) + "\n1,Zoé,Ng,,,,01/31/1990\n")
    table = f"{job_database(spark, 'users')}.users"
    assert load_user_seed(spark, str(tmp_path / "seed.csv"), table)[0].first()["birth_date"] == dt.date(1990, 1, 31)
    longest = {r.column_name: r.max_bytes for r in spark.table(f"{table}_columns").collect()}
    assert (longest["first_name"], longest["last_name"], longest["email"]) == (4, 2, None)


def test_declared_types_keep_columns_apart(spark):
    rows = spark.createDataFrame([("a", "p", "b")], "a string, p string, b string")
    stored = store_table(rows, f"{job_database(spark, 'order')}.t", Layout(partition_by=("p",)), {"a": "varchar(5)"})
    assert stored.select("a", "p", "b").first() == ("a", "p", "b")


def test_decimals_that_cannot_hold_both_are_refused():
    assert _wider("decimal(10,2)", "decimal(12,4)") == "decimal(12,4)"
    with pytest.raises(ValueError):
        _wider("decimal(38,2)", "decimal(12,10)")


def test_catch_up_keeps_rows_without_a_key(spark):
    target = spark.createDataFrame([(None, 0, "old")], "k int, b int, v string")
    batches = spark.createDataFrame([(None, 1, "new"), (1, 1, "x")], "k int, b int, v string")
    assert sorted(r.v for r in delete_insert_batches(target, batches, "k", "b").collect()) == ["new", "x"]


def test_timestamp_text_ignores_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00.12' AS t").select(timestamp_text("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == "2024-03-10 02:30:00.120000"
