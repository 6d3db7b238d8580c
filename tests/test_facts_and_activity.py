"""Payment facts, customer activity, rebuilt and erased histories, compared with SQL and on small made-up rows."""

import datetime as dt

import pytest

from tablewright.operators.incremental import incremental
from tablewright.operators.materialize import Layout, partition_columns
from tablewright.plans import active_customers as ac
from tablewright.plans import customer_versions as cv
from tablewright.plans import order_loads as ol
from tablewright.plans import payment_facts as pf
from tablewright.session import job_database
from tests.oracle import assert_same_rows

CASES = [
    (pf.payment_facts_job, pf.PAYMENT_FACTS_SQL),
    (ac.active_customers_job, ac.ACTIVE_CUSTOMERS_SQL),
    (cv.customer_versions_job, cv.CUSTOMER_VERSIONS_SQL),
    (ol.refreshed_payment_months_job, ol.REFRESHED_PAYMENT_MONTHS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d)


def test_a_full_refresh_keeps_the_partitions(spark):
    table = f"{job_database(spark, 'refresh')}.t"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "v int, p string")
    incremental(rows, table, layout=Layout(partition_by=("p",)))
    incremental(rows.where("v = 1"), table, full_refresh=True)
    assert partition_columns(spark, table) == ["p"] and spark.table(table).count() == 1
    incremental(rows.drop("p"), table, full_refresh=True)
    assert partition_columns(spark, table) == []


def test_no_orders_give_no_days(spark):
    assert ac.active_customers(spark.createDataFrame([], "user_id long, order_date date")).count() == 0
    one = spark.createDataFrame([(None, dt.date(2024, 1, 1)), (5, None)], "user_id long, order_date date")
    assert [tuple(r) for r in ac.active_customers(one).collect()] == [(dt.date(2024, 1, 1), 1, 0, 0)]
