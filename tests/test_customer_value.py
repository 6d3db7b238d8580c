from tablewright.plans.customer_value import (CUSTOMER_LIFETIME_VALUE_SQL, customer_lifetime_value,
                                              customer_lifetime_value_job)
from tests.oracle import assert_same_rows


def test_matches_sql_oracle(spark, small_dir):
    assert_same_rows(customer_lifetime_value_job(spark, small_dir), CUSTOMER_LIFETIME_VALUE_SQL, small_dir)


def test_matches_sql_oracle_on_odd_rows(spark, odd_dir):
    assert_same_rows(customer_lifetime_value_job(spark, odd_dir), CUSTOMER_LIFETIME_VALUE_SQL, odd_dir)


def test_customers_without_orders_get_nulls(spark):
    import datetime as dt
    customers = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "c_custkey long, c_name string")
    orders = spark.createDataFrame(
        [(10, 1, dt.datetime(2001, 5, 1)), (11, 1, dt.datetime(2002, 1, 1)),
         (12, 2, dt.datetime(2001, 2, 1)), (13, 3, dt.datetime(1999, 1, 1))],
        "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz")
    lines = spark.createDataFrame([(10, 1.125), (10, 2.0), (11, 0.5), (None, 9.0)],
                                  "l_orderkey long, l_extendedprice double")
    rows = {r.customer_id: r for r in customer_lifetime_value(customers, orders, lines).collect()}
    assert rows[1].number_of_orders == 2
    assert str(rows[1].customer_lifetime_value) == "3.63"
    assert rows[2].number_of_orders == 1 and rows[2].customer_lifetime_value is None
    assert rows[3].first_order is None and rows[3].number_of_orders is None


def test_plan_pre_aggregates_line_items(spark, small_dir):
    plan = customer_lifetime_value_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
