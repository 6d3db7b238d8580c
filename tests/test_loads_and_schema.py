"""Single-run incremental models and schema evolution jobs against SQL oracles."""

import pytest

from tablewright.plans import order_loads as ol
from tablewright.plans import schema_jobs as sj
from tests.oracle import assert_same_rows

CASES = [
    (ol.two_run_orders_job, ol.ALL_ORDERS_SQL),
    (ol.refreshed_feed_job, ol.REFRESHED_FEED_SQL),
    (ol.above_mark_job, ol.ABOVE_MARK_SQL),
    (ol.merged_first_month_job, ol.MERGED_FIRST_MONTH_SQL),
    (ol.merged_keep_origin_job, ol.MERGED_KEEP_ORIGIN_SQL),
    (ol.corrected_months_job, ol.CORRECTED_MONTHS_SQL),
    (sj.schema_policies_job, sj.SCHEMA_POLICIES_SQL),
    (sj.customers_without_profile_job, sj.CUSTOMERS_WITHOUT_PROFILE_SQL),
    (sj.widened_gender_job, sj.WIDENED_GENDER_SQL),
    (sj.orders_with_timestamp_dates_job, sj.ORDERS_WITH_TIMESTAMP_DATES_SQL),
    (sj.typed_users_job, sj.TYPED_USERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql_oracle(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d)


def test_widened_type_is_the_longest_value(spark, small_dir):
    from pyspark.sql import functions as F
    from tablewright.session import job_database
    table = f"{job_database(spark, 'widen_check')}.g"
    out = sj.widened_gender(spark, small_dir, table)
    longest = out.agg(F.max(F.char_length("gender"))).first()[0]
    assert longest > 10
    assert sj.declared_gender_type(spark, table) == f"varchar({longest})"


def test_altered_column_keeps_position(spark, small_dir):
    out = sj.orders_with_timestamp_dates_job(spark, small_dir)
    assert out.columns == ["id", "user_id", "order_date", "status", "updated_at"]
    assert dict(out.dtypes)["order_date"] == "timestamp_ntz"
