"""Jobs over the shop's tables compared with SQL oracles on sf0.01 and the odd tables."""

import pytest

from tablewright.plans import column_jobs as cj
from tablewright.plans import materializations as mz
from tablewright.plans import quality as q
from tablewright.plans import users
from tests.oracle import assert_same_rows

CASES = [
    (q.duplicate_order_ids_job, q.DUPLICATE_ORDER_IDS_SQL),
    (q.payments_without_method_job, q.PAYMENTS_WITHOUT_METHOD_SQL),
    (q.unexpected_statuses_job, q.UNEXPECTED_STATUSES_SQL),
    (q.orphan_payments_job, q.ORPHAN_PAYMENTS_SQL),
    (q.early_payments_job, q.EARLY_PAYMENTS_SQL),
    (q.null_customer_verdicts_job, q.NULL_CUSTOMER_VERDICTS_SQL),
    (q.export_duplicates_diff_job, q.EXPORT_DUPLICATES_DIFF_SQL),
    (q.shop_catalog_profile_job, q.CATALOG_PROFILE_SQL),
    (cj.email_digests_job, cj.EMAIL_DIGESTS_SQL),
    (cj.payment_keys_job, cj.PAYMENT_KEYS_SQL),
    (cj.address_octets_job, cj.ADDRESS_OCTETS_SQL),
    (cj.payment_time_shifts_job, cj.PAYMENT_TIME_SHIFTS_SQL),
    (cj.customer_load_stamp_job, cj.CUSTOMER_LOAD_STAMP_SQL),
    (cj.birth_dates_job, cj.BIRTH_DATES_SQL),
    (mz.rebuilt_orders_table_job, mz.DISTINCT_ORDERS_SQL),
    (mz.positive_payments_view_job, mz.POSITIVE_PAYMENTS_SQL),
    (mz.active_flag_counts_job, mz.ACTIVE_FLAG_COUNTS_SQL),
    (mz.customer_emails_kind_change_job, mz.CUSTOMER_EMAILS_SQL),
    (mz.payments_by_month_job, mz.PAYMENTS_BY_MONTH_SQL),
    (users.user_types_job, users.USER_TYPES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql_oracle(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d)


def test_month_partition_reads_only_its_rows(spark, small_dir):
    from pyspark.sql import functions as F
    import datetime as dt
    t = mz.payments_by_month_job(spark, small_dir)
    month = dt.date(2024, 3, 1)
    one = t.filter(F.col("pay_month") == F.lit(month))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pay_month" in plan
    assert one.count() == t.filter(F.trunc(F.col("created_at").cast("date"), "month") == F.lit(month)).count()


def test_unsupported_digest_is_an_error():
    from tablewright.functions.columns import digest, split_piece
    with pytest.raises(ValueError):
        digest("x", "whirlpool")
    with pytest.raises(ValueError):
        split_piece("x", ".", 0)
