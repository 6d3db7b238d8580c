import pytest

from tablewright.plans import shop
from tests.oracle import assert_same_rows

CASES = [
    (shop.payment_pivot_job, shop.ORDERS_MART_SQL),
    (shop.shop_build_job, shop.CUSTOMERS_MART_SQL),
    (shop.shop_data_tests_job, shop.SHOP_DATA_TESTS_SQL),
    (shop.staged_payments_job, shop.STAGED_PAYMENTS_SQL),
    (shop.source_payments_job, shop.SOURCE_PAYMENTS_SQL),
    (shop.status_counts_job, shop.STATUS_COUNTS_SQL),
    (shop.distinct_emails_job, shop.DISTINCT_EMAILS_SQL),
    (shop.order_status_log_job, shop.ORDER_STATUS_LOG_SQL),
    (shop.largest_payments_job, shop.LARGEST_PAYMENTS_SQL),
    (shop.email_domains_job, shop.EMAIL_DOMAINS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_sql_oracle(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d)


def test_status_counts_sorted(spark, small_dir):
    rows = shop.status_counts_job(spark, small_dir).collect()
    counts = [r.orders for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_source_schema_mismatch_is_an_error(spark, small_dir):
    from tablewright.sources.tables import SourceSchemaError, source, table_path
    with pytest.raises(SourceSchemaError):
        source(spark, table_path(small_dir, "raw_payments"), {"id": "bigint", "missing_col": "string"})
    with pytest.raises(SourceSchemaError):
        source(spark, table_path(small_dir, "raw_payments"), {"id": "string"})


def test_data_tests_store_failing_rows(spark, small_dir):
    db = shop.build_shop(spark, small_dir)
    verdicts = {r.test_name: r for r in shop.run_tests(spark, db, shop.declared_tests(spark, db)).collect()}
    assert len(verdicts) == 20
    stored = spark.table(f"{db}.test_failures__accepted_values_stg_orders_status").count()
    assert stored == verdicts["accepted_values_stg_orders_status"].failures
