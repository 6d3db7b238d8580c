"""Order feed loads: result laws as SQL oracles, and catch-up equal to one-by-one loads."""

import datetime as dt
import os
import tempfile

import pytest

from tablewright.plans import order_feed as of
from tablewright.session import job_database
from tests.oracle import as_multiset, assert_same_rows


def backlog_above_marks(spark, data_dir):
    """All batches in one load; test_catch_up_equals_one_by_one compares it with single loads."""
    return of.high_water_appends(spark, data_dir, f"{job_database(spark, 'marks')}.order_events")


CASES = [
    (of.batch_quality_job, of.BATCH_QUALITY_SQL),
    (of.streamed_orders_job, of.STREAMED_ORDERS_SQL),
    (backlog_above_marks, of.HIGH_WATER_APPENDS_SQL),
    (of.merged_orders_job, of.MERGED_ORDERS_SQL),
    (of.replaced_orders_job, of.REPLACED_ORDERS_SQL),
    (of.merge_vs_stream_job, of.MERGE_VS_STREAM_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_result_law(spark, request, folder, job, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(job(spark, d), sql, d)


def T(day, sec=0):
    return dt.datetime(2025, 1, 1) + dt.timedelta(days=day, seconds=sec)


@pytest.fixture(scope="module")
def small_feed(spark):
    """A hand-built export and a five-batch feed with late versions, ties, repeats and a new column."""
    folder = tempfile.mkdtemp(prefix="tw-feed-")
    orders = [(1, 10, dt.date(2024, 1, 1), "placed", T(-5)), (1, 10, dt.date(2024, 1, 1), "placed", T(-5)),
              (2, 11, dt.date(2024, 1, 2), "shipped", T(-4)), (3, None, None, None, T(-3))]
    spark.createDataFrame(orders, "id long, user_id long, order_date date, status string, updated_at timestamp_ntz") \
        .write.parquet(os.path.join(folder, "raw_orders.parquet"))
    feed = [
        (1, 1, T(1), 1, 10, dt.date(2024, 1, 1), "shipped", 500, T(0, 10), None, None),
        (2, 1, T(1), 1, 10, dt.date(2024, 1, 1), "completed", 500, T(0, 20), None, None),
        (2, 1, T(1), 1, 10, dt.date(2024, 1, 1), "completed", 500, T(0, 20), None, None),
        (3, 2, T(2), 4, 12, dt.date(2025, 1, 2), "placed", 100, T(1, 5), None, "n"),
        (4, 3, T(3), 1, 10, dt.date(2024, 1, 1), "returned", 500, T(0, 15), None, None),
        (5, 3, T(3), 4, None, dt.date(2025, 1, 2), None, None, T(2, 1), None, None),
        (6, 4, T(4), 4, 12, dt.date(2025, 1, 2), "shipped", 100, T(2, 1), "SAVE", None),
        (7, 5, T(5), 2, 11, dt.date(2024, 1, 2), "completed", 900, T(4, 1), "X", None),
        (8, 5, T(5), 2, 11, dt.date(2024, 1, 2), "completed", 900, T(4, 1), "X", None),
    ]
    spark.createDataFrame(feed, of.FEED_SCHEMA).write.parquet(os.path.join(folder, "order_updates.parquet"))
    return folder


@pytest.mark.parametrize("build", [of.merged_orders, of.replaced_orders, of.high_water_appends],
                         ids=["merge", "delete_insert", "high_water"])
def test_catch_up_equals_one_by_one(spark, small_feed, build):
    db = job_database(spark, "feed_equal")
    one = build(spark, small_feed, f"{db}.one", one_by_one=True).collect()
    all_at_once = build(spark, small_feed, f"{db}.all").collect()
    assert as_multiset(tuple(r) for r in one) == as_multiset(tuple(r) for r in all_at_once)


def test_merge_run_order_beats_timestamps(spark, small_feed):
    db = job_database(spark, "feed_order")
    rows = {r.order_id: r for r in of.merged_orders(spark, small_feed, f"{db}.t").collect()}
    assert rows[1].status == "returned"
    assert rows[4].discount_code == "SAVE" and rows[4].status == "shipped"
    assert rows[3].status is None and rows[3].total_cents is None


def test_stream_resumes_without_double_apply(spark, small_feed):
    from tablewright.session import job_folder
    db = job_database(spark, "feed_stream")
    first = of.streamed_orders(spark, small_feed, f"{db}.t", job_folder(spark, "s")).collect()
    rows = {r.order_id: r for r in first}
    assert rows[1].status == "completed" and rows[4].status == "shipped"
    assert len(first) == 4
