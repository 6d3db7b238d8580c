"""Totals kept current by each load: moved rows, left groups, NULLs, missed refreshes and compactions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tablewright.operators import running_totals
from tablewright.operators.delta_loads import DeltaTable
from tablewright.operators.incremental import DuplicateKeyError
from tablewright.operators.running_totals import RunningTotals
from tablewright.plans import daily_sales
from tablewright.plans.order_feed import read_feed
from tablewright.plans.shop import read_source
from tablewright.session import job_database
from tests.oracle import as_multiset, assert_same_rows

SCHEMA = "id long, day string, amount long"


@pytest.fixture
def totals(spark):
    database = job_database(spark, "running_totals")
    return RunningTotals(DeltaTable(spark, f"{database}.things", "id"), f"{database}.by_day", "day",
                         {"things": F.lit(1), "amount": F.col("amount")})


def expected(rows):
    days = {}
    for _, day, amount in rows:
        days.setdefault(day, []).append(amount)
    sums = {day: [a for a in amounts if a is not None] for day, amounts in days.items()}
    return as_multiset((day, len(days[day]), sum(found) if found else None) for day, found in sums.items())


def found(totals):
    return as_multiset(tuple(r) for r in totals.current().collect())


def test_totals_equal_those_of_the_current_rows(spark, totals, monkeypatch):
    monkeypatch.setattr(running_totals, "MOST_LOADS", 3)
    rng = random.Random(3)
    stored = [(None, "mon", 1), (1, "mon", 5), (1, "mon", 5), (2, None, None)]
    totals.source.create(spark.createDataFrame(stored, SCHEMA))
    totals.refresh()
    assert found(totals) == expected(stored)
    for run in range(8):
        keys = rng.sample([None, 1, 2, 3, 4], 2)
        batch = [(k, rng.choice(["mon", "tue", "wed", None]), rng.choice([None, 1, 10])) for k in keys]
        gone = rng.sample([1, 2, 3, 4], 1)
        totals.source.load(spark.createDataFrame(batch, SCHEMA), gone=spark.createDataFrame([(k,) for k in gone], "id long"))
        stored = [row for row in stored if row[0] not in keys + gone] + batch
        if run in (2, 5):
            continue  # the next refresh takes in this load too
        totals.refresh()
        assert found(totals) == expected(stored), run
        before = spark.table(totals.name).inputFiles()
        totals.refresh()
        assert spark.table(totals.name).inputFiles() == before
        if run == 3:
            totals.source.compact()


def test_loads_folded_together_before_they_were_counted(spark, totals):
    totals.source.create(spark.createDataFrame([(1, "mon", 1), (2, "tue", 2)], SCHEMA))
    totals.refresh()
    totals.source.load(spark.createDataFrame([(2, "wed", 3)], SCHEMA))
    totals.source.compact()
    with pytest.raises(ValueError, match="folded together"):
        totals.source.changes(0)
    totals.refresh()
    assert found(totals) == [("mon", 1, 1), ("wed", 1, 3)]


def test_an_empty_table_gets_its_first_rows_later(spark, totals):
    totals.source.create(spark.createDataFrame([], SCHEMA))
    totals.refresh()
    assert found(totals) == []
    totals.source.load(spark.createDataFrame([(1, "mon", None)], SCHEMA))
    totals.refresh()
    assert found(totals) == [("mon", 1, None)]


def test_daily_sales(spark, tiny_dir):
    """Every 40th batch of both feeds."""
    some = "batch_id % 40 = 5"
    database = job_database(spark, "daily_sales_test")
    orders = DeltaTable(spark, f"{database}.orders", "order_id")
    feed = daily_sales.both_feeds(read_feed(spark, tiny_dir), daily_sales.read_preorders(spark, tiny_dir)).where(some)
    sales = daily_sales.load_daily_sales(orders, daily_sales.sales_totals(orders, f"{database}.sales"),
                                         read_source(spark, tiny_dir, "raw_orders"), feed)
    sql = daily_sales.DAILY_SALES_SQL
    for name in ("order_updates", "preorder_updates"):
        sql = sql.replace(f"FROM {name}", f"FROM {name} WHERE {some}")
    assert_same_rows(sales, sql, tiny_dir)


def test_a_load_and_its_totals_take_few_jobs(spark, totals):
    """A daily schedule pays for each job hundreds of times, so a small load must not start many."""
    totals.source.create(spark.createDataFrame([(1, "mon", 1), (2, "tue", 2)], SCHEMA))
    totals.refresh()
    spark.sparkContext.setJobGroup("small_load", "one load and its totals")
    totals.source.load(spark.createDataFrame([(2, "wed", 3)], SCHEMA), one_row_per_key=False)
    totals.refresh()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("small_load")
    spark.sparkContext.setJobGroup("after_small_load", "other tests")
    assert found(totals) == [("mon", 1, 1), ("wed", 1, 3)]
    assert len(jobs) <= 5


def test_batches_taken_in_together_leave_what_single_loads_leave(spark, totals):
    """Every load, and every load's difference of the totals, is the same either way."""
    together = RunningTotals(DeltaTable(spark, f"{totals.source.name}_2", "id"), f"{totals.name}_2", "day", totals.sums)
    start = [(None, "mon", 1), (1, "mon", 5), (1, "mon", 5), (2, None, None)]
    batches = [(7, 1, "tue", 2), (7, None, "mon", 4), (8, 3, "wed", None), (8, 1, "tue", 2), (11, 1, None, 9), (11, 2, "mon", 1)]
    waiting = spark.createDataFrame(batches, f"batch int, {SCHEMA}")
    for each in (totals, together):
        each.source.create(spark.createDataFrame(start, SCHEMA))
        each.refresh()
    for number in (7, 8, 11):
        totals.source.load(waiting.where(f"batch = {number}").drop("batch"))
        totals.refresh()
    together.source.load_all(waiting, "batch")
    together.refresh_each()
    together.refresh_each()
    for one, other in ((totals.source.rows, together.source.rows), (totals.name, together.name)):
        assert as_multiset(map(tuple, spark.table(other).collect())) == as_multiset(map(tuple, spark.table(one).collect()))
    with pytest.raises(DuplicateKeyError):
        together.source.load_all(spark.createDataFrame([(12, 1, "a", 1), (12, 1, "b", 1)], f"batch int, {SCHEMA}"), "batch")
