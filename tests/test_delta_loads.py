"""Keyed loads that add files: merges, replaced groups, new columns, compaction and refused batches."""

from __future__ import annotations

import random

import pytest

from tablewright.operators.delta_loads import DeltaTable
from tablewright.operators.incremental import DuplicateKeyError
from tablewright.plans import daily_orders
from tablewright.plans.order_feed import read_feed
from tablewright.plans.shop import read_source
from tablewright.session import job_database
from tests.oracle import as_multiset, assert_same_rows

SCHEMA = "id long, value string"


@pytest.fixture
def table(spark):
    return DeltaTable(spark, f"{job_database(spark, 'delta_loads')}.things", "id")


def rows_of(df) -> list[tuple]:
    return as_multiset(tuple(r) for r in df.collect())


def test_merges_and_replacements_match_a_plain_version(spark, table):
    rng = random.Random(1)
    stored = [(None, "none"), (1, "a"), (1, "a"), (2, "b"), (3, None)]
    table.create(spark.createDataFrame(stored, SCHEMA))
    for run in range(6):
        merge = run % 2 == 0
        keys = rng.sample([None, 1, 2, 3, 4, 5], 3)
        batch = [(k, f"run{run}") for k in keys for _ in range(1 if merge else rng.randint(1, 3))]
        table.load(spark.createDataFrame(batch, SCHEMA), one_row_per_key=merge)
        stored = [row for row in stored if row[0] not in keys] + batch
        if run == 3:
            table.compact()
            assert len(table.loads()) == 1
        assert rows_of(table.current()) == rows_of(spark.table(table.name)) == as_multiset(stored)


def test_a_refused_batch_changes_nothing(spark, table):
    table.create(spark.createDataFrame([(1, "a")], SCHEMA))
    with pytest.raises(DuplicateKeyError):
        table.load(spark.createDataFrame([(1, "b"), (1, "c")], SCHEMA))
    assert table.loads() == [0] and rows_of(table.current()) == [(1, "a")]
    assert table.load(spark.createDataFrame([], SCHEMA)) == 1 and rows_of(table.current()) == [(1, "a")]


def test_new_columns_are_null_in_stored_rows(spark, table):
    table.create(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    table.load(spark.createDataFrame([(2, "c", 7)], SCHEMA + ", size int"), new_columns=True)
    table.load(spark.createDataFrame([(1, "d", "x")], SCHEMA + ", unknown string"))
    assert spark.table(table.name).columns == ["id", "value", "size"]
    assert rows_of(spark.table(table.name)) == as_multiset([(1, "d", None), (2, "c", 7)])


def test_a_load_writes_its_batch_only(spark, table):
    table.create(spark.range(100_000).selectExpr("id", "'x' AS value"))
    before = set(spark.table(table.rows).inputFiles())
    table.load(spark.createDataFrame([(5, "new")], SCHEMA))
    after = set(spark.table(table.rows).inputFiles())
    assert before < after and spark.read.parquet(*(after - before)).count() == 1


def test_daily_loads_of_the_order_feed(spark, tiny_dir):
    """Every 60th batch, some from before the discount code was added."""
    some = "batch_id % 60 = 5"
    feed, export = read_feed(spark, tiny_dir).where(some), read_source(spark, tiny_dir, "raw_orders")
    database = job_database(spark, "daily_orders")
    for name, run, sql in (("merged", daily_orders.merge_daily, daily_orders.MERGED_ORDERS_SQL),
                           ("replaced", daily_orders.replace_daily, daily_orders.REPLACED_ORDERS_SQL)):
        table = DeltaTable(spark, f"{database}.{name}", "order_id")
        found = run(table, export, feed)
        sql = sql.replace("order_updates", f"(SELECT * FROM order_updates WHERE {some})")
        columns = [c for c in found.columns if c != "discount_code"] + ["discount_code"]
        assert_same_rows(found.select(*columns), f"SELECT {', '.join(columns)} FROM ({sql})", tiny_dir)
