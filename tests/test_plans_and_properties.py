"""Plan shapes that matter at scale, and properties of the load operators on generated rows."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablewright.operators.materialize import Layout, store_table
from tablewright.operators import checks, incremental as inc
from tablewright.plans import order_models, quality, shop
from tablewright.session import job_database
from tests.oracle import as_multiset

BAD_JOINS = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_loads_plan_equi_joins(spark):
    t = spark.createDataFrame([(1, "a"), (None, "b")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (None, "y")], "k int, v string")
    for df in (inc.delete_insert_rows(t, b, "k", ["v <> 'z'"]), inc.merge_rows(t, b, "k", check_keys=False),
               checks.relationships(t, "k", b, "k")):
        plan = plan_of(df)
        assert not any(j in plan for j in BAD_JOINS), plan


@pytest.mark.parametrize("excluded", [None, ["v"]])
def test_a_small_merge_batch_is_broadcast_and_the_target_stays_put(spark, excluded):
    db = job_database(spark, "merge_plan")
    target = store_table(spark.range(100_000).selectExpr("id AS k", "id AS v", "repeat('x', 300) AS w"), f"{db}.target")
    batch = store_table(spark.range(99_999, 100_002).selectExpr("id AS k", "-id AS v", "'new' AS w"), f"{db}.batch")
    merged = inc.merge_rows(target, batch, "k", exclude_columns=excluded)
    plan = plan_of(merged)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    rows = {r.k: (r.v, r.w) for r in merged.where("k >= 99998").collect()}
    assert rows == {99_998: (99_998, "x" * 300), 99_999: (99_999 if excluded else -99_999, "new"),
                    100_000: (-100_000, "new"), 100_001: (-100_001, "new")}
    assert merged.count() == 100_002


def test_a_large_partition_value_is_written_by_many_tasks_and_small_ones_by_one(spark):
    db = job_database(spark, "spread")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    rows = spark.range(0, 200_000, 1, 32).selectExpr("IF(id < 190000, 100, 1) AS p",
                                                     "sha2(CAST(id AS STRING), 256) AS v")
    spark.conf.set(key, "256k")
    try:
        large = store_table(rows, f"{db}.large", Layout(partition_by=("p",)))
    finally:
        spark.conf.unset(key)
    assert len([f for f in large.inputFiles() if "p=100" in f]) > 8
    many = store_table(spark.range(0, 20_000, 1, 32).selectExpr("id % 40 AS p", "id"), f"{db}.many",
                       Layout(partition_by=("p",)))
    assert len(many.inputFiles()) == 40


def test_partition_values_become_filters_of_the_scan(spark):
    rows = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (None, "b", 3), (1, None, 4), (None, None, 5)],
                                 "p int, q string, v int")
    table = store_table(rows, f"{job_database(spark, 'pruned')}.t", Layout(partition_by=("p", "q")))
    wanted = rows.where("v IN (1, 3, 4)").select("p", "q").collect()
    found = table.filter(inc.in_partitions(wanted, ["p", "q"]))
    assert sorted(r.v for r in found.collect()) == [1, 3, 4]
    assert "PartitionFilters: []" not in plan_of(found)
    assert table.filter(inc.in_partitions([], ["p", "q"])).count() == 0


@pytest.mark.parametrize("job", [shop.payment_pivot_job, quality.orphan_payments_job, shop.email_domains_job])
def test_sql_jobs_start_no_python_workers(spark, tiny_dir, job):
    plan = plan_of(job(spark, tiny_dir))
    assert not any(n in plan for n in PYTHON_NODES)


def test_only_the_pandas_model_runs_python(spark, tiny_dir):
    assert "FlatMapGroupsInPandas" in plan_of(order_models.order_rhythm_job(spark, tiny_dir))


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = plan_of(shop.email_domains_job(spark, tiny_dir))
    assert "ReadSchema: struct<email:string>" in plan


# Generated rows: small keys (many repeats), NULL keys and NULL values included.
ROWS = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.text("ab", max_size=2))),
                max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    return spark.createDataFrame(rows, "k int, v string")


def collect(df):
    return as_multiset(tuple(r) for r in df.collect())


@SETTINGS
@given(target=ROWS, batch=ROWS)
def test_delete_insert_is_idempotent(spark, target, batch):
    t, b = frame(spark, target), frame(spark, batch)
    once = inc.delete_insert_rows(t, b, "k")
    assert collect(inc.delete_insert_rows(once, b, "k")) == collect(once)


@SETTINGS
@given(first=ROWS, second=ROWS)
def test_split_appends_equal_one_append(spark, first, second):
    t = frame(spark, [])
    split = inc.append_rows(inc.append_rows(t, frame(spark, first)), frame(spark, second))
    assert collect(split) == collect(inc.append_rows(t, frame(spark, first + second)))


@SETTINGS
@given(rows=ROWS.filter(lambda r: len(r) > 0), index=st.integers(0, 11))
def test_diff_finds_a_single_changed_cell(spark, rows, index):
    i = index % len(rows)
    changed = list(rows)
    changed[i] = (changed[i][0], "changed")
    d = checks.relation_diff(frame(spark, rows), frame(spark, changed)).first()
    assert (d.count_difference, d.only_in_a, d.only_in_b) == (0, 1, 1)
