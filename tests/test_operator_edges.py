"""Operator paths not reached by the shop jobs: predicates on merge, column sync, widening, verdicts, pandas."""

import pytest

from tablewright.operators import checks, python_models
from tablewright.operators import incremental as inc
from tablewright.operators.materialize import declared_types, store_table, table_columns
from tablewright.operators.python_models import pandas_model
from tablewright.operators.schema import SchemaChangeError, widen_columns
from tablewright.session import job_database
from tests.oracle import as_multiset


def rows(df):
    return as_multiset(tuple(r) for r in df.collect())


def test_merge_predicates_limit_which_rows_can_match(spark):
    t = spark.createDataFrame([(1, "a", 1), (2, "b", 5)], "k int, v string, day int")
    b = spark.createDataFrame([(1, "A", 9), (2, "B", 9)], "k int, v string, day int")
    out = inc.merge_rows(t, b, "k", predicates=["day >= 3"])
    assert rows(out) == as_multiset([(1, "a", 1), (1, "A", 9), (2, "B", 9)])


def test_sync_all_columns_drops_columns_the_batch_lacks(spark):
    table = f"{job_database(spark, 'sync')}.t"
    store_table(spark.createDataFrame([(1, "a", "x")], "id int, v string, old string"), table)
    batch = spark.createDataFrame([(2, "b", 7)], "id int, v string, extra int")
    inc.incremental(batch, table, strategy="append", on_schema_change="sync_all_columns")
    assert table_columns(spark, table) == ["id", "v", "extra"]
    assert rows(spark.table(table)) == as_multiset([(1, "a", None), (2, "b", 7)])


def test_fail_policy_leaves_the_table_alone(spark):
    table = f"{job_database(spark, 'fail')}.t"
    store_table(spark.createDataFrame([(1, "a")], "id int, v string"), table)
    with pytest.raises(SchemaChangeError):
        inc.incremental(spark.createDataFrame([(2, "b", 1)], "id int, v string, x int"), table,
                        strategy="append", on_schema_change="fail")
    assert rows(spark.table(table)) == [(1, "a")]


def test_int_column_widens_to_bigint(spark):
    table = f"{job_database(spark, 'widen_int')}.t"
    store_table(spark.createDataFrame([(1,)], "n int"), table)
    changes = widen_columns(spark, table, spark.createDataFrame([(2 ** 40,)], "n bigint"))
    assert changes == {"n": "bigint"} and declared_types(spark, table)["n"] == "bigint"


def test_verdict_custom_calculation_and_severity(spark):
    failing = spark.createDataFrame([(3,), (4,)], "n int")
    v = checks.verdict(failing, checks.Thresholds(fail_calc="sum(n)", warn_if="> 5", error_if="> 100")).first()
    assert (v.failures, v.should_warn, v.should_error) == (7, True, False)
    w = checks.verdict(failing, checks.Thresholds(severity="warn")).first()
    assert (w.failures, w.should_warn, w.should_error) == (2, True, False)
    none = checks.verdict(failing.limit(0), checks.Thresholds(fail_calc="sum(n)")).first()
    assert none.failures is None and not none.should_warn and not none.should_error


def test_pandas_model_per_batch(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(20)], "id long, x double")
    out = pandas_model(df, lambda p: p.assign(y=p["x"] * 2), "id long, x double, y double")
    assert sorted(r.y for r in out.collect()) == [2.0 * i for i in range(20)]


def test_pandas_model_takes_many_whole_groups_per_call(spark, monkeypatch):
    monkeypatch.setattr(python_models, "PACKS", 3)
    rows = spark.range(500).selectExpr("if(id % 100 = 0, null, id % 100) AS k", "id AS x")

    def sums(pack):
        return pack.groupby("k", dropna=False, as_index=False).agg(x=("x", "sum"), rows=("x", "size")).assign(packed=len(pack))
    out = pandas_model(rows, sums, "k long, x long, rows long, packed long", group_by=["k"], many_groups=True).collect()
    assert len(out) == 100 and all(r.rows == 5 for r in out)
    assert {r.k: r.x for r in out} == {k or None: 1000 + 5 * k for k in range(100)}
    assert len({r.packed for r in out}) <= 3 and min(r.packed for r in out) > 5


def test_profile_measures_each_column_by_itself(spark):
    """One aggregate with several distinct counts would copy each row once per column and hold all values in one task."""
    rows = spark.createDataFrame([(1, "a" * 40, None), (1, None, None), (2, "a" * 40, None)], "x int, y string, z date")
    profile = checks.profile_table("t", rows)
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r)[1:] for r in profile.orderBy("position").collect()] == [
        ("x", 1, "int", 3, 0, 2), ("y", 2, "string", 3, 1, 1), ("z", 3, "date", 3, 3, 0)]
