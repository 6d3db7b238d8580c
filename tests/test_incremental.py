import pytest
from pyspark.sql import functions as F

from tablewright.operators import incremental as inc
from tablewright.operators.materialize import partition_columns, store_table
from tablewright.session import job_database
from tests.oracle import as_multiset

SCHEMA = "k int, v string, day int"
TARGET = [(1, "a", 1), (2, "b", 1), (3, "c", 2), (None, "d", 2)]
BATCH = [(2, "B", 3), (3, "C", 3), (3, "C2", 3), (None, "D", 3), (4, "E", 3)]


@pytest.fixture()
def frames(spark):
    return spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(BATCH, SCHEMA)


def rows(df):
    return as_multiset(tuple(r) for r in df.collect())


def test_append_keeps_everything(frames):
    t, b = frames
    assert rows(inc.append_rows(t, b)) == as_multiset(TARGET + BATCH)


def test_delete_insert_replaces_whole_keys_and_null_matches_null(frames):
    t, b = frames
    assert rows(inc.delete_insert_rows(t, b, "k")) == as_multiset([(1, "a", 1)] + BATCH)


def test_delete_insert_predicate_narrows_only_the_delete(frames):
    t, b = frames
    out = inc.delete_insert_rows(t, b, "k", predicates=["day >= 2"])
    assert rows(out) == as_multiset([(1, "a", 1), (2, "b", 1)] + BATCH)


def test_merge_refuses_repeated_key(frames):
    t, b = frames
    with pytest.raises(inc.DuplicateKeyError):
        inc.merge_rows(t, b, "k")


def test_merge_upserts_and_null_overwrites(frames, spark):
    t, b = frames
    b = b.filter(~((F.col("k") == 3) & (F.col("v") == "C2")))
    out = inc.merge_rows(t, b, "k")
    assert rows(out) == as_multiset([(1, "a", 1), (2, "B", 3), (3, "C", 3), (None, "D", 3), (4, "E", 3)])
    nulls = spark.createDataFrame([(1, None, 9)], SCHEMA)
    assert rows(inc.merge_rows(t, nulls, "k")) == as_multiset([(1, None, 9)] + TARGET[1:])


def test_merge_exclude_keeps_target_values(frames):
    t, b = frames
    b = b.filter(~((F.col("k") == 3) & (F.col("v") == "C2")))
    out = inc.merge_rows(t, b, "k", exclude_columns=["day"])
    assert rows(out) == as_multiset([(1, "a", 1), (2, "B", 1), (3, "C", 2), (None, "D", 2), (4, "E", 3)])


def test_composite_key_null_parts_match(spark):
    t = spark.createDataFrame([(1, None, "x"), (1, "a", "y"), (2, "a", "z")], "a int, b string, v string")
    b = spark.createDataFrame([(1, None, "X")], "a int, b string, v string")
    assert rows(inc.delete_insert_rows(t, b, ["a", "b"])) == as_multiset([(1, "a", "y"), (2, "a", "z"), (1, None, "X")])


def test_high_water_mark_is_strict_and_empty_target_loads_all(spark):
    src = spark.createDataFrame([(1,), (2,), (3,)], "c int")
    assert rows(inc.newer_than(src, 2, "c")) == [(3,)]
    assert rows(inc.newer_than(src, inc.high_water_mark(src.limit(0), "c"), "c")) == [(1,), (2,), (3,)]


def test_incremental_runs_create_then_delete_insert(spark, frames):
    db = job_database(spark, "inc_test")
    t, b = frames
    name = f"{db}.target"
    assert inc.incremental(t, name, unique_key="k").created
    inc.incremental(b, name, unique_key="k")
    assert rows(spark.table(name)) == as_multiset([(1, "a", 1)] + BATCH)
    inc.incremental(b.filter("k = 4"), name, unique_key="k", strategy="merge")
    assert rows(spark.table(name)) == as_multiset([(1, "a", 1)] + BATCH)


def test_insert_overwrite_replaces_only_batch_partitions(spark, frames):
    db = job_database(spark, "overwrite_test")
    t, _ = frames
    name = f"{db}.parted"
    from tablewright.operators.materialize import Layout
    store_table(t, name, Layout(partition_by=("day",)))
    assert partition_columns(spark, name) == ["day"]
    store_table(spark.table(name), name, Layout(partition_by=("day",)))
    assert rows(spark.table(name)) == as_multiset(TARGET)
    inc.incremental(spark.createDataFrame([(7, "n", 2)], SCHEMA), name, strategy="insert_overwrite")
    assert rows(spark.table(name)) == as_multiset([(1, "a", 1), (2, "b", 1), (7, "n", 2)])


def test_failed_build_keeps_old_table(spark, frames):
    db = job_database(spark, "swap_test")
    t, _ = frames
    name = f"{db}.kept"
    store_table(t, name)
    bad = t.withColumn("v", F.expr("assert_true(k IS NULL OR k < 0)").cast("string"))
    with pytest.raises(Exception):
        store_table(bad, name)
    assert rows(spark.table(name)) == as_multiset(TARGET)


def _files_of(spark, table, day):
    return sorted(spark.table(table).filter(F.col("day") == day).inputFiles())


@pytest.mark.parametrize("strategy", ["delete+insert", "merge"])
def test_partitioned_keyed_load_rewrites_only_affected_partitions(spark, strategy):
    from tablewright.operators.materialize import Layout
    db = job_database(spark, "partitioned_keyed")
    name = f"{db}.parted"
    target = [(1, "a", 1), (2, "b", 1), (3, "c", 2), (5, "e", 4), (6, "f", 4)]
    # key 3 moves from partition 2 to 3 (partition 2 empties); key 6 stays in 4; partition 1 is untouched
    batch = [(3, "C", 3), (6, "F", 4), (7, "G", 3)]
    t = spark.createDataFrame(target, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    store_table(t, name, Layout(partition_by=("day",)))
    untouched = _files_of(spark, name, 1)
    inc.incremental(b, name, unique_key="k", strategy=strategy)
    expected = (inc.merge_rows(t, b, "k") if strategy == "merge" else inc.delete_insert_rows(t, b, "k"))
    assert rows(spark.table(name)) == rows(expected)
    assert _files_of(spark, name, 1) == untouched
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 3


def test_time_literals_keep_their_wall_clock_in_any_session_zone(spark):
    import datetime as dt
    from tablewright.functions.columns import ntz
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        moment = dt.datetime(2024, 7, 1, 0, 0, 0)
        got = spark.range(1).select(ntz(moment).alias("t")).first().t
        assert got == moment
        src = spark.createDataFrame([(dt.datetime(2024, 7, 1, 0, 0, 1),), (moment,)], "c timestamp_ntz")
        assert inc.newer_than(src, moment, "c").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
