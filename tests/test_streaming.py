"""Newest-wins stream upserts: cut into micro-batches, restarted, into plain and partitioned tables."""

import datetime as dt
import os
import tempfile

import pytest

from tablewright.operators.materialize import Layout, store_table
from tablewright.session import job_database, job_folder
from tablewright.streaming.upserts import StreamSpec, run_upsert_stream, upsert_newest
from tests.oracle import as_multiset

SCHEMA = "k long, v string, t timestamp_ntz, n long, bucket int"


def T(h):
    return dt.datetime(2025, 1, 1) + dt.timedelta(hours=h)


FILES = [
    [(1, "a", T(1), 1, 1), (2, "b", T(1), 2, 0), (1, "a2", T(2), 3, 1)],
    [(1, "late", T(0), 4, 1), (3, "c", T(5), 5, 1), (2, "b2", T(3), 6, 0)],
    [(3, "c-tie", T(5), 7, 1), (2, "b2", T(3), 6, 0)],
]


@pytest.fixture(scope="module")
def landing(spark):
    folder = tempfile.mkdtemp(prefix="tw-landing-")
    for i, rows in enumerate(FILES):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    flat = tempfile.mkdtemp(prefix="tw-flat-")
    for i in range(len(FILES)):
        src = os.path.join(folder, f"part{i}")
        name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.link(os.path.join(src, name), os.path.join(flat, f"file{i}.parquet"))
    return flat


EXPECTED = as_multiset([(1, "a2", T(2), 3, 1), (2, "b2", T(3), 6, 0), (3, "c-tie", T(5), 7, 1)])


@pytest.mark.parametrize("partitioned", [False, True])
def test_stream_cut_and_restart_gives_newest_rows(spark, landing, partitioned):
    table = f"{job_database(spark, 'stream_test')}.current"
    empty = spark.createDataFrame([], SCHEMA)
    store_table(empty, table, Layout(partition_by=("bucket",)) if partitioned else None)
    spec = StreamSpec(folder=landing, schema=empty.schema, key="k", order=["t", "n"], max_files_per_trigger=1)
    checkpoint = job_folder(spark, "stream_test")
    assert run_upsert_stream(spark, spec, table, checkpoint, prepare=lambda df: df.select(*empty.columns)) == 3
    assert run_upsert_stream(spark, spec, table, checkpoint, prepare=lambda df: df.select(*empty.columns)) == 0
    got = spark.table(table).select(*empty.columns).collect()
    assert as_multiset(tuple(r) for r in got) == EXPECTED


def test_replayed_batch_changes_nothing(spark):
    rows = spark.createDataFrame(FILES[1], SCHEMA)
    once = upsert_newest(spark.createDataFrame(FILES[0], SCHEMA), rows, "k", ["t", "n"])
    twice = upsert_newest(once, rows, "k", ["t", "n"])
    assert as_multiset(tuple(r) for r in once.collect()) == as_multiset(tuple(r) for r in twice.collect())
