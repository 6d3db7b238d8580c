"""Keyed upserts of arriving files through Structured Streaming.

Files landing in a folder are read as a stream with a declared schema. Each
micro-batch is applied to a stored table with a *newest wins* rule: per key,
the row with the greatest order columns (for example ``updated_at`` then a
change id) is kept, whether it was stored before or arrives now. That rule
makes every micro-batch idempotent, so a batch replayed after a failure
(``foreachBatch`` gives at-least-once delivery) changes nothing, and rows
that arrive late never replace newer ones. Deletes are kept as tombstones in
the stored table, so a late older upsert cannot bring a deleted key back;
readers filter them out.

The stream runs with ``trigger(availableNow=True)``: it processes everything
available, records its progress in the checkpoint and stops. Running it
again resumes from the checkpoint.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.incremental import rewrite_partitions
from tablewright.operators.materialize import partition_columns, relation_kind, staged, store_table
from tablewright.operators.snapshots import latest_per_key


def upsert_newest(target: DataFrame, batch: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """Per key, the newest row of target and batch together (greatest ``order`` values).

    One grouped aggregate over the union, with map-side partial results: no
    join, and a key with many rows is reduced inside each task before the shuffle. NULL order
    values rank below any value.
    """
    batch = batch.select(*target.columns)
    return latest_per_key(target.unionByName(batch), key, order)


#: Input of one micro-batch: each one rewrites what it touches of the target, so it should be worth that.
MICRO_BATCH_BYTES = 16 * 1024 ** 3


@dataclass
class StreamSpec:
    """Where a keyed stream reads from, how its rows are ordered, and how much a micro-batch takes (files or bytes)."""

    folder: str
    schema: T.StructType
    key: str | list[str]
    order: list[str]
    pattern: str | None = None
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int | None = None


def run_upsert_stream(spark: SparkSession, spec: StreamSpec, table: str, checkpoint: str,
                      prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
                      on_batch: Callable[[int], None] | None = None) -> int:
    """Apply all available files to ``table`` with newest-wins upserts, then stop.

    ``prepare`` maps raw stream rows to the table's columns (it must keep the
    key and order columns). The table must exist. A partitioned table has
    only the partitions a micro-batch touches rewritten (those its rows go to
    and those holding its keys); an unpartitioned one is rewritten whole.
    ``on_batch`` is told each micro-batch's number of rows. Returns the number
    of micro-batches processed in this run.
    """
    if relation_kind(spark, table) != "table":
        raise ValueError(f"{table} must exist before the stream starts")
    reader = spark.readStream.schema(spec.schema)
    if spec.pattern:
        reader = reader.option("pathGlobFilter", spec.pattern)
    if spec.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", spec.max_files_per_trigger)
    if spec.max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", spec.max_bytes_per_trigger)
    stream = reader.parquet(spec.folder)
    batches: list[int] = []
    keys = [spec.key] if isinstance(spec.key, str) else list(spec.key)
    parts = partition_columns(spark, table)

    def apply(df: DataFrame, epoch: int) -> None:
        counted = Observation(f"micro_batch_{uuid.uuid4().hex[:8]}")
        if on_batch:
            df = df.observe(counted, F.count(F.lit(1)).alias("n"))
        if parts:
            with staged(prepare(df), table) as rows:
                rewrite_partitions(spark, table, rows, keys, parts,
                                   lambda scope: upsert_newest(scope, rows, spec.key, spec.order))
        else:
            store_table(upsert_newest(spark.table(table), prepare(df), spec.key, spec.order), table)
        batches.append(epoch)
        if on_batch:
            on_batch(counted.get["n"])

    query = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return len(batches)


def needs_start(spark: SparkSession, table: str, checkpoint: str) -> bool:
    """Whether a stream's target has yet to be created; an existing table is gone on with.

    A checkpoint without its table is an error: the stream would skip the input that the lost table held.
    """
    if relation_kind(spark, table) == "table":
        return False
    path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        raise ValueError(f"{checkpoint} is the checkpoint of a stream whose table {table} does not exist")
    return True
