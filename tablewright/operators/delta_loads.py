"""Keyed loads that add files instead of rewriting the table.

Every load is stored as one partition of a rows table, numbered in load order, next to the loads before it. A row is current
if no later load holds its key, so one rule serves both ways to load by key:

* merge: a load holds one row per key, which takes the place of the stored one;
* delete+insert: a load may hold several rows per key, and all of them take the place of the stored ones.

A load costs as much as its batch, however large the table. It counts from the moment its partition is registered, which
is one catalog step: readers see all of a load or nothing. Reading costs an aggregate over the keys, so ``compact``
stores the current rows as one more load now and then. That load holds all keys, which makes the earlier ones obsolete.

When many batches are waiting, ``load_all`` stores them in one pass, each as the load that it would have been by itself.

A load can also take keys out without putting rows in their place. ``changes`` tells which rows later loads took out and put
in, from which totals are kept current without reading the rest (see ``tablewright.operators.running_totals``).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.incremental import check_unique_key
from tablewright.operators.materialize import cluster_by_partition, quote, relation_kind, table_columns
from tablewright.operators.schema import add_columns, align

LOAD = "tw_load"
#: True in the rows that only say that their key was taken out.
GONE = "tw_gone"
#: In ``changes``: 1 for a row that was put in, -1 for one that was taken out.
SIGN = "tw_sign"
#: Loads kept apart; the next one first compacts them.
MOST_LOADS = 64


def table_folder(spark: SparkSession, table: str) -> str:
    """Where a table keeps its files."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").collect()
    return next(row["data_type"] for row in details if row["col_name"] == "Location").rstrip("/")


def new_folder(table_folder: str) -> str:
    """A folder for a load, new for each call, so that what a failed load left behind is never read."""
    return f"{table_folder}/load-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class DeltaTable:
    """A table kept current by ``key``: view ``name`` shows the current rows of table ``<name>__tw_rows``.

    NULL is a key like any other. One writer at a time is assumed.
    """

    spark: SparkSession
    name: str
    key: str

    @property
    def rows(self) -> str:
        return f"{self.name}__tw_rows"

    @cached_property
    def _folder(self) -> str:
        return table_folder(self.spark, self.rows)

    def create(self, first: DataFrame) -> None:
        """Store the first contents as they are, repeated rows included."""
        if relation_kind(self.spark, self.name) or relation_kind(self.spark, self.rows):
            raise ValueError(f"{self.name} exists already")
        columns = ", ".join(f"`{c}` {t}" for c, t in first.dtypes)
        self.spark.sql(f"CREATE TABLE {quote(self.rows)} ({columns}, {GONE} BOOLEAN, {LOAD} INT) USING parquet PARTITIONED BY ({LOAD})")
        self._store(first, new_folder(self._folder), 0)
        self._show()

    def loads(self) -> list[int]:
        """Numbers of the stored loads, in load order."""
        parts = self.spark.sql(f"SHOW PARTITIONS {quote(self.rows)}").collect()
        return sorted(int(row[0].partition("=")[2]) for row in parts)

    def load(self, batch: DataFrame, one_row_per_key: bool = True, new_columns: bool = False,
             gone: DataFrame | None = None) -> int:
        """Put a batch in the place of the stored rows with its keys, and return the number of the load.

        With ``one_row_per_key`` (a merge), a batch that repeats a key is refused and leaves the table as it was. With
        ``new_columns``, columns that the table lacks are added to it, NULL in stored rows; otherwise they are left out.
        The stored rows of the keys in ``gone`` are taken out, whether or not the batch has rows for them.
        """
        loads = self.loads()
        if len(loads) > MOST_LOADS:
            loads = [self.compact()]
        known = {c.lower() for c in table_columns(self.spark, self.rows)}
        added = [c for c in batch.columns if c.lower() not in known] if new_columns else []
        if added:
            add_columns(self.spark, self.rows, batch, added)
            self._show()
        self._store(batch, new_folder(self._folder), loads[-1] + 1, one_row_per_key, gone)
        return loads[-1] + 1

    def load_all(self, batches: DataFrame, order: str) -> int:
        """Merge waiting batches in one pass, each as a load of its own in the order of column ``order``.

        Rows without a value there belong to no batch. If a batch repeats a key, none is loaded. Returns the last load's number.
        """
        last = self.loads()[-1]
        waiting = [row[0] for row in batches.select(order).where(F.col(order).isNotNull()).distinct().orderBy(order).collect()]
        if not waiting:
            return last
        numbers = self.spark.createDataFrame(list(enumerate(waiting, last + 1)), f"{LOAD} int, tw_batch {dict(batches.dtypes)[order]}")
        stored = self.spark.table(self.rows)
        rows = batches.join(F.broadcast(numbers), F.col(order) == F.col("tw_batch")).withColumn(GONE, F.lit(False))
        folder, types = new_folder(self._folder), {f.name: f.dataType for f in stored.schema.fields}
        aligned = align(rows, stored.columns, fill_missing=True, types=types)
        cluster_by_partition(aligned, [LOAD]).write.partitionBy(LOAD).parquet(folder)
        check_unique_key(self.spark.read.schema(stored.schema).parquet(folder), [LOAD, self.key])
        added = " ".join(f"PARTITION ({LOAD} = {n}) LOCATION '{folder}/{LOAD}={n}'"
                         for n in range(last + 1, last + 1 + len(waiting)))
        self.spark.sql(f"ALTER TABLE {quote(self.rows)} ADD {added}")
        return last + len(waiting)

    def current(self) -> DataFrame:
        """The rows of each key's last load."""
        rows = self.spark.table(self.rows)
        last = rows.groupBy(F.col(self.key).alias("tw_key")).agg(F.max(LOAD).alias("tw_last"))
        same = rows[self.key].eqNullSafe(last["tw_key"]) & (rows[LOAD] == last["tw_last"])
        return rows.join(last, same, "left_semi").where(~F.col(GONE)).drop(LOAD, GONE)

    def changes(self, since: int) -> DataFrame:
        """The rows that the loads after load ``since`` took out and put in, told apart by ``tw_sign``.

        Only rows of the keys in those loads are compared. A compaction right after ``since`` holds the same rows as ``since``
        did and takes its place; if more loads were folded together, the changes can't be told any more, which is an error.
        """
        first = self.loads()[0]
        if first > since + 1:
            raise ValueError(f"{self.name}: the loads after {since} were folded together")
        since = max(since, first)
        # The load numbers only choose partitions, so Spark compiles the same code for every load once.
        rows = self.spark.table(self.rows)
        later = rows.where(F.col(LOAD) > since)
        touched = later.select(F.col(self.key).alias("tw_touched"))
        earlier = (rows.where(F.col(LOAD) <= since)
                   .join(touched, F.col(self.key).eqNullSafe(F.col("tw_touched")), "left_semi"))
        both = later.withColumn(SIGN, F.lit(1)).unionByName(earlier.withColumn(SIGN, F.lit(-1)))
        newest = F.rank().over(Window.partitionBy(self.key, SIGN).orderBy(F.desc(LOAD)))
        return both.withColumn("tw_rank", newest).where((F.col("tw_rank") == 1) & ~F.col(GONE)).drop(LOAD, GONE, "tw_rank")

    def changes_by_load(self, since: int) -> DataFrame:
        """What each load after load ``since`` took out and put in, told apart by ``tw_sign`` and the load's number ``tw_load``.

        A row is taken out by the next load that holds its key.
        """
        if self.loads()[0] > since:
            raise ValueError(f"{self.name}: the loads after {since} were folded together")
        rows = self.spark.table(self.rows)
        touched = rows.where(F.col(LOAD) > since).select(F.col(self.key).alias("tw_touched"))
        later = Window.partitionBy(self.key).orderBy(F.desc(LOAD)).rangeBetween(Window.unboundedPreceding, -1)
        known = (rows.join(touched, F.col(self.key).eqNullSafe(F.col("tw_touched")), "left_semi")
                 .withColumn("tw_next", F.min(LOAD).over(later)).where(~F.col(GONE)))
        events = F.array(F.struct(F.col(LOAD).alias("load"), F.lit(1).alias("sign")),
                         F.struct(F.col("tw_next").alias("load"), F.lit(-1).alias("sign")))
        return (known.withColumn("tw_event", F.explode(events)).where(F.col("tw_event.load") > since)
                .withColumn(SIGN, F.col("tw_event.sign")).withColumn(LOAD, F.col("tw_event.load"))
                .drop(GONE, "tw_next", "tw_event"))

    def compact(self) -> int:
        """Store the current rows as a load of their own, drop the earlier ones, and return its number."""
        old = self.loads()
        self._store(self.current(), new_folder(self._folder), old[-1] + 1)
        gone = ", ".join(f"PARTITION ({LOAD} = {n})" for n in old)
        self.spark.sql(f"ALTER TABLE {quote(self.rows)} DROP {gone}")
        return old[-1] + 1

    def _store(self, batch: DataFrame, folder: str, number: int, one_row_per_key: bool = False,
               gone: DataFrame | None = None) -> None:
        stored = self.spark.table(self.rows).drop(LOAD)
        batch = batch.withColumn(GONE, F.lit(False))
        if gone is not None:
            keys = gone.select(self.key).distinct().withColumn(GONE, F.lit(True))
            batch = batch.unionByName(keys, allowMissingColumns=True)
        types = {f.name: f.dataType for f in stored.schema.fields}
        align(batch, stored.columns, fill_missing=True, types=types).write.parquet(folder)
        if one_row_per_key:
            check_unique_key(self.spark.read.schema(stored.schema).parquet(folder).where(~F.col(GONE)), self.key)
        self.spark.sql(f"ALTER TABLE {quote(self.rows)} ADD PARTITION ({LOAD} = {number}) LOCATION '{folder}'")

    def _show(self) -> None:
        columns = ", ".join(f"r.`{c}`" for c in table_columns(self.spark, self.rows) if c not in (LOAD, GONE))
        rows, key = quote(self.rows), f"`{self.key}`"
        self.spark.sql(f"CREATE OR REPLACE VIEW {quote(self.name)} AS SELECT {columns} FROM {rows} r LEFT SEMI JOIN"
                       f" (SELECT {key} AS tw_key, max({LOAD}) AS tw_last FROM {rows} GROUP BY {key}) l"
                       f" ON r.{key} <=> l.tw_key AND r.{LOAD} = l.tw_last WHERE NOT r.{GONE}")
