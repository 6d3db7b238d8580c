"""Incremental loads: bring a stored table up to date with a batch of new rows.

Each strategy is a pure function from (target, batch) DataFrames to the new
target contents, plus a sink that writes it:

* ``append``: the batch is added as new files; stored files are never rewritten.
* ``delete+insert``: stored rows whose key occurs in the batch are removed,
  then the whole batch is inserted, so whole groups (all lines of an order)
  are replaced. The batch is not deduplicated.
* ``merge``: an upsert; matched rows take the batch's values (NULLs included),
  other batch rows are inserted. A batch repeating a key is refused.
* ``insert_overwrite``: the partitions present in the batch are replaced,
  others keep their files.

Keys match NULL-safely (``<=>``), which still plans as a hash or sort-merge
equi-join. Keyed strategies rewrite the table through ``store_table``; the
join against the batch's keys is planned by Catalyst, and adaptive execution
turns it into a broadcast join at run time when the key set proves small.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ntz
from tablewright.operators.materialize import (Layout, cluster_by_partition, declared_types, partition_columns,
                                               quote, relation_kind, staged, store_table, table_columns)
from tablewright.operators.schema import align, reconcile, widen_columns

STRATEGIES = ("append", "delete+insert", "merge", "insert_overwrite")


class DuplicateKeyError(ValueError):
    """A merge batch holds a key more than once."""


def _keys(key: str | list[str] | None) -> list[str]:
    if key is None:
        return []
    return [key] if isinstance(key, str) else list(key)


def _match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def _predicate(p: str | Column) -> Column:
    return F.expr(p) if isinstance(p, str) else p


def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Target rows followed by batch rows, matched by column name; nothing removed."""
    return target.unionByName(align(batch, target.columns))


def delete_insert_rows(target: DataFrame, batch: DataFrame, key: str | list[str] | None,
                       predicates: list[str | Column] | None = None) -> DataFrame:
    """Remove target rows whose key occurs in the batch, then add every batch row.

    ``predicates`` (ANDed, on target columns) narrow which matched target rows
    may be deleted; a NULL predicate keeps the row. They never narrow the
    insert. Without a key this is an append.
    """
    keys = _keys(key)
    batch = align(batch, target.columns)
    if not keys:
        return target.unionByName(batch)
    batch_keys = batch.select(*keys).distinct()
    t, b = target.alias("t"), batch_keys.alias("b")
    cond = _match(t, b, keys)
    for p in predicates or []:
        cond = cond & F.coalesce(_predicate(p), F.lit(False))
    kept = t.join(b, cond, "left_anti")
    return kept.unionByName(batch)


def check_unique_key(batch: DataFrame, key: str | list[str]) -> None:
    """Raise DuplicateKeyError if any key value (NULL counting as a value) repeats."""
    keys = _keys(key)
    dup = batch.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = {k: dup[0][k] for k in keys}
        raise DuplicateKeyError(f"the batch holds key {shown} {dup[0]['count']} times; a merge needs one row per key")


def merge_rows(target: DataFrame, batch: DataFrame, key: str | list[str] | None,
               exclude_columns: list[str] | None = None,
               predicates: list[str | Column] | None = None,
               check_keys: bool = True) -> DataFrame:
    """Upsert: matched target rows take the batch's values, others are inserted.

    Columns in ``exclude_columns`` keep the target's value on matched rows.
    ``predicates`` limit which target rows can match; other target rows are
    kept as they are. Sides are picked by a presence flag, so an incoming NULL
    overwrites the old value. Without a key this is an append.

    The target is only ever the streamed side of a join: a small batch is
    broadcast, and the target is neither shuffled nor sorted.
    """
    keys = _keys(key)
    batch = align(batch, target.columns)
    if not keys:
        return target.unionByName(batch)
    if check_keys:
        check_unique_key(batch, keys)
    excluded = {c.lower() for c in exclude_columns or []}
    may_match = reduce(lambda a, b: a & b, [F.coalesce(_predicate(p), F.lit(False)) for p in predicates or []], F.lit(True))
    t = target.withColumn("__tw_may_match", may_match).alias("t")
    b = batch.withColumn("__tw_in_batch", F.lit(True)).alias("b")
    cond = reduce(lambda x, k: x & F.col(f"t.`{k}`").eqNullSafe(F.col(f"b.`{k}`")), keys, F.col("t.__tw_may_match"))
    in_batch = F.col("b.__tw_in_batch").isNotNull()
    updated = t.join(b, cond, "left").select(*[
        F.col(f"t.`{c}`") if c.lower() in excluded
        else F.when(in_batch, F.col(f"b.`{c}`")).otherwise(F.col(f"t.`{c}`")).alias(c) for c in target.columns])
    matched = t.join(b, cond, "left_semi").select(*keys).distinct()
    inserted = batch.join(matched, _match(batch, matched, keys), "left_anti")
    return updated.unionByName(inserted)


def high_water_mark(target: DataFrame, cursor: str):
    """The target's greatest ``cursor`` value (one scalar; None when empty)."""
    return target.agg(F.max(cursor)).first()[0]


def newer_than(source: DataFrame, mark, cursor: str) -> DataFrame:
    """Source rows whose ``cursor`` is strictly above ``mark``; every row when ``mark`` is None.

    The mark is a literal, so the filter reaches the Parquet scan and can skip
    whole files and row groups by their statistics.
    """
    if mark is None:
        return source
    if isinstance(mark, dt.datetime):
        return source.filter(F.col(cursor) > ntz(mark))
    return source.filter(F.col(cursor) > F.lit(mark))


# The overwrite mode belongs to the session, so loads in several threads take turns.
_overwrite_mode = threading.Lock()


def insert_overwrite(batch: DataFrame, table: str, clustered: bool = False) -> None:
    """Replace the partitions present in ``batch``; all other partitions keep their files.

    Rows are brought together by partition first, unless the batch is ``clustered`` as the table's files are.

    Dynamic partition overwrite is a session setting (the writer option is not
    honoured by ``insertInto``), so it is set around the write and restored.
    """
    spark = batch.sparkSession
    parts = partition_columns(spark, table)
    if not parts:
        raise ValueError(f"{table} is not partitioned; insert_overwrite replaces partitions")
    key = "spark.sql.sources.partitionOverwriteMode"
    rows = align(batch, table_columns(spark, table))
    rows = rows if clustered else cluster_by_partition(rows, parts)
    with _overwrite_mode:
        before = spark.conf.get(key)
        spark.conf.set(key, "dynamic")
        try:
            rows.write.insertInto(table, overwrite=True)
        finally:
            spark.conf.set(key, before)


def append_into(batch: DataFrame, table: str) -> None:
    """Append rows to a stored table as new files, matching columns by name."""
    spark = batch.sparkSession
    align(batch, table_columns(spark, table)).write.insertInto(table)


def in_partitions(values: list[Row], parts: list[str]) -> Column:
    """A filter for rows of the given partitions, in literals that prune the scan of a partitioned table."""
    by_outer: dict[tuple, list] = {}
    for row in values:
        by_outer.setdefault(tuple(row[p] for p in parts[:-1]), []).append(row[parts[-1]])
    anywhere = F.lit(False)
    for outer, last in by_outer.items():
        known = [F.expr(_sql_literal(v)) for v in last if v is not None]
        here = F.col(f"`{parts[-1]}`").isin(known) if known else F.lit(False)
        if len(known) < len(last):
            here = here | F.col(f"`{parts[-1]}`").isNull()
        for p, v in zip(parts, outer):
            here = here & (F.col(f"`{p}`").isNull() if v is None else F.col(f"`{p}`") == F.expr(_sql_literal(v)))
        anywhere = anywhere | here
    return anywhere


def rewrite_partitions(spark: SparkSession, table: str, batch: DataFrame, keys: list[str], parts: list[str],
                       apply) -> list[dict]:
    """Rewrite only the partitions a keyed load can change; the others keep their files.

    Affected partitions are those the batch writes to and those holding
    stored rows whose key is in the batch (a key can move between
    partitions). Their new contents, ``apply(rows of those partitions)``, are
    written with dynamic partition overwrite in one job; partitions are
    replaced only when it commits, so reading them in the same job is safe.
    The job records which partitions it wrote; an affected partition left
    with no rows is dropped, since dynamic overwrite would keep it as it was.
    The affected partition values (as many as there are partitions, at most)
    become literal filters, so the scan lists and reads those partitions only.
    Returns the partitions dropped.
    """
    target = spark.table(table)
    batch_keys = batch.select(*keys).distinct()
    matched = target.join(batch_keys, _match(target, batch_keys, keys), "left_semi").select(*parts)
    affected = batch.select(*parts).unionByName(matched).distinct().collect()
    written = Observation(f"written_partitions_{uuid.uuid4().hex[:8]}")
    new = (apply(target.filter(in_partitions(affected, parts)))
           .observe(written, F.collect_set(F.struct(*parts)).alias("parts")))
    insert_overwrite(new, table)
    filled = {tuple(r) for r in written.get.get("parts") or []}
    emptied = [r for r in affected if tuple(r) not in filled]
    for row in emptied:
        spec = ", ".join(f"`{p}` = {_sql_literal(row[p])}" for p in parts)
        spark.sql(f"ALTER TABLE {quote(table)} DROP IF EXISTS PARTITION ({spec})")
    return [r.asDict() for r in emptied]


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (int, float)):
        return str(v)
    if isinstance(v, dt.datetime):
        return f"TIMESTAMP_NTZ'{v.isoformat(sep=' ')}'"
    if isinstance(v, dt.date):
        return f"DATE'{v.isoformat()}'"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class LoadReport:
    """What one incremental run did."""

    table: str
    strategy: str
    created: bool = False
    added_columns: list[str] = field(default_factory=list)
    widened: dict[str, str] = field(default_factory=dict)


def _current_layout(spark: SparkSession, table: str, layout: Layout | None) -> Layout:
    if layout is not None:
        return layout
    return Layout(partition_by=tuple(partition_columns(spark, table)))


def _bounded(spark: SparkSession, table: str) -> dict[str, str] | None:
    declared = declared_types(spark, table)
    return declared if any(t.lower().startswith(("varchar", "char")) for t in declared.values()) else None


def incremental(batch: DataFrame, table: str, unique_key: str | list[str] | None = None,
                strategy: str | None = None, on_schema_change: str = "ignore",
                predicates: list[str | Column] | None = None,
                exclude_columns: list[str] | None = None, full_refresh: bool = False,
                layout: Layout | None = None, fixed_types: bool = False,
                stage_batch: bool = True) -> LoadReport:
    """Run one incremental load of ``batch`` into ``table``.

    The first run, a full refresh, or a view holding the name stores the
    batch as it is (no key handling; duplicates survive). A refreshed table
    stays partitioned as it was, unless ``layout`` says otherwise. Later runs stage
    the batch once, reconcile schemas (``on_schema_change``), widen columns,
    then apply the strategy: delete+insert when a key is given and none is
    named, append otherwise.
    """
    spark = batch.sparkSession
    keys = _keys(unique_key)
    chosen = strategy or ("delete+insert" if keys else "append")
    if chosen not in STRATEGIES:
        raise ValueError(f"unknown incremental strategy {chosen!r}; use one of {STRATEGIES}")
    kind = relation_kind(spark, table)
    if kind is None or kind == "view" or full_refresh:
        if kind == "table" and layout is None:
            kept = [c for c in partition_columns(spark, table) if c in batch.columns]
            layout = Layout(partition_by=tuple(kept))
        store_table(batch, table, layout)
        return LoadReport(table, chosen, created=True)

    with ExitStack() as stack:
        rows = stack.enter_context(staged(batch, table)) if stage_batch else batch
        before = table_columns(spark, table)
        aligned = reconcile(spark, table, rows, on_schema_change)
        added = [c for c in table_columns(spark, table) if c not in before]
        widened = widen_columns(spark, table, aligned, fixed_types=fixed_types)
        current = spark.table(table)
        if chosen == "append":
            append_into(aligned, table)
        elif chosen == "insert_overwrite":
            insert_overwrite(aligned, table)
        else:
            def apply(target: DataFrame) -> DataFrame:
                if chosen == "merge":
                    return merge_rows(target, aligned, keys, exclude_columns, predicates)
                return delete_insert_rows(target, aligned, keys, predicates)

            parts = partition_columns(spark, table)
            if parts and keys:
                rewrite_partitions(spark, table, aligned, keys, parts, apply)
            else:
                store_table(apply(current), table, _current_layout(spark, table, layout),
                            column_types=_bounded(spark, table))
        return LoadReport(table, chosen, added_columns=added, widened=widened)


# --- catching up on many batches at once ---------------------------------------------
#
# A schedule that fell behind (or a backfill) holds an ordered run of batches. Loading
# them one by one costs one table rewrite per batch. The functions below give the table
# that the one-by-one loads would leave, in one pass: each is a grouping or a join on the
# key, so the work grows with the data, not with the number of batches.


def delete_insert_batches(target: DataFrame, batches: DataFrame, key: str, batch_col: str) -> DataFrame:
    """The result of delete+insert of each batch in ``batch_col`` order, in one pass.

    A key present in any batch ends with exactly the rows of its highest batch
    (repeats kept); other keys keep their target rows.
    """
    last = batches.groupBy(key).agg(F.max(batch_col).alias("__tw_last"))
    kept = target.join(last.select(key), target[key].eqNullSafe(last[key]), "left_anti")
    last = last.withColumnRenamed(key, "__tw_key")
    latest = (batches.join(last, batches[key].eqNullSafe(last["__tw_key"]))
              .filter(F.col(batch_col) == F.col("__tw_last")).drop("__tw_last", "__tw_key"))
    return kept.unionByName(align(latest, target.columns))


def merge_batches(target: DataFrame, batches: DataFrame, key: str, batch_col: str, order: list[str]) -> DataFrame:
    """The result of merging each batch (reduced to its newest row per key) in ``batch_col`` order.

    Run order decides: a key takes its row from its highest batch, the newest by
    ``order`` within that batch, whatever the timestamps of earlier batches.
    """
    from tablewright.operators.snapshots import latest_per_key
    newest = latest_per_key(batches, key, [batch_col, *order])
    kept = target.join(newest.select(key), target[key].eqNullSafe(newest[key]), "left_anti")
    return kept.unionByName(align(newest, target.columns, fill_missing=True,
                                  types={f.name: f.dataType for f in target.schema.fields}))


def high_water_batches(batches: DataFrame, cursor: str, batch_col: str, start_mark=None) -> DataFrame:
    """Rows that run-by-run high-water appends would load, in one pass.

    Before batch n the stored maximum is the greatest ``cursor`` of the batches
    before it (or ``start_mark``): every run either loads its batch's maximum or
    loads nothing above the mark. The per-batch maxima are one small aggregate
    (one row per batch); a running maximum over them gives each batch's mark,
    and the rows are joined to it by batch (a broadcast join at run time, as
    adaptive execution sees one row per batch).
    """
    from pyspark.sql import Window
    per_batch = batches.groupBy(batch_col).agg(F.max(cursor).alias("__tw_max"))
    w = Window.orderBy(batch_col).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(batch_col, F.max("__tw_max").over(w).alias("__tw_mark"))
    if start_mark is not None:
        mark = ntz(start_mark) if isinstance(start_mark, dt.datetime) else F.lit(start_mark)
        marks = marks.withColumn("__tw_mark", F.greatest(F.col("__tw_mark"), mark))
    joined = batches.join(marks, [batch_col])
    return (joined.filter(F.col("__tw_mark").isNull() | (F.col(cursor) > F.col("__tw_mark")))
            .select(*batches.columns))
