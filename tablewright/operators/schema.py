"""Schema evolution: reconcile a batch's columns with a stored table's.

Spark's Parquet tables can add columns in place (``ALTER TABLE ADD COLUMNS``,
old files read NULL) but cannot drop, retype or widen one, so those changes
rewrite the table through the side-build-and-swap of ``store_table``.
Column names match without regard to case, as Spark resolves them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.types import spark_type
from tablewright.operators.materialize import (Layout, declared_types, partition_columns, quote,
                                               store_table, table_columns)

SCHEMA_CHANGE_MODES = ("ignore", "fail", "append_new_columns", "sync_all_columns")

_VARCHAR = re.compile(r"^(?:var)?char\((\d+)\)$", re.I)


class SchemaChangeError(ValueError):
    """A batch's columns differ from the stored table's and the policy forbids it."""


def _by_lower(names: list[str]) -> dict[str, str]:
    return {n.lower(): n for n in names}


def column_changes(target_columns: list[str], batch_columns: list[str]) -> tuple[list[str], list[str]]:
    """(batch columns the target lacks, in batch order; target columns the batch lacks)."""
    t = {c.lower() for c in target_columns}
    b = {c.lower() for c in batch_columns}
    added = [c for c in batch_columns if c.lower() not in t]
    removed = [c for c in target_columns if c.lower() not in b]
    return added, removed


def align(batch: DataFrame, columns: list[str], fill_missing: bool = False,
          types: dict[str, T.DataType] | None = None) -> DataFrame:
    """Select ``columns`` from ``batch`` by name, ignoring case, renamed to the given spelling.

    A missing column is an error unless ``fill_missing``, which gives NULL of
    the type in ``types``.
    """
    have = _by_lower(batch.columns)
    out = []
    for c in columns:
        src = have.get(c.lower())
        if src is not None:
            out.append(F.col(f"`{src}`").alias(c))
        elif fill_missing:
            out.append(F.lit(None).cast((types or {}).get(c, T.StringType())).alias(c))
        else:
            raise SchemaChangeError(f"the batch has no column {c!r}, which the target needs")
    return batch.select(out)


def add_columns(spark: SparkSession, table: str, batch: DataFrame, names: list[str]) -> list[str]:
    """Add ``names`` (columns of ``batch``) to the stored table, in batch order. Old rows read NULL."""
    if not names:
        return []
    have = _by_lower(batch.columns)
    types = dict(batch.dtypes)
    spec = ", ".join(f"`{n}` {types[have[n.lower()]]}" for n in names)
    spark.sql(f"ALTER TABLE {quote(table)} ADD COLUMNS ({spec})")
    return names


def _bounded_types(spark: SparkSession, table: str) -> dict[str, str]:
    """Declared types of columns that carry a bound (varchar/char), else empty."""
    declared = declared_types(spark, table)
    return declared if any(_VARCHAR.match(t) for t in declared.values()) else {}


def remove_columns(spark: SparkSession, table: str, names: list[str]) -> DataFrame:
    """Drop columns from a stored table, keeping every row; rewrites the table."""
    lower = {n.lower() for n in names}
    keep = [c for c in table_columns(spark, table) if c.lower() not in lower]
    declared = _bounded_types(spark, table)
    parts = [p for p in partition_columns(spark, table) if p.lower() not in lower]
    kept_types = {c: t for c, t in declared.items() if c in keep} or None
    return store_table(spark.table(table).select(*[f"`{c}`" for c in keep]), table,
                       Layout(partition_by=tuple(parts)), column_types=kept_types)


def alter_column_type(spark: SparkSession, table: str, column: str, new_type: str) -> DataFrame:
    """Convert a stored column to ``new_type``, keeping its values and its position."""
    df = spark.table(table)
    target = next((c for c in df.columns if c.lower() == column.lower()), None)
    if target is None:
        raise SchemaChangeError(f"{table} has no column {column!r}")
    declared = declared_types(spark, table)
    declared[target] = new_type
    bounded = declared if any(_VARCHAR.match(t) for t in declared.values()) else None
    out = df.withColumn(target, F.col(f"`{target}`").cast(spark_type(new_type)))
    return store_table(out, table, Layout(partition_by=tuple(partition_columns(spark, table))),
                       column_types=bounded)


def _wider(current: str, needed: str) -> str | None:
    """The widened declared type, or None when ``current`` already fits ``needed``."""
    cur, need = current.lower(), needed.lower()
    m_cur, m_need = _VARCHAR.match(cur), _VARCHAR.match(need)
    if m_cur:
        if need == "string":
            return "string"
        if m_need and int(m_need.group(1)) > int(m_cur.group(1)):
            return f"varchar({m_need.group(1)})"
        return None
    if cur == "int" and need == "bigint":
        return "bigint"
    dc, dn = re.match(r"decimal\((\d+),(\d+)\)", cur), re.match(r"decimal\((\d+),(\d+)\)", need)
    if dc and dn:
        p1, s1, p2, s2 = (int(x) for x in (*dc.groups(), *dn.groups()))
        s = max(s1, s2)
        p = max(p1 - s1, p2 - s2) + s
        if p > 38:
            raise ValueError(f"no decimal type holds the digits of both {current} and {needed}")
        if (p, s) != (p1, s1):
            return f"decimal({p},{s})"
    return None


def widen_columns(spark: SparkSession, table: str, batch: DataFrame,
                  fixed_types: bool = False) -> dict[str, str]:
    """Widen stored columns so the batch fits: longer varchar, int to bigint, more decimal digits.

    Never narrows and never truncates. For a bounded text column the needed
    length is the batch's longest value, found with one aggregate. Skipped
    when the table's declared types are fixed. Returns the columns changed.
    """
    if fixed_types:
        return {}
    declared = declared_types(spark, table)
    have = _by_lower(batch.columns)
    btypes = dict(batch.dtypes)
    bounded = [c for c, t in declared.items() if _VARCHAR.match(t) and c.lower() in have]
    needed: dict[str, str] = {}
    if bounded:
        row = batch.agg(*[F.max(F.char_length(F.col(f"`{have[c.lower()]}`"))).alias(c) for c in bounded]).first()
        for c in bounded:
            if row[c] is not None:
                needed[c] = f"varchar({row[c]})"
    for c, t in declared.items():
        if c not in needed and c.lower() in have:
            needed[c] = btypes[have[c.lower()]]
    changes = {c: w for c, t in declared.items() if c in needed and (w := _wider(t, needed[c]))}
    if changes:
        new_types = {**declared, **changes}
        df = spark.table(table)
        df = df.select([F.col(f"`{c}`").cast(spark_type(new_types[c])).alias(c) if c in changes
                        else F.col(f"`{c}`") for c in df.columns])
        store_table(df, table, Layout(partition_by=tuple(partition_columns(spark, table))),
                    column_types=new_types)
    return changes


def conform(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast columns to portable types in one projection; other columns pass through.

    Boolean text is read as 'true'/'false' in any case; any value that does
    not convert raises an error (ANSI casts) instead of becoming NULL.
    """
    lower = {k.lower(): v for k, v in types.items()}
    cols = []
    for c in df.columns:
        t = lower.get(c.lower())
        cols.append(F.col(f"`{c}`").cast(spark_type(t)).alias(c) if t else F.col(f"`{c}`"))
    return df.select(cols)


def reconcile(spark: SparkSession, table: str, batch: DataFrame, mode: str = "ignore") -> DataFrame:
    """Apply a schema-change policy before loading ``batch`` into ``table``.

    * ``ignore``: load only the target's columns; extra batch columns are
      dropped and a missing target column is an error.
    * ``fail``: any difference in columns is an error; nothing is changed.
    * ``append_new_columns``: add the batch's new columns to the table (in
      batch order, NULL in old rows); target columns the batch lacks get NULL.
    * ``sync_all_columns``: as above, and target columns the batch lacks are
      dropped from the table (a rewrite).

    Returns the batch with exactly the table's columns, in table order.
    """
    if mode not in SCHEMA_CHANGE_MODES:
        raise ValueError(f"unknown schema change mode {mode!r}; use one of {SCHEMA_CHANGE_MODES}")
    target_cols = table_columns(spark, table)
    added, removed = column_changes(target_cols, batch.columns)
    if mode == "fail" and (added or removed):
        raise SchemaChangeError(
            f"columns of the batch differ from {table}: new {added}, missing {removed}")
    if mode in ("append_new_columns", "sync_all_columns"):
        add_columns(spark, table, batch, added)
        if mode == "sync_all_columns" and removed:
            remove_columns(spark, table, removed)
        target_types = {f.name: f.dataType for f in spark.table(table).schema.fields}
        return align(batch, table_columns(spark, table), fill_missing=True, types=target_types)
    return align(batch, target_cols)
