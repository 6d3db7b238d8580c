"""Materializations: store a model's result as a table or a view.

Plain Parquet tables in Spark's session catalog support neither ``MERGE`` nor
``CREATE OR REPLACE TABLE``, so every rebuild follows the same path:

1. write the new contents under a side name (``<name>__tw_build_<id>``, new
   for every call, so a side table left by a crashed run is never touched);
2. rename the current table to a backup name, then the side table to the
   real name, repairing partition metadata after each rename;
3. drop the backup.

A build that fails in step 1 leaves the old table untouched and readable.
The swap is two renames, not one atomic step: a reader can see a brief gap,
and on object stores a rename copies data. One writer per table is assumed.

Partitioned tables need care: after a rename the catalog still lists the old
partition folders, so the table reads as empty until ``MSCK REPAIR TABLE ...
SYNC PARTITIONS`` runs. It runs after each rename, the backup's first, which
also keeps the drop of the backup from touching the new table's files.
"""

from __future__ import annotations

import re
import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.types import ddl_type

BUILD_SUFFIX = "__tw_build"
BACKUP_SUFFIX = "__tw_backup"
STAGE_SUFFIX = "__tw_stage"


def _scratch_name(name: str, suffix: str) -> str:
    """A side name next to ``name`` that no other call uses, so nothing existing is ever dropped."""
    return f"{name}{suffix}_{uuid.uuid4().hex[:10]}"


def quote(name: str) -> str:
    """Quote a possibly database-qualified name with backticks."""
    return ".".join(f"`{p.strip('`')}`" for p in name.split("."))


def relation_kind(spark: SparkSession, name: str) -> str | None:
    """'table', 'view' or None when nothing holds the name."""
    if not spark.catalog.tableExists(name):
        return None
    kind = spark.catalog.getTable(name).tableType
    return "view" if kind in ("VIEW", "TEMPORARY") else "table"


def partition_columns(spark: SparkSession, name: str) -> list[str]:
    """Partition columns of a table, in order; empty for unpartitioned tables and views.

    Read from ``DESCRIBE TABLE`` (a catalog lookup), which is several times
    cheaper than listing the columns through ``spark.catalog``.
    """
    out, in_section = [], False
    for row in spark.sql(f"DESCRIBE TABLE {quote(name)}").collect():
        col = row["col_name"] or ""
        if col == "# Partition Information":
            in_section = True
        elif in_section and col and not col.startswith("#"):
            out.append(col)
        elif in_section and not col:
            break
    return out


def repair_partitions(spark: SparkSession, name: str) -> None:
    """Make the catalog's partition list match the folders of a partitioned table."""
    if partition_columns(spark, name):
        spark.sql(f"MSCK REPAIR TABLE {quote(name)} SYNC PARTITIONS")


def drop_relation(spark: SparkSession, name: str) -> None:
    """Drop whatever holds ``name``, using the statement for its kind."""
    kind = relation_kind(spark, name)
    if kind == "view":
        spark.sql(f"DROP VIEW {quote(name)}")
    elif kind == "table":
        spark.sql(f"DROP TABLE {quote(name)}")


def _rename(spark: SparkSession, old: str, new: str) -> None:
    new_table = new.split(".")[-1]
    spark.sql(f"ALTER TABLE {quote(old)} RENAME TO {quote(_qualify_like(old, new_table))}")
    repair_partitions(spark, _qualify_like(old, new_table))


def _qualify_like(reference: str, table: str) -> str:
    parts = reference.split(".")
    return ".".join(parts[:-1] + [table]) if len(parts) > 1 else table


@dataclass(frozen=True)
class Layout:
    """How a stored table is laid out for selective reads.

    ``partition_by`` folders the table by those columns; ``sort_by`` orders rows
    within each file so min/max statistics let readers skip row groups. Rows
    are range-partitioned on (partition columns, sort columns) first, so a
    large partition value is spread over several tasks instead of one.

    ``bucket_by`` files the rows by a hash of those columns, in as many buckets as the session's shuffles have partitions.
    Joins on them then read the table without moving its rows. Files are packed harder, as such tables are often rewritten.
    With ``in_place`` the rows are dealt out by that hash already, and each is written by the task that has it.
    """

    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    in_place: bool = False

    def apply(self, df: DataFrame) -> DataFrame:
        if self.in_place:
            return df
        if self.bucket_by:
            return df.repartition(shuffle_partitions(df.sparkSession), *[F.col(k) for k in self.bucket_by])
        keys = [*self.partition_by, *self.sort_by]
        if not keys:
            return df
        if self.sort_by:
            df = df.repartitionByRange(*[F.col(k) for k in keys])
        else:
            df = cluster_by_partition(df, list(self.partition_by))
        return df.sortWithinPartitions(*keys)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_columns(spark: SparkSession, name: str) -> list[str]:
    """The columns by whose hash a table's rows are filed; empty for other tables."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(name)}").collect()
    listed = next((r["data_type"] for r in rows if r["col_name"] == "Bucket Columns"), "")
    return re.findall("`([^`]+)`", listed)


def cluster_by_partition(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring the rows of each partition value together, in tasks of an even size.

    Without this every task writes one file per partition value it holds,
    which gives tasks x values small files. Adaptive execution sizes the tasks
    by bytes (``spark.sql.adaptive.advisoryPartitionSizeInBytes``): small
    partition values share a task, and a large one is split over as many as
    it needs.
    """
    return df.hint("rebalance", *[F.col(f"`{c}`") for c in partition_by])


def _write_side(df: DataFrame, side: str, layout: Layout, column_types: dict[str, str] | None) -> None:
    spark = df.sparkSession
    if column_types:
        # Explicit DDL keeps bounds such as VARCHAR(n), which a DataFrame schema cannot carry.
        cols = ", ".join(f"`{c}` {ddl_type(column_types.get(c, t))}" for c, t in df.dtypes)
        part = f" PARTITIONED BY ({', '.join(layout.partition_by)})" if layout.partition_by else ""
        spark.sql(f"CREATE TABLE {quote(side)} ({cols}) USING parquet{part}")
        # A table keeps its partition columns last, and rows are inserted by position.
        layout.apply(df).select(*[f"`{c}`" for c in spark.table(side).columns]).write.insertInto(side)
    else:
        writer = layout.apply(df).write.format("parquet").mode("errorifexists")
        if layout.partition_by:
            writer = writer.partitionBy(*layout.partition_by)
        if layout.bucket_by:
            writer = writer.bucketBy(shuffle_partitions(spark), *layout.bucket_by).option("compression", "zstd")
        writer.saveAsTable(side)


def store_table(df: DataFrame, name: str, layout: Layout | None = None,
                column_types: dict[str, str] | None = None) -> DataFrame:
    """Store ``df`` as table ``name``: build under a side name, then swap it in.

    A view holding the name is dropped (a name changes kind cleanly). If the
    build fails, the old table stays as it was and the error is raised. Returns
    a fresh read of the stored table; DataFrames read before the swap refer to
    files that are gone.
    """
    spark = df.sparkSession
    layout = layout or Layout()
    side = _scratch_name(name, BUILD_SUFFIX)
    backup = _scratch_name(name, BACKUP_SUFFIX)
    try:
        _write_side(df, side, layout, column_types)
    except Exception:
        drop_relation(spark, side)
        raise
    repair_partitions(spark, side)
    kind = relation_kind(spark, name)
    if kind == "view":
        spark.sql(f"DROP VIEW {quote(name)}")
    elif kind == "table":
        _rename(spark, name, backup)
    try:
        _rename(spark, side, name)
    except Exception:
        if kind == "table":
            _rename(spark, backup, name)
        raise
    if kind == "table":
        spark.sql(f"DROP TABLE {quote(backup)}")
    return spark.table(name)


def store_view(spark: SparkSession, name: str, sql: str) -> DataFrame:
    """Keep ``sql`` as view ``name``, replacing a view or a table of that name.

    The view stores no data; later changes of its sources show through.
    """
    if relation_kind(spark, name) == "table":
        spark.sql(f"DROP TABLE {quote(name)}")
    spark.sql(f"CREATE OR REPLACE VIEW {quote(name)} AS {sql}")
    return spark.table(name)


@contextmanager
def staged(df: DataFrame, near: str):
    """Evaluate ``df`` once into a staging table next to ``near``; yield it; drop it afterwards.

    A batch that a load reads several times (keys for the delete, rows for
    the insert, the key check) is computed once; the written table also cuts
    the lineage, so a lost executor re-reads files instead of recomputing.
    The staging table has a name of its own, made and dropped by this call.
    """
    spark = df.sparkSession
    name = _scratch_name(near, STAGE_SUFFIX)
    df.write.format("parquet").saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        drop_relation(spark, name)


def table_columns(spark: SparkSession, name: str) -> list[str]:
    """Column names of a stored table or view, in order (partition columns last)."""
    return spark.table(name).columns


def declared_types(spark: SparkSession, name: str) -> dict[str, str]:
    """Declared column types as DDL text, keeping VARCHAR(n) bounds."""
    rows = spark.sql(f"DESCRIBE TABLE {quote(name)}").collect()
    out: dict[str, str] = {}
    for r in rows:
        col = r["col_name"]
        if not col or col.startswith("#"):
            break
        out[col] = r["data_type"]
    return out
