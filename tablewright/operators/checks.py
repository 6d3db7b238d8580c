"""Data tests, verdicts, table comparison and catalog profiling.

A data test is a query whose rows are failures. ``verdict`` turns any such
DataFrame into one row (``failures``, ``should_warn``, ``should_error``), so
only that row reaches the driver; the failing rows themselves can be stored
for inspection with ``store_table``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def unique(df: DataFrame, column: str, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, with their row counts.

    A partial (map-side) count per value runs before the shuffle, so a value
    held by a large share of the rows costs one row per task, not all of them.
    """
    return (df.filter(_c(column).isNotNull()).groupBy(_c(column)).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows in which ``column`` is NULL."""
    return df.filter(_c(column).isNull())


def accepted_values(df: DataFrame, column: str, values: list, count_name: str = "n_records") -> DataFrame:
    """Non-NULL values outside ``values`` (compared exactly), with their row counts."""
    return (df.filter(_c(column).isNotNull() & ~_c(column).isin(list(values)))
            .groupBy(_c(column)).agg(F.count(F.lit(1)).alias(count_name)))


def relationships(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent.field``.

    An anti-join against the parent's distinct keys; adaptive execution
    broadcasts the key set when it turns out small.
    """
    keys = parent.select(_c(field).alias("__tw_parent_key")).filter(F.col("__tw_parent_key").isNotNull()).distinct()
    return (child.filter(_c(column).isNotNull())
            .join(keys, _c(column) == F.col("__tw_parent_key"), "left_anti"))


@dataclass(frozen=True)
class Thresholds:
    """How failing rows become a verdict.

    ``fail_calc`` is an aggregate expression over the failing rows;
    ``warn_if`` and ``error_if`` are conditions on its value, such as
    ``"!= 0"`` or ``">= 10"``; ``limit`` caps the rows counted; severity
    ``warn`` never errors.
    """

    fail_calc: str = "count(*)"
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    limit: int | None = None
    severity: str = "error"


def verdict(failing: DataFrame, thresholds: Thresholds | None = None) -> DataFrame:
    """One row: ``failures`` and the booleans ``should_warn`` and ``should_error``.

    A NULL failures value never warns or errors.
    """
    th = thresholds or Thresholds()
    if th.severity not in ("error", "warn"):
        raise ValueError("severity is 'error' or 'warn'")
    rows = failing.limit(th.limit) if th.limit is not None else failing
    agg = rows.agg(F.expr(th.fail_calc).cast("bigint").alias("failures"))
    warn = F.coalesce(F.expr(f"failures {th.warn_if}"), F.lit(False))
    error = F.coalesce(F.expr(f"failures {th.error_if}"), F.lit(False)) if th.severity == "error" else F.lit(False)
    return agg.select("failures", warn.alias("should_warn"), error.alias("should_error"))


def relation_diff(a: DataFrame, b: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Compare two tables as multisets of rows on ``columns`` (all of A's by default).

    One row: ``count_a``, ``count_b``, ``count_difference`` and the rows left
    on each side after removing one copy per matching row of the other side.
    NULL equals NULL. Both tables go through one grouping over their union,
    with per-side counts, so each side is scanned once and groups are
    combined map-side.
    """
    cols = columns or a.columns
    sa = a.select(*[_c(c) for c in cols]).withColumns({"__tw_a": F.lit(1), "__tw_b": F.lit(0)})
    sb = b.select(*[_c(c) for c in cols]).withColumns({"__tw_a": F.lit(0), "__tw_b": F.lit(1)})
    per_row = (sa.unionByName(sb).groupBy(*[_c(c) for c in cols])
               .agg(F.sum("__tw_a").alias("na"), F.sum("__tw_b").alias("nb")))
    out = per_row.agg(
        F.coalesce(F.sum("na"), F.lit(0)).cast("bigint").alias("count_a"),
        F.coalesce(F.sum("nb"), F.lit(0)).cast("bigint").alias("count_b"),
        F.coalesce(F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_a"),
        F.coalesce(F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))), F.lit(0)).cast("bigint").alias("only_in_b"))
    return out.select("count_a", "count_b", (F.col("count_a") - F.col("count_b")).alias("count_difference"),
                      "only_in_a", "only_in_b")


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: position, simple type name, row, NULL and distinct counts.

    Each column is measured by itself and only that column is read for it, so a task holds the distinct values of one
    column, not of all. Distinct counts shuffle every value, so a long text is counted by its digest.
    """
    parts = []
    for i, f in enumerate(df.schema.fields):
        value = _c(f.name)
        if f.dataType.typeName() == "string":
            value = F.when(F.octet_length(value) > 32, F.md5(value)).otherwise(value)
        measured = df.select(value.alias("v")).agg(F.count(F.lit(1)).alias("rows"), F.count("v").alias("filled"),
                                                   F.countDistinct("v").alias("distinct_count"))
        parts.append(measured.select(
            F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col("rows").alias("row_count"),
            (F.col("rows") - F.col("filled")).alias("null_count"), "distinct_count"))
    return reduce(DataFrame.unionByName, parts)


def catalog_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile several tables; the result has one row per column of each table."""
    parts = [profile_table(n, df) for n, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def catalog_tables(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Tables and views of a catalog database, by name, for ``catalog_profile``."""
    return {t.name: spark.table(f"{database}.{t.name}") for t in spark.catalog.listTables(database)}
