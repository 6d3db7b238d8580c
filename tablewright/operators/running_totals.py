"""Sums per group, kept current by what each load of a table took out and put in.

A load changes the totals of the groups that its rows enter or leave. Only their differences are stored: the rows put in
count as they are, the ones taken out with a minus sign. So a load costs as much as its batch, however many rows a group
has, and the totals are the sums of the stored differences, which are folded together now and then.

Each difference is stored under the number of the source's load that it counts up to. If a run stops between loading the table
and refreshing the totals, the next refresh takes in both loads, and refreshing twice changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.delta_loads import LOAD, MOST_LOADS, SIGN, DeltaTable, new_folder, table_folder
from tablewright.operators.materialize import cluster_by_partition, quote

#: Partition columns: the source's load counted up to, and whether the partition holds whole totals or a difference.
COUNTED, WHOLE = "tw_counted", "tw_whole"
ROWS = "tw_rows"


@dataclass(frozen=True)
class RunningTotals:
    """Table ``name``: for each ``group`` of the source's rows, the sum of every expression in ``sums``.

    As in SQL, a sum is NULL if all its values are. NULL is a group like any other, and a group without rows has no totals.
    Sums must be exact when rows are subtracted again, so expressions are whole numbers or decimals. One writer at a time.
    """

    source: DeltaTable
    name: str
    group: str
    sums: dict[str, Column] = field(hash=False)

    def refresh(self) -> None:
        """Bring the totals up to the source's last load."""
        loads = self.source.loads()
        if not self.source.spark.catalog.tableExists(self.name):
            self._create()
        stored = self._partitions()
        counted = max(stored, default=None)
        if counted == loads[-1]:
            return
        if counted is None or loads[0] > counted + 1:
            self._store(self._summed(self.source.current().withColumn(SIGN, F.lit(1))), loads[-1], replaced=stored, whole=True)
            return
        changes = self._summed(self.source.changes(counted))
        if len(stored) > MOST_LOADS:
            self._store(self._folded(self._differences().unionByName(changes)), loads[-1], replaced=stored, whole=True)
        else:
            self._store(changes, loads[-1])

    def refresh_each(self) -> None:
        """Bring the totals up to the source's last load in one pass that stores the difference made by every load.

        This leaves what a refresh after each of the loads would have stored, for loads that were made together.
        """
        stored, loads = self._partitions(), self.source.loads()
        counted = max(stored)
        if counted == loads[-1]:
            return
        folder = new_folder(self._folder)
        changes = self._summed(self.source.changes_by_load(counted), LOAD)
        cluster_by_partition(changes, [LOAD]).write.partitionBy(LOAD).parquet(folder)
        changed = {row[0] for row in self.source.spark.read.parquet(folder).select(LOAD).distinct().collect()}
        added = " ".join(f"PARTITION ({COUNTED} = {n}, {WHOLE} = false) LOCATION '{folder}/{LOAD}={n}'" for n in sorted(changed))
        if changed:
            self.source.spark.sql(f"ALTER TABLE {quote(self.name)} ADD {added}")

    def current(self) -> DataFrame:
        """One row per group that has rows."""
        sums = [F.when(F.col(f"`{name}_values`") > 0, F.col(f"`{name}`")).alias(name) for name in self.sums]
        return self._folded(self._differences()).select(self.group, *sums)

    def _create(self) -> None:
        like = self._summed(self.source.current().withColumn(SIGN, F.lit(1)))
        columns = ", ".join(f"`{c}` {t}" for c, t in like.dtypes)
        self.source.spark.sql(f"CREATE TABLE {quote(self.name)} ({columns}, {COUNTED} INT, {WHOLE} BOOLEAN) USING parquet"
                              f" PARTITIONED BY ({COUNTED}, {WHOLE})")

    def _partitions(self) -> dict[int, bool]:
        """Load counted up to -> whether whole totals are stored, without what the last whole totals made obsolete."""
        rows = self.source.spark.sql(f"SHOW PARTITIONS {quote(self.name)}").collect()
        values = [[part.partition("=")[2] for part in row[0].split("/")] for row in rows]
        found = {int(counted): whole == "true" for counted, whole in values}
        start = max((n for n, whole in found.items() if whole), default=0)
        return {n: whole for n, whole in found.items() if n >= start}

    def _differences(self) -> DataFrame:
        start = min(self._partitions(), default=0)
        return self.source.spark.table(self.name).where(F.col(COUNTED) >= start).drop(COUNTED, WHOLE)

    def _folded(self, differences: DataFrame) -> DataFrame:
        sums = [F.sum(f"`{c}`").cast(t).alias(c) for c, t in differences.dtypes if c != self.group]
        return differences.groupBy(self.group).agg(*sums).where(F.col(ROWS) > 0)

    def _summed(self, rows: DataFrame, *also_by: str) -> DataFrame:
        sums = [F.sum(SIGN).alias(ROWS)]
        for name, value in self.sums.items():
            sums.append(F.coalesce(F.sum(value * F.col(SIGN)), F.lit(0)).alias(name))
            sums.append(F.coalesce(F.sum(F.when(value.isNotNull(), F.col(SIGN))), F.lit(0)).alias(f"{name}_values"))
        return rows.groupBy(self.group, *also_by).agg(*sums)

    @cached_property
    def _folder(self) -> str:
        return table_folder(self.source.spark, self.name)

    def _store(self, rows: DataFrame, counted: int, replaced: dict[int, bool] | None = None, whole: bool = False) -> None:
        """Store a partition, which counts from the moment it is registered, and drop what whole totals replace."""
        spark, table = self.source.spark, quote(self.name)
        folder = new_folder(self._folder)
        rows.write.parquet(folder)
        spark.sql(f"ALTER TABLE {table} ADD PARTITION ({COUNTED} = {counted}, {WHOLE} = {str(whole).lower()}) LOCATION '{folder}'")
        if replaced:
            gone = ", ".join(f"PARTITION ({COUNTED} = {n}, {WHOLE} = {str(w).lower()})" for n, w in replaced.items())
            spark.sql(f"ALTER TABLE {table} DROP {gone}")
