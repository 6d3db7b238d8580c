"""Finding the key ranges in which two tables differ, and bringing a stale copy back in step.

Each range of keys is summed up in one fingerprint that doesn't depend on the order of its rows. Comparing two tables then costs
one aggregate over each, with a row per range to shuffle; only the rows of ranges that differ are compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.delta_loads import DeltaTable

RANGE = "range_start"


def range_start(key: str, width: int) -> Column:
    """The first key of a key's range: a multiple of ``width``. Rows without a key form a range of their own."""
    return (F.floor(F.col(f"`{key}`") / F.lit(width)) * F.lit(width)).cast("bigint").alias(RANGE)


def _row_numbers(columns: list[str]) -> list[Column]:
    """Four 32-bit numbers that stand for a row: two 64-bit hashes of its values and of which ones are NULL, halved to be summed."""
    values = [F.col(f"`{c}`") for c in columns]
    nulls = [v.isNull() for v in values]
    hashes = [F.xxhash64(*nulls, *values), F.xxhash64(F.lit("second"), *nulls, *reversed(values))]
    return [half for h in hashes for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]


def differing_ranges(original: DataFrame, copy: DataFrame, key: str, width: int) -> DataFrame:
    """The ranges whose rows differ between the tables, repeated rows counted: one column, ``range_start``.

    Equal ranges are never reported; different ones are missed only if two 64-bit hashes agree at once.
    """
    columns = original.columns
    numbers = _row_numbers(columns)
    signed = [table.select(range_start(key, width), F.lit(sign).cast("bigint").alias("n"),
                           *[(number * F.lit(sign)).alias(f"h{i}") for i, number in enumerate(numbers)])
              for table, sign in ((original, 1), (copy.select(*columns), -1))]
    names = ["n", *[f"h{i}" for i in range(len(numbers))]]
    sums = signed[0].unionByName(signed[1]).groupBy(RANGE).agg(*[F.sum(c).alias(c) for c in names])
    return sums.where(" OR ".join(f"{c} <> 0" for c in names)).select(RANGE)


def in_ranges(table: DataFrame, ranges: DataFrame, key: str, width: int) -> DataFrame:
    """The table's rows in the given ranges, with ``range_start``."""
    wanted = ranges.select(F.col(RANGE).alias("tw_wanted"))
    return (table.select("*", range_start(key, width))
            .join(wanted, F.col(RANGE).eqNullSafe(F.col("tw_wanted")), "left_semi"))


def range_report(original: DataFrame, copy: DataFrame, ranges: DataFrame, key: str, width: int) -> DataFrame:
    """Per range: the original's rows, and the keys that are missing in the copy, extra in it, or have other values there.

    Keys are unique in both tables.
    """
    values = F.struct(*[F.col(f"`{c}`") for c in original.columns])
    sides = [in_ranges(table, ranges, key, width).select(F.col(RANGE), F.col(f"`{key}`").alias("tw_key"), values.alias(side))
             for table, side in ((original, "tw_original"), (copy.select(*original.columns), "tw_copy"))]
    a, b = sides[0].alias("a"), sides[1].alias("b")
    both = a.join(b, F.col("a.tw_key").eqNullSafe(F.col("b.tw_key")), "full_outer")
    here, there = F.col("tw_original").isNotNull(), F.col("tw_copy").isNotNull()
    return (both.groupBy(F.coalesce(F.col(f"a.{RANGE}"), F.col(f"b.{RANGE}")).alias(RANGE))
            .agg(F.count_if(here).alias("original_rows"), F.count_if(here & ~there).alias("missing"),
                 F.count_if(there & ~here).alias("extra"),
                 F.count_if(here & there & (F.col("tw_original") != F.col("tw_copy"))).alias("changed")))


def repair(copy: DeltaTable, original: DataFrame, ranges: DataFrame, key: str, width: int) -> None:
    """Let the original's rows take the place of the copy's in the given ranges, in one load.

    The copy is kept by ``range_start``, so the load writes these ranges only and readers see all of it or nothing.
    """
    copy.load(in_ranges(original, ranges, key, width), one_row_per_key=False, gone=ranges)
