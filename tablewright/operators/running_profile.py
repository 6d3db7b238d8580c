"""A profile of a growing table's columns that is kept current part by part.

Each part (a month's rows, for instance) is profiled once, when it arrives: row and NULL counts, and a sketch of the distinct
values. Counts add up and sketches merge, so the profile of the whole table comes from the stored ones without reading rows
again. Distinct counts are estimates, with a standard error of about 0.8%; for exact ones see ``checks.profile_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Each sketch has 2**14 registers (16 KB), which sets the error.
SKETCH_SIZE = 14
#: Sketches are merged in so many tasks before the last one.
LANES = 64


def profile_part(rows: DataFrame) -> DataFrame:
    """One row per column: ``column_name``, ``row_count``, ``null_count`` and ``values_sketch``, in one pass over the rows.

    Values are told apart by their text, so case and spaces count. Without rows, the counts are 0.
    """
    measures = []
    for i, name in enumerate(rows.columns):
        text = F.col(f"`{name}`").cast("string")
        measures += [F.count(text).alias(f"n{i}"), F.hll_sketch_agg(text, F.lit(SKETCH_SIZE)).alias(f"s{i}")]
    lanes = rows.groupBy((F.spark_partition_id() % LANES).alias("lane")).agg(F.count("*").alias("n"), *measures)
    columns = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col("n").alias("row_count"),
                                 (F.col("n") - F.col(f"n{i}")).alias("null_count"), F.col(f"s{i}").alias("values_sketch"))
                        for i, name in enumerate(rows.columns)])
    return merge_profiles(lanes.select(F.inline(columns)))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """The profile of several parts together, one row per column."""
    return (profiles.groupBy("column_name")
            .agg(F.sum("row_count").alias("row_count"), F.sum("null_count").alias("null_count"),
                 F.hll_union_agg("values_sketch").alias("values_sketch")))


def distinct_count() -> F.Column:
    """The estimated number of distinct values, NULL not counted."""
    return F.hll_sketch_estimate("values_sketch").cast("double").alias("distinct_count")
