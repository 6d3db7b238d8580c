"""Models written in Python: DataFrame functions and per-group pandas logic.

A Python model is a function of input DataFrames that returns a DataFrame;
the result is stored like any other model, with no index column. Logic that
needs pandas runs on executors, batch by batch (``mapInPandas``) or group by
group (``applyInPandas``), never by loading a table into one process. A group
handed to pandas must have a bounded size: reduce rows with Spark first (for
example to one row per key and day) so that a key holding a large share of
the data still arrives as a small frame.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.materialize import store_table

#: Packs that groups are dealt into when pandas takes many at once.
PACKS = 2048


def python_model(fn: Callable[..., DataFrame], inputs: dict[str, DataFrame], table: str) -> DataFrame:
    """Run ``fn(**inputs)`` and store the DataFrame it returns as ``table``."""
    result = fn(**inputs)
    if not isinstance(result, DataFrame):
        raise TypeError("a Python model must return a Spark DataFrame")
    return store_table(result, table)


def pandas_model(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                 group_by: list[str] | None = None, many_groups: bool = False) -> DataFrame:
    """Apply pandas logic on executors: per group when ``group_by`` is given, else per Arrow batch.

    A call costs about a millisecond, however small the group. With ``many_groups`` a call gets a pack of whole groups, told
    apart by ``group_by``, and ``fn`` groups them itself. There are at most ``PACKS`` calls, however many groups.
    """
    if group_by and many_groups:
        return df.groupBy(F.pmod(F.hash(*group_by), F.lit(PACKS))).applyInPandas(fn, schema=schema)
    if group_by:
        return df.groupBy(*group_by).applyInPandas(fn, schema=schema)

    def batches(it):
        for pdf in it:
            yield fn(pdf)

    return df.mapInPandas(batches, schema=schema)
