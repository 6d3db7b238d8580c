"""Declared sources: read a table's files with the schema the project declares.

A model states which columns and types it expects from its sources. Reading
with that schema alone would turn a missing column into a silent NULL column,
so the files' own schema (read from Parquet footers, no data scanned) is
compared with the declaration first and any difference is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.functions.types import spark_type


class SourceSchemaError(ValueError):
    """The files of a source do not match its declared schema."""


def table_path(folder: str, name: str) -> str:
    """Path of a table stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table ``<folder>/<name>.parquet`` with the files' schema."""
    return spark.read.parquet(table_path(folder, name))


def declared_schema(columns: dict[str, str | T.DataType]) -> T.StructType:
    """Build a StructType from ``{column: type name}`` in declaration order."""
    return T.StructType([T.StructField(c, spark_type(t), True) for c, t in columns.items()])


def check_schema(found: T.StructType, declared: T.StructType, what: str = "source") -> None:
    """Raise ``SourceSchemaError`` unless every declared column exists with its type.

    Names match without regard to case, as Spark resolves them. Extra columns
    in the files are allowed; they are not read.
    """
    have = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        got = have.get(f.name.lower())
        if got is None:
            problems.append(f"column {f.name} is missing")
        elif got != f.dataType:
            problems.append(f"column {f.name} is {got.simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SourceSchemaError(f"{what} does not match its declared schema: " + "; ".join(problems))


def source(spark: SparkSession, path: str, columns: dict[str, str | T.DataType] | T.StructType,
           name: str = "source") -> DataFrame:
    """Read a declared source table.

    ``columns`` is the declared schema. The files are checked against it and
    then read with exactly the declared columns, in declared order, so only
    those columns reach the scan (``ReadSchema``).
    """
    declared = columns if isinstance(columns, T.StructType) else declared_schema(columns)
    found = spark.read.parquet(path).schema
    check_schema(found, declared, what=name)
    return spark.read.schema(declared).parquet(path)
