"""The user list seed: type inference over the text-only user file, and the seed's models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.materialize import store_table, store_view
from tablewright.sources.seeds import (DECIMAL_PATTERN, INT_PATTERN, TIMESTAMP_PATTERN, infer_types,
                                       inferred_types_frame, load_seed)
from tablewright.sources.tables import table_path

# Columns of the user file, in file order.
USER_COLUMNS = ("id", "first_name", "last_name", "email", "gender", "ip_address", "zip_code", "is_active", "score",
                "age", "signed_up_at", "birth_date")

# Declared overrides of the user seed: id is always 64-bit, birth dates are month/day/year.
USER_SEED_TYPES = {"id": "bigint", "birth_date": "date"}
USER_SEED_FORMATS = {"birth_date": "MM/dd/yyyy"}


def user_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type a seed load would give each column of the text-only user file, with its longest byte length."""
    users = spark.read.parquet(table_path(data_dir, "user_seed"))
    return inferred_types_frame(spark, infer_types(users))


def _duck_rule(col: str, pos: int) -> str:
    v = f'"{col}"'
    only = f"FILTER (WHERE {v} IS NOT NULL)"
    return f"""
SELECT {pos} AS position, '{col}' AS column_name,
  CASE WHEN count({v}) = 0 THEN 'STRING'
       WHEN bool_and(lower({v}) IN ('true', 'false')) {only} THEN 'BOOLEAN'
       WHEN bool_and(regexp_full_match({v}, '{INT_PATTERN[1:-1]}') AND TRY_CAST({v} AS INTEGER) IS NOT NULL) {only}
            THEN 'INT'
       WHEN bool_and(regexp_full_match({v}, '{INT_PATTERN[1:-1]}') AND TRY_CAST({v} AS BIGINT) IS NOT NULL) {only}
            THEN 'BIGINT'
       WHEN bool_and(regexp_full_match({v}, '{DECIMAL_PATTERN[1:-1]}')) {only} THEN 'DOUBLE'
       WHEN bool_and(regexp_full_match({v}, '{TIMESTAMP_PATTERN[1:-1]}')
                     AND try_strptime({v}, '%Y-%m-%d %H:%M:%S') IS NOT NULL) {only} THEN 'TIMESTAMP_NTZ'
       ELSE 'STRING' END AS inferred_type,
  CAST(max(strlen({v})) AS INTEGER) AS max_bytes
FROM user_seed"""


USER_TYPES_SQL = "\nUNION ALL".join(_duck_rule(c, i + 1) for i, c in enumerate(USER_COLUMNS))


def load_user_seed(spark: SparkSession, csv_path: str, table: str):
    """Load the user CSV as a typed seed table (inferred types, id and birth_date declared).

    The inferred types and longest byte lengths are stored beside it, as ``<table>_columns``.
    """
    stored, report = load_seed(spark, csv_path, table, USER_SEED_TYPES, USER_SEED_FORMATS)
    store_table(inferred_types_frame(spark, report), f"{table}_columns")
    return stored, report


GENDER_SUMMARY_VIEW = "SELECT gender, count(*) AS ct FROM {table} GROUP BY gender"


def gender_summary_view(spark: SparkSession, seed_table: str, view: str) -> DataFrame:
    """Users per gender value (compared exactly, NULL its own group), kept as a view over the seed."""
    return store_view(spark, view, GENDER_SUMMARY_VIEW.format(table=seed_table))

