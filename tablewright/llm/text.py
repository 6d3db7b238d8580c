"""Column helpers that the corpus operators share. All of them are native expressions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import job_folder

#: Space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_SPACE = " \t\n\x0b\x0c\r"

#: What separates words once A-Z are lower-cased: ASCII characters other than digits and letters.
NOT_IN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else (``lower`` is faster, but would change other alphabets too)."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words_of(text: Column, separators: str) -> Column:
    """Split a text at a separator pattern into an array without empty strings; a null text has no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def plain_words(text: Column) -> Column:
    """Lower-cased words without ASCII punctuation."""
    return words_of(ascii_lower(text), NOT_IN_WORDS)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it in ``body``, also inside nested lambda functions."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared job folder and read it back.

    This cuts the lineage in a way that survives lost executors, and gives the planner the table's true size.
    """
    spark: SparkSession = df.sparkSession
    path = job_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
