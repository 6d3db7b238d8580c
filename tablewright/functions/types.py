"""Portable type names and their Spark types.

Models and seed overrides name types the way a SQL author would. Several of
those names mean something else in Spark (``float`` is 32-bit there, a bare
``numeric`` is ``decimal(10,0)``, ``text`` is not a type), so names are mapped
explicitly instead of being handed to ``cast`` as they are.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Portable type name -> Spark type. "float" is 64-bit and "numeric" keeps
# six fractional digits; "timestamp" carries no time zone.
PORTABLE_TYPES: dict[str, T.DataType] = {
    "string": T.StringType(),
    "text": T.StringType(),
    "boolean": T.BooleanType(),
    "bool": T.BooleanType(),
    "bit": T.BooleanType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "bigint": T.LongType(),
    "float": T.DoubleType(),
    "double": T.DoubleType(),
    "numeric": T.DecimalType(28, 6),
    "timestamp": T.TimestampNTZType(),
    "datetime": T.TimestampNTZType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "date": T.DateType(),
}

_VARCHAR = re.compile(r"^\s*(?:varchar|char|character varying)\s*\(\s*(\d+)\s*\)\s*$", re.I)
_DECIMAL = re.compile(r"^\s*(?:decimal|numeric)\s*\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\)\s*$", re.I)


def spark_type(name: str | T.DataType) -> T.DataType:
    """Map a portable type name, ``varchar(n)`` or ``decimal(p,s)`` to a Spark type.

    A bounded ``varchar(n)`` maps to ``StringType`` for DataFrame work; the
    bound itself is kept in table DDL (see ``ddl_type``).
    """
    if isinstance(name, T.DataType):
        return name
    key = name.strip().lower()
    if key in PORTABLE_TYPES:
        return PORTABLE_TYPES[key]
    if _VARCHAR.match(key):
        return T.StringType()
    m = _DECIMAL.match(key)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2) or 0))
    raise ValueError(f"unknown type name: {name!r}")


def varchar_length(name: str) -> int | None:
    """The bound of a ``varchar(n)`` type name, or None for any other name."""
    m = _VARCHAR.match(name)
    return int(m.group(1)) if m else None


def ddl_type(name: str | T.DataType) -> str:
    """The type as written in ``CREATE TABLE``: bounds of varchar are kept."""
    if isinstance(name, str):
        n = varchar_length(name)
        if n is not None:
            return f"VARCHAR({n})"
    return spark_type(name).simpleString()
