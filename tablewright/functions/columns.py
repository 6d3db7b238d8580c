"""Column jobs: per-row functions applied to whole tables as native expressions.

Every function here returns a ``Column`` or a DataFrame built from built-in
Spark expressions, so it stays inside whole-stage code generation and never
starts a Python worker.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Digest algorithms with a native Spark expression. Anything else is refused
# rather than silently computed some other way.
HASH_ALGORITHMS = ("md5", "sha1", "sha224", "sha256", "sha384", "sha512")

# Units accepted by ``timestamp_shift``.
TIME_UNITS = ("YEAR", "QUARTER", "MONTH", "WEEK", "DAY", "HOUR", "MINUTE", "SECOND",
              "MILLISECOND", "MICROSECOND")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digest(c: str | Column, algorithm: str = "md5") -> Column:
    """Lower-case hex digest of the column cast to text (UTF-8 bytes).

    NULL gives NULL. Supported: md5, sha1 and the SHA-2 family.
    """
    alg = algorithm.lower().replace("-", "")
    text = _col(c).cast("string")
    if alg == "md5":
        return F.md5(text)
    if alg == "sha1":
        return F.sha1(text)
    if alg in ("sha224", "sha256", "sha384", "sha512"):
        return F.sha2(text, int(alg[3:]))
    raise ValueError(f"unsupported hash algorithm {algorithm!r}; use one of {HASH_ALGORITHMS}")


def with_hash(df: DataFrame, column: str, algorithm: str = "md5", name: str | None = None) -> DataFrame:
    """Add the digest of ``column`` as a new column (``<column>_<algorithm>`` by default)."""
    return df.withColumn(name or f"{column}_{algorithm.lower()}", digest(column, algorithm))


def key_text(c: str | Column) -> Column:
    """Text form of a key part: timestamps with microseconds, others cast to string."""
    return _col(c).cast("string")


def surrogate_key(*parts: str | Column) -> Column:
    """MD5 of the parts joined by '|', each NULL part taken as the empty string.

    Timestamp parts should be passed through ``timestamp_text`` so their text is
    fixed; other parts are cast to string.
    """
    texts = [F.coalesce(key_text(p), F.lit("")) for p in parts]
    return F.md5(F.concat_ws("|", *texts))


def timestamp_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` text of a timestamp column.

    A timestamp without a zone keeps its wall clock in any session time zone.
    """
    text = _col(c).cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def with_surrogate_key(df: DataFrame, columns: list[str], name: str = "surrogate_key") -> DataFrame:
    """Add an MD5 key over ``columns``; timestamp columns are written with microseconds."""
    types = dict(df.dtypes)
    parts = [timestamp_text(c) if types[c].startswith("timestamp") else F.col(c) for c in columns]
    return df.withColumn(name, surrogate_key(*parts))


def split_piece(c: str | Column, delimiter: str, part: int) -> Column:
    """The ``part``-th piece of ``c`` split on ``delimiter``, counted from 1.

    A piece past the end is the empty string and NULL stays NULL. Negative
    parts count from the end; 0 is refused.
    """
    if part == 0:
        raise ValueError("part number 0 is not allowed; pieces are counted from 1")
    return F.split_part(_col(c), F.lit(delimiter), F.lit(part))


def with_part(df: DataFrame, column: str, delimiter: str, part: int, name: str) -> DataFrame:
    return df.withColumn(name, split_piece(column, delimiter, part))


def timestamp_shift(c: str | Column, n: int = 1, unit: str = "hour") -> Column:
    """Wall-clock shift of a timestamp by ``n`` units, one hour by default."""
    u = unit.upper()
    if u not in TIME_UNITS:
        raise ValueError(f"unsupported unit {unit!r}; use one of {TIME_UNITS}")
    return F.timestamp_add(u, F.lit(n), _col(c))


def with_shift(df: DataFrame, column: str, n: int = 1, unit: str = "hour", name: str | None = None) -> DataFrame:
    return df.withColumn(name or f"{column}_shifted", timestamp_shift(column, n, unit))


def ntz(moment: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal with exactly this wall-clock time, whatever the time zones.

    A naive datetime handed to ``lit`` is read in the Python process's zone and
    shown in the session's; going through text keeps the wall clock as written.
    """
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def load_time(now: dt.datetime | None = None) -> Column:
    """The run's time as a literal, fixed once per run.

    With no ``now`` the time is taken once here on the driver, so every row
    and every task of the run sees the same value.
    """
    moment = now or dt.datetime.now().replace(tzinfo=None)
    return ntz(moment)


def with_load_time(df: DataFrame, now: dt.datetime | None = None, time_name: str = "loaded_at",
                   date_name: str | None = "load_date") -> DataFrame:
    """Stamp every row with the run's time and, optionally, its date."""
    stamp = load_time(now)
    cols = {time_name: stamp}
    if date_name:
        cols[date_name] = stamp.cast("date")
    return df.withColumns(cols)


def parse_date(c: str | Column, pattern: str) -> Column:
    """Parse text into a date with a Spark datetime pattern such as ``MM/dd/yyyy``.

    Month is ``MM``; ``mm`` means minutes and is refused to avoid silent
    January dates.
    """
    if "m" in pattern.replace("mm", "") or ("mm" in pattern and "MM" not in pattern):
        raise ValueError(f"pattern {pattern!r} uses minutes (mm) where a month (MM) is meant")
    return F.to_date(_col(c), pattern)


def with_date(df: DataFrame, column: str, pattern: str, name: str | None = None) -> DataFrame:
    return df.withColumn(name or column, parse_date(column, pattern))
