"""Column profiles that merge, and stale copies brought back in step range by range."""

from __future__ import annotations

from collections import Counter

from tablewright.operators.delta_loads import DeltaTable
from tablewright.operators.range_repair import RANGE, differing_ranges, range_report, range_start, repair
from tablewright.operators.running_profile import distinct_count, merge_profiles, profile_part
from tablewright.plans.feed_profile import feed_profile_job
from tablewright.plans.order_feed import FEED_COLUMNS
from tablewright.session import job_database
from tests.oracle import as_multiset, duckdb_rows

SCHEMA = "id long, a string, b string"


def rows_of(df) -> list[tuple]:
    return as_multiset(tuple(r) for r in df.collect())


def test_profiles_of_parts_merge_to_that_of_the_whole(spark):
    rows = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, NULL, id % 7000) AS value", "CAST(NULL AS DATE) AS never")
    parts = [profile_part(rows.where(f"id % 4 = {n}")) for n in range(4)]
    merged = merge_profiles(parts[0].union(parts[1]).union(parts[2]).union(parts[3]))
    for profile in (merged, profile_part(rows)):
        found = {r[0]: r[1:] for r in profile.select("column_name", "row_count", "null_count", distinct_count()).collect()}
        assert {name: counts[:2] for name, counts in found.items()} == {
            "id": (30_000, 0), "value": (30_000, 10_000), "never": (30_000, 30_000)}
        assert abs(found["id"][2] / 30_000 - 1) < 0.05 and abs(found["value"][2] / 7000 - 1) < 0.05
        assert found["never"][2] == 0


def test_feed_profile(spark, odd_dir):
    counts = "count(*), count(*) - count({0}), count(DISTINCT {0})"
    month = "CAST(date_trunc('month', loaded_at) AS DATE)"
    sql = " UNION ALL ".join(
        f"SELECT {m}, '{c}', {counts.format(c)} FROM order_updates {group}"
        for c in FEED_COLUMNS for m, group in ((month, "GROUP BY 1"), ("NULL", "")))
    expected = {row[:2]: row[2:] for row in duckdb_rows(sql, odd_dir)[1]}
    rows = feed_profile_job(spark, odd_dir).collect()
    assert len(rows) == len(expected)
    for key, row in ((tuple(r)[:2], r) for r in rows):
        assert tuple(row)[2:4] == expected[key][:2]
        assert abs(row["distinct_count"] - expected[key][2]) <= 0.05 * expected[key][2]


def test_differing_ranges_count_repeated_rows_and_nulls(spark):
    original = [(1, "x", None), (11, "x", "y"), (21, "x", "y"), (21, "x", "y"), (31, "p", "q"), (None, "x", "y"), (-1, "n", "n")]
    copy = [(1, None, "x"), (11, "x", "y"), (21, "x", "y"), (31, "q", "p"), (None, "x", "z"), (-1, "n", "n"), (45, "x", "y")]
    found = differing_ranges(spark.createDataFrame(original, SCHEMA), spark.createDataFrame(copy, SCHEMA), "id", 10)
    a, b = (Counter((None if r[0] is None else r[0] // 10 * 10, r) for r in rows) for rows in (original, copy))
    assert rows_of(found) == as_multiset({(start,) for start, _ in (a - b) + (b - a)})


def test_repair_takes_over_the_ranges_that_differ(spark):
    original = spark.createDataFrame([(1, "x", None), (2, "x", "y"), (11, "x", "y"), (12, "p", None)], SCHEMA)
    stale = spark.createDataFrame([(2, "x", "z"), (3, "x", "y"), (11, "x", "y"), (12, "p", None), (25, "gone", None)], SCHEMA)
    copy = DeltaTable(spark, f"{job_database(spark, 'range_repair')}.copied", RANGE)
    copy.create(stale.select("*", range_start("id", 10)))
    ranges = differing_ranges(original, copy.current(), "id", 10).checkpoint()
    assert rows_of(range_report(original, copy.current(), ranges, "id", 10)) == [(0, 2, 1, 1, 1), (20, 0, 0, 1, 0)]
    repair(copy, original, ranges, "id", 10)
    assert rows_of(copy.current().drop(RANGE)) == rows_of(original)
    assert differing_ranges(original, copy.current(), "id", 10).count() == 0
    assert spark.table(copy.rows).where("tw_load = 1 AND id >= 10").count() == 0
