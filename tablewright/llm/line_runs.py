"""Drop lines that recur across documents, using levelled sorted runs of line hashes.

Documents are taken in batches of descending id. The lines seen so far are kept as runs: tables of line hashes,
bucketed and sorted by hash. Each batch is anti-joined with the runs, which tells lines seen for the first time (their
largest document keeps them) from repeats, and then adds a run of its own. When a level has ``FANOUT`` runs, they are
merged into one run of the next level, so a batch never meets more than a few runs per level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import ASCII_SPACE, ascii_lower, documents, let, stored

#: Runs that a level holds before they are merged into one of the next level.
FANOUT = 3
BATCHES = 4

HASH = ["line_hash", "line_check"]


class LineRuns:
    """Sorted runs of (line hash, number of documents), in levels."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def all(self) -> DataFrame | None:
        """Every run, as one table; a line may have a row in each run."""
        runs = [run for level in self.levels for run in level]
        return reduce(DataFrame.unionAll, runs) if runs else None

    def add(self, run: DataFrame) -> None:
        """Store a run of distinct lines and merge full levels."""
        self.levels[0].append(_sorted_run(run))
        for depth, level in enumerate(self.levels):
            if len(level) < FANOUT:
                return
            merged = _sorted_run(_summed(reduce(DataFrame.unionAll, level)))
            self.levels[depth] = []
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(merged)


def _sorted_run(run: DataFrame) -> DataFrame:
    return stored(run.repartition(*HASH).sortWithinPartitions(*HASH), "line-run")


def _summed(runs: DataFrame) -> DataFrame:
    return runs.groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"))


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same: outer white space and the case of A-Z don't matter."""
    return ascii_lower(F.btrim(line, F.lit(ASCII_SPACE)))


def _long_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct long line: a 128-bit hash of its key and the places where it stands."""
    lines = (docs.select("id", "version", F.posexplode_outer(F.split("text", "\n")).alias("at", "line"))
             .select("id", "version", "at", line_key(F.col("line")).alias("key"))
             .where(F.length("key") >= min_chars))
    return lines.select("id", "version", "at", F.xxhash64("key").alias(HASH[0]),
                        F.xxhash64(F.lit("check"), "key").alias(HASH[1]))


def _id_ranges(docs: DataFrame, batches: int) -> list[Column]:
    """Conditions that cut the ids into about equal ranges, largest first; null ids come last."""
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.agg(F.percentile_approx("id", shares, 1000).alias("cuts")).first()["cuts"] or []
    cuts = sorted(set(cuts), reverse=True)
    if not cuts:
        return [F.lit(True)]
    ranges = [F.col("id") > cuts[0]]
    ranges += [(F.col("id") <= high) & (F.col("id") > low) for high, low in zip(cuts, cuts[1:])]
    return [*ranges, F.col("id").isNull() | (F.col("id") <= cuts[-1])]


def repeated_line_places(docs: DataFrame, min_chars: int, min_docs: int, batches: int = BATCHES) -> DataFrame:
    """Per document (id, version) the sorted places of the lines it loses."""
    lines = stored(_long_lines(docs, min_chars), "lines")
    runs, repeats = LineRuns(), []
    for in_range in _id_ranges(lines, batches):
        batch = lines.where(in_range)
        held = batch.groupBy("id", "version", *HASH).agg(F.lit(1).alias("one"))
        own = held.groupBy(*HASH).agg(F.count("*").alias("n_docs"), F.max("id").alias("keeper"))
        seen = runs.all()
        fresh = own if seen is None else own.join(seen, HASH, "left_anti")
        keepers = fresh.select(*HASH, F.col("keeper").alias("id"))
        repeats.append(stored(batch.join(keepers, [*HASH, "id"], "left_anti"), "line-repeats"))
        runs.add(own.select(*HASH, "n_docs"))
    frequent = _summed(runs.all()).where(F.col("n_docs") >= min_docs)
    return (reduce(DataFrame.unionByName, repeats).join(frequent, HASH, "left_semi")
            .groupBy("id", "version").agg(F.collect_set("at").alias("places")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Remove long lines that stand in many documents from all of them but the one with the largest ``doc_id``.

    Lines end at ``\\n``. Two lines are the same if they agree after outer ASCII white space is stripped and A-Z are
    lower-cased. Lines whose key has ``min_chars`` code points or more and stands in ``min_docs`` rows or more are
    removed. All columns are kept; ``text`` has the lines that stay, and ``line_counts`` (a struct of ``n_lines`` and
    ``n_dropped``) is added, or replaces a column of that name. A null text counts as one empty line. A repeated row counts as a document of its own, and
    every copy with the largest id keeps the line. A document without an id never keeps a line that others hold too
    (the null id sorts below all others), and loses none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    version = F.xxhash64(text)
    places = repeated_line_places(docs.select(F.col("doc_id").alias("id"), version.alias("version"), text.alias("text")),
                                  min_chars, min_docs)
    places = places.select(F.col("id").alias("__id"), F.col("version").alias("__version"),
                           F.col("places").alias("__places"))
    joined = docs.join(places, (docs["doc_id"] == places["__id"]) & (version == places["__version"]), "left")
    n_lines = F.size(F.split(text, "\n"))
    kept = let(F.split(text, "\n"), lambda lines: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("__places")),
                    lambda at: F.get(lines, at)), "\n"))
    counts = F.struct(n_lines.cast("long").alias("n_lines"),
                      F.coalesce(F.size("__places"), F.lit(0)).cast("long").alias("n_dropped"))
    return (joined.withColumn("line_counts", counts)
            .withColumn("text", F.when(F.col("__places").isNull(), text).otherwise(kept))
            .select(*[c for c in docs.columns if c != "line_counts"], "line_counts"))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, dropped lines and a digest of the text that stays."""
    docs = documents(spark, folder).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "line_counts.n_lines", "line_counts.n_dropped", F.sha2("text", 256).alias("kept_sha256"))
