"""Find passages of benchmark items in documents with a prefix-filtered join.

An item is cut into windows of consecutive words. A document contains a window only if it contains each of its words,
so it is enough to look for one of them, and the rarest in the corpus gives the fewest candidates. Each window's rarest
word (its prefix under an order by rarity) is joined with the documents' words. The word's place inside the window then
fixes where the window would have to begin and end in the document, and the words there are compared one by one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import documents, plain_words, stored

WINDOW = 10
#: Windows that are broadcast at once; a longer list of items is joined in blocks of this many windows.
WINDOWS_PER_BLOCK = 200_000


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of the items' words, each with the ids of the items that have it.

    An item shorter than ``size`` is one window; one without words has none.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return (items.select(F.col("item_id").cast("string").alias("item_id"), plain_words(F.col("text")).alias("words"))
            .where(F.size("words") > 0)
            .select("item_id", "words", F.explode(starts).alias("start"))
            .groupBy(F.slice("words", F.col("start"), size).alias("window"))
            .agg(F.collect_set("item_id").alias("item_ids")))


def _document_words(docs: DataFrame) -> DataFrame:
    """One row per word with its place and the whole array, which later steps compare in place; null if no words."""
    return (docs.select("id", "version", plain_words(F.col("text")).alias("words"))
            .select("id", "version", "words", F.posexplode_outer("words").alias("at", "word")))


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Add to each window its rarest word by the words' counts in all documents, and the word's place in it."""
    vocabulary = stored(windows.select(F.explode("window").alias("word")).distinct(), "item-words")
    counts = stored(_document_words(docs).select("word").join(vocabulary, "word").groupBy("word")
                    .agg(F.count("*").alias("n")), "item-word-counts")
    return (windows.select("*", F.posexplode("window").alias("offset", "word"))
            .join(counts, "word", "left")
            .groupBy("window_id")
            .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "word")).alias("prefix"),
                 F.first("window").alias("window"), F.first("item_ids").alias("item_ids"))
            .where(F.col("prefix.n") > 0)
            .select("window_id", "window", "item_ids", "prefix.offset", "prefix.word"))


def _spans(words: DataFrame, index: DataFrame) -> DataFrame:
    """Distinct (window, span) of each document, and one row without a window for words outside any."""
    index = F.broadcast(index.select("window_id", "window", "offset", F.col("word").alias("prefix")))
    start, size = F.col("at") - F.col("offset"), F.size("window")
    in_place = (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, size) == F.col("window"))
    span = F.when(F.col("window_id").isNotNull(), F.struct(start.alias("start"), (start + size).alias("stop")))
    return (words.join(index, (F.col("word") == F.col("prefix")) & in_place, "left")
            .select("id", "version", F.size("words").alias("n_words"), "window_id", span.alias("span")).distinct())


def _covered(spans: Column) -> Column:
    """Length of the union of (start, stop) spans."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(
        F.sort_array(spans), start,
        lambda a, s: F.struct((a["total"] + F.greatest(F.lit(0), s["stop"] - F.greatest(s["start"], a["reach"]))).alias("total"),
                              F.greatest(a["reach"], s["stop"]).alias("reach")),
        lambda a: a["total"])


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document (id, version): its words, those inside item windows, and the items whose windows occur.

    ``docs`` has the columns id, version and text. Items without an id still mark words, but aren't listed. A null or
    empty text has no words. Repeated rows give one row.
    """
    windows = stored(item_windows(items, size).withColumn("window_id", F.monotonically_increasing_id()), "item-windows")
    index = stored(rarest_words(windows, docs), "item-index")
    blocks = max(1, -(-index.count() // WINDOWS_PER_BLOCK))
    found = []
    for block in range(blocks):
        part = index if blocks == 1 else index.where(F.pmod(F.xxhash64("window_id"), F.lit(blocks)) == block)
        found.append(_spans(_document_words(docs), part))
    spans = stored(reduce(DataFrame.unionAll, found), "item-spans")
    hits = spans.groupBy("id", "version").agg(F.max("n_words").alias("n_words"), F.collect_set("span").alias("spans"))
    listed = (spans.where(F.col("window_id").isNotNull()).select("id", "version", "window_id").distinct()
              .join(windows.select("window_id", F.explode("item_ids").alias("item_id")), "window_id")
              .groupBy("id", "version").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    listed = listed.select(F.col("id").alias("listed_id"), F.col("version").alias("listed_version"), "item_ids")
    none = F.array().cast("array<string>")
    return (hits.join(listed, F.col("id").eqNullSafe(F.col("listed_id")) & (F.col("version") == F.col("listed_version")), "left")
            .select("id", "version", F.col("n_words").cast("long"), _covered(F.col("spans")).cast("long").alias("n_hit"),
                    F.coalesce("item_ids", none).alias("item_ids")))


def _narrow(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), "text")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Remove the documents that hold a window of an item; all columns are kept."""
    hit = find_passages(_narrow(docs), items).where("n_hit > 0")
    hit = hit.select(F.col("id").alias("__id"), F.col("version").alias("__version"))
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["__id"]) & (F.xxhash64(docs["text"]) == hit["__version"]),
                     "left_anti")


def benchmark_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside passages of benchmark items, and a digest of these items' ids."""
    found = find_passages(_narrow(documents(spark, folder)), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "item_ids")
