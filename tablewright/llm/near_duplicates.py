"""Find near duplicates with order min-hash sketches, and verify them by banded alignment.

A document's k-mers are its runs of five words, each labelled with how often it occurred before. For each of several
hash functions, the sketch takes the two k-mers of lowest hash and keeps the order in which they stand in the text. Two
documents then agree on a sketch only if they share k-mers in the same order, so sketches follow edit similarity.

In a short text, few edits can change every k-mer. Texts of up to ``SHORT`` words instead get a key for each way to leave
out as many words as they may differ in, so that any two near duplicates among them share a key. Those of up to ``MIDDLE``
words get sketches of single words, four at a time and in text order as well.

Documents that agree on a sketch form a bucket, and each is compared with the bucket's first document. A pair is linked if
an alignment of its words needs few enough edits. Members unlike the first one may still be like each other, as where many
documents share a passage. What sets such a member apart is what it has and the first document lacks, so it gets further
keys from just these words and pairs of words. Members that agree on one form a smaller bucket and are compared with the
one of them that has most links so far, until no new pair meets: what is like many texts is likely to be like more. Groups are
the connected components of the links. They are kept up to date on the way, as a smaller bucket whose members are all in one
group has nothing left to join. Exact copies are folded before all this.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.text import documents, plain_words, stored

K = 5
SKETCHES = 100
#: Keys from single words, and as many from pairs of words, for a text that is unlike its bucket's first one.
FURTHER_KEYS = 8
SIMILARITY = 0.8
#: Texts of up to so many words get keys that survive edits; longer ones would need a thousand keys and more.
SHORT = 14
#: Texts of up to so many words can lose every run of five words to a few edits, so their sketches take single words.
MIDDLE = 60
WORD_SKETCHES = 40

#: Words sketched at once in a task; a longer document is sketched by itself.
WORDS_AT_ONCE = 500_000
#: Low bits that hold a k-mer's place while hashes are compared; a longer text takes more.
PLACE_BITS = 24

_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number whose bits are well spread


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


def _labelled(items: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes of items, each with how often it occurred before in its document."""
    by_item = np.argsort(items ^ _mixed(doc.astype(np.uint64) + np.uint64(7)), kind="stable")
    same = np.zeros(len(items), bool)
    same[1:] = (items[by_item[1:]] == items[by_item[:-1]]) & (doc[by_item[1:]] == doc[by_item[:-1]])
    run = np.arange(len(items))
    occurrence = np.empty(len(items), np.uint64)
    occurrence[by_item] = run - np.maximum.accumulate(np.where(same, 0, run))
    return _mixed(items + occurrence * _MIX)


def order_sketches(words: np.ndarray, sizes: np.ndarray, sketches: int = SKETCHES, k: int = K, taken: int = 2) -> np.ndarray:
    """Sketches (documents x sketches) of documents whose word numbers are laid end to end; no document is empty.

    Each joins the ``taken`` k-mers of lowest hash, in text order.
    """
    ends = np.cumsum(sizes)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(ends, sizes) - np.arange(len(words))  # words from here to the document's end
    padded = np.concatenate([words.astype(np.uint64) + np.uint64(1), np.zeros(k, np.uint64)])
    kmers = np.zeros(len(words), np.uint64)
    for t in range(k):
        kmers = _mixed(kmers * _MIX + np.where(left > t, padded[t:t + len(words)], 0))
    is_first = np.zeros(len(words), bool)
    is_first[ends - sizes] = True
    use = (left >= k) | is_first  # a document of fewer words is one k-mer
    kmers, doc = kmers[use], doc[use]
    counts = np.bincount(doc, minlength=len(sizes))
    starts = np.cumsum(counts) - counts

    labelled = _labelled(kmers, doc)
    place = (np.arange(len(kmers)) - np.repeat(starts, counts)).astype(np.uint64)
    place_bits = max(PLACE_BITS, int(counts.max()).bit_length())
    low_bits, none = np.uint64((1 << place_bits) - 1), np.uint64(2 ** 64 - 1)
    out = np.empty((len(sizes), sketches), np.uint64)
    for j in range(sketches):
        value = ((labelled ^ _mixed(np.array([j + 1], np.uint64))) * _MIX) & ~low_bits | place
        lowest = np.empty((taken, len(sizes)), np.int64)
        for t in range(taken):
            at = (np.minimum.reduceat(value, starts) & low_bits).astype(np.int64)
            lowest[t] = np.where(counts > t, starts + at, lowest[0])
            value[lowest[t]] = none
        key = np.full(len(sizes), j, np.uint64)
        for at in np.sort(lowest, axis=0):
            key = _mixed(key * _MIX + kmers[at])
        out[:, j] = key
    return out.view(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, word numbers end to end, and sizes of some documents at a time, from rows (id, words)."""
    for batch in batches:
        ids, column = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
        words, sizes = column.flatten().to_numpy().view(np.uint16), np.diff(column.offsets.to_numpy())
        ends = np.cumsum(sizes)
        start = 0
        while start < len(ids):
            begin = ends[start] - sizes[start]
            stop = max(start + 1, int(np.searchsorted(ends, begin + WORDS_AT_ONCE, side="right")))
            yield ids[start:stop], words[begin:ends[stop - 1]], sizes[start:stop]
            start = stop


def short_keys(words: np.ndarray, edits: int) -> np.ndarray:
    """Keys (documents x keys) of texts of one length, given as rows of word numbers: all ways to leave out 0 to ``edits``."""
    keys = []
    for left_out in range(edits + 1):
        kept = np.array(list(combinations(range(words.shape[1]), words.shape[1] - left_out)))
        key = np.full((len(words), len(kept)), kept.shape[1], np.uint64)
        for place in kept.T:
            key = _mixed(key * _MIX + words[:, place].astype(np.uint64) + np.uint64(1))
        keys.append(key)
    return np.concatenate(keys, axis=1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    def rows(ids: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, found.shape[1])), pa.array(found.ravel())],
                                          names=["id", "sketch"])
    for ids, words, sizes in _parts(batches):
        starts = np.cumsum(sizes) - sizes
        for n in np.unique(sizes[sizes <= SHORT]):
            same = sizes == n
            yield rows(ids[same], short_keys(words[starts[same][:, None] + np.arange(n)], most_edits(int(n), similarity)))
        # A text also needs the next kind of sketch if a near duplicate can be long enough for it.
        middle = (sizes > similarity * SHORT) & (sizes <= MIDDLE)
        if middle.any():
            yield rows(ids[middle], order_sketches(words[np.repeat(middle, sizes)], sizes[middle], WORD_SKETCHES, k=1, taken=4))
        long = sizes > similarity * MIDDLE
        if long.any():
            yield rows(ids[long], order_sketches(words[np.repeat(long, sizes)], sizes[long]))


def most_edits(n_words: int, similarity: float) -> int:
    """Edits that two near duplicates may need if the longer one has so many words."""
    return int((1 - similarity) * n_words + 1e-9)


def banded_distance(a: list[int], b: list[int], most: int) -> int:
    """Edit distance between two word lists, or ``most + 1`` if it is larger.

    Only cells at most ``most`` off the diagonal are looked at. A column of this band is held in the bits of one
    integer, so a word of ``b`` costs a few operations.
    """
    if len(a) < len(b):
        a, b = b, a
    begin = 0
    while begin < len(b) and a[begin] == b[begin]:
        begin += 1
    end = 0
    while end < len(b) - begin and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[begin:len(a) - end], b[begin:len(b) - end]
    if len(a) - len(b) > most:
        return most + 1
    if not b:
        return len(a)
    most_here = min(most, len(a))
    places: dict[int, int] = defaultdict(int)
    for i, word in enumerate(a):
        places[word] |= 1 << (i + most_here)
    # Bit r of the band in column j stands for row j + r - most_here; rising and falling are vertical steps of +1 and -1.
    width = 2 * most_here + 1
    full = (1 << width) - 1
    rising, falling = full ^ ((1 << most_here) - 1), 0
    score = most_here  # value in the band's lowest cell, on the diagonal below
    last = len(a) - 1
    for j, word in enumerate(b):
        match = (places.get(word, 0) >> j) & full
        zero = (((match & rising) + rising) ^ rising) | match | falling
        right_up = falling | (full & ~(zero | rising))
        right_down = zero & rising
        lowest = j + most_here  # row of the band's last bit
        if lowest <= last:
            score += not (zero >> (width - 1)) & 1
        else:
            bit = width - 1 - (lowest - last)
            score += ((right_up >> bit) & 1) - ((right_down >> bit) & 1)
        shifted = (zero & full) >> 1
        rising = right_down | (full & ~(shifted | right_up))
        falling = shifted & right_up
    return score if score <= most else most + 1


def further_keys(first: np.ndarray, text: np.ndarray, taken: int) -> np.ndarray:
    """Keys of what ``text`` has and ``first`` lacks, both given as word numbers.

    Each key joins the lowest missing word, or pair of neighbouring words, under ``taken`` hash functions.
    """
    seeds = _mixed(np.arange(1, FURTHER_KEYS * taken + 1, dtype=np.uint64) * _MIX)
    ours, theirs = ((w.astype(np.uint16).astype(np.uint64) + np.uint64(1)) * _MIX for w in (text, first))
    keys = []
    for mine, known in ((ours, theirs), (_mixed(ours[:-1]) + ours[1:], _mixed(theirs[:-1]) + theirs[1:])):
        mine, known = (_labelled(_mixed(x), np.zeros(len(x), np.uint64)) for x in (mine, known))
        missing = np.setdiff1d(mine, known, assume_unique=True)
        lowest = np.full(len(seeds), 2 ** 64 - 1, np.uint64)
        for start in range(0, len(missing), 10_000):
            hashes = _mixed((missing[start:start + 10_000, None] ^ seeds) * _MIX)
            lowest = np.minimum(lowest, hashes.min(axis=0))
        key = np.arange(FURTHER_KEYS, dtype=np.uint64) + np.uint64(FURTHER_KEYS * len(keys))
        for part in lowest.reshape(taken, FURTHER_KEYS):
            key = _mixed(key * _MIX + part)
        keys.append(key)
    return np.concatenate(keys).view(np.int64)


def _align(batches: Iterator[pd.DataFrame], similarity: float, taken: int) -> Iterator[pd.DataFrame]:
    """Pairs (a, b), whether they are near duplicates, and further keys of ``b`` if not."""
    for batch in batches:
        close, further = [], []
        for one, other in zip(batch["one"], batch["other"]):
            most = most_edits(max(len(one), len(other)), similarity)
            alike = abs(len(one) - len(other)) <= most and banded_distance(one.tolist(), other.tolist(), most) <= most
            close.append(alike)
            further.append(None if alike else further_keys(one, other, taken))
        yield batch[["a", "b"]].assign(close=np.array(close, bool), further=pd.Series(further, batch.index, object))


def _between(compared: DataFrame) -> DataFrame:
    """Links (a, b), each once, from compared pairs; a pair may have been compared both ways."""
    return compared.where("close").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _link_counts(links: DataFrame) -> DataFrame:
    return links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("n_links"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (node, component) after more links (a, b), which may name new nodes."""
    between = (links.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
               .select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b")))
    merged = stored(connected_components(between), "merged-groups")
    into = merged.toDF("component", "into")
    old = groups.join(into, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return stored(old.unionAll(merged.join(groups, "node", "left_anti")), "groups")


def _links(sketches: DataFrame, firsts: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Verified pairs (a, b) of the texts in ``firsts`` (id, n_words, words) that meet in a bucket of (id, sketch).

    Also the groups (node, component) that these links make.
    """
    texts = firsts.select("id", "words")
    members = sketches.select(F.col("id").alias("b"), F.col("sketch").alias("bucket"))
    compared = None
    taken = 2
    while True:
        if compared is None:  # no links yet, so each text is a group
            centre, group = F.min("b"), "b"
        else:
            centre, group = F.min(F.struct(-F.col("n_links"), "b"))["b"], "group"
        # Buckets grow with the corpus, so the documents that others are compared with are never broadcast.
        centres = (members.groupBy("bucket").agg(centre.alias("a"), F.min(group).alias("low"), F.max(group).alias("high"))
                   .where("low < high").select("bucket", "a").hint("merge"))
        pairs = stored(members.join(centres, "bucket").where("a <> b").select("a", "b").distinct(), "candidates")
        if compared is not None:
            # Stored first, or Spark looks up a pair once for each bucket in which it meets.
            pairs = stored(pairs.join(compared.select("a", "b"), ["a", "b"], "left_anti"), "new-candidates")
        if pairs.isEmpty():
            break
        aligned = stored(pairs.join(texts.toDF("a", "one"), "a").join(texts.toDF("b", "other"), "b")
                         .mapInPandas(partial(_align, similarity=similarity, taken=taken),
                                      "a long, b long, close boolean, further array<long>"), "compared")
        unlike, close = aligned.where("NOT close"), aligned.where("close").select("a", "b")
        groups = stored(connected_components(close), "groups") if compared is None else _joined(groups, close)
        if compared is None:
            # Only these can meet again.
            texts = stored(texts.join(unlike.select(F.col("b").alias("id")).distinct(), "id", "left_semi"), "unlike-texts")
        compared = aligned if compared is None else compared.unionAll(aligned)
        known = stored(groups.toDF("b", "group").join(_link_counts(_between(compared)).toDF("b", "n_links"), "b"), "linked-texts")
        members = (unlike.join(known, "b", "left")
                   .select("a", "b", F.coalesce("group", "b").alias("group"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                           F.explode("further").alias("key"))
                   .select("b", F.xxhash64("a", "key").alias("bucket"), "group", "n_links"))
        taken += 1  # longer keys part documents that are still together by chance
    if compared is None:
        none = firsts.sparkSession.createDataFrame
        return none([], "a long, b long"), none([], "node long, component long")
    return _between(compared), groups


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (id, version, group_id, n_links) for documents given as (id, version, text).

    Similarity is 1 - edits / words of the longer text, over lower-cased words without punctuation. ``group_id`` is the
    smallest id of the group, and ``n_links`` counts the verified links of the document's text: pairs that were
    compared and found similar, not all similar pairs of a group. A document without words
    (also a null text) or without an id is a group of its own. Repeated rows give repeated rows.
    """
    numbers = F.transform("spelled", lambda w: F.shiftright(F.hash(w), 16).cast("short"))
    base = stored(docs.select("id", "version", plain_words(F.col("text")).alias("spelled"))
                  .select("id", "version", numbers.alias("words"), F.xxhash64("spelled").alias("copy"),
                          F.xxhash64(F.lit("check"), "spelled").alias("copy_check"), F.size("spelled").alias("n_words")),
                  "document-words")
    usable = base.where("n_words > 0 AND id IS NOT NULL")
    copies = stored(usable.groupBy("copy", "copy_check").agg(F.min("id").alias("first_id")), "copies")
    firsts = stored(usable.join(copies.select("copy", "copy_check", F.col("first_id").alias("id")),
                                ["copy", "copy_check", "id"], "left_semi").dropDuplicates(["id"]).select("id", "n_words", "words"), "distinct-texts")

    sketches = stored(firsts.select("id", "words").mapInArrow(partial(_sketch, similarity=similarity), "id long, sketch long"),
                      "sketches")
    links, components = _links(sketches, firsts, similarity)

    groups = components.join(_link_counts(links), "node").withColumnRenamed("node", "first_id")
    grouped = copies.join(groups, "first_id", "left")
    return (base.select("id", "version", "copy", "copy_check", "n_words")
            .join(grouped, ["copy", "copy_check"], "left")
            .select("id", "version",
                    F.when(F.col("n_words") > 0, F.coalesce("component", "first_id")).otherwise(F.col("id")).alias("group_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def _narrow(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), "text")


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """Keep the document of smallest id of each group, and all documents without an id; all columns are kept."""
    others = near_duplicate_groups(_narrow(docs)).where("id <> group_id").select(F.col("id").alias("__id")).distinct()
    return docs.join(others, docs["doc_id"] == others["__id"], "left_anti")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the group of near duplicates it belongs to, and its number of links."""
    return near_duplicate_groups(_narrow(documents(spark, folder))).select(F.col("id").alias("doc_id"), "group_id", "n_links")
