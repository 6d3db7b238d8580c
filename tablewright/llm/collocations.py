"""Find phrases whose words stand together more often than by chance.

Every word of a text begins a suffix: the words from there to the end of its clause, five at most. All phrases that begin
with the same words are neighbours once the suffixes are in order, so counting phrases means sorting suffixes. That is done
by a multikey three-way quicksort: suffixes are split by one word into lower, equal and higher ones, and the equal ones go
on with their next word. The size of an equal part is the count of a phrase. Parts below the minimum are left unsorted.

Three things keep this within bounds on a large corpus:

* Pairs of neighbouring words are first counted by hash. A suffix ends before a pair whose hash is too rare, as no frequent
  phrase goes across it. Hashes can only make a rare pair look frequent, so no phrase is lost.
* Each task folds its equal suffixes into one row with a number.
* Suffixes are routed by range of their leading words, so the suffixes of a very common word spread over as many tasks as
  they need. Phrases at the edge of a range are counted in parts, and the parts are added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.batches import in_parts, text_buffer
from tablewright.llm.text import documents, stored
from tablewright.operators.materialize import shuffle_partitions

MOST_WORDS = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"

#: Pairs of words are counted in so many slots (a power of two), kept as one bit each: 16 MB, whatever the corpus.
PAIR_BITS = 27
#: Slots counted together; their numbers fit 16 bits.
GROUP_BITS = 16

#: Bytes of text whose suffixes a task makes at once. They take a hundred times as much memory, and more text would hardly
#: fold better: suffixes of 2 MB at once are only a twentieth fewer.
BYTES_AT_ONCE = 250_000
#: Suffixes that a task puts in order, about.
SUFFIXES_AT_ONCE = 1_500_000

_BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_SPACES = np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
_MIX = np.uint64(0x9E3779B97F4A7C15)  # an odd number whose bits are well spread

WORD_COLUMNS = [f"word{k}" for k in range(1, MOST_WORDS + 1)]
SUFFIXES = ", ".join(["lang string", *(f"{name} string" for name in WORD_COLUMNS), "n long"])


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of some texts, the text that each stands in, and whether the next one continues its clause."""
    data, offsets = text_buffer(texts)
    inside = ~(_BREAKS | _SPACES)[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[text_starts] = inside[text_starts]
    starts = np.flatnonzero(begins)
    letters = data[inside]
    letters += 32 * ((letters >= 65) & (letters <= 90)).astype(np.uint8)
    edges = np.append(np.cumsum(inside)[starts] - 1, len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(letters)).dictionary_encode()
    text = np.searchsorted(offsets, starts, side="right") - 1
    clause = np.cumsum(_BREAKS[data])[starts] + text
    return words, text, np.append(clause[1:] == clause[:-1], False)[:len(starts)]


def _pair_slots(words: pa.DictionaryArray, lang: np.ndarray) -> np.ndarray:
    """A slot for each word with the next one and its language; equal in all tasks."""
    def hashed(values: np.ndarray) -> np.ndarray:
        return pd.util.hash_array(values, categorize=False)
    known, names = hashed(words.dictionary.to_numpy(zero_copy_only=False)), hashed(lang)
    word = known[words.indices.to_numpy()] if len(words) else np.zeros(0, np.uint64)
    mixed = ((word * _MIX) ^ (word >> np.uint64(29))) + np.append(word[1:], np.uint64(0))[:len(word)] + names
    return ((mixed ^ (mixed >> np.uint64(32))) * _MIX) >> np.uint64(64 - PAIR_BITS)


def _languages(batch: pa.RecordBatch, text: np.ndarray) -> np.ndarray:
    return batch.column("lang").to_numpy(zero_copy_only=False)[text]


def _count_pairs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        words, text, goes_on = words_of(batch.column("text"))
        slots, counts = np.unique(_pair_slots(words, _languages(batch, text))[goes_on], return_counts=True)
        group = slots >> np.uint64(GROUP_BITS)
        groups, starts = np.unique(group, return_index=True)
        counts = np.minimum(counts, least).astype(np.uint32)
        low = (slots & np.uint64((1 << GROUP_BITS) - 1)).astype(np.uint16)
        cuts = [slice(a, b) for a, b in zip(starts, np.append(starts[1:], len(slots)))]
        yield pa.RecordBatch.from_arrays(
            [pa.array(groups.astype(np.int32)), pa.array([low[c].tobytes() for c in cuts], pa.binary()),
             pa.array([counts[c].tobytes() for c in cuts], pa.binary())], names=["slots", "low", "counts"])


def _add_pairs(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Add up the counts of each group. Its rows come one after the other, so only one group is held at a time."""
    def frequent(group: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([group], pa.int32()), pa.array([np.packbits(total >= least).tobytes()], pa.binary())],
                                          names=["slots", "bits"])
    total, current = np.zeros(1 << GROUP_BITS, np.uint64), None
    for batch in batches:
        for group, low, counts in zip(*(column.to_pylist() for column in batch.columns)):
            if current is not None and group != current:
                yield frequent(current)
                total[:] = 0
            current = group
            total[np.frombuffer(low, np.uint16)] += np.frombuffer(counts, np.uint32)
    if current is not None:
        yield frequent(current)


def frequent_pairs(texts: DataFrame, least: int) -> np.ndarray:
    """One bit per slot: whether the pairs of words in it are ``least`` together. Texts are rows (lang, text)."""
    counted = texts.mapInArrow(partial(_count_pairs, least=least), "slots int, low binary, counts binary")
    added = counted.repartition("slots").sortWithinPartitions("slots").mapInArrow(partial(_add_pairs, least=least), "slots int, bits binary")
    bits = np.zeros((1 << (PAIR_BITS - GROUP_BITS), (1 << GROUP_BITS) // 8), np.uint8)
    for row in added.collect():
        bits[row["slots"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _suffixes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches, most_bytes=BYTES_AT_ONCE):
        words, text, goes_on = words_of(batch.column("text"))
        lang = _languages(batch, text)
        slots = _pair_slots(words, lang)
        goes_on &= (frequent[slots >> np.uint64(3)] >> (np.uint8(7) - (slots & np.uint64(7)).astype(np.uint8)) & 1).astype(bool)
        none = np.zeros(MOST_WORDS, np.int32)
        word, goes_on = np.append(words.indices.to_numpy(), none), np.append(goes_on, none.astype(bool))
        languages = pa.array(lang, pa.string()).dictionary_encode()
        columns, reached = {"lang": languages.indices, WORD_COLUMNS[0]: words.indices}, np.ones(len(words), bool)
        for k, name in enumerate(WORD_COLUMNS[1:], 1):
            reached &= goes_on[k - 1:k - 1 + len(words)]
            columns[name] = pa.array(word[k:k + len(words)], mask=~reached)
        folded = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
        values = [languages.dictionary.take(folded["lang"].combine_chunks()),
                  *(words.dictionary.take(folded[name].combine_chunks()) for name in WORD_COLUMNS),
                  folded["count_all"].combine_chunks()]
        yield pa.RecordBatch.from_arrays(values, names=["lang", *WORD_COLUMNS, "n"])


def frequent_beginnings(suffixes: np.ndarray, weights: np.ndarray, least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Each beginning of the suffixes (rows of numbers, filled up with -1) that ``least`` or more share, and its count.

    A multikey three-way quicksort that leaves out parts below ``least``.
    """
    parts = [(np.arange(len(suffixes)), ())]
    while parts:
        pointers, beginning = parts.pop()
        values, own = suffixes[pointers, len(beginning)], weights[pointers]
        pivot = values[len(values) // 2]
        for side in (values < pivot, values > pivot):
            if own[side].sum() >= least:
                parts.append((pointers[side], beginning))
        same = values == pivot
        count = int(own[same].sum())
        if pivot >= 0 and count >= least:
            longer = (*beginning, int(pivot))
            yield longer, count
            if len(longer) < suffixes.shape[1]:
                parts.append((pointers[same], longer))


def _edge(suffixes: np.ndarray, last: bool) -> np.ndarray:
    """The first or last suffix in order."""
    for k in range(suffixes.shape[1]):
        column = suffixes[:, k]
        suffixes = suffixes[column == (column.max() if last else column.min())]
    return suffixes[0]


def _numbered(batches: Iterator[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in order, the suffixes as rows of their numbers there (filled up with -1), and how often each occurs.

    Words are numbered batch by batch, so a task never holds all its suffixes spelled out.
    """
    coded, weights = [], []
    for batch in batches:
        columns = pa.chunked_array([batch.column(name) for name in ("lang", *WORD_COLUMNS)])
        coded.append(columns.combine_chunks().dictionary_encode())
        weights.append(batch.column("n").to_numpy())
    if not sum(map(len, coded)):
        return pa.array([], pa.string()), np.zeros((0, 1 + MOST_WORDS), np.int32), np.zeros(0, np.int64)
    chunks = pa.chunked_array(coded).unify_dictionaries().chunks
    words = chunks[0].dictionary
    in_order = pc.sort_indices(words.cast(pa.binary()))
    rank = np.full(len(words) + 1, -1, np.int32)  # the last one is what -1 points at
    rank[in_order.to_numpy()] = np.arange(len(words))
    suffixes = [rank[chunk.indices.fill_null(-1).to_numpy()].reshape(1 + MOST_WORDS, -1).T for chunk in chunks]
    return words.take(in_order), np.concatenate(suffixes), np.concatenate(weights)


def _count_beginnings(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Phrases of a range of suffixes: the frequent ones, and those at its edges, which other ranges may share."""
    spellings, suffixes, weights = _numbered(batches)
    if not len(suffixes):
        return

    found = dict(frequent_beginnings(suffixes, weights, least))
    for edge in (_edge(suffixes, last=False), _edge(suffixes, last=True)):
        for n in range(1, int((edge >= 0).sum()) + 1):
            found[tuple(edge[:n].tolist())] = int(weights[(suffixes[:, :n] == edge[:n]).all(1)].sum())
    used = np.unique([word for beginning in found for word in beginning])
    spelled = dict(zip(used.tolist(), spellings.take(pa.array(used)).to_pylist()))
    yield pa.RecordBatch.from_arrays(
        [pa.array([spelled[b[0]] for b in found], pa.string()), pa.array([" ".join(spelled[w] for w in b[1:]) for b in found], pa.string()),
         pa.array([len(b) - 1 for b in found], pa.int32()), pa.array(list(found.values()), pa.int64())],
        names=["lang", "phrase", "size", "n"])


def count_phrases(docs: DataFrame, least: int = MIN_COUNT) -> DataFrame:
    """Phrases of one to five words that occur ``least`` times or more in a language: rows (lang, phrase, size, n).

    ``docs`` has the columns lang and text. The phrase of no words stands for all words of its language. A-Z are lower-cased,
    and phrases don't go across ``.,;:!?`` and line ends. A null language is ``und``, and a null text is empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    suffixes = stored(texts.mapInArrow(partial(_suffixes, frequent=frequent_pairs(texts, least)), SUFFIXES), "suffixes")
    ranges = max(shuffle_partitions(docs.sparkSession), -(-suffixes.count() // SUFFIXES_AT_ONCE))
    return (suffixes.repartitionByRange(ranges, "lang", *WORD_COLUMNS)
            .mapInArrow(partial(_count_beginnings, least=least), "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def _words(phrase: str, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Score phrases of two words or more: rows (lang, phrase, a, l, r, n, score), from the result of ``count_phrases``.

    A phrase is cut in two wherever that makes it look least remarkable. Its count ``a`` is then compared with what the
    counts ``l`` and ``r`` of both parts and the language's ``n`` words let expect: score = floor(1000 * a * n / (l * r)).
    Phrases that always stand inside the same longer one are left out.
    """
    phrases = counts.where("size >= 2").withColumnRenamed("n", "a")
    longer = phrases.where("size >= 3").select(
        "lang", F.col("a").alias("longer_a"), F.explode(F.flatten(F.transform(
            F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
                F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: _words("phrase", start, length))))).alias("phrase"))
    inside = longer.groupBy("lang", "phrase").agg(F.max("longer_a").alias("longer_a"))
    kept = phrases.join(inside, ["lang", "phrase"], "left").where("longer_a IS NULL OR longer_a < a")

    cuts = (kept.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", _words("phrase", 1, F.col("cut")).alias("left_part"),
                    _words("phrase", F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right_part")))
    left = counts.select("lang", F.col("phrase").alias("left_part"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right_part"), F.col("n").alias("r"))
    words = counts.where("size = 0").select("lang", "n")
    exact = F.expr("(CAST(1000 * a AS DECIMAL(19)) * CAST(n AS DECIMAL(18))) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(18)))")
    scored = cuts.join(left, ["lang", "left_part"]).join(right, ["lang", "right_part"]).join(words, "lang").withColumn("score", exact)
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("low"))
    return lowest.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")


def collocations(docs: DataFrame, least: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases by score: rows (lang, rank, phrase, a, l, r, n, score); see ``score_phrases``."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(stored(count_phrases(docs, least), "phrase-counts")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most remarkable phrases of each language of the documents."""
    return collocations(documents(spark, folder))
