"""Remove long byte strings that occur more than once in a corpus, with run-compressed suffix indexes.

One index over the whole corpus would not fit a machine, so the corpus is dealt out by content. Every string of
``LENGTH`` bytes (a window) has an anchor: the part of ``ANCHOR`` bytes with the lowest hash in it. Equal windows have
equal anchors, so all copies of a window meet in one group, and anchors that occur once need no further work. The text
around each remaining anchor becomes a piece. Equal pieces are folded into one, blocks of pieces are indexed, and the
matching statistics of the pieces against their block tell which windows occur elsewhere.

An anchor inside a very common passage would gather a large group. Its text is cut into small pieces, and after equal ones
are folded, each window is dealt out by itself, by all of its content, and counted. So no task has to hold such a group,
even if every document goes on differently after the passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.run_index import longest_repeats
from tablewright.llm.text import documents, stored

LENGTH = 200
ANCHOR = 64
#: Occurrences of an anchor from which its windows are counted one by one instead of indexed.
COMMON = 2_000
#: A common anchor's windows are folded in ranges of this many neighbouring places; those of one range overlap.
RANGE = 17
#: Bytes that are indexed together. Only the pieces of one group have to share a block.
BLOCK = 2_000_000
#: Bytes of a document that are hashed at once.
STRIDE = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64((1 << 22) - 1)
_LETTERS = np.frombuffer(b"".join(hashlib.sha256(bytes([b])).digest()[:8] for b in range(256)), np.uint64)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def anchors(text: bytes) -> list[np.ndarray]:
    """The windows of a text by anchor: arrays (anchor hash, its place, first window, number of windows)."""
    found = []
    for begin in range(0, len(text) - LENGTH + 1, STRIDE):
        part = np.frombuffer(text[begin:begin + STRIDE + LENGTH - 1], np.uint8)
        hashes, span, base = _LETTERS[part], 1, np.array([_MIX])
        while span < ANCHOR:
            hashes = hashes[:-span] * base + hashes[span:]
            base, span = base * base, span * 2
        hashes ^= hashes >> np.uint64(32)
        order = (hashes * _MIX) & ~_PLACE | np.arange(len(hashes), dtype=np.uint64)
        at = (_sliding_min(order, LENGTH - ANCHOR + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        found.append((hashes[at[first]].view(np.int64), at[first] + begin, first + begin,
                      np.diff(np.append(first, len(at)))))
    return [np.concatenate(x) for x in zip(*found)]


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "place", "first", "windows"]
    for batch in batches:
        rows, ids, versions = [], [], []
        for doc, version, text in zip(*(c.to_pylist() for c in batch.columns)):
            if len(text) >= LENGTH:
                rows.append(anchors(text))
                ids.append(np.full(len(rows[-1][0]), doc))
                versions.append(np.full(len(rows[-1][0]), version))
        if rows:
            columns = [np.concatenate(x) for x in (ids, versions, *zip(*rows))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row_id", "version", *names])


def _cut_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text around each anchor. ``group`` says which pieces may share windows, ``piece`` is a digest of both.

    Pieces of common anchors have no group.
    """
    for batch in batches:
        rows = []
        for doc, text, found in zip(batch["row_id"], batch["text"], batch["anchors"]):
            for a in found:
                first, stop = a["first"], a["first"] + a["windows"]
                group = a["anchor"].to_bytes(8, "little", signed=True)
                if a["n"] < COMMON:
                    rows.append((doc, first, group, text[first:stop + LENGTH - 1]))
                    continue
                while first < stop:
                    # Ranges are counted from the anchor, so that copies of a passage are cut at the same places.
                    step = (a["place"] - first) // RANGE
                    until = min(stop, a["place"] - step * RANGE + 1)
                    rows.append((doc, first, None, text[first:until + LENGTH - 1]))
                    first = until
        pieces = pd.DataFrame(rows, columns=["row_id", "first", "group", "bytes"])
        pieces["piece"] = [hashlib.blake2b((g or b"") + b, digest_size=16).digest() for g, b in zip(pieces["group"], pieces["bytes"])]
        yield pieces


def _list_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A digest of every window of some pieces, with its place there."""
    for batch in batches:
        rows = [(piece, at, hashlib.blake2b(text[at:at + LENGTH], digest_size=16).digest(), n)
                for piece, text, n in zip(batch["piece"], batch["bytes"], batch["n"]) for at in range(len(text) - LENGTH + 1)]
        yield pd.DataFrame(rows, columns=["piece", "at", "window", "n"])


def _spans(is_repeat: np.ndarray) -> list[tuple[int, int]]:
    """Byte ranges covered by the windows that are marked."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], is_repeat.astype(np.int8), [0]])))
    return [(int(a), int(b) + LENGTH - 1) for a, b in zip(edges[::2], edges[1::2])]


def _index_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Index whole groups, block by block, from rows sorted by group."""
    def index(rows: list[tuple]) -> pd.DataFrame:
        texts = [r[2] for r in rows]
        longest, at, found = longest_repeats(texts), 0, []
        for (_, piece, text, n) in rows:
            windows = len(text) - LENGTH + 1
            spans = _spans((longest[at:at + windows] >= LENGTH) | (n > 1))
            at += len(text)
            if spans:
                found.append((piece, [a for a, _ in spans], [b for _, b in spans]))
        return pd.DataFrame(found, columns=["piece", "starts", "stops"])

    waiting: list[tuple] = []
    size = 0
    for batch in batches:
        for row in batch[["group", "piece", "bytes", "n"]].itertuples(index=False, name=None):
            if size >= BLOCK and row[0] != waiting[-1][0]:
                yield index(waiting)
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[2])
    if waiting:
        yield index(waiting)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges to remove, as rows (row_id, start, stop) that may overlap, for rows (row_id, version, text).

    ``version`` identifies a text. Only one row of each text is searched, and of texts that occur twice all is repeated.
    """
    texts = stored(docs.select("row_id", "version", F.octet_length("text").alias("n_bytes")), "text-versions")
    copies = texts.groupBy("version").agg(F.min("row_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = stored(copies, "text-copies")

    listed = docs.select("row_id", "version", F.encode("text", "UTF-8").alias("text")).mapInArrow(
        _list_anchors, "row_id long, version long, anchor long, place long, first long, windows long")
    place = F.xxhash64("version", "place")  # the same in all copies of a text
    repeated = (listed.groupBy("anchor").agg(F.min(place).alias("low"), F.max(place).alias("high"), F.count("*").alias("n"))
                .where("low <> high").select("anchor", "n"))
    others = texts.join(copies, "version").where("row_id <> first_id").select("row_id")
    own = (listed.drop("version").join(stored(repeated, "repeated-anchors"), "anchor")
           .groupBy("row_id").agg(F.collect_list(F.struct("anchor", "place", "first", "windows", "n")).alias("anchors"))
           .join(others, "row_id", "left_anti"))
    pieces = stored(docs.select("row_id", F.encode("text", "UTF-8").alias("text")).join(own, "row_id")
                    .mapInPandas(_cut_pieces, "row_id long, first long, group binary, bytes binary, piece binary"), "pieces")

    distinct = pieces.groupBy("group", "piece").agg(F.any_value("bytes").alias("bytes"), F.count("*").alias("n"))
    found = (distinct.where("group IS NOT NULL").repartition("group").sortWithinPartitions("group")
             .mapInPandas(_index_groups, "piece binary, starts array<long>, stops array<long>"))
    windows = (distinct.where("group IS NULL").select("piece", "bytes", "n")
               .mapInPandas(_list_windows, "piece binary, at long, window binary, n long"))
    twice = windows.groupBy("window").agg(F.sum("n").alias("total")).where("total > 1").select("window")
    # Windows of one piece overlap, so what they cover is one span.
    common = (windows.join(twice, "window").groupBy("piece")
              .agg(F.array(F.min("at")).alias("starts"), F.array(F.max("at") + LENGTH).alias("stops")))
    found = found.unionAll(common)
    inside = (pieces.select("row_id", "first", "piece").join(found, "piece")
              .select("row_id", "first", F.explode(F.arrays_zip("starts", "stops")).alias("span"))
              .select("row_id", (F.col("first") + F.col("span.starts")).alias("start"),
                      (F.col("first") + F.col("span.stops")).alias("stop")))
    whole = (texts.where(F.col("n_bytes") >= LENGTH).join(copies, "version")
             .select("row_id", F.lit(0).cast("long").alias("start"), F.col("n_bytes").cast("long").alias("stop")))
    return inside.unionAll(whole)


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            runs: list[list[int]] = []
            for start, stop in sorted((s["start"], s["stop"]) for s in (spans if spans is not None else ())):
                if runs and start <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], stop)
                else:
                    runs.append([start, stop])
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((doc, len(text), kept, [r[0] for r in runs], [r[1] for r in runs]))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "kept", "starts", "stops"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each text every byte covered by a ``LENGTH``-byte string that also starts anywhere else.

    Takes rows (doc_id, text) and returns one row each: ``doc_id``, ``n_bytes``, ``kept`` (the bytes that stay; they may
    begin or end inside a character) and the places of the removed runs, ``starts`` and ``stops``. Matches may overlap
    and lie in one text, but never cross from one to the next. A null text is empty. Repeated rows are copies of each
    other, also if they have no id.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("version"))
    # Rows are told apart by their id, or by their text where ids repeat or are missing; equal rows get equal spans.
    rows = rows.withColumn("row_id", F.coalesce("doc_id", "version"))
    spans = repeated_spans(rows.select("row_id", "version", "text"))
    spans = spans.groupBy("row_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return (rows.join(spans, "row_id", "left").select("doc_id", F.encode("text", "UTF-8").alias("text"), "spans")
            .mapInPandas(_remove, "doc_id long, n_bytes long, kept binary, starts array<long>, stops array<long>"))


def repeated_bytes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, how many are removed in how many runs, and a digest of the rest."""
    return remove_repeats(documents(spark, folder)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
