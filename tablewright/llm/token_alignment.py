"""Align two tokenizers' tokens of the same text, and count which tokens of theirs end together.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the same byte, the text has a shared cut; the
tokens between two shared cuts form a group. Groups are found by divide and conquer: in an interval of tokens, look for a
shared cut near the middle by bisecting the other tokenizer's ends, then go on with both halves; an interval without a
shared cut inside is a group. All intervals of a batch are worked on side by side.

Two tokens that end at the same byte are linked. One of them is then the end of the other, so the number of different
pairs is bounded by the two vocabularies (some 300,000 for vocabularies of 50,000 and 32,000), however large the corpus:
their counts can be sent to every task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.batches import in_parts, text_buffer
from tablewright.llm.text import documents, stored

#: Words whose tokens a worker remembers, at most: about 60 MB.
REMEMBERED = 200_000
#: Bytes of text aligned at once. Each takes up to a hundred bytes of memory.
TEXT_AT_ONCE = 1_000_000
#: Words that are tokenized in one piece.
WORDS_AT_ONCE = 200
#: Linked tokens are kept as one number: a_id << ID_BITS | b_id.
ID_BITS = 20

# Bytes that can neither end nor begin white space in UTF-8.
_ENDS_WORD = ~np.isin(np.arange(256), [*range(9, 14), *range(28, 33), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
_BEGINS_WORD = ~np.isin(np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3])

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>, times array<int>")


def byte_level_tokens(path: str) -> tuple[Callable[[list[str]], list[list[int]]], dict[int, bytes]]:
    """Encoder of a byte-level BPE file, which gets texts with a space before them, and the bytes of each of its tokens."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # Printable Latin-1 characters stand for their own byte; the other bytes follow from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
    spelled = {i: bytes(byte_of[c] for c in token) for token, i in tokenizer.get_vocab(with_added_tokens=False).items()
               if set(token) <= byte_of.keys()}
    return (lambda words: [e.ids for e in tokenizer.encode_batch_fast([f" {w}" for w in words], add_special_tokens=False)]), spelled


def piece_tokens(path: str) -> tuple[Callable[[list[str]], list[list[int]]], dict[int, bytes]]:
    """Encoder of a sentence-piece model, which puts a space before each text, and the bytes of each of its tokens."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {i: model.id_to_piece(i) for i in range(model.get_piece_size())}
    spelled = {i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in pieces.items() if not model.is_control(i) and not model.is_unknown(i)}
    return partial(model.encode, num_threads=1), spelled


class Tokens:
    """One tokenizer's tokens of numbered words: ids and lengths in bytes. Words that their tokens don't spell are lost."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelled: dict[int, bytes]):
        self.encode, self.spelled = encode, [spelled.get(i, b"") for i in range(max(spelled, default=0) + 1)]
        self.length_of = np.zeros(max(spelled, default=0) + 1, np.int32)
        self.length_of[list(spelled)] = [len(b) for b in spelled.values()]
        self.clear()

    def clear(self) -> None:
        self.ids, self.starts, self.counts, self.lost = (np.zeros(0, t) for t in (np.int32, np.int64, np.int64, bool))

    def add(self, words: list[str]) -> None:
        """Number further words. Those without white space at their ends are tokenized many at a time."""
        together = [k for k, word in enumerate(words) if word == word.strip()]
        alone = sorted(set(range(len(words))).difference(together))
        groups = [together[k:k + WORDS_AT_ONCE] for k in range(0, len(together), WORDS_AT_ONCE)] + [[k] for k in alone]
        starts, counts, lost = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        pools, size = [self.ids], len(self.ids)
        while groups:
            again = []
            for group, ids in zip(groups, self.encode([" ".join([words[k] for k in group]) for group in groups])):
                spelled = [f" {words[k]}".encode() for k in group]
                if b"".join(map(self.spelled.__getitem__, ids)) == b"".join(spelled):
                    ids = np.array(ids, np.int32)
                    last = np.searchsorted(np.cumsum(self.length_of[ids]), np.cumsum([len(word) for word in spelled])) + 1
                    counts[group] = np.diff(last, prepend=0)
                    starts[group] = size + last - counts[group]
                    pools.append(ids)
                    size += len(ids)
                elif len(group) > 1:
                    again += [[k] for k in group]
                else:
                    lost[group] = True
            groups = again
        self.ids = np.concatenate(pools)
        self.starts, self.counts = np.append(self.starts, starts), np.append(self.counts, counts)
        self.lost = np.append(self.lost, lost)

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and byte ends of the tokens of words that follow each other."""
        counts = self.counts[words]
        places = np.repeat(self.starts[words] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        ids = self.ids[places]
        return ids, np.cumsum(self.length_of[ids], dtype=np.int64)


class WordNumbers(dict):
    """Numbers words by first use."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


@lru_cache(maxsize=1)
def _remembered(a_path: str, b_path: str) -> tuple[WordNumbers, list[Tokens]]:
    """What a worker keeps from task to task."""
    return WordNumbers(), [Tokens(*byte_level_tokens(a_path)), Tokens(*piece_tokens(b_path))]


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Texts cut at single spaces between words, which no token of either kind crosses, and the text of each word."""
    data, offsets = text_buffer(texts)
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 32) & _ENDS_WORD[data[:-2]] & _BEGINS_WORD[data[2:]]
    filled = offsets[:-1] < offsets[1:]
    cut[offsets[:-1][filled]] = cut[offsets[1:][filled] - 1] = False
    starts = np.sort(np.append(np.flatnonzero(cut) + 1, offsets[:-1][filled]))
    letters = data[~cut]
    edges = np.append(starts - np.cumsum(cut)[starts], len(letters)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(edges), pa.py_buffer(letters)).dictionary_encode()
    return words, np.searchsorted(offsets, starts, side="right") - 1


def shared_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Places in ``a_ends`` of the values that ``b_ends`` holds too; both rise, and their last values are equal."""
    cuts = [np.array([len(a_ends) - 1])] if len(a_ends) else []
    # Each interval of places is searched; those that have been looked at without success around its middle are counted.
    low, high = np.array([0]), np.array([len(a_ends) - 1])
    while len(low):
        open_ = low < high
        low, high = low[open_], high[open_]
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        todo, step = np.arange(len(low)), 0
        while len(todo):
            for place in (middle[todo] + step, middle[todo] - step - 1):
                inside = np.flatnonzero((place >= low[todo]) & (place < high[todo]) & (cut[todo] < 0))
                value = a_ends[place[inside]]
                hit = inside[b_ends[np.searchsorted(b_ends, value)] == value]
                cut[todo[hit]] = place[hit]
            step += 1
            todo = todo[(cut[todo] < 0) & ((middle[todo] + step < high[todo]) | (middle[todo] - step > low[todo]))]
        found = cut >= 0
        cuts.append(cut[found])
        # Both halves, in rising order, so that the next look-ups go through memory in order.
        low = np.stack([low[found], cut[found] + 1], axis=1).ravel()
        high = np.stack([cut[found], high[found]], axis=1).ravel()
    return np.sort(np.concatenate(cuts)) if cuts else np.zeros(0, np.int64)


def _spelled_ids(n_ids: int) -> np.ndarray:
    """Each id as text with a mark behind it (``,``, ``|`` or ``;``), in the eight bytes of a number."""
    return np.array([[int.from_bytes(f"{k}{mark}".encode(), "little") for k in range(n_ids)] for mark in ",|;"], np.uint64)


def _spelled_groups(sides: list[tuple[np.ndarray, np.ndarray]], spelled_ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """All groups as text (``a,a|b;a|b,b;``), and where each of them ends there; sides are ids and groups' last tokens."""
    (a_ids, a_last), (b_ids, b_last) = sides
    n_a, n_b = np.diff(a_last, prepend=-1), np.diff(b_last, prepend=-1)
    text = np.empty(len(a_ids) + len(b_ids), np.uint64)
    a_place = np.arange(len(a_ids)) + np.repeat(np.cumsum(n_b) - n_b, n_a)
    b_place = np.arange(len(b_ids)) + np.repeat(np.cumsum(n_a), n_b)
    text[a_place], text[b_place] = spelled_ids[0, a_ids], spelled_ids[0, b_ids]
    text[a_place[a_last]], text[b_place[b_last]] = spelled_ids[1, a_ids[a_last]], spelled_ids[2, b_ids[b_last]]
    used = sum((text >> np.uint64(8 * k) & np.uint64(255) > 0).astype(np.int64) for k in range(8))
    return text.tobytes().translate(None, b"\0"), np.cumsum(used)[b_place[b_last]]


def _align(batches: Iterator[pa.RecordBatch], a_path: str, b_path: str) -> Iterator[pa.RecordBatch]:
    numbers, sides = _remembered(a_path, b_path)
    spelled_ids = _spelled_ids(max(len(side.length_of) for side in sides))
    for batch in in_parts(batches, most_bytes=TEXT_AT_ONCE):
        if len(numbers) > REMEMBERED:
            for known in (numbers, *sides):
                known.clear()
        column = batch.column("text")
        words, text = words_of(column)
        distinct, n_known = words.dictionary.to_pylist(), len(numbers)
        number = np.fromiter(map(numbers.__getitem__, distinct), np.int64, len(distinct))
        new = [word for word, n in zip(distinct, number) if n >= n_known]
        for side in sides:
            side.add(new)
        number = number[words.indices.to_numpy()]
        lost = np.zeros(len(batch), bool)
        lost[text[sides[0].lost[number] | sides[1].lost[number]]] = True
        (a_ids, a_ends), (b_ids, b_ends) = (side.of(number[~lost[text]]) for side in sides)

        a_last = shared_cuts(a_ends, b_ends)
        b_last = np.searchsorted(b_ends, a_ends[a_last])
        length = np.diff(text_buffer(column)[1])
        ends = np.cumsum(np.where(lost | (length == 0), 0, length + 1))
        # Up to which token and group each document goes.
        n_a, n_b = np.searchsorted(a_ends, ends, side="right"), np.searchsorted(b_ends, ends, side="right")
        n_groups = np.searchsorted(a_ends[a_last], ends, side="right")
        spelled, group_end = _spelled_groups([(a_ids, a_last), (b_ids, b_last)], spelled_ids)
        stops = np.append(0, group_end)[n_groups]
        digests = [hashlib.sha256(spelled[start:stop - 1]).hexdigest() if stop > start else ""
                   for start, stop in zip(np.append(0, stops[:-1]), stops)]

        # The distinct pairs of each document, and how often each stands there.
        own = np.repeat(np.arange(len(batch)), np.diff(n_groups, prepend=0))
        linked = np.sort(own << 2 * ID_BITS | a_ids[a_last].astype(np.int64) << ID_BITS | b_ids[b_last])
        first = np.flatnonzero(np.diff(linked, prepend=-1))
        offsets = pa.array(np.searchsorted(linked[first], np.arange(len(batch) + 1) << 2 * ID_BITS).astype(np.int32))
        pairs, times = linked[first] & (1 << 2 * ID_BITS) - 1, np.diff(first, append=len(linked))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(np.diff(n, prepend=0)) for n in (n_a, n_b, n_groups)), pa.array(digests, pa.string()),
             pa.ListArray.from_arrays(offsets, pa.array(pairs)), pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32)))],
            names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"])


def align(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """Per row of (doc_id, text): tokens of each side, groups, and the distinct linked pairs with their number of links.

    ``a_path`` is a byte-level BPE file and ``b_path`` a sentence-piece model; both get the text after a space. A pair is
    ``a_id << 20 | b_id``. ``groups_sha256`` digests the groups' ids. A text that is null or empty, or that either
    side's tokens don't spell, has no tokens and an empty digest. Repeated rows are repeated.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_align, a_path=a_path, b_path=b_path), ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each pair: rows (pair, n), bounded by the vocabularies."""
    return (aligned.select(F.inline(F.arrays_zip("pairs", "times")))
            .groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("n")))


def _score(batches: Iterator[pa.RecordBatch], pairs: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    b_id = pairs & (1 << ID_BITS) - 1
    highest = np.zeros(b_id.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b_id, counts)
    is_best = counts == highest[b_id]
    for batch in batches:
        column = batch.column("pairs")
        times = batch.column("times").flatten().to_numpy()
        place = np.searchsorted(pairs, column.flatten().to_numpy())
        ends = np.append(0, np.cumsum(np.diff(column.offsets.to_numpy())))

        def total(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.append(0, np.cumsum(values))[ends]).astype(np.int64))
        kept = [batch.column(name) for name in ("doc_id", "n_a", "n_b", "n_groups")]
        yield pa.RecordBatch.from_arrays(
            [*kept, kept[-1], total(times * is_best[place]), total(times * counts[place]), batch.column("groups_sha256")],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per aligned document: its links, those whose count is the highest of their b token, and the sum of their counts."""
    found = counts.orderBy("pair").toPandas()
    return aligned.mapInArrow(
        partial(_score, pairs=found["pair"].to_numpy(np.int64), counts=found["n"].to_numpy(np.int64)),
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def token_alignment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Align a byte-level and a sentence-piece tokenizer over all documents; their files lie in ``TOKENIZER_DIR``."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    aligned = stored(align(documents(spark, folder), os.path.join(tokenizers, "byte_bpe_50k.json"),
                           os.path.join(tokenizers, "piece_bpe_32k.model")), "aligned-tokens")
    return score_links(aligned, pair_counts(aligned))
