"""Tokenize documents and pack them into training sequences of balanced attention cost.

Each task tokenizes its own documents and packs them in groups of bounded size, so no tokens are shuffled and a lost
task is simply run again. In a group, documents are taken from long to short and each goes to the sequence of lowest
cost that has room for it. Cost has a linear part for the dense layers and a quadratic part for attention inside a
document. Documents that no longer fit anywhere whole are cut to fill the gaps.
"""

from __future__ import annotations

import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.text import documents

CAPACITY = 4096
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
#: Tokens packed together: 512 full sequences, about 8 MB.
GROUP_TOKENS = 512 * CAPACITY
#: Words whose ids a worker remembers, about 100 MB.
REMEMBERED = 400_000
#: Cost of a piece of n tokens: n + QUADRATIC * n * n. The two parts are equal at 8192 tokens.
QUADRATIC = 1 / 8192

ID_BYTES = 4
PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _byte_letters() -> list[str]:
    """The printable stand-in that byte-level vocabularies use for each byte value."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(rest)) for b in range(256)]


class WordIds(dict):
    """Token ids of texts without spaces, as little-endian 32-bit numbers, remembered by word.

    The tokenizer never joins characters across white space, so the ids of a text are those of its words in turn. Plain
    words skip the tokenizer's text handling and go to its merge model directly.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.letters = dict(enumerate(_byte_letters()))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self._ids(word)
        if len(word) < 100:
            self[word] = ids
        return ids

    def _ids(self, word: str) -> bytes:
        # The lower-cased word counts: a dotted capital I ends in a combining dot then, which joins the mark behind it.
        if len(word) > 1 and word[-1] in ".,!?;:|" and word[-2].lower()[-1].isalnum():
            return self[word[:-1]] + self[word[-1]]
        low = word.lower()
        # Only a capital sigma depends on the letters around it.
        if low.isalpha() and word.isalpha() and "Σ" not in word and unicodedata.is_normalized("NFC", word):
            if low != word:
                return self[low]
            ids = [t.id for t in self.model.tokenize(low.encode().decode("latin-1").translate(self.letters))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_word_ids: dict[int, WordIds] = {}


def _shared_word_ids(tokenizer_json: str) -> WordIds:
    """One memory of words per worker process, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _word_ids:
        _word_ids[key] = WordIds(tokenizer_json)
    return _word_ids[key]


class Packer:
    """Collect documents and give out pieces, group by group. Sequence ids count up from ``first_id``."""

    def __init__(self, first_id: int, capacity: int = CAPACITY) -> None:
        self.next_id, self.capacity = first_id, capacity
        self.waiting: list[tuple] = []  # (document, start, length, all ids)
        self.tokens = 0
        self.pieces: list[tuple] = []

    def add(self, doc, ids: bytes) -> None:
        """Full sequences are cut off at once; the rest waits for its group."""
        size = len(ids) // ID_BYTES
        full = size - size % self.capacity
        for start in range(0, full, self.capacity):
            self._put(self._sequence(), 0, (doc, start, self.capacity, ids))
        if size > full:
            self.waiting.append((doc, full, size - full, ids))
            self.tokens += size - full

    def _sequence(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def _put(self, sequence: int, offset: int, part: tuple) -> None:
        doc, start, length, ids = part
        self.pieces.append((doc, start, length, ids[start * ID_BYTES:(start + length) * ID_BYTES],
                            len(ids) // ID_BYTES, sequence, offset))

    def pack(self, last: bool = False) -> None:
        """Pack what waits into full sequences. What is over waits on, or is packed without padding if ``last``."""
        used = [0] * (self.tokens // self.capacity)
        first = self.next_id
        self.next_id += len(used)
        open_sequences, over = [(0.0, k) for k in range(len(used))], []
        for part in sorted(self.waiting, key=lambda p: -p[2]):
            length, full = part[2], []
            while open_sequences and used[open_sequences[0][1]] + length > self.capacity:
                full.append(heapq.heappop(open_sequences))
            if open_sequences:
                cost, k = open_sequences[0]
                heapq.heapreplace(open_sequences, (cost + length + QUADRATIC * length * length, k))
                self._put(first + k, used[k], part)
                used[k] += length
            else:
                over.append(part)
            for x in full:
                heapq.heappush(open_sequences, x)
        gaps = [(first + k, u, self.capacity - u) for k, u in sorted(enumerate(used), key=lambda x: x[1])]
        self.tokens -= len(used) * self.capacity
        if last:  # sequences of a power of two need no padding
            gaps += [(self._sequence(), 0, 1 << bit) for bit in reversed(range(self.tokens.bit_length()))
                     if self.tokens >> bit & 1]
        over.reverse()
        for sequence, offset, room in gaps:
            while room:
                doc, start, length, ids = over.pop()
                taken = min(length, room)
                self._put(sequence, offset, (doc, start, taken, ids))
                if taken < length:
                    over.append((doc, start + taken, length - taken, ids))
                offset, room = offset + taken, room - taken
        self.waiting = over

    def take(self) -> pd.DataFrame:
        pieces, self.pieces = self.pieces, []
        return pd.DataFrame(pieces, columns=[field.split()[0] for field in PIECES.split(", ")])


def _pack_partition(batches: Iterator[pd.DataFrame], tokenizer_json: str, capacity: int) -> Iterator[pd.DataFrame]:
    words = _shared_word_ids(tokenizer_json)
    end = np.array([END_ID], dtype="<u4").tobytes()
    packer = Packer(TaskContext.get().partitionId() << 36, capacity)
    for batch in batches:
        for doc, text in zip(batch["doc_id"].astype(object), batch["text"]):
            packer.add(None if pd.isna(doc) else int(doc), words.encode(text or "") + end)
            if packer.tokens >= GROUP_TOKENS or len(packer.pieces) >= 1000:
                if packer.tokens >= GROUP_TOKENS:
                    packer.pack()
                yield packer.take()
    packer.pack(last=True)
    yield packer.take()


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut and place the token ids of (doc_id, text) into sequences of ``capacity`` tokens, a power of two.

    Returns one row per piece: its document, its place there and in its sequence, and its ids as little-endian unsigned
    32-bit numbers. Every document ends with ``END_ID``; a null or empty text has only that. Other columns are ignored,
    and a repeated row is packed again. Each task's last tokens fill sequences of smaller powers of two, so that none
    needs padding. Sequence ids are unique, but not consecutive.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(partial(_pack_partition, tokenizer_json=tokenizer_json, capacity=capacity), PIECES))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packing_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document, with a checksum of its token ids."""
    pieces = pack_documents(documents(spark, folder), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
