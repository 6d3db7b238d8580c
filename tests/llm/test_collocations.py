"""Phrase counts and scores on small made-up texts, against a plain Python version."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_rows() -> list[tuple]:
    rng = random.Random(3)
    words = ["New", "york", "the", "of", "a", "É", "x\x01", "x", "日本", "-", "Stock", "exchange"]
    rows = [(None, None), ("en", ""), ("en", " \t "), ("en", "..."), ("xx", "one word"), ("en", "a " * 400)]
    for _ in range(300):
        text = "".join(rng.choice(words + ["New York stock exchange"]) + rng.choice([" ", " ", " ", "\t ", ", ", ".\n"])
                       for _ in range(rng.randrange(40)))
        rows.append((rng.choice(["en", "en", "de", None]), text))
    return rows


def naive_collocations(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", clause)
            totals[lang or "und"] += len(words)
            for k in range(5):
                counts.update((lang or "und", *words[i:i + k + 1]) for i in range(len(words) - k))
    result = []
    for lang, n in totals.items():
        own = {key[1:]: a for key, a in counts.items() if key[0] == lang and a >= least}
        found = []
        for phrase, a in own.items():
            if len(phrase) < 2 or any(len(x) > len(phrase) and b >= a and any(
                    x[i:i + len(phrase)] == phrase for i in range(len(x))) for x, b in own.items()):
                continue
            score, _, l, r = min((1000 * a * n // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                 for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, rank, phrase.decode(), -a, l, r, n, -score)
                   for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize(("least", "top"), [(3, 10_000), (20, 15)])
def test_collocations_match_a_plain_version(spark, least, top):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)
    found = sorted(tuple(r) for r in collocations.collocations(docs, least, top).collect())
    assert found == naive_collocations(rows, least, top)
    assert collocations.collocations(docs.limit(0), least, top).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r, n = 3 * 10**12 + 7, 5 * 10**12 + 1, 10**13 + 3, 9 * 10**14 + 11
    counts = spark.createDataFrame([("en", "", 0, n), ("en", "x", 1, l), ("en", "y", 1, r), ("en", "x y", 2, a)],
                                   "lang string, phrase string, size int, n long")
    assert tuple(collocations.score_phrases(counts).first()) == ("en", "x y", a, l, r, n, 1000 * a * n // (l * r))


def test_quicksort_finds_all_frequent_beginnings():
    rng = np.random.default_rng(4)
    suffixes = rng.integers(0, 4, (500, 4))
    for row, length in zip(suffixes, rng.integers(1, 5, 500)):
        row[length:] = -1
    weights = rng.integers(1, 5, 500)
    want = Counter()
    for row, n in zip(suffixes.tolist(), weights.tolist()):
        want.update({tuple(row[:k]): n for k in range(1, 5) if row[k - 1] >= 0})
    assert dict(collocations.frequent_beginnings(suffixes, weights, 30)) == {x: n for x, n in want.items() if n >= 30}


def test_suffixes_are_made_from_little_text_at_once():
    """A task's memory follows the suffixes that it holds at once, so long batches come out in small ones."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices([f"word{n}" for n in range(5000)], k=1000)) for _ in range(200)]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], names=["lang", "text"])
    every_pair = np.full(1 << (collocations.PAIR_BITS - 3), 255, np.uint8)
    made = list(collocations._suffixes(iter([batch]), every_pair))
    assert sum(int(np.sum(part["n"].to_numpy())) for part in made) == 200_000
    assert max(part.nbytes for part in made) < 3_000_000


def test_sums_of_pairs_are_given_out_group_by_group():
    """A task may get any number of groups, so it must not gather their sums."""
    taken = []

    def rows():
        for group in (0, 0, 1, 2):
            taken.append(group)
            yield pa.RecordBatch.from_arrays(
                [pa.array([group], pa.int32()), pa.array([np.array([group + 8], np.uint16).tobytes()], pa.binary()),
                 pa.array([np.array([5], np.uint32).tobytes()], pa.binary())], names=["slots", "low", "counts"])
    sums = collocations._add_pairs(rows(), least=10)
    first = next(sums).to_pylist()[0]
    assert taken == [0, 0, 1]
    assert first["slots"] == 0 and np.flatnonzero(np.unpackbits(np.frombuffer(first["bits"], np.uint8))).tolist() == [8]
    assert [(part["slots"][0].as_py(), any(part["bits"][0].as_py())) for part in sums] == [(1, False), (2, False)]


def test_ranges_of_suffixes_stay_small(spark, monkeypatch):
    """More suffixes make more ranges, not larger ones, and phrases cut by many edges are still counted in full."""
    monkeypatch.setattr(collocations, "SUFFIXES_AT_ONCE", 20)
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    ranges = re.findall(r"rangepartitioning\(.*, (\d+)\)", collocations.count_phrases(docs, 20)._jdf.queryExecution().executedPlan().toString())
    assert ranges and int(ranges[0]) > 20
    assert sorted(tuple(r) for r in collocations.collocations(docs, 20, 15).collect()) == naive_collocations(rows, 20, 15)
