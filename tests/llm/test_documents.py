"""Operators on small made-up documents, against plain Python versions of what they compute."""

from __future__ import annotations

import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tablewright.llm import (decontaminate, host_rules, license_scan, line_runs, near_duplicates, packing, placement,
                             repeats, severity)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
       " conditions are met:")
FREE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
LINE = "This line of more than forty characters stands in many documents."


def sentence(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéfghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def made_up_texts() -> list[str | None]:
    long = sentence(1, 120)
    changed = long.split()
    changed[40], changed[90] = "other", "words"
    return [None, "", " \n\t\n", "one", long, long, " ".join(changed), long.upper(), sentence(2, 6_000),
            "a b c " * 60, "x" * 700, "ÉÀ é É " * 30, "### $$$ | " * 40 + sentence(3, 60),
            *(f"{sentence(10 + i, 70)}\n  {LINE}\t\n{sentence(30 + i, 5)}" for i in range(6)),
            f"{LINE.upper()}\n{LINE}\n", sentence(4, 80) + " Licensed under CC BY-NC 4.0. All rights reserved",
            "BİRİNCİ. İ, Iİ! ΟΔΟΣ. naïve; İİ:", "cc by cc by GNU general public license", sentence(5, 60) + " " + " ".join(long.split()[20:45])]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts above with an id, a repeated row, and columns whose names the operators use themselves."""
    rows = [(i, text, f"host{i % 3}" if i % 4 else None, 1, "x") for i, text in enumerate(made_up_texts())]
    schema = "doc_id long, text string, source string, version int, line_counts string"
    return spark.createDataFrame([*rows, rows[4]], schema)


def by_id(df) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_rules_match_plain_counts(docs):
    rows = {r["id"]: r for r in host_rules.judge(host_rules._narrow(docs)).collect()}
    for i, text in enumerate(made_up_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = defaultdict(list)
        for k in range(len(words) - 2):
            places[tuple(words[k:k + 3])].append(k)
        repeated = {k + d for found in places.values() if len(found) > 1 for k in found for d in range(3)}
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(repeated))
        assert rows[i].base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    assert rows[4].kept and rows[8].kept
    kept = host_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 4").count() == 2


def test_soft_rules_are_judged_by_host(spark):
    """One host breaks the rule on symbols in every third document, nine others in one of fifty."""
    rows = []
    for host in range(10):
        for i in range(50):
            breaks = i % 3 == 0 if host == 0 else i == 0
            rows.append((100 * host + i, f"h{host}", sentence(100 * host + i, 80) + (" #$%" * 20 if breaks else "")))
    table = spark.createDataFrame(rows, "id long, host string, text string").selectExpr("*", "id AS version")
    verdicts = {r["id"]: r["kept"] for r in host_rules.judge(table).collect()}
    assert {i for i, kept in verdicts.items() if not kept} == set(range(0, 50, 3))


def test_common_lines_stay_in_the_largest_document_only(docs):
    texts = made_up_texts()
    result = by_id(line_runs.drop_repeated_lines(docs))
    holders = [i for i, text in enumerate(texts) if text and LINE.lower() in text.lower()]
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        stay = [x for x in lines if i == max(holders) or x.strip(" \t").lower() != LINE.lower()]
        assert result[i].text == "\n".join(stay)
        assert tuple(result[i].line_counts) == (len(lines), len(lines) - len(stay))


def test_runs_are_merged_by_level(spark):
    runs = line_runs.LineRuns()
    for _ in range(line_runs.FANOUT ** 2):
        runs.add(spark.createDataFrame([(1, 1, 1)], "line_hash long, line_check long, n_docs long"))
    assert [len(level) for level in runs.levels] == [0, 0, 1]
    assert runs.all().first()["n_docs"] == line_runs.FANOUT ** 2


def test_near_duplicates_share_a_group(docs):
    groups = {r["id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(near_duplicates._narrow(docs)).collect()}
    assert groups[4] == groups[5] == groups[6] == 4
    assert [groups[i] for i in (0, 1, 2, 3, 8, 9)] == [0, 1, 2, 3, 8, 9]
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and not {5, 6} & {r.doc_id for r in kept.collect()}


def test_near_duplicates_inside_a_shared_passage(spark):
    """Documents of lower id share 70 of 100 words with each pair, but are near duplicates of nothing."""
    rng = random.Random(6)
    passage = sentence(100, 70)
    rows = [(i, f"{passage} {sentence(200 + i, 30)}") for i in range(150)]
    for i in range(150, 230, 2):
        own = sentence(200 + i, 30).split()
        edited = list(own)
        for k in rng.sample(range(30), 10):
            edited[k] = f"new{i}x{k}"
        rows += [(i, f"{passage} {' '.join(own)}"), (i + 1, f"{passage} {' '.join(edited)}")]
    table = spark.createDataFrame(rows, "id long, text string").selectExpr("id", "id AS version", "text")
    groups = {r["id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert all(groups[i] == i for i in range(150))
    found = sum(groups[i] == groups[i + 1] == i for i in range(150, 230, 2))
    assert found >= 38, found


def test_pairs_that_meet_in_many_buckets_are_looked_up_once(spark, monkeypatch):
    """Documents that share a passage meet in many buckets; only distinct pairs are compared with those known already."""
    looked_up, store = [], near_duplicates.stored

    def watched(df, job):
        if "LeftAnti" in (plan := df._jdf.queryExecution().optimizedPlan().toString()):
            looked_up.append(plan)
        return store(df, job)
    monkeypatch.setattr(near_duplicates, "stored", watched)
    rows = [(i, f"{sentence(100, 70)} {sentence(200 + i, 30)}") for i in range(40)]
    table = spark.createDataFrame(rows, "id long, text string").selectExpr("id", "id AS version", "text")
    assert near_duplicates.near_duplicate_groups(table).where("group_id <> id").count() == 0
    assert looked_up and not any("Aggregate" in plan for plan in looked_up)


def test_copies_in_one_group_are_not_compared_again_and_again(spark, monkeypatch):
    """Edited copies of one text, many of them just too different from each other, need few comparisons after the first ones."""
    later, store = [], near_duplicates.stored

    def watched(df, job):
        result = store(df, job)
        if job == "new-candidates":
            later.append(result.count())
        return result
    monkeypatch.setattr(near_duplicates, "stored", watched)
    rng = random.Random(4)
    text = sentence(300, 150).split()
    rows = [(i, " ".join(w if rng.random() > 0.1 else f"new{rng.randrange(200)}" for w in text)) for i in range(400)]
    table = spark.createDataFrame(rows, "id long, text string").selectExpr("id", "id AS version", "text")
    groups = near_duplicates.near_duplicate_groups(table).select("group_id").distinct().count()
    assert sum(later) < 5 * len(rows) and groups <= 20, (later, groups)


@pytest.mark.parametrize(("n_words", "share", "least"), [
    (5, 0.2, 1), (9, 0.11, 1), (14, 0.14, 1), (15, 0.2, 0.95), (20, 0.2, 0.95), (30, 0.2, 0.95), (60, 0.2, 0.9), (70, 0.2, 0.9),
    (100, 0.1, 0.99), (100, 0.15, 0.97), (100, 0.2, 0.9), (200, 0.2, 0.85)])
def test_near_duplicates_with_scattered_edits(spark, n_words, share, least):
    rng = random.Random(n_words)
    rows = []
    for i in range(0, 400, 2):
        text = sentence(5_000 + i, n_words).split()
        edited = list(text)
        for k in rng.sample(range(n_words), int(share * n_words + 1e-9)):
            edited[k] = f"new{i}x{k}"
        rows += [(i, " ".join(text)), (i + 1, " ".join(edited))]
    table = spark.createDataFrame(rows, "id long, text string").selectExpr("id", "id AS version", "text")
    groups = {r["id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(table).collect()}
    found = sum(groups[i + 1] == groups[i] for i in range(0, 400, 2)) / 200
    assert found >= least, found


def test_near_duplicate_groups_equal_brute_force(spark):
    """Texts of all lengths, edited again and again, some around a passage that they share: all pairs are aligned as a check."""
    rng = random.Random(11)
    passage, texts = sentence(90, 40).split(), []
    for i in range(60):
        text = sentence(7_000 + i, rng.choice([3, 8, 16, 30, 80, 150])).split() + (passage if i % 3 == 0 else [])
        for _ in range(rng.randrange(1, 7)):
            texts.append(text)
            text = [w if rng.random() > 0.06 else f"new{rng.randrange(10 ** 6)}" for w in text]
    group = list(range(len(texts)))
    for i, one in enumerate(texts):
        for j in range(i):
            most = near_duplicates.most_edits(max(len(one), len(texts[j])), 0.8)
            if group[i] != group[j] and near_duplicates.banded_distance(one, texts[j], most) <= most:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame([(i, i, " ".join(t)) for i, t in enumerate(texts)], "id long, version long, text string")
    found = {r["id"]: r["group_id"] for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_short_texts_share_a_key_after_any_edits():
    rng = random.Random(9)
    for n in range(5, near_duplicates.SHORT + 1):
        text = [rng.randrange(50) for _ in range(n)]
        edits = near_duplicates.most_edits(n, 0.8)
        for _ in range(50):
            other = list(text)
            for _ in range(edits):
                k = rng.randrange(len(other))
                other[k:k + 1] = rng.choice([[], [rng.randrange(50)]])
            keys = [set(near_duplicates.short_keys(np.array([t], np.uint16), near_duplicates.most_edits(len(t), 0.8))[0])
                    for t in (text, other)]
            assert keys[0] & keys[1]


def test_banded_distance_is_exact_inside_the_band():
    def distance(a, b):
        above = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
            above = row
        return above[-1]
    rng = random.Random(5)
    for _ in range(2_000):
        a = [rng.randrange(4) for _ in range(rng.randrange(12))]
        b = [x for x in a if rng.random() < 0.8] + [rng.randrange(4) for _ in range(rng.randrange(3))]
        most = rng.randrange(8)
        assert near_duplicates.banded_distance(a, b, most) == min(distance(a, b), most + 1)


def test_passages_of_items_are_found(docs, spark):
    long = made_up_texts()[4].split()
    items = [(1, " ".join(long[30:42])), (2, "rights reserved"), (3, None), (4, "..."), (None, "x"), (1, "one")]
    found = {r["id"]: r for r in decontaminate.find_passages(
        decontaminate._narrow(docs), spark.createDataFrame(items, "item_id long, text string")).collect()}
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[k:k + 10])].add(item)
    for i, text in enumerate(made_up_texts()):
        words, hit, listed = plain_words(text), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    listed |= {str(x) for x in ids if x is not None}
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == (len(words), len(hit), sorted(listed))


def test_license_phrases_and_notices(docs):
    rows = {r["id"]: r for r in license_scan.scan_licenses(license_scan.documents_view(docs)).collect()}
    for i, text in enumerate(made_up_texts()):
        words = plain_words(text)
        places = sorted((k, label) for label, phrase in license_scan.PHRASES.items()
                        for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split())
        assert [(s.start, s.label) for s in rows[i].spans if s.exact] == places
    assert "cc-by-nc-4.0" in {s.label for s in rows[20].spans}


def test_notices_of_related_licenses_are_told_apart(spark):
    gnu, cc = "licensed under the GNU {}General Public License, version {}.", "licensed under a Creative Commons {} 4.0 International License"
    notices = {gnu.format("", 2): "gpl-2.0", gnu.format("", 3): "gpl-3.0", gnu.format("Lesser ", 3): "lgpl-3.0",
               gnu.format("Lesser ", 2.1): "lgpl-2.1", gnu.format("Affero ", 3): "agpl-3.0",
               cc.format("Attribution"): "cc-by-4.0", cc.format("Attribution-NonCommercial"): "cc-by-nc-4.0",
               cc.format("Attribution-ShareAlike"): "cc-by-sa-4.0", cc.format("Attribution-NoDerivatives"): "cc-by-nd-4.0",
               "licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa-4.0", "licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
               "free software: you can redistribute it under the terms of the GNU General Public License as published by the Free"
               " Software Foundation, either version 3 of the License, or any later version": "gpl-3.0",
               BSD: "bsd-2-clause", f"{BSD} Its name may not be used, nor may be used to endorse or promote products derived from this"
               " software without specific prior written permission": "bsd-3-clause",
               FREE: "0bsd", f"{FREE}, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
               "licenced under the GNU General Public License, version 3": "gpl-3.0"}
    table = spark.createDataFrame([(i, i, f"This text is {x}") for i, x in enumerate(notices)], "id long, version long, text string")
    rows = {r["id"]: {s.label for s in r.spans if not s.exact} for r in license_scan.scan_licenses(table).collect()}
    assert [rows[i] for i in range(len(notices))] == [{label} for label in notices.values()]


def test_repeated_bytes_match_brute_force(docs):
    texts = [(text or "").encode() for text in made_up_texts()]
    texts.append(texts[4])
    places = defaultdict(list)
    for t, text in enumerate(texts):
        for k in range(len(text) - repeats.LENGTH + 1):
            places[text[k:k + repeats.LENGTH]].append((t, k))
    gone = [np.zeros(len(text), bool) for text in texts]
    for found in places.values():
        for t, k in found if len(found) > 1 else ():
            gone[t][k:k + repeats.LENGTH] = True
    rows = by_id(repeats.remove_repeats(docs))
    for i in range(len(texts) - 1):
        assert rows[i].kept == bytes(b for b, cut in zip(texts[i], gone[i]) if not cut)


def test_a_common_passage_makes_no_large_group(spark):
    """Every document goes on differently on both sides of the passage."""
    passage, n = sentence(70, 60)[:220], repeats.COMMON + 50
    texts = [f"{sentence(20_000 + i, 12)[:20]}{passage}{sentence(40_000 + i, 12)[:20]}".replace("é", "e") for i in range(n)]
    found = [dict(zip(("anchor", "place", "first", "windows"), map(int, a)), n=n)
             for a in zip(*repeats.anchors(texts[0].encode()))]
    batch = pd.DataFrame({"row_id": range(n), "text": [t.encode() for t in texts], "anchors": [found] * n})
    pieces = next(repeats._cut_pieces(iter([batch])))
    sizes = pieces.dropna(subset="group").groupby("group")["piece"].nunique()
    assert sizes.empty or sizes.max() < repeats.COMMON

    places = defaultdict(int)
    for text in texts:
        for k in range(len(text.encode()) - repeats.LENGTH + 1):
            places[text.encode()[k:k + repeats.LENGTH]] += 1
    rows = by_id(repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for i, text in enumerate(texts):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - repeats.LENGTH + 1):
            if places[data[k:k + repeats.LENGTH]] > 1:
                gone[k:k + repeats.LENGTH] = True
        assert rows[i].kept == bytes(b for b, cut in zip(data, gone) if not cut)


def test_packing_keeps_every_token_without_padding(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    pieces = packing.pack_documents(docs.limit(len(made_up_texts())), packing.default_tokenizer(), capacity=1024).collect()
    used = defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == used[p.sequence_id]
        used[p.sequence_id] += p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in used.values())
    for i, text in enumerate(made_up_texts()):
        own = b"".join(p.ids for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start))
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4").tobytes()
        assert zlib.crc32(own) == zlib.crc32(ids)


def test_placement_is_even_and_moves_little(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = placement.fill_table(names, 1009), placement.fill_table(names[:-1], 1009)
    counts = np.bincount(before)
    assert counts.max() - counts.min() <= 1
    assert sum(x != y for x, y in zip(before, after)) < 0.35 * 1009
    rows = spark.createDataFrame([(i if i % 5 else None, "t", i) for i in range(200)], "doc_id long, shard string, slot int")
    placed = placement.place(rows, "doc_id", names, 1009)
    assert placed.columns == ["doc_id", "slot", "shard"] and placed.count() == 200
    with pytest.raises(ValueError):
        placement.fill_table(names, 1008)


def test_severity_on_held_out_documents(spark):
    """The insults are made up; toxic documents hold one to nine of them."""
    rng = random.Random(8)
    rows = []
    for i in range(600):
        words = sentence(1_000 + i, 80).split()
        for _ in range(rng.randint(1, 9) if i % 4 == 0 else 0):
            words.insert(rng.randrange(80), rng.choice(["zorkhead", "zorkface", "blimpwit"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = severity.train(table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic"))
    found = by_id(severity.predict(table.drop("toxic"), model))
    assert np.mean([found[i].toxic == bool(toxic) for i, _, toxic in rows[300:]]) > 0.97
    assert list(model.thresholds) == sorted(model.thresholds)
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert not any(r.toxic for r in severity.predict(odd, model).collect())


def test_empty_tables(docs, spark):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [host_rules.keep_good_documents(none), line_runs.drop_repeated_lines(none),
               near_duplicates.keep_one_of_each_group(none), decontaminate.drop_contaminated(none, items),
               packing.pack_documents(none, packing.default_tokenizer()), repeats.remove_repeats(none),
               severity.predict(none, severity.train(none, labels)), placement.place(none, "doc_id", ["a"])]
    assert [r.count() for r in results] == [0] * len(results)
    assert decontaminate.drop_contaminated(docs, items).count() == docs.count()
