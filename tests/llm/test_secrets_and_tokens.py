"""Secret scans and token alignment on small made-up texts, against plain Python versions. All credentials are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import secret_scan, token_alignment

KEY = "AKIA" + "Q7EXAMPLE0MADE0UP"
TEXTS = [None, "", " ", "no secrets here, only a token of thanks", f"key {KEY} and {KEY[:15]}", "Password = 'hunter2hunter2'",
         "secret: token=abcdefghij; token: secret : abcdefgh12", "API_KEY:\"abc/def+ghi=\" apikey=short api-key=abcdefghijk",
         "0123456789abcdef" * 3 + "g" + "0" * 31 + " " + "f" * 32, "passwd  :  éabcdefghijk toKen=Ünicode12345", "ſecret=abcdefghijkl",
         "é🙂 " * 50 + "password:" + "x" * 5_000, "-----BEGIN RSA PRIVATE KEY-----", "https://made:up@example.org/x",
         "toke" "\n" "n=abcdefgh", "pas", "AKI", "xoxb-0000000000-made-up " + "ghp_" + "a1" * 18]
ODD = ["a", "don't stop 1,234 times", "  two  spaces ", "line\n\n next\tline \n", "ſ İstanbul ŒUVRE naïve", "日本語のテキスト です", "🙂👍🏽 ok",
       "<|endoftext|> and </s> <0x41>", "▁ marks a space", "x" * 3_000, "\x00\x1f \x85   wide", "word " * 500, "he said: 'we'll'"]


def naive_secrets(text: str) -> list[tuple[int, int, str]]:
    word = "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(
        rf"""({word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_secrets_match_a_plain_search(spark):
    rng = random.Random(1)
    pieces = ["password", "Secret", "api_key", "token", "=", ": ", "'", " ", "AKIA", "A1B2C3D4E5F6", "deadbeef" * 3, "0af9" * 3, "é", "\n"]
    texts = TEXTS + ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, spans string, kind int")
    general = {rule.kind for rule in secret_scan.BASE_RULES}
    for row in secret_scan.scan_secrets(docs).collect():
        assert [tuple(s) for s in row.spans if s.kind in general] == naive_secrets(texts[row.doc_id] or "")
    more = {s.kind for row in secret_scan.scan_secrets(docs.where("doc_id < 18")).collect() for s in row.spans} - general
    assert more == {"private_key", "url_login", "chat_bot", "code_host"}
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_queries_hold_for_every_match():
    q = secret_scan.trigram_query
    assert q("pass(word|wd)").trigrams() == {"pas", "ass", "ssw", "swo", "wor", "ord", "swd"}
    assert q("[0-9a-f]{32,}").is_open and q("ab|abcd").is_open and q("a.b").is_open and q("(abc)*").is_open
    texts = pa.array(["PASSWORD", "passw", "ord password", "swo pass word", "", "passwd"])
    query = q("passw(or)?d")
    postings = secret_scan.postings_of(texts, sorted(query.trigrams()))
    assert secret_scan.candidates(query, postings, len(texts)).tolist() == [0, 2, 5]
    assert secret_scan.postings_of(texts.slice(1, 2), ["pas"])["pas"].tolist() == [0, 1]
    assert secret_scan.postings_of(pa.array(["pa", "ss", "w"]), ["pas", "ssw"])["pas"].tolist() == []


def naive_alignment(texts: list[str | None], a_path: str, b_path: str) -> list[tuple]:
    encoders = [token_alignment.byte_level_tokens(a_path), token_alignment.piece_tokens(b_path)]
    rows, counts = [], Counter()
    for text in texts:
        sides = [encode([text])[0] if text else [] for encode, _ in encoders]
        spelled = [b"".join(known.get(i, b"") for i in ids) for ids, (_, known) in zip(sides, encoders)]
        if not text or spelled[0] != f" {text}".encode() or spelled[1] != f" {text}".encode():
            rows.append(([], [], [], ""))
            continue
        ends = []
        for ids, (_, known) in zip(sides, encoders):
            total = np.cumsum([len(known[i]) for i in ids])
            ends.append(dict(zip(total.tolist(), range(1, len(ids) + 1))))
        groups, links, at = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            to = ends[0][end], ends[1][end]
            own = [ids[i:j] for ids, i, j in zip(sides, at, to)]
            groups.append("|".join(",".join(map(str, ids)) for ids in own))
            links.append((own[0][-1], own[1][-1]))
            at = to
        counts.update(links)
        rows.append((*sides, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(len(a), len(b), len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
            for a, b, links, digest in rows]


def test_aligned_tokens_match_a_plain_version(spark):
    rng = random.Random(2)
    texts = [None, "", *ODD, *TEXTS[3:]]
    texts += ["".join(rng.choice(["a", "The", " ", " ", "ing", "é", "\n", "12", ".", "'s", "日", "  ", "\t"]) for _ in range(rng.randrange(60)))
              for _ in range(300)]
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    aligned = token_alignment.align(docs, *paths)
    rows = {r.doc_id: tuple(r)[1:] for r in token_alignment.score_links(aligned, token_alignment.pair_counts(aligned)).collect()}
    for i, want in enumerate(naive_alignment(texts, *paths)):
        assert rows[i] == want, (i, texts[i])
    none = token_alignment.align(docs.limit(0), *paths)
    assert token_alignment.score_links(none, token_alignment.pair_counts(none)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_shared_cuts_are_all_common_ends(seed):
    rng = np.random.default_rng(seed)
    last = 400
    a, b = (np.unique(np.append(rng.integers(1, last, n), last)) for n in rng.integers(1, 300, 2))
    assert a[token_alignment.shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()
