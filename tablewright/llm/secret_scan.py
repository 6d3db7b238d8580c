"""Find secrets in documents with a trigram index.

A rule is a regular expression. From each, a Boolean query over trigrams is derived: what every match must contain, such
as ``pas & ass & ssw & swo & wor & ord`` for "password". Documents are indexed where they lie: each batch of them gets
postings (trigram -> documents) for the trigrams that the rules ask for, and no text is shuffled. The postings are
intersected and united as the queries say, and only the documents left are searched with the regular expression itself.
Rules without a mandatory trigram search every document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.batches import in_parts, text_buffer
from tablewright.llm.text import documents

#: Strings that a part of a rule may stand for, at most; a part with more of them sets no condition.
MOST_STRINGS = 64


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has fewer than ``at_least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0


#: Credentials of any service.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
#: Credentials of a form that names their service or use.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("code_host", r"(?<![A-Za-z0-9])(?:gh[opsu]_[A-Za-z0-9]{36,}|glpat-[A-Za-z0-9_-]{20,})"),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"://[^\s/:@]{1,100}:[^\s/:@]{1,100}@"),
)
RULES = BASE_RULES + MORE_RULES


@dataclass(frozen=True)
class Query:
    """A Boolean query: a trigram, or all or any of several queries. All of nothing holds for every document."""

    trigram: str = ""
    all_of: tuple[Query, ...] = ()
    any_of: tuple[Query, ...] = ()

    @property
    def is_open(self) -> bool:
        return not (self.trigram or self.all_of or self.any_of)

    def trigrams(self) -> set[str]:
        own = {self.trigram} - {""}
        return own.union(*(q.trigrams() for q in self.all_of + self.any_of))


def _all(queries: Sequence[Query]) -> Query:
    closed = tuple(dict.fromkeys(q for q in queries if not q.is_open))
    return closed[0] if len(closed) == 1 else Query(all_of=closed)


def _any(queries: Sequence[Query]) -> Query:
    distinct = tuple(dict.fromkeys(queries))
    if len(distinct) == 1:
        return distinct[0]
    return Query() if any(q.is_open for q in distinct) else Query(any_of=distinct)


def _strings(node: tuple) -> set[str] | None:
    """All strings that a part of a regular expression matches, in lower case, or None if there are too many."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if kind is op.AT or kind in (op.ASSERT, op.ASSERT_NOT):
        return {""}  # takes up no characters
    if kind is op.IN:
        if not all(k is op.LITERAL or k is op.RANGE for k, _ in value):
            return None
        codes = [c for k, v in value for c in (range(v[0], v[1] + 1) if k is op.RANGE else [v])]
        return {chr(c).lower() for c in codes} if len(codes) <= MOST_STRINGS and max(codes) < 128 else None
    if kind is op.SUBPATTERN:
        return _strings_of_all(value[-1])
    if kind is op.BRANCH:
        branches = [_strings_of_all(b) for b in value[1]]
        return None if None in branches else set().union(*branches)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[1] <= 4:
        once = _strings_of_all(value[2])
        if once is None or len(once) ** value[1] > MOST_STRINGS:
            return None
        return {"".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)}
    return None


def _strings_of_all(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def _query_of(nodes) -> Query:
    """What a text must contain to match a sequence of parts."""
    needed: list[Query] = []
    runs = {""}  # what may stand just before the next part

    def end_runs() -> None:
        needed.append(_any([_all([Query(run[i:i + 3]) for i in range(len(run) - 2)]) for run in sorted(runs)]))

    for node in nodes:
        more = _strings(node)
        if more is not None and len(runs) * len(more) <= MOST_STRINGS:
            runs = {a + b for a in runs for b in more}
            continue
        end_runs()
        runs = more or {""}
        if more is None:
            kind, value = node
            if kind is op.SUBPATTERN:
                needed.append(_query_of(value[-1]))
            elif kind is op.BRANCH:
                needed.append(_any([_query_of(b) for b in value[1]]))
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] > 0:
                needed.append(_query_of(value[2]))
    end_runs()
    return _all(needed)


def trigram_query(pattern: str) -> Query:
    """The trigrams that every match of a regular expression contains, without regard to case."""
    return _query_of(parser.parse(pattern))


def postings_of(texts: pa.Array, trigrams: Sequence[str]) -> dict[str, np.ndarray]:
    """For each trigram, the numbers of the texts that contain it in either case, in rising order."""
    data, offsets = text_buffer(texts)
    lower = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    number = np.zeros(1 << 24, np.uint16)
    for k, trigram in enumerate(trigrams, 1):
        number[int.from_bytes(trigram.encode(), "big")] = k
    padded = np.concatenate([lower, np.zeros(2, np.uint8)]).astype(np.uint32)
    found = number[padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]]
    places = np.flatnonzero(found)
    text = np.searchsorted(offsets[1:], places, side="right")
    inside = places + 3 <= offsets[text + 1]
    pairs = np.unique(found[places[inside]].astype(np.int64) * len(texts) + text[inside])
    starts = np.searchsorted(pairs, np.arange(1, len(trigrams) + 2) * len(texts))
    return {t: pairs[starts[k]:starts[k + 1]] % len(texts) for k, t in enumerate(trigrams)}


def candidates(query: Query, postings: dict[str, np.ndarray], n_texts: int) -> np.ndarray:
    """Numbers of the texts for which a query holds."""
    if query.trigram:
        return postings[query.trigram]
    if query.any_of:
        return reduce(np.union1d, [candidates(q, postings, n_texts) for q in query.any_of])
    return reduce(partial(np.intersect1d, assume_unique=True),
                  [candidates(q, postings, n_texts) for q in query.all_of], np.arange(n_texts))


def _scan(batches: Iterator[pa.RecordBatch], rules: Sequence[Rule]) -> Iterator[pa.RecordBatch]:
    compiled = [(k, rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for k, rule in enumerate(rules)]
    trigrams = sorted(set().union(*(query.trigrams() for *_, query in compiled)))
    kinds = [rule.kind for rule in rules]
    for batch in in_parts(batches):
        postings, texts = postings_of(batch.column("text"), trigrams), batch.column("text").to_pylist()
        spans: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for k, rule, pattern, query in compiled:
            for i in candidates(query, postings, len(texts)):
                spans[i] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[i])
                             if m.end(rule.group) - m.start(rule.group) >= rule.at_least]
        found = [[{"start": start, "end": end, "kind": kinds[k]} for start, k, end in sorted(own)] for own in spans]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, SPANS)], names=["doc_id", "spans"])


def scan_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per row of (doc_id, text) its secrets: ``spans``, an array of (start, end, kind).

    Places count code points from 0, and ``end`` is exclusive. Matches of one rule don't overlap, those of several may.
    Spans are sorted by start, then by the order of the rules. A null or empty text has none; repeated rows are repeated.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_scan, rules=tuple(rules)), "doc_id long, spans array<struct<start: long, end: long, kind: string>>")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of secrets of each general kind, a digest of their places, and all places found."""
    def of_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))
    kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(documents(spark, folder)).select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(_listed(of_kind(*kinds)), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
