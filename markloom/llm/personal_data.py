"""Personal data found by weak supervision.

Patterns for e-mail addresses, IP addresses, payment cards and telephone
numbers give the spans that always count.  Looser patterns, lists of common names
and titles such as "Dr" propose further candidates.  Several labelers (pattern, check
digit, gazetteer, context words before and after) vote on every candidate or
abstain.  Expectation-maximisation over the vote patterns of the whole corpus
estimates how reliable each labeler is, and its posteriors train the logistic
classifier that decides which further candidates are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.llm.common import map_batches, outside, prepare, texts
from markloom.session import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
EXTRA_KINDS = ("local_phone", "bad_card", "name")
KINDS = BASE_KINDS + EXTRA_KINDS

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")
_NAME = re.compile(r"[^\W\d_]+ [^\W\d_]+")
_LAST_WORD = re.compile(r"[^\W\d_]{1,40}\Z")

# Common first names.
FIRST_NAMES = frozenset("""
James Mary Robert Patricia John Jennifer Michael Linda David Elizabeth William Barbara Richard Susan
Joseph Jessica Thomas Sarah Charles Karen Daniel Lisa Matthew Nancy Anthony Sandra Hans Anna Peter
Ursula Wolfgang Monika Klaus Petra Pierre Marie Jean Nathalie Michel Isabelle Carlos Carmen Antonio
Ana Manuel Pilar Francisco Dolores Emma Oliver Olivia Noah Sophia Lucas Mia Jack Emily George Laura
Paul Julia Mark Maria Steven Martin Alice Andrew Helen Kevin Eva Brian Rachel Edward Claire Simon
Sofia Stefan Sabine Andreas Claudia Jürgen Heike Louis Camille Jacques Sylvie José Lucía Javier Elena
""".split())
# Common family names.
LAST_NAMES = frozenset("""
Smith Johnson Williams Brown Jones Miller Davis Wilson Anderson Taylor Moore Jackson Thompson White
Harris Clark Lewis Robinson Walker Young Müller Schmidt Schneider Fischer Weber Meyer Wagner Becker
Martin Bernard Dubois Durand Leroy Moreau García González Rodríguez Fernández López Martínez Sánchez Pérez
""".split())
# Capitalised words that stand beside names or look like them.
NO_NAMES = frozenset("""
The This That And But For From With Dear Monday Tuesday Wednesday Thursday Friday Saturday Sunday
January February March April May June July August September October November December North South
East West Street Road Avenue Park Land University Institute Company Version Chapter Section Table
""".split())
# What comes right before a name.
TITLES = ("Mr ", "Mr. ", "Mrs ", "Mrs. ", "Ms ", "Ms. ", "Dr ", "Dr. ", "Dear ", "Name: ", "name: ", "Author: ", "author: ", "Contact: ", "contact: ")
# Words near a candidate that speak for its kind, and words that speak against personal data.
CONTEXT = {
    "email": "mail email contact write", "ip": "ip address host server client login",
    "card": "card visa mastercard credit payment", "phone": "phone tel call mobile fax",
    "local_phone": "phone tel call mobile fax", "bad_card": "card visa mastercard credit payment",
    "name": "mr mrs ms dr name dear contact by author",
}
AGAINST = "version release order invoice isbn part serial build section figure table"
_CONTEXT = {k: frozenset(v.split()) for k, v in CONTEXT.items()}
_AGAINST = frozenset(AGAINST.split())
_WORD = re.compile(r"[a-z]+")
LABELERS = ("pattern", "check", "gazetteer", "before", "after", "against")


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> list[tuple[int, int]]:
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


@cache
def _name_clues() -> ahocorasick.Automaton:
    """Finds first names, family names and titles, each with how far the name begins before the clue's end."""
    clues = ahocorasick.Automaton()
    for word in FIRST_NAMES:
        clues.add_word(word + " ", len(word) + 1)
    for title in TITLES:
        clues.add_word(title, 0)
    for word in LAST_NAMES:
        clues.add_word(" " + word, None)
    clues.make_automaton()
    return clues


def _names(text: str) -> list[tuple[int, int]]:
    """Pairs of capitalised words of which one is a common name or that follow a title."""
    found: dict[int, int] = {}
    for last, back in _name_clues().iter(text):
        start = last + 1 - (back or 0)
        if back is None:
            space = text.rfind(" ", 0, last)
            before = _LAST_WORD.search(text, max(0, space - 41), space)
            start = before.start() if before else last
        m = _NAME.match(text, start)
        whole = m and (back is not None or m.end() == last + 1) and not (start and text[start - 1].isalpha())
        if whole and all(w[0].isupper() for w in m[0].split(" ")):
            found[start] = m.end()
    spans: list[tuple[int, int]] = []
    for start, end in sorted(found.items()):
        if not spans or start >= spans[-1][1]:
            spans.append((start, end))
    return spans


def _gazetteer(first: str, last: str) -> int:
    """Lists of names and of other words speak for or against a name, or say nothing of words in neither."""
    if first in NO_NAMES or last in NO_NAMES:
        return -1
    return int(first in FIRST_NAMES or last in LAST_NAMES)


def candidates(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start; further kinds leave out what overlaps the base ones."""
    spans = [("email", s, e) for s, e in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    more = []
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19:
            (spans if _luhn(d) else more).append(("card" if _luhn(d) else "bad_card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    more += [("local_phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
    more += [("name", *span) for span in _names(text)]
    return sorted(spans + outside(more, spans), key=lambda c: (KINDS.index(c[0]), c[1]))


def votes(text: str, kind: str, start: int, end: int) -> tuple[int, ...]:
    """What each of LABELERS says of a candidate: 1 personal, -1 not, 0 abstains."""
    span = text[start:end]
    digits = _digits(span)
    before = set(_WORD.findall(text[max(0, start - 40):start].lower()))
    after = set(_WORD.findall(text[end:end + 25].lower()))
    near = _CONTEXT[kind]
    return (
        1 if kind in BASE_KINDS else 0,
        (1 if _luhn(digits) else -1) if kind in ("card", "bad_card") else -1 if digits and len(set(digits)) == 1 else 0,
        _gazetteer(*span.split(" ")) if kind == "name" else 0,
        1 if before & near else 0,
        1 if after & near else 0,
        -1 if (before | after) & _AGAINST else 0,
    )


@dataclass
class SpanModel:
    """Labeler accuracies and the classifier over kind and votes."""

    accuracy: dict[str, float] = field(default_factory=dict)
    weights: list[float] = field(default_factory=lambda: [0.0] * (1 + len(KINDS) + 2 * len(LABELERS)))

    def keeps(self, kind: str, vote: tuple[int, ...]) -> bool:
        return float(np.dot(self.weights, _row(kind, vote))) >= 0


def _row(kind: str, vote: tuple[int, ...]) -> list[float]:
    return [1.0, *(float(kind == k) for k in KINDS), *(float(v > 0) for v in vote), *(float(v < 0) for v in vote)]


def estimate(counts: dict[tuple[str, tuple[int, ...]], int], rounds: int = 50) -> SpanModel:
    """Expectation-maximisation over vote patterns, then a classifier trained on its posteriors."""
    if not counts:
        return SpanModel()
    keys = sorted(counts)
    n = np.array([counts[k] for k in keys], dtype=float)
    vote = np.array([k[1] for k in keys], dtype=float)
    kind = np.array([KINDS.index(k[0]) for k in keys])
    accuracy = np.full(vote.shape[1], 0.8)
    prior = np.full(len(KINDS), 0.5)
    for _ in range(rounds):
        lift = np.log(accuracy / (1 - accuracy))
        p = 1 / (1 + np.exp(-(np.log(prior / (1 - prior))[kind] + vote @ lift)))
        right = (n[:, None] * np.where(vote > 0, p[:, None], np.where(vote < 0, 1 - p[:, None], 0))).sum(0)
        cast = (n[:, None] * (vote != 0)).sum(0)
        # Ten imagined votes at the starting accuracy keep rare labelers sensible.
        accuracy = np.clip((right + 8) / (cast + 10), 0.5, 0.99)
        seen = np.bincount(kind, n, len(KINDS))
        prior = np.clip((np.bincount(kind, n * p, len(KINDS)) + 5) / (seen + 10), 0.01, 0.99)
    x = np.array([_row(*k) for k in keys])
    w = np.zeros(x.shape[1])
    share = n / n.sum()
    for _ in range(50):
        q = 1 / (1 + np.exp(-x @ w))
        curved = x.T @ (x * (share * q * (1 - q))[:, None]) + 1e-4 * np.eye(len(w))
        w += np.linalg.solve(curved, x.T @ (share * (p - q)) - 1e-4 * w)
    return SpanModel(dict(zip(LABELERS, accuracy.tolist())), w.tolist())


def fit_spans(docs: DataFrame) -> SpanModel:
    """Estimate labeler reliabilities and the classifier from all texts of ``docs``."""
    prepare(docs.sparkSession)

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            counts = Counter((kind, votes(t, kind, s, e)) for t in texts(batch) for kind, s, e in candidates(t))
            rows = [(kind, list(vote), n) for (kind, vote), n in counts.items()]
            kinds, patterns, n = zip(*rows) if rows else ((), (), ())
            return pa.RecordBatch.from_arrays(
                [pa.array(kinds, pa.string()), pa.array(patterns, pa.list_(pa.int32())), pa.array(n, pa.int64())],
                ["kind", "votes", "n"])

        return step

    rows = docs.select(F.col("text").cast("string").alias("text"))
    # At most one row for each kind and vote pattern reaches the driver.
    found = map_batches(rows, start, "kind string, votes array<int>, n long").groupBy("kind", "votes").agg(F.sum("n").alias("n"))
    return estimate({(r["kind"], tuple(r["votes"])): r["n"] for r in found.collect()})


def spans_of(text: str, model: SpanModel) -> list[tuple[str, int, int]]:
    """All personal-data spans of a text by kind, then start."""
    return [c for c in candidates(text) if c[0] in BASE_KINDS or model.keeps(c[0], votes(text, *c))]


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """(doc_id, found): the spans of every row as an array of (kind, start, end) in code points."""
    prepare(docs.sparkSession)

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in spans_of(t, model)] for t in texts(batch)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])

        return step

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(rows, start, "doc_id long, found array<struct<kind:string,start:long,end:long>>")


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns and rows stay, null texts too."""
    model = fit_spans(docs)

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            clean = [t and redact(t, spans_of(t, model)) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            columns = [pa.array(clean, pa.string()) if i == at else c for i, c in enumerate(batch.columns)]
            return pa.RecordBatch.from_arrays(columns, batch.schema.names)

        return step

    return map_batches(docs, start, docs.schema)


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Per row: counts of the base kinds, a SHA-256 over the base spans and the list of all spans.

    Spans are written kind:start:end and joined by commas.  Every row of
    ``docs`` (doc_id, text) is returned; null texts count as empty.
    """
    found = find_personal_data(docs, fit_spans(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def personal_data_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_digest(read_table(spark, sf_dir, "documents"))
