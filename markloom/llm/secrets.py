"""Secrets in source and configuration text.

Three patterns give the spans that always count: sensitive names with a value,
access key ids and long hexadecimal strings.  Beyond them, a small lexer reads
the text around every assignment sign into pairs of a name and a literal,
follows constants (``x = "…"`` then ``password = x``, and joined strings), and
scores each literal by how sensitive the name is that it ends up under.  Private
keys in PEM form count wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markloom.llm.common import map_batches, prepare, texts
from markloom.session import read_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = BASE_KINDS + ("literal",)

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Parts of names, with how strongly each suggests a secret.
SENSITIVE = {
    "password": 3.0, "passwd": 3.0, "pwd": 3.0, "passphrase": 3.0, "secret": 3.0, "credential": 2.5,
    "credentials": 2.5, "token": 2.5, "apikey": 3.0, "auth": 2.0, "private": 1.5, "access": 1.0,
    "key": 1.5, "signature": 1.0, "bearer": 2.5, "session": 1.0, "dsn": 1.5, "salt": 1.5,
}
# Values that stand for a secret without being one.
PLACEHOLDER = re.compile(r"(?i)(?:x+|\*+|changeme|example|none|null|true|false|your[ _-].*|<.*>|\$\{.*\}|\{\{.*\}\})")
THRESHOLD = 4.0
# What spaces, or being an identifier of plain words, take from a value's score:
# passphrases can look like that, but so do descriptions and column names.
WORDY = 1.5
_IDENTIFIER = re.compile(r"[a-z]+(?:[_.-][a-z]+)+")

_PEM_HEADER = re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----")
# A key up to its last line or, where that is missing, as far as its long lines go.
_PEM = re.compile(
    _PEM_HEADER.pattern + r"(?:(?:[^-]+|-(?!----))*+-----END (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++)"
)

_SIGN = re.compile(r"[=:]")
_NAME_END = re.compile(r"""([A-Za-z_][A-Za-z0-9_.-]{0,99})["'\]]*[ \t]*(?::[ \t]*[A-Za-z]{1,20}[ \t]*)?\Z""")
# A string with its prefix, in triple, double or single quotes; groups 1 to 4 are what is inside.
_STRING = (
    r"""(?:[bBrRfFuU]{1,2}(?=["']))?(?:"{3}((?:[^"\\]|\\.|"(?!""))*+)"{3}|'{3}((?:[^'\\]|\\.|'(?!''))*+)'{3}"""
    r"""|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)')"""
)
_VALUE = re.compile(rf"""=?>?[ \t]*(?:{_STRING}|([^\s"',;#(){{}}\[\]]+))""", re.DOTALL)
_JOIN = re.compile(rf"""[ \t]*[+.][ \t]*(?:{_STRING}|([A-Za-z_]\w*))""", re.DOTALL)
# The arguments of a call; a last string among several is the value used where nothing else is set.
_DEFAULT = re.compile(rf"""\([^()\n]{{1,200}}?,[ \t]*(?:[a-z]+=)?{_STRING}[ \t]*\)""", re.DOTALL)
_ELEMENT = re.compile(r"<([A-Za-z_][A-Za-z0-9_.:-]{0,99})>([^<>]+)</")
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def pairs(text: str) -> list[tuple[str, list]]:
    """(name, value) of each assignment: the value lists the spans that make it up, in order.

    A name assigned earlier stands in the list as that name's own value, so that
    constants built from one another take no more room than the text; see ``parts_of``.
    """
    constants: dict[str, list] = {}
    out = []
    done = 0
    for sign in _SIGN.finditer(text):
        if sign.start() < done:
            continue
        name = _NAME_END.search(text, max(0, sign.start() - 130), sign.start())
        value = name and _VALUE.match(text, sign.end())
        if not value:
            continue
        group = value.lastindex
        quoted = group < 5
        end = value.end()
        if not quoted and text.startswith("(", end):
            # A call is no literal, but its default may be one.
            done = end
            if not (value := _DEFAULT.match(text, end)):
                continue
            group, quoted, end = value.lastindex, True, value.end()
        parts = [value.span(group)]
        if not quoted and value[5] in constants:
            parts, quoted = [constants[value[5]]], True
        while more := _JOIN.match(text, end) if quoted else None:
            group = more.lastindex
            parts.append(constants.get(more[5], []) if group == 5 else more.span(group))
            end = more.end()
        done = end
        if quoted:
            constants[name[1]] = parts
        out.append((name[1], parts))
    return out + [(m[1], [m.span(2)]) for m in _ELEMENT.finditer(text)]


def parts_of(value: list) -> list[tuple[int, int]]:
    """Every different span of a value from ``pairs``, in order."""
    found, met, left = {}, set(), [value]
    while left:
        part = left.pop()
        if isinstance(part, tuple):
            found[part] = None
        elif id(part) not in met:
            met.add(id(part))
            left += reversed(part)
    return list(found)


def _bits(value: str) -> float:
    """Entropy of the value's characters, in bits a character."""
    n = len(value)
    return -sum(c / n * math.log2(c / n) for c in Counter(value).values())


def name_weight(name: str) -> float:
    """How strongly a name suggests a secret; 0 for most."""
    parts = {p.lower() for p in _PART.findall(name)} | {name.lower().replace("_", "").replace("-", "")}
    return sum(SENSITIVE.get(p, 0.0) for p in parts)


def sensitivity(name: str, value: str) -> float:
    """Score of a literal: the weights of its name's parts plus the value's randomness."""
    if _PEM_HEADER.search(value):
        return 2 * THRESHOLD
    if len(value) < 6 or PLACEHOLDER.fullmatch(value):
        return 0.0
    by_name = name_weight(name)
    return by_name + min(3.0, _bits(value)) - WORDY * bool(" " in value or _IDENTIFIER.fullmatch(value)) if by_name else 0.0


def _left_over(spans: Iterable[tuple[int, int]], taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches of ``spans`` that lie outside ``taken``; overlapping spans become one."""
    taken = sorted(taken)
    out, done, i = [], 0, 0
    for start, end in sorted(spans):
        at = max(start, done)
        while at < end:
            while i < len(taken) and taken[i][1] <= at:
                i += 1
            cover = taken[i] if i < len(taken) and taken[i][0] < end else (end, end)
            if at < cover[0]:
                goes_on = start < done == at and out and out[-1][1] == at
                out.append((out.pop()[0] if goes_on else at, cover[0]))
            at = cover[1]
        done = max(done, end)
    return out


def spans_of(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text by start, then kind; literals leave out what the patterns cover."""
    base = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    base += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    base += [("hex", *m.span()) for m in _HEX.finditer(text)]
    literals = {m.span() for m in _PEM.finditer(text)}
    for name, value in pairs(text):
        if name_weight(name):
            parts = parts_of(value)
            if sensitivity(name, "".join(text[s:e] for s, e in parts)) >= THRESHOLD:
                literals.update(parts)
    more = [("literal", s, e) for s, e in _left_over(literals, [b[1:] for b in base])]
    return sorted(base + more, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, found): the secrets of every row as an array of (kind, start, end) in code points."""
    prepare(docs.sparkSession)

    def start():
        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [[{"kind": k, "start": s, "end": e} for k, s, e in spans_of(t)] for t in texts(batch)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])

        return step

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(rows, start, "doc_id long, found array<struct<kind:string,start:long,end:long>>")


def secrets_digest(docs: DataFrame) -> DataFrame:
    """Per row: counts of the base kinds, a SHA-256 over the base spans and the list of all spans.

    Spans are written kind:start:end and joined by commas.  Every row of
    ``docs`` (doc_id, text) is returned; null texts count as empty.
    """
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_spans(docs).select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )


def secrets_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secrets_digest(read_table(spark, sf_dir, "documents"))
