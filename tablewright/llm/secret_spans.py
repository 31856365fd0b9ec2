"""Secrets in texts, by what their names say.

Source code and configuration are read as assignments: ``name = "literal"``,
``"name": "literal"``, ``name: literal``, ``<name>literal</name>`` and their
relatives. A name that stands on the right side of a later assignment hands its
literals on, so ``K = "..."; password = K`` finds the literal in the first
statement. A literal is a secret if its name sounds like one and its characters
look drawn rather than written. Well-known forms of keys and passwords are found
by their patterns as well, wherever they stand.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

# Kinds of well-known forms with their patterns, the group that counts and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}
KINDS = [*PATTERNS, "literal"]

# Words of a name that speak of secrets, words that do so only before "key", and last words that speak of something else.
SENSITIVE = frozenset("apikey auth bearer credential credentials passphrase passwd password passwords pwd secret secrets token tokens".split())
KEY_OWNERS = frozenset("access account api auth client encryption master private secret service shared signing storage".split())
HARMLESS = frozenset(
    "count description enabled endpoint expiry field file format hint id label length limit name path policy prompt size text ttl type uri url".split()
)
PLACEHOLDER = re.compile(r"(?i)[<{$%*].*|(.)\1*|.*(change.?me|example|placeholder|redacted|your[_-]).*|false|none|null|true|undefined")

NAME = r"[A-Za-z_][\w-]*+(?:\.[\w-]++)*+"
ASSIGNMENT = re.compile(
    rf"""(?<![\w.-])(?P<name>{NAME})["'`]?[ \t]*+\]?+[ \t]*+"""
    r"(?::[ \t]*+[\w.\[\]]++(?=[ \t]*+=))?+[ \t]*+"  # the type in "name: str = value"
    r"(?::=|=>|[:=](?![:=]))[ \t]*+"
    rf"|<(?P<element>{NAME})>(?=[^<>]++</)"
)
TERM = re.compile(
    r"""[bfru]{0,2}"(?P<double>(?:[^"\\\n]|\\.)*+)"|[bfru]{0,2}'(?P<single>(?:[^'\\\n]|\\.)*+)'|`(?P<back>[^`\n]*+)`"""
    r"""|(?P<bare>\$\{[\w.]++\}|[^\s,;"'`<>(){}\[\]]++)"""
)
JOIN = re.compile(r"\s*+\+\s*+")
REFERENCE = re.compile(rf"\$?\{{?(?:{NAME}\.)?({NAME})\}}?")
NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


class Literal(NamedTuple):
    start: int
    end: int
    strength: float


def with_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row: the secrets in ``text``, in order.

    A span has its ``kind``, ``start`` and ``end`` (code points, end exclusive),
    the ``name`` that the literal goes by (null for other kinds) and a ``score`` from 0 to 1.
    Kinds are those of PATTERNS, whose spans may overlap spans of other kinds, and
    ``literal`` for what only its name gives away. Null and empty texts have no
    spans; repeated rows each get their row. Other columns are ignored.
    """
    span = "struct<kind: string, start: int, end: int, name: string, score: double>"
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_spans, f"doc_id {id_type}, spans array<{span}>")


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("name", pa.string()), ("score", pa.float64())]
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end", "name", "score"), s, strict=True)) for s in secrets(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.struct(fields)))], names=["doc_id", "spans"])


def secrets(text: str, threshold: float = 0.5) -> list[tuple[str, int, int, str | None, float]]:
    """``kind, start, end, name, score`` of each secret, by start and then by kind."""
    found = [
        (kind, match.start(), match.end(), None, 1.0)
        for kind, (pattern, group, least) in PATTERNS.items()
        for match in pattern.finditer(text)
        if match.end(group) - match.start(group) >= least
    ]
    known, k, reach = sorted((start, end) for _, start, end, _, _ in found), 0, 0
    for start, end, name, score in sorted(_named_literals(text)):
        while k < len(known) and known[k][0] <= start:
            k, reach = k + 1, max(reach, known[k][1])
        if score >= threshold and end > reach:  # else a known form holds the literal
            found.append(("literal", start, end, name, score))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class _Value(NamedTuple):
    """What an assignment gives to its name: literals and the values of other names."""

    name: str
    literals: list[Literal]
    parts: list[int]


def _named_literals(text: str) -> Iterator[tuple[int, int, str, float]]:
    """``start, end, name, score`` of each literal, under the most telling name that it reaches."""
    values: list[_Value] = []
    current: dict[str, int] = {}  # the latest value of each name
    for match in ASSIGNMENT.finditer(text):
        name = match["name"] or match["element"]
        values.append(_Value(name, *_read_value(text, match.end(), current)))
        current[name.rpartition(".")[2]] = len(values) - 1
    # Values only refer to earlier ones, so each has all its names before it is read.
    best = [(sensitivity(v.name), v.name) if v.literals or v.parts else (0.0, v.name) for v in values]
    for k in range(len(values) - 1, -1, -1):
        for part in values[k].parts:
            best[part] = max(best[part], best[k], key=lambda b: b[0])
        for start, end, strength in values[k].literals:
            yield start, end, best[k][1], best[k][0] * strength


def _read_value(text: str, at: int, current: dict[str, int]) -> tuple[list[Literal], list[int]]:
    """The literals and known names that are joined to a value at ``at``."""
    literals, parts = [], []
    while term := TERM.match(text, at):
        kind = term.lastgroup
        reference = REFERENCE.fullmatch(term["bare"]) if kind == "bare" else None
        if reference and reference[1] in current:
            parts.append(current[reference[1]])
        elif text[term.end() : term.end() + 1] not in ("(", "["):  # else a call, whose result is unknown
            literals.append(Literal(*term.span(kind), strength(term[kind], kind != "bare")))
        joined = JOIN.match(text, term.end())
        if not joined:
            break
        at = joined.end()
    return literals, parts


def sensitivity(name: str) -> float:
    """How much a name speaks of a secret, from 0 to 1."""
    words = [w.lower() for w in NAME_WORDS.findall(name)]
    keys = any(a in KEY_OWNERS and b in ("key", "keys") for a, b in zip(words, words[1:], strict=False))
    if not keys and SENSITIVE.isdisjoint(words):
        return 0.0
    return 0.2 if words[-1] in HARMLESS else 1.0


def strength(value: str, quoted: bool) -> float:
    """How much a literal looks like a secret, from 0 to 1: its entropy, full from 32 bits on.

    Words without quotes count only if they mix letters with digits, as prose does not."""
    if len(value) < 6 or " " in value or PLACEHOLDER.fullmatch(value):
        return 0.0
    if not quoted and not (re.search("[0-9]", value) and re.search("[A-Za-z]", value)):
        return 0.0
    n = len(value)
    return min(1.0, sum(c * math.log2(n / c) for c in Counter(value).values()) / 32)
