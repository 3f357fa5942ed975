"""Find secrets in texts that hold source code or configuration.

Two things are found.  Patterns catch what looks like a secret by itself: a
value given to a name such as ``password``, cloud access keys and long hex
strings.  A small lexer then reads every assignment in the text, as in
``name = "value"``, ``"name": 'value'`` or ``name := other + "tail"``, carries
literals on to the names they are assigned to later, and scores each literal by
how sensitive its names are and how random it looks.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import in_small_lists

#: Kinds in their order where spans begin together.
KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")  # runs are taken whole, so short ones simply don't match
HEX = re.compile(r"[0-9a-f]{24,}")

#: How much a word in a name says that its value is secret.
NAME_WORDS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "credential": 1.0,
    "credentials": 1.0, "token": 0.9, "apikey": 0.9, "auth": 0.6, "private": 0.5, "access": 0.4, "key": 0.4,
    "api": 0.4, "signing": 0.4, "encryption": 0.4, "session": 0.3, "pass": 0.6, "pin": 0.4, "salt": 0.5,
}
#: Values that are nothing but a template to fill in, perhaps after the name of a scheme, or that are no secret at all.
TEMPLATE = re.compile(
    r"""((?i:bearer|basic|token)\s+)?(\$\{[\w.]+\}|\$?\{\{[^{}]*\}\}|\{[\w.]*\}|<[\w\s.-]+>|\$[A-Z_][A-Z0-9_]*)|(.)\3*|(?i:none|null|true|false)""")
#: Words that stand in for a secret, and words that go with them, as in ``your-api-key-here``.
STAND_INS = {"example", "changeme", "change", "placeholder", "your", "dummy"}
FILLERS = {"me", "my", "here", "value", "insert", "enter", "the", "a", "this"}

#: A name and the sign that assigns to it.  Names begin where no other name character stands before, so that a long
#: run of letters is tried once and not from each letter on.
TARGET = re.compile(r"""(?<![\w.-])([A-Za-z_][\w.-]*+)["']?\]?[\x20\t]*(:=|=>|[:=])[\x20\t]*""")
#: What can be assigned: long strings, strings on one line, and bare words, joined by plus signs.
TERM = re.compile(
    r'''(?s:"""(?P<a>.*?)"""|\'{3}(?P<b>.*?)\'{3})|"(?P<c>(?:[^"\\\n]|\\.)*+)"|\'(?P<d>(?:[^\'\\\n]|\\.)*+)\'|(?P<word>[\w.+/=-]++)''')
PLUS = re.compile(r"[\x20\t]*[+][\x20\t]*")
#: The rest of a line in configuration without quotes: up to white space, or a comma or bracket that ends the value.
BARE = re.compile(r"""[^\s"',;)\]}]++""")


class Span(NamedTuple):
    start: int  # code points, end exclusive
    end: int
    kind: str
    score: float


@lru_cache(1 << 16)
def name_score(name: str) -> float:
    """0 to 1 for a name in snake_case, camelCase, kebab-case or dotted form."""
    parts = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name).lower()
    return min(1.0, sum(NAME_WORDS.get(p, 0.0) for p in set(re.split(r"[^a-z0-9]+|(?<=[a-z])(?=\d)", parts))))


def is_placeholder(value: str) -> bool:
    """Whether the whole value only stands in for a secret; a real one may hold any symbol or word."""
    parts = set(re.findall(r"[^\W_]+", value.lower()))
    return bool(TEMPLATE.fullmatch(value.strip())) or bool(
        parts & STAND_INS) and parts <= STAND_INS | FILLERS | NAME_WORDS.keys()


def literal_score(value: str) -> float:
    """0 to 1: random-looking values and passphrases of some length score high, single words and placeholders low."""
    if len(value) < 6 or is_placeholder(value):
        return 0.0
    n = len(value)
    entropy = -sum(c / n * math.log2(c / n) for c in Counter(value).values())
    kinds = sum(bool(re.search(p, value)) for p in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9]"))
    return min(1.0, entropy / 4) * (1.0 if kinds > 1 else 0.4)


def assigned_literals(text: str) -> dict[tuple[int, int], float]:
    """Every literal's place in the text, and how sensitive the names are that it was assigned to, also through others.

    An assignment points to the earlier ones whose names it uses.  Going through them backwards, each hands its
    score on to what it uses, so the work grows with the text and not with what names hold.
    """
    latest: dict[str, int] = {}  # the last assignment to each name
    scores: list[float] = []
    literals: list[set[tuple[int, int]]] = []
    uses: list[set[int]] = []
    at = 0
    while target := TARGET.search(text, at):
        at, own, used = target.end(), set(), set()
        while term := TERM.match(text, at):
            at = term.end()
            if term.lastgroup != "word":
                own.add(term.span(term.lastgroup))
            elif term[0] in latest:
                used.add(latest[term[0]])
            elif target[2] == ":" and (bare := BARE.match(text, term.start())).end() > at:
                own.add(bare.span())
                at = bare.end()
            else:
                own.add(term.span())
            if not (plus := PLUS.match(text, at)):
                break
            at = plus.end()
        latest[target[1]] = len(scores)
        scores.append(name_score(target[1]))
        literals.append(own)
        uses.append(used)
    found: dict[tuple[int, int], float] = {}
    for i in reversed(range(len(scores))):
        for j in uses[i]:
            scores[j] = max(scores[j], scores[i])
        found |= dict.fromkeys(literals[i], scores[i])
    return found


def find_secrets(text: str | None, threshold: float = 0.5) -> list[Span]:
    """All spans by start, then kind.  A literal inside a span that a pattern found isn't reported again."""
    if not text:
        return []
    found = [Span(*m.span(), "assign", 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span(*m.span(), "access", 1.0) for m in ACCESS.finditer(text)]
    found += [Span(*m.span(), "hex", 1.0) for m in HEX.finditer(text)]
    if "=" in text or ":" in text:
        known = sorted((s.start, s.end) for s in found)
        reach = list(accumulate((end for _, end in known), max))  # how far the spans up to each one go
        for (a, b), score in assigned_literals(text).items():
            if score and (score := score * literal_score(text[a:b])) >= threshold:
                before = bisect_right(known, (a, math.inf))
                if not before or reach[before - 1] < b:
                    found.append(Span(a, b, "literal", score))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def scan(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: its id and ``spans``, an array of (start, end, kind, score).

    Offsets count code points.  A null or empty text has no spans.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("score", pa.float64())])

    def run(batches):
        for batch in batches:
            found = [[s._asdict() for s in find_secrets(t, threshold)]
                     for texts in in_small_lists(batch.column(1)) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], ["id", "spans"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {id_type}, spans array<struct<start: bigint, end: bigint, kind: string, score: double>>"
    ).withColumnRenamed("id", id_col)
