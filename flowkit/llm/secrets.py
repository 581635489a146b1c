"""Find secrets in texts, source code and configuration.

Three plain patterns find named values after a password-like word, cloud
access keys and long hexadecimal strings.  Beyond these, assignments are read
as name-literal pairs in the notations common to code and configuration:
``name = "x"``, ``"name": "x"``, ``NAME=x``, ``name := 'x'``, ``env["NAME"] = "x"``,
strings over several lines or in brackets, indented blocks below ``name: |``,
``<name>x</name>`` and ``name="NAME" value="x"``.  Names that
hold constants are remembered, so a literal is also found when it reaches a
sensitive name by reference or as part of a sum of strings.  A literal counts
if the name it ends up in is sensitive and the literal looks like a secret.

Positions are code points; ends are exclusive.  Null and empty texts have no
secrets.  Each text is read whole and by itself, so repeated rows get equal
results and one long text costs time in proportion to its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowkit.session import ship_package
from flowkit.tables import load

KINDS = ("assign", "access", "hex", "literal")  # order of spans that start together
MARK = "[SECRET]"

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

# A backslash keeps a quote inside a string; strings that end in one are read without that rule.
STRING = "|".join(['"""(?:[^"]|"(?!""))*+"""', r"'''(?:[^']|'(?!''))*+'''"] + [
    rf"{q}(?:[^{q}\\\n]|\\.)*+{q}|{q}[^{q}\n]*+{q}" for q in "\"'`"])
TERM = rf"""(?:{STRING}|\$\{{?\w++\}}?|[^\s"'`,;(){{}}\[\]<>]++)"""
IN_BRACKETS = rf"[(\[]\s*+(?:{STRING})(?:\s*+\+?\s*+(?:{STRING}))*+(?!\]?\s*+[:=])"
PAIR = re.compile(
    rf"""(?<![\w.-])(["']?)([A-Za-z_][\w.-]*+)\1\]?[ \t]*+(?::=|=>|[:=])[ \t]*+"""
    rf"""([|>][-+\d]*+(?=[ \t]*+\n)|{IN_BRACKETS}|{TERM}(?:[ \t]*\+[ \t]*{TERM})*)""", re.ASCII)
TERMS = re.compile(TERM, re.ASCII)
BLOCK = re.compile(r"[|>][-+\d]*+[ \t]*+\n(([ \t]++)[^\n]*+(?:\n\2[^\n]*+|\n(?=\n))*+)")
ELEMENT = re.compile(r"<([A-Za-z_][\w.-]*+)>([^<>\s]++)</\1>", re.ASCII)
LINE = re.compile(r"-----[A-Z\d ]*+-----|(?:[^\n-]|-(?!----))++")
LABELS = ("key", "name")  # ``name="PASSWORD" value="x"`` gives PASSWORD the value x
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

# How much each part of a name says that the name holds a secret; 1 is enough.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 1.0, "apikey": 1.0,
    "credential": 1.0, "credentials": 1.0, "bearer": 1.0, "pass": 0.6, "key": 0.5, "auth": 0.5, "api": 0.5,
    "access": 0.5, "private": 0.5, "signing": 0.5, "encryption": 0.5, "client": 0.2, "db": 0.4,
}


def name_score(name: str) -> float:
    return sum(SENSITIVE.get(part.lower(), 0.0) for part in set(NAME_PARTS.findall(name)))


def looks_secret(letters: Counter[str], quoted: bool) -> bool:
    """Long and varied enough for a secret, and not prose; unquoted values also need a digit."""
    length = letters.total()
    if length < 8 or " " in letters or (not quoted and not any(c.isdigit() for c in letters)):
        return False
    return -sum(n / length * math.log2(n / length) for n in letters.values() if n / length) >= 2.5


def lines(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Spans of a literal's lines, without the blanks around them and the frame of a key file."""
    spans = []
    for found in LINE.finditer(text, start, end):
        line = found.group()
        if line.strip() and not line.startswith("-----"):
            first = found.start() + len(line) - len(line.lstrip())
            spans.append((first, first + len(line.strip())))
    return spans


def block(text: str, pair: re.Match) -> list[tuple[int, int]]:
    """The lines below a name that are indented further than the name."""
    found = BLOCK.match(text, pair.start(3))
    if not found:
        return []
    line = text[text.rfind("\n", 0, pair.start()) + 1:pair.start()]
    return lines(text, *found.span(1)) if len(found.group(2)) > len(line) - len(line.lstrip()) else []


@dataclass(eq=False, slots=True)
class Value:
    """What a name holds: spans of literals and earlier values, in order."""

    parts: list[tuple[int, int] | Value]
    quoted: bool
    letters: Counter[str] | None = None

    def count(self, text: str) -> Counter[str]:
        """How often each character occurs in the whole value."""
        if self.letters is None:
            self.letters = Counter()
            for part in self.parts:
                self.letters.update(part.letters if isinstance(part, Value) else text[slice(*part)])
        return self.letters


def literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that end up in a sensitive name.

    Values refer to earlier ones instead of copying them, and are emptied once
    their spans are found, so each literal is visited once.
    """
    known: dict[str, Value] = {}
    found = {element.span(2) for element in ELEMENT.finditer(text)
             if name_score(element.group(1)) >= 1 and looks_secret(Counter(element.group(2)), True)}
    label = ""
    for pair in PAIR.finditer(text):
        name = pair.group(2)
        if name.lower() == "value" and label:
            name = label
        label = pair.group(3).strip("\"'") if name.lower() in LABELS else ""
        sensitive = name_score(name) >= 1
        value = Value(block(text, pair) if sensitive else [], True)
        refers = False
        for term in () if value.parts else TERMS.finditer(text, pair.start(3), pair.end(3)):
            word = term.group()
            if word[0] in "\"'`":
                marks = 3 if len(word) > 5 and word[:3] in ('"""', "'''") else 1
                inside = term.start() + marks, term.end() - marks
                value.parts += lines(text, *inside) if "\n" in word or "-----" in word else [inside]
            elif (source := known.get(word.strip("${}"))) is not None:
                source.count(text)
                value.parts.append(source)
                value.quoted &= source.quoted
                refers = True
            elif word[0] != "$" and word != "+":
                value.parts.append((term.start(), term.end()))
                value.quoted = False
        if refers or sensitive:
            value.count(text)
        if name in known:
            known[name].letters = None  # later values have counted them
        known[name] = value
        if sensitive and looks_secret(value.count(text), value.quoted):
            waiting = [value]
            while waiting:
                reached = waiting.pop()
                parts, reached.parts = reached.parts, []
                for part in parts:
                    if isinstance(part, Value):
                        waiting.append(part)
                    elif part[1] > part[0]:
                        found.add(part)
    return sorted(found)


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start, then by the order of the kinds."""
    if not text:
        return []
    spans = []
    if ":" in text or "=" in text:
        spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m.group(2)) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text or "</" in text:
        inside = sorted((a, b) for _, a, b in spans)
        k, reach = 0, -1
        for a, b in literals(text):
            while k < len(inside) and inside[k][0] <= a:
                reach, k = max(reach, inside[k][1]), k + 1
            if b > reach:
                spans.append(("literal", a, b))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str | None) -> str | None:
    """The text with every secret replaced by a mark; overlapping secrets share one."""
    spans = find_spans(text)
    if not spans:
        return text
    out, at = [], 0
    for _, start, end in spans:
        if start >= at:
            out += [text[at:start], MARK]
        at = max(at, end)
    return "".join(out) + text[at:]


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_spans(text: Column) -> Column:
    """The secrets of a text column as an array of (kind, start, end)."""

    def scan(texts: pa.Array) -> pa.Array:
        rows = ([{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t.as_py())] for t in texts)
        return pa.array(rows, SPANS)

    return F.arrow_udf(scan, "array<struct<kind:string,start:long,end:long>>")(text)


def redacted(text: Column) -> Column:
    """The text column with its secrets replaced."""

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array((redact(t.as_py()) for t in texts), pa.string())

    return F.arrow_udf(scan, "string")(text)


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per plain pattern, a digest of their spans, and all spans."""
    ship_package(spark)
    docs = load(spark, tables_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:3]]
    plain = F.filter("found", lambda s: s["kind"] != "literal")
    return docs.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"),
                       joined(F.col("found")).alias("spans"))
