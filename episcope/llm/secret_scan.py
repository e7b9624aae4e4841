"""Finding credentials in documents, and masking them.

Fixed patterns find assignments to well-known names, cloud access keys and long
hexadecimal strings. Beside them the text is read as source or configuration:
its names, strings and signs give pairs of a name and what it is assigned, with
declared types, joined strings and markup attributes. Names that stand for a
constant are followed to its literal, and a literal is scored by the names it
reaches and by its own characters. An unquoted word that names no constant of the
text is a literal itself, as in settings files.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.llm.columns import append_columns

KINDS = ("assign", "access", "hex", "literal")
ASSIGNED_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
MIN_SCORE = 0.6

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_STRING = r'''"""(?s:.*?)"""|\'\'\'(?s:.*?)\'\'\'|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`(?:[^`\\\n]|\\.)*+`'''
_NAME = r"[A-Za-z_$][\w$]*+(?:[.-][\w$]++)*+"
# Strings, names, signs that assign, and what ends a statement; all else is passed over.
_TOKEN = re.compile(rf"({_STRING})|({_NAME})|(=>|:=|[:=])|[\n;,(){{}}]", re.ASCII)
_QUOTED = re.compile(rf"[ \t]*(?:\(\s*)?[A-Za-z]{{0,2}}({_STRING})", re.ASCII)
_JOIN = re.compile(r"\s*(?:\+|\.\.?|&)\s*|[ \t]*(?=[\"'`])")
_WORD = re.compile(r"[ \t]*([A-Za-z_$][\w.$]*+)(?![^\s,;)}\]>(\[])", re.ASCII)
_BARE = re.compile(r"""[ \t]*([^\s"'`,;(){}\[\]<>]{6,})""")
_WHOLE_NAME = re.compile(_NAME, re.ASCII)
LABELS = ("key", "name", "id")  # attributes that name what stands in the attribute "value"
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", re.ASCII)
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 0.9, "passphrase": 1.0, "secret": 1.0, "token": 0.8, "apikey": 1.0,
    "credential": 0.9, "credentials": 0.9, "auth": 0.6, "bearer": 0.8, "private": 0.5, "access": 0.4, "key": 0.4,
}
KEY_MARKS = re.compile(r"-----(?:BEGIN|END) [A-Z ]+-----")
PLACEHOLDER = re.compile(r"(?i)x{4,}|example|changeme|placeholder|your[_-]|<|\$\{|\*{3,}|[ \t]")


def name_score(name: str) -> float:
    """How strongly a variable's name says that its value is secret, from 0 to 1."""
    return min(1.0, sum(SENSITIVE.get(part.lower(), 0) for part in set(_NAME_PARTS.findall(name))))


def literal_score(name: float, literal: str) -> float:
    """Score of a literal under a name's score; readable text and placeholders score low."""
    literal = KEY_MARKS.sub("", literal)
    if not name or len(literal) < 6 or PLACEHOLDER.search(literal):
        return 0.0
    counts = Counter(literal).values()
    entropy = -sum(c / len(literal) * math.log2(c / len(literal)) for c in counts)
    mixed = any(c.isdigit() for c in literal) and any(c.isalpha() for c in literal)
    return round(name * min(1.0, entropy / 4 + 0.25 * mixed), 4)


def _inside(text: str, start: int, end: int) -> tuple[int, int]:
    """The span of a string's content, without its quotes."""
    quotes = 3 if end - start >= 6 and text[start:start + 3] in ('"""', "'''") else 1
    return start + quotes, end - quotes


def _literal_at(text: str, at: int) -> list[tuple[int, int]]:
    """The strings, joined or alone, that stand at a place."""
    parts = []
    while m := _QUOTED.match(text, at):
        parts.append(_inside(text, *m.span(1)))
        joined = _JOIN.match(text, m.end())
        at = joined.end() if joined else m.end()
        if not joined:
            break
    return parts


def _pairs(text: str) -> Iterator[tuple[list[str], list[tuple[int, int]], str | None]]:
    """Names and what is assigned to them: the spans of a literal, or a word that may name a constant.

    The last name before a sign is the assigned one; before an equals sign a
    declared type may follow it.
    """
    names, label = [], None
    for m in _TOKEN.finditer(text):
        string, name, sign = m.groups()
        if name:
            names.append(name)
        elif string:
            a, b = _inside(text, *m.span())
            names = [text[a:b]] if _WHOLE_NAME.fullmatch(text, a, b) else []
            inner = text[a:b]
            if "=" in inner or ":" in inner:
                for nested, spans, word in _pairs(inner):
                    yield nested, [(a + i, a + j) for i, j in spans], word
        elif not sign:
            names = []
        elif names:
            assigned = names[-1:] if sign == ":" else names[-2:]
            parts, word = _literal_at(text, m.end()), None
            if not parts and (constant := _WORD.match(text, m.end())):
                word = constant[1]
                called = text[constant.end():constant.end() + 1] in ("(", "[")
                parts = [] if called or len(word) < 6 else [constant.span(1)]
            elif not parts and (bare := _BARE.match(text, m.end())):
                parts = [bare.span(1)]
            if label and assigned[-1].lower() == "value":
                assigned, label = [*assigned, label], None
            elif assigned[-1].lower() in LABELS and parts:
                label = text[slice(*parts[0])]
            yield assigned, parts, word


def _literals(text: str) -> list[tuple[str, int, int, float]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    pairs = list(_pairs(text))
    constants = {name for names, parts, _ in pairs for name in names}
    scores = {name: name_score(name) for name in constants}
    aliases = [(names, word) for names, _, word in pairs if word in constants and word not in names]
    reached = True
    while reached:  # a constant is as sensitive as the names that it is given to
        reached = False
        for names, source in aliases:
            score = max(map(scores.__getitem__, names))
            if score > scores[source]:
                scores[source] = score
                reached = True
    found = {}
    for names, parts, word in pairs:
        if parts and word not in constants:
            score = literal_score(max(map(scores.__getitem__, names)), "".join(text[a:b] for a, b in parts))
            if score >= MIN_SCORE:
                found.update({part: max(score, found.get(part, 0)) for part in parts})
    return [("literal", a, b, score) for (a, b), score in found.items() if a < b]


def find_secrets(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end (code points) and score of every secret, by start and kind."""
    found = [("hex", *m.span(), 1.0) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span(), 1.0) for m in _ACCESS.finditer(text)]
    if ":" in text or "=" in text:
        lowered = text.lower()
        if any(name in lowered for name in ASSIGNED_NAMES):
            found += [("assign", *m.span(), 1.0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
        if any(name in lowered for name in SENSITIVE):
            known = [(a, b) for _, a, b, _ in found]
            found += [s for s in _literals(text) if not any(a <= s[1] and s[2] <= b for a, b in known)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str, spans: list[tuple[str, int, int, float]], with_text: str = "[secret]") -> str:
    """The text with each span, or run of overlapping spans, replaced."""
    out, end = [], 0
    for _, a, b, _ in spans:
        if a >= end:
            out += [text[end:a], with_text]
        end = max(end, b)
    return "".join(out) + text[end:]


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])


def scan_secrets(documents: DataFrame, text: str = "text") -> DataFrame:
    """Append ``secrets``, the spans of :func:`find_secrets` in each text; none for a NULL or empty one."""
    def begin():
        return lambda texts: [pa.array([find_secrets(t) if t else [] for t in texts.to_pylist()], pa.list_(_SPAN))]

    return append_columns(documents, text, "secrets array<struct<kind: string, start: int, end: int, score: double>>", begin)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret masked in ``text``, and ``n_chars`` of the new text."""
    def begin():
        return lambda texts: [[t and mask(t, find_secrets(t)) for t in texts.to_pylist()]]

    masked = append_columns(documents, "text", "_masked string", begin)
    changed = {"text": F.col("_masked")}
    if "n_chars" in documents.columns:
        same = F.col("_masked").eqNullSafe(F.col("text"))
        changed["n_chars"] = F.when(same, F.col("n_chars")).otherwise(F.length("_masked"))
    return masked.withColumns(changed).select(documents.columns)


def spans_text(spans: Column) -> Column:
    """kind:start:end of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_report(documents: DataFrame) -> DataFrame:
    """Per document: secrets by fixed pattern, a digest of their spans, and all spans."""
    found = scan_secrets(documents.select("doc_id", "text")).drop("text")
    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:3]]
    return found.select("doc_id", *counts,
                        F.sha2(spans_text(fixed).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("secrets")).alias("spans"))
