"""Finding secrets in texts: keyword prefilter, anchored patterns, checksums.

One Aho-Corasick pass over a text finds every keyword that a secret can start
with.  Regular expressions are tried only at those places, anchored there.
Token formats that carry a checksum are reported only if it is right, so an
example or a mistyped token is no finding.  Runs of hexadecimal digits have no
keyword; they are found by their length alone.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.texts import whole_text

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# Thirty random characters and six that encode their CRC-32, after a prefix.
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KINDS = ("assign", "access", "hex", "checked")
_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_LOWER = {ord(c): c.lower() for c in _DIGITS[10:36]}


def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


_AUTOMATON = _automaton()


def has_valid_checksum(body: str, check: str) -> bool:
    """Whether ``check`` is the CRC-32 of ``body`` in base 62, six digits."""
    value = 0
    for c in check:
        value = value * 62 + _DIGITS.index(c)
    return value == zlib.crc32(body.encode())


def _accept(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 6
    if kind == "access":
        return len(match[0]) >= 20
    return has_valid_checksum(match[1], match[2])


_PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start, then kind.

    Matches of one kind do not overlap: each is the leftmost after the one
    before it, including those too short to report.
    """
    lower = text.lower()
    if len(lower) != len(text):  # a few letters have a longer lower case
        lower = text.translate(_LOWER)
    starts = sorted((end - size + 1, kind) for end, (kind, size) in _AUTOMATON.iter(lower))
    spans, free = [], dict.fromkeys(_PATTERNS, 0)
    for start, kind in starts:
        if start >= free[kind] and (match := _PATTERNS[kind].match(text, start)):
            free[kind] = match.end()
            if _accept(kind, match):
                spans.append((kind, *match.span()))
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace each secret, overlapping ones together, by [SECRET]."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], "[SECRET]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Spans of secrets in every whole text: doc_id, spans (array of kind, begin, end).

    Null texts count as empty and have no spans; every input row gives one row.
    Columns other than doc_id and text are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[{"kind": k, "begin": b, "end": e} for k, b, e in find_secrets(t)] for t in batch.pop("text")]
            yield batch.assign(spans=found)

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(
        run, "doc_id bigint, spans array<struct<kind:string,begin:bigint,end:bigint>>"
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret in their text replaced by [SECRET].

    All rows and columns stay; ``n_chars``, where present, is counted anew for
    changed texts.  Null texts stay null.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else redact(t, find_secrets(t)) for t in texts], dtype=object)

    packed = docs.select(F.struct("*").alias("doc"), clean("text").alias("clean"))
    same = F.col("clean").eqNullSafe(F.col("doc.text"))
    columns = [F.col("doc")[c].alias(c) for c in docs.columns]
    for i, c in enumerate(docs.columns):
        if c == "text":
            columns[i] = F.col("clean").alias(c)
        elif c == "n_chars":
            kind = docs.schema[c].dataType
            columns[i] = F.when(same, F.col("doc.n_chars")).otherwise(F.char_length("clean").cast(kind)).alias(c)
    return packed.select(*columns)
