"""Document fingerprints from closed syncmers.

Every stretch of 32 bytes holds 25 inner stretches of 8 bytes.  It is an anchor
(a closed syncmer) when the inner stretch with the least hash is its first or
its last.  That depends on the stretch alone, so a passage gives the same
anchors in every document, whatever stands around it, and no two neighbouring
anchors of a text are more than 24 bytes apart.

A fingerprint lists the anchors of the whole text in order, each as its distance
from the one before and a 24-bit hash.  Two fingerprints are compared by the
anchors that they share in the same order.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

K = 32
S = 8
INNER = K - S + 1
# Rows whose texts a task holds as Python strings at once.
BLOCK = 256

_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0x7FB5D329728EA185)
    x = (x ^ (x >> _U(27))) * _U(0x81DADEF4BC2DD44D)
    return x ^ (x >> _U(33))


def anchors(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places (in bytes of UTF-8) and 24-bit hashes of the closed syncmers of a text.

    A text without any, such as one of less than 32 bytes, is one anchor as a whole.
    """
    raw = text.encode("utf-8", "surrogatepass")
    if not raw:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    with np.errstate(over="ignore"):
        if len(raw) >= K:
            inner = np.ndarray((len(raw) - S + 1,), "<u8", raw, strides=(1,)).astype(np.uint64)
            hashes = _mix(inner)
            # The least of each 25 hashes, from the least of 2, 4, 8 and 16.
            least, span = hashes, 1
            while 2 * span <= INNER:
                least = np.minimum(least[:-span], least[span:])
                span *= 2
            least = np.minimum(least[: len(raw) - K + 1], least[INNER - span :])
            place = np.flatnonzero((hashes[: len(least)] == least) | (hashes[INNER - 1 :] == least))
            if len(place):
                value = hashes[place]
                for step in range(S, K, S):
                    value = _mix(value * _U(3) + inner[place + step])
                return place, (value >> _U(40)).astype(np.int64)
        padded = np.frombuffer(raw + bytes(-len(raw) % 8), "<u8")
        value = _U(len(raw))
        for word in padded:
            value = _mix(value * _U(3) + word)
        return np.zeros(1, np.int64), np.array([int(value) >> 40], np.int64)


def fingerprint(text: str) -> str:
    """The anchors of a text as base64: per anchor one byte of distance and three of hash."""
    place, value = anchors(text)
    if not len(place):
        return ""
    gap = np.diff(place, prepend=0)
    return base64.b64encode((gap << 24 | value).astype(">u4").tobytes()).decode("ascii")


def read_fingerprint(written: str) -> list[int]:
    """The anchors' hashes in text order, each with its occurrence number added above 24 bits."""
    values = (np.frombuffer(base64.b64decode(written), ">u4") & 0xFFFFFF).astype(np.int64)
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]][: len(ranked)]
    index = np.arange(len(values))
    values[order] += (index - np.maximum.accumulate(np.where(new, index, 0))) << 24
    return values.tolist()


def likeness(a: str, b: str) -> float:
    """The share of anchors that two fingerprints have in common in the same order, 0 to 1."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    first, second = read_fingerprint(a), read_fingerprint(b)
    place = {v: i for i, v in enumerate(second)}
    ends: list[int] = []  # least last place of a common sequence of each length
    for i in (place[v] for v in first if v in place):
        at = bisect_left(ends, i)
        ends[at : at + 1] = [i]
    return 2 * len(ends) / (len(first) + len(second))


def add_fingerprints(docs: DataFrame, texts: dict[str, str], compared: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Add fingerprints of text columns, and how alike some of them are.

    ``texts`` maps a new column to the text column that it fingerprints, and
    ``compared`` a new column to two text columns, whose likeness it gets (a
    double from 0 to 1; 1 for equal texts).  The text columns themselves are
    left out, all other columns stay.  Null texts count as empty and have an
    empty fingerprint, which is like another empty one only.  An empty table gives an empty
    result.
    """
    compared = compared or {}
    used = list(dict.fromkeys([*texts.values(), *(c for pair in compared.values() for c in pair)]))
    schema = T.StructType([f for f in docs.schema if f.name not in used])
    for name in texts:
        schema = schema.add(name, "string")
    for name in compared:
        schema = schema.add(name, "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}  # a text may come again in the next row

        def of(text: str) -> str:
            if text not in known:
                if len(known) > 8:
                    known.clear()
                known[text] = fingerprint(text)
            return known[text]

        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                block = batch.slice(begin, BLOCK)
                rows = []
                for values in zip(*(block[c].to_pylist() for c in used)):
                    prints = dict(zip(used, map(of, values)))
                    rows.append([prints[c] for c in texts.values()] + [likeness(prints[a], prints[b]) for a, b in compared.values()])
                added = [pa.array(c, pa.string() if i < len(texts) else pa.float64()) for i, c in enumerate(zip(*rows))]
                others = [c for c in block.schema.names if c not in used]
                yield pa.RecordBatch.from_arrays([*(block[c] for c in others), *added], [*others, *texts, *compared])

    filled = docs.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in used})
    return filled.mapInArrow(run, schema)
