"""Stretches of a text that repeat themselves, found with a dictionary of basic factors.

The basic factors of a text are its stretches of 1, 2, 4, 8, ... words.  Each is
named by a number, the same for equal factors, made from the numbers of its two
halves.  Within a stretch of period p, a factor of at least p words comes again
exactly p words later, so the places whose next occurrence lies p ahead form one
unbroken progression.  Where that begins and ends, the repetition does: the
factor before it, or after it, has no such successor.  Factors that occur once
cannot be part of a longer repeated one and are left out of the next length,
which makes ordinary texts cheap.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.texts import whole_text

# A run is at least so many words long, and at least so many periods.
MIN_WORDS = 6
MIN_PERIODS = 4


def find_runs(words: list) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period.

    A run is a stretch whose smallest period fits in ``MIN_PERIODS`` times, of at
    least ``MIN_WORDS`` words, and which no neighbouring word continues.
    """
    names: dict = {}
    name = np.array([names.setdefault(w, len(names)) for w in words], np.int64)
    at, found, size = np.arange(len(name)), [], 1
    while len(at):
        order = np.argsort(name[at], kind="stable")
        place = at[order]
        same = name[place[1:]] == name[place[:-1]]
        # Progressions of places whose factor comes again after the same number of words.
        ahead = np.diff(place)
        near = same & (ahead <= size)
        first = place[:-1][near]
        by_place = np.argsort(first)
        first, period = first[by_place], ahead[near][by_place]
        if len(first):
            new = np.flatnonzero(np.r_[True, (np.diff(first) != 1) | (np.diff(period) != 0)])
            last = np.r_[new[1:], len(first)] - 1
            start, period = first[new], period[new]
            length = first[last] + size + period - start
            long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
            found.append(np.stack([start, length, period], axis=1)[long])
        # Factors of twice the length, from repeated ones only.
        number = np.cumsum(np.r_[True, ~same])
        repeated = np.r_[False, same] | np.r_[same, False]
        name = np.full(len(name), -1, np.int64)
        name[place[repeated]] = number[repeated]
        at = np.sort(place[repeated])
        at = at[at + size < len(name)]
        at = at[name[at + size] >= 0]
        double = np.full(len(name), -1, np.int64)
        double[at] = name[at] * (len(name) + 1) + name[at + size]
        name, size = double, 2 * size
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    # A run is found at every factor length from its period up.
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def without_repeats(n: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``n`` words stay when every run keeps its first period only."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(depth[:-1]) == 0


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = text.split()  # bytes split at ASCII white space only
            runs = find_runs(words)
            listed = "".join([f"{s},{n},{p}\n" for s, n, p in runs.tolist()])
            if len(runs):
                words = [words[i] for i in np.flatnonzero(without_repeats(len(words), runs)).tolist()]
            longest = min(runs.tolist(), key=lambda r: (-r[1], r[0], r[2]), default=[None] * 3)
            rows.append((len(runs), *longest, hashlib.sha256(listed.encode()).hexdigest(), b" ".join(words)))
        columns = ["n_runs", "start", "length", "period", "runs_sha256", "collapsed"]
        out = pd.DataFrame(rows, columns=columns).astype({c: "Int64" for c in columns[1:4]})
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), out], axis=1)


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Needs doc_id and text; other columns are ignored.  Words are separated by
    ASCII white space.  Returns one row per input row: doc_id, n_runs; start,
    length, period and exponent_milli (a thousand times length / period, rounded
    down) of the longest run, the first of several, all null without one;
    runs_sha256 over ``start,length,period`` and a line break for every run; and
    collapsed, the words that stay, joined by single spaces.  A null text counts
    as empty; an empty table gives an empty result.
    """
    found = docs.select("doc_id", whole_text().cast("binary").alias("text")).mapInPandas(
        _scan, "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, runs_sha256 string, collapsed binary"
    )
    return found.select(
        "doc_id", "n_runs", "start", "length", "period",
        F.floor(1000 * F.col("length") / F.col("period")).alias("exponent_milli"),
        "runs_sha256",
        F.col("collapsed").cast("string").alias("collapsed"),
    )
