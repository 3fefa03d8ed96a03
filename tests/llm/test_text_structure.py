"""Term counts, periodic runs and fingerprints against plain versions."""

import hashlib
import random
import time
from collections import Counter, defaultdict
from itertools import pairwise

import duckdb
import pandas as pd
import pytest

from churnlens.llm import fingerprints, periodic_runs, source_divergence
from tests.oracle import compare

ODD_TEXTS = [None, "", " ", "\x00\x01", "a", "ÄÖ ß", "x" * 40, "\t\r\n\x0b\x0c", "A-b a_B 1a2", "é \U0001f600a", "a" * 8 + " " + "b" * 16]


# --- differences between sources -------------------------------------------------------------


def make_docs(spark, rows):
    """rows: (text, lang, source); two more columns have names that the operator uses itself."""
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, source string, term string, n int")


def test_sources_match_sql(spark):
    rng = random.Random(4)
    terms = ["".join(rng.choices("abcdefghéßж", k=rng.choice([1, 3, 7, 8, 9, 15, 16, 17, 30]))) for _ in range(60)]
    rows = []
    for i in range(400):
        own = terms[:40] if i % 3 else terms[20:]
        text = rng.choice([" ", "-", "\n"]).join(t.upper() if t.isascii() and rng.random() < 0.1 else t
                                                 for t in rng.choices(own, k=rng.randint(0, 60)))
        rows.append((text, rng.choice(["en", "en", "fr", None, ""]), rng.choice(["a", "a", "b", "c", None])))
    rows += [(t, "en", "odd") for t in ODD_TEXTS] + [(None, "no terms", "a"), ("", "no terms", "b"), (None, None, None)]
    docs = make_docs(spark, rows)
    con = duckdb.connect()
    con.register("documents", pd.DataFrame([r[:3] for r in rows], columns=["text", "lang", "source"]))
    for df in (docs, docs.repartition(5)):
        assert compare(source_divergence.compare_sources(df), con, source_divergence.SOURCE_DIVERGENCE_SQL) == []
    assert source_divergence.compare_sources(docs.limit(0)).count() == 0


# --- periodic runs ------------------------------------------------------------------------------


def plain_runs(words):
    """Every stretch of smallest period p that nothing continues, by trying all periods."""
    found, n = set(), len(words)
    for p in range(1, n // 4 + 1):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and words[j] == words[j + p]:
                j += 1
            length = j - i + p
            smaller = any(all(words[k] == words[k + q] for k in range(i, i + length - q)) for q in range(1, p))
            if j > i and length >= max(6, 4 * p) and not smaller:
                found.add((i, length, p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_trying_every_period():
    rng = random.Random(8)
    for _ in range(1500):
        words = []
        while len(words) < rng.randint(0, 90):
            words += rng.choices("abc", k=rng.randint(1, 9)) * rng.choice([1, 1, 2, 4, 5, 7])
            if rng.random() < 0.3:
                words += words[-3:-1]
        found = periodic_runs.find_runs(words)
        assert [tuple(r) for r in found.tolist()] == plain_runs(words), words
        inside = {i for s, n, p in found.tolist() for i in range(s + p, s + n)}
        assert periodic_runs.without_repeats(len(words), found).tolist() == [i not in inside for i in range(len(words))]


def test_runs_of_documents(spark):
    texts = [*ODD_TEXTS, "x " + "a b " * 4 + "a c", "z z " * 6, " ".join("ab" * 5) + " " + " ".join("c" * 10)]
    rows = [(i, t, 0, "clash") for i, t in enumerate(texts)] + [(None, "a", 0, ""), (3, "a", 0, ""), (3, "a", 0, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int, period string")
    got = periodic_runs.find_periodic_runs(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: r for r in got}
    for i, text in enumerate(texts):
        if i == 3:
            continue
        words = [w.decode() for w in (text or "").encode().split()]
        runs, r = plain_runs(words), by_id[i]
        assert r.n_runs == len(runs)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        if not runs:
            assert (r.start, r.length, r.period, r.exponent_milli) == (None,) * 4 and r.collapsed == " ".join(words)
    assert tuple(by_id[len(ODD_TEXTS)])[1:6] == (1, 1, 9, 2, 4500) and by_id[len(ODD_TEXTS)].collapsed == "x a b c"
    # Two longest runs: the first counts.
    assert tuple(by_id[len(texts) - 1])[1:6] == (2, 0, 10, 2, 5000)
    assert periodic_runs.find_periodic_runs(docs.limit(0)).count() == 0


@pytest.mark.parametrize("words", [["a"] * 300_000, [str(i) for i in range(300_000)], ["a", "b", "c"] * 100_000])
def test_runs_of_very_long_texts(words):
    started = time.monotonic()
    assert len(periodic_runs.find_runs(words)) <= 1
    assert time.monotonic() - started < 20


# --- fingerprints ---------------------------------------------------------------------------------


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijklmnop éж", k=rng.randint(2, 9))) for _ in range(n))


def test_anchors_are_those_of_the_definition():
    rng = random.Random(2)
    for n in (6, 9, 40, 300):
        text = prose(rng, n)
        raw = text.encode()
        place, value = fingerprints.anchors(text)
        assert len(place) == len(value) > 0
        if len(raw) < fingerprints.K + fingerprints.INNER:
            continue
        # An anchor needs nothing but its own 32 bytes, and none is far from the next.
        assert max(b - a for a, b in pairwise([0, *place.tolist(), len(raw) - fingerprints.K])) < fingerprints.INNER
        if text.isascii():
            for at, v in zip(place.tolist(), value.tolist()):
                assert fingerprints.anchors(text[at : at + 32])[1].tolist() == [v]


def test_likeness():
    rng = random.Random(3)
    a, b, c = prose(rng, 400), prose(rng, 400), prose(rng, 30)
    of = fingerprints.fingerprint
    assert fingerprints.likeness(of(a), of(a)) == 1.0 and fingerprints.likeness(of(a), of(b)) < 0.02
    assert 0.45 < fingerprints.likeness(of(a + b), of(a + c)) * (len(a + b) + len(a + c)) / 2 / len(a) / 2 < 0.55
    # Shared passages count in one order only.
    assert abs(fingerprints.likeness(of(a + b), of(b + a)) - 0.5) < 0.05
    assert fingerprints.likeness(of(""), of("")) == 1.0 and fingerprints.likeness(of(""), of("a")) == 0.0
    assert fingerprints.likeness(of("a"), of("b")) == 0.0 and fingerprints.likeness(of(" " * 900), of(" " * 300)) > 0.4
    assert len({of(t or "") for t in ODD_TEXTS}) == len({t or "" for t in ODD_TEXTS})


def test_fingerprints_of_documents(spark):
    rng = random.Random(6)
    texts = [*ODD_TEXTS, prose(rng, 50), prose(rng, 3000)]
    rows = [(i, t, prose(rng, 5) if i % 2 else t) for i, t in enumerate(texts)] + [(None, "a", "a"), (2, "a", None), (2, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    got = fingerprints.add_fingerprints(docs, {"print": "text"}, {"near": ("text", "other")})
    assert got.columns == ["doc_id", "print", "near"]
    want = Counter()
    for i, a, b in rows:
        prints = [fingerprints.fingerprint(t or "") for t in (a, b)]
        want[i, prints[0], fingerprints.likeness(*prints)] += 1
    assert Counter(map(tuple, got.collect())) == want
    assert fingerprints.add_fingerprints(docs.limit(0), {"print": "text"}).count() == 0


def test_equal_texts_share_a_fingerprint_and_others_rarely_do():
    rng, seen = random.Random(9), defaultdict(set)
    for _ in range(3000):
        text = prose(rng, rng.randint(1, 12))
        seen[fingerprints.fingerprint(text)].add(text)
    assert sum(len(t) > 1 for t in seen.values()) <= 1
