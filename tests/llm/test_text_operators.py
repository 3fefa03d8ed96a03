"""Operators on single texts, against plain versions, known answers and held-out rows."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm import (
    html_extraction,
    html_tree,
    packing,
    quality_model,
    quality_rules,
    sample_pages,
    secret_scan,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"
ODD = [None, "", " \n\t", "one", "a b c d e " * 40, "word\n\nword\nword\n" * 5, "é#ß $ <b>|" * 3, "\x0bx\x0c\x1cy\xa0z"]


def repeated_words(words):
    seen, covered = {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i : i + 5]), []).append(i)
    for places in seen.values():
        if len(places) > 1:
            covered.update(p + k for p in places for k in range(5))
    return len(covered)


def test_quality_measures(spark):
    rng = random.Random(2)
    made = ["".join(rng.choices(["a ", "b ", "cc ", "\n", "%", "d "], k=rng.randint(0, 120))) for _ in range(80)]
    rows = [(i, t, None if i % 3 else "en", "s", "clash") for i, t in enumerate(ODD + made)]
    got = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r, n = got[i], repeated_words(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), n)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (len(words) < 10 or 100 * n > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_limits_follow_each_language_and_source(spark):
    rng, rows = random.Random(9), []
    for group, n in (("a", 400), ("b", 60), (None, 1)):
        for _ in range(n):
            longest = 12 if group == "b" else 6
            lines = [" ".join(str(rng.random())[2 : rng.randint(4, longest)] for _ in range(6)) for _ in range(8)]
            text = "\n".join(lines + ["read more", lines[0][:5]] * (rng.choice([0, 0, 3]) if group == "b" else 0))
            rows.append((len(rows), text + " #" * rng.choice([0, 0, 0, 1, 40]), "en" if group else None, group, ""))
    half = "\n".join(f"{word} {word}{word}\nread more" for word in ("one", "two", "six", "ten", "red", "sky", "sun"))
    rows += [(9001, half, "en", "a", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    measured = {r.doc_id: r for r in quality_rules.measure_texts(docs).collect()}
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    passed = [r for r in measured.values() if not got[r.doc_id].base_failed]
    measures = {
        "word": (lambda r: r.word_chars / r.n_words, 0.2),
        "symbol": (lambda r: r.n_symbols / r.n_words, 0.05),
        "line": (lambda r: max(r.n_dup_lines - 1, 0) / r.n_lines, 0.1),
    }

    def within(r, value, margin):
        limits = np.quantile([value(x) for x in passed], [0.15, 0.5, 0.85], method="inverted_cdf")
        for same in (lambda x: x.lang == r.lang, lambda x: (x.lang, x.source) == (r.lang, r.source)):
            own = [value(x) for x in passed if same(x)]
            limits = (len(own) * np.quantile(own, [0.15, 0.5, 0.85], method="inverted_cdf") + 200 * limits) / (len(own) + 200)
        low, middle, high = limits
        return middle - 5 * (middle - low) - margin <= value(r) <= middle + 5 * (high - middle) + margin

    want = {r.doc_id: all(within(r, *m) for m in measures.values()) for r in passed}
    assert want == {i: got[i].kept for i in want} and 0 < sum(want.values()) < len(want)
    assert not got[9001].base_failed and not got[9001].kept


def test_secrets_near_keywords_equal_searching_everywhere():
    rng = random.Random(4)
    parts = ["password", "PassWd", "secret", "toKen", "api_key", "apikey", "=", ": ", '"', "'", "AKIA", "ABC123", "deadbeef" * 3,
             "abc", " ", "İ", "ſecret", "K", "x=1", "AKIA" + "Z9" * 9, "\n"]  # made up for the test
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        want = [("assign", *m.span()) for m in secret_scan.ASSIGN.finditer(text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in secret_scan.ACCESS.finditer(text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert sorted(secret_scan.find_secrets(text)) == sorted(want), text


def test_checksums_and_redaction(spark):
    body, digits = "a1B2c3D4e5" * 3, secret_scan._DIGITS  # a made-up token
    value, check = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, check = value // 62, digits[value % 62] + check
    good, bad = f"ghp_{body}{check}", f"ghp_{body}{'1' if check[0] == '0' else '0'}{check[1:]}"
    assert secret_scan.find_secrets(f"x {good} {bad}") == [("checked", 2, 42)]
    docs = spark.createDataFrame([(1, f"é {good}!", 43), (2, None, 0), (3, "fine", 99)], "doc_id long, text string, n_chars int")
    assert [tuple(r) for r in secret_scan.redact_secrets(docs).orderBy("doc_id").collect()] == [
        (1, "é [SECRET]!", 11), (2, None, 0), (3, "fine", 99)]


def test_url_rules_and_words(spark):
    urls = [None, "no scheme", "http://A.Example.NET/en/x?y", "https://example.net/fr", "http://b.org/fr/1#z", "http://example.com/de/",
            "http://notexample.com/x", "ftp://casino-win.example.com/a", "http://cheappills.example.com", "http://garden.example.com/x"]
    got = [tuple(r)[1:5] for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()]
    assert got == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.net", "/en/x", "example.net/en/", "allow"),
        ("example.net", "/fr", "net/", "block"), ("b.org", "/fr/1", "org/fr/", "allow"), ("example.com", "/de/", "example.com/de/", "block"),
        ("notexample.com", "/x", None, "allow"), ("casino-win.example.com", "/a", None, "block"),
        ("cheappills.example.com", "", None, "block"), ("garden.example.com", "/x", None, "allow")]


def test_rare_words_of_blocked_addresses_count_among_many_others(spark):
    # Made up: 60,000 ordinary words used three times each, and one word seen twice, on blocked hosts only.
    word = F.translate(F.lpad(F.col("id").cast("string"), 5, "0"), "0123456789", "bcdfghjklm")
    pages = spark.range(60_000).select(F.concat(F.lit("http://site.org/"), word).alias("url"))
    pages = pages.unionByName(pages).unionByName(pages)
    rare = [(f"http://{host}/zulu",) for host in ("casino.biz", "poker.biz", "plain.info")] + [("http://plain.info/",)]
    pages = pages.unionByName(spark.createDataFrame(rare, "url string")).withColumn("page_id", F.lit(1))
    got = url_filter.judge_urls(pages, {}).filter("host = 'plain.info'")
    score = {r.path: r.junk_score for r in got.collect()}
    assert score["/zulu"] > score["/"] + 1


@pytest.mark.parametrize("start", [
    '<svg class="logo"/>', "<button-group>", "<button>", "<select>", "<svg><title/></svg>", "<svg><svg></svg>no</svg>",
    "<template>no<template>no</template>no</template>", "<script>no</script>", "<object><p>no</object>",
])
def test_hidden_elements_end_where_they_should(start):
    page = html_tree.Page(f"<header>{start}</header><article><p>One.</p><button>no</button><p>Two.</p></article>")
    assert [text for _, text in page.blocks] == ["One.", "Two."]


def test_main_text_of_unseen_layouts(spark):
    model = html_extraction.fit_page_model(spark, pages=500)
    right = 0
    for seed in range(10_000, 10_200):
        page = html_tree.Page(sample_pages.sample_page(seed))
        kept = html_tree.decode(page, model.probability(page.features()))
        assert all(kept[page.parent[i]] for i in np.flatnonzero(kept))
        want = "\n".join(t for node, t in page.blocks if page.main[node])
        right += html_tree.main_text(page, kept) == want
    assert right >= 150
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<article><h1>A &amp; B</h1><p>one<br> two<p>three</article><footer>no")]
    got = html_extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), model)
    assert {r.page_id: (r.text, r.n_chars) for r in got.collect()} == {1: ("", 0), 2: ("", 0), 3: ("A & B\none two\nthree", 19)}


@pytest.mark.parametrize("scorer,label,recall", [
    (toxicity.score_toxicity, "toxic", 0.6),  # the few hundred toxic texts to learn from hardly cover three languages
    (quality_model.score_quality, "quality", 0.98),
])
def test_held_out_accuracy(spark, data_root, scorer, label, recall):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rows = scorer(docs, labels).join(labels, "doc_id").filter("held_out").select("predicted", label).collect()
    found, flagged = (np.mean([p for p, y in rows if y == value]) for value in (1, 0))
    assert found > recall and flagged < 0.02, (found, flagged)
    right = sum(p == y for p, y in rows) / len(rows)
    assert right > 0.94 and right > max(np.mean([y for _, y in rows]), 1 - np.mean([y for _, y in rows]))
    odd = spark.createDataFrame([(1, None), (None, "x"), (1, "")], "doc_id long, text string")
    got = scorer(odd, labels.limit(0)).collect()
    assert len(got) == 3 and all(0 <= r.score <= 1 for r in got)


def test_packing_fills_windows_and_loses_nothing(spark):
    rng = random.Random(6)
    rows = [(i % 150, " ".join(rng.choices(["the", "cat", "sat"], k=int(rng.expovariate(1 / 600))))) for i in range(200)] + [(None, None)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()
    filled = {}
    for r in got:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048
    assert sum(r.length for r in got) == sum(r.doc_tokens for r in got if r.start == 0)
    assert sum(r.start == 0 for r in got) == len(rows) and sorted(filled) == list(range(len(filled)))
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_window_fill_is_the_best_one():
    rng = random.Random(8)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(rng.randint(1, 5))}
        sums = {max(counts)}
        for length, n in counts.items():
            for _ in range(n - (length == max(counts))):
                sums |= {s + length for s in sums if s + length <= 40}
        fill = packing.fill_window(counts, 40)
        total = sum(n * k for n, k in fill.items())
        assert total <= 40 and all(k <= counts[n] for n, k in fill.items())
        assert packing.padding(total, 40) == min(packing.padding(s, 40) for s in sums)
