"""Outputs of the corpus jobs and of each pipeline stage, against plain Python on small tables."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from churnlens.llm import jobs

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, digest int"


def tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def documents(spark, texts):
    """Made-up documents; two columns have names that the operators use themselves."""
    rows = [(i, t, "en", "web", None if t is None else len(t), "x", 1) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 7))) for _ in range(n))


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_secret_and_token_digests(spark, scratch):
    access, run = "AKIA" + "Q7" * 9, "0af3" * 7  # made up for the test
    texts = [(1, f"é password = hunter22 {access}"), (2, None), (2, ""), (3, f"{run} token:abc"), (None, f"secret={run}")]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    got = {(r.doc_id, r.spans): r for r in jobs.secret_spans(spark, scratch).collect()}
    spans = {1: f"assign:2:21,access:22:{22 + len(access)}", 2: "", 3: "hex:0:28", None: "assign:0:35,hex:7:35"}
    assert set(got) == set(spans.items())
    assert all(r.base_sha256 == sha(r.spans.encode()) for r in got.values())
    assert [(got[i, s].n_assign, got[i, s].n_access, got[i, s].n_hex) for i, s in spans.items()] == [
        (1, 1, 0), (0, 0, 0), (0, 0, 1), (1, 0, 1)]

    words = tokenizer("word_bpe_49k.json")
    want = []
    for i, text in texts:
        ids = words.encode(text or "", add_special_tokens=False).ids
        decoded = words.decode(ids, skip_special_tokens=False)
        want.append((i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded.encode())))
    assert sorted(map(tuple, jobs.token_digests(spark, scratch).collect()), key=str) == sorted(want, key=str)


def test_each_stage_on_its_own_input(spark):
    stages = dict(corpus_pipeline.STAGES)

    def run(stage, texts):
        docs = documents(spark, texts)
        out = stages[stage](spark, docs, "")
        assert out.schema.names == docs.schema.names
        return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)

    good = [(i, prose(i)) for i in range(6)]
    assert run("quality rules", [*good, (7, "too short"), (8, None), (9, ""), (10, "a b c d e " * 9)]) == good
    copies = [(1, good[1][1]), (5, good[1][1]), (5, good[1][1]), (3, None), (4, ""), (6, "other")]
    assert run("exact dedup", copies) == sorted([(5, good[1][1]), (4, ""), (6, "other")], key=str)
    edited = good[2][1].split()
    edited[30] = "changed"
    assert run("near dedup", [*good, (20, " ".join(edited)), (21, good[3][1])]) == good
    assert run("secret scans", [(1, "password: hunter22 ok"), (2, None), (3, "fine")]) == [  # made up for the test
        (1, "[SECRET] ok"), (2, None), (3, "fine")]

    texts = [*good, (7, None), (8, prose(8, 3000))]
    ids = {i: [*tokenizer("byte_bpe_50k.json").encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts}
    pieces = {}
    for r in stages["packing"](spark, documents(spark, texts), "").collect():
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    assert {i: [x for _, own in sorted(p) for x in own] for i, p in pieces.items()} == ids


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_accept_an_empty_table(spark, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, documents(spark, [(1, "x")]).limit(0), "").count() == 0
