import os
import random

import pytest

from churnlens.llm import bpe, packing

PARTS = [
    "a", "the", "th", "er", "ing", "'s", "'re", "'", "_", "-", "!!", "=", "1", "23", "é", "É", "ß", "µ", "ª", "·", "İ",
    " ", "  ", "\n", "\t", "\xa0", "x" * 7, "中", "Σ", "σς", "ﬁ", "²", "½", "́", "é", "\x1c", "\x85", "\0",
    "<|endoftext|>", "<|", "😀",
]


def texts(n: int, latin: bool = False):
    """Made-up texts that mix scripts, marks and special strings."""
    rng = random.Random(7)
    for _ in range(n):
        parts = rng.sample(PARTS[:27] if latin else PARTS, rng.randint(2, 27))
        if rng.random() < 0.3:
            parts = [p for p in parts if p.strip()] or ["a"]
        yield "".join(rng.choices(parts, k=rng.randint(0, 150)))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("latin", [True, False])
def test_tree_concatenation_equals_direct_encoding(name, latin):
    encoder = bpe.TextEncoder(bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], name)))
    for text in texts(1500, latin):
        direct = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text, piece=16).tolist() == direct, text
        assert encoder.encode(text).tolist() == direct, text
        assert encoder.decode(encoder.encode(text)) == encoder.tokenizer.decode(direct, skip_special_tokens=False)


def test_fast_encoder_for_packing_gives_the_files_ids():
    model = bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer, fast = bpe.load_tokenizer(model), packing.fast_encoder(model)
    for text in texts(1500):
        assert fast.encode(text, allowed_special="all") == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_every_row_comes_back_encoded(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "The the", "x")], "doc_id long, text string, ids string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = {(r.doc_id, r.decoded, len(r.ids)) for r in bpe.encode_and_decode(docs, path).collect()}
    assert rows == {(1, "", 0), (None, "the</w> the</w>", 8)}
    assert bpe.encode_and_decode(docs.limit(0), path).count() == 0
