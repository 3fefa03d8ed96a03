"""Byte-pair encoding of whole texts by tree concatenation, and decoding.

A long text is halved until the pieces are short, all pieces are encoded on
their own, and the pieces are joined again up the tree.  Around each join a
window is encoded anew and grown until it agrees with the encodings on both
sides: a token that two encodings share, at the same place, splits the text
there, and what follows it in one of them follows it in the other.  The result
equals encoding the text in one go, while no call sees more than a short text.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from churnlens.llm.texts import whole_text

# Longest text that is encoded in one call.
PIECE_CHARS = 4096
# First window on either side of a join.
WINDOW_CHARS = 32
# Texts held at once by a task.
BLOCK = 256


def read_model(path: str) -> str:
    """The tokenizer file's content, which travels to the executors with the task."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(model: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Tokens:
    """Token ids of a piece of text, with the places where each starts and ends."""

    def __init__(self, ids, spans):
        self.ids = np.array(ids, np.uint32)
        self.spans = np.array(spans, np.int64).reshape(-1, 2)

    def part(self, begin: int, end: int | None = None) -> Tokens:
        out = Tokens([], [])
        out.ids, out.spans = self.ids[begin:end], self.spans[begin:end]
        return out

    def __add__(self, other: Tokens) -> Tokens:
        out = Tokens([], [])
        out.ids, out.spans = np.r_[self.ids, other.ids], np.r_[self.spans, other.spans]
        return out


def _shared(a: Tokens, b: Tokens, low: int, high: int) -> tuple[int, int] | None:
    """Indexes of a token that a and b share within (low, high), by id and place."""
    known = {(i, s, e): k for k, (i, (s, e)) in enumerate(zip(a.ids.tolist(), a.spans.tolist())) if low < s and e < high}
    for k, (i, (s, e)) in enumerate(zip(b.ids.tolist(), b.spans.tolist())):
        if (i, s, e) in known:
            return known[i, s, e], k
    return None


def _near(tokens: Tokens, low: int, high: int) -> tuple[int, Tokens]:
    """The tokens that lie in [low, high], and how many come before them."""
    first = int(np.searchsorted(tokens.spans[:, 0], low))
    return first, tokens.part(first, int(np.searchsorted(tokens.spans[:, 1], high, "right")))


class LibraryEncoder:
    """Encodes with the tokenizer itself; places count characters."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}

    measure = staticmethod(len)

    def batch(self, texts: list[str]) -> list[Tokens]:
        return [Tokens(e.ids, e.offsets) for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]


class WordEncoder:
    """The same ids in a quarter of the time, for tokenizers that lower-case words and mark their ends.

    Handles texts in Latin letters.  A zero byte stands for the end mark, so the
    merges of a byte-level encoder are those of the file.  Places count the
    bytes outside white space.
    """

    special: dict[str, int] = {}
    _WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
    _OTHER = re.compile("[^\x01-\x1b -\x7f\xa0-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]|<[|]")

    def __init__(self, model: str):
        spec = json.loads(model)
        special = {t["content"] for t in spec["added_tokens"]}
        of_char = {c: b for b, c in enumerate(byte_characters())}
        ranks = {}
        for token, i in spec["model"]["vocab"].items():
            if token not in special:
                word = token.removesuffix("</w>")
                ranks[bytes(of_char[c] for c in word) + b"\0" * (word != token)] = i
        self.encoding = tiktoken.Encoding("words", pat_str="[^\0]+\0", mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for word, i in ranks.items():
            self.sizes[i] = len(word) - word.endswith(b"\0")

    @staticmethod
    def fits(model: str) -> bool:
        spec = json.loads(model)
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        return kinds == ["NFC", "Replace", "Lowercase"] and spec["model"]["end_of_word_suffix"] == "</w>"

    def handles(self, text: str) -> bool:
        return not self._OTHER.search(text)

    def ids(self, text: str) -> list[int]:
        words = self._WORDS.findall(unicodedata.normalize("NFC", text).lower())
        return self.encoding.encode_ordinary("\0".join([*words, ""]))

    def measure(self, text: str) -> int:
        return len("".join(unicodedata.normalize("NFC", text).lower().split()).encode())

    def batch(self, texts: list[str]) -> list[Tokens]:
        out = []
        for text in texts:
            ids = np.array(self.ids(text), np.int64)
            ends = np.cumsum(self.sizes[ids])
            out.append(Tokens(ids, np.c_[ends - self.sizes[ids], ends]))
        return out


def byte_characters() -> list[str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, others from character 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def encode_tree(encoder, text: str, piece: int = PIECE_CHARS, window: int = WINDOW_CHARS) -> np.ndarray:
    """Token ids of a text of any length, exactly as encoding it in one go gives them."""
    out, begin = [np.zeros(0, np.uint32)], 0
    # The strings of special tokens stand alone, so no join may cut them.
    for m in re.finditer("|".join(map(re.escape, encoder.special)) or "(?!)", text):
        out += [_encode_plain(encoder, text[begin : m.start()], piece, window), [encoder.special[m[0]]]]
        begin = m.end()
    return np.concatenate([*out, _encode_plain(encoder, text[begin:], piece, window)]).astype("<u4")


def _encode_plain(encoder, text: str, piece: int, window: int) -> np.ndarray:
    if not text:
        return np.zeros(0, np.uint32)
    bounds = [0, len(text)]
    while max(np.diff(bounds)) > piece:
        bounds = sorted({*bounds, *((a + b) // 2 for a, b in zip(bounds, bounds[1:]) if b - a > piece)})
    parts, place = [], 0
    texts = [text[a:b] for a, b in zip(bounds, bounds[1:])]
    for begin, own, tokens in zip(bounds, texts, encoder.batch(texts)):
        tokens.spans += place
        parts.append((begin, begin + len(own), place, tokens))
        place += encoder.measure(own)
    while len(parts) > 1:
        joined = [_join(encoder, text, *pair, window) for pair in zip(parts[::2], parts[1::2])]
        parts = joined + parts[len(joined) * 2 :]
    return parts[0][3].ids


def _join(encoder, text: str, left, right, window: int):
    """Join two neighbours (begin, end, place of begin, tokens)."""
    (begin, at, first, a), (_, end, middle, b) = left, right
    while True:
        low, high = max(begin, at - window), min(end, at + window)
        start, stop = middle - encoder.measure(text[low:at]), middle + encoder.measure(text[at:high])
        (again,) = encoder.batch([text[low:high]])
        again.spans += start
        if low == begin and high == end:
            return begin, end, first, again
        before = after = None
        if low > begin:
            skipped, tail = _near(a, start, middle)
            before = _shared(tail, again, start, middle)
        if high < end:
            passed, head = _near(b, middle, stop)
            after = _shared(head, again, middle, stop)
        if (low == begin or before) and (high == end or after):
            head_ids = a.part(0, skipped + before[0]) if before else a.part(0, 0)
            tail_ids = b.part(passed + after[0]) if after else b.part(0, 0)
            return begin, end, first, head_ids + again.part(before[1] if before else 0, after[1] if after else None) + tail_ids
        window *= 2


class TextEncoder:
    """Encodes whole texts with the fastest encoder that handles them, long ones by tree concatenation."""

    def __init__(self, model: str):
        self.tokenizer = load_tokenizer(model)
        self.library = LibraryEncoder(self.tokenizer)
        self.words = WordEncoder(model) if WordEncoder.fits(model) else None
        self.names = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.plain_names = json.loads(model)["decoder"] is None

    def encode(self, text: str, piece: int = PIECE_CHARS) -> np.ndarray:
        encoder = self.words if self.words and self.words.handles(text) else self.library
        if len(text) > piece:
            return encode_tree(encoder, text, piece)
        if encoder is self.words:
            return np.array(encoder.ids(text), "<u4")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        if self.plain_names:  # without a decoder, a text is its tokens' names
            return " ".join([self.names[i] for i in ids.tolist()])
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


@functools.lru_cache(maxsize=2)
def worker_encoder(model: str) -> TextEncoder:
    """The encoder of this Python worker; Spark's tasks are the parallelism, so it uses no threads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(model)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode every whole text and decode it again: doc_id, ids (binary), decoded.

    ``ids`` holds little-endian unsigned 32-bit integers.  Null texts count as
    empty and give no ids; every input row gives one row.  Columns other than
    doc_id and text are ignored.
    """
    model = read_model(tokenizer_path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(model)
        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                block = batch[begin : begin + BLOCK]
                ids = [encoder.encode(t) for t in block.pop("text")]
                yield block.assign(ids=[i.tobytes() for i in ids], decoded=[encoder.decode(i) for i in ids])

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(run, "doc_id bigint, ids binary, decoded string")
