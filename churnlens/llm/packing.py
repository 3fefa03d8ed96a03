"""Packing documents into fixed-length training sequences with minimum bin slack.

Documents are tokenised and cut into full windows and one remainder each.  How
the remainders share windows depends only on how many there are of each length,
so the plan is made from that histogram (at most one row per length, whatever
the corpus size): a subset-sum over the remaining lengths, held as the bits of
one integer, finds the multiset that fills a window closest to its capacity,
and the multiset is used for as many windows as the counts allow.  Every piece
then finds its window from its number among the pieces of its length.
"""

from __future__ import annotations

import functools
import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.bpe import BLOCK, byte_characters, read_model
from churnlens.llm.texts import whole_text
from churnlens.session import cut_lineage

CAPACITY = 2048
END_ID = 1


def padding(total: int, capacity: int = CAPACITY) -> int:
    """Padding of a sequence of ``total`` tokens; a power of two stays as it is."""
    return 0 if total & (total - 1) == 0 else capacity - total


def fill_window(counts: dict[int, int], capacity: int = CAPACITY) -> dict[int, int]:
    """The multiset of lengths, the longest one among them, that leaves the least padding."""
    longest = max(counts)
    room = capacity - longest
    reach, steps = 1, []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        steps.append((length, reach))
        take = 1
        while left > 0:
            take = min(take, left)
            reach |= reach << take * length
            left -= take
            take *= 2
        reach &= (1 << room + 1) - 1
        if reach >> room:
            break
    total = room
    if not reach >> room:
        sums = [i for i in range(room) if reach >> i & 1]
        total = min(sums, key=lambda s: (padding(longest + s, capacity), -s))
    used = {longest: 1}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            used[length] = used.get(length, 0) + 1
    return used


def plan_windows(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Rows (length, first number, pieces per window, first window, offset), sorted.

    The pieces of a length are numbered from 0; each row holds from its first
    number up to the next row's.
    """
    left, used, rows, window = dict(counts), dict.fromkeys(counts, 0), [], 0
    while left:
        fill = fill_window(left, capacity)
        times = min(left[n] // k for n, k in fill.items())
        offset = 0
        for length, k in fill.items():
            rows.append((length, used[length], k, window, offset))
            used[length] += times * k
            left[length] -= times * k
            offset += length * k
            if not left[length]:
                del left[length]
        window += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


@functools.lru_cache(maxsize=2)
def fast_encoder(model: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary and splitting of a byte-level BPE tokenizer file.

    Gives the same ids as the file's own library in a third of the time.
    """
    spec = json.loads(model)
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or not spec["pre_tokenizer"]["use_regex"] or spec["normalizer"]:
        raise ValueError("packing needs a byte-level BPE tokenizer without a normalizer")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    of_char = {c: b for b, c in enumerate(byte_characters())}
    return tiktoken.Encoding(
        "byte-level",
        pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
        mergeable_ranks={bytes(of_char[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special},
        special_tokens=special,
    )


# White space of this length is encoded by itself: the splitting pattern would
# look at it again from every one of its characters.
LONG_BLANK = regex.compile(r"\p{White_Space}{256,}")


@functools.lru_cache(maxsize=2)
def _blank_encoder(encoder: tiktoken.Encoding) -> tiktoken.Encoding:
    return tiktoken.Encoding("blank", pat_str=r"\s+", mergeable_ranks=encoder._mergeable_ranks, special_tokens={})


def encode_text(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text.

    A long stretch of white space is one piece for the tokenizer, but for its last
    character, which belongs to what follows.
    """
    ids, begin = [], 0
    for blank in LONG_BLANK.finditer(text):
        end = blank.end() - (blank.end() < len(text))
        ids += _encode_plain(encoder, text[begin : blank.start()])
        ids += _blank_encoder(encoder).encode_ordinary(text[blank.start() : end])
        begin = end
    return ids + _encode_plain(encoder, text[begin:])


def _encode_plain(encoder: tiktoken.Encoding, text: str) -> list[int]:
    return encoder.encode(text, allowed_special="all") if "<|" in text else encoder.encode_ordinary(text)


def _pieces(model: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = fast_encoder(model)
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for begin in range(0, len(batch), BLOCK):
                block, rows = batch[begin : begin + BLOCK], []
                for doc_id, text in zip(block["doc_id"], block["text"]):
                    tokens = encode_text(encoder, text)
                    ids = np.array([*tokens, END_ID], "<u4").tobytes()
                    n = len(tokens) + 1
                    for start in range(0, n, capacity):
                        own = ids[4 * start : 4 * (start + capacity)]
                        length = len(own) // 4
                        rows.append((doc_id, start, length, zlib.crc32(own), n, part, seen[length], own if with_ids else None))
                        seen[length] += 1
                yield pd.DataFrame(
                    rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "part", "number", "ids"]
                ).astype({"doc_id": "Int64"})

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Needs doc_id and text; other columns are ignored.  Returns one row per piece
    of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset and ids (the piece's ids as little-endian unsigned 32-bit integers;
    null without ``with_ids``, which saves storing them).  A document is its
    tokens and an end token, so a null or empty text gives one piece of length
    1; repeated rows are packed once each; an empty table gives an empty result.
    """
    model = read_model(tokenizer_path)
    pieces = cut_lineage(
        docs.select("doc_id", whole_text().alias("text")).mapInPandas(
            _pieces(model, capacity, with_ids),
            "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, part int, number bigint, ids binary",
        )
    )
    counts = cut_lineage(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    plan = plan_windows({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    wide = 1 << 48
    firsts = plan[:, 0] * wide + plan[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = (batch.pop("number") + batch.pop("earlier")).to_numpy()
            length = batch["length"].to_numpy()
            _, first, per_window, window, offset = plan[np.searchsorted(firsts, length * wide + number, "right") - 1].T
            turn = number - first
            yield batch.assign(sequence_id=window + turn // per_window, offset=offset + turn % per_window * length)

    columns = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, ids binary"
    return (
        pieces.join(earlier, ["length", "part"])
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "number", "earlier")
        .mapInPandas(place, f"{columns}, sequence_id bigint, offset bigint")
    )
