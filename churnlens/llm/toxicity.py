"""Toxicity by compression distance.

A window of text compresses better with a dictionary of text like it.  One
Zstandard dictionary holds ordinary text; the other puts toxic expressions,
learnt from labelled documents, before the same ordinary text.  The bytes that
the second saves over the first measure how toxic a window is, and word stems
count even in forms never seen before.  How many windows save how much is turned
into a probability by thresholds calibrated on labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.labels import is_held_out, labelled_sample
from churnlens.llm.texts import whole_text
from churnlens.session import cut_lineage

# Labelled documents of either class that are learnt from, at most.
PER_CLASS = 2000
WINDOW_BYTES = 96
OVERLAP = 20
# Size of the dictionaries' ordinary text, and of the stretches that it is made of.
ORDINARY_BYTES = 24_000
STRETCH = 240
EXPRESSIONS = 600
# Least evidence for an expression: times seen in different company; the nats by
# which those make a text likelier to be toxic; and their share of the strongest
# expression's, which keeps out rare words that a few edited copies repeat.
LEAST_SEEN = 4
LEAST_EVIDENCE = 9.0
LEAST_SHARE = 0.02
_STEMS = (4, 5, 6, 8)
_WORD = re.compile(r"[^\W\d_]+")
_THRESHOLDS = (2, 3, 4, 6)


def _stems(word: str) -> list[str]:
    return [word[:n] for n in _STEMS if n < len(word)] + [word + " "]


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stems of toxic texts once per neighbouring words, so that copies add nothing; of others in total."""
    for batch in batches:
        toxic, ordinary = set(), Counter()
        for text, label in zip(batch["text"], batch["label"]):
            words = _WORD.findall(text.lower())
            if label:
                for before, word, after in zip(["", *words], words, [*words[1:], ""]):
                    toxic.update((stem, f"{before} {after}") for stem in _stems(word))
            else:
                for word, n in Counter(words).items():
                    for stem in _stems(word):
                        ordinary[stem] += n
        rows = [(s, c, 0) for s, c in toxic] + [(s, "", n) for s, n in ordinary.items()]
        yield pd.DataFrame(rows, columns=["stem", "company", "ordinary"])


def toxic_expressions(sample: DataFrame) -> list[str]:
    """The word stems and words that toxic texts use far more than others, weakest first."""
    counts = sample.repartition(8).mapInPandas(_count_stems, "stem string, company string, ordinary bigint")
    counts = cut_lineage(
        counts.groupBy("stem", "company", (F.col("ordinary") == 0).alias("toxic"))
        .agg(F.sum("ordinary").alias("ordinary"))
        .groupBy("stem")
        .agg(F.sum(F.col("toxic").cast("int")).alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    # A word counts once under its full form, so full forms give the totals.
    a, b = counts.filter(F.col("stem").endswith(" ")).agg(F.sum("toxic"), F.sum("ordinary")).first()
    if not a or not b:
        return []
    likelier = F.log((F.col("toxic") / a) / ((F.col("ordinary") + 0.5) / b))
    strong = counts.withColumn("evidence", F.col("toxic") * likelier).filter(
        (F.col("toxic") >= LEAST_SEEN) & (likelier > 2) & (F.col("evidence") >= LEAST_EVIDENCE)
    )
    top = strong.orderBy(F.desc("evidence"), "stem").limit(EXPRESSIONS).collect()
    return [r["stem"].strip() for r in reversed(top) if r["evidence"] >= LEAST_SHARE * top[0]["evidence"]]


def ordinary_text(sample: DataFrame) -> str:
    """Stretches from anywhere in texts that are not toxic, as many as fill a dictionary."""
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - STRETCH, F.lit(0)) + 1) + 1
    stretches = sample.filter("label = 0").select(F.substring("text", start.cast("int"), F.lit(STRETCH)).alias("text"))
    chosen = stretches.orderBy(F.xxhash64("text"), "text").limit(2 * ORDINARY_BYTES // STRETCH).collect()
    return " ".join(" ".join(r["text"].lower().split()) for r in chosen)[:ORDINARY_BYTES]


class CompressionModel:
    """Two dictionaries and the calibration of what one saves over the other."""

    def __init__(self, ordinary: str, expressions: list[str]):
        self.contents = [(text + ordinary).encode() for text in ("", " " + " ".join(expressions) + " ")]
        self.mean, self.spread = np.zeros(len(_THRESHOLDS) + 2), np.ones(len(_THRESHOLDS) + 2)
        self.weights = np.zeros(len(self.mean) + 1)
        self._compressors = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": None}

    def _ready(self) -> list[zstandard.ZstdCompressor]:
        if self._compressors is None:
            made = []
            for content in self.contents:
                parameters = zstandard.ZstdCompressionParameters(
                    window_log=16, hash_log=15, chain_log=16, search_log=4, min_match=4, target_length=64,
                    strategy=zstandard.STRATEGY_LAZY2, write_content_size=False, write_dict_id=False,
                )
                dictionary = zstandard.ZstdCompressionDict(content or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                dictionary.precompute_compress(compression_params=parameters)
                made.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters))
            self._compressors = made
        return self._compressors

    def savings(self, text: str) -> np.ndarray:
        """Bytes that the toxic dictionary saves in each window of the text."""
        ordinary, toxic = self._ready()
        raw = " ".join(text.lower().split()).encode("utf-8", "replace")
        windows = [raw[i : i + WINDOW_BYTES] for i in range(0, max(1, len(raw) - OVERLAP), WINDOW_BYTES - OVERLAP)]
        return np.array([len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows])

    def features(self, text: str) -> np.ndarray:
        saved = self.savings(text)
        over = [np.log1p(np.count_nonzero(saved >= t)) for t in _THRESHOLDS]
        return np.array([*over, min(saved.max(), 12), np.log1p(len(saved))])

    def calibrate(self, x: np.ndarray, y: np.ndarray, toxic_share: float) -> None:
        """Fit a logistic model of the features by Newton's method, with a small penalty.

        ``toxic_share`` is that of all labelled documents; the sample holds more.
        """
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = np.c_[(x - self.mean) / self.spread, np.ones(len(x))]
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(x.shape[1])
            self.weights = self.weights - np.linalg.solve(hessian, x.T @ (p - y) + 0.5 * self.weights)
        self.weights[-1] += np.log(toxic_share / (1 - toxic_share)) - np.log(y.mean() / (1 - y.mean()))

    def score(self, x: np.ndarray) -> np.ndarray:
        z = np.c_[(x - self.mean) / self.spread, np.ones(len(x))] @ self.weights
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> CompressionModel:
    """Learn dictionaries and thresholds from at most ``per_class`` toxic and as many other documents."""
    sample = cut_lineage(labelled_sample(docs, labels, "toxic", per_class))
    model = CompressionModel(ordinary_text(sample), toxic_expressions(sample))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"x": [model.features(t).tolist() for t in batch["text"]], "label": batch["label"]})

    rows = sample.repartition(8).mapInPandas(measure, "x array<double>, label int").collect()
    if len({r["label"] for r in rows}) == 2:
        share = labels.filter(~is_held_out() & F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
        model.calibrate(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows], float), share)
    else:  # nothing to tell apart
        model.weights[-1] = 5.0 if rows and rows[0]["label"] else -5.0
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """Return doc_id, held_out, score and predicted for every document.

    Needs doc_id and text; labels has doc_id and toxic (0 or 1).  ``score`` is
    the probability that a document is toxic and ``predicted`` is 1 from 0.5.
    Null texts count as empty.  With labels of one class only, or none, every
    document gets the same score.
    """
    model = fit_toxicity(docs, labels, per_class)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([model.features(t) for t in texts])) if len(texts) else [], dtype="float64")

    return docs.select("doc_id", is_held_out().alias("held_out"), score(whole_text()).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
