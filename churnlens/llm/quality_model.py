"""Text quality by attention-based multiple-instance learning.

Only whole documents are labelled, but quality shows in passages.  Every passage
is encoded by a small network; a gated attention layer, learnt from document
labels alone, weighs the passages; and the weighted mean of their encodings is
scored.  The model has a few hundred parameters and is applied inside tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.labels import is_held_out, labelled_sample
from churnlens.llm.texts import whole_text
from churnlens.session import cut_lineage

# Labelled documents of either class that are learnt from, at most.
PER_CLASS = 1500
PASSAGE_WORDS = 60
GOOD_FROM = 0.3

# Byte classes: 0 lower-case and non-ASCII, 1 capitals, 2 digits, 3 sentence marks, 4 white space, 5 other symbols.
_CLASS = np.full(256, 5, np.uint8)
_CLASS[97:123] = _CLASS[128:] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 3
_CLASS[[32, *range(9, 14)]] = 4
N_FEATURES = 12


def encode_passages(text: str) -> np.ndarray:
    """One row of features per passage of up to PASSAGE_WORDS words; one row of zeros without words."""
    words = text.split()
    if not words:
        return np.zeros((1, N_FEATURES), np.float32)
    total = len(words)
    parts = [words[i : i + PASSAGE_WORDS] for i in range(0, total, PASSAGE_WORDS)]
    joined = [" ".join(p).encode("utf-8", "replace") for p in parts]
    sizes = np.array([len(j) for j in joined])
    raw = _CLASS[np.frombuffer(b"".join(joined), np.uint8)].astype(np.int64)
    classes = np.bincount(raw + 6 * np.repeat(np.arange(len(parts)), sizes), minlength=6 * len(parts)).reshape(-1, 6)
    counts = np.array([len(p) for p in parts], float)
    distinct = np.array([len(set(p)) for p in parts], float)
    twice = np.array([sum(a == b for a, b in zip(p, p[1:])) for p in parts], float)
    return np.column_stack(
        [
            classes / sizes[:, None],
            sizes / counts / 10,
            distinct / counts,
            twice / counts,
            np.full(len(parts), len(set(words)) / total),
            np.log1p(counts) / 4,
            np.full(len(parts), np.log1p(total) / 10),
        ]
    ).astype(np.float32)


class AttentionModel:
    """Passage encoder, gated attention and a logistic score of the weighted mean."""

    def __init__(self, width: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        self.weights = {
            "encode": draw(N_FEATURES + 1, width), "see": draw(width, width), "gate": draw(width, width),
            "weigh": draw(width, 1)[:, 0], "score": draw(width, 1)[:, 0], "bias": np.zeros(1),
        }
        self.mean, self.spread = np.zeros(N_FEATURES), np.ones(N_FEATURES)

    def _forward(self, x: np.ndarray, starts: np.ndarray, of: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.c_[np.clip((x - self.mean) / self.spread, -6, 6), np.ones(len(x))]
        h = np.tanh(x @ w["encode"])
        see, gate = np.tanh(h @ w["see"]), 1 / (1 + np.exp(-h @ w["gate"]))
        a = (see * gate) @ w["weigh"]
        a = np.exp(a - np.maximum.reduceat(a, starts)[of])
        a /= np.add.reduceat(a, starts)[of]
        z = np.add.reduceat(h * a[:, None], starts)
        p = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["bias"][0], -30, 30)))
        return {"x": x, "h": h, "see": see, "gate": gate, "a": a, "z": z, "p": p}

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        """The probability of good quality for each document's passages."""
        starts, of = _bounds(bags)
        return self._forward(np.concatenate(bags), starts, of)["p"]

    def _gradient(self, bags: list[np.ndarray], y: np.ndarray) -> dict[str, np.ndarray]:
        starts, of = _bounds(bags)
        f, w = self._forward(np.concatenate(bags), starts, of), self.weights
        error = (f["p"] - y) / len(y)
        dz = error[:, None] * w["score"]
        da = (dz[of] * f["h"]).sum(axis=1)
        ds = f["a"] * (da - np.add.reduceat(f["a"] * da, starts)[of])
        dsee = ds[:, None] * w["weigh"] * f["gate"] * (1 - f["see"] ** 2)
        dgate = ds[:, None] * w["weigh"] * f["see"] * f["gate"] * (1 - f["gate"])
        dh = dz[of] * f["a"][:, None] + dsee @ w["see"].T + dgate @ w["gate"].T
        return {
            "encode": f["x"].T @ (dh * (1 - f["h"] ** 2)), "see": f["h"].T @ dsee, "gate": f["h"].T @ dgate,
            "weigh": (f["see"] * f["gate"]).T @ ds, "score": f["z"].T @ error, "bias": error.sum(keepdims=True),
        }

    def fit(self, bags: list[np.ndarray], y: np.ndarray, good_share: float, epochs: int = 60, rate: float = 0.01) -> None:
        """Adam over small batches; then move the bias from the sample's to the true share of good documents."""
        rows, rng = np.concatenate(bags), np.random.default_rng(1)
        self.mean, self.spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second, step = {k: np.zeros_like(v) for k, v in self.weights.items()}, 0
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for begin in range(0, len(order), 64):
                pick, step = order[begin : begin + 64], step + 1
                for k, g in self._gradient([bags[i] for i in pick], y[pick]).items():
                    g = g + 1e-4 * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = self.weights[k] - rate * (1 - epoch / epochs) * move
        self.weights["bias"] = self.weights["bias"] + np.log(good_share / (1 - good_share)) - np.log(y.mean() / (1 - y.mean()))


def _bounds(bags: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(b) for b in bags])
    return np.r_[0, np.cumsum(sizes)[:-1]], np.repeat(np.arange(len(bags)), sizes)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> AttentionModel:
    """Learn from at most ``per_class`` documents of good and as many of bad quality."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = [encode_passages(t).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"x": x, "label": batch["label"]})

    sample = labelled_sample(docs, labels, "quality", per_class).mapInPandas(encode, "x binary, label int")
    rows = cut_lineage(sample).orderBy("x", "label").collect()
    bags = [np.frombuffer(r["x"], np.float32).reshape(-1, N_FEATURES) for r in rows]
    y, model = np.array([r["label"] for r in rows], float), AttentionModel()
    if len(set(y)) == 2:
        share = labels.filter(~is_held_out() & F.col("quality").isin(0, 1)).agg(F.avg("quality")).first()[0]
        model.fit(bags, y, share)
    else:  # nothing to tell apart
        model.weights["score"], model.weights["bias"] = np.zeros(16), np.array([-5.0 if len(y) and not y[0] else 5.0])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """Return doc_id, held_out, score and predicted for every document.

    Needs doc_id and text; labels has doc_id and quality (0 or 1).  ``score`` is
    the probability of good quality and ``predicted`` is 1 from 0.3, which keeps
    doubtful documents.  Null texts count as empty.  With labels of one class
    only, or none, every document gets the same score.
    """
    model = fit_quality(docs, labels, per_class)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [texts[i : i + 256] for i in range(0, len(texts), 256)]
        return pd.Series(np.concatenate([model.score([encode_passages(t) for t in p]) for p in parts]) if parts else [], dtype="float64")

    return docs.select("doc_id", is_held_out().alias("held_out"), score(whole_text()).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int")
    )
