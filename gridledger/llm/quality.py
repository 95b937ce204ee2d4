"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the document's label is known.
Each passage is encoded, a gated attention network decides how much it counts,
and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.sinks.workspace import checkpoint_root

PASSAGE_WORDS = 64
LABELLED = 3_000
ENCODING = 16
STEPS = 200
RATE = 0.03
DECAY = 1e-3
SEED = 11

UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
STOPS = b".,;:?'\"()-"
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in STOPS)
MEASURES = 12


def measure(words: list[bytes]) -> list[float]:
    """One passage in numbers: how its words, signs and repeats are distributed."""
    joined = b" ".join(words)
    count, size = len(words), max(1, len(joined))

    def share(signs: bytes) -> float:
        return (len(joined) - len(joined.translate(None, signs))) / size

    repeats = sum(map(eq, words, words[1:])) / count if count else 0.0
    return [
        size / max(1, count) / 10, len(set(words)) / max(1, count), repeats,
        share(UPPER), share(DIGITS), share(STOPS), share(MARKS), share(b"!"), share(b"|"),
        len(zlib.compress(joined, 1)) / (size + 20), max(map(len, words), default=0) ** 0.5 / 10, count / PASSAGE_WORDS,
    ]


def passages(text: str | None) -> list[list[float]]:
    """The measures of all passages of a text, in order; an empty text is one empty passage."""
    words = (text or "").encode("utf-8", "replace").split()
    return [measure(words[i : i + PASSAGE_WORDS]) for i in range(0, max(1, len(words)), PASSAGE_WORDS)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder, gated attention and scorer, with the scaling of the measures."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags that begin at rows ``starts`` of ``x``, with all steps on the way."""
        w = self.weights
        sizes = np.diff([*starts, len(x)])
        encoded = np.tanh(x @ w["encode"] + w["encode_0"])
        content, gate = np.tanh(encoded @ w["content"]), _sigmoid(encoded @ w["gate"])
        raw = (content * gate) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
        bags = np.add.reduceat(attention[:, None] * encoded, starts)
        return dict(
            sizes=sizes, encoded=encoded, content=content, gate=gate, attention=attention, bags=bags,
            score=_sigmoid(bags @ w["score"] + w["score_0"]),
        )

    def predict(self, documents: list[list[list[float]]]) -> np.ndarray:
        starts = np.cumsum([0, *map(len, documents)])[:-1]
        x = (np.array([p for d in documents for p in d]) - self.mean) / self.spread
        return self.forward(x, starts)["score"]

    def gradients(self, x: np.ndarray, starts: np.ndarray, good: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, for every weight."""
        w, f = self.weights, self.forward(x, starts)
        error = (f["score"] - good) / len(good)
        d_bags = np.repeat(error, f["sizes"])[:, None] * w["score"]
        pull = (d_bags * f["encoded"]).sum(axis=1)
        centred = pull - np.repeat(np.add.reduceat(f["attention"] * pull, starts), f["sizes"])
        d_raw = (f["attention"] * centred)[:, None] * w["attend"]
        d_content = d_raw * f["gate"] * (1 - f["content"] ** 2)
        d_gate = d_raw * f["content"] * f["gate"] * (1 - f["gate"])
        d_encoded = f["attention"][:, None] * d_bags + d_content @ w["content"].T + d_gate @ w["gate"].T
        d_encoded *= 1 - f["encoded"] ** 2
        return dict(
            encode=x.T @ d_encoded, encode_0=d_encoded.sum(axis=0),
            content=f["encoded"].T @ d_content, gate=f["encoded"].T @ d_gate,
            attend=(f["content"] * f["gate"]).T @ (f["attention"] * centred),
            score=f["bags"].T @ error, score_0=error.sum(),
        )


def fit(documents: list[np.ndarray], good: np.ndarray, steps: int = STEPS, seed: int = SEED) -> AttentionModel:
    """Train on bags of passage measures and their labels with Adam; the same input gives the same model.

    Without any bag the model knows nothing and scores every text 0.5.
    """
    draw = np.random.default_rng(seed)
    x = np.concatenate([np.empty((0, MEASURES)), *documents])
    starts = np.cumsum([0, *map(len, documents)])[:-1]
    shapes = dict(
        encode=(MEASURES, ENCODING), encode_0=(ENCODING,), content=(ENCODING, ENCODING), gate=(ENCODING, ENCODING),
        attend=(ENCODING,), score=(ENCODING,), score_0=(),
    )
    weights = {k: draw.normal(0, 0.3, s) if s and not k.endswith("_0") else np.zeros(s) for k, s in shapes.items()}
    if not documents:
        return AttentionModel(np.zeros(MEASURES), np.ones(MEASURES), {k: np.zeros(s) for k, s in shapes.items()})
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + 1e-3, weights)
    x = (x - model.mean) / model.spread
    slow, fast = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        for k, g in model.gradients(x, starts, good).items():
            g = g + DECAY * weights[k] * (not k.endswith("_0"))
            slow[k] = 0.9 * slow[k] + 0.1 * g
            fast[k] = 0.99 * fast[k] + 0.01 * g * g
            weights[k] = weights[k] - RATE * (slow[k] / (1 - 0.9**step)) / (np.sqrt(fast[k] / (1 - 0.99**step)) + 1e-8)
    return model


def learn_quality(documents: DataFrame, labels: DataFrame, most_labelled: int = LABELLED) -> AttentionModel:
    """Fit a model to ``labels`` ``(doc_id, quality)``, 1 for good documents.

    Up to ``most_labelled`` labelled documents are used, chosen by the hash of
    their id; only their passage measures reach the driver. Labels other than
    0 and 1 are ignored. With no labels at all there is nothing to learn, and
    every text scores 0.5.
    """
    checkpoint_root(documents.sparkSession)
    chosen = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
        .withColumn("order", F.xxhash64("doc_id")).orderBy("order", "doc_id").limit(most_labelled)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([passages(t) for t in batch.column(2).to_pylist()], pa.list_(pa.list_(pa.float64())))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), rows], ["order", "quality", "passages"])

    # The sample's size is bounded by its limit, so it may be sent to every executor.
    labelled = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("order", "quality", "text")
    rows = labelled.mapInArrow(run, "order long, quality int, passages array<array<double>>").toArrow().sort_by("order")
    lists = rows["passages"].combine_chunks()
    measures = lists.flatten().flatten().to_numpy(zero_copy_only=False).reshape(-1, MEASURES)
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    documents_measured = np.split(measures, ends[:-1]) if len(rows) else []
    return fit(documents_measured, rows["quality"].to_numpy().astype(float))


def quality(text: Column | str, model: AttentionModel) -> Column:
    """The probability that a text is good. A NULL text is an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        # A few documents at a time bound memory when texts are very long.
        groups = [texts.iloc[i : i + 100] for i in range(0, len(texts), 100)]
        return pd.Series(np.concatenate([model.predict([passages(t) for t in g]) for g in groups] or [np.empty(0)]))

    return score(text)
