"""Language of a text by a small convolutional network over its bytes.

Filters of several widths slide over embedded bytes; each filter's largest
response feeds a softmax over the languages.  The network is trained in numpy on
a bounded sample of labelled windows and then applied to every window of every
text, in batches; a text's windows vote with their log probabilities.

Results for unusual input: a null text, or one without a letter, is ``und`` with
score 0; rows without a label do not train; without any labelled text every
row is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window, functions as F

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
# Labelled windows per language that the network learns from, at most.
TRAINING_WINDOWS = 3000
# Parts in which a language's windows are ranked before they are ranked together.
BUCKETS = 32
_LETTER = regex.compile(r"\p{L}")


class Network:
    """Byte embeddings, convolutions of several widths, max pooling and a softmax."""

    def __init__(self, languages: list[str], embedding: int = 8, filters: int = 24, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {"bytes": rng.normal(0, 0.5, (256, embedding)),
                        "out": rng.normal(0, 0.1, (filters * len(WIDTHS), len(languages))),
                        "bias": np.zeros(len(languages))}
        for w in WIDTHS:
            self.weights[f"filters{w}"] = rng.normal(0, (w * embedding) ** -0.5, (w * embedding, filters))
            self.weights[f"bias{w}"] = np.zeros(filters)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _forward(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        embedded = self.weights["bytes"][windows]
        pooled, kept = [], []
        for w in WIDTHS:
            n = windows.shape[1] - w + 1
            slices = np.concatenate([embedded[:, k:k + n] for k in range(w)], axis=2)
            response = slices @ self.weights[f"filters{w}"]
            top = response.argmax(axis=1)
            pooled.append(np.take_along_axis(response, top[:, None], 1)[:, 0] + self.weights[f"bias{w}"])
            kept.append((slices, top))
        features = np.maximum(np.concatenate(pooled, axis=1), 0)
        scores = features @ self.weights["out"] + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True)), features, kept

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Log probability of each language for each window of bytes."""
        return np.concatenate([self._forward(windows[k:k + 128])[0] for k in range(0, len(windows), 128)])

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        logs, features, kept = self._forward(windows)
        error = np.exp(logs)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        found = {"out": features.T @ error, "bias": error.sum(axis=0),
                 "bytes": np.zeros_like(self.weights["bytes"])}
        back = np.split((error @ self.weights["out"].T) * (features > 0), len(WIDTHS), axis=1)
        rows = np.arange(len(labels))[:, None]
        for w, (slices, top), slope in zip(WIDTHS, kept, back):
            # Only the position with a filter's largest response learns.
            best = slices[rows, top]
            found[f"filters{w}"] = np.einsum("bfe,bf->ef", best, slope)
            found[f"bias{w}"] = slope.sum(axis=0)
            inner = slope[:, :, None] * self.weights[f"filters{w}"].T
            for k, part in enumerate(np.split(inner, w, axis=2)):
                np.add.at(found["bytes"], windows[rows, top + k], part)
        return found

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.004,
              seed: int = 7) -> None:
        """Adam on batches of 64 windows."""
        rng, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(max(epochs, -(-300 * 64 // len(labels)))):
            order = rng.permutation(len(labels))
            for batch in np.array_split(order, -(-len(order) // 64)):
                step += 1
                for k, g in self._gradients(windows[batch], labels[batch]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)


def windows_of(text: str) -> np.ndarray:
    """All windows of a text's bytes, the last one filled up with zeros."""
    data = text.encode()
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def first_windows(windows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows of each ``language`` whose ``piece`` has the smallest hash.

    Each bucket of a language is cut to ``n`` rows first, so that no task receives a whole language.
    """
    place = F.xxhash64("piece")
    windows = windows.withColumn("bucket", F.pmod(place, F.lit(BUCKETS)))
    for group in (["language", "bucket"], ["language"]):
        chosen = Window.partitionBy(*group).orderBy(place, "piece")
        windows = windows.withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= n).drop("n")
    return windows.drop("bucket")


def trained(labelled: DataFrame, text: str = "text", language: str = "lang") -> Network | None:
    """A network trained on up to ``TRAINING_WINDOWS`` windows per language, chosen by hash over all texts."""
    at = F.explode(F.array(*[F.pmod(F.xxhash64(text, F.lit(n)), F.greatest(F.length(text) - WINDOW + 1, F.lit(1)))
                             for n in range(4)]))
    windows = (labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
               .select(F.col(language).alias("language"), F.col(text).alias("text"), at.alias("at"))
               .select("language", F.substring("text", F.col("at").cast("int") + 1, F.lit(WINDOW)).alias("piece"))
               .where(F.col("piece").rlike(r"\p{L}")).distinct())
    sample = first_windows(windows, TRAINING_WINDOWS).toPandas().sort_values(["language", "piece"])
    if sample.empty:
        return None
    languages = sorted(set(sample["language"]))
    network = Network(languages)
    network.train(np.concatenate([windows_of(t)[:1] for t in sample["piece"]]),
                  np.array([languages.index(v) for v in sample["language"]]))
    return network


def has_letter(text: str = "text") -> Column:
    """Whether a text has a letter, without which its language cannot be told."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: value is not None and bool(_LETTER.search(value))).astype(bool)

    return found(F.col(text))


def predicted(network: Network | None, text: str = "text") -> Column:
    """Column with the struct of ``lang`` and ``score``, its probability per window, for whole texts."""

    def one(value: str | None) -> tuple[str, float]:
        if network is None or value is None or not _LETTER.search(value):
            return UNKNOWN, 0.0
        windows = windows_of(value)
        total = sum((network.log_probabilities(windows[k:k + 4096]).sum(axis=0, dtype=np.float64)
                     for k in range(0, len(windows), 4096)), np.zeros(len(network.languages)))
        chances = np.exp(total / len(windows))
        return network.languages[int(chances.argmax())], float(min(1, chances.max() / chances.sum()))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([one(t) for t in texts], columns=["lang", "score"])

    return predict(F.col(text))
