"""The language of texts, told by a small convolutional network over their bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.byte_text import in_pieces, utf8
from tripflow.llm.positions import as_fraction

WINDOW = 128
WIDTHS = (2, 3, 4, 5)
FILTERS = 24  # of each width
CHANNELS = 8
BLOCK = 256  # windows at a time
UNKNOWN = "und"
# ASCII capitals count as small letters.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32


@dataclass
class Network:
    """Bytes become `CHANNELS` numbers each; filters of several widths slide over them; the best match counts.

    All filters are stored at the greatest width; those of smaller ones are zero beyond theirs.
    """

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], rng: np.random.Generator) -> Network:
        count, reach = len(WIDTHS) * FILTERS, max(WIDTHS) * CHANNELS

        def some(*shape: int, scale: float) -> np.ndarray:
            return (rng.standard_normal(shape) * scale).astype(np.float32)

        return cls(
            languages, some(256, CHANNELS, scale=0.5), some(reach, count, scale=0.3) * in_reach(),
            np.zeros(count, np.float32), some(count, len(languages), scale=0.1), np.zeros(len(languages), np.float32),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.bias, self.output, self.output_bias]

    def matches(self, windows: np.ndarray) -> np.ndarray:
        """How well each filter fits at each place of each window."""
        seen = self.embedding[windows].reshape(len(windows), -1)
        places = windows.shape[1] - max(WIDTHS) + 1
        step = seen.itemsize
        patches = np.lib.stride_tricks.as_strided(
            seen, (len(windows), places, len(self.filters)), (seen.strides[0], CHANNELS * step, step)
        )
        return (patches.reshape(-1, len(self.filters)) @ self.filters).reshape(len(windows), places, -1)

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Log-probability of every language for each window."""
        best = np.maximum(self.matches(windows).max(axis=1) + self.bias, 0)
        return log_softmax(best @ self.output + self.output_bias)

    def gradients(self, windows: np.ndarray, answers: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Gradients of the weighted log-loss, in the order of `weights`."""
        fits = self.matches(windows)
        where = fits.argmax(axis=1)
        peak = np.take_along_axis(fits, where[:, None], axis=1)[:, 0] + self.bias
        best = np.maximum(peak, 0)
        error = np.exp(log_softmax(best @ self.output + self.output_bias))
        error[np.arange(len(answers)), answers] -= 1
        error *= (weight / len(answers))[:, None]
        back = (error @ self.output.T) * (peak > 0)
        # Only the place where a filter fits best passes the error on.
        bytes_there = windows[np.arange(len(windows))[:, None, None], where[..., None] + np.arange(max(WIDTHS))]
        patches = self.embedding[bytes_there].reshape(*where.shape, -1)
        to_bytes = (back[..., None] * self.filters.T).reshape(-1, CHANNELS)
        embedding = np.stack([np.bincount(bytes_there.ravel(), one, 256) for one in to_bytes.T], axis=1)
        filters = np.einsum("nf,nfk->kf", back, patches) * in_reach()
        return [embedding, filters, back.sum(axis=0), best.T @ error, error.sum(axis=0)]


def in_reach() -> np.ndarray:
    """1 where a filter of its width may differ from zero."""
    rows = np.arange(max(WIDTHS) * CHANNELS) // CHANNELS
    return (rows[:, None] < np.repeat(WIDTHS, FILTERS)).astype(np.float32)


def log_softmax(values: np.ndarray) -> np.ndarray:
    values = values - values.max(axis=1, keepdims=True)
    return values - np.log(np.exp(values).sum(axis=1, keepdims=True))


def train(windows: np.ndarray, answers: np.ndarray, languages: list[str], steps: int, seed: int = 0) -> Network:
    """Fit a network by Adam on random batches of 64 windows; rare languages weigh as much as frequent ones."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(languages, rng)
    rarity = (len(answers) / len(languages) / np.bincount(answers, minlength=len(languages)).clip(1)).astype(np.float32)
    means = [np.zeros_like(one) for one in network.weights]
    squares = [np.zeros_like(one) for one in network.weights]
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(answers), 64)
        found = network.gradients(windows[batch], answers[batch], rarity[answers[batch]])
        rate = 0.01 * (1 - step / (steps + 1)) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        for weight, gradient, mean, square in zip(network.weights, found, means, squares, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            weight -= rate * mean / (np.sqrt(square) + 1e-8)
    return network


def cut(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts in windows of `WINDOW` bytes, the last of each filled up with zeros, and each text's first window.

    Every text has at least one window.
    """
    counts = np.maximum(-(-np.diff(bounds) // WINDOW), 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = bounds[owner] + (np.arange(first[-1]) - first[owner]) * WINDOW
    places = starts[:, None] + np.arange(WINDOW)
    inside = places < bounds[owner + 1][:, None]
    padded = np.append(FOLDED[data], np.uint8(0))
    return padded[np.where(inside, places, len(data))], first


def learn_languages(
    rows: DataFrame, label: str = "lang", text: str = "text",
    texts: int = 800, windows: int = 4, languages: int = 200, steps: int = 900,
) -> Network | None:
    """Train a network on labelled texts; None if there are none.

    It learns the `languages` most frequent labels, from about `texts` different texts of each, drawn by a hash, and
    up to `windows` stretches of each text. These limits bound what reaches the driver, whatever the size of `rows`.
    NULL texts and labels and texts without a letter are left out.
    """
    found = rows.select(F.col(f"`{text}`").alias("text"), F.col(f"`{label}`").alias("label")).filter(
        r"label IS NOT NULL AND text RLIKE '\\p{L}'"
    ).withColumn("drawn", F.xxhash64(F.lit("language"), "text"))
    sizes = (
        found.groupBy("label").agg(F.count("*").alias("n"), F.approx_count_distinct("drawn").alias("different"))
        .orderBy(F.desc("n"), "label").limit(languages).collect()
    )
    if not sizes:
        return None
    names = sorted(row["label"] for row in sizes)
    shares = rows.sparkSession.createDataFrame(
        [(row["label"], min(1.1, texts / max(row["different"], 1))) for row in sizes], "label string, share double"
    )

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cuts, first = cut(*utf8(batch.column("text")))
            labels, keys = batch.column("label").to_pylist(), batch.column("drawn").to_numpy()
            for place, name in enumerate(labels):
                count = first[place + 1] - first[place]
                rng = np.random.default_rng(int(keys[place]) & 0xFFFFFFFF)
                chosen = first[place] + rng.choice(count, min(windows, count), replace=False)
                yield pa.RecordBatch.from_pydict(
                    {"label": [name] * len(chosen), "window": [cuts[one].tobytes() for one in chosen]}
                )

    sample = (
        found.join(F.broadcast(shares), "label")
        .filter(as_fraction(F.col("drawn")) < F.col("share"))
        .groupBy("label", "drawn").agg(F.first("text").alias("text"))
        .mapInArrow(stretches, "label string, window binary")
        .toArrow().sort_by([("label", "ascending"), ("window", "ascending")])
    )
    seen = np.frombuffer(b"".join(sample.column("window").to_pylist()), np.uint8).reshape(-1, WINDOW)
    answers = np.searchsorted(names, sample.column("label").to_pylist())
    return train(seen, answers, names, steps)


def identify(rows: DataFrame, network: Network | None, text: str = "text") -> DataFrame:
    """Add `lang_pred` and `score`, the language that a text's windows together make most probable, and how much so.

    All windows of the whole text count alike. NULL texts, those without a letter, and all texts if there is no
    network, get `und` and 0. Columns of these names are replaced.
    """
    kept = rows.drop("lang_pred", "score")
    shared = rows.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            chosen, score = [], []
            data, bounds = utf8(batch.column(text))
            for start, stop in in_pieces(bounds, WINDOW * 8192) if model else ():
                windows, first = cut(data[bounds[start] : bounds[stop]], bounds[start : stop + 1] - bounds[start])
                scores = np.concatenate([model.scores(windows[at : at + BLOCK]) for at in range(0, len(windows), BLOCK)])
                sums = np.add.reduceat(scores, first[:-1]) / np.diff(first)[:, None]
                chosen += sums.argmax(axis=1).tolist()
                score += np.exp(log_softmax(sums)).max(axis=1).tolist()
            names = [model.languages[one] for one in chosen] if model else [UNKNOWN] * len(batch)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(score if model else [0.0] * len(batch), pa.float64())],
                [*batch.schema.names, "lang_pred", "score"],
            )

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    lettered = F.coalesce(F.col(f"`{text}`").rlike(r"\p{L}"), F.lit(False))
    return kept.mapInArrow(run, schema).withColumns({
        "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(F.lit(UNKNOWN)),
        "score": F.when(lettered, F.col("score")).otherwise(F.lit(0.0)),
    })
