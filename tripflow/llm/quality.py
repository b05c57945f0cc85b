"""Choosing the documents of a corpus that resemble a target, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.byte_text import BASE, in_pieces, utf8
from tripflow.llm.positions import as_fraction, row_hash

GRAM_BYTES = 5
BUCKETS = 1 << 19
SLICES = 32
SEGMENT = 1 << 18
SAMPLE_ROWS = 20_000
TYPICAL_GRAMS = 1_000
EXTRA_GRAMS = 100
RANGES = 1_000
FEW_ROWS = 10_000


def grams(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For pieces of the column: text bounds, the bucket of the n-gram at each byte, whether it is whole."""
    data, bounds = utf8(column)
    for start, stop in in_pieces(bounds, SEGMENT):
        edges = bounds[start : stop + 1] - bounds[start]
        piece = data[bounds[start] : bounds[stop]]
        padded = np.append(piece, np.zeros(8, np.uint8))
        words = np.ndarray(len(piece), "<u8", padded, strides=(1,)) & np.uint64((1 << 8 * GRAM_BYTES) - 1)
        buckets = ((words * np.uint64(BASE)) >> np.uint64(64 - 19)).astype(np.int64)
        whole = np.ones(len(piece), bool)
        for back in range(1, GRAM_BYTES):
            whole[np.maximum(edges[1:] - back, 0)[edges[1:] >= back]] = False
        yield edges, buckets, whole


def count_grams(texts: DataFrame) -> np.ndarray:
    """In how many texts of the column `text` each bucket of n-grams occurs.

    Each task adds its texts up to one table of fixed size; these are added up in slices.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for edges, buckets, whole in grams(batch.column("text")):
                owner = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
                once = np.unique((owner << 19 | buckets)[whole]) & (BUCKETS - 1)
                total += np.bincount(once, minlength=BUCKETS)
        parts = np.array_split(total, SLICES)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(SLICES)), pa.array([part.tobytes() for part in parts], pa.binary())], ["slice", "counts"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, raw in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = np.frombuffer(raw, np.int64) + sums.get(part, 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([one.tobytes() for one in sums.values()], pa.binary())],
            ["slice", "counts"],
        )

    form = "slice long, counts binary"
    found = texts.select("text").mapInArrow(count, form).repartition(SLICES, "slice").mapInArrow(add, form)
    slices = {row["slice"]: np.frombuffer(row["counts"], np.int64) for row in found.collect()}
    return np.concatenate([slices[part] for part in range(SLICES)]) if slices else np.zeros(BUCKETS, np.int64)


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """The logarithm of how much likelier each bucket is in the target than in the raw text.

    What is usual in both sets the scale. Every bucket counts; the fewer texts hold it, the
    nearer its ratio is to 0.
    """
    usual = np.argsort(-raw)[:2000]
    usual = usual[raw[usual] > 0]
    if not len(usual) or not target.any():
        return np.zeros(len(raw), np.float32)
    expected = raw * np.median(target[usual] / raw[usual])
    return np.log((target + 0.3) / (expected + 0.3)).astype(np.float32)


def weigh(rows: DataFrame, ratios: np.ndarray, text: str = "text", seed: int = 3) -> DataFrame:
    """Add `log_weight`, a text's importance weight, and `draw`, that weight plus Gumbel noise.

    The weight is that of a text of `TYPICAL_GRAMS` n-grams with the same mean ratio, so that long texts do not
    gather noise; short ones are drawn towards 0. The noise comes from a seeded hash of the row. Texts too short for an n-gram, and NULL, weigh 0.
    """
    kept = rows.drop("log_weight", "draw")
    shared = rows.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            weights = [np.zeros(0)]
            for edges, buckets, whole in grams(batch.column(text)):
                sums = np.append(0, np.cumsum(np.where(whole, table[buckets], 0), dtype=np.float64))
                lengths = np.maximum(np.diff(edges) - GRAM_BYTES + 1, 0)
                weights.append((sums[edges[1:]] - sums[edges[:-1]]) * TYPICAL_GRAMS / (lengths + EXTRA_GRAMS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(weights))], [*batch.schema.names, "log_weight"]
            )

    weighed = kept.mapInArrow(run, kept.select("*", F.lit(0.0).alias("log_weight")).schema)
    chance = as_fraction(row_hash(kept, seed)) * (1 - 2e-16) + 1e-16
    return weighed.withColumn("draw", F.col("log_weight") - F.log(-F.log(chance)))


def learned_cut(weighed: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> float:
    """The `log_weight` that best parts good from other labelled documents, both kinds counting alike.

    Texts that the ratios were learned from are left out, as they weigh more than others of their kind.
    """
    unseen = labelled(labels, sample_rows).filter("NOT learned")
    found = weighed.join(F.broadcast(unseen), "doc_id").select("log_weight", "good").toPandas()
    weights, good = found["log_weight"].to_numpy(), found["good"].to_numpy(bool)
    if good.all() or not good.any():
        return float("-inf")
    levels = np.unique(weights)
    kept_good = 1 - np.searchsorted(np.sort(weights[good]), levels) / good.sum()
    kept_bad = 1 - np.searchsorted(np.sort(weights[~good]), levels) / (~good).sum()
    best = int(np.argmax(kept_good - kept_bad))
    return float(levels[best] + levels[max(best - 1, 0)]) / 2


def resampling_threshold(weighed: DataFrame, cut: float) -> float:
    """The `draw` that a row needs to be among the top k, which samples rows in proportion to their weights.

    k is the number of rows that weigh at least `cut`. Rows are counted in a fixed number of ranges of `draw`, then
    again inside the range that holds the k-th row, until few enough are left to sort.
    """
    place = weighed.filter(F.col("log_weight") >= cut).count()
    if not place:
        return float("inf")
    inside = weighed.select("draw")
    while True:
        low, high, n = inside.agg(F.min("draw"), F.max("draw"), F.count("*")).first()
        if low == high:
            return float(low)
        if n <= FEW_ROWS:
            return float(inside.orderBy(F.desc("draw")).limit(place).agg(F.min("draw")).first()[0])
        part = F.floor((F.col("draw") - low) / (high - low) * RANGES)
        counts = dict(inside.groupBy(part.alias("range")).agg(F.count("*")).collect())
        for held in sorted(counts, reverse=True):
            if place <= counts[held]:
                break
            place -= counts[held]
        inside = inside.filter(part == held)


def labelled(labels: DataFrame, sample_rows: int) -> DataFrame:
    """At most `sample_rows` labelled documents, chosen by a hash of their id, whether each is `good`, and `learned` from.

    Half of the good ones are learned from.
    """
    return (
        labels.groupBy("doc_id")
        .agg(F.min(F.expr("quality <=> 1 AND toxic <=> 0")).alias("good"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
        .withColumn("learned", F.col("good") & (F.xxhash64(F.lit(1), "doc_id") % 2 == 0))
    )


def learn_ratios(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit the two n-gram models: labelled good texts as the target, all documents as the raw text.

    `labels` has `doc_id`, `quality` and `toxic`; good texts have quality 1 and toxic 0. At most
    `sample_rows` labelled documents are used, chosen by a hash of their id, and half of the good ones among them.
    """
    good = labelled(labels, sample_rows).filter("learned").select("doc_id")
    target = documents.select("doc_id", "text").join(F.broadcast(good), "doc_id")
    return log_ratios(count_grams(target), count_grams(documents))
