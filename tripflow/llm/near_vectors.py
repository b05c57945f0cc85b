"""Near-duplicate embeddings, found through spherical-cap filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.graph import components
from tripflow.llm.links import link_groups
from tripflow.llm.storage import materialise


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the places of usable vectors and their unit vectors in double precision.

    NULL, empty and zero vectors, and those with NULL or non-finite components, aren't usable, nor are those whose
    length differs from the most common one.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    if not sizes.any():
        return np.zeros(0, np.int64), np.zeros((0, 0))
    width = np.bincount(sizes[sizes > 0]).argmax()
    places = np.flatnonzero(sizes == width)
    flat = column.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False)
    values = flat.astype(np.float64).reshape(len(places), width)
    with np.errstate(all="ignore"):
        length = np.sqrt((values * values).sum(axis=1))
        usable = np.isfinite(length) & (length > 0)
    return places[usable], values[usable] / length[usable, None]


def cap_filters(vectors: np.ndarray, words: int, height: float, least: int, seed: int) -> list[np.ndarray]:
    """The filters whose direction is close enough to each unit vector.

    After a random rotation, a direction is made of one of `words` random code words for each half of the
    dimensions, so words ** 2 directions need only 2 * words inner products. A vector
    passes each filter whose inner product with it is at least `height`, and its best `least` anyway.
    """
    count, width = vectors.shape
    rng = np.random.default_rng([seed, width])
    rotation = np.linalg.qr(rng.standard_normal((width, width)))[0]
    half = (width + 1) // 2
    turned = vectors @ rotation
    scores = []
    for part in (turned[:, :half], turned[:, half:]):
        code = rng.standard_normal((words, part.shape[1]))
        norms = np.sqrt((code * code).sum(axis=1, keepdims=True))
        scores.append(part @ (code / np.maximum(norms, 1e-12)).T / np.sqrt(2))
    found = []
    for one, two in zip(*scores):
        both = (one[:, None] + two[None, :]).ravel()
        best = np.partition(both, -least)[-least]
        found.append(np.flatnonzero(both >= min(height, best)))
    return found


def near_vectors(
    rows: DataFrame,
    key: str,
    vector: str = "embedding",
    similarity: float = 0.95,
    words: int = 128,
    height: float = 0.45,
    least: int = 20,
    seed: int = 11,
) -> DataFrame:
    """Return `key`, `n_links`, `component_id` and `kept` for every row of `rows`.

    Two vectors are linked if their cosine in double precision is at least
    `similarity`; `component_id` is the smallest key reachable by links, and `kept` marks
    that row. Vectors that `unit_vectors` can't use link with nothing. Equal vectors are
    compared once and count as often as they occur. `key` should be unique; rows that repeat one get the
    same result, from one of their vectors.

    Vectors that share a filter of `cap_filters` are compared exactly. All members of each group
    joined in this way are then compared with each other, so that a pair
    that shares no filter is still counted if others join it.
    """
    kind = rows.schema[key].dataType.simpleString()
    source = rows.select(F.col(f"`{key}`").alias("id"), F.col(f"`{vector}`").alias("vector"))

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, found = unit_vectors(batch.column("vector"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(places)), pa.array([one.tobytes() for one in found], pa.binary())],
                ["id", "data"],
            )

    usable = materialise(source.mapInArrow(units, f"id {kind}, data binary"))
    distinct = materialise(usable.groupBy("data").agg(F.min("id").alias("id"), F.count("*").alias("copies")).dropDuplicates(["id"]))

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                data = [np.frombuffer(raw) for raw in part.column("data").to_pylist()]
                widths = np.array([len(one) for one in data])
                for width in np.unique(widths):
                    at = np.flatnonzero(widths == width)
                    found = cap_filters(np.stack([data[i] for i in at]), words, height, least, seed)
                    owner = np.repeat(at, [len(one) for one in found])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found) + int(width) * words * words)]
                        + [part.column(name).take(pa.array(owner)) for name in ("id", "copies", "data")],
                        ["bucket", "id", "copies", "data"],
                    )

    def alike(data: pa.Array) -> np.ndarray:
        values = np.stack([np.frombuffer(raw) for raw in data.to_pylist()])
        return values @ values.T >= similarity

    passed = distinct.mapInArrow(filters, f"bucket long, id {kind}, copies long, data binary")
    met = link_groups(passed, alike).select(F.col("id").alias("a"), F.col("root").alias("b"))
    joined = materialise(components(met))
    grouped = distinct.join(joined, F.col("id") == F.col("node")).select(
        F.xxhash64("component").alias("bucket"), "id", "copies", "data"
    )
    links = link_groups(grouped, alike).groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        distinct.join(joined, F.col("id") == F.col("node"), "left")
        .join(links, "id", "left")
        .select(
            "data",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    placed = (
        usable.join(classes, "data")
        .groupBy(F.col("id").alias("placed"))
        .agg(F.min("component_id").alias("component_id"), F.max("n_links").alias("n_links"))
    )
    return (
        source.select("id")
        .join(placed, F.col("id") == F.col("placed"), "left")
        .select(
            F.col("id").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
        .withColumn("kept", F.col(key) == F.col("component_id"))
    )
