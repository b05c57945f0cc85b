"""Mixing sources to target weights, repeating small sources and thinning out large ones."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.positions import as_fraction, row_hash

Source = str | None
BLOCKS_PER_SHARD = 64
ROWS_FOR_GAP = 1_000


def target_sizes(
    sizes: Mapping[Source, int], weights: Mapping[Source, float], most: float
) -> dict[Source, float]:
    """Share the sum of all sizes by weight, no source above `most` times its own size.

    What a source cannot take is shared again among the others by weight.
    """
    left, open_ = float(sum(sizes.values())), dict(weights)
    targets: dict[Source, float] = {}
    while open_:
        unit = left / sum(open_.values())
        full = [name for name, weight in open_.items() if unit * weight > most * sizes[name]]
        if not full:
            return targets | {name: unit * weight for name, weight in open_.items()}
        for name in full:
            targets[name] = most * float(sizes[name])
            left -= targets[name]
            del open_[name]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal each source's blocks out to `shards`: one row per shard, one column per source.

    A splitting tree: the quotas of a range of shards are halved by one
    multivariate hypergeometric draw, as if all blocks had been shuffled and
    cut in the middle, until each range is a single shard. Column sums are exact.
    """
    if shards == 1:
        return quotas[None, :]
    half = shards // 2
    first = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards)
    return np.vstack(
        [split_quotas(first, half, rng), split_quotas(quotas - first, shards - half, rng)]
    )


def fill_gap(rows: pd.DataFrame) -> pd.DataFrame:
    """Choose the rows that fill the source's gap: in random order, each that still fits."""
    ordered = rows.sort_values(["block", "tie"])
    gap, picks = float(ordered["gap"].iloc[0]), []
    for size, count in zip(ordered["size"], ordered["n"], strict=True):
        pick = int(min(count, gap // size)) if size > 0 else 0
        gap -= pick * size
        picks.append(pick)
    return ordered.assign(picks=picks)[["stratum", "tie", "size", "picks"]]


def mix_sources(
    rows: DataFrame,
    weigh: Callable[[Sequence[Source]], Mapping[Source, float]],
    size: str,
    source: str = "source",
    shards: int = 16,
    most: int = 3,
    rows_per_block: int = 10_000,
    seed: int = 29,
) -> DataFrame:
    """Add `source_size`, `target` and `copies` (the output shard of each copy) to every row.

    `weigh` gets the sources in order of their code points, NULL last, and returns their weights.
    Each source's target is its share of all sizes, at most `most` times its own size. Seeded
    hashing cuts each source into blocks in random order: many for each shard, down to single rows in
    small sources, and none of more than about `rows_per_block` rows. A source
    gives as many whole passes over its blocks as its target holds, then further whole
    blocks, and from the next ones, in random order, the rows that fill the rest. A splitting tree of
    multivariate hypergeometric draws fixes how many blocks of each source each
    output shard gets; the shards take disjoint runs of the source's permuted blocks.

    A source stays below its target by less than one block, and by less than any later row that was tried. Rows
    with a NULL or zero size count nothing. NULL is a source of its own. Equal rows are told apart
    only by count. Added columns replace those of the same name. An empty
    table gives an empty result. The program that calls this holds one entry per source and shard, no rows.
    """
    spark = rows.sparkSession
    kept = rows.drop("source_size", "target", "copies")
    hashed = row_hash(kept, seed)
    sized = kept.select(
        F.struct(*[F.col(f"`{name}`") for name in kept.columns]).alias("row"),
        F.col(f"`{source}`").alias("stratum"),
        F.coalesce(F.col(f"`{size}`").cast("long"), F.lit(0)).alias("size"),
        hashed.alias("tie"),
        as_fraction(hashed).alias("at"),
    )
    found = {
        r["stratum"]: r
        for r in sized.groupBy("stratum").agg(F.sum("size").alias("s"), F.count("*").alias("n")).collect()
    }
    names = sorted(found, key=lambda name: (name is None, name or ""))
    sizes = {name: int(found[name]["s"]) for name in names}
    targets = target_sizes(sizes, weigh(names), most) if names else {}
    rows_of = {name: found[name]["n"] for name in names}
    blocks = {n: max(-(-rows_of[n] // rows_per_block), min(rows_of[n], shards * BLOCKS_PER_SHARD)) for n in names}
    passes = {n: int(targets[n] // sizes[n]) if sizes[n] else 0 for n in names}
    rest = {n: targets[n] - passes[n] * sizes[n] for n in names}

    kind = f"stratum {kept.schema[source].dataType.simpleString()}"
    layout = spark.createDataFrame(
        [(n, blocks[n], float(rest[n])) for n in names], f"{kind}, blocks long, rest double"
    )
    ends = (
        _with(sized, layout)
        .groupBy("stratum", "block", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("until", F.expr("sum(size) OVER (PARTITION BY stratum ORDER BY block)"))
        .filter("until - size <= rest AND rest < until")
        .select("stratum", "block", (F.col("rest") - F.col("until") + F.col("size")).alias("gap"))
    )
    last = {r["stratum"]: (r["block"], r["gap"]) for r in ends.collect()}

    quotas = np.array([passes[n] * blocks[n] + (last[n][0] + 1 if n in last else 0) for n in names], "int64")
    dealt = split_quotas(quotas, shards, np.random.default_rng(seed)) if names else np.zeros((1, 0))
    bounds = np.cumsum(dealt, axis=0).astype("int64")
    plan = spark.createDataFrame(
        [
            (n, blocks[n], sizes[n], float(targets[n]), passes[n], *last.get(n, (0, 0.0)),
             ROWS_FOR_GAP * blocks[n] // rows_of[n], bounds[:, i].tolist())
            for i, n in enumerate(names)
        ],
        f"{kind}, blocks long, source_size long, target double, passes int, last long, gap double, reach long, bounds array<long>",
    )
    planned = _with(sized, plan)
    # Blocks before the last one go whole into the final pass; of it and those in reach, the rows that fill the gap.
    near = F.col("block").between(F.col("last"), F.col("last") + F.col("reach"))
    whole = planned.filter(~near).withColumn("extra", F.expr("int(block < last)"))
    ending = planned.filter(near)
    picks = (
        ending.groupBy("stratum", "block", "tie", "size", "gap")
        .agg(F.count("*").alias("n"))
        .groupBy("stratum")
        .applyInPandas(fill_gap, f"{kind}, tie long, size long, picks long")
        .select(F.col("stratum").alias("stratum_of"), F.col("tie").alias("tie_of"), F.col("size").alias("size_of"), "picks")
    )
    same = F.col("stratum").eqNullSafe(F.col("stratum_of")) & (F.col("tie") == F.col("tie_of"))
    partly = (
        ending.withColumn("nth", F.expr("row_number() OVER (PARTITION BY stratum, tie, size ORDER BY tie)"))
        .join(picks, same & (F.col("size") == F.col("size_of")))
        .withColumn("extra", F.expr("int(nth <= picks)"))
    )
    copies = F.expr(
        "transform(slice(sequence(0, passes), 1, passes + extra),"
        " nth -> size(filter(bounds, bound -> bound <= nth * blocks + if(nth = passes, least(block, last), block))))"
    )
    return (
        whole.select("row", "source_size", "target", copies.alias("copies"))
        .unionByName(partly.select("row", "source_size", "target", copies.alias("copies")))
        .select("row.*", "source_size", "target", "copies")
    )


def _with(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row with its source's plan and find its block."""
    entry = plan.withColumnRenamed("stratum", "stratum_of")
    return (
        sized.join(entry, F.col("stratum").eqNullSafe(F.col("stratum_of")))
        .drop("stratum_of")
        .withColumn("block", F.floor(F.col("at") * F.col("blocks")))
    )


def mixed_rows(mix: DataFrame, order: Column, shards: int = 16) -> DataFrame:
    """Return each row as often as the mix takes it, in its shard's own random order.

    `mix` comes from `mix_sources`; `order` is a seeded hash of the row. The copies of a row lie in
    different shards as far as possible. The result has the columns `shard` and those of the
    rows, without `source_size`, `target` and `copies`.
    """
    taken = mix.withColumn("shard", F.explode("copies")).drop("copies", "source_size", "target")
    return taken.repartition(shards, "shard").sortWithinPartitions("shard", order)
