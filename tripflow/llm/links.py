"""Comparing all members of groups with each other, whatever the size of a group."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1500


def tables_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Cut sorted batches into one table for each value of `keys` (which hold no NULL)."""
    last, kept = (), []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch.column(key).to_numpy(zero_copy_only=False) for key in keys]
        changes = np.any([value[1:] != value[:-1] for value in values], axis=0)
        for start, end in pairwise([0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]):
            key = tuple(value[start] for value in values)
            if key != last and kept:
                yield last, pa.Table.from_batches(kept)
                kept = []
            last = key
            kept.append(batch.slice(start, end - start))
    if kept:
        yield last, pa.Table.from_batches(kept)


def roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row it is joined to."""
    root = np.full(len(linked), -1)
    for start in range(len(linked)):
        front = np.array([start]) if root[start] < 0 else np.zeros(0, int)
        while len(front):
            root[front] = start
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
    return root


def link_groups(
    members: DataFrame,
    compare: Callable[[pa.Array], np.ndarray],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compare the members (`bucket` long, `id`, `copies` long, `data` binary) of each bucket.

    `compare` gets the data of n members and returns an n x n table of links. The result has a row
    for each member and comparison that found a link: `id`, `links`, the sum of `copies` of the
    others it is linked with, and `root`, an id it is joined to there. Over a
    bucket, the links of a member add up, and the pairs of id and root connect what is linked.

    A bucket above `block_rows` is cut into blocks, and each pair of blocks is compared in a
    task of its own, so that no task holds more than two blocks. No pair of rows is ever written.
    """
    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = (
        members.groupBy("bucket")
        .count()
        .filter("count > 1")
        .select("bucket", F.expr(f"int(ceil(count / {block_rows}))").alias("blocks"))
    )
    placed = (
        members.join(sizes, "bucket")
        .withColumn("own", F.expr("int(pmod(xxhash64(id), blocks))"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                "own", "id", "copies", "data")
    )
    place = ["bucket", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), group in tables_by_key(batches, place):
            if len(group) < 2:
                continue
            linked = compare(group.column("data").combine_chunks())
            np.fill_diagonal(linked, False)
            if low != high:
                own = group.column("own").to_numpy()
                linked &= own[:, None] != own[None, :]
            found = np.flatnonzero(linked.any(axis=1))
            ids = group.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(found)),
                    pa.array((linked[found] @ group.column("copies").to_numpy()).astype(np.int64)),
                    ids.take(pa.array(roots(linked)[found])),
                ],
                ["id", "links", "root"],
            )

    kind = members.schema["id"].dataType.simpleString()
    return (
        placed.repartition(tasks, *place)
        .sortWithinPartitions(*place, "id")
        .mapInArrow(run, f"id {kind}, links long, root {kind}")
    )
