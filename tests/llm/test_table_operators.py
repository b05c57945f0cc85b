"""Operators on vectors, URLs, sources and graphs against brute force, on small made-up tables."""

import random

import numpy as np
from pyspark.sql import functions as F

from tripflow.llm import graph, mixing, near_vectors, nearest, sharding, urls


def vectors(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((60, 16))
    rows = np.vstack([base, base[:20] + 0.01 * rng.standard_normal((20, 16)), np.repeat(base[:1], 15, axis=0)])
    found = [(i, one.tolist()) for i, one in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16]
    return rows, spark.createDataFrame(found + [(900 + i, v) for i, v in enumerate(odd)], "id long, embedding array<double>")


def test_near_vectors_match_brute_force(spark):
    rows, frame = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    found = {r.id: r for r in near_vectors.near_vectors(frame, "id").collect()}
    assert len(found) == len(rows) + 5
    for i, row in enumerate(linked):
        assert found[i].n_links == row.sum()
        assert found[i].component_id == min([i, *np.flatnonzero(row).tolist()])
    assert all(found[900 + i].n_links == 0 and found[900 + i].kept for i in range(5))


def test_nearest_finds_ties_in_order_and_most_true_neighbours(spark):
    rows, frame = vectors(spark)
    out = nearest.nearest(frame, "id", F.col("id") % 5 == 0, count=7, visited=0.9).collect()
    found = {}
    for r in sorted(out, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.id)
    scores, hits = rows @ rows.T, 0
    np.fill_diagonal(scores, -np.inf)
    for query in range(0, len(rows), 5):
        want = np.lexsort((np.arange(len(rows)), -scores[query]))[:7].tolist()
        hits += len(set(want) & set(found[query]))
    assert hits >= 0.9 * 7 * len(found) and set(found) == set(range(0, len(rows), 5))
    assert found[0][:7] == sorted(found[0][:7])  # its exact copies tie
    assert nearest.nearest(frame.filter("id >= 900"), "id", F.lit(True)).count() == 0


def test_components_match_union_find(spark):
    rng = random.Random(8)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 440)]
    root = {node: node for edge in edges for node in edge}

    def top(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in edges:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    frame = spark.createDataFrame(edges + [(None, 3)], "a long, b long")
    assert {r.node: r.component for r in graph.components(frame).collect()} == {node: top(node) for node in root}


def test_rules_reach_aliases_and_explicit_allow_wins(spark):
    pages = spark.createDataFrame(
        [(1, "https://a.com/x", '<link rel="canonical" href="http://bad.net/1">', "c"), (2, "http://a.com/x#top", None, "c"),
         (3, "http://b.com/", "<meta http-equiv=refresh content='0; url=/new'>", "c"), (4, "http://b.com/new", "", "c"),
         (5, None, None, "c"), (6, "no address", "", "c"), (7, "http://Sub.GOOD.net/ok/1?q", "", "c")],
        "page_id long, url string, html string, verdict string",
    )
    rules = spark.createDataFrame([("net", "/", "block"), ("good.net", "/ok", "allow")], "host string, path string, verdict string")
    found = {r.page_id: r for r in urls.judge_urls(pages, "url", rules, urls.page_aliases(pages)).collect()}
    assert [found[i].verdict for i in range(1, 8)] == ["block", "block", "allow", "allow", "allow", "allow", "allow"]
    assert found[7].rule == "good.net/ok" and found[7].host == "sub.good.net" and found[5].host == ""


def sources(spark):
    rows = [(i, "big" if i % 3 else None if i % 5 == 0 else "small", i % 40 if i % 7 else None, 1) for i in range(900)]
    return spark.createDataFrame(rows + rows[:9], "id long, source string, words int, shard int")


def test_shards_hold_each_source_evenly(spark):
    out = sharding.interleave(sources(spark), 7).toPandas().fillna({"source": "-"})
    slots = out.groupby("shard").slot
    assert (slots.nunique() == slots.max() + 1).all() and slots.size().max() - slots.size().min() <= 1
    counts = out.groupby(["source", "shard"]).size().unstack()
    assert (counts.max(axis=1) - counts.min(axis=1) <= 2).all()
    assert sharding.interleave(sources(spark).limit(0), 7).count() == 0


def test_mix_meets_targets_with_whole_rows(spark):
    weigh = lambda names: {name: 1.0 + i for i, name in enumerate(names)}
    mix = mixing.mix_sources(sources(spark), weigh, "words", shards=4, rows_per_block=50)
    out = mix.toPandas().fillna({"source": "-", "words": 0})
    taken = (out.words * out.copies.map(len)).groupby(out.source).sum()
    targets = out.groupby("source").target.first()
    assert ((taken - targets).abs() <= 40).all() and out.copies.map(len).max() <= 3
    rows = mixing.mixed_rows(mix, F.xxhash64("id"), 4).toPandas()
    assert len(rows) == out.copies.map(len).sum() and set(rows["shard"]) <= {0, 1, 2, 3}
    assert mixing.mix_sources(sources(spark).limit(0), weigh, "words").count() == 0


def test_small_sources_are_drawn_at_random_and_reach_all_shards(spark):
    rows = [(i, source, 1 + i % 100) for source in ("a", "b") for i in range(500)]
    frame = spark.createDataFrame(rows, "id long, source string, words long")
    out = mixing.mix_sources(frame, lambda names: {"a": 1.0, "b": 3.0}, "words", shards=8).toPandas()
    out["times"] = out.copies.map(len)
    half = out[out.source == "a"]
    assert abs((half.words * half.times).sum() - half.target.iloc[0]) <= 100
    short, long_ = half[half.words <= 50].times.mean(), half[half.words > 50].times.mean()
    assert 0.35 < short < 0.65 and 0.35 < long_ < 0.65
    shares = out.explode("copies").dropna(subset="copies").groupby(["source", "copies"]).size().unstack(fill_value=0)
    assert shares.shape == (2, 8) and (shares.min(axis=1) > 0.4 * shares.mean(axis=1)).all()


def test_excess_of_small_sources_is_shared_by_weight():
    assert mixing.target_sizes({"a": 1, "b": 100, "c": 99}, {"a": 1, "b": 1, "c": 2}, 3) == {"a": 3.0, "b": 197 / 3, "c": 394 / 3}
