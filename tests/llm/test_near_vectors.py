"""Near-duplicate embeddings against all pairs compared, on small vectors made up here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattgrid.llm import near_vectors

RNG = np.random.default_rng(8)


def _all_pairs(x):
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= near_vectors.SIMILARITY
    root = np.arange(len(x))
    while True:
        least = np.where(linked, root, len(x)).min(axis=1)
        if (least == root).all():
            return linked.sum(axis=1) - 1, root
        root = least


def _vectors():
    """Single vectors, tight groups, loose ones whose members aren't all linked, and a large group of near copies."""
    parts = [RNG.normal(size=(300, 16))]
    for size, spread in [(2, 0.05), (3, 0.1), (9, 0.3), (25, 0.35), (12, 0.42), (150, 0.1)]:
        parts.append(RNG.normal(size=16) + spread * RNG.normal(size=(size, 16)))
    x = np.concatenate([*parts, parts[1][:1], 3 * parts[1][:1]])
    return x[RNG.permutation(len(x))]


@pytest.mark.parametrize("shard", [20, 1500])
def test_links_and_groups_match_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(near_vectors, "SHARD", shard)
    x = _vectors()
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = near_vectors.link_vectors(table.repartition(5).withColumn("unit", F.lit("x"))).orderBy("vec_id").collect()
    links, root = _all_pairs(x)
    found = np.array([r.n_links for r in rows])
    assert [r.vec_id for r in rows] == list(range(len(x)))
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    if (found == links).all():
        assert [r.component_id for r in rows] == root.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)


def test_vectors_without_direction_have_no_links(spark):
    odd = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]),
           (7, [1e200, 1e200]), (8, [2.0, 2.0]), (8, [2.0, 2.0]), (9, [1.0]), (None, [0.0, 1.0])]
    table = spark.createDataFrame(odd, "vec_id long, embedding array<double>")
    found = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in near_vectors.link_vectors(table).collect())
    assert found == [(0, 0, None, True), *[(k, 0, k, True) for k in range(1, 7)], (7, 2, 7, True), (8, 2, 7, False),
                     (8, 2, 7, False), (9, 0, 9, True)]
    assert near_vectors.link_vectors(table.limit(0)).count() == 0


def test_pruned_graph_keeps_the_nearest_neighbour():
    unit = RNG.normal(size=(200, 8))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cosines = unit @ unit.T - 3 * np.eye(200)
    assert (near_vectors.pruned_neighbours(unit) == cosines.argmax(axis=1)[:, None]).any(axis=1).all()
