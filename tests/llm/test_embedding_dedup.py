"""Near copies among vectors against all pairs."""

import numpy as np
import pytest

from tessera.llm.embedding_dedup import AuditedShard, group_near_vectors
from tessera.llm.hnsw import SmallWorld


@pytest.mark.parametrize("shard_rows", [50_000, 60])
def test_links_and_groups_equal_all_pairs(spark, shard_rows):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(120, 16))
    vectors = np.concatenate([base, base[:40] + rng.normal(0, 0.03, (40, 16)), base[:1] + rng.normal(0, 0.03, (60, 16)), base[5:9]]).astype(np.float32)
    labels = [0] * len(vectors)
    odd = [(900, [0.0] * 16, 0), (901, None, 0), (902, vectors[0].tolist(), None), (903, [float("nan")] * 16, 0), (904, [None] * 16, 0), (905, [], 0)]
    rows = [(i, v.tolist(), label) for i, (v, label) in enumerate(zip(vectors, labels))] + odd
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: r for r in group_near_vectors(df, shard_rows=shard_rows).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    group = np.arange(len(vectors))
    for _ in range(len(vectors)):
        group = np.where(near, group[None, :], len(vectors)).min(axis=1)
    for i in range(len(vectors)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum() - 1, group[i], group[i] == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, *_ in odd)
    assert group_near_vectors(df.limit(0)).count() == 0


def test_vectors_that_the_graph_cannot_reach_are_linked(monkeypatch):
    class Torn(SmallWorld):
        """A graph in which no link leads to the vectors outside the upper layers."""

        def __init__(self, vectors):
            super().__init__(vectors)
            self.layers[-1][self.layers[-1] >= len(self.layers[-2])] = -1

    monkeypatch.setattr("tessera.llm.embedding_dedup.SmallWorld", Torn)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(4_500, 16))
    vectors = np.concatenate([base, base + rng.normal(0, 0.01, base.shape)]).astype(np.float32)
    ids, copies = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
    shard = AuditedShard(ids, vectors, copies, 0.98)
    asked = slice(0, 300)
    linked = {a for a, b, n in shard.links(ids[asked], vectors[asked], copies[asked]) if b is None and n}
    assert linked == set(range(300))
