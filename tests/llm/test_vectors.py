"""Near-duplicate vectors against all pairs, on vectors made up for these tests."""

import numpy as np

from merchwatch.llm import vector_graph


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 16))
    near = base[:60] + rng.normal(size=(60, 16)) * 0.15
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), (3 * base[1]).tolist()]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)] + [(None, vectors[0], "x")], "vec_id long, embedding array<double>, kept string")
    x = vector_graph.unit(vectors)
    linked = x @ x.T >= 0.95
    root = np.arange(len(x))
    for _ in range(len(x)):
        root = np.where(linked, root[None, :], len(x)).min(1)
    want = {i: (int(linked[i].sum()) - 1, int(root[i])) for i in range(len(x))} | {len(x) + i: (0, len(x) + i) for i in range(len(odd))}
    want[len(x) + 6], want[len(x) + 7] = (1, len(x) + 6), (1, len(x) + 6)
    rows = vector_graph.near_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows if r.vec_id is not None} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows if r.vec_id is not None)
    assert [(r.n_links, r.component_id, r.kept) for r in rows if r.vec_id is None] == [(0, None, True)]
    assert vector_graph.near_vectors(table.where("false")).count() == 0


def test_search_reaches_at_least_nine_tenths():
    rng = np.random.default_rng(6)
    x = vector_graph.unit(np.repeat(rng.normal(size=(400, 24)), 4, 0) + rng.normal(size=(1600, 24)) * 0.15)
    a, b = vector_graph.found_in_range(x, vector_graph.pruned_graph(x), 0.95)
    true = (x @ x.T >= 0.95).sum() - len(x)
    assert len({*zip(a.tolist(), b.tolist())}) >= 0.9 * true


def test_dense_groups_keep_their_links(spark, monkeypatch):
    monkeypatch.setattr(vector_graph, "MOST", 150)
    monkeypatch.setattr(vector_graph, "SHARD", 50)
    rng = np.random.default_rng(9)
    base = rng.normal(size=32)
    x = np.concatenate((base + rng.normal(size=(700, 32)) * 0.22, rng.normal(size=(500, 32))))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    result = vector_graph.near_vectors(table).cache()
    u = vector_graph.unit(x)
    true = (u @ u.T >= 0.95).sum(1) - 1
    assert 100 < true[:700].mean() < 699  # only some pairs of the group are linked
    found = {r.vec_id: r.n_links for r in result.collect()}
    assert all(found[i] <= n for i, n in enumerate(true)) and sum(found.values()) >= 0.99 * true.sum()
    audit = vector_graph.link_recall(table, result, queries=100).collect()
    assert len(audit) == 100 and all(r.true_links == true[r.vec_id] and r.n_links == found[r.vec_id] for r in audit)
