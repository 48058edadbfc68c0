"""Histograms, split search and tree growth against plain versions, on made-up rows."""

from __future__ import annotations

import numpy as np

from merchwatch.operators import trees
from merchwatch.operators.model import BoostParams, stage_margins

PARAMS = BoostParams(max_depth=4, max_leaves=9, learning_rate=1.0, min_rows_per_leaf=3, row_fraction=1.0, feature_fraction=1.0)


def gain(g: np.ndarray, left: np.ndarray) -> float:
    fit = lambda part: (part.sum(0) ** 2).sum() / (len(part) + PARAMS.shrink)
    return fit(g[left]) + fit(g[~left]) - fit(g)


def test_first_split_is_the_best_of_all():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 6, (80, 3)).astype(float)
    g = rng.normal(size=(80, 4))
    g -= g.mean(1, keepdims=True)
    codes, cuts = trees.binned(x, 32)
    tree, _ = trees.grow(codes, cuts, g, np.ones_like(g), np.arange(80), np.arange(3), PARAMS)
    every = {(f, t): gain(g, x[:, f] <= t) for f in range(3) for t in range(6)
             if min((x[:, f] <= t).sum(), (x[:, f] > t).sum()) >= PARAMS.min_rows_per_leaf}
    assert (tree.feature[0], tree.threshold[0]) == max(every, key=every.get)
    assert np.isclose(tree.gain[0], max(every.values()))


def test_a_tree_keeps_its_limits_and_leads_rows_to_their_leaves():
    rng = np.random.default_rng(2)
    x, g = rng.normal(size=(300, 5)), rng.normal(size=(300, 4))
    g -= g.mean(1, keepdims=True)
    codes, cuts = trees.binned(x, 8)
    sample = np.arange(0, 300, 2)
    tree, leaf = trees.grow(codes, cuts, g, np.ones_like(g), sample, np.array([1, 3]), PARAMS)
    inner = tree.left != np.arange(len(tree.left))
    assert (~inner).sum() == PARAMS.max_leaves and set(tree.feature[inner]) <= {1, 3}
    assert (tree.leaves(x, PARAMS.max_depth)[:, 0] == leaf).all()
    held = np.bincount(leaf[sample], minlength=len(inner))
    assert (tree.cover[~inner] == held[~inner]).all() and held[~inner].min() >= PARAMS.min_rows_per_leaf
    for k in np.flatnonzero(~inner):
        mine = g[sample][leaf[sample] == k]
        np.testing.assert_allclose(tree.value[k], -mine.sum(0) / (len(mine) + PARAMS.shrink))


def test_rows_take_the_same_way_down_every_part_of_a_forest():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(400, 6)), rng.integers(0, 4, 400)
    forest = trees.boost(x, y, np.zeros((400, 4)), 60, 1, PARAMS)
    x[:9, :4] = np.nan

    def leaf(row: np.ndarray, node: int) -> int:
        while forest.left[node] != node:
            node = (forest.left if row[forest.feature[node]] <= forest.threshold[node] else forest.right)[node]
        return node

    found = np.array([[leaf(row, root) for root in forest.root] for row in x])
    assert (forest.leaves(x, PARAMS.max_depth) == found).all()
    steps = np.array(list(stage_margins(forest, x, PARAMS.max_depth, 2, rows=150)))
    np.testing.assert_allclose(steps, [forest.value[found[:, r:r + 2]].mean(1) for r in range(0, 60, 2)])


def test_few_distinct_values_are_all_cut_points():
    codes, cuts = trees.binned(np.array([[1.0, 5.0], [2.0, 5.0], [2.0, 5.0], [9.0, 5.0]]), 32)
    assert cuts[0].tolist() == [1, 2, 9] and codes[:, 0].tolist() == [0, 1, 1, 2]
    many, cuts = trees.binned(np.arange(1000.0)[:, None], 10)
    assert len(cuts[0]) == 9 and np.bincount(many[:, 0]).max() <= 101
