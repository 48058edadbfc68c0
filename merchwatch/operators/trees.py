"""Growing and evaluating the trees of a boosted classifier with NumPy, inside Spark tasks.

All levels share a tree's splits; a leaf holds one value for each level. A node is a row of a few flat arrays: a leaf
leads to itself, so that a row can take the same number of steps down every tree.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np


@dataclass
class Forest:
    """Trees one after another; ``root`` is each tree's first node, and children are node numbers in these arrays."""

    root: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray

    @classmethod
    def of(cls, forests: list[Forest], levels: int) -> Forest:
        """Several forests as one."""
        if not forests:
            none = np.zeros(0)
            return cls(*(none.astype(int),) * 2, none, *(none.astype(int),) * 2, np.zeros((0, levels)), none, none)
        shift = np.cumsum([0, *(len(f.left) for f in forests[:-1])])
        moved = ("root", "left", "right")
        return cls(*(np.concatenate([getattr(f, x.name) + (s if x.name in moved else 0) for f, s in zip(forests, shift, strict=True)])
                     for x in fields(cls)))

    def first(self, trees: int) -> Forest:
        """The forest's first trees."""
        if trees >= len(self.root):
            return self
        end = self.root[trees]
        return Forest(self.root[:trees], *(getattr(self, x.name)[:end] for x in fields(self)[1:]))

    def leaves(self, x: np.ndarray, depth: int) -> np.ndarray:
        """The leaf of every row in every tree; at or below the threshold a row goes left.

        Node by node, parents before their children, the rows at a node move on.  Small numbers do for the nodes of a
        tree, so each move is a few fast passes over short columns.
        """
        columns, out = np.ascontiguousarray(x.T), np.empty((len(self.root), len(x)), np.int64)
        below, there = tests = np.empty((2, len(x)), bool)
        is_below, is_there = tests.view(np.uint8)  # as numbers, without a conversion
        for tree, (first, last) in enumerate(zip(self.root, [*self.root[1:], len(self.left)], strict=True)):
            kind = np.min_scalar_type(last - first).type
            node, step, size = np.zeros(len(x), kind), np.empty(len(x), kind), int(np.iinfo(kind).max) + 1
            nodes = (getattr(self, name)[first:last].tolist() for name in ("feature", "threshold", "left", "right"))
            for k, (feature, threshold, left, right) in enumerate(zip(*nodes, strict=True), int(first)):
                if left == k:
                    continue
                np.less_equal(columns[feature], threshold, out=below)
                np.multiply(is_below, kind((left - right) % size), out=step)  # differences count modulo size
                np.add(step, kind((right - k) % size), out=step)
                np.equal(node, kind(k - first), out=there)
                np.multiply(step, is_there, out=step)
                np.add(node, step, out=node)
            np.add(node, first, out=out[tree])
        return out.T


def softmax(margins: np.ndarray) -> np.ndarray:
    """Probabilities of the levels; a level with a margin of minus infinity gets none."""
    top = margins.max(axis=1, keepdims=True)
    e = np.exp(margins - np.where(np.isfinite(top), top, 0.0))
    return e / e.sum(axis=1, keepdims=True)


def binned(x: np.ndarray, bins: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each cell how many cut points of its column lie below it, and the cut points, at most ``bins`` - 1 a column."""
    codes, cuts = np.empty(x.shape, np.int64), []
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        if len(values) > bins:
            values = np.unique(np.quantile(x[:, f], np.arange(1, bins) / bins, method="lower"))
        cuts.append(values[:bins - 1])
        codes[:, f] = np.searchsorted(cuts[-1], x[:, f])
    return codes, cuts


def histograms(codes: np.ndarray, slot: np.ndarray, weights: np.ndarray, slots: int, bins: int) -> np.ndarray:
    """Sums of the weights, and last the number of rows, for each slot, column and bin."""
    columns = codes.shape[1]
    keys = (codes + (slot[:, None] * columns + np.arange(columns)) * bins).ravel()
    size = slots * columns * bins
    sums = [np.bincount(keys, np.repeat(w, columns), size) for w in weights.T]
    return np.stack([*sums, np.bincount(keys, minlength=size)]).reshape(-1, slots, columns, bins)


def best_splits(hist: np.ndarray, min_rows: int, shrink: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each slot the column, bin and gain of its best split: by how much it lowers the squared error of the gradients.

    A row's gradients add up to zero, so the sums leave out the last level's.
    """
    left = hist.cumsum(axis=3)
    total = left[:, :, :1, -1:]
    right = total - left

    def fit(part: np.ndarray) -> np.ndarray:
        last, squares = part[0].copy(), part[0] ** 2
        for sums in part[1:-1]:
            last += sums
            squares += sums * sums
        return (squares + last * last) / (part[-1] + shrink)

    gain = fit(left) + fit(right) - fit(total)
    gain[np.minimum(left[-1], right[-1]) < min_rows] = -np.inf
    flat = gain.reshape(len(gain), -1)
    at = flat.argmax(axis=1)
    column, bin_ = np.divmod(at, hist.shape[3])
    return column, bin_, flat[np.arange(len(flat)), at]


def grow(codes: np.ndarray, cuts: list[np.ndarray], gradient: np.ndarray, hessian: np.ndarray, sample: np.ndarray,
         columns: np.ndarray, params) -> tuple[Forest, np.ndarray]:
    """One tree fitted to the sampled rows, and the leaf of every row.

    It grows level by level. Where more nodes could be split than ``max_leaves`` allows, those with the most gain are.
    Only the smaller child of a split is summed anew; the other one has what is left of its parent's sums.
    """
    bins = params.max_bins
    some, g, picked = codes[sample][:, columns], gradient[sample, :-1], np.zeros(len(sample), np.int64)
    nodes = [(0, 0.0, 0, 0, 0.0)]  # feature, threshold, left, right, gain
    node = np.zeros(len(codes), np.int64)
    open_, hist = np.zeros(1, np.int64), histograms(some, picked, g, 1, bins)
    for _ in range(params.max_depth):
        column, bin_, gain = best_splits(hist, params.min_rows_per_leaf, params.shrink)
        room = params.max_leaves - (len(nodes) + 1) // 2
        split = np.argsort(-gain, kind="stable")[:room]
        split = np.sort(split[gain[split] > 1e-9])
        if not len(split):
            break
        feature, first = columns[column[split]], len(nodes)
        left = first + 2 * np.arange(len(split))
        for i, s in enumerate(split):
            nodes[open_[s]] = (int(feature[i]), float(cuts[feature[i]][bin_[s]]), int(left[i]), int(left[i]) + 1, float(gain[s]))
        nodes += [(0, 0.0, k, k, 0.0) for k in range(first, first + 2 * len(split))]
        of = np.full(first, -1)
        of[open_[split]] = np.arange(len(split))
        rows = np.flatnonzero(of[node] >= 0)
        which = of[node[rows]]
        node[rows] = left[which] + (codes[rows, feature[which]] > bin_[split][which])
        # Sums of the smaller children; slot 2i is split i's left child.
        mine = np.flatnonzero(node[sample] >= first)
        now = node[sample[mine]] - first
        small = np.bincount(now, minlength=2 * len(split)).reshape(-1, 2).argmin(axis=1)
        fewer = now % 2 == small[now // 2]
        mine, now = mine[fewer], now[fewer]
        part = histograms(some[mine], now // 2, g[mine], len(split), bins)
        both = np.stack([part, hist[:, split] - part], axis=2)
        both[:, small == 1] = both[:, small == 1][:, :, ::-1]
        hist, open_ = both.reshape(len(hist), -1, *hist.shape[2:]), np.arange(first, first + 2 * len(split))
    n, levels = len(nodes), gradient.shape[1]
    at = node[sample]
    sums = [np.stack([np.bincount(at, w[sample, k], n) for k in range(levels)], axis=1) for w in (gradient, hessian)]
    value = -params.learning_rate * sums[0] / (sums[1] + params.shrink)
    cover = np.bincount(at, minlength=n).astype(float)
    feature, threshold, left, right, gain = (np.array(c) for c in zip(*nodes))
    for k in range(n - 1, -1, -1):  # children come after their parents
        if left[k] != k:
            cover[k] = cover[left[k]] + cover[right[k]]
    return Forest(np.zeros(1, np.int64), feature, threshold, left, right, value, cover, gain), node


def boost(x: np.ndarray, y: np.ndarray, margins: np.ndarray, rounds: int, seed: int, params) -> Forest:
    """So many further trees for rows whose margins the earlier trees have given, one tree a round."""
    codes, cuts = binned(x, params.max_bins)
    n, levels = margins.shape
    truth, margins = np.eye(levels)[y], margins.copy()
    out = []
    for r in range(rounds):
        rng = np.random.default_rng([params.seed, seed, r])
        p = softmax(margins)
        sample = np.sort(rng.permutation(n)[:max(1, round(n * params.row_fraction))])
        columns = np.sort(rng.permutation(x.shape[1])[:max(1, round(x.shape[1] * params.feature_fraction))])
        hessian = np.maximum(p * (1 - p), 1e-16) * levels / (levels - 1)
        tree, leaf = grow(codes, cuts, p - truth, hessian, sample, columns, params)
        margins += tree.value[leaf]
        out.append(tree)
    return Forest.of(out, levels)
