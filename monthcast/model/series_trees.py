"""Boosted regression trees for one short series, small enough to train thousands of series side by side.

A cluster-wide fit handles one large table. Here every series has a few dozen rows at most (one for each
month) and a model of its own, so each model is trained inside one task and Spark deals out the series.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SeriesTrees:
    """Trees as flat arrays: ``feature`` is -1 in a leaf, ``number`` a split's threshold or a leaf's value,
    ``left`` the child for values up to the threshold (its sibling follows it), ``roots`` each tree's first node."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    number: np.ndarray
    left: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.repeat(self.roots[:, None], len(x), axis=1)
        rows = np.arange(len(x))[None, :]
        while (inner := self.feature[node] >= 0).any():
            above = ~(x[rows, self.feature[node]] <= self.number[node])  # so is what isn't a number
            node = np.where(inner, self.left[node] + above, node)
        found = np.ascontiguousarray(self.number[node].T)  # or a row's sum would depend on how many rows are asked for
        return self.base + found.sum(axis=1)


def best_splits(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of several nodes of equal size, the column and threshold that lower the squared error of ``y`` most, and
    whether that lowers it at all.

    ``x`` is nodes x rows x columns, ``y`` is nodes x rows.
    """
    nodes, n, columns = x.shape
    order = np.argsort(x, axis=1, kind="stable")
    values, each = np.take_along_axis(x, order, axis=1), np.arange(nodes)
    sums = np.cumsum(y[each[:, None, None], order], axis=1)[:, :-1]
    total = y.sum(axis=1)[:, None, None]
    below = np.arange(1, n)[:, None]
    gain = sums**2 / below + (total - sums) ** 2 / (n - below) - total**2 / n
    gain[values[:, 1:] == values[:, :-1]] = 0  # equal values stay together
    gain = gain.reshape(nodes, -1)
    best = np.argmax(gain, axis=1)
    at, column = np.divmod(best, columns)
    return column, values[each, at, column], gain[each, best] > 1e-12 * np.maximum(1.0, total[:, 0, 0] ** 2)


def best_split(x: np.ndarray, y: np.ndarray) -> tuple[int, float] | None:
    """The best column and threshold for a single node; None if no cut lowers its error."""
    column, threshold, lower = best_splits(x[None], y[None])
    return (int(column[0]), float(threshold[0])) if lower[0] else None


def fit_each(series: list[tuple[np.ndarray, np.ndarray]], trees: int, depth: int, rate: float, row_share: float, feature_share: float, seed: int) -> list[SeriesTrees]:
    """Fit ``trees`` trees to squared error for each series (features, values), each on a random share of its rows and columns.

    The series grow side by side: nodes of equal size are parted together, whichever series they belong to. A
    series' trees depend on its own rows and the settings alone. A single row, or equal values, give a constant.
    """
    x, y = (np.concatenate(parts) for parts in zip(*series))
    lengths, columns = [len(values) for _, values in series], x.shape[1]
    starts = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(series)), lengths)
    base = np.array([values.mean() for _, values in series])
    fitted = base[owner]
    chance = {n: np.random.default_rng(seed) for n in set(lengths)}
    n_columns = max(1, round(feature_share * columns))
    roots, grown, count = [], [], 0  # nodes of all series are numbered together, and told apart at the end
    for _ in range(trees):
        drawn = {n: (rng.permutation(n)[: max(1, round(row_share * n))], np.sort(rng.permutation(columns)[:n_columns])) for n, rng in chance.items()}
        sample = np.concatenate([drawn[n][0] + start for n, start in zip(lengths, starts)])
        seen = np.stack([drawn[n][1] for n in lengths])
        error = y - fitted
        # Every row passes down the tree, but only the sampled ones shape it.
        rows, at, of = np.arange(len(y)), owner.copy(), np.arange(len(series))
        roots.append(count + of)
        for level in range(depth + 1):
            sample = sample[np.argsort(at[sample], kind="stable")]
            sizes = np.bincount(at[sample], minlength=len(of))
            first = np.cumsum(sizes) - sizes
            value, column, threshold, split = np.zeros(len(of)), np.zeros(len(of), int), np.zeros(len(of)), np.zeros(len(of), bool)
            for n in np.unique(sizes):
                alike = np.flatnonzero(sizes == n)
                members = sample[first[alike, None] + np.arange(n)]
                value[alike] = rate * error[members].mean(axis=1)
                if level < depth and n > 1:
                    shown = seen[of[alike]]
                    found, threshold[alike], split[alike] = best_splits(x[members[:, :, None], shown[:, None, :]], error[members])
                    column[alike] = shown[np.arange(len(alike)), found]
            count += len(of)
            child = 2 * (np.cumsum(split) - 1)
            grown.append((of, np.where(split, column, -1), np.where(split, threshold, value), np.where(split, count + child, 0)))

            sample = sample[split[at[sample]]]
            done = ~split[at[rows]]
            fitted[rows[done]] += value[at[rows[done]]]
            rows = rows[~done]
            here = at[rows]
            at[rows] = child[here] + ~(x[rows, column[here]] <= threshold[here])
            of = np.repeat(of[split], 2)
            if not len(of):
                break

    of, feature, number, left = (np.concatenate(parts) for parts in zip(*grown))
    by_series = np.argsort(of, kind="stable")
    sizes = np.bincount(of, minlength=len(series))
    place = np.empty(count, int)
    place[by_series] = np.arange(count) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.where(feature >= 0, place[left], 0)
    roots = place[np.array(roots, int).reshape(-1, len(series))]
    return [SeriesTrees(float(base[i]), roots[:, i], feature[own], number[own], left[own]) for i, own in enumerate(np.split(by_series, np.cumsum(sizes)[:-1]))]


def fit(x: np.ndarray, y: np.ndarray, trees: int, depth: int, rate: float, row_share: float, feature_share: float, seed: int) -> SeriesTrees:
    """The trees of a single series; see ``fit_each``."""
    return fit_each([(x, y)], trees, depth, rate, row_share, feature_share, seed)[0]
