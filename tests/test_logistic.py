"""Shared logistic fits against separate ones, and greedy selection against refits of every candidate."""

import numpy as np
import pytest

from tabstat.operators import logistic
from tabstat.operators.logistic import ALL_ROWS, Model, backward_path, elimination_path, fit, forward_path, standardised


def _refit(x, y, penalty=1.0):
    """Weights by plain gradient descent on all of x and an intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.append(np.full(x.shape[1] - 1, penalty), 0.0)
    pace = 1 / (0.25 * np.linalg.eigvalsh(x.T @ x)[-1] + penalty)
    w = ahead = np.zeros(x.shape[1])
    for i in range(4000):
        after = ahead - pace * (x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) + ridge * ahead)
        w, ahead = after, after + i / (i + 3) * (after - w)
    return w


def _accuracy(x, y, fold, columns):
    out = []
    for f in range(5):
        train = fold != f
        w = _refit(x[train][:, columns], y[train])
        out.append(np.mean((x[~train][:, columns] @ w[:-1] + w[-1] > 0) == (y[~train] > 0.5)))
    return float(np.mean(out))


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 4)) * [1, 5, 0.1, 1] + [0, 3, 0, 1]
    y = (x[:, 1] / 5 + 20 * x[:, 2] + rng.normal(size=400) > 0.5).astype(float)
    fold = np.arange(400) % 5
    rows = [(*map(float, r), float(c), int(f)) for r, c, f in zip(x, y, fold)]
    frame = spark.createDataFrame(rows, "a double, b double, c double, d double, y double, fold int").repartition(6)
    return standardised(frame, "abcd", "y", "fold"), (x - x.mean(0)) / x.std(0), y, fold


def test_weights_equal_separate_fits(data, monkeypatch):
    monkeypatch.setattr(logistic, "FAN_IN", 2)
    rows, x, y, fold = data
    models = fit(rows, [Model((0, 1, 2, 3), ALL_ROWS, np.zeros(5)), Model((2, 1), 3, np.zeros(3)), Model((), 0, np.zeros(1))], tolerance=1e-9)
    assert models[0].weights == pytest.approx(_refit(x, y), abs=1e-3)
    assert models[1].weights == pytest.approx(_refit(x[fold != 3][:, [2, 1]], y[fold != 3]), abs=1e-3)
    rate = y[fold != 0].mean()
    assert models[2].weights == pytest.approx([np.log(rate / (1 - rate))], abs=1e-4)


def test_elimination_start_is_close(data):
    rows, x, y, _ = data
    whole = fit(rows, [Model((0, 1, 2, 3), ALL_ROWS, np.zeros(5))])[0]
    assert whole.without_column(3).weights == pytest.approx(_refit(x[:, :3], y), abs=0.05)


def test_selection_takes_the_best_candidate_of_each_step(data):
    rows, x, y, fold = data
    chosen = []
    for column, size, accuracy in forward_path(rows, 4):
        others = {c: _accuracy(x, y, fold, [*chosen, c]) for c in range(4) if c not in chosen}
        assert accuracy == pytest.approx(others[column], abs=0.005) and accuracy >= max(others.values()) - 0.005
        chosen.append(column)
        assert size == len(chosen)
    left = [0, 1, 2, 3]
    for column, size, accuracy in backward_path(rows, 4):
        others = {c: _accuracy(x, y, fold, [k for k in left if k != c]) for c in left}
        assert accuracy == pytest.approx(others[column], abs=0.005) and accuracy >= max(others.values()) - 0.005
        left.remove(column)
        assert size == len(left)


def test_elimination_drops_the_smallest_weight(data):
    rows, x, y, fold = data
    left = [0, 1, 2, 3]
    for column, size, accuracy in elimination_path(rows, 4):
        assert size == len(left) and accuracy == pytest.approx(_accuracy(x, y, fold, left), abs=0.005)
        assert column == left[int(np.argmin(np.abs(_refit(x[:, left], y)[:-1])))]
        left.remove(column)


def test_separable_constant_and_one_class_data(spark):
    rows = [(float(i), 1.0, float(i > 20), i % 5) for i in range(40)]
    table = standardised(spark.createDataFrame(rows, "a double, b double, y double, fold int"), "ab", "y", "fold")
    assert forward_path(table, 2)[0][0] == 0
    assert [round(a, 6) for *_, a in forward_path(table.where("y = 0"), 2)] == [1.0, 1.0]
    assert [a for *_, a in forward_path(table.limit(0), 2)] == [0.0, 0.0]
