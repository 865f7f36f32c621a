"""Many L2-regularised logistic regressions over the same rows at once, and feature selection with them.

A model is a set of features and a fold that it does not learn from. One pass
over the table gives every model its loss, gradient and Hessian, together with
the rows of its own fold that it classifies rightly; Newton steps follow on the
driver, from sums whose size does not depend on the number of rows. Selection
by cross-validated accuracy compares all candidates of a step in all folds in
the same few passes, and starts each from the model before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.session import settled

ALL_ROWS = -1
FAN_IN = 32


@dataclass
class Model:
    """Coefficients of the features ``columns`` and of the intercept, which comes last."""

    columns: tuple[int, ...]
    fold: int
    weights: np.ndarray
    hessian: np.ndarray | None = None
    accuracy: float = 0.0

    def with_column(self, column: int) -> Model:
        """The start of a model with one more feature."""
        return Model((*self.columns, column), self.fold, np.insert(self.weights, len(self.columns), 0.0))

    def without_column(self, column: int) -> Model:
        """The start of a model without a feature: the minimum of this model's quadratic form where its weight is 0."""
        at = self.columns.index(column)
        way = np.linalg.solve(self.hessian, np.eye(len(self.weights))[at])
        weights = self.weights - way * (self.weights[at] / way[at])
        return Model((*self.columns[:at], *self.columns[at + 1 :]), self.fold, np.delete(weights, at))


def standardised(df: DataFrame, features: Sequence[str], label: str, fold: str) -> DataFrame:
    """(x, y, fold) with features of mean 0 and population sd 1; a constant feature is 0."""
    stats = df.agg(*[f(F.col(c)) for c in features for f in (F.avg, F.stddev_pop)]).first()
    parts = [(F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0) for c, m, s in zip(features, stats[::2], stats[1::2])]
    return settled(df.select(F.array(*parts).alias("x"), F.col(label).cast("double").alias("y"), F.col(fold).cast("int").alias("fold")))


def _sums(models: list[Model]):
    """Per model: loss, gradient and Hessian on its training rows, and its right and all answers in its fold."""
    columns = [np.array(m.columns, int) for m in models]
    folds = np.array([m.fold for m in models])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if not len(batch):
                continue
            y, fold = batch["y"].to_numpy()[:, None], batch["fold"].to_numpy()[:, None]
            x = np.column_stack([batch["x"].flatten().to_numpy().reshape(len(batch), -1), np.ones(len(batch))])
            weights = np.zeros((x.shape[1], len(models)))
            for i, m in enumerate(models):
                weights[columns[i], i], weights[-1, i] = m.weights[:-1], m.weights[-1]
            score, learns = x @ weights, fold != folds
            chance = 1 / (1 + np.exp(-np.clip(score, -500, 500)))
            loss = ((np.logaddexp(0, score) - y * score) * learns).sum(0)
            gradient = x.T @ ((chance - y) * learns)
            right = ((score > 0) == (y > 0.5)) & ~learns
            spread = chance * (1 - chance) * learns
            parts = []
            for i, own in enumerate(columns):
                used = np.append(own, x.shape[1] - 1)
                part = x[:, used]
                parts += [[loss[i], right[:, i].sum(), (~learns[:, i]).sum()], gradient[used, i], ((part * spread[:, i : i + 1]).T @ part).ravel()]
            now = np.concatenate(parts)
            total = now if total is None else total + now
        if total is not None:
            yield _row(total)

    return run


def _row(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["total"])


def _added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = [np.frombuffer(t.as_py()) for batch in batches for t in batch["total"]]
    if totals:
        yield _row(np.sum(totals, 0))


def _measure(rows: DataFrame, models: list[Model]) -> list[tuple[float, float, np.ndarray, np.ndarray]]:
    """(loss, accuracy in its fold, gradient, Hessian) of each model; partial sums are added up in a tree."""
    parts, n = rows.mapInArrow(_sums(models), "total binary"), rows.rdd.getNumPartitions()
    while n > FAN_IN:
        n = -(-n // FAN_IN)
        parts = parts.repartition(n).mapInArrow(_added, "total binary")
    none = np.zeros(sum(3 + len(m.weights) * (len(m.weights) + 1) for m in models))
    total, at, out = np.sum([none, *(np.frombuffer(r["total"]) for r in parts.collect())], 0), 0, []
    for m in models:
        k = len(m.weights)
        (loss, right, held), gradient = total[at : at + 3], total[at + 3 : at + 3 + k]
        out.append((loss, right / held if held else 0.0, gradient, total[at + 3 + k : at + 3 + k + k * k].reshape(k, k)))
        at += 3 + k + k * k
    return out


def fit(rows: DataFrame, models: list[Model], penalty: float = 1.0, tolerance: float = 1e-3) -> list[Model]:
    """The models fitted to ``rows`` (x, y, fold), each from the weights it comes with.

    Minimises the summed log loss plus ``penalty / 2`` times the squared
    weights without the intercept, until a Newton step would lower that by less
    than ``tolerance``. A step that raises it is halved.
    """
    fitted, open_ = list(models), {i: (m, np.inf, None) for i, m in enumerate(models)}
    while open_:
        numbers = list(open_)
        for i, (loss, accuracy, gradient, hessian) in zip(numbers, _measure(rows, [open_[i][0] for i in numbers])):
            model, before, step = open_[i]
            ridge = np.append(np.full(len(model.columns), penalty), 1e-9)
            loss += (ridge * model.weights**2).sum() / 2
            if loss > before + 1e-9 * abs(before) and np.abs(step).max() > 1e-9:
                open_[i] = Model(model.columns, model.fold, model.weights - step / 2), before, step / 2
                continue
            hessian = hessian + np.diag(ridge)
            gradient = gradient + ridge * model.weights
            step = -np.linalg.solve(hessian, gradient)
            if -gradient @ step < 2 * tolerance:
                fitted[i] = Model(model.columns, model.fold, model.weights, hessian, accuracy)
                del open_[i]
            else:
                open_[i] = Model(model.columns, model.fold, model.weights + step), loss, step
    return fitted


def _best_group(rows: DataFrame, groups: dict[int, list[Model]]) -> tuple[int, list[Model], float]:
    """The changed column whose models, one for each fold, have the highest mean accuracy; the lowest column on ties."""
    fitted = iter(fit(rows, [m for models in groups.values() for m in models]))
    groups = {column: [next(fitted) for _ in models] for column, models in groups.items()}
    accuracy = {column: float(np.mean([m.accuracy for m in models])) for column, models in groups.items()}
    best = min(accuracy, key=lambda c: (-accuracy[c], c))
    return best, groups[best], accuracy[best]


def forward_path(rows: DataFrame, n_features: int, folds: int = 5) -> list[tuple[int, int, float]]:
    """(feature, size, accuracy) of each step that adds the feature with the highest cross-validated accuracy."""
    now, path = [Model((), f, np.zeros(1)) for f in range(folds)], []
    left = set(range(n_features))
    while left:
        column, now, accuracy = _best_group(rows, {c: [m.with_column(c) for m in now] for c in sorted(left)})
        left.remove(column)
        path.append((column, len(path) + 1, accuracy))
    return path


def backward_path(rows: DataFrame, n_features: int, folds: int = 5) -> list[tuple[int, int, float]]:
    """(feature, size left, accuracy) of each step that removes the feature whose removal leaves the highest accuracy."""
    now, path = fit(rows, [Model(tuple(range(n_features)), f, np.zeros(n_features + 1)) for f in range(folds)]), []
    for size in range(n_features - 1, 0, -1):
        column, now, accuracy = _best_group(rows, {c: [m.without_column(c) for m in now] for c in sorted(now[0].columns)})
        path.append((column, size, accuracy))
    return path


def elimination_path(rows: DataFrame, n_features: int, folds: int = 5) -> list[tuple[int, int, float]]:
    """(feature, size, accuracy): for each size from all features down to one, the accuracy and the feature that goes next.

    That is the feature with the smallest absolute weight in a model of all rows.
    """
    now, path = [Model(tuple(range(n_features)), f, np.zeros(n_features + 1)) for f in (ALL_ROWS, *range(folds))], []
    while True:
        now = fit(rows, now)
        whole = now[0]
        _, column = min(zip(np.abs(whole.weights[:-1]), whole.columns))
        path.append((column, len(whole.columns), float(np.mean([m.accuracy for m in now[1:]]))))
        if len(whole.columns) == 1:
            return path
        now = [m.without_column(column) for m in now]
