"""The search equals a comparison of all pairs, whatever it skips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstat.llm import negatives
from tabstat.llm.negatives import Segment, codebook, falling_sums, hard_negatives, nearest


def _expected(rows):
    rows = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    dims = max(len(v) for *_, v in rows)
    rows = [(i, label, np.array(v + [0] * (dims - len(v)))) for i, label, v in rows]
    for at, (anchor, label, q) in enumerate(rows):
        if anchor is None or anchor % 10:
            continue
        scored = sorted((-int(q @ v), i, other) for n, (i, other, v) in enumerate(rows) if n != at)
        for s, positive, _ in [r for r in scored if r[2] == label][:5]:
            fits = [r for r in scored if r[2] != label and 30 * -s <= 100 * -r[0] <= 90 * -s][:10]
            yield from ((anchor, positive, rank, i, -s, -t) for rank, (t, i, _) in enumerate(fits, 1))


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_equals_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "SEGMENT", 150)
    monkeypatch.setattr(negatives, "ANCHORS", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 6))
    kinds = rng.integers(0, 9, 500)
    vectors = (centres[kinds] + spread * rng.normal(size=(500, 6))).astype(np.float32)
    rows = [(i, int(k) // 3, v.tolist()) for i, (k, v) in enumerate(zip(kinds, vectors))]
    rows += [(600, 1, None), (601, 1, []), (610, 1, [1.0, None]), (620, None, [1.0] * 6), (630, 2, [float("nan")] * 6), (640, 2, [float("inf")]), (650, 0, [0.5, 0.25]), (660, 7, [1.0] * 6)]
    rows += [(1000 + i, 2, vectors[0].tolist()) for i in range(40)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("row", F.lit(1)).repartition(5)
    got = [tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]
    expected = list(_expected(rows))
    assert len(expected) > 500 and sorted(got) == sorted(expected)


def test_repeated_rows_and_none(spark):
    rows = [(10, 0, [1.0, 0.0])] * 3 + [(3, 1, [0.5, 0.0]), (3, 1, [0.5, 0.0]), (None, 1, [0.5, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == 3 * 2 * 3 and {r["positive_id"] for r in got} == {10}
    assert hard_negatives(frame.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(frame, F.lit(False)).count() == 0


def test_sums_fall():
    rng = np.random.default_rng(1)
    first, second = (sorted(rng.random(n).tolist(), reverse=True) for n in (7, 5))
    sums = list(falling_sums(first, second))
    assert len({(i, j) for _, i, j in sums}) == 35
    assert [s for s, *_ in sums] == sorted((a + b for a in first for b in second), reverse=True)


def test_search_leaves_cells_out():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(16, 8))[rng.integers(0, 16, 20_000)] * 100 + rng.normal(size=(20_000, 8))
    centres = [codebook(vectors[:, :4]), codebook(vectors[:, 4:])]
    segment = Segment(vectors, nearest(vectors[:, :4], centres[0]) * negatives.CODES + nearest(vectors[:, 4:], centres[1]), centres)
    best = negatives.Best(5)
    seen = 0
    for rows, scores in segment.visit(vectors[0], -np.inf, best.certain):
        seen += len(rows)
        best.add(rows, scores, np.arange(len(vectors)))
    assert seen < 10_000
    assert best.scores.tolist() == pytest.approx(np.sort(vectors @ vectors[0])[::-1][:5].tolist())
