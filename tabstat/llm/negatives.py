"""Hard negatives from embeddings: rows of another label that score close to an anchor's positives.

The search is exact and uses an inverted multi-index. Vectors are cut in two
halves, each half has a codebook, and a cell holds the rows with one pair of
codes. For an anchor, the score of a row in a cell is at most the sum of two
half bounds: anchor half times code, plus the length of the anchor half times
the largest distance of a row from that code. A heap visits cells by falling
sums and stops once no unvisited cell can change the answer.

All rows lie in segments of equal size, sorted by label and cell. Spark brings
blocks of anchors together with the segments they need, first those with their
own label for the positives, then all for the windows below each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstat.llm.order import numbered
from tabstat.session import settled

CODES = 16
SAMPLE = 8_192
SEGMENT = 16_384
ANCHORS = 4_096
STEP = 2_048
NO_ID = -(2**63)


def codebook(vectors: np.ndarray, codes: int = CODES, steps: int = 8) -> np.ndarray:
    """Centres of a k-means of the given vectors."""
    centres = np.unique(vectors, axis=0)
    centres = centres[np.linspace(0, len(centres) - 1, min(codes, len(centres))).astype(int)]
    for _ in range(steps):
        near = nearest(vectors, centres)
        n = np.bincount(near, minlength=len(centres))
        sums = np.stack([np.bincount(near, v, len(centres)) for v in vectors.T], 1)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(1) - 2 * vectors @ centres.T, 1)


def falling_sums(first: list[float], second: list[float]) -> Iterator[tuple[float, int, int]]:
    """(sum, i, j) for all pairs from two falling lists, the largest sums first."""
    heap = [(-first[0] - second[0], 0, 0)] if first and second else []
    while heap:
        total, i, j = heappop(heap)
        yield -total, i, j
        if j + 1 < len(second):
            heappush(heap, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heappush(heap, (-first[i + 1] - second[0], i + 1, 0))


class Segment:
    """Rows sorted by cell, with the codes that occur and how far rows lie from them."""

    def __init__(self, vectors: np.ndarray, cells: np.ndarray, centres: list[np.ndarray]):
        self.order = np.argsort(cells, kind="stable")
        self.vectors, codes = vectors[self.order], np.divmod(cells[self.order], CODES)
        self.starts = np.searchsorted(cells[self.order], np.arange(CODES**2 + 1))
        half = len(centres[0][0])
        self.halves = slice(0, half), slice(half, None)
        self.codes, self.centres, self.radii = [], [], []
        for part, code, book in zip(self.halves, codes, centres, strict=True):
            far = np.zeros(CODES)
            np.maximum.at(far, code, np.sqrt(((self.vectors[:, part] - book[code]) ** 2).sum(1)))
            held = np.unique(code)
            self.codes.append(held)
            self.centres.append(book[held])
            self.radii.append(far[held])

    def visit(self, anchor: np.ndarray, lowest: float, certain: Callable[[float], bool]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places of rows, their scores), cells with higher bounds first, until ``certain`` holds for the next bound.

        Cells whose bound is below ``lowest`` are left out.
        """
        bounds, names = [], []
        for part, codes, book, radii in zip(self.halves, self.codes, self.centres, self.radii, strict=True):
            bound = book @ anchor[part] + np.sqrt((anchor[part] ** 2).sum()) * radii
            bound += 1e-9 * np.abs(bound) + 1e-6
            order = np.argsort(-bound)
            bounds.append(bound[order].tolist())
            names.append(codes[order].tolist())
        held, n = [], 0
        for bound, i, j in falling_sums(*bounds):
            if bound < lowest:
                break
            if n >= STEP:
                yield self._scored(held, anchor)
                held, n = [], 0
                if certain(bound):
                    return
            cell = names[0][i] * CODES + names[1][j]
            lo, hi = self.starts[cell], self.starts[cell + 1]
            if lo < hi:
                held.append(np.arange(lo, hi))
                n += hi - lo
        if held:
            yield self._scored(held, anchor)

    def _scored(self, held: list[np.ndarray], anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.concatenate(held)
        return self.order[at], self.vectors[at] @ anchor


class Best:
    """The first ``n`` of the rows seen so far: higher scores first, ties by smaller id and row."""

    def __init__(self, n: int):
        self.n, self.rows, self.scores = n, np.zeros(0, np.int64), np.zeros(0)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(rows) > self.n:
            keep = scores >= np.partition(scores, -self.n)[-self.n]
            rows, scores = rows[keep], scores[keep]
        rows, scores = np.append(self.rows, rows), np.append(self.scores, scores)
        first = np.lexsort((rows, ids[rows], -scores))[: self.n]
        self.rows, self.scores = rows[first], scores[first]

    def certain(self, bound: float) -> bool:
        """Whether no row with a score up to ``bound`` can come in."""
        return len(self.rows) == self.n and self.scores[-1] > bound


def _vectors(table: pa.Table, dims: int) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, dims).astype(float)


def _positives(centres: list[np.ndarray], dims: int, wanted: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(anchors):
            segment = Segment(_vectors(rows, dims), rows["cell"].to_numpy(), centres)
            number, ids, labels = (rows[c].to_numpy() for c in ("row", "id", "label"))
            for anchor, row, label in zip(_vectors(anchors, dims), anchors["row"].to_pylist(), anchors["label"].to_pylist()):
                best = Best(wanted)
                for at, scores in segment.visit(anchor, -np.inf, best.certain):
                    keep = (labels[at] == label) & (number[at] != row)
                    best.add(at[keep], scores[keep], ids)
                out += [(row, s, ids[at], number[at]) for at, s in zip(best.rows.tolist(), best.scores.tolist())]
        return _table(out, ["anchor", "score", "id", "row"])

    return run


def _negatives(centres: list[np.ndarray], dims: int, wanted: int, low: int, high: int):
    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(anchors):
            segment = Segment(_vectors(rows, dims), rows["cell"].to_numpy(), centres)
            number, ids, labels = (rows[c].to_numpy() for c in ("row", "id", "label"))
            for anchor, row, label, positives in zip(_vectors(anchors, dims), *(anchors[c].to_pylist() for c in ("row", "label", "positives"))):
                windows = {s: Best(wanted) for s in positives if s >= 0}
                if not windows or (labels == label).all():
                    continue

                def certain(bound: float) -> bool:
                    return all(100 * bound < low * s or best.certain(bound) for s, best in windows.items())

                for at, scores in segment.visit(anchor, low * min(windows) / 100, certain):
                    other = labels[at] != label
                    at, scores = at[other], scores[other]
                    for s, best in windows.items():
                        keep = (100 * scores >= low * s) & (100 * scores <= high * s)
                        best.add(at[keep], scores[keep], ids)
                out += [(row, s, found, ids[at], number[at]) for s, best in windows.items() for at, found in zip(best.rows.tolist(), best.scores.tolist())]
        return _table(out, ["anchor", "positive_score", "score", "id", "row"])

    return run


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else ((),) * len(names)
    return pa.table({name: pa.array(map(int, c), pa.int64()) for name, c in zip(names, columns)})


def _coded(centres: list[np.ndarray], dims: int, scale: int):
    half = len(centres[0][0])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.floor(scale * _vectors(pa.table(batch), dims))
            cells = nearest(vectors[:, :half], centres[0]) * CODES + nearest(vectors[:, half:], centres[1])
            steps = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * dims)
            whole = pa.ListArray.from_arrays(steps, pa.array(vectors.ravel()).cast(batch["vector"].type.value_type))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "label", "is_anchor")), whole, pa.array(cells, pa.int32())], names=["id", "label", "is_anchor", "vector", "cell"])

    return run


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and positive, the best rows of another label within a window below the positive's score.

    ``vectors`` needs vec_id, label and embedding; ``anchor`` says which rows
    are anchors. Components become ``floor(scale * x)``, and a score is the
    inner product of two such rows. An anchor's positives are its best
    ``positives`` other rows of its label; negatives have another label and
    between ``low`` and ``high`` per cent of the positive's score. Rows without
    a label, a vector or with a component that is null or not finite take no
    part; shorter vectors end in zeros. Repeated rows are rows of their own,
    and ties go to the smaller vec_id, null first. The codebooks come from a sample of at
    most ``2 * SAMPLE`` rows and affect the speed only.
    """
    x = F.col("embedding")
    sound = F.col("label").isNotNull() & (F.size(x) > 0) & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.where(sound).select(F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("id"), F.col("label").cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("is_anchor"), x.alias("vector"))
    found = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    n, dims = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return vectors.sparkSession.createDataFrame([], found)
    kind = rows.schema["vector"].dataType.simpleString()
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(dims) - F.size("vector"))).cast(kind))
    some = rows.where(F.xxhash64("id", "vector") / 2.0**63 < 2 * SAMPLE / n - 1).select("vector").limit(2 * SAMPLE).toArrow()
    some = np.floor(scale * _vectors(some, dims)) if len(some) else np.zeros((1, dims))
    centres = [codebook(part) for part in (some[:, : dims // 2], some[:, dims // 2 :])]

    schema = f"id long, label long, is_anchor boolean, vector {kind}, cell int"
    placed = numbered(rows.mapInArrow(_coded(centres, dims, scale), schema), ["label", "cell", "id"])
    placed = settled(placed.withColumn("row", F.col("row").cast("long")).withColumn("segment", F.expr(f"row div {SEGMENT}")))
    anchors = settled(placed.where("is_anchor").select(*[F.col(c).alias(c) for c in ("row", "id", "label", "vector")]))
    blocks = -(-anchors.count() // ANCHORS)
    anchors = anchors.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(max(blocks, 1))))
    index = placed.select("segment", "row", "id", "label", "cell", "vector").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks, 1) - 1).cast("long"))))
    index = index.groupBy("segment", "block")

    own = anchors.join(placed.select(F.col("segment").alias("segment"), F.col("label").alias("label")).distinct(), "label").select("segment", "block", "row", "label", "vector")
    near = index.cogroup(own.groupBy("segment", "block")).applyInArrow(_positives(centres, dims, positives), "anchor long, score long, id long, row long")
    order = F.desc("score"), "id", "row"
    near = near.withColumn("place", F.row_number().over(Window.partitionBy("anchor").orderBy(*order))).where(F.col("place") <= positives)
    near = settled(near.select("anchor", F.col("score").alias("positive_score"), F.col("id").alias("positive_id"), F.col("row").alias("positive")))

    lists = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_set("positive_score").alias("positives"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit((n - 1) // SEGMENT).cast("long"))).alias("segment")
    asked = anchors.join(lists, "row").select(every, "block", "row", "label", "vector", "positives")
    below = index.cogroup(asked.groupBy("segment", "block")).applyInArrow(_negatives(centres, dims, negatives, low, high), "anchor long, positive_score long, score long, id long, row long")
    below = below.withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "positive_score").orderBy(*order))).where(F.col("rank") <= negatives)
    below = below.select("anchor", "positive_score", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = near.join(below, ["anchor", "positive_score"]).join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
    ids = [F.nullif(name, F.lit(NO_ID)).alias(name) for name in ("anchor_id", "positive_id", "negative_id")]
    return named.select(*ids[:2], "rank", ids[2], "positive_score", "negative_score")
