"""Packing of tokenized documents into sequences of a fixed length.

Sequences are planned from the histogram of piece lengths, which has at most
as many entries as a sequence has tokens, however large the corpus is:

1. Patterns of two or three lengths that fill a sequence are enumerated.
2. Non-negative least squares finds how often to repeat each pattern so that
   together they use up the histogram.
3. The counts are rounded, without using more pieces than there are.
4. What is left is packed by best fit, longest first, on counts of equal
   lengths and of equal gaps.

Pieces are then numbered in the order of their length, and each finds its
sequence and place from its number alone.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.order import numbered
from tabstat.llm.tokens import word_encoder
from tabstat.session import read_table, settled

PARTNERS = 12
STEPS = 400


def length_patterns(lengths: np.ndarray, size: int, partners: int = PARTNERS) -> np.ndarray:
    """Patterns of two or three of the given lengths that fill a sequence to the last token.

    Every length is the longest of up to ``partners`` patterns, with second
    lengths spread evenly; the third length is 0 in patterns of two.
    """
    lengths = np.sort(lengths)
    found = []
    for a in lengths[lengths < size].tolist():
        b = lengths[lengths <= min(a, size - a)]
        c = size - a - b
        fits = (c <= b) & ((c == 0) | np.isin(c, lengths))
        b, c = b[fits], c[fits]
        if len(b):
            spread = np.unique(np.linspace(0, len(b) - 1, partners).astype(int))
            found.append(np.column_stack([np.full(len(spread), a), b[spread], c[spread]]))
    return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 3), np.int64)


def repeat_counts(patterns: np.ndarray, counts: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative repeats of the patterns whose lengths come closest to ``counts`` (by length) in least squares.

    Accelerated projected gradient; each length is weighted by its number of
    patterns, which bounds the step.
    """
    counts = counts.astype(float)
    counts[0] = 0
    often = np.bincount(patterns.ravel(), minlength=len(counts)).astype(float)
    weight = 1 / np.maximum(often, 1)
    weight[0] = 0
    now = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(steps):
        used = np.bincount(patterns.ravel(), np.repeat(ahead, patterns.shape[1]), len(counts))
        after = np.maximum(ahead + (weight * (counts - used))[patterns].sum(1) / patterns.shape[1], 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, now, pace = after + (pace - 1) / faster * (after - now), after, faster
    return now


def sequence_plan(counts: np.ndarray) -> np.ndarray:
    """Where pieces go, given the number of pieces of each length from 0 to the size of a sequence.

    Rows (length, first, n, sequence, each, offset): the n pieces of this
    length from number ``first`` on go to the sequences from ``sequence`` on,
    ``each`` to one, starting at ``offset``.
    """
    size, left = len(counts) - 1, counts.astype(np.int64).copy()
    left[0] = 0
    taken, rows, sequences = np.zeros(size + 1, np.int64), [], 0

    def put(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        rows.append((length, taken[length], n, sequence, each, offset))
        taken[length] += n
        left[length] -= n

    gaps: list[int] = []
    open_at = defaultdict(list)

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if not open_at[gap]:
                insort(gaps, gap)
            open_at[gap].append((sequence, n))

    patterns = length_patterns(np.flatnonzero(left), size)
    repeats = np.rint(repeat_counts(patterns, left)).astype(np.int64) if len(patterns) else np.zeros(0, np.int64)
    for i in np.argsort(-repeats, kind="stable").tolist():
        runs = [(int(x), int(k)) for x, k in zip(*np.unique(patterns[i], return_counts=True)) if x]
        n = min(int(repeats[i]), *(int(left[x]) // k for x, k in runs))
        if n > 0:
            offset = 0
            for length, each in runs:
                put(length, n * each, sequences, each, offset)
                offset += length * each
            leave(size - offset, sequences, n)
            sequences += n

    for length in range(size, 0, -1):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = size // length
                n = -(-int(left[length]) // each)
                gap, sequence = size, sequences
                sequences += n
            else:
                gap = gaps[at]
                sequence, n = open_at[gap].pop()
                if not open_at[gap]:
                    gaps.pop(at)
                each = gap // length
            full = min(n, int(left[length]) // each)
            if full:
                put(length, full * each, sequence, each, size - gap)
                leave(gap - each * length, sequence, full)
            rest = int(left[length]) if full < n else 0
            if rest:
                put(length, rest, sequence + full, rest, size - gap)
                leave(gap - rest * length, sequence + full, 1)
                full += 1
            leave(gap, sequence + full, n - full)
    return np.array(rows, np.int64).reshape(-1, 6)


def _pieces(tokenizer: str, size: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = word_encoder(tokenizer)
        for batch in batches:
            rows, held = [], 0
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"])):
                ids += end
                n = len(ids) // 4
                starts = [0, *range(n % size or size, n, size)]
                rows += [(doc_id, i, a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
                held += len(ids)
                if held > 1 << 24:
                    yield _piece_rows(rows)
                    rows, held = [], 0
            yield _piece_rows(rows)

    return run


def _piece_rows(rows: list) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), (), ())
    types = pa.int64(), pa.int32(), pa.int64(), pa.binary()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "ids"])


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """(doc_id, piece, start, ids) of every document: its token ids and the end id, cut only where they exceed ``size``.

    The last pieces of a long document are full and the first has the rest.
    ``ids`` are little-endian 32-bit integers. A null text has the end id alone.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_pieces(tokenizer, size, end_id), "doc_id long, piece int, start long, ids binary")


def pack(pieces: DataFrame, size: int, length: str = "length") -> DataFrame:
    """The rows with ``sequence_id`` and ``offset``, in as few sequences of ``size`` tokens as the plan finds.

    ``length`` names the column with the number of tokens, from 1 to ``size``.
    Places in a sequence follow one another without gaps from 0 on. Repeated
    rows are separate pieces. Only the histogram of lengths and the plan made
    from it, some tens of thousands of rows at any corpus size, are on the driver.
    """
    tokens = F.col(length).cast("long")
    rows = settled(pieces.select(F.struct("*").alias("piece"), tokens.alias("tokens"), F.monotonically_increasing_id().alias("at")))
    counts = np.zeros(size + 1, np.int64)
    for n, often in rows.groupBy("tokens").count().collect():
        if n is None or not 0 < n <= size:
            raise ValueError(f"a piece of {n} tokens does not fit a sequence of {size}")
        counts[n] = often
    plan = sequence_plan(counts)
    first = (np.cumsum(counts) - counts)[plan[:, 0]] + plan[:, 1]
    order = np.argsort(first)
    first, (tokens_each, _, _, sequence, each, offset) = first[order], plan[order].T

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch["row"].to_numpy()
            i = np.searchsorted(first, number, "right") - 1
            at = number - first[i]
            places = pa.array(sequence[i] + at // each[i]), pa.array(offset[i] + at % each[i] * tokens_each[i])
            yield pa.RecordBatch.from_arrays([batch["piece"], *places], names=["piece", "sequence_id", "offset"])

    piece = rows.schema["piece"].dataType.simpleString()
    placed = numbered(rows, ["tokens", "at"]).select("piece", F.col("row").cast("long").alias("row"))
    return placed.mapInArrow(place, f"piece {piece}, sequence_id long, offset long").select("piece.*", "sequence_id", "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, ids): the joined ids of all pieces of each sequence, from packed pieces that still have their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_corpus(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document, or of its pieces, in training sequences of 2,048 tokens, with a digest of its ids.

    ``tokenizer`` is a byte-level tokenizer file; without it, the 50,257-id
    vocabulary in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, folder, "documents"), tokenizer, size=2048, end_id=0)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pack(pieces.select("doc_id", "piece", "start", length, F.crc32("ids").alias("ids_crc32")), 2048)
