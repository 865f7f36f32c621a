"""Documents that contain test items, found with a BM25 index of the items.

The roles of a search are turned round: the small, known side is indexed, and
every passage of the corpus is a query. Impacts are divided by the score of the
item with itself, so one threshold suits all items. A query is evaluated with
block-max WAND: the greatest impacts of its terms bound what any item can get,
then what any block of items can get, and only blocks that may pass are scored.
What passes is verified: both the question and the answer must be there word
for word, up to small edits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.order import numbered
from tabstat.llm.words import hash_words, mixed, text_bytes
from tabstat.session import read_table

INDEX_BYTES = 4_000_000
BLOCK = 16
K1, B = 1.2, 0.75
ANSWER = 8
_SENTENCE_END = re.compile(r"[.!?]\s+")


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's text before its last sentence, and that sentence with at least ``ANSWER`` words; twice a short or single one."""
    ends = [m.end() for m in _SENTENCE_END.finditer(text.rstrip())]
    for end in reversed(ends):
        if len(text[end:].split()) >= ANSWER:
            return text[:end], text[end:]
    return text, text


def _words(texts: list[str]) -> list[np.ndarray]:
    words, _, bounds = hash_words(*text_bytes(pa.array(texts, pa.string())))
    return [words[a:b] for a, b in zip(bounds, bounds[1:])]


def _triples(words: np.ndarray) -> np.ndarray:
    width = min(3, len(words))
    out = np.zeros(len(words) - width + 1 if width else 0, np.uint64)
    for k in range(width):
        out = mixed(out * np.uint64(3) + words[k : k + len(out)])
    return out


class ItemIndex:
    """An inverted index of test items with the greatest impact of each term per block of items."""

    def __init__(self, items: list[tuple[int, str]], threshold: float = 0.6, overlap: float = 0.6):
        self.threshold, self.overlap = threshold, overlap
        texts = [(i, t, w) for (i, t), w in zip(items, _words([t for _, t in items])) if len(w)]
        self.ids = [i for i, _, _ in texts]
        self.parts = [[w for w in _words(list(question_and_answer(t))) if len(w)] for _, t, _ in texts]
        self.reach = max((len(w) for _, _, w in texts), default=1)
        pairs = [np.unique(w, return_counts=True) for _, _, w in texts]
        owner = np.repeat(np.arange(len(pairs)), [len(t) for t, _ in pairs])
        self.terms, term, df = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in pairs)]), return_inverse=True, return_counts=True)
        tf = np.concatenate([np.zeros(0), *(n for _, n in pairs)])
        length = np.array([len(w) for _, _, w in texts], float)
        norm = K1 * (1 - B + B * length / max(1.0, length.mean() if len(length) else 1.0))
        impact = np.log1p((len(pairs) - df + 0.5) / (df + 0.5))[term] * tf * (K1 + 1) / (tf + norm[owner])
        impact /= np.bincount(owner, impact, len(pairs))[owner]
        self.items = self._lists(term, owner, impact)
        block = owner // BLOCK
        keys, at = np.unique(term * (len(pairs) // BLOCK + 1) + block, return_inverse=True)
        top = np.zeros(len(keys))
        np.maximum.at(top, at, impact)
        self.blocks = self._lists(keys // (len(pairs) // BLOCK + 1), keys % (len(pairs) // BLOCK + 1), top)
        self.most = np.zeros(len(self.terms) + 1)
        np.maximum.at(self.most, term, impact)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.terms >> np.uint64(44)).astype(np.int64)] = True

    def _lists(self, term: np.ndarray, to: np.ndarray, impact: np.ndarray):
        order = np.argsort(term, kind="stable")
        return to[order], impact[order], np.searchsorted(term[order], np.arange(len(self.terms) + 1))

    def _sums(self, lists, terms: np.ndarray, size: int) -> np.ndarray:
        to, impact, bounds = lists
        n = bounds[terms + 1] - bounds[terms]
        at = np.repeat(bounds[terms] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(to[at], impact[at], size)

    def _numbers(self, words: np.ndarray) -> np.ndarray:
        """The number of each word's term; one past the last for words of no item."""
        out = np.full(len(words), len(self.terms))
        some = np.flatnonzero(self.maybe[(words >> np.uint64(44)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.terms, words[some]), len(self.terms) - 1)
        out[some] = np.where(self.terms[at] == words[some], at, len(self.terms))
        return out

    def search(self, column: pa.Array) -> Iterator[dict[int, float]]:
        """For each text its verified items and their best scores.

        Passages are twice as long as the longest item and overlap by half, so
        every item lies within one.
        """
        words, _, bounds = hash_words(*text_bytes(column))
        if not self.ids:
            yield from ({} for _ in range(len(column)))
            return
        numbers = self._numbers(words)
        sums = np.concatenate([[0.0], np.cumsum(self.most[numbers])])
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            found: dict[int, float] = {}
            starts = np.arange(lo, max(lo + 1, hi - self.reach), self.reach)
            ends = np.minimum(starts + 2 * self.reach, hi)
            for start, end in zip(*(x[sums[ends] - sums[starts] >= self.threshold - 1e-6] for x in (starts, ends))):
                terms = np.unique(numbers[start:end])
                terms = terms[terms < len(self.terms)]
                if self.most[terms].sum() < self.threshold - 1e-6:
                    continue
                blocks = self._sums(self.blocks, terms, len(self.ids) // BLOCK + 1) >= self.threshold - 1e-6
                if blocks.any():
                    scores = self._sums(self.items, terms, len(self.ids))
                    for item in np.flatnonzero((scores >= self.threshold) & blocks[np.arange(len(scores)) // BLOCK]).tolist():
                        if self._verified(item, words[start:end]):
                            found[self.ids[item]] = max(float(scores[item]), found.get(self.ids[item], 0.0))
            yield found

    def _verified(self, item: int, passage: np.ndarray) -> bool:
        for part in self.parts[item]:
            width = min(3, len(part))
            there = _triples(passage) if width == 3 else np.concatenate([_triples(passage[k : k + width]) for k in range(len(passage) - width + 1)] or [np.zeros(0, np.uint64)])
            if np.isin(_triples(part), there).mean() < self.overlap:
                return False
        return True


def item_indexes(items: DataFrame, id_col: str = "item_id") -> Iterator[ItemIndex]:
    """Indexes of all items, each over a bounded number of bytes, so that it can be sent to every executor."""
    rows = items.where("text is not null").select(F.col(id_col).alias("item"), "text", F.octet_length("text").alias("size"))
    rows = numbered(rows, ["size", "item", "text"], ("size",)).withColumn("chunk", F.floor(F.col("size_before") / INDEX_BYTES))
    for chunk in sorted(r[0] for r in rows.select("chunk").distinct().collect()):
        yield ItemIndex([(r["item"], r["text"]) for r in rows.where(F.col("chunk") == chunk).select("item", "text").collect()])


def _finder(index: ItemIndex) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(d, i, s) for d, items in zip(batch["doc_id"].to_pylist(), index.search(batch["text"])) for i, s in items.items()]
            docs, items, scores = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(items, pa.int64()), pa.array(scores, pa.float64())], names=["doc_id", "item_id", "score"])

    return run


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row (doc_id, item_id, score) for each test item in each document; clean documents have no row.

    ``score`` is the item's BM25 score as a share of the best possible one.
    Null and empty texts and items match nothing; repeated rows are reported
    each. Items beyond the size of one index take a further pass over the
    documents.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    for index in item_indexes(items.withColumn("item_id", F.col("item_id").cast("long"))):
        found = found.union(rows.mapInArrow(_finder(index), "doc_id long, item_id long, score double"))
    return found


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no test item, with all their columns."""

    def without(index: ItemIndex) -> Callable:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not found for found in index.search(batch["text"])], pa.bool_()))

        return run

    schema = docs.schema
    for index in item_indexes(items):
        docs = docs.mapInArrow(without(index), schema)
    return docs


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
