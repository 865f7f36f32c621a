"""Language identification with bit-sliced Bloom filters over byte n-grams.

One table serves all languages: each slot is a bit mask with a bit for every
language. An n-gram's slots, combined with AND, give the mask of all languages
that know it, in one lookup. Over a text the bits are counted per language,
corrected for the share that the filter of that language returns by chance,
and the language with the most n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.order import by_chance
from tabstat.llm.words import text_bytes
from tabstat.session import read_table, settled

GRAM = 4
SLOTS = 1 << 20
HASHES = 2
TRAIN_ROWS = 5_000
LEAST_ROWS = 200
LEAST_SHARE = 2e-5
UNKNOWN = "und"
BLOCK = 1 << 21
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:65] = 32
_FOLD[91:97] = 32
_FOLD[123:128] = 32
_FOLD[65:91] = np.arange(97, 123)


def grams(data: np.ndarray) -> np.ndarray:
    """The n-gram that starts at each byte, as an integer; all but letters counts as a space."""
    b = _FOLD[data].astype(np.uint32)
    return b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24


def _slots(codes: np.ndarray) -> list[np.ndarray]:
    return [(codes * np.uint32(m) >> np.uint32(12)) for m in (0x9E3779B1, 0x85EBCA77)[:HASHES]]


def _lower(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.cast(pa.large_string()))


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in each language, per batch."""
    for batch in batches:
        data, bounds = text_bytes(_lower(batch["text"]))
        langs = batch["lang"].to_pylist()
        for lang in set(langs):
            own = [grams(data[a:b]) for a, b, x in zip(bounds, bounds[1:], langs) if x == lang and b - a >= GRAM]
            if own:
                codes, n = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(n)], names=["lang", "gram", "n"])


class LanguageFilters:
    """The filters of all languages, from (language, n-gram, share of the language's n-grams)."""

    def __init__(self, rows: list[tuple[str, int, float]]):
        self.languages = sorted({r[0] for r in rows})
        self.table = np.zeros((-(-len(self.languages) // 64) or 1, SLOTS), np.min_scalar_type(2 ** min(64, max(8, len(self.languages))) - 1))
        best: dict[int, float] = {}
        for _, gram, share in rows:
            best[gram] = max(share, best.get(gram, 0))
        for k, lang in enumerate(self.languages):
            codes = np.array([g for x, g, share in rows if x == lang and share >= best[g] / 4], np.uint32)
            for slot in _slots(codes):
                self.table[k // 64, slot] |= self.table.dtype.type(1 << k % 64)
        self.chance = np.array([np.mean(self._bit(self.table[k // 64], k)) ** HASHES for k in range(len(self.languages))])

    def _bit(self, masks: np.ndarray, k: int) -> np.ndarray:
        return masks >> masks.dtype.type(k % 64) & masks.dtype.type(1)

    def count(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Per row and language the number of known n-grams, without those known by chance."""
        known, total = np.zeros((len(self.languages), len(bounds) - 1)), np.maximum(np.diff(bounds) - GRAM + 1, 0)
        for at in range(0, len(data) - GRAM + 1, BLOCK):
            codes = grams(data[at : at + BLOCK + GRAM - 1])
            inside = np.ones(len(codes), bool)
            for k in range(1, GRAM):  # n-grams across two rows
                cut = bounds[(bounds - k >= at) & (bounds - k < at + len(codes))] - k - at
                inside[cut] = False
            first, last = np.searchsorted(bounds, at, "right") - 1, np.searchsorted(bounds, at + len(codes))
            rows = np.arange(first, last)
            starts = np.clip(bounds[first:last] - at, 0, len(codes))
            slots = _slots(codes)
            for word, table in enumerate(self.table):
                masks = table[slots[0]]
                for slot in slots[1:]:
                    masks &= table[slot]
                masks[~inside] = 0
                for k in range(64 * word, min(64 * word + 64, len(self.languages))):
                    sums = np.concatenate([[0], np.cumsum(self._bit(masks, k), dtype=np.int64)])
                    known[k, rows] += sums[np.append(starts[1:], len(codes))] - sums[starts]
        return np.maximum(0, (known.T - total[:, None] * self.chance) / (1 - self.chance))

    def predict(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = self.count(*text_bytes(_lower(batch["text"]))) if self.languages else np.zeros((len(batch), 1))
            best, names = counts.argmax(axis=1), self.languages or [UNKNOWN]
            score = counts.max(axis=1) / np.maximum(counts.sum(axis=1), 1e-9)
            lang = [names[k] if some else UNKNOWN for k, some in zip(best.tolist(), batch["letters"].to_pylist())]
            score = np.where(batch["letters"].to_numpy(zero_copy_only=False), score, 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(lang), pa.array(score)], names=["doc_id", "held_out", "lang_pred", "score"])


def learn_languages(docs: DataFrame, train_rows: int = TRAIN_ROWS) -> LanguageFilters:
    """Filters from rows of (text, lang) chosen by hash, about equally many of each language and ``train_rows`` in all.

    A language with fewer rows gives all of them, one with more at least
    ``LEAST_ROWS``, and copies of a text count once.
    Rows without a language are left out. A language knows the n-grams that
    make up at least ``LEAST_SHARE`` of its own, so what is collected is
    bounded, and that are not four times as common in another language.
    """
    known = docs.where("lang is not null and text is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    each = max(LEAST_ROWS, train_rows // max(1, len(sizes)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, each / n))])[F.col("lang")] if sizes else F.lit(1.0)
    sample = known.where(by_chance(share, "text")).dropDuplicates(["lang", "text"])
    counts = settled(sample.mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = {r[0]: r[1] for r in counts.groupBy("lang").agg(F.sum("n")).collect()}
    total = F.create_map(*[F.lit(x) for pair in totals.items() for x in pair])[F.col("lang")] if totals else F.lit(1)
    rows = counts.withColumn("share", F.col("n") / total).where(F.col("share") >= LEAST_SHARE)
    return LanguageFilters([tuple(r) for r in rows.select("lang", "gram", "share").collect()])


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The rows' doc_id and held_out with ``lang_pred`` and ``score``, the winner's share of all known n-grams.

    The prediction depends on the text alone. A text that is null or has no
    letter gets ``und`` and score 0; if no n-gram is known, the first language
    with score 0.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text", letters.alias("letters"))
    return rows.mapInArrow(filters.predict, "doc_id long, held_out boolean, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; the others are marked held_out."""
    third = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").withColumn("held_out", third)
    return identify_languages(docs, learn_languages(docs.where("not held_out")))
