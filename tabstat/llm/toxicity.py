"""Toxicity by a weighted grammar of clauses.

Small finite-state transducers are composed. The first one reads words and
writes symbols: insult, threat, target, negation, reported speech. The second
one reads a clause's symbols and writes what the clause does: insults or
threatens, aims it at somebody, denies it, or reports it. A text is scored by
its clauses, never by a word alone; the weights of the kinds of clause are
fitted to labelled texts, and so is the list of insulting word beginnings.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.order import by_chance
from tabstat.session import read_table, settled

TRAIN_ROWS = 12_000
STEMS = 400
_WORD = re.compile(r"[^\W\d_]+")
_ENDS = re.compile(r"[.!?;:\n]")

# Words of English, German, French and Spanish that decide what a clause does.
THREATS = "kill hurt destroy stab shoot töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your he she they him her them du dich er sie ihr tu vous il elle ils tú usted él ella ellos".split()
NEGATIONS = "not never no nicht kein keine nie pas jamais nunca ningún".split()
REPORTS = "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó".split()

#: What a clause does, by its state when the insult or threat comes.
_STEP = {("said", "N"): "denied", ("said", "R"): "reported", ("denied", "R"): "reported", ("reported", "N"): "reported"}
KINDS = ["said", "denied", "reported", "aimed", "threat"]


def clause_kinds(symbols: str) -> set[str]:
    """What the clause with these symbols (I insult, T threat, Y target, N negation, R report) does."""
    state, kinds = "said", set()
    for s in symbols:
        if s in "IT":
            kinds |= {state} | ({"threat"} if s == "T" else set())
        state = _STEP.get((state, s), state)
    return kinds | ({"aimed"} if kinds and "Y" in symbols else set())


class ClauseGrammar:
    """The composed transducers for a list of insulting word beginnings."""

    def __init__(self, stems: list[str]):
        self.symbols = {w: s for s, words in (("T", THREATS), ("Y", TARGETS), ("N", NEGATIONS), ("R", REPORTS)) for w in words}
        self.stems = tuple(stems)
        self.finder = ahocorasick.Automaton()
        for word in {*stems, *THREATS}:
            self.finder.add_word(word, len(word))
        if len(self.finder):
            self.finder.make_automaton()

    def symbol(self, word: str) -> str:
        return "I" if self.stems and word.startswith(self.stems) else self.symbols.get(word, "")

    def features(self, text: str | None) -> list[float]:
        """Logarithmic counts of the kinds of clause in a text, and whether it has any."""
        text, found, done = (text or "").lower(), Counter(), -1
        for end, size in self.finder.iter(text) if len(self.finder) else ():
            start = end - size + 1
            if start < done or (start and text[start - 1].isalpha()):
                continue
            begin = max(text.rfind(c, 0, start) for c in ".!?;:\n") + 1
            stop = _ENDS.search(text, end)
            done = stop.start() if stop else len(text)
            kinds = clause_kinds("".join(map(self.symbol, _WORD.findall(text, begin, done))))
            found.update(kinds)
            if not kinds:
                done = end
        return [math.log1p(found[k]) for k in KINDS] + [float(bool(found))]


def _prefixes(text: str | None) -> set[str]:
    words = set(_WORD.findall((text or "").lower()))
    return {w[:k] for w in words for k in range(3, min(len(w), 12) + 1)}


def _spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of the task each word beginning occurs."""
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"].to_pylist()):
            (toxic if label else clean).update(_prefixes(text.as_py()))
    keys = list(toxic)
    for k in range(0, len(keys), 50_000):
        part = keys[k : k + 50_000]
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array([toxic[w] for w in part]), pa.array([clean[w] for w in part])], names=["stem", "toxic", "clean"])


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic weights by Newton steps, with a small penalty that keeps them finite; without rows nothing is toxic."""
    if not len(x):
        return np.array([-1.0] + [0.0] * x.shape[1])
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], 0.1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return w


class ToxicityModel:
    """A clause grammar with the fitted weight of each kind of clause."""

    def __init__(self, stems: list[str], weights: np.ndarray):
        self.stems, self.weights = stems, weights

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        grammar = ClauseGrammar(self.stems)
        x = np.array([grammar.features(t) for t in texts]).reshape(-1, len(KINDS) + 1)
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + x @ self.weights[1:], -30, 30)))


def learn_toxicity(labelled: DataFrame, train_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """A model from rows of (text, toxic), at most about ``train_rows`` of them and settled beforehand.

    Word beginnings count as insulting when they occur in at least 1 % of the
    toxic texts (and in three) and hardly in others. They are taken by how well
    they tell the two apart, and only if they explain toxic texts that those
    before do not, so the other words of texts with many copies are left out.
    """
    n_toxic, n_all = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    counts = labelled.select("text", "toxic").coalesce(8).mapInArrow(_spread, "stem string, toxic long, clean long")
    counts = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    odds = F.col("clean") * F.lit(20.0 * n_toxic / max(1, n_all - n_toxic))
    best = counts.where(F.col("toxic") >= max(3, n_toxic / 100)).where(odds < F.col("toxic") / 2).withColumn("gain", F.col("toxic") - 5 * odds)
    found = [r["stem"] for r in best.orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem").limit(20 * STEMS).collect()]
    wanted = set(found)

    def holds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([sorted(_prefixes(t.as_py()) & wanted) for t in batch["text"]], pa.list_(pa.string()))], names=["stems"])

    texts: dict[str, set[int]] = {}
    for i, row in enumerate(labelled.where("toxic = 1").select("text").mapInArrow(holds, "stems array<string>").collect()):
        for stem in row["stems"]:
            texts.setdefault(stem, set()).add(i)
    stems, explained = [], set()
    for stem in found:
        new = texts.get(stem, set()) - explained
        if len(stems) < STEMS and len(new) >= max(2, n_toxic / 200):
            stems.append(stem)
            explained |= new

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ClauseGrammar(stems)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([grammar.features(t.as_py()) for t in batch["text"]], pa.list_(pa.float64())), batch["toxic"]], names=["x", "toxic"])

    rows = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(describe, "x array<double>, toxic int").collect()
    x = np.array([r["x"] for r in rows]).reshape(-1, len(KINDS) + 1)
    return ToxicityModel(stems, _fit(x, np.array([r["toxic"] for r in rows], float)))


def labelled_texts(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """About ``train_rows`` documents with their toxic label, chosen by hash; all if there are fewer.

    The labels chosen are few enough to be sent to every executor, whatever the size of the tables.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, train_rows / max(1, known.count()))
    known = known.where(by_chance(share, "doc_id"))
    return settled(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row (doc_id, held_out, score, predicted) per document; null and empty texts score as texts without such clauses."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = model.scores(t.as_py() for t in batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(score), pa.array((score >= 0.5).astype(np.int32))], names=["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, "doc_id long, held_out boolean, score double, predicted int")


def _with_fold(docs: DataFrame) -> DataFrame:
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), fold.alias("held_out"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them; the others are marked held_out."""
    docs = _with_fold(read_table(spark, folder, "documents"))
    return score_toxicity(docs, learn_toxicity(labelled_texts(docs.where("not held_out"), read_table(spark, folder, "labels"))))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose text scores below 0.5, with all their columns; learned from all labels."""
    model = learn_toxicity(labelled_texts(docs, labels))

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.scores(t.as_py() for t in batch["text"]) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
