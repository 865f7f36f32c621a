"""Credentials in documents, with false positives removed by a random forest.

Candidates are long unbroken strings of letters and digits, and whatever is
assigned to names such as password or token. Most of them are checksums,
identifiers, paths or plain words. A random forest, trained from findings that
people have labelled, tells these from real credentials by the candidate's
length, the changes between kinds of character along it, how much of it
consists of dictionary words, the path it was found in, the words next to it and
whether it is assigned to such a name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstat.llm.order import by_chance
from tabstat.session import settled

TRAIN_ROWS = 20_000
NEAR = 60
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_NAME = r"(?:passw|passphrase|passcode|pass(?![a-z])|pwd|secret|token|key|credential)\w{0,30}[\"'`\])]{0,3}[ \t]{0,9}(?::[ \t]{0,9}\w{1,30}[ \t]{0,9}=|[:=]{1,2}>?)[ \t]{0,9}"
_NAMED = re.compile(_NAME, re.I)
_ASSIGNED = re.compile(_NAME + "[\"'`]{0,3}$", re.I)
_QUOTED = re.compile(r"""(["'`])((?:(?!\1)[^\\]|\\.)+)\1""", re.S)
_UNQUOTED = re.compile(r"""["'`]*(\S+)""")
_JOINT = re.compile(r"[&;,?][\w-]*$")
_WORD = re.compile(r"[^\W\d_]{3,}")
_PATH = re.compile(r"test|example|sample|mock|fixture|doc|lock|vendor", re.I)


def _values(text: str) -> Iterator[tuple[int, str]]:
    """What is assigned to telling names: quoted values whole, others up to the next space or telling name, without closing marks."""
    names = list(_NAMED.finditer(text))
    for m, following in zip(names, [*(n.start() for n in names[1:]), len(text)]):
        value = _QUOTED.match(text, m.end())
        if value:
            yield value.start(2), value.group(2)
        elif value := _UNQUOTED.match(text, m.end(), following):
            found = _JOINT.sub("", value.group(1)) if value.end() == following < len(text) else value.group(1)
            if found := found.rstrip(",;)]}\"'`"):
                yield value.start(1), found


def candidates(text: str | None) -> Iterator[tuple[int, str, str, str]]:
    """Start, string, and the text before and after each candidate.

    These are unbroken strings of 16 or more characters with a letter and a
    digit, and values of any length and characters assigned to telling names. A
    long string within a longer value is a candidate of its own.
    """
    text = text or ""
    long = ((m.start(), m.group()) for m in _CANDIDATE.finditer(text))
    strings = {(at, found) for at, found in long if any(c.isdigit() for c in found) and any(c.isalpha() for c in found)}
    for at, found in sorted(strings.union(_values(text))):
        end = at + len(found)
        yield at, found, text[max(0, at - NEAR) : at], text[end : end + NEAR]


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


class Describer:
    """The forest's inputs for a candidate, with word lists taken from labelled findings."""

    def __init__(self, rows: list[dict]):
        near, total, self.words = {0: Counter(), 1: Counter()}, Counter(), set()
        for r in rows:
            words = {w.lower() for w in _WORD.findall(f"{r['before']} {r['after']}")}
            near[r["is_secret"]].update(words)
            total[r["is_secret"]] += 1
            self.words |= {w for w in words if len(w) > 3}
        self.hints = {w: math.log((near[1][w] + 1) / (total[1] + 2) * (total[0] + 2) / (near[0][w] + 1)) for w in near[0] | near[1] if near[0][w] + near[1][w] >= 5}

    def describe(self, path: str | None, before: str | None, found: str, after: str | None) -> list[float]:
        kinds = [_kind(c) for c in found]
        changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
        covered = sum(len(w) for w in _WORD.findall(found) if w.lower() in self.words)
        hints = [self.hints.get(w.lower(), 0.0) for w in _WORD.findall(f"{before} {after}")]
        shares = [kinds.count(k) / len(found) for k in range(4)]
        return [float(len(found)), changes / len(found), len(set(found)) / len(found), covered / len(found), float(bool(_PATH.search(path or ""))), float(bool(_ASSIGNED.search(before or ""))), max(hints, default=0.0), min(hints, default=0.0), *shares]


def train_filter(findings: DataFrame, train_rows: int = TRAIN_ROWS, seed: int = 1) -> tuple[Describer, RandomForestClassificationModel]:
    """A describer and forest from labelled findings (path, before, candidate, after, is_secret), about ``train_rows`` of them at most.

    Rows without a candidate or label are left out; some of each label are needed.
    """
    rows = findings.where("candidate != '' and is_secret is not null")
    share = min(1.0, train_rows / max(1, rows.count()))
    rows = settled(rows.where(by_chance(share, "candidate", "before")))
    sample = [r.asDict() for r in rows.select("path", "before", "candidate", "after", F.col("is_secret").cast("int").alias("is_secret")).collect()]
    if len({r["is_secret"] for r in sample}) < 2:
        raise ValueError("labelled findings of both kinds are needed")
    describer = Describer(sample)
    x = [(describer.describe(r["path"], r["before"], r["candidate"], r["after"]), float(r["is_secret"])) for r in sample]
    training = rows.sparkSession.createDataFrame(x, "x array<double>, label double").select(array_to_vector("x").alias("features"), "label")
    return describer, RandomForestClassifier(numTrees=30, maxDepth=6, seed=seed).fit(training)


def find_credentials(docs: DataFrame, findings: DataFrame, path_col: str = "source") -> DataFrame:
    """One row per credential in the documents: doc_id, start, length, shown and score.

    ``start`` counts code points; ``shown`` is the beginning of the string, the
    rest masked; ``score`` is the share of the forest's votes, at least 0.5.
    Documents without any have no row; null and empty texts have none, and
    repeated rows report theirs each.
    """
    describer, forest = train_filter(findings)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc_id, path, text in zip(batch["doc_id"].to_pylist(), batch["path"].to_pylist(), batch["text"]):
                out += [(doc_id, at, len(found), found[:4] + "***", describer.describe(path, before, found, after)) for at, found, before, after in candidates(text.as_py())]
            columns = list(zip(*out)) if out else [()] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "start", "length", "shown", "x"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(path_col).cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    found = rows.mapInArrow(run, "doc_id long, start long, length long, shown string, x array<double>")
    scored = forest.transform(found.withColumn("features", array_to_vector("x")))
    return scored.withColumn("score", vector_to_array("probability")[1]).where("score >= 0.5").select("doc_id", "start", "length", "shown", "score")
