"""Fingerprints against exact sets, and the edit and order of the comparison with the next document."""

import hashlib
import random

from pyspark.sql import functions as F

from tabstat.llm.fingerprints import compare_with_next, containment, distinct_shingles, fingerprint, merge, resemblance


def _set(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_estimates_are_near_the_exact_values(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(60):
        a = [str(rng.randrange(10**6)) for _ in range(rng.choice([3, 40, 900]))]
        keep = rng.randint(0, len(a))
        rows.append((" ".join(a), " ".join(a[:keep] + [str(rng.randrange(10**6)) for _ in range(rng.choice([0, 30, 500]))])))
    df = spark.createDataFrame([*rows, (None, ""), ("One  two", "one\ntwo")], "a string, b string")
    df = df.select("a", "b", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    out = df.select("a", "b", resemblance(F.col("x"), F.col("y")).alias("j"), containment(F.col("x"), F.col("y")).alias("c"), distinct_shingles(F.col("x")).alias("n"))
    for r in out.collect():
        a, b = _set(r["a"]), _set(r["b"])
        assert abs(r["j"] - (len(a & b) / len(a | b) if a | b else 1)) < 0.2
        assert abs(r["c"] - (len(a & b) / len(a) if a else 1)) < 0.3
        assert abs(r["n"] - len(a)) <= (0 if len(a) < 128 else 0.4 * len(a))


def test_parts_merge_into_the_whole(spark):
    w = [str(i * i) for i in range(700)]
    df = spark.createDataFrame([(" ".join(w), " ".join(w[:304]), " ".join(w[300:]))], "all string, a string, b string")
    row = df.select(fingerprint(F.col("all")), merge(fingerprint(F.col("a")), fingerprint(F.col("b")))).first()
    assert row[0] == row[1] and len(row[0]) == 128


def test_next_document_and_edit(spark):
    rows = [(5, "é" * 10), (9, None), (-2, "one two three four five six"), (7, "xyz"), (7, "xyz"), (1, "")]
    got = compare_with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    order = sorted(rows, key=lambda r: -r[0])
    want = []
    for (d, t), (_, n) in zip(order, order[1:] + order[:1]):
        t, n = t or "", n or ""
        edited = t[: len(t) - len(t) // 3] + n[: len(t) // 3]
        want.append((d, len(t), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in got) == sorted(want)
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in got)
    assert len({r["fingerprint"] for r in got if r["doc_id"] == 7}) == 1


def test_empty_table(spark):
    assert compare_with_next(spark.createDataFrame([], "doc_id long, text string")).count() == 0
