"""Roots, proofs and changed rows against a plain tree built in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tabstat.llm import merkle

COLUMNS = ["doc_id", "lang", "text"]


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _leaf(row):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _root_and_siblings(nodes):
    """The root and, for each node, its siblings level by level."""
    siblings, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, members = [], []
        for at in range(0, len(nodes), 8):
            run = nodes[at : at + 8]
            for i in range(len(run)):
                for leaf in below[at + i]:
                    siblings[leaf] += "".join(run[:i] + run[i + 1 :])
            upper.append(_hash("".join(run)))
            members.append([leaf for group in below[at : at + 8] for leaf in group])
        nodes, below = upper, members
    return nodes[0], siblings


def _expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: _root_and_siblings([_leaf(r) for r in groups[g]]) for g in names}
    root, above = _root_and_siblings([trees[g][0] for g in names])
    for g, outer in zip(names, above):
        for row, own in zip(groups[g], trees[g][1]):
            yield row[0], _leaf(row), trees[g][0], root, _hash(own + outer)


@pytest.mark.parametrize("height", [1, 2, 4])
def test_equal_to_a_plain_tree(spark, height):
    rows = [(i * 37 % 600, "en", f"Text {i}") for i in range(600)]
    rows += [(1000 + i, f"l{i % 11}", "é" * i) for i in range(60)]
    rows += [(7, None, None), (None, "one", "A"), (8, "é", ""), (8, "é", ""), (8, "é", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("node", F.lit(1)).withColumn("key", F.lit("x"))
    changed = {r[0] for r in rows if r[0] is not None and r[0] % 5 == 0}
    found = {"text": F.when(F.col("doc_id") % 5 == 0, F.upper("text")).otherwise(F.col("text"))}
    got = merkle.verify(docs.repartition(7), COLUMNS, found, height=height).collect()
    plain = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got]
    assert sorted(plain, key=str) == sorted(_expected(rows), key=str)
    differs = {r[0] for r in rows if r[0] in changed and r[2] and r[2].upper() != r[2]}
    assert {r["doc_id"] for r in got if not r["verified"]} == differs
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got)


def test_single_row_and_none(spark):
    docs = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, text string")
    row = merkle.verify(docs, COLUMNS, {}).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] == _leaf((1, "en", "a"))
    assert row["proof_sha256"] == _hash("")
    assert merkle.verify(docs.limit(0), COLUMNS, {}).count() == 0
