"""The similarity join against all pairs compared one by one."""

import random

import numpy as np
import pytest

from tabstat.llm.jaccard import block_entries, jaccard_groups, keep_one_of_each_group

SPACES = " \t\n\x0b\x0c\r"


def _words(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in SPACES:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


def _expected(rows, width, percent):
    sets = []
    for _, text in rows:
        w = _words(text)
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((d, len(s), first[g], n) for (d, _), s, g, n in zip(rows, sets, group, links))


def _corpus(seed):
    """Made-up texts: families of edited copies, exact copies, a passage that many share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 5)))
    passage = [word() for _ in range(30)]
    texts = [None, "", " \n\t", "one", "ONE", "one two three", "a b c d", "a b c d e", "x " * 3000, "x " * 3000]
    for _ in range(12):
        base = [word() for _ in range(rng.randint(5, 200))] + rng.choice([[], passage])
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [(i * 3 - 20, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("width,percent,block", [(4, 85, 2_000_000), (5, 80, 300)])
def test_same_links_as_all_pairs(spark, width, percent, block):
    rows = _corpus(width)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, set_id string").repartition(3)
    got = jaccard_groups(docs, width, percent, block)
    assert sorted(map(tuple, got.collect())) == _expected(rows, width, percent)


def test_one_document_of_each_group_stays(spark):
    same = " ".join(map(str, range(40)))
    rows = [(4, same), (2, same), (2, same), (9, same + " more"), (5, "another text of its own"), (7, None), (None, "no id here at all"), (2, "a second text under the same id")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 2, 5, 7]


def test_empty_table(spark):
    assert jaccard_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_share_an_index_entry(percent):
    rng = np.random.default_rng(percent)
    pairs = 0
    for _ in range(3000):
        n = int(rng.integers(1, 60))
        both = rng.integers(0, 2**64, 2 * n, dtype=np.uint64)
        cut, more = int(rng.integers(0, n // 4 + 1)), int(rng.integers(0, n // 4 + 1))
        a, b = np.unique(both[:n]), np.unique(both[cut : n + more])
        if 100 * len(np.intersect1d(a, b)) >= percent * len(np.union1d(a, b)):
            pairs += 1
            assert len(np.intersect1d(block_entries(a, percent), block_entries(b, percent)))
    assert pairs > 100


def test_rows_that_repeat_as_a_whole(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, text)] * 50 + [(2, text + " more"), (3, "another text altogether with few words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["component_id"], r["n_links"]) for r in jaccard_groups(docs).collect()}
    assert got == {(1, 1, 50), (2, 1, 50), (3, 3, 0)}
    assert sorted(r["doc_id"] for r in keep_one_of_each_group(docs).collect()) == [1, 3]
