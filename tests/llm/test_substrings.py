"""Removal of repeated 400-byte strings against a dictionary of all of them."""

import hashlib
import random
from collections import Counter

import pytest

from tabstat.llm import substrings
from tabstat.llm.substrings import remove_repeats, without_repeats


def _expected(rows):
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(b[i : i + 400] for b in data for i in range(len(b) - 399))
    out = []
    for (d, _), b in zip(rows, data):
        gone = bytearray(len(b))
        for i in range(len(b) - 399):
            if seen[b[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        kept = bytes(c for c, g in zip(b, gone) if not g)
        out.append((d, len(b), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def _corpus(seed):
    """Made-up texts with shared passages of about 400 bytes, edited copies, loops and odd rows."""
    rng = random.Random(seed)
    words = lambda n: " ".join("".join(rng.choice("abcdefé ") for _ in range(rng.randint(1, 9))) for _ in range(n))
    shared = [words(k)[:n] for k, n in ((120, 399), (120, 400), (120, 401), (120, 420), (200, 640), (400, 1500))]
    texts = [None, "", "short", "a" * 399, "a" * 400, "b" * 401, "ab" * 700, "Ha " * 500, "x" + "Ha " * 150]
    for _ in range(40):
        text = words(rng.randint(1, 90))
        for _ in range(rng.randint(0, 3)):
            piece = rng.choice(shared)
            text += piece[rng.randint(0, 30) :] + words(rng.randint(0, 60))
        texts.append(text)
    for t in texts[-12:]:
        cut = rng.randrange(len(t))
        texts.append(t[:cut] + "#" + t[cut + 1 :])
    texts += texts[-3:]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("seed,block", [(1, 1 << 18), (2, 1000)])
def test_same_bytes_go_as_by_dictionary(spark, tmp_path, monkeypatch, seed, block):
    monkeypatch.setattr(substrings, "BLOCK", block)
    rows = _corpus(seed)
    rows += rows[5:8]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(map(tuple, without_repeats(spark, str(tmp_path)).collect())) == _expected(rows)


def test_pieces_do_not_depend_on_blocks(monkeypatch):
    import numpy as np

    data = np.frombuffer("".join(t or "" for _, t in _corpus(3)).encode(), np.uint8)
    bounds = np.array([0, 700, 700, 5000, len(data)])
    found = []
    for block in (1 << 18, 331):
        monkeypatch.setattr(substrings, "BLOCK", block)
        found.append([np.concatenate(c).tolist() for c in zip(*substrings.find_pieces(data, bounds))])
    assert found[0] == found[1]


def test_spans_and_rest(spark):
    twice = "".join(chr(97 + i * i % 23) + str(i) for i in range(150))
    docs = spark.createDataFrame([(1, "é" + twice + "end"), (2, twice), (3, "other")], "doc_id long, text string")
    got = sorted((bytes(r["kept"]), [tuple(s) for s in r["removed"]]) for r in remove_repeats(docs).collect())
    assert got == [(b"", [(0, len(twice))]), ("éend".encode(), [(2, len(twice) + 2)])]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
