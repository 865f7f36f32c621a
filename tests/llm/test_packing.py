"""Packed sequences: nothing lost, nothing over length, and as few as best fit on single pieces needs."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tabstat.llm.packing import length_patterns, pack, packed_corpus, repeat_counts, sequence_plan, sequences, token_pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _places(counts):
    """Every piece of a plan as (sequence, offset, length)."""
    for length, _, n, sequence, each, offset in sequence_plan(counts).tolist():
        yield from ((sequence + i // each, offset + i % each * length, length) for i in range(n))


def _best_fit(lengths, size):
    gaps = []
    for n in sorted(lengths, reverse=True):
        fits = [g for g in gaps if g >= n]
        gap = min(fits, default=size)
        if fits:
            gaps.remove(gap)
        gaps.append(gap - n)
    return len(gaps)


@pytest.mark.parametrize("low,high,n", [(1, 101, 3000), (1, 12, 500), (45, 101, 800), (34, 35, 100), (60, 61, 7), (100, 101, 5)])
def test_plan_holds_every_piece_in_few_sequences(low, high, n):
    lengths = np.random.default_rng(n).integers(low, high, n)
    counts = np.bincount(lengths, minlength=101)
    filled = defaultdict(list)
    for sequence, offset, length in _places(counts):
        filled[sequence].append((offset, length))
    assert sorted(length for s in filled.values() for _, length in s) == sorted(lengths.tolist())
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 100
    assert len(filled) <= 1.01 * _best_fit(lengths.tolist(), 100) + 1


def test_least_squares_uses_up_the_histogram():
    patterns = length_patterns(np.arange(1, 101), 100)
    assert (patterns.sum(1) == 100).all()
    wanted = np.bincount(patterns.ravel(), np.repeat(np.random.default_rng(1).random(len(patterns)) * 50, 3), 101)
    repeats = repeat_counts(patterns, wanted)
    used = np.bincount(patterns.ravel(), np.repeat(repeats, 3), 101)
    assert repeats.min() >= 0 and np.abs(used - wanted)[1:].sum() < 0.01 * wanted[1:].sum()


def test_plan_does_not_grow_with_the_corpus():
    counts = np.random.default_rng(3).integers(0, 50, 201)
    assert len(sequence_plan(counts * 10**8)) < 4 * len(sequence_plan(counts)) + 4000


def test_documents_come_back_from_their_sequences(spark):
    texts = [None, "", "word", "some more words " * 40, *["one and the same text"] * 300, "long " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    packed = pack(token_pieces(docs, PATH, 64, 0).selectExpr("*", "octet_length(ids) / 4 as length", "'x' as row", "1 as part"), 64)
    rows, held = packed.collect(), {r["sequence_id"]: r["ids"] for r in sequences(packed).collect()}
    plain, found = Tokenizer.from_file(PATH), defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] * 4 == len(found[r["doc_id"]])
        found[r["doc_id"]] += held[r["sequence_id"]][4 * r["offset"] :][: len(r["ids"])]
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i], "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
    assert max(map(len, held.values())) <= 4 * 64


def test_query_on_odd_rows_and_none(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5), (None, None, None)], "doc_id long, text string, offset int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = packed_corpus(spark, str(tmp_path), PATH).collect()
    assert sorted((r["doc_id"] or 0, r["length"]) for r in rows) == [(0, 1), (1, 3), (1, 3)]
    assert {r["ids_crc32"] for r in rows if r["doc_id"] is None} == {zlib.crc32(bytes(4))}
    assert sorted(r["offset"] for r in rows)[0] == 0 and len({r["sequence_id"] for r in rows}) == 1
    docs.limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert packed_corpus(spark, str(tmp_path / "none"), PATH).count() == 0


def test_pieces_that_cannot_fit_are_named(spark):
    with pytest.raises(ValueError, match="9 tokens"):
        pack(spark.createDataFrame([(9,)], "length long"), 8)
