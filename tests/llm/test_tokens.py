"""Token files: exact round trip, and single documents without reading the rest."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyarrow import fs
from tokenizers import Tokenizer

from tabstat.llm import tokens
from tabstat.llm.tokens import WordEncoder, read_file, read_tokens, tokenized_corpus, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "\n", "a  b", "a \n b", "a\n  \nb c", " x", "  x", "don't  we'll 'S", "é ü z   k", "a | b | c", "<|endoftext|> x", "tab\t x \x1c y", "12 34 _ _a", "日本 語 テ"]


PLAIN = Tokenizer.from_file(PATH)
PLAIN.encode_special_tokens = True


def _plain(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts(monkeypatch):
    monkeypatch.setattr(tokens, "LONG", 40)
    monkeypatch.setattr(tokens, "SLICE", 900)
    monkeypatch.setattr(tokens, "KEPT_WORDS", 50)
    monkeypatch.setattr(tokens, "JOINED_WORDS", 3)
    rng, encoder = random.Random(5), WordEncoder(PATH)
    made = ["".join(rng.choice("ab c\n\t.,'|1é_²!  s") for _ in range(rng.randint(0, 200))) for _ in range(3000)]
    long = ["word after word, " * 100, "a\x01b \x00 c\x01", "Ab\n\nCd\n \u3000e \x85f\n\u3000g x² ½a.", "\nAb", "\n\n"]
    texts = [*ODD, *made, *long]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == _plain(text), repr(text)


def test_round_trip(spark, tmp_path):
    rows = [(i * 7 % 31 - 5, t) for i, t in enumerate(ODD)] + [(3, "same id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted(map(tuple, tokenized_corpus(spark, str(tmp_path), PATH).collect()), key=lambda r: r[1])
    start = 0
    for (doc_id, text), row in zip(sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), got, strict=True):
        ids = np.array([*_plain(text), 2], "<u4")
        assert row == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_single_documents_and_damage(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text number {i}") for i in range(50)], "doc_id long, text string").coalesce(1)
    files = write_tokens(docs, str(tmp_path), PATH, 2)
    assert [r["doc_id"] for r in read_tokens(files, str(tmp_path), [7, 30]).orderBy("doc_id").collect()] == [7, 30]
    path = files.first()["path"]
    data = bytearray(open(path, "rb").read())
    whole = zstandard.ZstdDecompressor().stream_reader(bytes(data), read_across_frames=True).read()
    first = [*_plain(f"text number {files.first()['first_id']}"), 2]
    assert np.frombuffer(whole, "<u4").tolist()[: len(first)] == first
    data[10] ^= 255
    open(path, "wb").write(data)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(read_file(fs.LocalFileSystem(), path))


def test_empty_table(spark, tmp_path):
    files = write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path), PATH, 2)
    assert read_tokens(files, str(tmp_path)).count() == 0
