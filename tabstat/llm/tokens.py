"""Token ids in seekable zstandard files.

A file holds one independent zstandard frame for each document, with its ids as
little-endian unsigned 32-bit integers. A skippable frame with the doc_ids (64
bits each, the lowest value for null) follows, then the seek table of the
public seekable format: for each frame its compressed size, its plain size and
a checksum of its content. Any zstandard tool can unpack the whole file; a
reader that knows the table fetches and unpacks single documents.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tabstat.session import output_dir, read_table, settled

IDS_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
NO_ID = -(2**63)
LONG = 1 << 20
SLICE = 1 << 23
KEPT_WORDS = 800_000
JOINED_WORDS = 200
BREAK, GAP = "\x01", "\x00"
_BEFORE_WORD = re.compile(r"(?= \w)")
BETWEEN_WORDS = r"([ \n][^\s\x0b\x1c-\x1f\x{85}\p{Z}])|([A-Za-zÀ-ÖØ-öø-ɏ])([.,;:!?|%&$*#\n])"


class WordEncoder:
    """Encodes columns of texts by their different words and remembers the ids of each word.

    The byte-level pattern always starts a new token at a space or line break
    before another character, and between a letter and a mark, so
    the ids of the pieces between such places are those of the whole text.
    Bare words go to the library many at a time, kept apart by a byte that no
    merge of the vocabulary contains. Strings of special tokens are ordinary text.
    """

    def __init__(self, path: str):
        self.texts, self.words = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.texts.encode_special_tokens = self.words.encode_special_tokens = True
        self.words.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        (self.gap,) = self.texts.encode(GAP, add_special_tokens=False).ids
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as 32-bit integers; a null has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE, "right")))
            if end == at + 1:
                parts = pa.array(_parts(texts[at].as_py()), pa.large_string())
                yield b"".join(ids for i in range(len(parts)) for ids in self._encode(parts[i : i + 1]))
            else:
                yield from self._encode(texts[at:end])
            at = end

    def _encode(self, texts: pa.Array) -> Iterator[bytes]:
        odd = pc.match_substring(texts, BREAK)
        marked = pc.replace_substring_regex(pc.if_else(odd, "", texts), BETWEEN_WORDS, rf"\2{BREAK}\1\3")
        pieces = pc.split_pattern(marked, BREAK)
        coded = pieces.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known, new = {}, words
        self._learn(new)
        found = [self.known[w] for w in words]
        ids, size = np.frombuffer(b"".join(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)) // 4
        which = coded.indices.to_numpy()
        n = size[which]
        ends = np.append(0, np.cumsum(n))
        data = ids[np.repeat((np.cumsum(size) - size)[which] - ends[:-1], n) + np.arange(ends[-1])].tobytes()
        bounds = (4 * ends[pieces.offsets.to_numpy()]).tolist()
        for text, is_odd, lo, hi in zip(texts, odd.to_pylist(), bounds, bounds[1:]):
            yield array("I", self.texts.encode(text.as_py(), add_special_tokens=False).ids).tobytes() if is_odd else data[lo:hi]

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words; a line break before a word is encoded apart."""
        after_break = [w for w in words if w[:1] == "\n" and w[1:].isalpha()]
        new = {w[1:] for w in after_break if w[1:] not in self.known}.union(words).difference(after_break)
        bare = [w for w in new if w.removeprefix(" ").isalpha()]
        other = ["\n", *new.difference(bare)]
        for w, e in zip(other, self.texts.encode_batch_fast(other, add_special_tokens=False)):
            self.known[w] = array("I", e.ids).tobytes()
        for i in range(0, len(bare), JOINED_WORDS):
            part = bare[i : i + JOINED_WORDS]
            ids = np.array(self.words.encode(GAP.join(part), add_special_tokens=False).ids, np.uint32)
            data, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self.gap)).tolist()
            starts = [0, *(end + 4 for end in ends)]
            self.known.update(zip(part, [data[a:b] for a, b in zip(starts, [*ends, len(data)], strict=True)], strict=True))
        for w in after_break:
            self.known[w] = self.known["\n"] + self.known[w[1:]]


def _parts(text: str) -> list[str]:
    """A text in parts of about LONG characters, cut before words."""
    parts, at = [], 0
    while at < len(text):
        cut = _BEFORE_WORD.search(text, at + LONG) if len(text) - at > LONG else None
        end = cut.start() if cut else len(text)
        parts.append(text[at:end])
        at = end
    return parts


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process."""
    return WordEncoder(path)


def _writer(folder: str, tokenizer: str, end_id: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        store, root = fs.FileSystem.from_uri(folder)
        path, out, encoder = f"{root}/{uuid.uuid4().hex}.zst", None, None
        pack, ids, table = zstandard.ZstdCompressor(level=1), [], []
        for batch in batches:
            if out is None and len(batch):
                store.create_dir(root, recursive=True)
                out, encoder = store.open_output_stream(path, compression=None), word_encoder(tokenizer)
            for doc_id, data in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"]) if len(batch) else ()):
                plain = data + struct.pack("<I", end_id)
                frame = pack.compress(plain)
                out.write(frame)
                ids.append(NO_ID if doc_id is None else doc_id)
                table.append((len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        if out:
            out.write(struct.pack("<II", IDS_MAGIC, 8 * len(ids)) + np.array(ids, "<i8").tobytes())
            out.write(struct.pack("<II", TABLE_MAGIC, 12 * len(ids) + 9) + np.array(table, "<u4").tobytes())
            out.write(struct.pack("<IBI", len(ids), 0x80, FOOTER_MAGIC))
            out.close()
            total = sum(size for _, size, _ in table) // 4
            yield pa.RecordBatch.from_pydict({"path": [path], "first_id": pa.array([None if ids[0] == NO_ID else ids[0]], pa.int64()), "n_docs": [len(ids)], "n_tokens": [total]})

    return run


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the ids of every document in ascending doc_id order; returns the list of files.

    One row per file: path, first_id, n_docs, n_tokens and ``start``, the number
    of ids in all files before. ``docs`` needs doc_id and text; a null text has
    the end id alone, null doc_ids come first, and equal ones are ordered by
    text. ``folder`` must be seen by all executors. Each attempt of a task writes
    a file of its own, and only files of finished tasks are in the list.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = settled(rows.mapInArrow(_writer(folder, tokenizer, end_id), "path string, first_id long, n_docs long, n_tokens long"))
    before = Window.orderBy(F.asc_nulls_first("first_id")).rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_file(store: fs.FileSystem, path: str, wanted: set | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """(doc_id, ids before it in the file, its ids as bytes) of all or only the wanted documents of a file."""
    with store.open_input_file(path) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != FOOTER_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        ids = np.frombuffer(file.read_at(8 * count, size - 17 - 20 * count), "<i8").tolist()
        unpack, at, start = zstandard.ZstdDecompressor(), 0, 0
        for doc_id, (packed, plain, check) in zip(ids, table.tolist()):
            doc_id = None if doc_id == NO_ID else doc_id
            if wanted is None or doc_id in wanted:
                data = unpack.decompress(file.read_at(packed, at), max_output_size=plain)
                if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != check:
                    raise ValueError(f"{path}: the ids of document {doc_id} are damaged")
                yield doc_id, start, data
            at, start = at + packed, start + plain // 4


def read_tokens(files: DataFrame, folder: str, wanted: Iterable[int] | None = None) -> DataFrame:
    """(doc_id, start, ids) of the documents in the listed files, or of the wanted ones; ids as little-endian bytes.

    ``start`` is the number of ids of all documents before.
    """
    chosen = None if wanted is None else set(wanted)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows, held = [], 0
                for doc_id, start, data in read_file(store, path, chosen):
                    rows.append((doc_id, before + start, data))
                    held += len(data)
                    if held > 8 * LONG:
                        yield _token_rows(rows)
                        rows, held = [], 0
                yield _token_rows(rows)

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(run, "doc_id long, start long, ids binary")


def _token_rows(rows: list) -> pa.RecordBatch:
    ids, starts, data = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(data, pa.binary())], names=["doc_id", "start", "ids"])


def tokenized_corpus(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents, read them back, and give each document's place and a digest of its ids.

    ``tokenizer`` is a byte-level tokenizer file; without it, the 50,257-id
    vocabulary in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = output_dir(spark, f"corpus_tokens/{uuid.uuid4().hex}")
    files = write_tokens(read_table(spark, folder, "documents"), target, tokenizer, end_id=2)
    read = read_tokens(settled(files), target)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
