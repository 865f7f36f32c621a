"""Removal of long byte strings that occur more than once in a corpus.

The suffixes of all texts are sorted into buckets of equal beginnings by
bucket-pointer refinement. The first buckets hold suffixes with the same eight
bytes. Each pass tells the suffixes of a bucket apart by the bucket in which
the suffix one bucket depth further on lies, and the next pass reuses the
buckets just made: 8, 16, 32 ... 256 bytes. A bucket is named by a 64-bit hash
of its members' common beginning, so every task refines its own texts alone
and equal names meet across the cluster.

Names of 400-byte buckets for every position would be a table eight times the
corpus. Instead, each 400-byte window is assigned to the position in it whose
16-byte bucket has the lowest name, which is the same in all copies of the
window. Windows with the same offset range from that position form a piece,
and pieces are compared first:

- what all windows of a piece share occurs nowhere else: no window repeats;
- all that they cover occurs elsewhere: every window repeats;
- otherwise the piece, at the edge of a repeat, is split and compared again,
  down to single windows.

Only counts by name cross the cluster, so a string with very many copies is
summed before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.words import mixed, text_bytes
from tabstat.session import read_table, settled

LENGTH = 400
OFFSETS = 384
WIDTHS = (128, 16, 1)
BLOCK = 1 << 18
_U = np.uint64
_PLACE = 512  # a piece is numbered by its position times this, plus its first offset


def refine(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the 16-byte and of the 256-byte bucket of every position with as many bytes left."""
    names = data.astype(np.uint64)
    for k in (1, 2, 4):
        names = names[:-k] | (names[k:] << _U(8 * k))
    depth, first = 8, None
    while depth < 256:
        names = names[:-depth] * _U(0x9E3779B97F4A7C15) + (names[depth:] ^ _U(depth)) * _U(0xC2B2AE3D27D4EB4F)
        names ^= names >> _U(29)
        names *= _U(0xBF58476D1CE4E5B9)
        names ^= names >> _U(32)
        depth *= 2
        first = names if first is None else first
    return first, names


def name_strings(buckets: np.ndarray, start: np.ndarray, length: np.ndarray | int, salt: np.ndarray) -> np.ndarray:
    """Names of strings of 256 to 768 bytes, from the buckets of three positions that cover them."""
    last = length - 256
    name = mixed(salt.astype(np.uint64) * _U(1024) + np.asarray(length).astype(np.uint64))
    for k in (0, np.minimum(256, last), last):
        name = mixed(name * _U(3) + buckets[start + k])
    return name


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    n = len(values)
    rows = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:n] = values
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    back = np.minimum.accumulate(rows, axis=1).ravel()
    return np.minimum(ahead[: n - width + 1], back[width - 1 : n])


def find_pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, number, core name and cover name of each piece of each row."""
    width, last = WIDTHS[0], -1
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        end = min(at + BLOCK, len(data) - LENGTH + 1)
        lo, hi = max(0, at - width), min(len(data), end + LENGTH + width)
        grams, buckets = refine(data[lo:hi])
        keys = (grams & _U(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        anchors = (_lowest(keys, OFFSETS)[at - lo : end - lo] & _U(0xFFFFFFFF)).astype(np.int64) + lo
        whole = np.ones(end - at, bool)
        for cut in bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, end + LENGTH)].tolist():
            whole[max(0, cut - LENGTH + 1 - at) : max(0, cut - at)] = False
        offset = (anchors - np.arange(at, end)) // width * width
        pieces = np.where(whole, anchors * _PLACE + offset, -1)
        new = pieces[np.flatnonzero(np.append(pieces[0] != last, pieces[1:] != pieces[:-1]))]
        last = pieces[-1]
        new = new[new >= 0]
        anchor, offset = new // _PLACE, new % _PLACE
        row = np.searchsorted(bounds, anchor, "right") - 1
        core, cover = _names(buckets, anchor - offset - lo, offset, width, bounds[row] - lo, bounds[row + 1] - lo)
        yield row, (anchor - bounds[row]) * _PLACE + offset, core, cover


def _names(buckets: np.ndarray, core: np.ndarray, offset: np.ndarray, width: int, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of what the windows of each piece share, and of what they cover within their row, from first to end."""
    start, stop = np.maximum(core - width + 1, first), np.minimum(core + LENGTH, end)
    cover = name_strings(buckets, start, stop - start, offset * _PLACE + core - start)
    return name_strings(buckets, core, LENGTH - width + 1, offset), cover


_PIECE = "row_key long, piece long, core long, cover long"


def _piece_rows(keys: np.ndarray, pieces: np.ndarray, core: np.ndarray, cover: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(pieces), pa.array(core.view(np.int64)), pa.array(cover.view(np.int64))], names=["row_key", "piece", "core", "cover"])


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["row_key"].to_numpy()
        for row, *found in find_pieces(*text_bytes(batch["text"])):
            yield _piece_rows(keys[row], *found)


def _extents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes that each undecided piece covers, and where in the row they start."""
    for batch in batches:
        data, bounds = text_bytes(batch["text"])
        for i, pieces in enumerate(batch["pieces"].to_pylist()):
            if pieces:
                size, place = int(bounds[i + 1] - bounds[i]), np.unique(pieces)
                start = place // _PLACE - place % _PLACE - WIDTHS[0] + 1
                spans = [(max(0, s), min(size, s + LENGTH + WIDTHS[0] - 1)) for s in start.tolist()]
                parts = [data[bounds[i] + a : bounds[i] + b].tobytes() for a, b in spans]
                columns = [pa.array([batch["row_key"][i].as_py()] * len(place)), pa.array(place), pa.array([a for a, _ in spans]), pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["row_key", "parent", "start", "bytes"])


def _split(width: int, parts: int):
    """Each piece of (row_key, piece, start, bytes) cut into ``parts`` pieces of the given width."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), 500):
                batch = whole.slice(k, 500)
                data, bounds = text_bytes(batch["bytes"])
                _, buckets = refine(data)
                source = np.repeat(np.arange(len(batch)), parts)
                piece = batch["piece"].to_numpy()[source] + np.tile(np.arange(parts) * width, len(batch))
                core = piece // _PLACE - piece % _PLACE + (bounds[:-1] - batch["start"].to_numpy())[source]
                keep = (core >= bounds[source]) & (core + LENGTH - width + 1 <= bounds[source + 1])
                source, piece, core = source[keep], piece[keep], core[keep]
                names = _names(buckets, core, piece % _PLACE, width, bounds[source], bounds[source + 1])
                yield _piece_rows(batch["row_key"].to_numpy()[source], piece, *names)

    return run


def _spans(pieces: DataFrame, width: int) -> DataFrame:
    """The bytes that pieces cover, as (row_key, start, end)."""
    start = F.floor(F.col("piece") / _PLACE) - F.col("piece") % _PLACE
    return pieces.select("row_key", (start - width + 1).alias("start"), (start + LENGTH).alias("end"))


def _shared(pieces: DataFrame) -> DataFrame:
    """The pieces whose core occurs more than once."""
    cores = settled(pieces.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"))
    return pieces.join(cores, "core")


def _compare(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pieces that share anything, with whether they repeat as a whole; and the pieces to be split.

    One of the pieces with the same cover stands for all when others are split.
    """
    shared = settled(_shared(pieces))
    place = F.struct("row_key", "piece")
    covers = settled(shared.groupBy("cover").agg(F.count("*").alias("n"), F.min(place).alias("keeper")).where("n > 1").drop("n"))
    marked = shared.join(covers, "cover", "left").select("row_key", "piece", "core", F.when(place == F.col("keeper"), 2).when(F.col("keeper").isNotNull(), 1).otherwise(0).alias("repeats"))
    marked = settled(marked)
    undecided = marked.where("repeats = 0")
    keepers = marked.where("repeats = 2").join(undecided.select("core").distinct(), "core", "left_semi")
    return marked, undecided.select("row_key", "piece").union(keepers.select("row_key", "piece")).distinct()


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
            text, joined, at, left = text.as_py().encode(), [], 0, []
            for start, end in sorted((max(0, s["start"]), min(len(text), s["end"])) for s in spans):
                if joined and start <= joined[-1]["end"]:
                    joined[-1]["end"] = max(end, joined[-1]["end"])
                else:
                    joined.append({"start": start, "end": end})
            for span in joined:
                left.append(text[at : span["start"]])
                at = span["end"]
            removed.append(joined)
            kept.append(b"".join([*left, text[at:]]))
        yield pa.RecordBatch.from_arrays([batch["row_key"], pa.array(removed, _SPANS), pa.array(kept, pa.binary())], names=["row_key", "removed", "kept"])


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(F.col("doc_id").cast("long"), text).alias("row_key"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of each document in which a string of 400 bytes occurs that also starts anywhere else.

    One row (row_key, removed, kept) for each such document: the byte spans
    removed, in order and apart, and the remaining bytes. Every occurrence of a
    repeated string goes, the first one too; occurrences may overlap and may
    lie in one document, and never cross documents. ``docs`` needs doc_id and
    text; ``row_key`` is xxhash64(doc_id, text), so exact repeats of a row
    share theirs. Null, empty and shorter texts have nothing to remove. As cuts
    are made between bytes, ``kept`` need not be valid UTF-8.
    """
    rows = _keyed(docs).where(F.octet_length("text") >= LENGTH)
    marked, undecided = _compare(rows.mapInArrow(_pieces, _PIECE))
    lists = undecided.groupBy("row_key").agg(F.collect_list("piece").alias("pieces"))
    touched = marked.select("row_key").distinct().join(lists, "row_key", "left")
    texts = settled(rows.select("row_key", "text").join(touched, "row_key").dropDuplicates(["row_key"]))
    extents = settled(texts.where("pieces is not null").mapInArrow(_extents, "row_key long, parent long, start long, bytes binary"))

    wide, middle, single = WIDTHS
    parts, undecided = _compare(extents.withColumn("piece", F.col("parent")).mapInArrow(_split(middle, wide // middle), _PIECE))
    undecided = undecided.withColumn("parent", F.col("piece") - F.col("piece") % wide).join(extents, ["row_key", "parent"])
    windows = _shared(undecided.mapInArrow(_split(single, middle), _PIECE).drop("cover"))
    spans = _spans(marked.where("repeats > 0"), wide).union(_spans(parts.where("repeats > 0"), middle)).union(_spans(windows, single))
    spans = spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cut = texts.join(spans, "row_key").select("row_key", "text", "spans")
    return cut.mapInArrow(_cut, "row_key long, removed array<struct<start: long, end: long>>, kept binary")


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its size, what removing repeated 400-byte strings takes from it, and a digest of the rest."""
    docs = read_table(spark, folder, "documents")
    cut = remove_repeats(docs).select("row_key", F.octet_length("kept").alias("left"), F.size("removed").alias("spans"), F.sha2("kept", 256).alias("digest"))
    text = F.coalesce("text", F.lit(""))
    sizes = _keyed(docs).select("doc_id", "row_key", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    return sizes.join(cut, "row_key", "left").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("left", "n_bytes")).alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("digest", "whole").alias("kept_sha256"))
