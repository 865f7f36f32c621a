"""Exact set-similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. The join relies on relations between sets at two levels:

- *The index is skipped by blocks of positions.* Sorted by hash, a set is cut
  into more blocks than two similar sets have differences, so they have at
  least one whole block in common. The index holds one entry for a block, not
  for each shingle in it, and sets that merely share a passage never meet.
- *Answers are derived from a similar set's answers.* Overlaps of a set with
  its whole cluster are computed once; the next, similar set starts from those
  numbers and visits only the lists of the shingles in which the two differ.

Sets that meet in the index are linked through the few sets that name its
lists, so large groups of copies add no edges to each other.

Before that, a count of shingles that no other set has drops every set that
is too much of its own to have a partner. Equal sets are one set with a copy
count, so groups of copies never meet each other row by row. Shingles and sets
are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.llm.words import mixed, shingle_sets
from tabstat.operators.components import connected_components
from tabstat.session import read_table, settled

SAMPLE = 4


def front(n: int, percent: int) -> int:
    """Number of leading positions of a set of n shingles, in any common order, that meet those of every similar set."""
    return n - -(-percent * n // 100) + 1


def size_classes(n: int, percent: int) -> int:
    """The class of sets of n shingles; similar sets are in the same class or in neighbouring ones."""
    k, top = 0, 1
    while top < n:
        k, top = k + 1, max(top + 1, top * 100 // percent)
    return k


def class_top(k: int, percent: int) -> int:
    top = 1
    for _ in range(k):
        top = max(top + 1, top * 100 // percent)
    return top


def block_entries(s: np.ndarray, percent: int) -> np.ndarray:
    """Index entries of a sorted set; two similar sets have at least one in common.

    Pairs are looked for in the class of their larger set, so a set is entered
    in its own class and in the next. Should too many of its blocks be empty to
    leave a common one for certain, the front shingles are entered as well.
    """
    k, out = size_classes(len(s), percent), []
    spread = mixed(s)
    for scheme in (k, k + 1):
        differ = 2 * class_top(scheme, percent) * (100 - percent) // (100 + percent)
        blocks = differ + differ // 8 + 3
        block = (s >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        out.append(mixed(np.add.reduceat(spread, first) + (block[first] + np.uint64(scheme << 40))))
        if len(first) <= differ:
            out.append(mixed(spread[: front(len(s), percent)] + np.uint64(scheme)))
    return np.concatenate(out)


def set_name(s: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63


def _signatures(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), set_name(s) if len(s) else None) for s in shingle_sets(batch["text"], width)]
            sizes, names = zip(*sets) if sets else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(sizes, pa.int64()), pa.array(names, pa.int64())], names=["doc_id", "row_key", "n_shingles", "set_id"])

    return run


def _sampled(width: int):
    """The shingles in the lowest part of the hash range, with their sets."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, names = [np.zeros(0, np.uint64)], [0]
            for s in shingle_sets(batch["text"], width):
                if len(s):
                    low.append(s[: np.searchsorted(s, np.uint64(2**64 // SAMPLE))])
                    names.append(set_name(s))
            yield _entries(low, names)

    return run


def _entries(keys: list[np.ndarray], names: list[int]) -> pa.RecordBatch:
    owners = np.repeat(np.array(names, np.int64), [len(k) for k in keys])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(owners)], names=["entry", "set_id"])


def _full_sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(batch["text"], width)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["set_id"], sets], names=["set_id", "shingles"])

    return run


def _blocks(percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield _entries([block_entries(np.frombuffer(s.as_py(), np.uint64), percent) for s in batch["shingles"]], batch["set_id"].to_pylist())

    return run


def links_within(sets: list[np.ndarray], copies: np.ndarray, part: np.ndarray, across: bool, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set a label shared by all sets it reaches over links, and the number of documents it links with.

    With ``across`` only pairs from different parts are compared.
    """
    m, sizes = len(sets), np.array([len(s) for s in sets])
    _, ids, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int32)
    rank[np.argsort(often, kind="stable")] = np.arange(len(often), dtype=np.int32)
    ids = rank[ids]
    ends = np.cumsum(sizes)
    own = [np.sort(ids[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist())]
    flat, owner = np.concatenate(own), np.repeat(np.arange(m, dtype=np.int32), sizes)
    place = np.arange(len(flat), dtype=np.int32) - np.repeat((ends - sizes).astype(np.int32), sizes)

    def index(keep: np.ndarray):
        order = np.argsort(flat[keep], kind="stable")
        who, bounds = owner[keep][order], np.searchsorted(flat[keep][order], np.arange(len(often) + 1))

        def visit(shingles: np.ndarray) -> np.ndarray:
            """Members of the lists of these shingles, one after the other."""
            lo, n = bounds[shingles], bounds[shingles + 1] - bounds[shingles]
            return who[np.repeat(lo - np.cumsum(n) + n, n) + np.arange(n.sum())]

        return visit

    fronts = np.array([front(n, percent) for n in sizes.tolist()])
    heads, lists = index(place < np.repeat(fronts, sizes)), index(np.ones(len(flat), bool))
    labels, links = np.arange(m), np.zeros(m, np.int64)
    overlap, last = np.zeros(m, np.int64), np.zeros(0, np.int64)
    for x in np.argsort([s[0] for s in sets], kind="stable").tolist():
        if len(heads(own[x][: fronts[x]])) <= fronts[x]:  # only its own entries
            continue
        more, less = np.setdiff1d(own[x], last, True), np.setdiff1d(last, own[x], True)
        if len(more) + len(less) < len(own[x]):
            overlap += np.bincount(lists(more), minlength=m) - np.bincount(lists(less), minlength=m)
        else:
            overlap = np.bincount(lists(own[x]), minlength=m)
        last = own[x]
        near = 100 * overlap >= percent * (sizes[x] + sizes - overlap)
        near[x] = False
        if across:
            near &= part != part[x]
        links[x] = copies[near].sum()
        met = np.unique(np.append(labels[near], labels[x]))
        if len(met) > 1:
            labels[np.isin(labels, met)] = met[0]
    return labels, links


def _compare(percent: int):
    def run(table: pa.Table) -> pa.Table:
        names, at = np.unique(table["set_id"].to_numpy(), return_index=True)
        sets = [np.frombuffer(table["shingles"][i].as_py(), np.uint64) for i in at.tolist()]
        across = table["lo"][0].as_py() != table["hi"][0].as_py()
        labels, links = links_within(sets, table["copies"].to_numpy()[at], table["part"].to_numpy()[at], across, percent)
        return pa.table({"set_id": names, "other": names[labels], "links": links})

    return run


ROW_KEY = "struct<id:bigint,text:bigint>"


def _row_key() -> Column:
    """Equal for exact repeats of a document only: its id and a hash of its text."""
    return F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64(F.col("text").cast("string")).alias("text")).alias("row_key")


def jaccard_groups(docs: DataFrame, width: int = 4, percent: int = 85, block: int = 2_000_000) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and n_links.

    ``docs`` needs doc_id and text; other columns are ignored. ``n_links`` is
    the number of other documents whose similarity is at least ``percent``
    per cent, equal ones included; ``component_id`` is the smallest doc_id
    reachable over links. Documents with fewer than ``width`` words have their
    whole sequence as one shingle; null texts and texts without words have no
    shingle, no link and their own doc_id. Repeated rows are separate
    documents. A row whose doc_id is null takes part, but names no component
    unless it is alone.

    Sets that share an index entry fall into one cluster. A cluster of more
    than ``block`` shingles is dealt into parts, and every pair of parts is
    compared in a task of its own, so no task holds more than two parts.
    """
    return _grouped(docs, width, percent, block).drop("row_key", "group_key")


def _grouped(docs: DataFrame, width: int, percent: int, block: int) -> DataFrame:
    """The groups with each row's key and, where it has words, the key of its group."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), _row_key())
    signed = settled(rows.mapInArrow(_signatures(width), f"doc_id long, row_key {ROW_KEY}, n_shingles long, set_id long"))
    sets = settled(signed.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.count("*").alias("copies"), F.first("n_shingles").alias("n")))

    owners = rows.mapInArrow(_sampled(width), "entry long, set_id long").groupBy("entry").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("top"))
    alone = owners.where("set_id = top").groupBy("set_id").agg(F.count("*").alias("alone"))
    may = sets.join(alone, "set_id", "left").where(F.coalesce("alone", F.lit(0)) <= F.col("n") - F.ceil(F.col("n") * percent / 100))
    may = settled(may.select("row_key", "set_id"))
    full = rows.select("row_key", "text").join(may, "row_key")
    full = settled(full.select("set_id", "text").mapInArrow(_full_sets(width), "set_id long, shingles binary"))
    if full.count() > may.count():  # rows that repeat as a whole
        full = settled(full.dropDuplicates(["set_id"]))

    entries, alike = full.mapInArrow(_blocks(percent), "entry long, set_id long"), Window.partitionBy("entry")
    lists = entries.select("set_id", F.min("set_id").over(alike).alias("hub"), F.max("set_id").over(alike).alias("top"))
    shared = lists.where("hub < top").select("hub", "set_id").distinct()
    hubs = shared.groupBy("set_id").agg(F.sort_array(F.collect_list("hub")).alias("hubs"))
    hubs = settled(hubs.select("set_id", F.col("hubs")[0].alias("hub"), "hubs"))
    joined = hubs.select("hubs", "hub").distinct().select("hub", F.explode("hubs").alias("other"))
    names = connected_components(joined, "hub", "other").select(F.col("node").alias("hub"), F.col("component").alias("cluster"))
    clusters = hubs.select("set_id", "hub").join(names, "hub").select("set_id", "cluster")
    members = settled(clusters.join(sets, "set_id").select("set_id", "cluster", "copies", "n"))
    parts = members.groupBy("cluster").agg(F.ceil(F.sum("n") / block).alias("parts"))
    members = members.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    members = members.withColumn("lo", F.least("part", "other")).withColumn("hi", F.greatest("part", "other"))
    members = members.select("set_id", "cluster", "copies", "part", "lo", "hi").join(full, "set_id")
    found = settled(members.groupBy("cluster", "lo", "hi").applyInArrow(_compare(percent), "set_id long, other long, links long"))

    reach = connected_components(found, "set_id", "other").select(F.col("node").alias("set_id"), "component")
    links = found.groupBy("set_id").agg(F.sum("links").alias("links"))
    reach = settled(reach.join(sets.select("set_id", "first_id"), "set_id").join(links, "set_id"))
    names = reach.groupBy("component").agg(F.min("first_id").alias("component_id"))
    reach = reach.join(names, "component").select("set_id", "component", "component_id", "links")
    classes = sets.join(reach, "set_id", "left").select("set_id", F.coalesce("component", "set_id").alias("group_key"), F.coalesce("component_id", "first_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return signed.join(classes, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "row_key", "group_key")


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates: of each linked group only the row with the smallest doc_id stays.

    All columns are kept. Documents without words stay, but for exact repeats
    of the same row.
    """
    groups = _grouped(docs, width, percent, 2_000_000)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    alone = F.when(F.col("group_key").isNull(), F.col("row_key"))
    first = groups.groupBy("group_key", alone).agg(F.min(order).alias("first"))
    kept = docs.select(F.struct("*").alias("doc"), _row_key()).join(first.select("first.row_key"), "row_key", "left_semi")
    return kept.dropDuplicates(["row_key"]).select("doc.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 85 % of their four-word shingles."""
    return jaccard_groups(read_table(spark, folder, "documents")).drop("n_links")
