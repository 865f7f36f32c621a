"""Shards of nearly equal size that keep groups of documents whole."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.order import numbered
from tabstat.session import read_table, settled

CELLS = 4096
#: Cells a shard of mean size is seen in when shards are evened out.
GRAIN = 64


def _reach(at: int, capacity: int, known: list[int], gaps: set[int], hopeful: bool) -> int:
    """The furthest group boundary within capacity; between known ones the hopeful answer is the limit itself."""
    i = bisect_right(known, at + capacity) - 1
    return at + capacity if hopeful and known[i] in gaps else known[i]


def _fill(capacity: int, shards: int, known: list[int], gaps: set[int], hopeful: bool) -> list[int]:
    """Ends of the shards, each filled as far as it goes."""
    ends = [0]
    for _ in range(shards):
        ends.append(min(known[-1], _reach(ends[-1], capacity, known, gaps, hopeful)))
    return ends[1:]


def _smallest(low: int, high: int, fits) -> int:
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def _mean_beside_large(groups: DataFrame, shards: int, total: int) -> float:
    """The mean size of the shards that are left when each group larger than this mean has one to itself."""
    mean = total / shards
    for taken, (size,) in enumerate(groups.select("size").orderBy(F.desc("size")).limit(shards - 1).collect(), 1):
        if size <= mean:
            break
        total -= size
        mean = total / (shards - taken)
    return mean


def _even(capacity: int, shards: int, known: list[int], mean: float) -> list[int]:
    """Ends of shards within capacity, each near the mean of what is left, and none empty while boundaries last.

    A stretch between known boundaries counts with ``mean`` at most, so that a
    large group takes up one shard and not the room of several.
    """
    weight = list(accumulate((min(b - a, mean) for a, b in pairwise(known)), initial=0))
    used = min(shards, len(known) - 1)
    least = [len(known) - 1]
    while len(least) < used:
        least.append(min(least[-1] - 1, bisect_left(known, known[least[-1]] - capacity)))
    at, ends = 0, []
    for left in range(used, 0, -1):
        aim = weight[at] + (weight[-1] - weight[at]) / left
        near = bisect_left(weight, aim, at + 1, len(known) - 1)
        near -= aim - weight[near - 1] < weight[near] - aim
        most = min(len(known) - left, bisect_right(known, known[at] + capacity) - 1)
        at = min(max(near, at + 1, least[left - 1]), most)
        ends.append(known[at])
    return ends + [known[-1]] * (shards - used)


def minimax_ends(groups: DataFrame, shards: int) -> list[int]:
    """Ends of the contiguous shards whose largest is as small as can be, and the others near equal.

    ``groups`` has the ``start`` of each group in the running total of sizes,
    and its ``size``. The smallest feasible capacity is found by binary search,
    each candidate checked by filling shard after shard. The check needs the
    last group boundary below each limit. Boundaries are summarised in at most
    ``CELLS`` cells at a time: where these leave the answer open, only the
    stretches in question are read again in finer cells. So the capacity is exact
    and what reaches the driver does not grow with the number of groups. Within
    this capacity the ends are then set near equal distances, at boundaries
    known to a small part of a shard.
    """
    total, largest = groups.agg(F.sum("size"), F.max("size")).first()
    if total is None:
        return [0] * shards
    low, high = max(-(-total // shards), largest), -(-total // shards) + largest
    stretches, known, gaps, width = [(0, total)], {0, total}, {0}, total
    while True:
        width = max(1, min(width // 2, sum(b - a for a, b in stretches) // CELLS))
        inside = F.lit(False)
        for a, b in stretches:
            inside |= F.col("start").between(a, b)
        cells = groups.where(inside).groupBy(F.floor(F.col("start") / width)).agg(F.min("start"), F.max("start"), F.count("*"))
        gaps -= {g for g in gaps if any(a <= g <= b for a, b in stretches)}
        for _, first, last, n in cells.collect():
            known |= {first, last}
            gaps |= {first} if n > 2 else set()
        order = sorted(known)
        high = _smallest(low, high, lambda c: _fill(c, shards, order, gaps, False)[-1] == total)
        low = _smallest(low, high, lambda c: _fill(c, shards, order, gaps, True)[-1] == total)
        if low == high:
            break
        near = zip(_fill(low, shards, order, gaps, False), _fill(high, shards, order, gaps, True))
        stretches = []
        for a, b in sorted((order[bisect_right(order, a) - 1], order[min(len(order) - 1, bisect_right(order, b))]) for a, b in near):
            if stretches and a <= stretches[-1][1]:
                stretches[-1] = (stretches[-1][0], max(b, stretches[-1][1]))
            else:
                stretches.append((a, b))
    mean = _mean_beside_large(groups, shards, total)
    cells = groups.groupBy(F.floor(F.col("start") / max(1, int(mean / GRAIN)))).agg(F.min("start"), F.max("start"))
    return _even(high, shards, sorted(known.union(*(c[1:] for c in cells.collect()))), mean)


def shard_documents(docs: DataFrame, shards: int = 40, overhead: int = 16) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    Documents with equal texts form a group and stay together. Groups are put
    in the order of their texts' digests and cut into ``shards`` contiguous
    runs, the largest of which is as small as any such cut allows. The others
    are near equal: a group larger than the mean takes one shard, shared at most
    with small neighbours, and the rest is spread over all other shards. A document counts
    with the UTF-8 bytes of its text plus ``overhead`` for its record. A null
    text counts as empty. ``slot`` numbers a shard's documents from 0 without
    gaps. With fewer groups than shards, some shards stay empty. ``docs`` needs
    doc_id and text; repeated rows are separate documents.
    """
    if overhead < 1:
        raise ValueError("every document needs a positive size")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sizes = docs.select("doc_id", (F.octet_length(text) + overhead).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest"))
    rows = settled(numbered(sizes, ["digest", "doc_id"], ("size",)))
    groups = settled(rows.groupBy("digest").agg(F.min("size_before").alias("start"), F.sum("size").alias("size")))
    ends = minimax_ends(groups, shards)
    starts = [0, *ends[:-1]]
    first = {r["size_before"]: r["row"] for r in rows.where(F.col("size_before").isin(starts)).select("size_before", "row").collect()}
    shard, slot = F.lit(0), F.col("row")
    for k, start in enumerate(starts):
        if start in first:
            shard = F.when(F.col("size_before") >= start, k).otherwise(shard)
            slot = F.when(F.col("size_before") >= start, F.col("row") - first[start]).otherwise(slot)
    return rows.select("doc_id", "size", "text_crc32", shard.cast("int").alias("shard"), slot.cast("long").alias("slot"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, equal texts together."""
    placed = shard_documents(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
