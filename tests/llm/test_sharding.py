"""Shards against the best cut found by trying every capacity."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tabstat.llm import sharding
from tabstat.llm.order import numbered
from tabstat.llm.sharding import minimax_ends, shard_documents


def _best(sizes, shards):
    capacity = max(sizes)
    while True:
        used, room = 1, capacity
        for s in sizes:
            if s > room:
                used, room = used + 1, capacity
            room -= s
        if used <= shards:
            return capacity
        capacity += 1


@pytest.mark.parametrize("cells,shards,n", [(4096, 7, 300), (8, 7, 300), (5, 40, 90), (3, 3, 2), (16, 1, 50)])
def test_largest_shard_is_as_small_as_possible(spark, monkeypatch, cells, shards, n):
    monkeypatch.setattr(sharding, "CELLS", cells)
    rng = random.Random(n + cells)
    sizes = [rng.choice([1, 5, 17, 300, 2000]) for _ in range(n)]
    starts = [0, *accumulate(sizes)]
    ends = minimax_ends(spark.createDataFrame(list(zip(starts, sizes)), "start long, size long"), shards)
    assert ends[-1] == sum(sizes) and set(ends) <= set(starts) and len(ends) == shards
    assert max(b - a for a, b in zip([0, *ends], ends)) == _best(sizes, shards)


@pytest.mark.parametrize("large", [[], [1 / 20], [1 / 3], [0.999], [0.3, 0.3, 0.05]])
def test_large_groups_leave_the_other_shards_near_equal(spark, large):
    rng = random.Random(8)
    sizes = [rng.randint(20, 400) for _ in range(5000)]
    small = sum(sizes)
    for share in large:
        sizes.insert(rng.randrange(len(sizes)), int(small * share / (1 - sum(large))))
    starts = [0, *accumulate(sizes)]
    ends = minimax_ends(spark.createDataFrame(list(zip(starts, sizes)), "start long, size long"), 40)
    assert set(ends) <= set(starts) and ends[-1] == sum(sizes)
    filled = sorted(b - a for a, b in zip([0, *ends], ends))
    assert filled[-1] == _best(sizes, 40)
    mean = small / (40 - len(large))
    assert filled[0] > 0 and sum(0.8 * mean < f < 1.2 * mean for f in filled) >= 40 - 3 * len(large)


def test_no_shard_stays_empty_while_there_are_groups(spark):
    for sizes in ([1, 1, 1, 1000, 1], [7] * 5, [1000, 1, 1000, 1, 1000, 1], [3, 1, 1, 90, 90, 1, 1]):
        ends = minimax_ends(spark.createDataFrame(list(zip([0, *accumulate(sizes)], sizes)), "start long, size long"), 5)
        assert len({0, *ends}) == 6


def test_groups_stay_together_and_slots_have_no_gaps(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["same", None, "", "é" * 40, f"text {i}" * rng.randint(1, 30)]), 1) for i in range(400)]
    rows += [rows[0], (None, "no id", 1)]
    got = shard_documents(spark.createDataFrame(rows, "doc_id long, text string, size int"), 6).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    where, slots = defaultdict(set), defaultdict(list)
    for r in got:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        where[text].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in where.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(6))


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_row_numbers_and_running_totals(spark):
    rng = random.Random(1)
    rows = [(rng.randint(-50, 50), rng.randint(1, 9)) for _ in range(500)]
    got = numbered(spark.createDataFrame(rows, "k long, v long").repartition(5), ["k"], ("v",)).orderBy("row").collect()
    assert [r["row"] for r in got] == list(range(500)) and [r["k"] for r in got] == sorted(k for k, _ in rows)
    assert [r["v_before"] for r in got] == [0, *accumulate(r["v"] for r in got)][:-1]
    assert Counter((r["k"], r["v"]) for r in got) == Counter(rows)
