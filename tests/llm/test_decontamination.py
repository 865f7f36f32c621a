"""Test items planted in made-up documents are found, and nothing else."""

import random

import pytest

from tabstat.llm import decontamination
from tabstat.llm.decontamination import drop_leaks, find_leaks, question_and_answer


def _tables(spark):
    rng = random.Random(8)
    common = ["the", "of", "and", "to", "in"]
    word = lambda: rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [(i, f"{text(rng.randint(9, 40))}. {text(rng.randint(1, 12))}.") for i in range(60)]
    docs, truth = [], set()
    for d in range(150):
        parts = [text(rng.randint(0, 300)) for _ in range(3)]
        for k in range(2):
            if rng.random() < 0.3:
                item = rng.choice(items)
                parts[k] += " " + item[1].upper() + " "
                truth.add((d, item[0]))
        docs.append((d, " ".join(parts), "s"))
    docs += [(500, None, "s"), (501, "", "s"), (502, "the of and to in " * 2000, "s")]
    items += [(90, None), (91, ""), (92, " ")]
    return spark.createDataFrame(docs, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string"), truth


@pytest.mark.parametrize("size", [4_000_000, 3000])
def test_planted_items(spark, monkeypatch, size):
    monkeypatch.setattr(decontamination, "INDEX_BYTES", size)
    docs, items, truth = _tables(spark)
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()} == truth
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in docs.collect()} - {d for d, _ in truth}


def test_no_items_or_documents(spark):
    docs, items, _ = _tables(spark)
    assert find_leaks(docs, items.limit(0)).count() == 0 and find_leaks(docs.limit(0), items).count() == 0
    assert drop_leaks(docs, items.where("text is null")).count() == docs.count()


def test_parts_of_an_item():
    assert question_and_answer("What is it? It is a thing with more than eight words.")[0] == "What is it? "
    assert question_and_answer("One sentence only.") == ("One sentence only.",) * 2
