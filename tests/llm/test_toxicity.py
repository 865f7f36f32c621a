"""The clause grammar, and a model learned from made-up labelled texts."""

import random

from pyspark.sql import functions as F

from tabstat.llm.toxicity import ClauseGrammar, clause_kinds, drop_toxic, labelled_texts, learn_toxicity, score_toxicity


def test_what_clauses_do():
    assert clause_kinds("I") == {"said"} and clause_kinds("YI") == {"said", "aimed"}
    assert clause_kinds("NI") == {"denied"} and clause_kinds("RNI") == {"reported"} and clause_kinds("NRI") == {"reported"}
    assert clause_kinds("T") == {"said", "threat"} and clause_kinds("NYR") == set()


def test_clauses_count_once_and_end_at_stops():
    grammar = ClauseGrammar(["zonk"])
    said, denied, *_, some = grammar.features("Zonker zonks here. Not all is lost; you are not a zonk!\nbezonk")
    assert (round(said, 3), round(denied, 3), some) == (0.693, 0.693, 1.0)
    assert grammar.features(None) == grammar.features("nothing") == [0.0] * 6


def _tables(spark):
    """Made-up texts; those that are labelled toxic hold invented insults."""
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    rows = []
    for i in range(400):
        words = [word() for _ in range(rng.randint(3, 40))]
        toxic = int(i % 5 == 0)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["ZONKER", "zonkish", "blorf"])
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([(i, t, "s") for i, t, _ in rows] + [(900, None, "s"), (901, "", "s"), (None, "zonked!", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(3, None), (None, 1)], "doc_id long, toxic int")
    return docs, labels, {i: x for i, _, x in rows}


def test_learned_from_labels(spark):
    docs, labels, truth = _tables(spark)
    docs = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 4 == 0, F.lit(True)))
    got = {r["doc_id"]: r for r in score_toxicity(docs, learn_toxicity(labelled_texts(docs.where("not held_out"), labels))).collect()}
    assert all(got[i]["predicted"] == x for i, x in truth.items())
    assert got[900]["score"] == got[901]["score"] < 0.5 < got[None]["score"]


def test_toxic_rows_go_with_all_columns_kept(spark):
    docs, labels, truth = _tables(spark)
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, x in truth.items() if not x} | {900, 901}


def test_no_labels(spark):
    docs, labels, _ = _tables(spark)
    assert drop_toxic(docs, labels.limit(0)).count() == docs.count()
