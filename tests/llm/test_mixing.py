"""Rates meet reachable targets, and repeats lose no document."""

import random

from pyspark.sql import functions as F

from tabstat.llm.mixing import fit_rates, mix_to_weights, repeat_by_weight


def test_rates_meet_targets(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        p = [rng.random() ** 3 for _ in range(3)]
        rows.append((i, float(rng.randint(0, 500)), [x / sum(p) for x in p]))
    df = spark.createDataFrame(rows, "doc_id long, tokens double, domains array<double>")
    for targets in ([30_000.0, 20_000.0, 15_000.0], [45_000.0, 12_000.0, 12_000.0]):
        got = fit_rates(df, targets).collect()
        sums = [sum(r["rate"] * r["tokens"] * r["domains"][k] for r in got) for k in range(3)]
        assert all(abs(s - t) < 0.01 * t for s, t in zip(sums, targets)) and min(r["rate"] for r in got) >= 0


def _tables(spark):
    """Made-up texts: plain sentences are good, rows of marks are poor."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7)))
    rows = [(i, " ".join(word() + ("%%%" if i % 4 == 0 else "") for _ in range(rng.randint(5, 50)))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "no id"), rows[1]], "doc_id long, text string").withColumn("tokens", F.lit("x"))
    labels = spark.createDataFrame([(i, "poor" if i % 4 == 0 else "good") for i in range(0, 400, 3)] + [(None, "good"), (5, None)], "doc_id long, domain string")
    return docs, labels


def test_weights_of_a_corpus(spark):
    docs, labels = _tables(spark)
    got = mix_to_weights(docs, labels, {"good": 0.5, "poor": 0.5}).collect()
    assert len(got) == docs.count()
    good, poor = (sum(r["rate"] * r["tokens"] * r["domains"][k] for r in got) for k in range(2))
    assert abs(good - poor) < 0.01 * good


def test_repeats_keep_every_document(spark):
    docs, labels = _tables(spark)
    got = repeat_by_weight(docs, labels, {"poor": 1.5})
    counts = {r["doc_id"]: r["count"] for r in got.groupBy("doc_id").count().collect()}
    assert got.columns == docs.columns and set(counts) == {r["doc_id"] for r in docs.collect()}
    assert sum(counts[i] for i in range(0, 400, 4)) > 130 and sum(counts[i] for i in range(3, 400, 4)) < 105


def test_no_labels_and_no_documents(spark):
    docs, labels = _tables(spark)
    assert {r["rate"] for r in mix_to_weights(docs, labels.limit(0), {}).collect()} == {1.0}
    assert mix_to_weights(docs.limit(0), labels, {"good": 1.0}).count() == 0
    assert repeat_by_weight(docs.limit(0), labels, {"good": 1.2}).count() == 0
