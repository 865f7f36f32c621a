"""Document rates that bring a corpus to target weights, in DataFrame functions only.

Documents belong to domains softly: a naive Bayes classifier, learned from a
labelled table, gives each one a probability per domain. Its tokens count for
the domains in that proportion. Rates, how often a document is used, are fitted
by projected gradient descent on the squared distance between the expected
domain totals and their targets. Each step is one aggregation over the corpus;
only totals per domain come back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.session import read_table, settled

BINS = 12
MARKS = "!?%&$*#|{}<>="


def _bin(value: Column, top: float) -> Column:
    return F.least(F.lit(BINS - 1), F.floor(value / top * BINS)).cast("int")


def traits(text: Column) -> dict[str, Column]:
    """Binned properties of a text, each from 0 to BINS - 1, from its length, marks, words and repetition."""
    n = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.translate(text, "\n\t", "  "), " ")
    marks = n - F.length(F.translate(text, MARKS, ""))
    capitals = n - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "length": _bin(F.log2(n.cast("double")), 18.0),
        "marks": _bin(marks / n, 0.4),
        "capitals": _bin(capitals / n, 0.3),
        "variety": _bin(F.size(F.array_distinct(words)) / F.size(words), 1.01),
        "word_length": _bin(n / F.size(words), 16.0),
    }


def _described(docs: DataFrame) -> DataFrame:
    """Each document's traits, and its tokens: the pieces between white space."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    pieces = F.length(text) - F.length(F.translate(text, " \n\t", "")) + F.when(F.length(text) > 0, 1).otherwise(0)
    return docs.withColumns({f"trait_{k}": c for k, c in traits(text).items()} | {"tokens": pieces.cast("double")})


def domain_posteriors(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[str]]:
    """The documents' doc_id, row_key and tokens with ``domains``, an array of probabilities; and the domains' names.

    ``labels`` has doc_id and domain, both not null to count. Without any
    label all documents belong to one domain.
    """
    key = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row_key")
    rows = settled(_described(docs.select("doc_id", "text", key)).drop("text"))
    names = [f"trait_{k}" for k in traits(F.lit(""))]
    known = labels.where("doc_id is not null and domain is not null").select("doc_id", "domain").distinct()
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("trait"), F.col(n).alias("bin")) for i, n in enumerate(names)])).alias("t")
    counts = rows.join(known, "doc_id").select("domain", pairs).groupBy("domain", "t.trait", "t.bin").count().collect()
    domains = sorted({r["domain"] for r in counts}) or ["all"]
    table = np.ones((len(domains), len(names), BINS))
    for r in counts:
        table[domains.index(r["domain"]), r["trait"], r["bin"]] += r["count"]
    prior = np.log(table[:, 0].sum(axis=1))
    likely = np.log(table / table.sum(axis=2, keepdims=True))
    sums = [sum((F.array(*map(F.lit, likely[k, i].tolist()))[F.col(n)] for i, n in enumerate(names)), F.lit(float(prior[k]))) for k in range(len(domains))]
    scored = rows.select("doc_id", "row_key", "tokens", F.array(*sums).alias("logs")).withColumn("top", F.array_max("logs"))
    scored = scored.withColumn("parts", F.transform("logs", lambda x: F.exp(x - F.col("top"))))
    total = F.aggregate("parts", F.lit(0.0), lambda a, x: a + x)
    return scored.select("doc_id", "row_key", "tokens", F.transform("parts", lambda x: x / total).alias("domains")), domains


def _dot(probabilities: Column, step: Column) -> Column:
    return F.aggregate(F.zip_with(probabilities, step, lambda p, s: p * s), F.lit(0.0), lambda a, x: a + x)


def fit_rates(rows: DataFrame, targets: list[float], least: float = 0.0, tolerance: float = 1e-4, steps: int = 60) -> DataFrame:
    """``rows`` (tokens, domains) with the ``rate`` of each, at least ``least``, that meets the expected domain totals.

    Distances are measured in units of the domains' own spread, for which a
    full gradient step always brings the totals closer. Targets that no rates
    can meet are approached for ``steps`` steps, or until ten steps bring them
    less than one per cent closer.
    """
    k = len(targets)
    rows = settled(rows.withColumn("rate", F.lit(1.0)))
    p = [F.col("domains")[i] for i in range(k)]
    spread = rows.agg(*[F.coalesce(F.sum(F.col("tokens") * p[i] * p[j]), F.lit(0.0)) for i in range(k) for j in range(k)]).first()
    inverse = np.linalg.pinv(np.array(spread, float).reshape(k, k), rcond=1e-9, hermitian=True)
    taken: list[list[float]] = []
    before = np.inf

    def moved() -> DataFrame:
        if not taken:
            return rows
        path = F.array(*[F.array(*map(F.lit, s)) for s in taken])
        return rows.withColumn("rate", F.aggregate(path, F.col("rate"), lambda r, s: F.greatest(F.lit(float(least)), r - _dot(F.col("domains"), s))))

    for done in range(steps):
        totals = moved().agg(*[F.coalesce(F.sum(F.col("rate") * F.col("tokens") * p[i]), F.lit(0.0)) for i in range(k)]).first()
        off = np.array(totals, float) - np.array(targets, float)
        if np.abs(off).max() <= tolerance * max(1.0, float(np.max(targets))):
            break
        taken.append((inverse @ off).tolist())
        if done % 10 == 9:
            rows, taken = settled(moved()), []
            if np.abs(off).max() > 0.99 * before:
                break
            before = np.abs(off).max()
    return moved()


def quality_domains(labels: DataFrame) -> DataFrame:
    """The labelled domains: good and poor text."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def mix_to_weights(docs: DataFrame, labels: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The rate of every document that gives each domain its weight in the corpus, at the same number of tokens.

    Returns doc_id, tokens, domains (probabilities in the order of the names) and
    rate. Domains without a weight get none. Null and empty texts have no
    tokens; they get a rate like others with their traits.
    """
    rows, names = domain_posteriors(docs, labels)
    total = rows.agg(F.sum("tokens")).first()[0] or 0.0
    shares = [weights.get(n, 1.0 if names == ["all"] else 0.0) for n in names]
    whole = sum(shares) or 1.0
    return fit_rates(rows, [total * s / whole for s in shares]).drop("row_key")


def repeat_by_weight(docs: DataFrame, labels: DataFrame, lifts: dict[str, float]) -> DataFrame:
    """The documents, some of them more than once, so that domains grow by the given factors.

    A domain that is not named keeps its tokens. No document is lost: rates are
    at least 1, and their fractions decide by hash who gets one copy more.
    """
    rows, names = domain_posteriors(docs, labels)
    totals = rows.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col("domains")[i]), F.lit(0.0)) for i in range(len(names))]).first()
    rated = fit_rates(rows, [t * max(1.0, lifts.get(n, 1.0)) for n, t in zip(names, totals)], least=1.0)
    chance = F.xxhash64("row_key", F.lit(1)) / 2.0**64 + 0.5
    more = rated.withColumn("copies", F.floor(F.col("rate") + chance)).where("copies > 1").groupBy("row_key").agg(F.max("copies").alias("copies"))
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row_key"))
    joined = keyed.join(more, "row_key", "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)).cast("int"))))
    return joined.select("doc.*")


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that make 95 % of the tokens good text and 5 % poor."""
    weights = {"good": 0.95, "poor": 0.05}
    return mix_to_weights(read_table(spark, folder, "documents"), quality_domains(read_table(spark, folder, "labels")), weights)
