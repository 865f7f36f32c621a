"""Bottom-k fingerprints of documents, in DataFrame functions only.

A fingerprint is the sorted list of the k smallest distinct hashes of a text's
five-word shingles. Fingerprints of parts merge into that of the whole, and
estimate how much two texts share and how many distinct shingles they have.
With up to k shingles all answers are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.order import numbered
from tabstat.session import read_table

K = 128
WIDTH = 5
RANGE = 1 << 48


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column, k: int = K) -> Column:
    """The k smallest 48-bit shingle hashes of a text; case and kind of white space don't matter.

    A text of one to four words has its whole sequence as one shingle. A null
    text or one without words has an empty fingerprint.
    """
    spaced = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\t\n\x0b\x0c\r", "     ")
    words = F.array_remove(F.split(spaced, " "), "")

    def hashes(w: Column) -> Column:
        n = F.size(w)
        rolling = F.transform(F.sequence(F.lit(0), n - WIDTH), lambda i: F.xxhash64(*[w[i + j] for j in range(WIDTH)]).bitwiseAND(F.lit(RANGE - 1)))
        whole = F.array(F.xxhash64(F.array_join(w, " ")).bitwiseAND(F.lit(RANGE - 1)))
        return F.when(n >= WIDTH, rolling).when(n > 0, whole).otherwise(F.array().cast("array<bigint>"))

    return F.slice(F.sort_array(F.array_distinct(_let(words, hashes))), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity: the share of the smallest hashes of both that each has. 1 for two empty ones."""
    return _let(merge(a, b, k), lambda u: F.when(F.size(u) == 0, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below k."""
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) * F.lit(float(RANGE)) / F.greatest(F.element_at(a, -1), F.lit(1)))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has too. 1 for an empty a."""
    both = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """Twelve hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 12, "0")), "")


def compare_with_next(docs: DataFrame, k: int = K) -> DataFrame:
    """Fingerprints of every document and of an edited version, and their likeness.

    The next document is the one with the next smaller doc_id, after the last
    the first. The edit replaces the last third of the code points by the
    beginning of the next document, as many or all it has. Null texts count as
    empty; documents with equal or null doc_id are put in the order of a hash.
    ``docs`` needs doc_id and text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    order = numbered(rows.select("doc_id", "row_key", F.length("text").cast("long").alias("n_chars")), [F.desc("doc_id"), "row_key"])
    count = order.agg(F.count("*").alias("count"))
    following = order.crossJoin(F.broadcast(count)).select(F.col("row_key").alias("next_key"), ((F.col("row") + F.col("count") - 1) % F.col("count")).alias("row"))
    own = order.withColumn("cut", F.floor(F.col("n_chars") / 3).cast("int")).withColumnRenamed("row_key", "own_key")
    pairs = own.join(following, "row")
    # Free of renamed columns, so that Spark sees both joins read the same shuffle.
    shuffled = docs.select(F.xxhash64(F.col("doc_id").cast("long"), text).alias("row_key"), text.alias("text")).repartition("row_key")
    texts = shuffled.groupBy("row_key").agg(F.max("text").alias("text"))
    heads = pairs.join(texts, F.col("next_key") == F.col("row_key")).select(
        "doc_id", "own_key", "n_chars", "cut", F.left("text", F.col("cut")).alias("head"), fingerprint(F.col("text"), k).alias("next"))
    both = heads.join(texts, F.col("own_key") == F.col("row_key")).withColumn("edited", F.concat(F.left("text", (F.col("n_chars") - F.col("cut")).cast("int")), "head"))
    prints = both.select("doc_id", "n_chars", "next", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("text"), k).alias("own"), fingerprint(F.col("edited"), k).alias("other"))
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"), as_text(F.col("other")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("other"), k).alias("near_edited"), resemblance(F.col("own"), F.col("next"), k).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    return compare_with_next(read_table(spark, folder, "documents"))
