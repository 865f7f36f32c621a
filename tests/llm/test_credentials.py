"""The forest on held-out findings. All credentials here are made up for the test."""

import hashlib
import random

import pytest

from tabstat.llm.credentials import candidates, find_credentials, train_filter


def _finding(rng, secret):
    digest = hashlib.sha1(str(rng.random()).encode()).hexdigest()
    if secret:
        return rng.choice(["token", "api key", "password"]) + ' = "', digest[: rng.choice([32, 40])], '" for the service'
    return rng.choice([("commit ", digest, " fixes it"), ("checksum ", digest[:32], " of the file"), ("see ", "release-notes-2021-final", " there")])


def _findings(spark, n):
    rng = random.Random(4)
    rows = [("src/a.py", *_finding(rng, i % 2), i % 2) for i in range(n)] + [(None, None, "", None, 1), ("x", "a", "b" * 20, "c", None)]
    return spark.createDataFrame(rows, "path string, before string, candidate string, after string, is_secret int")


def test_credentials_are_told_from_checksums(spark):
    rng = random.Random(9)
    texts = [(i, "some words " * rng.randint(0, 20) + "".join(_finding(rng, i % 2)), "src/b.py") for i in range(200)]
    docs = spark.createDataFrame([*texts, (500, None, None), (501, "", "x"), (502, "w" * 5000, "x")], "doc_id long, text string, source string")
    got = {r["doc_id"]: r for r in find_credentials(docs, _findings(spark, 400)).collect()}
    assert len(set(got) ^ {i for i in range(200) if i % 2}) <= 4
    one = got[1]
    assert texts[1][1][one["start"] :].startswith(one["shown"][:4]) and one["length"] in (32, 40)


def test_candidates():
    text = "id 0123456789abcdef0 and 0123456789012345678 and abcdefghijklmnopqrst"
    assert [c[:2] for c in candidates(text)] == [(3, "0123456789abcdef0")] and not list(candidates(None))


def test_assigned_values_of_any_length_and_characters_are_candidates():
    # All made up for the test.
    text = """password = "aB3$x.9!" and {'client_secret': 'correct horse'} DB_PASSWORD=qwzrtpsd; api key: str = "k!" token: "open"""
    assert [c[1] for c in candidates(text)] == ["aB3$x.9!", "correct horse", "qwzrtpsd", "k!", "open"]
    assert [text[at:].startswith(found) for at, found, _, _ in candidates(text)] == [True] * 5
    assert [c[1] for c in candidates("?token=a!b&client_secret=c$d&page=2")] == ["a!b", "c$d&page=2"]


def _assigned(rng, secret):
    """A short made-up password, or a plain word in its place."""
    if secret:
        return "password=", "".join(rng.choices(rng.choice(["qwzrtpsdfghjk", "abcXYZ019!@$."]), k=rng.randint(8, 15))), " for the service"
    return "password=", rng.choice(["required", "service", "optional"]), " required for the service, optional"


def test_short_passwords_are_told_from_words(spark):
    rng = random.Random(5)
    rows = [("src/a.py", *_assigned(rng, i % 2), i % 2) for i in range(400)]
    findings = _findings(spark, 400).union(spark.createDataFrame(rows, "path string, before string, candidate string, after string, is_secret int"))
    docs = spark.createDataFrame([(i, "some words " + "".join(_assigned(rng, i % 2)), "src/b.py") for i in range(200)], "doc_id long, text string, source string")
    got = {r["doc_id"] for r in find_credentials(docs, findings).collect()}
    assert len(got ^ {i for i in range(200) if i % 2}) <= 4


def test_labels_of_one_kind_are_refused(spark):
    with pytest.raises(ValueError):
        train_filter(_findings(spark, 50).where("is_secret = 1"))
