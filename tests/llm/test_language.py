"""Language identification on made-up languages, and the count of n-grams against a plain one."""

import random

import numpy as np

from tabstat.llm import language
from tabstat.llm.language import LanguageFilters, grams, identify_languages, learn_languages

SYLLABLES = {"aa": ["lo", "mi", "ta", "re", "su"], "bb": ["öx", "kra", "zem", "ügt", "vy"], "cc": ["lo", "mit", "kra", "hu", "pwe"]}


def _text(rng, lang):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(8, 60)))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(i, lang, _text(rng, lang), i % 3 == 0) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=600))]
    odd = [(1000, None, None, True), (1001, "aa", "", True), (1002, "aa", "123 !?", True), (1003, None, "é", False), (None, "aa", "LOMI TARE SULO LOTA", True)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, lang string, text string, held_out boolean")
    got = {r["doc_id"]: r for r in identify_languages(docs, learn_languages(docs.where("not held_out"))).collect()}
    assert np.mean([got[i]["lang_pred"] == lang for i, lang, _, out in rows if out]) > 0.98
    assert [got[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3 and got[None]["lang_pred"] == "aa"
    assert all(0 <= r["score"] <= 1 for r in got.values()) and len(got) == len(rows) + len(odd)


def test_counts_do_not_depend_on_blocks(monkeypatch):
    rng = random.Random(3)
    texts = [b"", b"abc", b"abcd"] + [_text(rng, rng.choice(list(SYLLABLES))).encode() for _ in range(30)] + [b""]
    data, bounds = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])
    filters = LanguageFilters([("x", int(g), 0.1) for g in np.unique(grams(data))[::2]] + [("y", int(g), 0.1) for g in np.unique(grams(data))[::3]])
    filters.chance[:] = 0
    plain = []
    for t in texts:
        codes = grams(np.frombuffer(t, np.uint8)) if len(t) > 3 else np.zeros(0, np.uint32)
        a, b = language._slots(codes)
        masks = filters.table[0][a] & filters.table[0][b]
        plain.append([(masks & 1).sum(), (masks >> 1 & 1).sum()])
    for block in (1 << 21, 97):
        monkeypatch.setattr(language, "BLOCK", block)
        assert filters.count(data, bounds).tolist() == plain


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None, "some text", False)], "doc_id long, lang string, text string, held_out boolean")
    assert identify_languages(docs, learn_languages(docs)).first()["lang_pred"] == "und"
