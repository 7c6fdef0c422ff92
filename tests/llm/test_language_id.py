"""Language identification on made-up languages, each with its own syllables."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm import language_id

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["ßen", "ich", "ver", "ung"], "cc": ["ción", "los", "que", "ñ"]}


def text(lang: str, seed: int, words: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(SYLLABLES[lang], 3)) for _ in range(words)).capitalize() + "."


def test_held_out_texts_are_told_apart(spark):
    rows = [(i, text(lang, i, 5 + i % 40), lang, "x") for i, lang in enumerate(["aa", "bb", "cc"] * 100)]
    rows += [(900, None, "aa", "x"), (901, "12 . 34 !", "bb", "x"), (902, text("cc", 1, 20000), None, "x"), (902, text("cc", 1, 20000), None, "x"), (903, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, FOUND string")
    held_out = F.col("doc_id") % 4 == 2
    found = language_id.identify(docs, held_out).collect()
    assert len(found) == len(rows) and found[0].FOUND == "x"
    told = [r for r in found if r.doc_id < 900 and r.doc_id % 4 == 2]
    assert np.mean([r.lang == r.lang_pred for r in told]) > 0.97
    assert np.mean([r.accepted for r in told]) > 0.8 and all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id: r.lang_pred for r in found if r.doc_id >= 900} == {900: "und", 901: "und", 902: "cc", 903: "und"}
    again = language_id.identify(docs.repartition(5), held_out).collect()
    assert {(r.doc_id, r.lang_pred, round(r.score, 4)) for r in again} == {(r.doc_id, r.lang_pred, round(r.score, 4)) for r in found}


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in language_id.identify(docs, F.lit(False)).collect()] == [("und", 0.0)]
    assert language_id.identify(docs.limit(0), F.lit(False)).count() == 0


def test_subwords_don_t_depend_on_neighbours_in_the_batch():
    texts = [b"", b"a", "Grün, grün".encode(), b"x y", b"abcd " * 50]
    together = language_id.subword_counts(texts)
    assert (together == np.concatenate([language_id.subword_counts([t]) for t in texts])).all()
    assert together[0].sum() == 0 and together[1].sum() == 1
