"""Language identification on held-out and mixed texts.  All texts are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import languages

SCHEMA = "doc_id long, text string, lang string, doc string, found int"
WORDS = {
    "en": "the of and house water which through night walks bright with thought",
    "de": "der und nicht haus wasser durch nacht zwischen schön über straße weil",
    "ru": "дом вода ночь который через светлый идёт мысль между потому что",
}


def prose(lang: str, seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS[lang].split(), k=n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, prose(lang, i, 40), lang, "", 1) for i, lang in enumerate([*WORDS] * 30)]
    rows += [(None, None, "en", "", 1), (1000, "x", None, "", 1), (1001, "", "en", "", 1)]
    return languages.learned_languages(spark.createDataFrame(rows, SCHEMA), "lang", "doc_id")


def test_texts_and_edge_cases(spark, model):
    mixed = prose("en", 1, 50) + ". " + prose("de", 2, 30)
    long = prose("de", 3, 60_000)
    cases = [
        (prose("en", 900, 12), "en"),
        (prose("de", 901, 12).upper(), "de"),
        ("42 ночь через ночь!", "ru"),
        (mixed, "en"),
        (long, "de"),
        (None, "und"),
        ("", "und"),
        ("12 -- \U0001f600 ,", "und"),
        (mixed, "en"),
    ]
    df = spark.createDataFrame([(i % 8, t, None, "clash", 1) for i, (t, _) in enumerate(cases)], SCHEMA).coalesce(1)
    got = languages.document_languages(df, model).collect()
    assert [r.lang_pred for r in got] == [want for _, want in cases]
    assert all(0 <= r.score <= 1 for r in got)
    assert all((r.score, r.spans) == (0, []) for r in got if r.lang_pred == "und")
    border = mixed.index(". ")
    assert [tuple(s) for s in got[3].spans] == [(0, border, "en"), (border + 2, len(mixed), "de")]
    assert [tuple(s) for s in got[4].spans] == [(0, len(long), "de")]
    assert languages.document_languages(df.limit(0), model).count() == 0


def test_unknown_script_and_no_training_texts(spark, model):
    df = spark.createDataFrame([(1, "ქართული ენა", None, "", 1)], SCHEMA)
    assert languages.document_languages(df, model).head().lang_pred in WORDS
    untaught = languages.learned_languages(df, "lang", "doc_id")
    assert languages.document_languages(df, untaught).head().lang_pred == "und"


def test_path_equals_trying_all_paths(model):
    penalty = 3.0
    draw = random.Random(5)
    texts = ["", *(" ".join(draw.choice(WORDS[draw.choice([*WORDS])].split()) for _ in range(n)) for n in (1, 6, 4, 6)), "!"]
    letters = languages.Letters(texts)
    scores, label = model.word_scores(letters, penalty), model.word_languages(letters, penalty)

    def worth(path, own):
        changes = sum(a != b for a, b in zip(path, path[1:]))
        # The first word may change from the likeliest language before it, at the same price.
        start = np.maximum(model.prior - model.prior.max(), -penalty)[path[0]] if len(path) else 0
        return start + sum(own[i][k] for i, k in enumerate(path)) - penalty * changes

    for a, b in zip(letters.text_first, letters.text_first[1:]):
        best = max(worth(p, scores[a:b]) for p in itertools.product(range(len(WORDS)), repeat=b - a))
        assert worth(label[a:b].tolist(), scores[a:b]) == pytest.approx(best, abs=1e-3)


def test_held_out_accuracy(spark, sf0001):
    from ledgerline.llm import queries

    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "lang")
    got = queries.document_languages(spark, sf0001)
    assert got.count() == docs.count()
    known = got.where("held_out AND lang_pred <> 'und'").join(docs.where("lang IS NOT NULL"), "doc_id")
    right, n = known.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).head()
    assert n > 30 and right >= 0.95 * n
