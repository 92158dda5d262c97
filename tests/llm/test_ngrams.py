"""Probabilities of the n-gram model."""

import math
import pathlib

import numpy as np
import pytest

from hustings.llm import ngrams

# Made-up training texts.
TEXTS = ["the cat sat", "The cat ran", "a dog sat on the cat", "", None, "the dog", "the dog", "a a a b"]


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_sum_to_one(spark, order):
    docs = spark.createDataFrame([(n, t, 0) for n, t in enumerate(TEXTS)], "doc_id long, text string, c int")
    model = ngrams.trained(docs, order=order)
    words = sorted({w for t in TEXTS for w in (t or "").lower().split()})
    assert (model.words, model.distinct) == (sum(len((t or "").split()) + 1 for t in TEXTS), len(words) + 1)
    following = np.concatenate([[ngrams.tokens(w)[0] for w in [*words, "unseen"]], [ngrams.END]])
    for before in [[ngrams.START, ngrams.START], [ngrams.START, following[0]], list(following[:2]), [5, 6], [5, following[3]]]:
        grams = [np.full(len(following), t) for t in before][3 - order:] + [following]
        assert (10 ** model.score(grams)[0]).sum() == pytest.approx(1)
    rows = {r.doc_id: r for r in ngrams.scored(docs, model).collect()}
    assert len(rows) == len(TEXTS) and rows[3].score == rows[4].score and rows[3].n_tokens == 1
    count = {"the": 5, "dog": 3}
    base = sum(math.log10((c + .5) / (model.words + .5 * (model.distinct + 1))) for c in [count["the"], count["dog"], len(TEXTS)])
    assert rows[5].base_score == pytest.approx(base) and rows[5].n_known == 3


def test_held_out_texts_score_above_single_words(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rows = ngrams.scored(docs.where("doc_id % 5 = 1"), ngrams.trained(docs.where("doc_id % 5 <> 1"))).groupBy().sum().first()
    assert rows["sum(score)"] > rows["sum(base_score)"]


def test_two_words_before_a_word_count(spark):
    # Made-up texts: only the word two places back tells what follows "is".
    docs = spark.createDataFrame([(n, t) for n, t in enumerate(["snow is white", "coal is black"] * 5)],
                                 "doc_id long, text string")
    asked = spark.createDataFrame([(0, "snow is white"), (1, "snow is black")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in ngrams.scored(asked, ngrams.trained(docs)).collect()}
    assert found[0] > found[1] + 0.3


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = ngrams.trained(docs.limit(0))
    assert ngrams.scored(docs, model).first().score == 0 and ngrams.scored(docs.limit(0), model).count() == 0


def test_model_in_parts_is_small_and_complete(spark):
    # Made-up texts: random numbers as words, enough for several parts.
    rng = np.random.default_rng(1)
    texts = [" ".join(map(str, row)) for row in rng.integers(0, 1000, (1000, 300))]
    model = ngrams.trained(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert model.parts > 1
    following = np.array([ngrams.tokens(str(n))[0] for n in range(1000)] + [ngrams.tokens("unseen")[0], ngrams.END])
    for a, b in [texts[0].split()[:2], texts[9].split()[-2:], ["7", "unseen"]]:
        grams = [np.full(len(following), ngrams.tokens(w)[0]) for w in (a, b)] + [following]
        assert (10 ** model.score(grams)[0]).sum() == pytest.approx(1)
    assert sum(f.stat().st_size for f in pathlib.Path(model.folder).iterdir()) < 32 * model.words


def test_words_have_one_hash_wherever_they_stand():
    words = ["a", "abcdefgh", "abcdefghi", "é" * 20, "x" * 64, "x" * 65, "y" * 500]
    assert ngrams.tokens("  ".join(words)).tolist() == [ngrams.tokens(w)[0] for w in words] + [ngrams.END]
