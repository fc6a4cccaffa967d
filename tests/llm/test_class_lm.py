"""Tests for the class-based language model: normalization, word clustering and perplexity."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, words_of
from tests.support import assert_same_rows, collect_rows, sample_dir
from tillworks.llm import class_lm, queries
from tillworks.llm.text import TextBuffer
from tillworks.llm.word_classes import find_best_class, log_likelihood

GRAMMAR = [[f"{category}{n}" for n in range(6)] for category in ("the", "cat", "ate")]


@pytest.fixture(scope="module")
def sentences(spark):
    rng = random.Random(1)
    texts = [
        " ".join(map(rng.choice, GRAMMAR * rng.randint(1, 3))) for _ in range(4000)
    ]
    return create_corpus_df(spark, enumerate(texts))


@pytest.fixture(scope="module")
def model(sentences):
    return class_lm.fit_class_model(sentences, classes=8)


@pytest.mark.parametrize("seed", range(20))
def test_find_best_class_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    tokens = rng.integers(0, 12, 400)
    class_of = rng.integers(1, 5, 12)
    bigrams = np.zeros((12, 12))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def count_class_bigrams(candidate):
        membership = np.eye(5)[[candidate, *class_of[1:]]]
        return membership.T @ bigrams @ membership

    context = (
        np.bincount(class_of, bigrams[0], 5),
        np.bincount(class_of, bigrams[:, 0], 5),
        bigrams[0, 0],
    )
    expected = max(
        range(1, 5),
        key=lambda candidate: log_likelihood(count_class_bigrams(candidate)),
    )
    assert (
        find_best_class(count_class_bigrams(class_of[0]), class_of[0], *context)
        == expected
    )


def test_classes_do_not_mix_grammar_categories(model):
    classes = []
    for category_words in GRAMMAR:
        texts = TextBuffer.of(pa.array(category_words))
        _, units = model.frequent.look_up(texts.hashes(texts.words()).view(np.int64), 0)
        classes += set(model.class_of[units])
    assert len(classes) == len(set(classes))


def test_word_order_affects_class_model_but_not_unigram_baseline(spark, model):
    words = list(map(random.Random(2).choice, GRAMMAR * 100))
    df = create_corpus_df(
        spark, enumerate([" ".join(words), " ".join(words[::-1]), "x y z " * 100])
    )
    forward, backward, unknown = (
        class_lm.score_documents(df, model).orderBy("doc_id").collect()
    )
    assert forward.base_score == pytest.approx(backward.base_score)
    # Each word has six choices, and after every third word a text continues with probability 1/2.
    assert forward.perplexity == pytest.approx(6 * 2 ** (1 / 3), rel=0.03)
    assert min(backward.perplexity, unknown.perplexity) > 100


def test_probabilities_sum_to_one(model):
    assert model.transitions().sum(axis=1) == pytest.approx(np.ones(8))
    words, groups, counts = (
        column.to_numpy() for column in model.vocabulary.toArrow().columns
    )
    classes = model.class_of[model.frequent.look_up(words, groups)[1]]
    assert (np.bincount(classes, counts + 1, 8) + 1 == model.emission_totals()).all()


def test_scores_are_independent_of_partitioning_and_held_words(
    sentences, as_on_a_cluster
):
    def fit_and_score(df, held_words):
        fitted = class_lm.fit_class_model(
            df, 4, 2, clustered_words=3, held_words=held_words
        )
        return class_lm.score_documents(df, fitted).selectExpr(
            "doc_id", "round(score, 7)"
        )

    assert_same_rows(
        fit_and_score(sentences, 3), fit_and_score(sentences.coalesce(1), 100)
    )


def test_words_meeting_min_count_are_clustered_individually(spark):
    # Use a vocabulary large enough that a bigram index needs more than 32 bits.
    words = [f"w{n}" for n in range(70_000)]
    texts = [
        " ".join(random.Random(n).sample(words, len(words))) for n in range(20)
    ] + ["rare"]
    fitted = class_lm.fit_class_model(
        create_corpus_df(spark, enumerate(texts)), 4, 2, held_words=20_000
    )
    assert fitted.frequent.own_units == 1 + len(words)

    _, units = fitted.frequent.look_up(
        *class_lm._tokenize(TextBuffer.of(pa.array(texts)))[:2]
    )
    assert len(set(units)) == 2 + len(words)
    classes = fitted.class_of[units]
    expected_bigrams = np.zeros((4, 4))
    np.add.at(expected_bigrams, (np.roll(classes, 1), classes), 1)
    assert (fitted.bigrams == expected_bigrams).all()


def test_edge_case_counts_match_python_reference(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "One unseen"), (3, "one")]
    fitted = class_lm.fit_class_model(create_corpus_df(spark, rows[:6]), passes=1)
    scored_df = class_lm.score_documents(create_corpus_df(spark, rows), fitted)
    train_tokens = [
        token for _, text in rows[:6] for token in [*words_of(text, lower=True), None]
    ]
    expected = []
    for doc_id, text in rows:
        counts = [
            train_tokens.count(token) for token in [*words_of(text, lower=True), None]
        ]
        base_score = sum(
            math.log10((count + 1) / (len(train_tokens) + len(set(train_tokens)) + 1))
            for count in counts
        )
        expected.append(
            (
                doc_id,
                len(counts),
                np.count_nonzero(counts),
                len(train_tokens),
                base_score,
            )
        )
    assert_same_rows(scored_df.drop("score", "perplexity"), expected)
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scored_df.select("score"))
    )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    fitted = class_lm.fit_class_model(create_corpus_df(spark, []), passes=1)
    (row,) = class_lm.score_documents(
        create_corpus_df(spark, [(1, "a b")]), fitted
    ).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and row.score < 0


def test_outperforms_unigram_baseline_on_held_out_sample_data(spark):
    scores_df = queries.language_model_scores(spark, sample_dir("sf0.01")).filter(
        "held_out"
    )
    (gain,) = scores_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()
    assert 10**gain > 1.5
